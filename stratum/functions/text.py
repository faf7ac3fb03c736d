"""Words of short notes, and clauses ranked as answers to a question.

Both are column expressions, so they run inside the scan's stage without Python workers and
always read the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .scalar import col_of

# The question asked of every note, and other words that mark a clause as naming a market signal.
SIGNAL_QUESTION = "What market signal drove the trade?"
SIGNAL_CUES = ["momentum", "breakout", "guidance", "earnings", "rate", "outlook", "model", "signal", "support",
               "range", "dividend", "macro", "product", "launch", "margins", "volume", "auction", "target",
               "pullback", "sector", "technical", "quarterly", "supply", "chain", "central", "bank", "news",
               "data", "trend", "price"]
_STOP = {"what", "the", "a", "an", "of", "to", "did", "does", "is", "was"}
_SATURATION, _LENGTH = 1.2, 0.75  # the usual constants of BM25


def tokens(text: str | Column) -> Column:
    """Lower-case words (maximal runs of letters) of the whole text."""
    return F.regexp_extract_all(F.lower(col_of(text)), F.lit(r"\p{L}+"), 0)


def query_words(question: str = SIGNAL_QUESTION, cues: Sequence[str] = SIGNAL_CUES) -> list[str]:
    """The words looked for in an answer."""
    return sorted({w for w in re.findall(r"[^\W\d_]+", question.lower()) if w not in _STOP} | set(cues))


def clauses(text: str | Column) -> Column:
    """The distinct parts of a text between punctuation marks."""
    parts = F.transform(F.split(col_of(text), r"[;,.!?]"), lambda c: F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(parts, lambda c: c != F.lit("")))


def answer_candidates(text: str | Column, rarity: Mapping[str, float], mean_length: float) -> Column:
    """The clauses of a text as ``array<struct<answer, score>>``, best first.

    A clause scores by the rarity of the query words in it (BM25): ``rarity`` has their weights
    and ``mean_length`` is the usual number of words in a clause.  Ties are broken by the text.
    """
    weights = F.create_map(*[F.lit(x) for item in sorted(rarity.items()) for x in item]) if rarity else F.create_map().cast("map<string,double>")

    def ranked(clause: Column) -> Column:
        words = tokens(clause)
        room = _SATURATION * (1 - _LENGTH + _LENGTH * F.size(words) / F.lit(max(mean_length, 1.0)))

        def add(total: Column, word: Column) -> Column:
            uses = F.size(F.filter(words, lambda w: w == word))
            return total + F.coalesce(F.try_element_at(weights, word), F.lit(0.0)) * uses * (_SATURATION + 1) / (uses + room)

        score = F.aggregate(F.array_distinct(words), F.lit(0.0), add)
        return F.struct((-score).alias("below"), clause.alias("answer"))

    ordered = F.array_sort(F.transform(clauses(text), ranked))
    return F.transform(ordered, lambda k: F.struct(k["answer"].alias("answer"), (-k["below"]).alias("score")))
