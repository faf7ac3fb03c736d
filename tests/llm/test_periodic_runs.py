import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stratum.llm.periodic_runs import collapse_runs, run_fragments, run_report

SCHEMA = "doc_id long, text string, runs string"


def _brute(words, least=12):
    """All runs, by trying every period at every place."""
    out = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            stretch = words[start:end]
            if len(stretch) >= max(least, 2 * period) and not any(
                    stretch[p:] == stretch[:-p] for p in range(1, period)):
                out.add((start, end - start, period))
            start = end - period + 1
    return sorted(out)


def _kept(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _stitched(words, least, tile):
    spans = {}
    for _, *found in run_fragments(np.array([hash(w) for w in words], np.int64).view(np.uint64), np.array([len(words)]), least, tile):
        for period, start, end in zip(*(x.tolist() for x in found)):
            spans.setdefault(period, []).append((start, end))
    out = []
    for period, parts in spans.items():
        whole = []
        for start, end in sorted(parts):
            if whole and start <= whole[-1][1] - period:
                whole[-1][1] = max(end, whole[-1][1])
            else:
                whole.append([start, end])
        out += [(start, end - start, period) for start, end in whole]
    return sorted(out)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.text("ab", min_size=1, max_size=9), st.integers(1, 12)), max_size=8), st.integers(2, 13), st.integers(1, 80))
def test_runs_of_repetitive_texts_equal_brute_force_for_any_tile(parts, least, tile):
    words = list("".join(part * times for part, times in parts))
    assert _stitched(words, least, tile) == _brute(words, least)


def test_texts_full_of_runs_equal_brute_force():
    fibonacci, other = "a", "ab"
    while len(other) < 600:
        fibonacci, other = other, other + fibonacci
    thue_morse = "".join("ab"[bin(i).count("1") % 2] for i in range(600))
    for text in (other, thue_morse, "a" * 700, "abcab" * 150):
        assert _stitched(list(text), 12, 64) == _brute(list(text))


def test_report_equals_brute_force_with_odd_rows(spark):
    draw = random.Random(7)
    texts = [None, "", "  \n", "word", "the same " * 40, "\tx y \x0b" * 12, "a b c " * 4, "a b c " * 3 + "a b", "é " * 12]
    for _ in range(60):
        phrase = [draw.choice("abcdefgh") for _ in range(draw.randint(1, 90))]
        texts.append(" ".join([draw.choice("abc") for _ in range(draw.randint(0, 99))] + phrase * draw.randint(1, 5) + phrase[:draw.randint(0, 9)]))
    texts.append(" ".join((f"w{i % 70_001}" for i in range(150_000))))  # longer than a tile
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(4, texts[4], "x"), (None, texts[4], "y"), (4, texts[6], None)]
    found = run_report(spark, spark.createDataFrame(rows, SCHEMA))
    types = dict.fromkeys(["doc_id", "n_runs", "start", "length", "period", "exponent_milli"], "bigint")
    assert dict(found.dtypes) == types | {"runs_sha256": "string", "collapsed_sha256": "string"}
    expected = []
    for doc, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = _brute(words) if len(words) < 100_000 else [(0, 150_000, 70_001)]
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        expected.append((doc, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                         *(hashlib.sha256(x.encode()).hexdigest() for x in (listed, _kept(words, runs)))))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_collapsed_text_keeps_one_round_and_an_empty_table_works(spark):
    text = "to be sure " + "again and " * 9 + "done"
    row = collapse_runs(spark, spark.createDataFrame([(1, text, None)], SCHEMA)).first()
    assert (row.collapsed, row.n_words, [tuple(r) for r in row.runs]) == ("to be sure again and done", 22, [(3, 18, 2)])
    assert collapse_runs(spark, spark.createDataFrame([], SCHEMA)).count() == 0
