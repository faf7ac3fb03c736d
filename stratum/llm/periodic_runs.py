"""Stretches of a text that repeat one phrase over and over, and texts without the repetitions.

A run is a stretch of words in which words a fixed distance apart, its period, are equal, and
that cannot be made longer; it holds its period at least twice.  Periods are searched by
octaves.  Within an octave each text is cut into overlapping tiles, and every run passes one of
the boundaries that stand less than a period apart.  There the Z-values (how far the words
agree with those one period on, forwards and backwards) give the fragment of the run inside the
tile.  Tiles know nothing of each other; fragments are dealt by document and period and
stitched where they overlap by a period.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.bounded import broadcast_if_few
from stratum.session import stored

TILE = 1 << 17  # words handled at once, unless a period needs more


class _Blocks:
    """Words, and hashes of all blocks of 4, 16, 64, ... of them, to compare long stretches in few steps."""

    def __init__(self, words: np.ndarray):
        self._levels = [words]

    def _level(self, i: int) -> np.ndarray:
        while len(self._levels) <= i:
            part, size = self._levels[-1], 4 ** (len(self._levels) - 1)
            count = max(0, len(part) - 3 * size)
            mixed = np.zeros(count, np.uint64)
            for k in range(4):
                mixed = (mixed ^ part[k * size:k * size + count]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(32)
            self._levels.append(mixed)
        return self._levels[i]

    def agree(self, one: np.ndarray, two: np.ndarray, room: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``one`` on equal those from ``two`` on, ``room`` at most; with ``back``, words before them."""
        done = np.zeros(len(one), np.int64)
        top = max(0, (int(room.max(initial=1)).bit_length() - 1) // 2)
        for i in range(top, -1, -1):
            size, level = 4 ** i, self._level(i)
            live = np.arange(len(one))
            for _ in range(3):
                live = live[done[live] + size <= room[live]]
                shift = -done[live] - size if back else done[live]
                live = live[level[one[live] + shift] == level[two[live] + shift]]
                done[live] += size
        return done


@lru_cache(4)
def _smallest_factor(below: int) -> np.ndarray:
    factor = np.arange(below)
    for i in range(2, int(below ** 0.5) + 1):
        if factor[i] == i:
            multiples = factor[i * i::i]
            multiples[multiples == np.arange(i * i, below, i)] = i
    return factor


def octaves(longest: int, least: int):
    """First period, end of the periods and distance of boundaries; a run has more words than its period by that distance."""
    low, high, step = 1, 1 << (least // 2).bit_length(), -(-least // 2)
    while low <= longest:
        yield low, high, step
        low, high, step = high, 2 * high, high


def _tile(blocks: _Blocks, words: np.ndarray, boundary, begin, end, low: int, high: int, least: int):
    """Fragments at the boundaries of a tile: index of the boundary, period, first word and end."""
    ahead = boundary[:, None] + np.arange(low, high)
    at, period = np.nonzero((words[np.minimum(ahead, len(words) - 1)] == words[boundary][:, None]) & (ahead < end[:, None]))
    period += low
    here, reach = boundary[at], 2 * high
    forward = blocks.agree(here, here + period, np.minimum(reach, end[at] - here - period))
    backward = blocks.agree(here, here + period, np.minimum(reach, here - begin[at]), back=True)
    keep = forward + backward + period >= np.maximum(least, 2 * period)
    at, period, start, stop = at[keep], period[keep], (here - backward)[keep], (here + period + forward)[keep]
    # A period is the smallest one unless its words are themselves a repetition, of a part as long as one of its divisors.
    rest, smallest = period.copy(), np.ones(len(period), bool)
    while (live := np.flatnonzero((rest > 1) & smallest)).size:
        prime = _smallest_factor(high)[rest[live]]
        part = period[live] // prime
        smallest[live] = blocks.agree(start[live], start[live] + part, period[live] - part) < period[live] - part
        rest[live] //= prime
    return at[smallest], period[smallest], start[smallest], stop[smallest]


def run_fragments(words: np.ndarray, ends: np.ndarray, least: int, tile: int = TILE):
    """Fragments of the runs in texts laid end to end: text number, period, start and end in the text.

    ``words`` holds one 64-bit hash a word.  Several texts are handled together only if they
    are no longer than a tile; a longer text comes alone.
    """
    begins = np.r_[0, ends[:-1]]
    whole = _Blocks(words)
    for low, high, step in octaves(int((ends - begins).max(initial=0)) // 2, least):
        long = np.flatnonzero(ends - begins >= max(least, 2 * low))
        counts = -(-(ends - begins - low)[long] // step)
        owner = np.repeat(long, counts)
        boundary = begins[owner] + step * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
        core = len(words) if len(ends) > 1 or len(words) <= tile else max(tile, 8 * high)
        for at in range(0, len(words), core):
            one, two = np.searchsorted(boundary, [at, at + core])
            first, last = max(0, at - 2 * high), min(len(words), at + core + 3 * high)
            part = words[first:last]
            blocks = whole if len(part) == len(words) else _Blocks(part)
            text = owner[one:two]
            found, period, start, stop = _tile(blocks, part, boundary[one:two] - first, np.maximum(begins[text] - first, 0),
                                               np.minimum(ends[text] - first, len(part)), low, high, least)
            text = text[found]
            start, stop = start + first - begins[text], stop + first - begins[text]
            order = np.lexsort((start, period, text))
            text, period, start, stop = text[order], period[order], start[order], stop[order]
            new = np.r_[True, (text[1:] != text[:-1]) | (period[1:] != period[:-1]) | (start[1:] > stop[:-1] - period[1:])][:len(text)]
            yield text[new], period[new], start[new], stop[np.r_[new[1:], True][:len(text)]]


def _find(least: int):
    def run(batches):
        for batch in batches:
            texts, sizes, rows, total = [], [], [], 0
            for row in range(batch.num_rows + 1):
                words = (batch.column(2)[row].as_py() or b"").split() if row < batch.num_rows else []
                if texts and (row == batch.num_rows or total + len(words) > TILE):
                    hashes = np.concatenate(texts).view(np.uint64)
                    for text, *found in run_fragments(hashes, np.cumsum(sizes), least):
                        own = pa.array(np.array(rows)[text])
                        yield pa.RecordBatch.from_arrays([batch.column(0).take(own), batch.column(1).take(own), *map(pa.array, found)],
                                                         ["doc_id", "text_hash", "period", "start", "end"])
                    texts, sizes, rows, total = [], [], [], 0
                if len(words) >= least:
                    texts.append(np.fromiter(map(hash, words), np.int64, len(words)))
                    sizes.append(len(words))
                    rows.append(row)
                    total += len(words)

    return run


def find_runs(documents: DataFrame, least: int = 12) -> DataFrame:
    """Runs of ``least`` words or more: ``doc_id``, ``text_hash`` and ``runs`` (start, length and period in words, sorted).

    Words lie between spaces, tabs and line breaks.  Only documents with runs are returned, and
    repeated rows once; null and empty texts have no runs; other columns are not read.
    """
    if least < 2:
        raise ValueError("a run has two words at least")
    key = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    fragments = texts.mapInArrow(_find(least), f"doc_id {key}, text_hash long, period long, start long, end long").distinct()
    same = Window.partitionBy("doc_id", "text_hash", "period").orderBy("start", "end")
    gap = F.coalesce(F.col("start") > F.max("end").over(same.rowsBetween(Window.unboundedPreceding, -1)) - F.col("period"), F.lit(False))
    stitched = (fragments.withColumn("gap", gap.cast("int")).withColumn("number", F.sum("gap").over(same))
                .groupBy("doc_id", "text_hash", "period", "number").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    run = F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period")
    return stitched.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(run)).alias("runs"))


def _collapse(batches):
    for whole in batches:
        for begin in range(0, whole.num_rows, 1000):
            batch = whole.slice(begin, 1000)
            sizes, kept = [], []
            for text, runs in zip(batch.column(1).to_pylist(), batch.column(2)):
                words = (text or b"").split()
                sizes.append(len(words))
                if runs.is_valid:
                    start, length, period = (runs.values.field(i).to_numpy() for i in range(3))
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, start + period, 1)
                    np.add.at(edges, start + length, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), batch.column(2), pa.array(kept, pa.string())],
                                             ["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(spark: SparkSession, documents: DataFrame, least: int = 12) -> DataFrame:
    """Every document with its runs and the text in which each run holds its period once.

    Returns ``doc_id``, ``n_words``, ``runs`` (null if there are none) and ``collapsed`` (words
    joined by one space).  A word goes if any run holds it after that run's first period.
    Null texts are empty; repeated rows stay; other columns are not read.
    """
    runs = broadcast_if_few(stored(spark, find_runs(documents, least), "periodic_runs", "runs"))
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    joined = texts.join(runs, texts["doc_id"].eqNullSafe(runs["doc_id"]) & (texts["text_hash"] == runs["text_hash"]), "left")
    key, kind = documents.schema["doc_id"].dataType.simpleString(), runs.schema["runs"].dataType.simpleString()
    return joined.select(texts["doc_id"], "text", "runs").mapInArrow(_collapse, f"doc_id {key}, n_words long, runs {kind}, collapsed string")


def run_report(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest run, and digests of all its runs and of its collapsed text.

    Of equally long runs the first counts, then the one with the shortest period.
    """
    found = collapse_runs(spark, documents)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    found = found.withColumns({"longest": longest, "listed": listed})
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select("doc_id", F.coalesce(F.size("runs"), F.lit(0)).cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                        length.alias("length"), period.alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                        F.sha2("listed", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
