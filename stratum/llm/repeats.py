"""Removal of long byte strings that occur more than once, over a sparse suffix array.

A repeated string of ``length`` bytes is found through an anchor inside it: the smallest hash
of a few bytes among its first ``SPREAD`` positions.  Equal strings have equal anchors, so
only suffixes that begin at anchors are kept, about one in a hundred.  They are dealt to
tasks by ranges of their leading bytes, with splitters that Spark samples, sorted there key
by key, and compared with their neighbours; the first and last
of each task are compared once more across the borders.

All strings that share an anchor are judged together: if the bytes they cover as a whole
occur again, every one of them is repeated; if not even the bytes common to them do, none
is.  Only undecided ones, at the ends of repeated passages, are split into smaller groups
and judged again, down to single strings, so the result is exact.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.bounded import broadcast_if_few
from stratum.session import stored

SPREAD, GRAM = 200, 24
WIDTHS = (SPREAD, 16, 1)  # offsets from an anchor that are judged together, level by level
_CHUNK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_KEY = ("lead", "core", "region")
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))


class _Hashes:
    """Hashes of any part of a stretch of bytes in constant time (a polynomial modulo 2^64 over random byte values)."""

    _size, _powers, _inverse = 0, None, None
    _values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def __init__(self, data: np.ndarray):
        if len(data) + 1 > _Hashes._size:
            _Hashes._size = len(data) + 1
            for name, base in (("_powers", _BASE), ("_inverse", pow(_BASE, -1, 1 << 64))):
                steps = np.full(_Hashes._size, base, np.uint64)
                steps[0] = 1
                setattr(_Hashes, name, np.multiply.accumulate(steps))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._values[data] * self._powers[:len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, length) -> np.ndarray:
        mixed = (self._sums[start + length] - self._sums[start]) * self._inverse[start]
        mixed ^= mixed >> np.uint64(29)
        return mixed * np.uint64(0xBF58476D1CE4E5B9) + np.asarray(length).astype(np.uint64)

    def grams(self) -> np.ndarray:
        count = max(0, len(self._sums) - GRAM)
        mixed = (self._sums[GRAM:] - self._sums[:count]) * self._inverse[:count]
        mixed ^= mixed >> np.uint64(32)
        return mixed * np.uint64(0xBF58476D1CE4E5B9)


def _anchors(hashes: _Hashes, starts: int) -> np.ndarray:
    """For each of the first ``starts`` positions, the leftmost smallest gram among the next ``SPREAD``."""
    grams = hashes.grams()
    size = -(-(starts + SPREAD) // SPREAD) * SPREAD
    packed = np.full(size, np.uint64(0xFFFFFFFFFFFFFFFF))
    count = min(size, len(grams))
    low = np.uint64((1 << 22) - 1)
    packed[:count] = grams[:count] & ~low | np.arange(count, dtype=np.uint64)
    blocks = packed.reshape(-1, SPREAD)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:starts], ahead[SPREAD - 1:SPREAD - 1 + starts]) & low).astype(np.int64)


def _anchored_ranges(data: np.ndarray, offsets: np.ndarray, length: int):
    """Anchor, first and last start of all strings of ``length`` bytes inside the texts, by anchor."""
    valid = np.ones(len(data), bool)
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        valid[max(begin, end - length + 1):end] = False
    for base in range(0, len(data), _CHUNK):
        own = valid[base:base + _CHUNK]
        if not own.any():
            continue
        anchors = _anchors(_Hashes(data[base:base + _CHUNK + SPREAD + GRAM]), len(own))
        changed = np.r_[True, anchors[1:] != anchors[:-1]]
        first = np.flatnonzero(own & (changed | np.r_[True, ~own[:-1]]))
        last = np.flatnonzero(own & (np.r_[changed[1:], True] | np.r_[~own[1:], True]))
        yield anchors[first] + base, first + base, last + base


def _cells(anchor, first, last, width: int):
    """Split ranges of starts where their distance from the anchor passes a multiple of ``width``."""
    low, high = (anchor - last) // width, (anchor - first) // width
    times = high - low + 1
    row = np.repeat(np.arange(len(anchor)), times)
    cell = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times) + low[row]
    nearest = anchor[row] - cell * width
    return anchor[row], np.maximum(first[row], nearest - width + 1), np.minimum(last[row], nearest), nearest


def _suffixes(data: np.ndarray, anchor, first, last, width: int, length: int):
    """Leading bytes, common bytes and covered bytes of each group of strings, the latter two as hashes.

    The common bytes are those of all strings that a group of this distance from an anchor
    could hold, so they compare between groups that are cut differently.
    """
    anchor, first, last, core = _cells(anchor, first, last, width)
    order = np.argsort(first, kind="stable")
    anchor, first, last, core = anchor[order], first[order], last[order], core[order]
    keys = np.zeros((3, len(first)), np.uint64)
    for base in range(int(first[0]) if len(first) else 0, len(data), _CHUNK):
        begin, end = np.searchsorted(first, [base, base + _CHUNK])
        if begin == end:
            continue
        part = data[base:base + _CHUNK + SPREAD + length]
        hashes, inside = _Hashes(part), slice(begin, end)
        start = core[inside] - base
        keys[0, inside] = part[start[:, None] + np.arange(8)].view(">u8").ravel()
        keys[1, inside] = hashes.of(start, length - width + 1)
        keys[2, inside] = hashes.of(first[inside] - base, last[inside] - first[inside] + length)
    return anchor, first, last, keys.view(np.int64)


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]] if column.buffers()[2] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _suffix_rows(width: int, length: int, encode=None):
    """Suffix rows of texts: for all strings in them, or for those in the column ``ranges`` if there is one."""

    def run(batches):
        for whole in encode(batches) if encode else batches:
            for begin in range(0, whole.num_rows, 1000):
                batch = whole.slice(begin, 1000)
                data, offsets = _bytes_of(batch.column(2))
                if batch.num_columns > 3:
                    ranges = batch.column(3)
                    counts = np.diff(ranges.offsets.to_numpy())
                    base = np.repeat(offsets[:-1], counts)
                    found = [tuple(ranges.flatten().field(i).to_numpy().astype(np.int64) + base for i in range(3))]
                else:
                    found = _anchored_ranges(data, offsets, length)
                for anchor, first, last in found:
                    anchor, first, last, keys = _suffixes(data, anchor, first, last, width, length)
                    doc = np.searchsorted(offsets, first, "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(doc)), batch.column(1).take(pa.array(doc)),
                         *(pa.array((x - offsets[doc]).astype(np.int32)) for x in (anchor, first, last)), *map(pa.array, keys)],
                        ["doc_id", "_text", "anchor", "first", "last", *_KEY])

    return run


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Sorted order of rows by several keys; each further key sorts only rows that are still equal."""
    order = np.argsort(keys[0])
    run = np.cumsum(np.r_[False, np.diff(keys[0][order]) != 0])
    for key in keys[1:]:
        tied = np.flatnonzero(np.bincount(run, minlength=1)[run] > 1) if len(run) else order
        rows = order[tied]
        order[tied] = rows[np.lexsort((key[rows], run[tied]))]
        step = np.diff(run) != 0
        run = np.cumsum(np.r_[False, step | (np.diff(key[order]) != 0)])
    return order


def _compare_neighbours(batches):
    """Judge the suffixes of one range; rows that equal no neighbour are left out, unless they lie at a border."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    lead, core, region = (table[k].to_numpy() for k in _KEY)
    order = multikey_order([lead, core, region])
    lead, core, region = lead[order], core[order], region[order]
    new_core = np.r_[True, (np.diff(lead) != 0) | (np.diff(core) != 0)]
    new_region = new_core | np.r_[True, np.diff(region) != 0]
    cores, regions = np.cumsum(new_core) - 1, np.cumsum(new_region) - 1
    in_core, in_region = np.bincount(cores)[cores], np.bincount(regions)[regions]
    kinds = np.bincount(cores, weights=new_region)[cores]
    whole = in_region > 1
    undecided = (in_core > 1) & (~whole | (new_region & (kinds > 1)))
    # Equal suffixes stand together, so only the first and last of them can go on in another task.
    border = new_region & ((regions == 0) | (regions == regions[-1]))
    kept = np.flatnonzero((in_core > 1) | border)
    out = table.take(pa.array(order[kept]))
    for name, values in (("whole", whole), ("undecided", undecided), ("border", border),
                         ("copies", in_region), ("mates", in_core), ("kinds", kinds.astype(np.int64))):
        out = out.append_column(name, pa.array(values[kept]))
    yield from out.to_batches(max_chunksize=100_000)


def _judge(spark: SparkSession, suffixes: DataFrame, task_rows: int) -> DataFrame:
    """Suffix rows with ``whole`` (all their strings are repeated) and ``undecided`` (to be split and judged again)."""
    suffixes = stored(spark, suffixes, "repeats", "suffixes")
    tasks = max(spark.sparkContext.defaultParallelism, -(-suffixes.count() // task_rows))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in suffixes.schema)
    ranged = suffixes.repartitionByRange(tasks, *_KEY, "_text", "first")
    judged = stored(spark, ranged.mapInArrow(_compare_neighbours, f"{schema}, whole boolean, undecided boolean, border boolean, "
                                                                  "copies long, mates long, kinds long"), "repeats", "judged")
    # Two rows of each task at most, each standing for its copies there.
    border = judged.where("border").drop("whole", "undecided")
    in_region = border.groupBy(*_KEY).agg(F.sum("copies").alias("_same"), F.sum("mates").alias("_mates"), F.max("kinds").alias("_most"))
    in_core = in_region.groupBy("lead", "core").agg(F.sum("_mates").alias("_all"), F.greatest(F.max("_most"), F.count("*")).alias("_kinds"))
    border = border.join(in_region, [*_KEY]).join(in_core, ["lead", "core"]).withColumns({
        "whole": F.col("_same") > 1,
        "undecided": (F.col("_all") > 1) & ((F.col("_same") == 1) | (F.col("_kinds") > 1))})
    columns = ["doc_id", "_text", "anchor", "first", "last", "whole", "undecided"]
    return judged.where("not border").select(*columns).union(border.select(*columns))


def _merged_runs(length: int):
    """The stretches that strings of ``length`` bytes cover together, in order, from the first and last starts of the strings."""

    def run(batches):
        for batch in batches:
            rows = []
            for spans in batch.column(2):
                first, last = (spans.values.field(i).to_numpy() for i in range(2))
                order = np.argsort(first, kind="stable")
                first, end = first[order], np.maximum.accumulate(last[order] + length)
                new = np.r_[True, first[1:] > end[:-1]]
                start, end = first[new].tolist(), end[np.r_[new[1:], True]].tolist()
                rows.append([{"start": a, "length": b - a} for a, b in zip(start, end)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(rows, _RUNS)], ["doc_id", "_text", "runs"])

    return run


def _cut(batches):
    """Remove the runs of each text."""
    for whole in batches:
        for begin in range(0, whole.num_rows, 1000):
            batch = whole.slice(begin, 1000)
            kept, size, removed = [], [], []
            for text, runs in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                text, runs = text or b"", runs or []
                edges = [0, *(edge for r in runs for edge in (r["start"], r["start"] + r["length"])), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                size.append(len(text))
                removed.append(runs)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(size, pa.int64()), pa.array(removed, _RUNS), batch.column(1)],
                ["doc_id", "kept", "n_bytes", "removed", "text_hash"])


def repeated_strings(spark: SparkSession, texts: DataFrame, length: int, task_rows: int = 250_000, encode=None) -> DataFrame:
    """The stretches that strings of ``length`` bytes cover which occur more than once: ``doc_id``, ``_text`` and ``runs``.

    ``texts`` has ``doc_id``, ``_text`` (any hash that tells texts of one id apart) and ``text``
    (bytes).  Only texts with repeated strings are returned, each with the start and length of
    its runs, in order.  To search another form of the texts, give ``encode``, which replaces the
    third column of Arrow batches: texts are encoded where they are read, and that form is never
    stored.
    """
    if length < SPREAD + GRAM:
        raise ValueError(f"length must be at least {SPREAD + GRAM} bytes")
    key = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, _text long, anchor int, first int, last int, lead long, core long, region long"
    found, suffixes = [], texts.mapInArrow(_suffix_rows(WIDTHS[0], length, encode), schema)
    for width in [*WIDTHS[1:], None]:
        judged = _judge(spark, suffixes, task_rows)
        found.append(judged.where("whole").select("doc_id", "_text", "first", "last"))
        if width is None:
            break
        ranges = broadcast_if_few(stored(spark, judged.where("undecided").groupBy("doc_id", "_text").agg(
            F.collect_list(F.struct("anchor", "first", "last")).alias("ranges")), "repeats", "undecided"), weight="size(ranges)")
        joined = texts.join(ranges, texts["doc_id"].eqNullSafe(ranges["doc_id"]) & (texts["_text"] == ranges["_text"]))
        suffixes = joined.select(texts["doc_id"], texts["_text"], "text", "ranges").mapInArrow(_suffix_rows(width, length, encode), schema)
    spans = found[0].union(found[1]).union(found[2]).groupBy("doc_id", "_text").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    runs = spans.mapInArrow(_merged_runs(length), f"doc_id {key}, _text long, runs array<struct<start: bigint, length: bigint>>")
    return stored(spark, runs, "repeats", "runs")


def remove_repeats(spark: SparkSession, documents: DataFrame, length: int = 400, task_rows: int = 250_000) -> DataFrame:
    """Texts without the bytes that any repeated string of ``length`` bytes covers.

    Returns ``doc_id``, ``kept`` (bytes), ``n_bytes``, ``removed`` (start and length of each
    run, in order) and ``text_hash`` (``xxhash64`` of the text).  All copies go, the first one
    too; overlapping copies inside one text count; matches never cross texts.  Null texts are
    empty; every row is returned, and repeated rows are copies of each other.  Other columns
    are not read.
    """
    whole = documents.select("doc_id", F.xxhash64("text").alias("_text"), F.col("text").cast("binary").alias("text"))
    runs = broadcast_if_few(repeated_strings(spark, whole.where(F.length("text") >= length), length, task_rows), weight="size(runs)")
    cut = whole.join(runs, whole["doc_id"].eqNullSafe(runs["doc_id"]) & (whole["_text"] == runs["_text"]), "left").select(
        whole["doc_id"], whole["_text"], "text", "runs")
    key = documents.schema["doc_id"].dataType.simpleString()
    return cut.mapInArrow(_cut, f"doc_id {key}, kept binary, n_bytes long, removed array<struct<start: bigint, length: bigint>>, text_hash long")
