"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

Each bit of a fingerprint is the majority over the hashes of a text's word shingles.  Two
fingerprints within ``radius`` bits agree in at least two of ``radius + 2`` blocks of bits,
so distinct fingerprints are compared only with those that share two blocks; fingerprints in
buckets that are still large are dealt again by more and smaller blocks, until none is.
Inside a bucket the bits are stored as vertical planes: one word of a plane holds the same
bit of 64 fingerprints, carry-save counters add up 64 distances at once, and a block is
abandoned when all of its distances exceed the radius.  A bucket yields a spanning forest of its links, never all
pairs, and connected components join the forests.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.bounded import broadcast_if_few
from stratum.llm.components import connected_components
from stratum.session import read_table, stored

_FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
_WORDS = 64  # fingerprints in one word of a plane


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a UTF-8 text's word shingles after lower-casing A-Z; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    count = len(words) - size + 1
    joined = map(b" ".join, zip(*[words[i:] for i in range(size)]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(seed)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for part in range(0, count, 100_000):
        bits = np.unpackbits(hashes[part:part + 100_000].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def document_fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` (xxhash64 of the text) and ``fp`` (the fingerprint's bits as a signed long) of every row."""

    def run(batches):
        for batch in batches:
            marks = [fingerprint(text or b"", shingle) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.array(marks, np.uint64).view(np.int64))],
                                               ["doc_id", "text_hash", "fp"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.xxhash64("text"), F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id {key}, text_hash long, fp long")


def bit_planes(marks: np.ndarray) -> np.ndarray:
    """64 rows of words; bit j of word w in row b is bit b of fingerprint 64 w + j."""
    padded = np.zeros(-(-len(marks) // _WORDS) * _WORDS, np.uint64)
    padded[:len(marks)] = marks
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def within_radius(planes: np.ndarray, queries: np.ndarray, radius: int) -> np.ndarray:
    """Bit matrix (queries x words of a plane) of the fingerprints within ``radius`` bits of each query.

    The counters start so that passing the radius carries out of the highest one.
    """
    width = max(1, radius.bit_length())
    start = (1 << width) - 1 - radius
    shape = (len(queries), planes.shape[1])
    counters = [np.full(shape, _FULL if start >> i & 1 else 0, np.uint64) for i in range(width)]
    beyond = np.zeros(shape, np.uint64)
    for bit in range(64):
        flip = np.where(queries >> np.uint64(bit) & np.uint64(1), _FULL, np.uint64(0))
        carry = planes[bit] ^ flip[:, None]
        for counter in counters:
            both = counter & carry
            counter ^= carry
            carry = both
        beyond |= carry
        if bit % 8 == 7 and (beyond == _FULL).all():
            break
    return ~beyond


def _unpacked(matrix: np.ndarray, count: int) -> np.ndarray:
    return np.unpackbits(matrix.view(np.uint8), axis=1, bitorder="little")[:, :count].astype(bool)


def _forest_of_many(marks: np.ndarray, buckets: np.ndarray, radius: int) -> np.ndarray:
    """Position of each fingerprint's root among small buckets that are compared in one block."""
    near = _unpacked(within_radius(bit_planes(marks), marks, radius), len(marks)) & (buckets[:, None] == buckets)
    roots = np.arange(len(marks))
    while True:
        lower = np.where(near, roots, len(marks)).min(axis=1)
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def _forest_of_one(marks: np.ndarray, radius: int) -> np.ndarray:
    """Position of each fingerprint's root in one large bucket, searched outwards from one fingerprint after another."""
    planes, roots = bit_planes(marks), np.full(len(marks), -1)
    for seed in range(len(marks)):
        if roots[seed] >= 0:
            continue
        roots[seed], edge = seed, np.array([seed])
        while len(edge):
            found = [np.bitwise_or.reduce(within_radius(planes, marks[edge[i:i + 256]], radius), axis=0)
                     for i in range(0, len(edge), 256)]
            edge = np.flatnonzero(_unpacked(np.bitwise_or.reduce(found)[None], len(marks))[0] & (roots < 0))
            roots[edge] = seed
    return roots


def _bucket_links(radius: int, block: int = 512):
    """Links between each fingerprint and its root, for rows sorted by bucket."""

    def links(marks: np.ndarray, buckets: np.ndarray):
        edges = np.flatnonzero(np.diff(buckets)) + 1
        starts, ends = np.r_[0, edges], np.r_[edges, len(marks)]
        sizes = ends - starts
        for start, end in zip(starts[sizes > block].tolist(), ends[sizes > block].tolist()):
            yield marks[start:end], marks[start:end][_forest_of_one(marks[start:end], radius)]
        small = np.repeat((sizes > 1) & (sizes <= block), sizes)
        marks, buckets = marks[small], buckets[small]
        ends = np.cumsum(sizes[(sizes > 1) & (sizes <= block)])
        start = 0
        while start < len(marks):  # as many whole buckets as fit in two blocks
            end = int(ends[np.searchsorted(ends, start + 2 * block, "right") - 1])
            part = marks[start:end]
            yield part, part[_forest_of_many(part, buckets[start:end], radius)]
            start = end

    def run(batches):
        rest_marks, rest_buckets = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in (*batches, None):
            if batch is not None:
                if not batch.num_rows:
                    continue
                rest_buckets = np.r_[rest_buckets, batch.column(0).to_numpy()]
                rest_marks = np.r_[rest_marks, batch.column(1).to_numpy().view(np.uint64)]
            # The last bucket of a batch may go on in the next one.
            cut = len(rest_marks) if batch is None else int(np.searchsorted(rest_buckets, rest_buckets[-1]))
            for marks, roots in links(rest_marks[:cut], rest_buckets[:cut]) if cut else ():
                apart = marks != roots
                yield pa.RecordBatch.from_arrays([pa.array(marks[apart].view(np.int64)), pa.array(roots[apart].view(np.int64))], ["a", "b"])
            rest_marks, rest_buckets = rest_marks[cut:], rest_buckets[cut:]

    return run


def _in_buckets(marks: DataFrame, blocks: int, radius: int) -> DataFrame:
    """``bucket`` and ``fp``; fingerprints within ``radius`` bits share a bucket, as they agree in all but some ``radius`` blocks."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    part = [(1 << cuts[i + 1]) - (1 << cuts[i]) for i in range(blocks)]
    # As signed numbers: all bits but those of the blocks left out.
    masks = F.array(*[F.lit(-1 - sum(left) if sum(left) < 1 << 63 else (1 << 64) - 1 - sum(left)) for left in combinations(part, radius)])
    return marks.select("fp", F.explode(masks).alias("mask")).select(
        F.xxhash64(F.lit(blocks), "mask", F.col("fp").bitwiseAND(F.col("mask"))).alias("bucket"), "fp")


def fingerprint_links(marks: DataFrame, radius: int, dense: int = 10_000) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints ``fp`` within ``radius`` bits of each other.

    Fingerprints in buckets of more than ``dense`` are dealt again by more and smaller blocks, of
    which all but ``radius`` must agree, until no bucket is larger; so no link is lost.
    """
    spark, blocks, done = marks.sparkSession, radius + 2, []
    while True:
        keyed = _in_buckets(marks, blocks, radius)
        if blocks == 64:  # such a bucket differs in single bits
            done.append(keyed)
            break
        crowded = stored(spark, keyed.groupBy("bucket").count().where(F.col("count") > dense).select("bucket"), "simhash", "crowded")
        if crowded.isEmpty():
            done.append(keyed)
            break
        crowded = broadcast_if_few(crowded)
        done.append(keyed.join(crowded, "bucket", "left_anti").select("bucket", "fp"))
        marks = stored(spark, keyed.join(crowded, "bucket", "left_semi").select("fp").distinct(), "simhash", "crowd")
        blocks = min(64, blocks + blocks // 2)
    return reduce(DataFrame.union, done).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_bucket_links(radius), "a long, b long")


def near_duplicates(spark: SparkSession, documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fp``, ``root`` and ``component_id``: the smallest id reachable over links of at most ``radius`` differing bits.

    Ids can be null or stand for several texts, so only ``root``, a fingerprint of the
    component, tells components apart.  Texts without words (null ones, too) share the
    fingerprint 0, which links like any other.  Every row is returned, repeated ones too; a
    null id never names a component unless it is alone in it; other columns are not read.
    """
    marks = stored(spark, document_fingerprints(documents, shingle), "simhash", "marks")
    distinct = stored(spark, marks.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash", "distinct")
    roots = connected_components(spark, fingerprint_links(distinct, radius))
    rooted = distinct.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marks.join(rooted.join(named, "root").select("fp", "root", "component_id"), "fp").select(
        "doc_id", "text_hash", "fp", "root", "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near-duplicates it belongs to."""
    found = near_duplicates(spark, read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
