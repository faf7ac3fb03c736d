"""Best-fit packing of tokenized documents into sequences of a fixed length.

Packing is hierarchical.  Items are first dealt evenly over the tasks, so that each sees long and
short ones in whatever order they are stored.  Each task packs its own pieces best-fit, longest first, and is done
with every sequence that is full or nearly so.  The underfull ones become items themselves:
they are dealt to fewer tasks, packed into each other, and so on up the tree, until one task
has seen all that is left or a round no longer helps.  Only (sequence, fill) pairs travel up
the tree; the pieces stay where they are and learn their final place through one join.
"""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import read_table, stored, work_dir


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the fullest bin that still has room."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    with_room: dict[int, list[int]] = defaultdict(list)
    rooms, count = 0, 0  # bit r of rooms: some bin has exactly r tokens left
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, target, count = capacity, count, count + 1
        bins[item], offsets[item] = target, capacity - room
        if room > size:
            with_room[room - size].append(target)
            rooms |= 1 << (room - size)
    return bins, offsets


def _pack_task(size: str, capacity: int, level: int, rows: int, megabytes: int):
    """Pack a task's rows in blocks of bounded size; adds ``_bin``, ``_at`` and the bin's ``_fill``."""

    def packed(batches: list[pa.RecordBatch], first: int) -> tuple[pa.Table, int]:
        table = pa.Table.from_batches(batches)
        sizes = table[size].to_numpy()
        bins, offsets = best_fit(sizes, capacity)
        fill = np.bincount(bins, weights=sizes).astype(np.int64)
        for name, values in (("_bin", bins + first), ("_at", offsets), ("_fill", fill[bins])):
            table = table.append_column(name, pa.array(values, pa.int64()))
        return table, first + len(fill)

    def run(batches):
        # The bin numbers of a task are its own and the same whenever it is run again.
        waiting, first = [], (level << 56) | (TaskContext.get().partitionId() << 32)
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= rows or sum(b.nbytes for b in waiting) >= megabytes << 20:
                table, first = packed(waiting, first)
                yield from table.to_batches()
                waiting = []
        if waiting:
            yield from packed(waiting, first)[0].to_batches()

    return run


def pack(spark: SparkSession, items: DataFrame, size: str, capacity: int, slack: int = 16,
         block_rows: int = 200_000, block_megabytes: int = 64, task_bins: int = 200_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to items whose ``size`` lies between 1 and ``capacity``.

    A sequence with at most ``slack`` free places is done; the others go up the tree, at most
    ``task_bins`` to a task.  Every row is placed, repeated ones too; an empty input gives an
    empty result.
    """
    added = "_bin long, _at long, _fill long"
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema)
    dealt = items.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    placed = stored(spark, dealt.mapInArrow(_pack_task(size, capacity, 0, block_rows, block_megabytes), f"{schema}, {added}"),
                    "packing", "pieces")
    moves, level, folder = [], 0, work_dir(spark, "packing")
    loose = placed.where((F.col("_at") == 0) & (F.col("_fill") < capacity - slack)).select("_bin", "_fill").distinct()
    count = loose.count()
    while count > 1:
        level, tasks = level + 1, -(-count // task_bins)
        children = loose.select(F.col("_bin").alias("_child"), F.col("_fill").alias("_size"))
        dealt = children.repartition(tasks, F.xxhash64("_child", F.lit(level)))
        dealt.mapInArrow(_pack_task("_size", capacity, level, task_bins * 2, 256), f"_child long, _size long, {added}") \
            .write.parquet(f"{folder}/level{level}")
        merged = spark.read.parquet(f"{folder}/level{level}")
        moves.append(merged.select("_child", F.col("_bin").alias("_parent"), F.col("_at").alias("_shift")))
        loose = merged.where((F.col("_at") == 0) & (F.col("_fill") < capacity - slack)).select("_bin", "_fill")
        before, count = count, loose.count()
        if tasks == 1 or count > 0.98 * before:
            break
    if not moves:
        return placed.select(*items.columns, F.col("_bin").alias("sequence_id"), F.col("_at").alias("offset"))
    final = moves.pop()
    while moves:
        above = final.select(F.col("_child").alias("_parent"), F.col("_parent").alias("_top"), F.col("_shift").alias("_more"))
        final = moves.pop().join(above, "_parent", "left").select(
            "_child", F.coalesce("_top", "_parent").alias("_parent"),
            (F.col("_shift") + F.coalesce("_more", F.lit(0))).alias("_shift"))
    return placed.join(final.withColumnRenamed("_child", "_bin"), "_bin", "left").select(
        *items.columns, F.coalesce("_parent", "_bin").alias("sequence_id"),
        (F.col("_at") + F.coalesce("_shift", F.lit(0))).alias("offset"))


def tokenized_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 1) -> DataFrame:
    """Token ids of each text and the end id, cut into pieces of ``capacity`` tokens where they are more.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit).  A null text is an empty one and has the end id alone.
    """
    width = 4 * capacity

    def run(batches):
        from stratum.llm.tokens import WordTokenizer

        tokenizer, end = WordTokenizer(tokenizer_file), end_id.to_bytes(4, "little")
        for whole in batches:
            for begin in range(0, whole.num_rows, 1000):
                batch, rows, starts, ids = whole.slice(begin, 1000), [], [], []
                for row, text in enumerate(batch.column(1).to_pylist()):
                    encoded = tokenizer.encode(text or "") + end
                    for start in range(0, len(encoded), width):
                        rows.append(row)
                        starts.append(start // 4)
                        ids.append(encoded[start:start + width])
                start = np.array(starts, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(start // capacity, pa.int32()), pa.array(start),
                     pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, piece int, start long, length long, ids binary")


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str, capacity: int = 4096) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its token ids."""
    pieces = tokenized_pieces(read_table(spark, tables_dir, "documents"), tokenizer_path(), capacity)
    return pack(spark, pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "length", capacity)
