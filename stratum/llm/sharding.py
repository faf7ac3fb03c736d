"""Placement of rows on shards through a permutation-filled lookup table.

Each shard has its own preference order over the slots of a table of prime size.  Shards
take turns claiming their next free slot until the table is full, so all shards hold nearly
equally many slots, and when a shard is added or removed few slots change hands.  A row's
key hashes to a slot; the table is broadcast, and its size is a parameter, not the data's.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import read_table


def _numbers(shard: str) -> tuple[int, int]:
    digest = hashlib.blake2b(shard.encode(), digest_size=16).digest()
    return int.from_bytes(digest[:8], "big"), int.from_bytes(digest[8:], "big")


def lookup_table(shards: list[str], size: int = 65_537) -> list[int]:
    """Index of the shard that owns each of ``size`` slots; ``size`` is a prime above the number of shards."""
    if size < 2 or any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError(f"table size {size} is not a prime")
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("shards must be distinct, at least one, and no more than slots")
    table, filled = [-1] * size, 0
    places = [(first % size, step % (size - 1) + 1) for first, step in map(_numbers, shards)]
    place, steps = [p for p, _ in places], [s for _, s in places]
    while True:
        for shard in range(len(shards)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + steps[shard]) % size
            table[place[shard]] = shard
            filled += 1
            if filled == size:
                return table


def place_on_shards(spark: SparkSession, rows: DataFrame, key: str, shards: list[str], size: int = 65_537) -> DataFrame:
    """The key of every row with its ``slot`` and ``shard``.

    Equal keys share a shard; a null key has a slot like any other value.
    """
    table = spark.createDataFrame([(slot, shards[i]) for slot, i in enumerate(lookup_table(shards, size))],
                                  "slot int, shard string")
    slots = rows.select(key, F.pmod(F.xxhash64(key), F.lit(size)).cast("int").alias("slot"))
    return slots.join(F.broadcast(table), "slot").select(key, "slot", "shard")


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 256) -> DataFrame:
    """The shard of every document among ``shards`` equal ones, stable when the number of shards changes."""
    names = [f"shard-{i:05d}" for i in range(shards)]
    return place_on_shards(spark, read_table(spark, tables_dir, "documents"), "doc_id", names)
