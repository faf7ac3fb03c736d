"""Window operators that stay parallel.

A window with no ``PARTITION BY`` moves every row into one task.  The operators here
produce the same numbers while keeping the work spread over many tasks:

* :func:`global_row_number` range-partitions rows on the sort keys, counts the rows of
  each range (one small row per range), turns those counts into offsets with a window
  over that small table, and adds each offset to a row number inside its range.
* :func:`split_running_total` does the same for sums per key, so a key that holds most of
  the rows still runs in many tasks.
* :func:`moving_average` cuts the numbered rows into blocks, copies the last ``n - 1``
  rows of each block into the next one, and evaluates the frame per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

_RANGE = "__range_id"


def _sort_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def global_row_number(df: DataFrame, order: Sequence[str | Column], alias: str = "row_number",
                      ranges: int | None = None) -> DataFrame:
    """``ROW_NUMBER() OVER (ORDER BY order)`` over the whole input, computed in parallel.

    Rows are range-partitioned on the sort keys (balanced by sampling, so a skewed
    leading key still splits on the later keys) and sorted inside each range.  Each
    row's position inside its range comes from ``monotonically_increasing_id`` (the
    record number sits in its lower 33 bits), and the offset of a range is the number of
    rows in all earlier ranges, from a small table of one row per range.  Rows that tie
    on every key may be numbered in either order, exactly as with the plain window.

    The range bounds are sampled and the positions depend on row order, so the ranged
    rows are written once with a reliable checkpoint (in the shared checkpoint folder)
    and both the counts and the numbering read them; no further shuffle of the rows is
    needed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sort_cols = _sort_columns(order)
    n_ranges = int(ranges or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_ranges, *sort_cols).sortWithinPartitions(*sort_cols)
              .withColumn(_RANGE, F.spark_partition_id())
              .withColumn("__local", F.monotonically_increasing_id()
                          - F.shiftleft(F.col(_RANGE).cast("bigint"), 33) + F.lit(1))
              .checkpoint(eager=True))
    counts = ranged.groupBy(_RANGE).agg(F.max("__local").alias("__n"))
    # One row per range: the offset is the number of rows in all earlier ranges.
    offsets = counts.select(
        _RANGE,
        (F.sum("__n").over(Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    ).fillna(0, subset=["__offset"])
    return (ranged.join(F.broadcast(offsets), _RANGE)
            .withColumn(alias, F.col("__offset") + F.col("__local"))
            .drop(_RANGE, "__offset", "__local"))


def moving_average(df: DataFrame, order: Sequence[str | Column], value: str, n: int, alias: str,
                   block_rows: int = 1 << 20) -> DataFrame:
    """Mean of ``value`` over each row and the ``n - 1`` rows before it in ``order``.

    NULL values are skipped; the mean is NULL when every value in the frame is NULL.
    Rows are numbered with :func:`global_row_number`, cut into blocks of ``block_rows``
    (at least ``n``), and the last ``n - 1`` rows of each block are copied into the next
    block so that each block sees its whole frame.  The copies are dropped afterwards.
    """
    if n < 1:
        raise ValueError("the frame must hold at least one row")
    block_rows = max(block_rows, n)
    numbered = global_row_number(df, order, alias="__g")
    block = F.floor((F.col("__g") - 1) / block_rows)
    position = (F.col("__g") - 1) % block_rows
    own = numbered.withColumn("__block", block).withColumn("__copy", F.lit(False))
    carried = (numbered.where(position >= block_rows - (n - 1))
               .withColumn("__block", block + 1).withColumn("__copy", F.lit(True)))
    frame = Window.partitionBy("__block").orderBy("__g").rowsBetween(-(n - 1), 0)
    return (own.unionByName(carried)
            .withColumn(alias, F.avg(value).over(frame))
            .where(~F.col("__copy"))
            .drop("__g", "__block", "__copy"))


def running_total(df: DataFrame, keys: Sequence[str], order: str, value: str, alias: str) -> DataFrame:
    """Cumulative sum per key with the SQL default frame: all rows up to and tied with this one."""
    w = (Window.partitionBy(*keys).orderBy(order)
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(alias, F.sum(value).over(w))


def split_running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, alias: str,
                        ranges: int | None = None) -> DataFrame:
    """:func:`running_total` for keys of any size: the rows of one key may be spread over many tasks.

    Rows are range-partitioned on the keys and the order, so at most one key runs on from one
    range into the next.  Each range sums its own rows, and that one key adds what the earlier
    ranges hold of it, from a table of at most one row per range.  The range bounds are sampled,
    so the ranged rows are written once with a reliable checkpoint.  NULL is a key like any other.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n_ranges = int(ranges or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_ranges, *keys, *order).withColumn(_RANGE, F.spark_partition_id())
              .checkpoint(eager=True))
    earlier = Window.partitionBy(*keys).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy(*keys, _RANGE).agg(F.sum(value).alias("__sum"))
               .select(F.col(_RANGE).alias("__r"), *[F.col(k).alias(f"__k_{i}") for i, k in enumerate(keys)],
                       F.sum("__sum").over(earlier).alias("__carried"))
               .where(F.col("__carried").isNotNull()))
    same = F.col(_RANGE) == F.col("__r")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"__k_{i}"))
    own = F.sum(value).over(Window.partitionBy(_RANGE, *keys).orderBy(*order)
                            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (ranged.withColumn("__own", own).join(F.broadcast(carried), same, "left")
            .withColumn(alias, F.coalesce(F.col("__own") + F.col("__carried"), "__own", "__carried"))
            .select(*df.columns, alias))


def with_ranks(counts: DataFrame, keys: Sequence[str], value: str, n: str = "n") -> DataFrame:
    """Add to rows counted per key and distinct ``value`` the last rank that the value has and the key's ``n_rows``.

    The value at rank r of a key is its smallest one whose ``last_rank`` is at least r.
    """
    ranked = split_running_total(counts, keys, [value], n, "last_rank")
    totals = ranked.groupBy(*[F.col(k).alias(f"__t_{i}") for i, k in enumerate(keys)]).agg(F.max("last_rank").alias("n_rows"))
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"__t_{i}"))
    return ranked.join(totals, same).select(*ranked.columns, "n_rows")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (``QUALIFY ROW_NUMBER() = 1``).

    Spark plans the row-number filter as a per-partition group limit before the shuffle,
    so hot keys are cut down map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
