"""Relational operators that need more than one DataFrame call.

Single-call operations -- projections, filters, ``IN`` lists, ``LIKE``, ``CASE``, plain
group-by aggregates, sorts -- are Spark's own ``select``, ``where``, ``isin``, ``like``,
``when``, ``groupBy().agg`` and ``orderBy`` and are used directly in the plans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate by column name, keeping duplicates."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """SQL ``UNION``: concatenate by column name and remove duplicate rows."""
    return union_all(*dfs).distinct()


def union_relations(named: Mapping[str, DataFrame], source_column: str = "source_relation") -> DataFrame:
    """Union relations by column name, NULL for missing columns, tagged with their source name."""
    tagged = [df.select(F.lit(name).alias(source_column), "*") for name, df in named.items()]
    out = tagged[0]
    for other in tagged[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Every row tied for the maximum non-NULL value of ``column`` (none if all are NULL).

    The maximum is one row, so it is broadcast and matched by an equi-join.
    """
    top = df.agg(F.max(column).alias("__max"))
    return df.join(F.broadcast(top), F.col(column) == F.col("__max"), "left_semi")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``; planned as a per-partition top-k and one merge."""
    return df.orderBy(*order).limit(k)


def desc_null_largest(c: str) -> Column:
    """Descending with NULL treated as the largest value (first)."""
    return F.col(c).desc_nulls_first()


def asc_null_largest(c: str) -> Column:
    """Ascending with NULL treated as the largest value (last)."""
    return F.col(c).asc_nulls_last()


def share_of_total(df: DataFrame, parent_keys: Sequence[str], value: str, total_alias: str,
                   share_alias: str) -> DataFrame:
    """Add the total of ``value`` per parent group and each row's share of it (NULL for a zero total)."""
    w = Window.partitionBy(*parent_keys)
    return (df.withColumn(total_alias, F.sum(value).over(w))
              .withColumn(share_alias, F.try_divide(F.col(value), F.col(total_alias))))


def join_any_key(left: DataFrame, right: DataFrame, left_key: str, right_candidates: Sequence[str],
                 how: str = "inner") -> DataFrame:
    """Join where ``left_key`` equals any of ``right_candidates`` (once if several match).

    A literal ``OR`` join condition has no equi-join keys and would plan as a nested
    loop; exploding the distinct candidates turns it into one hash-partitioned equi-join.
    """
    exploded = right.withColumn("__candidate", F.explode(F.array_distinct(F.array(*right_candidates))))
    return left.join(exploded, F.col(left_key) == F.col("__candidate"), how).drop("__candidate")


def anti_join_null_safe(df: DataFrame, other: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``df`` with no row of ``other`` equal on ``cols`` (NULLs compare equal)."""
    cond = [df[c].eqNullSafe(other[c]) for c in cols]
    return df.join(other, cond, "left_anti")


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows that survive ``DELETE ... WHERE condition``: rows with a NULL predicate stay."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def filter_by_scalar(df: DataFrame, column: str, scalar: DataFrame, default, op: str = ">") -> DataFrame:
    """Compare a column with an uncorrelated scalar subquery, using ``default`` when it is empty or NULL."""
    bound = F.coalesce(scalar.agg(F.max(scalar.columns[0])).scalar(), F.lit(default))
    c = F.col(column)
    cond = {">": c > bound, ">=": c >= bound, "<": c < bound, "<=": c <= bound, "=": c == bound}[op]
    return df.where(cond)


def add_audit_columns(df: DataFrame, source: str, process: str, run_id: str, as_of) -> DataFrame:
    """Stamp rows with their source system, process id and name, and insert and update times."""
    stamp = F.lit(as_of).cast("timestamp_ntz")
    return df.withColumns({"source_system": F.lit(source), "process_id": F.lit(run_id),
                           "process_name": F.lit(process), "insert_dts": stamp, "update_dts": stamp})


def extract_since(df: DataFrame, ts_col: str, low, high=None) -> DataFrame:
    """Rows strictly after the low watermark (and at or before ``high`` when given)."""
    cond = F.col(ts_col) > F.lit(low).cast("timestamp_ntz")
    if high is not None:
        cond = cond & (F.col(ts_col) <= F.lit(high).cast("timestamp_ntz"))
    return df.where(cond)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows round-robin when the input has fewer partitions than the session's parallelism.

    For CPU-heavy per-row work (text scoring, JSON parsing) over inputs with few splits;
    inputs that already have enough partitions are returned unchanged, so a large scan
    pays no extra shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
