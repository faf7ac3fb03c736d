"""Data-quality checks that return violations: an empty result means the check passes.

Each check is one pass over its table; summaries over many columns are computed with a
single aggregate of conditional counts instead of one query per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECK_COLUMNS = ["source_table", "column_name", "test", "failures", "passed"]


def check_not_null(df: DataFrame, cols: Sequence[str], failed_alias: str = "failed_columns") -> DataFrame:
    """Rows where at least one of ``cols`` is NULL, with the names of the NULL ones (comma-separated)."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    names = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return df.where(any_null).withColumn(failed_alias, names)


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` that occur in more than one row, with their counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1).withColumnRenamed(col, "unique_field"))


def not_null_summary(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """One row per column: number of NULLs, in a single aggregate over the table."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return (counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, failures)")
            .select(F.lit(table).alias("source_table"), "column_name", F.lit("not_null").alias("test"),
                    F.col("failures").cast("bigint").alias("failures"))
            .withColumn("passed", F.col("failures") == 0))


def unique_summary(df: DataFrame, table: str, col: str) -> DataFrame:
    """One row: number of distinct non-NULL values of ``col`` that repeat."""
    repeated = check_unique(df, col).agg(F.count(F.lit(1)).alias("failures"))
    return repeated.select(F.lit(table).alias("source_table"), F.lit(col).alias("column_name"),
                           F.lit("unique").alias("test"), F.col("failures").cast("bigint").alias("failures"),
                           (F.col("failures") == 0).alias("passed"))


def source_checks(tables: Mapping[str, DataFrame], not_null: Mapping[str, Sequence[str]],
                  unique: Mapping[str, Sequence[str]]) -> DataFrame:
    """Run declared not-null and unique checks over named tables, one result row per check."""
    parts = [not_null_summary(tables[t], t, cols) for t, cols in not_null.items()]
    parts += [unique_summary(tables[t], t, c) for t, cols in unique.items() for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*CHECK_COLUMNS)


def check_contract(df: DataFrame, rules: Mapping[str, object], keys: Sequence[str]) -> DataFrame:
    """One row per (input row, broken rule) for named boolean rule columns that are true when broken."""
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    return (df.select(*keys, F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("rule")))
