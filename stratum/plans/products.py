"""Product catalog dimensions from a change log of batches.

The feed holds one full load (batch 0) and later change batches.  Deletes are ignored by
the dimension merges (the source merge has no delete branch); within a batch only the
newest row of a product counts.

Two ways to reach the same dimension:

* batch by batch, with :func:`stratum.operators.changes.scd1_merge` and
  :func:`~stratum.operators.changes.scd2_merge`;
* in one pass over the whole log, or over that of some products, as the streaming job does
  (:func:`scd1_replay`, :func:`scd2_replay`): after a
  key's change ``k`` the active price always equals that change's price, so a new
  version opens exactly when a change's price differs from the previous change's.  The
  replay is then a window per product over its changes, with no loop over batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.changes import diff_snapshots, restore_rows, snapshot
from ..operators.windows import latest_per_key
from ..session import read_table, work_dir
from ..sources.tables import overwrite_table, read_stored

KEY = "productid"
ATTRIBUTES = ["productname", "category", "price", "stockquantity", "supplier", "rating"]
VERSIONED = ["price"]
OVERWRITTEN = ["category"]

SCD1_COLUMNS = [KEY, *ATTRIBUTES, "last_updated_at"]
SCD2_COLUMNS = [KEY, *ATTRIBUTES, "is_active", "start_date", "end_date", "last_updated_at"]


def tie_order() -> list[Column]:
    """Newest first; remaining ties by the greatest (category, price, stock, rating), NULL lowest.

    Rows still tied are ordered by name, supplier and operation as well, so that the
    choice -- and with it every rerun and replay -- is deterministic.
    """
    return [F.col("changed_at").desc(), F.col("category").desc_nulls_last(), F.col("price").desc_nulls_last(),
            F.col("stockquantity").desc_nulls_last(), F.col("rating").desc_nulls_last(),
            F.col("productname").desc_nulls_last(), F.col("supplier").desc_nulls_last(), F.col("op").desc_nulls_last()]


def batch_changes(feed: DataFrame) -> DataFrame:
    """Upserts of the feed: deletes dropped, one newest row per (batch, product)."""
    return latest_per_key(feed.where(~F.col("op").eqNullSafe(F.lit("D"))), ["batch_id", KEY], tie_order())


def catalog_snapshot(feed: DataFrame, batch: int) -> DataFrame:
    """The catalog as of ``batch``: newest row per product up to it, products last deleted removed."""
    return snapshot(feed, [KEY], [F.col("batch_id").desc(), *tie_order()], "batch_id", batch)


def scd1_replay(feed: DataFrame) -> DataFrame:
    """Type 1 dimension after applying every batch in order (one window pass)."""
    changes = batch_changes(feed)
    w = Window.partitionBy(KEY).orderBy("batch_id")
    changed = F.lit(False)
    for c in ATTRIBUTES:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    stamped = changes.withColumn("__stamp", F.when(F.lag("batch_id").over(w).isNull() | changed, F.col("changed_at")))
    last = Window.partitionBy(KEY).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = stamped.withColumn("last_updated_at", F.last("__stamp", ignorenulls=True).over(last))
    return latest_per_key(carried, [KEY], [F.col("batch_id").desc()]).select(*SCD1_COLUMNS)


def scd2_replay(feed: DataFrame) -> DataFrame:
    """Hybrid type 2 dimension after applying every batch in order (one window pass per product).

    A version opens at a key's first change and at every change whose price differs
    null-safely from the previous change.  Within a version, a change with a different
    category overwrites the category and restamps ``last_updated_at``; other attribute
    changes are ignored.  A version closes at the next version's opening time.
    """
    changes = batch_changes(feed)
    w = Window.partitionBy(KEY).orderBy("batch_id")
    opens = F.lag("batch_id").over(w).isNull() | ~F.col("price").eqNullSafe(F.lag("price").over(w))
    marked = changes.withColumn("__open", opens)
    marked = marked.withColumn("__version", F.sum(F.col("__open").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    in_version = Window.partitionBy(KEY, "__version").orderBy("batch_id")
    cat_changed = ~F.col("category").eqNullSafe(F.lag("category").over(in_version))
    marked = marked.withColumn("__cat_stamp", F.when(F.col("__open") | cat_changed, F.col("changed_at")))
    versions = (marked.groupBy(KEY, "__version")
                .agg(F.min_by(F.struct(*[c for c in ATTRIBUTES if c != "category"]), "batch_id").alias("__first"),
                     F.max_by("category", "batch_id").alias("category"),
                     F.min_by("changed_at", "batch_id").alias("start_date"),
                     F.max_by("__cat_stamp", F.when(F.col("__cat_stamp").isNotNull(), F.col("batch_id"))).alias("__last_cat")))
    nxt = Window.partitionBy(KEY).orderBy("__version")
    out = (versions.withColumn("end_date", F.lead("start_date").over(nxt))
           .withColumn("is_active", F.col("end_date").isNull())
           .withColumn("last_updated_at", F.coalesce(F.col("end_date"), F.col("__last_cat"))))
    return out.select(KEY, *[F.col(f"__first.{c}").alias(c) if c != "category" else F.col("category")
                             for c in ATTRIBUTES], "is_active", "start_date", "end_date",
                      "last_updated_at").select(*SCD2_COLUMNS)


def product_snapshot_diff(feed: DataFrame, old: int = 4, new: int = 10) -> DataFrame:
    """Products inserted, deleted or updated between the snapshots at two batches."""
    return diff_snapshots(catalog_snapshot(feed, old), catalog_snapshot(feed, new), [KEY], ATTRIBUTES)


def product_state_before(feed: DataFrame, batch: int = 6) -> DataFrame:
    """The catalog just before ``batch``, with the change time of each row's defining change."""
    return catalog_snapshot(feed, batch - 1).select(KEY, *ATTRIBUTES, "changed_at")


def product_restore_deleted(feed: DataFrame, batch: int = 6) -> DataFrame:
    """Current catalog plus products deleted from ``batch`` on, put back from just before it."""
    current = catalog_snapshot(feed, 2 ** 62).select(KEY, *ATTRIBUTES, "changed_at")
    return restore_rows(current, product_state_before(feed, batch), [KEY])


# ---------------------------------------------------------------- jobs over a tables folder

def _feed(spark, tables_dir):
    return read_table(spark, tables_dir, "product_feed")


def product_scd1_replay_job(spark, tables_dir):
    return scd1_replay(_feed(spark, tables_dir))


def product_scd2_replay_job(spark, tables_dir):
    return scd2_replay(_feed(spark, tables_dir))


def product_snapshot_diff_job(spark, tables_dir):
    return product_snapshot_diff(_feed(spark, tables_dir))


def product_state_before_job(spark, tables_dir):
    return product_state_before(_feed(spark, tables_dir))


def product_restore_deleted_job(spark, tables_dir):
    out = f"{work_dir(spark, 'product_restore')}/products_restored"
    overwrite_table(product_restore_deleted(_feed(spark, tables_dir)), out)
    return read_stored(spark, out)
