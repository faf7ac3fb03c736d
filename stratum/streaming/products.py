"""Keep the product dimensions current as change batches land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from ..plans import products as P
from ..sources.tables import LayeredTable, VersionedTable
from .batches import file_stream, run_batches, table_source

FEED_SCHEMA = StructType([
    StructField("productid", StringType()), StructField("productname", StringType()),
    StructField("category", StringType()), StructField("price", DoubleType()),
    StructField("stockquantity", DoubleType()), StructField("supplier", StringType()),
    StructField("rating", DoubleType()), StructField("op", StringType()), StructField("batch_id", LongType()),
    StructField("changed_at", TimestampNTZType())])

_ATTR_FIELDS = [f for f in FEED_SCHEMA.fields if f.name in P.ATTRIBUTES]
SCD1_SCHEMA = StructType([FEED_SCHEMA["productid"], *_ATTR_FIELDS, StructField("last_updated_at", TimestampNTZType())])
SCD2_SCHEMA = StructType([FEED_SCHEMA["productid"], *_ATTR_FIELDS, StructField("is_active", BooleanType()),
                          StructField("start_date", TimestampNTZType()), StructField("end_date", TimestampNTZType()),
                          StructField("last_updated_at", TimestampNTZType())])
BROADCAST_CHANGES = 1_000_000


class ProductDimensionStream:
    """Keep a type 1 (``kind="scd1"``) or hybrid type 2 dimension current with a landed change log.

    Changes count in the order of their ``batch_id``, whatever order their files arrive in, and
    a change batch may be split over files; a replayed micro-batch gives the same dimension.
    A micro-batch writes its changes and the products that they touch, nothing else.
    """

    def __init__(self, spark: SparkSession, root: str, kind: str = "scd1"):
        if kind not in ("scd1", "scd2"):
            raise ValueError(kind)
        self.spark, self.root, self.kind = spark, root.rstrip("/"), kind
        self.schema = SCD1_SCHEMA if kind == "scd1" else SCD2_SCHEMA
        self.table = LayeredTable(spark, f"{self.root}/dimension", [P.KEY], self.schema)
        self.log = VersionedTable(spark, f"{self.root}/changes")

    def apply(self, batch: DataFrame, epoch: int) -> None:
        """Add the changes to the log, and rebuild the products that they touch from it."""
        self.log.write(batch.select(*FEED_SCHEMA.names), epoch)
        replay = P.scd1_replay if self.kind == "scd1" else P.scd2_replay
        self.table.write(replay(self._changes_so_far(epoch)), epoch)

    def _changes_so_far(self, epoch: int) -> DataFrame:
        """All changes up to a micro-batch of the products that it touches."""
        added = self.log.read(epoch)
        touched = added.select(F.col(P.KEY).alias("touched")).distinct()
        if added.count() <= BROADCAST_CHANGES:  # else every micro-batch would shuffle the whole log, which only grows
            touched = F.broadcast(touched)
        return self.log.read_upto(epoch, FEED_SCHEMA).join(touched, F.col(P.KEY).eqNullSafe(F.col("touched")), "left_semi")

    def run(self, source_dir: str, glob: str | None = None, max_files_per_trigger: int | None = 1,
            until_caught_up: bool = True):
        stream = file_stream(self.spark, source_dir, FEED_SCHEMA, glob, max_files_per_trigger)
        return run_batches(stream, self.apply, f"{self.root}/_checkpoint", until_caught_up)

    def current(self) -> DataFrame:
        return self.table.read()


def product_scd1_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..session import work_dir
    job = ProductDimensionStream(spark, work_dir(spark, "product_scd1_stream"), "scd1")
    job.run(*table_source(spark, tables_dir, "product_feed"))
    return job.current()


def product_scd2_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..session import work_dir
    job = ProductDimensionStream(spark, work_dir(spark, "product_scd2_stream"), "scd2")
    job.run(*table_source(spark, tables_dir, "product_feed"))
    return job.current()
