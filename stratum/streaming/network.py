"""Keep error rates per receiving host current while the network log streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from ..functions.scalar import truncate_time
from ..session import stored, work_dir
from ..sources.tables import BucketedTable
from .batches import file_stream, run_batches, table_source

LOG_SCHEMA = StructType([StructField("log_id", LongType()), StructField("logged_at", TimestampNTZType()),
                         *[StructField(c, StringType()) for c in ("sender_ip", "receiver_ip", "error_message")]])
_COUNTS = ["lines", "failed_lines", "senders"]
RATE_SCHEMA = StructType([StructField("receiver_ip", StringType()), StructField("hour", TimestampNTZType()),
                          *[StructField(c, LongType()) for c in _COUNTS]])


class ReceiverErrorStream:
    """Lines, failed lines and distinct senders per receiver and hour, exact however late or often a line arrives.

    The stream's state remembers the lines seen and the senders of each receiver and hour, so a
    batch brings only new ones, which are added to the stored counts of the hours it touches.
    That state grows with the log: on a large one, use Spark's RocksDB state store.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.table = BucketedTable(spark, f"{self.root}/rates", ["hour"], RATE_SCHEMA)

    def apply(self, new: DataFrame, epoch: int) -> None:
        """Add the counts of a batch; applying it again under its number gives the same table."""
        total = lambda rows: rows.groupBy("receiver_ip", "hour").agg(*[F.sum(c).alias(c) for c in _COUNTS])
        added = stored(self.spark, total(new), "receiver_errors", "added")
        touched = self.table.touched(added)
        if touched:
            self.table.write(total(self.table.read(epoch - 1, touched).unionByName(added)), touched, epoch)

    def run(self, source_dir: str, glob: str | None = None, max_files_per_trigger: int | None = None,
            until_caught_up: bool = True):
        log = file_stream(self.spark, source_dir, LOG_SCHEMA, glob, max_files_per_trigger).withColumn("hour", truncate_time("hour", "logged_at"))
        count = lambda *values: [F.lit(v).cast("long").alias(c) if isinstance(v, int) else v.cast("long").alias(c) for v, c in zip(values, _COUNTS)]
        lines = log.dropDuplicates(["log_id"]).select("receiver_ip", "hour", *count(1, F.col("error_message").isNotNull(), 0))
        senders = (log.where(F.col("sender_ip").isNotNull()).dropDuplicates(["receiver_ip", "hour", "sender_ip"])
                   .select("receiver_ip", "hour", *count(0, 0, 1)))
        return run_batches(lines.unionByName(senders), self.apply, f"{self.root}/_checkpoint", until_caught_up, skip_empty=False)

    def current(self) -> DataFrame:
        share = F.col("failed_lines") / F.col("lines")
        return self.table.read().select("receiver_ip", "hour", "lines", "failed_lines", share.alias("failed_share"), "senders")


def receiver_errors_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = ReceiverErrorStream(spark, work_dir(spark, "receiver_errors_stream"))
    job.run(*table_source(spark, tables_dir, "network_log"))
    return job.current()
