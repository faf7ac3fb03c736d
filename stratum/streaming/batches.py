"""Micro-batch plumbing shared by the streaming jobs.

Each job reads appended files with Structured Streaming; the checkpoint folder holds the
stream position.  ``foreachBatch`` applies one micro-batch: it reads the newest
complete version of its tables from before this batch, writes version ``epoch`` of
them, and only then is the batch recorded as done by the stream.  A crash between the
data write and the progress record replays the same batch, which rewrites the same
version from the same inputs: nothing is lost and nothing is counted twice.  A restart
with no new files runs no batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..session import table_path


def file_stream(spark: SparkSession, source_dir: str, schema: StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files appended to a folder (oldest first)."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def table_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Where to stream a table from: its own folder, or, for a single file, the folder around it and the file's name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return table_path(tables_dir, name), None
    return tables_dir, f"{name}.parquet"


def run_batches(stream: DataFrame, apply_batch: Callable[[DataFrame, int], None], checkpoint_dir: str,
                until_caught_up: bool = True, interval: str = "1 minute", skip_empty: bool = True) -> StreamingQuery:
    """Apply ``apply_batch`` to every non-empty micro-batch.

    Looking whether a batch is empty runs part of its plan; streams with state turn that off
    by ``skip_empty`` and get empty batches too.

    With ``until_caught_up`` the query processes everything available and stops
    (``availableNow``); otherwise it keeps polling at ``interval``.
    """
    def body(batch: DataFrame, epoch: int) -> None:
        if skip_empty and batch.isEmpty():
            return
        apply_batch(batch, epoch)

    writer = stream.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime=interval)
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
    return query
