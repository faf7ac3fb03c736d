"""Run the employee load continuously as payloads land.

The stream position, not a source-time watermark, decides what is new, so payloads that
arrive late are still applied.  History and target are split by employee, and a batch
rewrites only the parts of its employees.  The newest version of an employee counts, by
(source time, payload number, insert time), as in a load over all payloads.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ..plans import employees as E
from ..sources.tables import BucketedTable
from .batches import file_stream, run_batches, table_source


class EmployeePayloadStream:
    def __init__(self, spark: SparkSession, root: str, process: str = E.PROCESS):
        self.spark, self.root, self.process = spark, root.rstrip("/"), process
        history = E.history_rows(E.valid_versions(spark.createDataFrame([], E.PAYLOAD_SCHEMA)))
        self.history = BucketedTable(spark, f"{self.root}/history", ["empid"], history.schema)
        self.target = BucketedTable(spark, f"{self.root}/target", ["employee_id"], E.target_rows(history).schema)

    def apply(self, batch: DataFrame, epoch: int) -> None:
        attempt = uuid.uuid4().hex
        checked_path = f"{self.root}/checked/epoch={epoch:012d}/{attempt}"
        E.checked(batch).write.mode("errorifexists").parquet(checked_path)
        shredded = self.spark.read.parquet(checked_path)
        versions = E.history_rows(E.valid_versions(batch, shredded))
        (E.contract_violations(batch, shredded).write.mode("errorifexists")
         .parquet(f"{self.root}/quarantine/epoch={epoch:012d}/{attempt}"))
        touched = self.history.touched(versions)
        self.history.write(E.history_rows(self.history.read(epoch - 1, touched).unionByName(versions)), touched, epoch)
        self.target.write(E.target_rows(self.history.read(epoch, touched)), touched, epoch)
        now = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
        ledger = [(str(epoch), now, self.process, now, None, None, "Success", None, now)]
        (self.spark.createDataFrame(ledger, E.LEDGER_SCHEMA).coalesce(1).write.mode("errorifexists")
         .parquet(f"{self.root}/ledger/epoch={epoch:012d}-{attempt}"))

    def run(self, source_dir: str, glob: str | None = None, max_files_per_trigger: int | None = None,
            until_caught_up: bool = True):
        stream = file_stream(self.spark, source_dir, E.PAYLOAD_SCHEMA, glob, max_files_per_trigger)
        return run_batches(stream, self.apply, f"{self.root}/_checkpoint", until_caught_up)

    def current(self) -> DataFrame:
        return self.target.read().select(*E.TARGET_COLUMNS)


def employee_payload_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..session import work_dir
    job = EmployeePayloadStream(spark, work_dir(spark, "employee_stream"))
    job.run(*table_source(spark, tables_dir, "employee_payloads"))
    return job.current()
