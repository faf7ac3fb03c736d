"""Incremental load of raw employee JSON payloads into a history table and a current-employee table.

One run:

1. open a ledger row (status ``Running``) whose low watermark is the high watermark of
   the process's last successful run (1900-01-01 if none) and whose high is ``as_of``;
2. stop early if the source holds no rows;
3. parse each payload leniently (strict JSON, retried after dropping trailing commas),
   check it against the history table's contract and quarantine the violations;
4. keep payloads whose ``lastModified`` is strictly after the low watermark (later
   payloads with an older source time are skipped; :func:`late_payloads` lists them);
5. hash each version, keep one row per (employee, hash) in the history, and upsert the
   newest version of each employee into the target, keeping its first insert time;
6. append ``Success`` to the ledger last, or ``Failed`` with the reason.

Every run writes its tables under its own run folder and the ledger names the run, so a
run that fails between writes leaves nothing that a rerun would read.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType, TimestampNTZType

from ..functions.documents import extract_path, parse_lenient
from ..functions.scalar import as_timestamp, integer_from_text, is_integer_text, row_hash
from ..operators.changes import upsert
from ..operators.relational import add_audit_columns, extract_since, spread
from ..operators.windows import latest_per_key
from ..session import read_table, stored, work_dir
from ..sources.tables import BucketedTable

PROCESS = "EMPLOYEE_SRC_TO_TGT"
SOURCE_SYSTEM = "HR_PAYLOADS"
DEFAULT_AS_OF = datetime(2024, 7, 1)
DEFAULT_LOW = datetime(1900, 1, 1)
DEFAULT_LATE_LOW = datetime(2024, 3, 1)

HISTORY_COLUMNS = ["empid", "name", "age", "gender", "location", "date", "record_timestamp", "record_status",
                   "md5_hash"]
TARGET_COLUMNS = ["employee_id", "employee_name", "employee_age", "employee_gender", "employee_location", "date",
                  "record_timestamp", "record_status", "md5_hash"]
AUDIT_COLUMNS = ["source_system", "process_id", "process_name", "payload_number", "source_insert_dts", "insert_dts",
                 "update_dts"]

LEDGER_SCHEMA = StructType([
    StructField("session_id", StringType()), StructField("process_start_datetime", TimestampNTZType()),
    StructField("process_name", StringType()), StructField("process_end_datetime", TimestampNTZType()),
    StructField("low_watermark_datetime", TimestampNTZType()),
    StructField("high_watermark_datetime", TimestampNTZType()), StructField("status", StringType()),
    StructField("failure_reason", StringType()), StructField("insert_dts", TimestampNTZType())])

PAYLOAD_SCHEMA = StructType([StructField("json_payload", StringType()),
                             StructField("payload_number", DecimalType(10, 0)),
                             StructField("insert_dts", TimestampNTZType())])


def shred(payloads: DataFrame) -> DataFrame:
    """Parse payloads leniently and pull the employee fields out as text (untrimmed)."""
    # As a generator's output the document is parsed once; a filter on a field would repeat a plain column's parse.
    doc = F.explode(F.array(parse_lenient("json_payload")))
    parsed = payloads.select("payload_number", "insert_dts", doc.alias("doc"))
    fields = {"emp_id": "$.data.empId", "name": "$.data.name", "age": "$.data.age", "gender": "$.data.gender",
              "location": "$.data.location", "date_text": "$.data.date", "status": "$.metadata.status",
              "last_modified_text": "$.metadata.lastModified"}
    return parsed.select("payload_number", "insert_dts", "doc",
                         *[extract_path("doc", p, "string").alias(n) for n, p in fields.items()],
                         extract_path("doc", "$.metadata.lastModified", "timestamp_ntz").alias("last_modified"))


_ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"


def contract_rules() -> dict[str, Column]:
    """Broken-rule conditions of the history table's contract, over :func:`shred` output."""
    parsed = F.col("doc").isNotNull()
    return {
        "unparsable": ~parsed,
        "empid_missing": parsed & F.col("emp_id").isNull(),
        "empid_not_integer": parsed & F.col("emp_id").isNotNull() & integer_from_text("emp_id").isNull(),
        "age_not_integer": parsed & (F.col("age").isNull() | ~is_integer_text("age")),
        "name_missing": parsed & F.col("name").isNull(),
        "gender_missing": parsed & F.col("gender").isNull(),
        "location_missing": parsed & F.col("location").isNull(),
        "date_invalid": parsed & F.col("date_text").isNotNull()
                        & (~F.col("date_text").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
                           | F.try_to_date("date_text", "yyyy-MM-dd").isNull()),
        "last_modified_invalid": parsed & (F.col("last_modified").isNull() | ~F.coalesce(
            F.trim("last_modified_text").rlike(_ISO_TIMESTAMP), F.lit(False))),
    }


def checked(payloads: DataFrame) -> DataFrame:
    """Shredded payloads with the list of rules each breaks (the parse runs once per payload)."""
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in contract_rules().items()])
    return shred(payloads).select("*", F.explode(F.array(F.filter(flags, lambda x: x.isNotNull()))).alias("broken")).drop("doc")


def contract_violations(payloads: DataFrame, shredded: DataFrame | None = None) -> DataFrame:
    """One row per (payload, broken rule)."""
    s = shredded if shredded is not None else checked(payloads)
    return s.select("payload_number", "insert_dts", F.explode("broken").alias("rule"))


def valid_versions(payloads: DataFrame, shredded: DataFrame | None = None) -> DataFrame:
    """Payloads that break no rule, typed as history rows with their hash (one row per payload)."""
    s = shredded if shredded is not None else checked(payloads)
    ok = s.where(F.size("broken") == 0)
    return ok.select(
        integer_from_text("emp_id").alias("empid"), "name", integer_from_text("age").alias("age"), "gender",
        "location", F.to_date("date_text").alias("date"), F.col("last_modified").alias("record_timestamp"),
        F.col("status").alias("record_status"),
        row_hash(["emp_id", "name", "age", "gender", "location"]).alias("md5_hash"),
        "payload_number", F.col("insert_dts").alias("source_insert_dts"))


def version_order() -> list[Column]:
    return [F.col("record_timestamp").desc(), F.col("payload_number").desc(), F.col("source_insert_dts").desc()]


def history_rows(versions: DataFrame) -> DataFrame:
    """One row per (employee, hash): the newest payload of that version."""
    return latest_per_key(versions, ["empid", "md5_hash"], version_order())


def target_rows(history: DataFrame) -> DataFrame:
    """One row per employee: its newest history version."""
    newest = latest_per_key(history, ["empid"], version_order())
    return newest.select(
        F.col("empid").alias("employee_id"), F.col("name").alias("employee_name"),
        F.col("age").alias("employee_age"), F.col("gender").alias("employee_gender"),
        F.col("location").alias("employee_location"), "date", "record_timestamp", "record_status", "md5_hash",
        "payload_number", "source_insert_dts")


def headcount_by_month(versions: DataFrame) -> DataFrame:
    """Employees per location at every month's end, with who joined, moved in and moved away.

    ``versions`` are valid payloads.  Only an employee's last location of a month counts, and only
    changes are summed per month and location; the headcount is their running sum.
    """
    newest = F.max(F.struct("record_timestamp", "payload_number", "source_insert_dts", F.lower(F.trim("location")).alias("location")))
    placed = (versions.groupBy("empid", F.to_date(F.date_trunc("month", "record_timestamp")).alias("month"))
              .agg(newest["location"].alias("location")))
    placed = stored(versions.sparkSession, placed, "headcount_by_month", "placed")  # read twice, and parsing payloads is the bulk of the work
    placed = placed.withColumn("before", F.lag("location").over(Window.partitionBy("empid").orderBy("month")))
    new, moved = F.col("before").isNull(), F.col("before") != F.col("location")
    change = lambda place, joined, came, left: F.struct(
        F.col(place).alias("location"), joined.cast("long").alias("joined"), came.cast("long").alias("moved_in"), left.cast("long").alias("moved_out"))
    no, yes = F.lit(False), F.lit(True)
    changes = (placed.where(new | moved)
               .select("month", F.inline(F.when(new, F.array(change("location", yes, no, no)))
                                         .otherwise(F.array(change("location", no, yes, no), change("before", no, no, yes)))))
               .groupBy("location", "month").agg(*[F.sum(c).alias(c) for c in ("joined", "moved_in", "moved_out")]))
    last = placed.agg(F.max("month")).scalar()
    months = (changes.groupBy("location").agg(F.min("month").alias("first")).withColumn("last", last)
              .select("location", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month")))
    gained = F.col("joined") + F.col("moved_in") - F.col("moved_out")
    return (months.join(changes, ["location", "month"], "left").fillna(0, ["joined", "moved_in", "moved_out"])
            .withColumn("employees", F.sum(gained).over(Window.partitionBy("location").orderBy("month")))
            .where((F.col("employees") > 0) | (F.col("employees") - gained > 0))
            .select("month", "location", "employees", "joined", "moved_in", "moved_out"))


def late_payloads(payloads: DataFrame, low: datetime = DEFAULT_LATE_LOW) -> DataFrame:
    """Payloads landed after a run's watermark whose source time is at or before it."""
    s = shred(payloads).where(F.col("doc").isNotNull())
    return (s.where((F.col("insert_dts") > as_timestamp(low)) & (F.col("last_modified") <= as_timestamp(low)))
            .select("payload_number", "insert_dts", integer_from_text("emp_id").alias("employee_id"),
                    F.col("last_modified")))


class EmployeeLoad:
    """The employee load's state folder: ledger, quarantine, and the history and target tables.

    Both tables are split by employee, and a run writes only the parts whose employees it
    brings.  They count as loaded from the moment that the target's new version is complete;
    what a stopped run wrote before is never read.
    """

    def __init__(self, spark: SparkSession, root: str, process: str = PROCESS):
        self.spark, self.root, self.process = spark, root.rstrip("/"), process
        history = history_rows(valid_versions(spark.createDataFrame([], PAYLOAD_SCHEMA)))
        self._history = BucketedTable(spark, f"{self.root}/history", ["empid"], history.schema)
        target = add_audit_columns(target_rows(history), SOURCE_SYSTEM, process, "", DEFAULT_AS_OF)
        self._target = BucketedTable(spark, f"{self.root}/target", ["employee_id"], target.schema)

    # ledger -------------------------------------------------------------
    def ledger(self) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.root}/ledger")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def _record(self, run_id: str, status: str, start: datetime, low: datetime, high: datetime,
                reason: str | None = None) -> None:
        now = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
        row = [(run_id, start, self.process, now if status != "Running" else None, low, high, status, reason, now)]
        (self.spark.createDataFrame(row, LEDGER_SCHEMA).coalesce(1)
         .write.mode("errorifexists").parquet(f"{self.root}/ledger/run={run_id}-{status.lower()}-{uuid.uuid4().hex}"))

    def last_success(self) -> DataFrame:
        """The newest successful run of the process (at most one row)."""
        ok = self.ledger().where((F.col("process_name") == self.process) & (F.col("status") == "Success"))
        return latest_per_key(ok, ["process_name"], [F.col("high_watermark_datetime").desc(),
                                                     F.col("insert_dts").desc()])

    def low_watermark(self) -> datetime:
        row = self.last_success().select("high_watermark_datetime").first()
        return row[0] if row is not None else DEFAULT_LOW

    def history(self) -> DataFrame | None:
        version = self._target.versions.latest()
        return None if version is None else self._history.read(version)

    def target(self) -> DataFrame | None:
        return None if self._target.versions.latest() is None else self._target.read()

    # one run ------------------------------------------------------------
    def run(self, payloads: DataFrame, as_of: datetime = DEFAULT_AS_OF, watermark: bool = True,
            fail_after_history: bool = False) -> DataFrame | None:
        """Run one incremental load; returns the target table (None if the source was empty).

        Every run, a rerun included, writes a new version of the tables it changes.
        """
        run_id = uuid.uuid4().hex
        low = self.low_watermark() if watermark else DEFAULT_LOW
        start = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
        self._record(run_id, "Running", start, low, as_of)
        try:
            if payloads.isEmpty():
                self._record(run_id, "Empty", start, low, low)
                return None
            out = f"{self.root}/runs/{run_id}"
            checked(payloads).write.mode("errorifexists").parquet(f"{out}/checked")
            shredded = self.spark.read.parquet(f"{out}/checked")
            contract_violations(payloads, shredded).write.mode("errorifexists").parquet(f"{out}/quarantine")
            versions = valid_versions(payloads, shredded)
            if watermark:
                versions = extract_since(versions, "record_timestamp", low)
            done, begun = self._target.versions.latest(), self._history.versions.latest()
            base, version = -1 if done is None else done, 0 if begun is None else begun + 1
            touched = self._history.touched(versions)
            history = history_rows(self._history.read(base, touched).unionByName(versions))
            self._history.write(history, touched, version, base)
            if fail_after_history:
                raise RuntimeError("load stopped between the history and target writes")
            # Other employees of the same parts keep their rows, audit columns included.
            loaded = versions.select("empid").distinct()
            history = self._history.read(version, touched)
            current = history.join(loaded, history["empid"].eqNullSafe(loaded["empid"]), "left_semi")
            audited = add_audit_columns(target_rows(current), SOURCE_SYSTEM, self.process, run_id, as_of)
            prior = self._target.read(base, touched)
            merged = upsert(prior.select(*audited.columns), audited, ["employee_id"])
            first_insert = prior.select("employee_id", F.col("insert_dts").alias("__first"))
            merged = (merged.join(first_insert, "employee_id", "left")
                      .withColumn("insert_dts", F.coalesce("__first", "insert_dts")).drop("__first"))
            self._target.write(merged, touched, version, base)
            self._record(run_id, "Success", start, low, as_of)
            return self._target.read(version)
        except Exception as exc:
            self._record(run_id, "Failed", start, low, as_of, str(exc))
            raise


def load_windows(ledger: DataFrame, processes: DataFrame, as_of: datetime) -> DataFrame:
    """The next run of each process: from the high watermark of the successful run that ended last
    (1900-01-01 if none did) up to ``as_of``, with the status ``Running``."""
    end = F.when(F.col("status") == "Success", F.struct("process_end_datetime", "high_watermark_datetime"))
    runs = ledger.select("process_name", end.alias("run"))
    last = (runs.union(processes.select("process_name", F.lit(None).cast(runs.schema["run"].dataType)))
            .groupBy("process_name").agg(F.max("run").alias("run")))
    return last.select("process_name", F.coalesce("run.high_watermark_datetime", as_timestamp(DEFAULT_LOW)).alias("low_watermark_datetime"),
                       as_timestamp(as_of).alias("high_watermark_datetime"), as_timestamp(as_of).alias("process_start_datetime"),
                       F.lit("Running").alias("status"))


def open_load_windows(spark: SparkSession, ledger_path: str, as_of: datetime) -> DataFrame:
    """Open the next run of every process of a stored ledger, append the runs to it and return them."""
    ledger = spark.read.parquet(ledger_path)
    opened = stored(spark, load_windows(ledger, ledger, as_of), "load_windows", "opened")
    rows = ledger.limit(0).unionByName(opened, allowMissingColumns=True).select(*ledger.columns)
    rows.write.mode("append").parquet(ledger_path)
    return opened


def recent_runs(ledger: DataFrame, process: str = PROCESS, n: int = 5) -> DataFrame:
    """The latest ledger rows of a process."""
    return ledger.where(F.col("process_name") == process).orderBy(F.col("insert_dts").desc()).limit(n)


# ---------------------------------------------------------------- jobs over a tables folder

def _payloads(spark, tables_dir):
    return spread(read_table(spark, tables_dir, "employee_payloads"))


def employee_incremental_load_job(spark, tables_dir, as_of: datetime = DEFAULT_AS_OF):
    load = EmployeeLoad(spark, work_dir(spark, "employee_load"))
    return load.run(_payloads(spark, tables_dir), as_of).select(*TARGET_COLUMNS)


def employee_history_load_job(spark, tables_dir, as_of: datetime = DEFAULT_AS_OF):
    load = EmployeeLoad(spark, work_dir(spark, "employee_load"))
    load.run(_payloads(spark, tables_dir), as_of)
    return load.history().select(*HISTORY_COLUMNS)


def late_payloads_job(spark, tables_dir):
    return late_payloads(_payloads(spark, tables_dir))


def employee_contract_violations_job(spark, tables_dir):
    out = f"{work_dir(spark, 'employee_contract')}/violations"
    contract_violations(_payloads(spark, tables_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def recent_load_runs_job(spark, tables_dir, n: int = 5):
    """Run the load twice (the second run finds nothing newer) and report the latest ledger rows."""
    load = EmployeeLoad(spark, work_dir(spark, "employee_load_runs"))
    payloads = _payloads(spark, tables_dir)
    load.run(payloads, DEFAULT_AS_OF)
    load.run(payloads, DEFAULT_AS_OF + timedelta(days=1))
    return recent_runs(load.ledger(), PROCESS, n)


def headcount_by_month_job(spark, tables_dir):
    return headcount_by_month(valid_versions(_payloads(spark, tables_dir)))
