"""Session construction and shared storage locations.

Jobs that write intermediate or final tables put them under the folder the cluster
names in ``spark.checkpoint.dir``; that folder is shared by all executors, so written
tables survive the loss of any executor.  Only a local session without that setting
gets a private scratch folder, created here and owned by this process.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "stratum", settings: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the library assumes (UTC, adaptive execution).

    Master, memory and partition counts are the caller's, through ``settings`` or spark-submit.
    """
    assumed = {"spark.sql.adaptive.enabled": "true", "spark.sql.adaptive.skewJoin.enabled": "true",
               "spark.sql.session.timeZone": "UTC", "spark.sql.variant.allowDuplicateKeys": "true"}
    spark = SparkSession.builder.appName(app_name).config(map=assumed | (settings or {})).getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only for local sessions."""
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{_CHECKPOINT_KEY} must name a folder shared by the cluster")
    scratch = tempfile.mkdtemp(prefix="stratum-")
    spark.conf.set(_CHECKPOINT_KEY, scratch)
    spark.sparkContext.setCheckpointDir(scratch)
    return scratch


def work_dir(spark: SparkSession, job: str, fresh: bool = True) -> str:
    """A folder for one job's tables under the shared checkpoint folder.

    With ``fresh`` every call gets its own folder, so concurrent or repeated runs never
    read each other's partial output.
    """
    base = ensure_checkpoint_dir(spark)
    suffix = f"/{uuid.uuid4().hex}" if fresh else ""
    return f"{base}/stratum/{job}{suffix}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one named Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(spark: SparkSession, df, job: str, table: str):
    """Write ``df`` as table ``table`` of a fresh folder for ``job`` and return the stored table."""
    path = f"{work_dir(spark, job)}/{table}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
