"""Writers for tables stored as Parquet folders.

Nothing here deletes data.  A table that jobs *replace* is a folder of numbered versions:
each write goes to a new attempt folder inside a new version and is marked committed only
after the data is written; readers take the newest committed version.  A rerun therefore
replaces the table's contents for every reader without appending duplicates, a write
that fails half-way is never read, and a replayed write lands in a fresh attempt.
Old versions stay in place for whoever maintains the storage.  Tables that only grow take
plain appends.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_COMMITTED = "_COMMITTED"


def conform_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to a target schema by name (the ``INSERT ... SELECT`` shape)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the table at ``path`` with ``df`` (``CREATE OR REPLACE TABLE AS``); returns the new version's folder."""
    return VersionedTable(df.sparkSession, path).write(df, partition_by=partition_by)


def read_stored(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """The current contents of a table written by :func:`overwrite_table` and the layout writers."""
    table = VersionedTable(spark, path).read(schema=schema)
    if table is None:
        raise FileNotFoundError(f"no committed version of the table at {path}")
    return table


def append_rows(df: DataFrame, path: str, schema: StructType | None = None) -> None:
    """Append rows, cast to the target's schema when one is given (``INSERT INTO``)."""
    (conform_to(df, schema) if schema is not None else df).write.mode("append").parquet(path)


def truncate_reload(df: DataFrame, path: str, schema: StructType) -> str:
    """Empty a landing table and reload it, keeping its declared schema, so reruns add no duplicates."""
    return overwrite_table(conform_to(df, schema), path)


def copy_table(spark: SparkSession, source_path: str, target_path: str) -> DataFrame:
    """Copy a Parquet table to a new table and return the copy (``CREATE TABLE AS SELECT *``)."""
    overwrite_table(spark.read.parquet(source_path), target_path)
    return read_stored(spark, target_path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model under a name without storing it."""
    df.createOrReplaceTempView(name)
    return df


def write_clustered(df: DataFrame, path: str, cluster_by: list[str], sort_by: list[str] | None = None,
                    num_files: int | None = None) -> str:
    """Lay a table out so range filters on the leading cluster key skip most files.

    Rows are range-partitioned on ``cluster_by`` (each file then holds a disjoint key
    range) and sorted inside each file by ``sort_by``; Parquet row-group statistics
    let readers skip row groups and files whose range misses the filter.
    """
    sort_cols = sort_by or cluster_by
    parts = int(num_files or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartitionByRange(parts, *cluster_by).sortWithinPartitions(*sort_cols)
    return VersionedTable(df.sparkSession, path).write(laid_out)


def write_grid(df: DataFrame, path: str, text: str, day: str, text_parts: int = 24, day_parts: int = 12) -> str:
    """Lay a table out so that a filter on ``text`` alone and one on ``day`` alone each skip most files.

    Rows are cut into ranges of ``text`` with about equal numbers of rows, and each of those into
    ranges of ``day``; every cell of the grid has its own files, in a folder that adds the column
    ``_cell`` when the whole table is read.  A frequent text therefore
    spreads over all of its days' cells.  Texts are compared by their first seven bytes; rows
    without a text or a day lie in the first range.
    """
    place = F.coalesce(F.conv(F.rpad(F.hex(F.substring(F.col(text).cast("binary"), 1, 7)), 14, "0"), 16, 10).cast("long"), F.lit(0))
    number = F.coalesce(F.unix_date(day), F.lit(0))
    cuts = lambda value, parts: F.percentile_approx(value, F.array(*[F.lit(i / parts) for i in range(1, parts)]), F.lit(10_000))
    below = lambda values, value: F.size(F.filter(values, lambda cut: cut < value))
    text_cuts = df.agg(cuts(place, text_parts)).first()[0] or []
    ranged = df.withColumn("_range", below(F.array(*[F.lit(c) for c in text_cuts]).cast("array<bigint>"), place))
    day_cuts = ranged.groupBy("_range").agg(cuts(number, day_parts).alias("_days"))
    cells = ranged.join(F.broadcast(day_cuts), "_range").withColumn("_cell", F.col("_range") * day_parts + below(F.col("_days"), number))
    return VersionedTable(df.sparkSession, path).write(cells.select(*df.columns, "_cell").repartition("_cell"), partition_by=["_cell"])


def write_for_lookup(df: DataFrame, path: str, column: str, expected_distinct: int | None = None,
                     fpp: float = 0.01, num_files: int | None = None) -> str:
    """Lay a table out for point lookups on a high-cardinality column.

    Every file gets a Parquet bloom filter on ``column`` (a per-file membership test),
    and rows are range-partitioned and sorted on it so min/max statistics also prune.
    """
    parts = int(num_files or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    options = {f"parquet.bloom.filter.enabled#{column}": "true", f"parquet.bloom.filter.fpp#{column}": str(fpp)}
    if expected_distinct:
        options[f"parquet.bloom.filter.expected.ndv#{column}"] = str(max(1, expected_distinct // parts))
    laid_out = df.repartitionByRange(parts, column).sortWithinPartitions(column)
    return VersionedTable(df.sparkSession, path).write(laid_out, options=options)


class VersionedTable:
    """A table stored as numbered versions, each written to its own attempt folder.

    ``write`` puts the data in ``v=<n>/<attempt>`` and then creates a ``_COMMITTED`` marker
    there (Spark's readers skip files starting with ``_``).  A version is complete once one
    of its attempts is committed; readers take the newest complete version.  Writing a
    version again (a replayed micro-batch) adds a new attempt with the same rows, so the
    result is the same whichever committed attempt is read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path_cls(self.root).getFileSystem(hadoop_conf)

    def _version_dir(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def _list(self, path: str) -> list[str]:
        p = self._path_cls(path)
        if not self._fs.exists(p):
            return []
        return sorted(status.getPath().getName() for status in self._fs.listStatus(p) if status.isDirectory())

    def committed_attempt(self, version: int) -> str | None:
        base = self._version_dir(version)
        done = [a for a in self._list(base) if self._fs.exists(self._path_cls(f"{base}/{a}/{_COMMITTED}"))]
        return f"{base}/{done[-1]}" if done else None

    def complete_versions(self) -> list[int]:
        versions = [int(name[2:]) for name in self._list(self.root) if name.startswith("v=")]
        return [v for v in sorted(versions) if self.committed_attempt(v) is not None]

    def latest(self, before: int | None = None) -> int | None:
        versions = [v for v in self.complete_versions() if before is None or v < before]
        return versions[-1] if versions else None

    def write(self, df: DataFrame, version: int | None = None, partition_by: list[str] | None = None,
              options: dict[str, str] | None = None, describe: Callable[[str], str] = lambda path: "") -> str:
        """Write ``df`` as ``version`` (default: the next one); returns the attempt folder.

        The marker that commits it holds what ``describe`` says about the written folder.
        """
        if version is None:
            versions = [int(n[2:]) for n in self._list(self.root) if n.startswith("v=")]
            version = (max(versions) + 1) if versions else 0
        path = f"{self._version_dir(version)}/{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.parquet(path)
        note = describe(path).encode()
        marker = self._fs.create(self._path_cls(f"{path}/{_COMMITTED}"), False)
        marker.write(note)
        marker.close()
        return path

    def description(self, version: int) -> str:
        """What the marker of a committed version says."""
        stream = self._fs.open(self._path_cls(f"{self.committed_attempt(version)}/{_COMMITTED}"))
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def path(self, version: int | None = None) -> str | None:
        chosen = self.latest() if version is None else version
        return None if chosen is None else self.committed_attempt(chosen)

    def read(self, version: int | None = None, schema: StructType | str | None = None) -> DataFrame | None:
        path = self.path(version)
        if path is None:
            return None if schema is None else self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path)

    def read_before(self, version: int, schema: StructType | str) -> DataFrame:
        """The newest complete version below ``version``; an empty table if there is none."""
        earlier = self.latest(before=version)
        return self.spark.createDataFrame([], schema) if earlier is None else self.read(earlier)

    def read_upto(self, version: int, schema: StructType | str) -> DataFrame:
        """All complete versions up to ``version`` together (for tables that grow one version per batch)."""
        paths = [self.committed_attempt(v) for v in self.complete_versions() if v <= version]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


class BucketedTable:
    """A table split by a hash of its key, of which a write replaces only the buckets it touches.

    Every version names the folder of each of its buckets; those that a write leaves alone stay
    where an earlier version put them.  So a small batch writes little, however large the
    table, and each version can still be read whole.  Writing a version again (a replayed
    micro-batch) starts from the same earlier version.  The number of buckets is fixed by the
    first write.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: StructType, buckets: int = 64):
        self.spark, self.keys, self.schema = spark, keys, schema
        self.versions = VersionedTable(spark, root)
        first = self.versions.latest()
        self.buckets = buckets if first is None else json.loads(self.versions.description(first))["buckets"]

    def bucket_of(self, keys: list[str] | None = None) -> Column:
        """The bucket of a row whose key is in the columns ``keys`` (default: the table's own)."""
        return F.pmod(F.xxhash64(*(keys or self.keys)), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame, keys: list[str] | None = None) -> list[int]:
        """Buckets that hold the keys of ``rows``."""
        return sorted(r[0] for r in rows.select(self.bucket_of(keys).alias("bucket")).distinct().collect())

    def parts(self, version: int | None = None) -> dict[int, str]:
        """The folder of every bucket with rows, in the newest version or the newest up to ``version``."""
        found = self.versions.latest(before=None if version is None else version + 1)
        return {} if found is None else {int(b): path for b, path in json.loads(self.versions.description(found))["parts"].items()}

    def read(self, version: int | None = None, buckets: Iterable[int] | None = None) -> DataFrame:
        """The table, or only some of its buckets, in its newest version or as of ``version``."""
        parts = self.parts(version)
        paths = [parts[b] for b in (parts if buckets is None else buckets) if b in parts]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, touched: Iterable[int], version: int | None = None, base: int | None = None) -> None:
        """Replace the ``touched`` buckets by ``rows``, on top of version ``base`` (default: the one before ``version``)."""
        if version is None:
            version = (self.versions.latest() or 0) + 1
        kept = {b: path for b, path in self.parts(version - 1 if base is None else base).items() if b not in set(touched)}

        def describe(path: str) -> str:
            written = {name.partition("=")[2]: f"{path}/{name}" for name in self.versions._list(path) if name.startswith("_bucket=")}
            return json.dumps({"buckets": self.buckets, "parts": {**{str(b): p for b, p in kept.items()}, **written}})

        split = conform_to(rows, self.schema).withColumn("_bucket", self.bucket_of())
        self.versions.write(split.hint("rebalance", "_bucket"), version, partition_by=["_bucket"], describe=describe)


class LayeredTable:
    """A table of which each version holds only the keys that it changes, with all of their rows.

    Readers take a key's rows from the newest version that has it.  So what a small batch writes
    depends on the batch alone, even if its keys are spread over the whole table.  Keys can
    be added and changed, not removed.  Writing a version again (a replayed micro-batch) replaces it.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: StructType):
        self.keys, self.schema = keys, schema
        self.versions = VersionedTable(spark, root)

    def write(self, rows: DataFrame, version: int) -> None:
        self.versions.write(conform_to(rows, self.schema).withColumn("_layer", F.lit(version).cast("long")), version)

    def read(self, version: int | None = None) -> DataFrame:
        """The whole table in its newest version or as of ``version``."""
        upto = self.versions.latest() if version is None else version
        layers = self.versions.read_upto(-1 if upto is None else upto, StructType([*self.schema, StructField("_layer", LongType())]))
        newest = F.rank().over(Window.partitionBy(*self.keys).orderBy(F.col("_layer").desc()))
        return layers.withColumn("_rank", newest).where("_rank = 1").select(*self.schema.names)
