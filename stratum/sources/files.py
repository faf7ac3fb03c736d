"""Readers for landing folders and files.

All readers take explicit schemas where the shape is declared, so that a feed that
drifts fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .tables import overwrite_table, read_stored


def load_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = True) -> DataFrame:
    """Bulk-load CSV by column position, skipping a header line.

    Fields may be quoted and contain commas; a doubled quote inside a quoted field is a
    literal quote.  A field without any text is NULL, a quoted one is empty text.  Malformed
    lines stop the load.
    """
    return (spark.read.schema(schema)
            .options(header=header, quote='"', escape='"', mode="FAILFAST", multiLine=True, nullValue="\0")
            .csv(path))


def load_seed(spark: SparkSession, path: str) -> DataFrame:
    """Load a CSV with header names and no declared schema; types follow from all values of a column.

    A column whose non-empty values are all whole numbers, decimal numbers or ISO dates gets that
    type; any other stays text, exactly as written.  Fields without text are NULL.
    """
    text = spark.read.options(header=True, quote='"', escape='"', multiLine=True, mode="FAILFAST",
                              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    text = text.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in text.columns])
    kinds = {"bigint": r"^[+-]?[0-9]+$", "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$", "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"}
    typed = lambda c, kind: F.when(F.col(f"`{c}`").rlike(kinds[kind]), F.col(f"`{c}`").try_cast(kind))
    fits = text.agg(*[F.struct(*[(F.count(typed(c, kind)) == F.count(f"`{c}`")).alias(kind) for kind in kinds],
                               (F.count(f"`{c}`") > 0).alias("filled")).alias(c) for c in text.columns]).first()
    kind_of = lambda found: next((kind for kind in kinds if found["filled"] and found[kind]), None)
    chosen = {c: kind_of(found) for c, found in zip(text.columns, fits)}
    return text.select(*[typed(c, kind).alias(c) if kind else F.col(f"`{c}`") for c, kind in chosen.items()])


def load_seed_tables(spark: SparkSession, files: dict[str, str], out_dir: str) -> dict[str, DataFrame]:
    """Load each named seed file into a table of that name, with lower-case columns; loading again replaces the tables."""
    for name, path in files.items():
        seed = load_seed(spark, path)
        overwrite_table(seed.toDF(*[c.lower() for c in seed.columns]), f"{out_dir}/{name}")
    return {name: read_stored(spark, f"{out_dir}/{name}") for name in files}


def load_json_documents(spark: SparkSession, path: str, column: str = "doc", multi_line: bool = True) -> DataFrame:
    """Load JSON documents into a single variant column.

    With ``multi_line`` every file is one document (a multi-line file cannot be split,
    so parallelism comes from the number of files); otherwise every line is one
    document and files split.  An outer array stays whole, so array-of-record documents
    keep their shape until a flatten step.
    """
    return spark.read.options(multiLine=multi_line, singleVariantColumn=column).json(path)


def load_json_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Load newline-delimited JSON records with a declared schema (splittable)."""
    return spark.read.schema(schema).json(path)


def load_parquet_documents(spark: SparkSession, path: str, column: str = "doc") -> DataFrame:
    """Load each Parquet record as one variant document (field names may contain spaces)."""
    df = spark.read.parquet(path)
    return df.select(F.to_variant_object(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias(column))


def list_files(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """The files waiting in a landing folder: path, size in bytes and modification time.

    File contents are never read: only the listing columns are selected, so the binary
    file source prunes the content column.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return (reader.load(path)
            .select(F.col("path"), F.col("length").alias("size_bytes"),
                    F.col("modificationTime").cast("timestamp_ntz").alias("last_modified")))
