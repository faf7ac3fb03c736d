"""JSON documents: strict and lenient parsing, typed path extraction and flattening.

Documents are parsed once into Spark's variant type; every field is then read with
``try_variant_get``, which converts quoted numbers and yields NULL for values that do
not convert, instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .scalar import col_of

# A JSON string literal (with escapes), or a comma followed only by white space and a
# closing brace or bracket.  Replacing matches by the first group drops such trailing
# commas and leaves string contents alone.
TRAILING_COMMA_PATTERN = r'("(?:[^"\\]++|\\.)*+")|,(?=\s*[}\]])'

_STRING_LITERAL = r'"(?:[^"\\\x00-\x1F]++|\\.)*+"'


def is_json(text: str | Column) -> Column:
    """Whether a text is exactly one JSON value; repeated keys and numbers of any size are valid.

    Spark's parser stops after the first value.  So the text is put into an array before its own
    hash, and the hash is only found in second place if the text is one whole value.  The parser
    also takes single quotes and line breaks in strings, which leave a quote behind when all
    valid strings are taken out.
    """
    t = col_of(text)
    mark = F.xxhash64(t).cast("string")
    whole = F.get_json_object(F.concat(F.lit("["), t, F.lit(","), mark, F.lit("]")), "$[1]") == mark
    return F.coalesce(whole & ~F.regexp_replace(t, _STRING_LITERAL, "0").rlike("[\"']"), F.lit(False))


def keep_repeated_keys(spark: SparkSession) -> None:
    """Let a session parse objects that repeat a key; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_strict(text: str | Column) -> Column:
    """Parse text as exactly one JSON value, or NULL (see :func:`is_json`)."""
    return F.when(is_json(text), F.try_parse_json(col_of(text)))


def remove_trailing_commas(text: str | Column) -> Column:
    return F.regexp_replace(col_of(text), TRAILING_COMMA_PATTERN, "$1")


def parse_lenient(text: str | Column) -> Column:
    """Strict parse, retried once after removing trailing commas outside strings."""
    t = col_of(text)
    return F.coalesce(parse_strict(t), parse_strict(remove_trailing_commas(t)))


def extract_path(doc: str | Column, path: str, type_name: str) -> Column:
    """A typed value at a JSON path; NULL when absent, JSON null or not convertible."""
    return F.try_variant_get(col_of(doc), path, type_name)


def extract_quoted_key(doc: str | Column, key: str, type_name: str = "string") -> Column:
    """A top-level field whose name contains spaces or other special characters."""
    escaped = key.replace("\\", "\\\\").replace('"', '\\"')
    return F.try_variant_get(col_of(doc), f'$["{escaped}"]', type_name)


def is_object(value: str | Column) -> Column:
    return F.schema_of_variant(col_of(value)).startswith("OBJECT")


def flatten_array(df: DataFrame, doc: str, alias: str = "element", path: str = "$") -> DataFrame:
    """One row per element of the JSON array at ``path``; a non-array or empty array yields no row."""
    elements = F.try_variant_get(F.col(doc), path, "array<variant>")
    return df.select("*", F.explode(elements).alias(alias))


def flatten_object(df: DataFrame, doc: str | Column, key_alias: str, value_alias: str,
                   path: str = "$") -> DataFrame:
    """One row per key of the JSON object at ``path``, as (key, value) columns."""
    entries = F.try_variant_get(col_of(doc), path, "map<string,variant>")
    return df.select("*", F.explode(entries).alias(key_alias, value_alias))
