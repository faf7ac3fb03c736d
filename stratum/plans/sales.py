"""Global phone sales: land three country feeds, conform, build one global table, derive marts.

Layers:

* raw       -- each country feed is landed as text into its own landing table, emptied
               first so reruns add no duplicates;
* transform -- feeds are conformed to one layout, tagged with their country, made
               distinct, promotion codes filled and the model text split;
* final     -- delivered orders, sales per brand and model, sales per country and quarter,
               each derived from the stored global table.

Only the distinct step shuffles; all numbers stay text until a mart aggregates them, and
money is summed as exact decimals so totals do not depend on row order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from ..functions.documents import extract_path, extract_quoted_key
from ..functions.scalar import as_timestamp, decimal_from_text, split_fields, year_quarter
from ..operators.masking import apply_masks, mask_constant, mask_partial
from ..operators.relational import union_all
from ..session import read_table, stored, work_dir
from ..sources.files import load_csv, load_json_documents
from ..sources.tables import overwrite_table, publish_view, read_stored, truncate_reload

DEFAULT_AS_OF = datetime(2025, 1, 6, 12, 0, 0)

ORDER_FIELDS = ["order_id", "customer_name", "mobile_model", "quantity", "price_per_unit", "total_price",
                "promotion_code", "order_amount", "tax", "order_date", "payment_status", "shipping_status",
                "payment_method", "payment_provider", "contact_number", "delivery_address"]

# Country feed code -> country name of the global table.
FEED_COUNTRIES = {"IN": "INDIA", "US": "USA", "FR": "FRANCE"}
# One landing table per feed; orders of any other feed, or of none, land in the last one.
LANDING_TABLES = [*FEED_COUNTRIES, "other"]

LANDING_SCHEMA = StructType([StructField("feed", StringType())]
                            + [StructField(f, StringType()) for f in ORDER_FIELDS]
                            + [StructField("load_ts", TimestampNTZType())])

MODEL_PARTS = ["mobile_brand", "mobile_model", "mobile_color", "mobile_ram", "mobile_memory"]

GLOBAL_COLUMNS = ["order_id", "customer_name", "mobile_brand", "mobile_model", "mobile_color", "mobile_ram",
                  "mobile_memory", "promotion_code", "price_per_unit", "total_price", "order_amount", "tax",
                  "quantity", "order_date", "payment_status", "shipping_status", "payment_method",
                  "payment_provider", "contact_number", "delivery_address", "country", "insert_dts"]


# Column order of the India CSV feed (read by position; the header line is skipped).
INDIA_CSV_COLUMNS = ["order_id", "customer_name", "mobile_model", "quantity", "price_per_unit", "total_price",
                     "promotion_code", "order_amount", "gst", "order_date", "payment_status", "shipping_status",
                     "payment_method", "payment_provider", "mobile", "delivery_address"]
# Field names of the USA Parquet and France JSON feeds, in the order of ORDER_FIELDS.
SPACED_FIELDS = ["Order ID", "Customer Name", "Mobile Model", "Quantity", "Price per Unit", "Total Price",
                 "Promotion Code", "Order Amount", "Tax", "Order Date", "Payment Status", "Shipping Status",
                 "Payment Method", "Payment Provider", "Phone", "Delivery Address"]
INDIA_CSV_SCHEMA = StructType([StructField(c, StringType()) for c in INDIA_CSV_COLUMNS])


def _landed(df: DataFrame, feed: str, as_of: datetime) -> DataFrame:
    return df.select(F.lit(feed).alias("feed"), *ORDER_FIELDS, as_timestamp(as_of).alias("load_ts"))


def sales_raw_csv(spark: SparkSession, path: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """India feed: CSV read by position as text; ``gst`` is the tax and ``mobile`` the contact number."""
    raw = load_csv(spark, path, INDIA_CSV_SCHEMA)
    renamed = raw.withColumnsRenamed({"gst": "tax", "mobile": "contact_number"})
    return _landed(renamed, "IN", as_of)


def sales_raw_parquet(spark: SparkSession, path: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """USA feed: Parquet with spaced field names, every field cast to text."""
    raw = spark.read.parquet(path)
    typed = raw.select(*[F.col(f"`{src}`").cast("string").alias(dst) for src, dst in zip(SPACED_FIELDS, ORDER_FIELDS)])
    return _landed(typed, "US", as_of)


def sales_raw_json(spark: SparkSession, path: str, as_of: datetime = DEFAULT_AS_OF, multi_line: bool = False) -> DataFrame:
    """France feed: JSON arrays of order objects with spaced keys, flattened to one text row per order."""
    docs = load_json_documents(spark, path, "doc", multi_line=multi_line)
    orders = docs.select(F.explode(extract_path("doc", "$", "array<variant>")).alias("o"))
    return _landed(orders.select(*[extract_quoted_key("o", src).alias(dst)
                                   for src, dst in zip(SPACED_FIELDS, ORDER_FIELDS)]), "FR", as_of)


def land_files(spark: SparkSession, india_csv: str, usa_parquet: str, france_json: str, landing_dir: str,
               as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Raw layer from files: truncate and reload one landing table per feed; returns their union."""
    feeds = {"IN": sales_raw_csv(spark, india_csv, as_of), "US": sales_raw_parquet(spark, usa_parquet, as_of),
             "FR": sales_raw_json(spark, france_json, as_of)}
    for feed, df in feeds.items():
        truncate_reload(df, f"{landing_dir}/{feed}", LANDING_SCHEMA)
    return union_all(*[read_stored(spark, f"{landing_dir}/{feed}") for feed in FEED_COUNTRIES])


def land_feed(orders: DataFrame, feed: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The orders of one landing table as text, stamped with the load time."""
    known = F.coalesce(F.col("feed").isin(*FEED_COUNTRIES), F.lit(False))
    return land_feed_all(orders.where(F.col("feed") == feed if feed in FEED_COUNTRIES else ~known), as_of)


def sales_landing(spark: SparkSession, orders: DataFrame, landing_dir: str,
                  as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Truncate and reload one landing table per feed; returns the union of the landing tables."""
    for feed in LANDING_TABLES:
        truncate_reload(land_feed(orders, feed, as_of), f"{landing_dir}/{feed}", LANDING_SCHEMA)
    return union_all(*[read_stored(spark, f"{landing_dir}/{feed}") for feed in LANDING_TABLES])


def sales_conform(landed: DataFrame) -> DataFrame:
    """One column layout for all feeds, tagged with the country (NULL for an unknown feed); feed and load time dropped."""
    mapping = F.create_map(*[F.lit(x) for kv in FEED_COUNTRIES.items() for x in kv])
    return landed.select(*ORDER_FIELDS, F.try_element_at(mapping, F.col("feed")).alias("country"))


def sales_global(conformed: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Distinct conformed orders, then missing promotion codes filled, then the model text split."""
    distinct = conformed.distinct()
    return distinct.select(
        "order_id", "customer_name",
        *split_fields("mobile_model", "/", MODEL_PARTS),
        F.coalesce(F.col("promotion_code"), F.lit("NA")).alias("promotion_code"),
        "price_per_unit", "total_price", "order_amount", "tax", "quantity", "order_date", "payment_status",
        "shipping_status", "payment_method", "payment_provider", "contact_number", "delivery_address", "country",
        as_timestamp(as_of).alias("insert_dts"))


def sales_delivered(global_sales: DataFrame) -> DataFrame:
    """Orders whose shipping status is exactly ``Delivered``."""
    return global_sales.where(F.col("shipping_status") == "Delivered")


def sales_by_brand(global_sales: DataFrame) -> DataFrame:
    """Total sales amount per brand and model."""
    return (global_sales.groupBy("mobile_brand", "mobile_model")
            .agg(F.sum(decimal_from_text("total_price")).cast("double").alias("total_sales_amount")))


def sales_by_country_quarter(global_sales: DataFrame) -> DataFrame:
    """Sales volume and amount per country, year and calendar quarter."""
    year, quarter = year_quarter(F.to_date("order_date"))
    return (global_sales.groupBy("country", year.alias("year"), quarter.alias("quarter"))
            .agg(F.sum(F.col("quantity").cast("bigint")).alias("total_sales_volume"),
                 F.sum(decimal_from_text("total_price")).cast("double").alias("total_sales_amount")))


def global_sales_load(spark: SparkSession, orders: DataFrame, out_dir: str,
                      as_of: datetime = DEFAULT_AS_OF) -> dict[str, str]:
    """Run the raw, transform and final layers; each written table is replaced on rerun."""
    paths = {n: f"{out_dir}/{n}" for n in ["global_sales", "delivered", "sales_by_brand", "sales_by_country_quarter"]}
    raw_layer(spark, orders, out_dir, as_of)
    transform_layer(spark, out_dir, as_of)
    final_layer(spark, out_dir)
    return paths


def raw_layer(spark: SparkSession, orders: DataFrame, out_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return sales_landing(spark, orders, f"{out_dir}/landing", as_of)


def transform_layer(spark: SparkSession, out_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    landed = union_all(*[read_stored(spark, f"{out_dir}/landing/{feed}") for feed in LANDING_TABLES])
    overwrite_table(sales_global(sales_conform(landed), as_of), f"{out_dir}/global_sales")
    return read_stored(spark, f"{out_dir}/global_sales")


def final_layer(spark: SparkSession, out_dir: str) -> None:
    stored = read_stored(spark, f"{out_dir}/global_sales")
    overwrite_table(sales_delivered(stored), f"{out_dir}/delivered")
    overwrite_table(sales_by_brand(stored), f"{out_dir}/sales_by_brand")
    overwrite_table(sales_by_country_quarter(stored), f"{out_dir}/sales_by_country_quarter")


# ---------------------------------------------------------------- masking

def masked_order_contacts(orders: DataFrame, role: str = "ANALYST") -> DataFrame:
    """Orders with the contact number partly masked for roles other than the sales and market admins."""
    return apply_masks(orders, {"contact_number": mask_partial("contact_number", role)})


def masked_customers(spark: SparkSession, customers: DataFrame, out_dir: str, role: str = "ANALYST") -> DataFrame:
    """Write a copy of the customer table, then bind the balance mask to the copy (source untouched)."""
    copy_path = f"{out_dir}/customer_copy"
    overwrite_table(customers, copy_path)
    copy = read_stored(spark, copy_path)
    balance_type = copy.schema["c_acctbal"].dataType
    masked = apply_masks(copy, {"c_acctbal": mask_constant("c_acctbal", 0, balance_type, role)})
    return publish_view(masked, "customer_masked")


# ---------------------------------------------------------------- jobs over a tables folder

def _orders(spark, tables_dir):
    return read_table(spark, tables_dir, "phone_orders")


def _global(spark, tables_dir):
    return sales_global(sales_conform(land_feed_all(_orders(spark, tables_dir))))


def land_feed_all(orders: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """All orders as text, stamped with the load time."""
    return orders.select("feed", *[F.col(f).cast("string") for f in ORDER_FIELDS], as_timestamp(as_of).alias("load_ts"))


def global_sales_load_job(spark, tables_dir):
    paths = global_sales_load(spark, _orders(spark, tables_dir), work_dir(spark, "global_sales"))
    return read_stored(spark, paths["global_sales"])


def sales_landing_job(spark, tables_dir):
    return sales_landing(spark, _orders(spark, tables_dir), f"{work_dir(spark, 'sales_landing')}/landing")


def sales_conform_job(spark, tables_dir):
    return sales_conform(land_feed_all(_orders(spark, tables_dir)))


def sales_global_job(spark, tables_dir):
    return stored(spark, _global(spark, tables_dir), "sales", "global_sales")


def sales_delivered_job(spark, tables_dir):
    return stored(spark, sales_delivered(_global(spark, tables_dir)), "sales", "delivered")


def sales_by_brand_job(spark, tables_dir):
    return stored(spark, sales_by_brand(_global(spark, tables_dir)), "sales", "sales_by_brand")


def sales_by_country_quarter_job(spark, tables_dir):
    return stored(spark, sales_by_country_quarter(_global(spark, tables_dir)), "sales", "sales_by_country_quarter")


def masked_order_contacts_job(spark, tables_dir, role: str = "ANALYST"):
    return publish_view(masked_order_contacts(_orders(spark, tables_dir), role), "phone_orders_masked")


def masked_customers_job(spark, tables_dir, role: str = "ANALYST"):
    return masked_customers(spark, read_table(spark, tables_dir, "customer"), work_dir(spark, "masking"), role)
