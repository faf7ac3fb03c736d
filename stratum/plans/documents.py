"""Landed JSON documents: quarantine, flattening and the rankings built on them.

Two document kinds are landed as text: ``purchases`` (an array of purchase records) and
``company_sales`` (companies -> regions -> products keyed by name).  Each body is parsed
once into a variant; fields are read with typed, non-failing extraction, so a quoted
number converts and an unconvertible value becomes NULL instead of failing the load.

Flattening uses generators only (no shuffle); a repeated delivery of a document is
removed by one shuffle on ``doc_id``.  A single multi-line document cannot be split, so
parallelism comes from the number of documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.documents import extract_path, is_json, is_object, keep_repeated_keys
from ..operators.relational import spread
from ..operators.windows import latest_per_key
from ..session import read_table, work_dir
from ..sources.tables import overwrite_table, read_stored

PURCHASES = "purchases"
COMPANY_SALES = "company_sales"

PURCHASE_FIELDS = [("customerid", "bigint"), ("name", "string"), ("email", "string"), ("region", "string"),
                   ("country", "string"), ("productname", "string"), ("productbrand", "string"),
                   ("category", "string"), ("quantity", "bigint"), ("priceperunit", "double"),
                   ("totalsales", "double"), ("purchasemode", "string"), ("modeofpayment", "string"),
                   ("purchasedate", "date")]

COMPANY_COLUMNS = ["companies", "sales_period", "total_revenue", "total_units_sold", "regions", "total_sales",
                   "products", "units_sold", "revenue"]


def quarantine(documents: DataFrame) -> DataFrame:
    """Landed documents whose text is not exactly one valid JSON value (every delivery)."""
    return (documents.where(~is_json("body"))
            .select("doc_id", "kind", "received_at", F.length("body").alias("body_length")))


def parsed_documents(documents: DataFrame, kind: str) -> DataFrame:
    """Documents of one kind, parsed; of several deliveries of a ``doc_id``, the first received that is valid."""
    valid = documents.where((F.col("kind") == kind) & is_json("body"))
    first = latest_per_key(valid, ["doc_id"], [F.col("received_at").asc(), F.col("body").asc()])
    return first.select("doc_id", F.try_parse_json("body").alias("doc"))


def purchases_flatten(documents: DataFrame) -> DataFrame:
    """One typed row per purchase object in the purchase documents' top-level arrays."""
    docs = parsed_documents(documents, PURCHASES)
    elements = docs.select(F.explode(extract_path("doc", "$", "array<variant>")).alias("e")).where(is_object("e"))
    return elements.select(*[extract_path("e", f"$.{name}", t).alias(name) for name, t in PURCHASE_FIELDS])


def company_sales_flatten(documents: DataFrame) -> DataFrame:
    """One row per product leaf of each company and region, with parent totals repeated.

    The parent totals are carried as written; they do not equal the sums of the leaves
    and must not be summed.
    """
    docs = parsed_documents(documents, COMPANY_SALES)
    companies = docs.select(F.explode(extract_path("doc", "$.companies", "map<string,variant>"))
                            .alias("companies", "company"))
    regions = companies.select(
        "companies",
        extract_path("company", "$.sales_period", "string").alias("sales_period"),
        extract_path("company", "$.total_revenue", "double").alias("total_revenue"),
        extract_path("company", "$.total_units_sold", "double").alias("total_units_sold"),
        F.explode(extract_path("company", "$.regions", "map<string,variant>")).alias("regions", "region"))
    products = regions.select(
        "companies", "sales_period", "total_revenue", "total_units_sold", "regions",
        extract_path("region", "$.total_sales", "double").alias("total_sales"),
        F.explode(extract_path("region", "$.products", "map<string,variant>")).alias("products", "product"))
    return products.select(
        "companies", "sales_period", "total_revenue", "total_units_sold", "regions", "total_sales", "products",
        extract_path("product", "$.units_sold", "double").alias("units_sold"),
        extract_path("product", "$.revenue", "double").alias("revenue"))


# ---------------------------------------------------------------- rankings

def ranked(df: DataFrame, keys: Sequence[str], measure: Column, alias: str, descending: bool,
           k: int | None = None) -> DataFrame:
    """Aggregate per group, order by the measure (NULL as largest), break ties by the keys (NULL last)."""
    grouped = df.groupBy(*keys).agg(measure.alias(alias))
    primary = F.col(alias).desc_nulls_first() if descending else F.col(alias).asc_nulls_last()
    out = grouped.orderBy(primary, *[F.col(c).asc_nulls_last() for c in keys])
    return out.limit(k) if k is not None else out


def purchase_sales_by_region(purchases: DataFrame) -> DataFrame:
    return ranked(purchases, ["region"], F.sum("totalsales"), "total_sales", descending=True)


def top_region(purchases: DataFrame) -> DataFrame:
    return ranked(purchases, ["region"], F.sum("totalsales"), "total_sales", descending=True, k=1)


def quantity_by_brand(purchases: DataFrame) -> DataFrame:
    return ranked(purchases, ["productbrand"], F.sum("quantity"), "total_quantity", descending=True)


def least_sold_product(purchases: DataFrame) -> DataFrame:
    return ranked(purchases, ["productname"], F.sum("quantity"), "total_quantity", descending=False, k=1)


def top_customer(purchases: DataFrame) -> DataFrame:
    return ranked(purchases, ["customerid", "name"], F.sum("totalsales"), "total_spent", descending=True, k=1)


def cheapest_product(purchases: DataFrame) -> DataFrame:
    return ranked(purchases, ["productname", "productbrand"], F.min("priceperunit"), "min_price",
                  descending=False, k=1)


def best_selling_products(purchases: DataFrame, k: int = 5) -> DataFrame:
    return ranked(purchases, ["productname"], F.sum("quantity"), "total_quantity", descending=True, k=k)


def lowest_sales_countries(purchases: DataFrame, k: int = 5) -> DataFrame:
    return ranked(purchases, ["country"], F.sum("totalsales"), "total_sales", descending=False, k=k)


def revenue_by_company(flat: DataFrame) -> DataFrame:
    return ranked(flat, ["companies"], F.sum("revenue"), "total_revenue", descending=True)


def top_companies(flat: DataFrame, k: int = 3) -> DataFrame:
    return ranked(flat, ["companies"], F.sum("revenue"), "total_revenue", descending=True, k=k)


def lowest_unit_regions(flat: DataFrame, k: int = 2) -> DataFrame:
    return ranked(flat, ["regions"], F.sum("units_sold"), "total_units", descending=False, k=k)


def top_revenue_product(flat: DataFrame) -> DataFrame:
    return ranked(flat, ["products"], F.sum("revenue"), "total_revenue", descending=True, k=1)


def fewest_units_product(flat: DataFrame) -> DataFrame:
    return ranked(flat, ["products"], F.sum("units_sold"), "total_units", descending=False, k=1)


def top_region_for_product(flat: DataFrame, product: str = "laptop") -> DataFrame:
    return ranked(flat.where(F.col("products") == product), ["regions"], F.sum("units_sold"), "total_units",
                  descending=True, k=1)


def weakest_markets_for_product(flat: DataFrame, product: str = "smartphone", k: int = 3) -> DataFrame:
    return ranked(flat.where(F.col("products") == product), ["companies", "regions"], F.sum("revenue"),
                  "total_revenue", descending=False, k=k)


# ---------------------------------------------------------------- jobs over a tables folder

def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    keep_repeated_keys(spark)
    return spread(read_table(spark, tables_dir, "json_documents"))


def json_document_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = f"{work_dir(spark, 'document_quarantine')}/quarantine"
    overwrite_table(quarantine(_documents(spark, tables_dir)), out)
    return read_stored(spark, out)


def purchases_flatten_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine unparsable documents, then write and return the flattened purchases."""
    base = work_dir(spark, "purchases")
    docs = _documents(spark, tables_dir)
    overwrite_table(quarantine(docs), f"{base}/quarantine")
    overwrite_table(purchases_flatten(docs), f"{base}/purchases")
    return read_stored(spark, f"{base}/purchases")


def company_sales_flatten_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = f"{work_dir(spark, 'company_sales')}/company_sales"
    overwrite_table(company_sales_flatten(_documents(spark, tables_dir)), out)
    return read_stored(spark, out)


def _purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases_flatten(_documents(spark, tables_dir))


def _flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_sales_flatten(_documents(spark, tables_dir))


def purchase_sales_by_region_job(spark, tables_dir):
    return purchase_sales_by_region(_purchases(spark, tables_dir))


def top_region_job(spark, tables_dir):
    return top_region(_purchases(spark, tables_dir))


def quantity_by_brand_job(spark, tables_dir):
    return quantity_by_brand(_purchases(spark, tables_dir))


def least_sold_product_job(spark, tables_dir):
    return least_sold_product(_purchases(spark, tables_dir))


def top_customer_job(spark, tables_dir):
    return top_customer(_purchases(spark, tables_dir))


def cheapest_product_job(spark, tables_dir):
    return cheapest_product(_purchases(spark, tables_dir))


def best_selling_products_job(spark, tables_dir):
    return best_selling_products(_purchases(spark, tables_dir))


def lowest_sales_countries_job(spark, tables_dir):
    return lowest_sales_countries(_purchases(spark, tables_dir))


def revenue_by_company_job(spark, tables_dir):
    return revenue_by_company(_flat(spark, tables_dir))


def top_companies_job(spark, tables_dir):
    return top_companies(_flat(spark, tables_dir))


def lowest_unit_regions_job(spark, tables_dir):
    return lowest_unit_regions(_flat(spark, tables_dir))


def top_revenue_product_job(spark, tables_dir):
    return top_revenue_product(_flat(spark, tables_dir))


def fewest_units_product_job(spark, tables_dir):
    return fewest_units_product(_flat(spark, tables_dir))


def top_region_for_product_job(spark, tables_dir):
    return top_region_for_product(_flat(spark, tables_dir))


def weakest_markets_for_product_job(spark, tables_dir):
    return weakest_markets_for_product(_flat(spark, tables_dir))
