"""Hotel bookings: combine feeds, stage guests, enrich, count per day, cost trend, costliest hotel.

The cost trend is a 30-row moving average over all bookings in date order.  A plain
unpartitioned window would pull every booking into one task, so it is computed with
the block-parallel moving average of :mod:`stratum.operators.windows`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.relational import rows_at_max
from ..operators.windows import moving_average
from ..session import read_table, stored, work_dir
from ..sources.tables import overwrite_table, publish_view, read_stored

TREND_ROWS = 30


def bookings_combined(bookings: DataFrame) -> DataFrame:
    """All booking rows tagged with the feed they came from (each feed is one source relation)."""
    return bookings.select(F.col("feed").alias("source_relation"), "id", "booking_reference", "hotel",
                           "booking_date", "cost")


def booking_customers(guests: DataFrame) -> DataFrame:
    """Guest view: id, names and birth date; the membership number is dropped."""
    return guests.select("id", "first_name", "last_name", "birthdate")


def bookings_enriched(customers: DataFrame, combined: DataFrame) -> DataFrame:
    """Bookings joined to their guest (inner: bookings of unknown guests vanish)."""
    return (combined.join(customers, "id")
            .select("id", "first_name", "last_name", "birthdate", "booking_reference", "hotel", "booking_date",
                    "cost"))


def bookings_per_hotel_day(enriched: DataFrame) -> DataFrame:
    """Number of bookings (non-NULL guest ids) per date and hotel."""
    return enriched.groupBy("booking_date", "hotel").agg(F.count("id").alias("count_bookings"))


def booking_cost_trend(enriched: DataFrame, n: int = TREND_ROWS, block_rows: int = 1 << 20) -> DataFrame:
    """Each booking's cost beside the mean cost of it and the ``n - 1`` bookings before it.

    Rows are ordered by date, then booking reference; the frame counts rows, not days.
    """
    trend = moving_average(enriched.select("booking_date", "hotel", "booking_reference", "cost"),
                           ["booking_date", "booking_reference"], "cost", n, "thirty_day_avg_cost",
                           block_rows=block_rows)
    return trend.withColumn("diff_btw_actual_avg", F.col("cost") - F.col("thirty_day_avg_cost")).select(
        "booking_date", "hotel", "booking_reference", "cost", "thirty_day_avg_cost", "diff_btw_actual_avg")


def costliest_hotel(bookings: DataFrame) -> DataFrame:
    """The hotel of every booking tied for the highest cost."""
    return rows_at_max(bookings, "cost").select("booking_reference", "hotel", "cost")


def hotel_daily_refresh(spark: SparkSession, bookings: DataFrame, guests: DataFrame, out_dir: str) -> dict[str, str]:
    """The daily job: each step reads the stored output of the step before; reruns replace the tables."""
    paths = {n: f"{out_dir}/{n}" for n in ["combined_bookings", "prepped_data", "hotel_count_by_day",
                                           "thirty_day_avg_cost", "costliest_hotel"]}
    overwrite_table(bookings_combined(bookings), paths["combined_bookings"])
    customers = publish_view(booking_customers(guests), "customer")
    overwrite_table(bookings_enriched(customers, read_stored(spark, paths["combined_bookings"])), paths["prepped_data"])
    enriched = read_stored(spark, paths["prepped_data"])
    overwrite_table(bookings_per_hotel_day(enriched), paths["hotel_count_by_day"])
    overwrite_table(booking_cost_trend(enriched), paths["thirty_day_avg_cost"])
    overwrite_table(costliest_hotel(read_stored(spark, paths["thirty_day_avg_cost"])), paths["costliest_hotel"])
    return paths


# ---------------------------------------------------------------- jobs over a tables folder

def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bookings_enriched(booking_customers(read_table(spark, tables_dir, "hotel_guests")),
                             bookings_combined(read_table(spark, tables_dir, "hotel_bookings")))


def hotel_daily_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = hotel_daily_refresh(spark, read_table(spark, tables_dir, "hotel_bookings"),
                                read_table(spark, tables_dir, "hotel_guests"), work_dir(spark, "hotel_daily"))
    return read_stored(spark, paths["hotel_count_by_day"])


def bookings_combined_job(spark, tables_dir):
    return stored(spark, bookings_combined(read_table(spark, tables_dir, "hotel_bookings")), "hotel", "combined_bookings")


def booking_customers_job(spark, tables_dir):
    return booking_customers(read_table(spark, tables_dir, "hotel_guests"))


def bookings_enriched_job(spark, tables_dir):
    return stored(spark, _enriched(spark, tables_dir), "hotel", "prepped_data")


def bookings_per_hotel_day_job(spark, tables_dir):
    return bookings_per_hotel_day(_enriched(spark, tables_dir))


def booking_cost_trend_job(spark, tables_dir):
    return stored(spark, booking_cost_trend(_enriched(spark, tables_dir)), "hotel", "thirty_day_avg_cost")


def costliest_hotel_job(spark, tables_dir):
    return costliest_hotel(_enriched(spark, tables_dir))
