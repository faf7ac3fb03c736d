"""Workload analytics over a warehouse's query, load and task history.

Every report takes ``as_of`` instead of reading the clock, so a rerun gives the same
answer.  Date bounds are turned into timestamp literals on the driver and compared
with the raw ``start_time`` column, so they reach the Parquet scan as pushed filters
(wrapping the column in a date function would hide them).  The bounds keep the source
reports' own strictness (``after`` a date versus ``on or after`` an instant).
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalar import as_timestamp, midnight, minus_months, seconds_between, to_datetime
from ..operators.windows import global_row_number, split_running_total, with_ranks
from ..session import read_table, work_dir
from ..sources.tables import overwrite_table, read_stored, write_clustered, write_for_lookup, write_grid

DEFAULT_AS_OF = datetime(2024, 3, 31, 23, 59, 59)
DEFAULT_CHANGE = datetime(2024, 3, 1)
DEFAULT_WAREHOUSE = "ANALYTICS_WH"
_DAY_MICROS = 86_400_000_000

# Elapsed-time buckets of the duration report (upper bounds in milliseconds, inclusive).
DURATION_BUCKETS = [(60_000, "Less than 60 seconds"), (300_000, "60 seconds to 5 minutes"),
                    (1_800_000, "5 minutes to 30 minutes")]
LONGEST_BUCKET = "more than 30 minutes"


def _start_on_or_after(ts: datetime):
    return F.col("start_time") >= as_timestamp(ts)


def _day_after(d: date) -> datetime:
    return midnight(d) + timedelta(days=1)


def longest_queries(history: DataFrame, warehouse: str = DEFAULT_WAREHOUSE, as_of: datetime = DEFAULT_AS_OF,
                    k: int = 50) -> DataFrame:
    """The slowest successful queries since yesterday, numbered by partitions scanned.

    The numbering covers every eligible row, so it is a global row number computed in
    parallel; only then are the ``k`` slowest kept.
    """
    as_of = to_datetime(as_of)
    eligible = history.where(
        (F.col("warehouse_name") == warehouse)
        & _start_on_or_after(_day_after(as_of.date() - timedelta(days=1)))
        & (F.col("total_elapsed_time") > 0) & F.col("error_code").isNull() & F.col("partitions_scanned").isNotNull())
    numbered = global_row_number(
        eligible.select("query_id", "query_text", "total_elapsed_time", "partitions_scanned", "partitions_total"),
        [F.col("partitions_scanned").desc(), F.col("query_id").asc()], alias="query_id_int")
    return (numbered.orderBy(F.col("total_elapsed_time").desc(), F.col("query_id").asc()).limit(k)
            .select("query_id", "query_id_int", "query_text",
                    (F.col("total_elapsed_time") / F.lit(1000.0)).alias("query_execution_time_seconds"),
                    "partitions_scanned", "partitions_total"))


def query_duration_buckets(history: DataFrame, warehouse: str = DEFAULT_WAREHOUSE,
                           as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Count of a warehouse's queries in the past month per elapsed-time bucket (errors included)."""
    as_of = to_datetime(as_of)
    month_ago = minus_months(midnight(as_of.date()), 1).date()
    rows = history.where((F.col("warehouse_name") == warehouse) & _start_on_or_after(_day_after(month_ago))
                         & (F.col("total_elapsed_time") > 0))
    bucket = F.lit(LONGEST_BUCKET)
    for upper, label in reversed(DURATION_BUCKETS):
        bucket = F.when(F.col("total_elapsed_time") <= upper, label).otherwise(bucket)
    return rows.groupBy(bucket.alias("buckets")).agg(F.count(F.lit(1)).alias("number_of_queries"))


def repeated_queries(history: DataFrame, warehouse: str = DEFAULT_WAREHOUSE, as_of: datetime = DEFAULT_AS_OF,
                     k: int = 100) -> DataFrame:
    """Query shapes of one warehouse in the last week by total time, with a sample id."""
    as_of = to_datetime(as_of)
    rows = history.where((F.col("warehouse_name") == warehouse)
                         & _start_on_or_after(midnight(as_of.date() - timedelta(days=7))))
    return (rows.groupBy("query_hash")
            .agg(F.count(F.lit(1)).alias("query_count"), F.sum("total_elapsed_time").alias("total_elapsed_time"),
                 F.min("query_id").alias("sample_query_id"))
            .orderBy(F.col("total_elapsed_time").desc_nulls_first(), F.col("query_hash").asc())
            .limit(k))


def most_common_parameterized_hash(history: DataFrame) -> DataFrame:
    """One row: the parameterized hash with the most rows (ties by smallest value)."""
    return (history.groupBy("query_parameterized_hash").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("query_parameterized_hash").asc()).limit(1)
            .select(F.col("query_parameterized_hash").alias("__hash")))


def query_daily_trend(history: DataFrame, hash_value: str | None = None, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily total elapsed time of one parameterized query over the last 30 days."""
    as_of = to_datetime(as_of)
    rows = history.where(_start_on_or_after(midnight(as_of.date() - timedelta(days=30))))
    if hash_value is None:
        rows = rows.join(F.broadcast(most_common_parameterized_hash(history)),
                         F.col("query_parameterized_hash") == F.col("__hash"), "left_semi")
    else:
        rows = rows.where(F.col("query_parameterized_hash") == hash_value)
    return (rows.groupBy(F.to_date("start_time").alias("day"))
            .agg(F.sum("total_elapsed_time").alias("total_elapsed_time"),
                 F.min("query_id").alias("sample_query_id")))


def queued_load(load: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Days and warehouses with queued load in the past month, with summed running and queued load.

    A row counts when its start date, taken as midnight, is on or after the instant one
    month before ``as_of``; that is the first midnight at or after that instant.
    """
    bound = minus_months(to_datetime(as_of), 1)
    first_day = bound if bound == midnight(bound) else midnight(bound) + timedelta(days=1)
    rows = load.where(_start_on_or_after(first_day))
    return (rows.groupBy(F.to_date("start_time").alias("date"), "warehouse_name")
            .agg(F.sum("avg_running").alias("sum_running"), F.sum("avg_queued_load").alias("sum_queued"))
            .where(F.col("sum_queued") > 0))


def longest_tasks(tasks: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Successful scheduled tasks started in the last day, all columns, longest first (whole seconds).

    The state counts in upper or lower case; runs without a completion time come last.
    """
    since = to_datetime(as_of) - timedelta(days=1)
    rows = tasks.where((F.upper("state") == "SUCCEEDED") & (F.col("query_start_time") >= as_timestamp(since)))
    return (rows.withColumn("duration_seconds", seconds_between("query_start_time", "completed_time"))
            .orderBy(F.col("duration_seconds").desc_nulls_last(), F.col("query_start_time").asc()))


def spilling_queries(history: DataFrame, as_of: datetime = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Recent queries that spilled, smallest remote spill first (the report's own order)."""
    as_of = to_datetime(as_of)
    rows = history.where(((F.col("bytes_spilled_to_local_storage") > 0)
                          | (F.col("bytes_spilled_to_remote_storage") > 0))
                         & _start_on_or_after(_day_after(as_of.date() - timedelta(days=45))))
    return (rows.orderBy(F.col("bytes_spilled_to_remote_storage").asc(),
                         F.col("bytes_spilled_to_local_storage").desc(), F.col("query_id").asc())
            .limit(k)
            .select("query_id", F.substring("query_text", 1, 50).alias("partial_query_text"), "user_name",
                    "warehouse_name", "bytes_spilled_to_local_storage", "bytes_spilled_to_remote_storage"))


def _acceleration_rows(history: DataFrame, as_of: datetime) -> DataFrame:
    since = to_datetime(as_of) - timedelta(days=7)
    return history.where(F.col("eligible_query_acceleration_time").isNotNull()
                         & (F.col("start_time") > as_timestamp(since)))


def acceleration_candidates(history: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Queries of the past week that could use query acceleration, by eligible time."""
    return (_acceleration_rows(history, as_of).select("query_id", "eligible_query_acceleration_time")
            .orderBy(F.col("eligible_query_acceleration_time").desc(), F.col("query_id").asc()))


def acceleration_by_warehouse(history: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Warehouses by total query time eligible for acceleration in the past week."""
    return (_acceleration_rows(history, as_of).groupBy("warehouse_name")
            .agg(F.sum("eligible_query_acceleration_time").alias("total_eligible_time"))
            .orderBy(F.col("total_eligible_time").desc(), F.col("warehouse_name").asc_nulls_last()))


def cache_hit_ratio(history: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per warehouse over the past month: queries, bytes and the byte-weighted share read from cache."""
    rows = history.where(_start_on_or_after(minus_months(to_datetime(as_of), 1)) & (F.col("bytes_scanned") > 0))
    return (rows.groupBy("warehouse_name")
            .agg(F.count(F.lit(1)).alias("query_count"), F.sum("bytes_scanned").alias("bytes_scanned"),
                 F.sum(F.col("bytes_scanned") * F.col("percentage_scanned_from_cache")).alias("bytes_scanned_from_cache"))
            .withColumn("percent_scanned_from_cache",
                        F.try_divide(F.col("bytes_scanned_from_cache"), F.col("bytes_scanned")))
            .orderBy(F.col("percent_scanned_from_cache").asc(), F.col("warehouse_name").asc_nulls_last()))


def last_statement(history: DataFrame, prefix: str = "delete") -> DataFrame:
    """The newest statement whose text starts with ``prefix`` in any letter case (ties: larger id)."""
    return (history.where(F.lower(F.substring("query_text", 1, len(prefix))) == prefix.lower())
            .orderBy(F.col("start_time").desc(), F.col("query_id").desc()).limit(1)
            .select("query_id", "query_text", "start_time"))


def query_time_quantiles(history: DataFrame) -> DataFrame:
    """Median, 95th and 99th percentile of successful query time per warehouse, each the value at the nearest rank.

    Rows are first counted per distinct time, map-side, so the running count that finds the
    ranks sees each time of a warehouse once, however many queries took that long.
    """
    name, time = "warehouse_name", "total_elapsed_time"
    counts = (history.where((F.col(time) > 0) & F.col("error_code").isNull())
              .groupBy(name, time).agg(F.count(F.lit(1)).alias("n")))
    rank = lambda q: F.greatest(F.lit(1), F.round(F.col("n_rows") * F.lit(q)))
    return with_ranks(counts, [name], time).groupBy(name, F.col("n_rows").alias("n_queries")).agg(*[
        F.min(F.when(F.col("last_rank") >= rank(q), F.col(time))).alias(alias)
        for alias, q in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99))])


def query_times_before_after(history: DataFrame, changed_at: datetime = DEFAULT_CHANGE) -> DataFrame:
    """Median time of each query shape before and after a change, for shapes that ran on both sides.

    Successful queries are counted per distinct time first, so a dashboard's query that makes up
    much of the history costs no more than its distinct times.
    """
    shape, time = "query_parameterized_hash", "total_elapsed_time"
    counts = (history.where((F.col(time) > 0) & F.col("error_code").isNull())
              .groupBy(shape, (F.col("start_time") >= as_timestamp(changed_at)).alias("after"), time)
              .agg(F.count(F.lit(1)).alias("n"), F.min("query_id").alias("first_id")))
    at_rank = lambda rank: F.min(F.when(F.col("last_rank") >= rank, F.col(time)))
    rows = F.col("n_rows")
    sides = (with_ranks(counts, [shape, "after"], time).groupBy(shape, "after", "n_rows")
             .agg(((at_rank(F.floor((rows + 1) / 2)) + at_rank(F.floor(rows / 2) + 1)) / 2).alias("median"),
                  F.min("first_id").alias("first_id")))
    side = lambda column, after: F.max(F.when(F.col("after") == after, F.col(column)))
    return (sides.groupBy(shape)
            .agg(side("n_rows", False).alias("runs_before"), side("n_rows", True).alias("runs_after"),
                 side("median", False).alias("median_before_ms"), side("median", True).alias("median_after_ms"),
                 F.min("first_id").alias("sample_query_id"))
            .where(F.col("runs_before").isNotNull() & F.col("runs_after").isNotNull())
            .select(shape, "runs_before", "runs_after", "median_before_ms", "median_after_ms",
                    ((F.col("median_after_ms") - F.col("median_before_ms")) / F.col("median_before_ms") * 100).alias("change_pct"),
                    "sample_query_id"))


def task_outages(tasks: DataFrame) -> DataFrame:
    """Each unbroken series of failed runs of a task, with its length and when the task worked again.

    Runs with the same number of successes before them are one series and the success that ends
    it, so counting successes over time and grouping by that count finds all series at once.
    """
    ended = (tasks.where(F.col("state").isin("SUCCEEDED", "FAILED"))
             .select("name", "run_id", "scheduled_time", "error_message", (F.col("state") == "SUCCEEDED").cast("long").alias("success")))
    failed = F.col("success") == 0
    counted = split_running_total(ended, ["name"], ["scheduled_time", "run_id"], "success", "successes")
    run = F.when(failed, F.struct("scheduled_time", "run_id", "error_message"))
    series = (counted.groupBy("name", (F.col("successes") - F.col("success")).alias("series"))
              .agg(F.min(run).alias("first"), F.max(run).alias("last"), F.count_if(failed).alias("failed_runs"),
                   F.max(F.when(~failed, F.col("scheduled_time"))).alias("recovered_at"))
              .where(F.col("failed_runs") > 0))
    return series.select("name", F.col("first.run_id").alias("first_run_id"), F.col("first.scheduled_time").alias("failed_from"),
                         F.col("last.scheduled_time").alias("failed_until"), "failed_runs", F.col("last.error_message").alias("last_error"),
                         "recovered_at", (F.timestamp_diff("MICROSECOND", "first.scheduled_time", "recovered_at") / 1e6).alias("outage_seconds"))


def warehouse_chargeback(history: DataFrame) -> DataFrame:
    """Busy time of each warehouse and month, divided among the users whose queries kept it running.

    Each moment is split equally among the queries that run at it.  Queries are cut at midnight,
    so every day of a warehouse is worked out by itself: the share that one query has earned since
    midnight is summed up over the day's starts and ends, and a query is charged the difference
    between its end and its start.
    """
    micros = lambda start, end: F.timestamp_diff("MICROSECOND", start, end)
    start, length = F.col("start_time").cast("timestamp_ntz"), F.col("total_elapsed_time") * 1000
    queries = (history.where(F.col("total_elapsed_time") > 0)
               .select("warehouse_name", "user_name", F.to_date(start).alias("first_day"),
                       micros(F.to_date(start).cast("timestamp_ntz"), start).alias("begins"), length.alias("length")))
    last = F.floor((F.col("begins") + F.col("length") - 1) / _DAY_MICROS).cast("int")
    days = queries.select("*", F.explode(F.sequence(F.lit(0), last)).alias("later"))
    midnight_at = F.col("later") * F.lit(_DAY_MICROS)
    parts = days.select("warehouse_name", "user_name", F.date_add("first_day", F.col("later")).alias("day"),
                        F.greatest(F.col("begins") - midnight_at, F.lit(0)).alias("from"),
                        F.least(F.col("begins") + F.col("length") - midnight_at, F.lit(_DAY_MICROS)).alias("to"), "later")
    new_in_month = ((F.col("later") == 0) | (F.dayofmonth("day") == 1)).cast("long")
    ends = (parts.select("warehouse_name", "user_name", "day", F.inline(F.array(
                F.struct(F.col("from").alias("at"), F.lit(1).alias("change"), new_in_month.alias("queries")),
                F.struct(F.col("to").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("queries")))))
            .groupBy("warehouse_name", "day", "at", "user_name").agg(F.sum("change").alias("change"), F.sum("queries").alias("queries")))
    in_day = Window.partitionBy("warehouse_name", "day").orderBy("at")
    moments = (ends.groupBy("warehouse_name", "day", "at").agg(F.sum("change").alias("change"))
               .withColumns({"running": F.sum("change").over(in_day), "next": F.lead("at").over(in_day)})
               .withColumn("share", F.when(F.col("running") > 0, (F.col("next") - F.col("at")) / F.col("running")).otherwise(0.0))
               .select(F.col("warehouse_name").alias("m_name"), F.col("day").alias("m_day"), F.col("at").alias("m_at"),
                       F.coalesce(F.sum("share").over(in_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("earned")))
    same = F.col("warehouse_name").eqNullSafe(F.col("m_name")) & (F.col("day") == F.col("m_day")) & (F.col("at") == F.col("m_at"))
    return (ends.join(moments, same)
            .groupBy(F.trunc("day", "month").alias("month"), "warehouse_name", "user_name")
            .agg(F.sum("queries").alias("queries"), (F.sum(-F.col("change") * F.col("at")) / 1e6).alias("run_seconds"),
                 (F.sum(-F.col("change") * F.col("earned")) / 1e6).alias("charged_seconds")))


def query_concurrency(history: DataFrame, limit: int = 4) -> DataFrame:
    """For how long each number of queries ran at the same time on a warehouse, and when first.

    Starts and ends are summed per moment and counted up within each day.  What still runs at
    a day's start, and when the next moment after its last one comes, is known from one row
    per day, so a busy warehouse spreads over many tasks and no query is cut at midnight.
    """
    name = "warehouse_name"
    queries = history.where(F.col("total_elapsed_time") > 0)
    length = F.make_dt_interval(secs=(F.col("total_elapsed_time") / 1000).cast("decimal(18,6)"))
    moments = (queries.select(name, F.inline(F.array(
        F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change")),
        F.struct((F.col("start_time") + length).alias("at"), F.lit(-1).alias("change")))))
        .groupBy(name, "at").agg(F.sum("change").alias("change")).withColumn("day", F.to_date("at")))
    by_day = Window.partitionBy(name).orderBy("day")
    days = (moments.groupBy(name, "day").agg(F.sum("change").alias("change"), F.min("at").alias("first"))
            .select(F.col(name).alias("d_name"), F.col("day").alias("d_day"),
                    (F.sum("change").over(by_day) - F.col("change")).alias("carried"), F.lead("first").over(by_day).alias("next_first")))
    in_day = Window.partitionBy(name, "day").orderBy("at")
    steps = (moments.withColumns({"so_far": F.sum("change").over(in_day), "next": F.lead("at").over(in_day)})
             .join(days, F.col(name).eqNullSafe(F.col("d_name")) & (F.col("day") == F.col("d_day")))
             .select(name, "at", (F.col("carried") + F.col("so_far")).alias("running"), F.coalesce("next", "next_first").alias("until")))
    return (steps.where(F.col("running") > 0).groupBy(name, "running")
            .agg((F.sum(F.timestamp_diff("MICROSECOND", "at", "until")) / 1e6).alias("seconds"), F.min("at").alias("first_at"))
            .withColumn("over_limit", F.col("running") > limit))


def shipment_range_summary(lineitem: DataFrame, anchor: date = date(2001, 11, 1), days: int = 90) -> DataFrame:
    """Sum and mean of quantity and price, and a row count, for ship dates on or after ``anchor - days``."""
    since = midnight(anchor - timedelta(days=days))
    rows = lineitem.where(F.col("l_shipdate") >= as_timestamp(since).cast(lineitem.schema["l_shipdate"].dataType))
    return rows.agg(F.sum("l_quantity").alias("sum_qty"), F.sum("l_extendedprice").alias("sum_base_price"),
                    F.avg("l_quantity").alias("avg_qty"), F.avg("l_extendedprice").alias("avg_price"),
                    F.count(F.lit(1)).alias("count_order"))


def order_summary(orders: DataFrame) -> DataFrame:
    """Pre-aggregated orders: total price per calendar order date."""
    return orders.groupBy(F.to_date("o_orderdate").alias("orderdate")).agg(F.sum("o_totalprice").alias("total_price"))


def daily_totals_from_summary(summary: DataFrame) -> DataFrame:
    """Total price per order date, answered from the stored summary (re-aggregated, so any grain works)."""
    return summary.groupBy("orderdate").agg(F.sum("total_price").alias("total_price"))


def point_lookup(table: DataFrame, column: str, values: list, select: list[str] | None = None) -> DataFrame:
    """Rows whose ``column`` is one of a few literal values (pushed to the scan's statistics and bloom filters)."""
    rows = table.where(F.col(column).isin(values))
    return rows.select(*select) if select else rows


def lines_of_senders(log: DataFrame, senders: list[str]) -> DataFrame:
    """What the connections of a few senders ended with, each logged line once.

    Addresses match exactly: one with a port or padding is another sender.
    """
    lines = point_lookup(log, "sender_ip", senders, ["log_id", "sender_ip", "error_message", "receiver_ip"])
    return lines.dropDuplicates(["log_id"]).drop("log_id")


# ---------------------------------------------------------------- jobs over a tables folder

def _history(spark, tables_dir):
    return read_table(spark, tables_dir, "query_history")


def longest_queries_job(spark, tables_dir):
    return longest_queries(_history(spark, tables_dir))


def query_duration_buckets_job(spark, tables_dir):
    return query_duration_buckets(_history(spark, tables_dir))


def repeated_queries_job(spark, tables_dir):
    return repeated_queries(_history(spark, tables_dir))


def query_daily_trend_job(spark, tables_dir):
    return query_daily_trend(_history(spark, tables_dir))


def queued_load_job(spark, tables_dir):
    return queued_load(read_table(spark, tables_dir, "warehouse_load"))


def spilling_queries_job(spark, tables_dir):
    return spilling_queries(_history(spark, tables_dir))


def acceleration_candidates_job(spark, tables_dir):
    return acceleration_candidates(_history(spark, tables_dir))


def acceleration_by_warehouse_job(spark, tables_dir):
    return acceleration_by_warehouse(_history(spark, tables_dir))


def cache_hit_ratio_job(spark, tables_dir):
    return cache_hit_ratio(_history(spark, tables_dir))


def last_delete_statement_job(spark, tables_dir):
    return last_statement(_history(spark, tables_dir), "delete")


def query_time_quantiles_approx_job(spark, tables_dir):
    return query_time_quantiles(_history(spark, tables_dir))


def shipment_range_summary_job(spark, tables_dir):
    """Store line items clustered by ship date and order, then summarize the range from the stored layout."""
    path = f"{work_dir(spark, 'lineitem_clustered')}/lineitem"
    write_clustered(read_table(spark, tables_dir, "lineitem"), path, ["l_shipdate", "l_orderkey"])
    return shipment_range_summary(read_stored(spark, path))


def daily_totals_from_summary_job(spark, tables_dir):
    """Write the pre-aggregated order summary, then answer from it."""
    path = f"{work_dir(spark, 'order_summary')}/daily_order_totals"
    overwrite_table(order_summary(read_table(spark, tables_dir, "orders")), path)
    return daily_totals_from_summary(read_stored(spark, path))


def quotes_clustered_write_job(spark, tables_dir):
    """Store stock quotes range-partitioned by date (disjoint date ranges per file), sorted by date and ticker."""
    path = f"{work_dir(spark, 'quotes_clustered')}/stock_quotes"
    write_clustered(read_table(spark, tables_dir, "stock_quotes"), path, ["run_date"], ["run_date", "ticker"])
    return read_stored(spark, path)


def query_lookup_layout_job(spark, tables_dir, ids: list[str] | None = None):
    """Store the history with a per-file bloom filter on query id, then look up a few ids in it."""
    history = _history(spark, tables_dir)
    path = f"{work_dir(spark, 'query_lookup')}/query_history"
    write_for_lookup(history, path, "query_id")
    stored = read_stored(spark, path)
    if ids is None:
        bounds = stored.agg(F.min("query_id").alias("lo"), F.max("query_id").alias("hi")).first()
        ids = [v for v in (bounds.lo, bounds.hi) if v is not None]
    return point_lookup(stored, "query_id", ids).select(*history.columns)


def warehouse_load_by_hour(load: DataFrame) -> DataFrame:
    """Per warehouse and hour of day: mean running and queued load over the hours with load, and their count."""
    return (load.groupBy("warehouse_name", F.hour("start_time").alias("hour_of_day"))
            .agg(F.avg("avg_running").alias("mean_running"), F.avg("avg_queued_load").alias("mean_queued"),
                 F.count(F.lit(1)).alias("n_hours")))


def error_rate_by_warehouse(history: DataFrame) -> DataFrame:
    """Per warehouse (NULL is a group): queries, failed queries and the failed share."""
    return (history.groupBy("warehouse_name")
            .agg(F.count(F.lit(1)).alias("n_queries"), F.count("error_code").alias("n_errors"))
            .withColumn("error_share", F.col("n_errors") / F.col("n_queries")))


def warehouse_load_by_hour_job(spark, tables_dir):
    return warehouse_load_by_hour(read_table(spark, tables_dir, "warehouse_load"))


def error_rate_by_warehouse_job(spark, tables_dir):
    return error_rate_by_warehouse(_history(spark, tables_dir))


def query_concurrency_job(spark, tables_dir):
    return query_concurrency(_history(spark, tables_dir))


def longest_tasks_job(spark, tables_dir):
    return longest_tasks(read_table(spark, tables_dir, "task_history"))


def log_point_lookup_job(spark, tables_dir, senders: int = 3):
    """Store the network log for lookups by sender, then look up the senders whose connections failed last."""
    log = read_table(spark, tables_dir, "network_log")
    path = f"{work_dir(spark, 'network_log')}/log"
    write_for_lookup(log, path, "sender_ip")
    failed = log.where("error_message is not null and sender_ip is not null").groupBy("sender_ip").agg(F.max("logged_at").alias("last"))
    latest = [r.sender_ip for r in failed.orderBy(F.desc("last"), "sender_ip").limit(senders).collect()]
    return lines_of_senders(read_stored(spark, path), latest)


def trade_book_layout_job(spark, tables_dir):
    """Store the trade book so that reads of one ticker or of one day skip most files; returns each file's ranges."""
    path = f"{work_dir(spark, 'trade_book_layout')}/trades"
    write_grid(read_table(spark, tables_dir, "trade_book"), path, "ticker", "trade_date")
    return read_stored(spark, path).groupBy(F.regexp_extract("_metadata.file_path", "[^/]+/[^/]+$", 0).alias("file")).agg(
        F.count("*").alias("row_count"), F.min("trade_date").alias("min_trade_date"), F.max("trade_date").alias("max_trade_date"),
        F.min("ticker").alias("min_ticker"), F.max("ticker").alias("max_ticker"))


def query_times_before_after_job(spark, tables_dir):
    return query_times_before_after(read_table(spark, tables_dir, "query_history"))


def task_outages_job(spark, tables_dir):
    return task_outages(read_table(spark, tables_dir, "task_history"))


def warehouse_chargeback_job(spark, tables_dir):
    return warehouse_chargeback(read_table(spark, tables_dir, "query_history"))
