from datetime import datetime, timedelta

import pytest

from stratum.plans import reference_sql
from stratum.plans import workload as W

from .compare import assert_same_rows
from .conftest import duck

ORDERED = {"longest_queries", "repeated_queries", "spilling_queries", "acceleration_candidates",
           "acceleration_by_warehouse", "cache_hit_ratio", "last_delete_statement"}


@pytest.mark.parametrize("name", ["longest_queries", "query_duration_buckets", "repeated_queries",
                                  "query_daily_trend", "queued_load", "spilling_queries",
                                  "acceleration_candidates", "acceleration_by_warehouse", "cache_hit_ratio",
                                  "last_delete_statement", "shipment_range_summary",
                                  "daily_totals_from_summary", "quotes_clustered_write",
                                  "warehouse_load_by_hour", "error_rate_by_warehouse", "task_outages",
                                  "query_times_before_after", "warehouse_chargeback"])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    job = getattr(W, f"{name}_job")
    assert_same_rows(job(spark, tables), duck(tables).execute(reference_sql(name)).fetchall(),
                     ordered=name in ORDERED)


def test_quantiles_within_rank_bound(spark, odd_dir):
    con = duck(odd_dir)
    got = {r.warehouse_name: r for r in W.query_time_quantiles_approx_job(spark, odd_dir).collect()}
    groups = con.execute("select warehouse_name, list(total_elapsed_time order by total_elapsed_time) from query_history "
                         "where total_elapsed_time > 0 and error_code is null group by 1").fetchall()
    assert set(got) == {g for g, _ in groups}
    for wh, values in groups:
        n = len(values)
        assert got[wh].n_queries == n
        for q, v in [(0.5, got[wh].p50_ms), (0.95, got[wh].p95_ms), (0.99, got[wh].p99_ms)]:
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            best = min(abs(r / n - q) for r in ranks)
            nearest = min(abs(r / n - q) for r in range(1, n + 1))
            assert best <= max(0.01, nearest) + 1e-12


def test_lookup_layout_returns_rows(spark, odd_dir):
    got = W.query_lookup_layout_job(spark, odd_dir)
    con = duck(odd_dir)
    exp = con.execute("select * from query_history where query_id in ((select min(query_id) from query_history), "
                      "(select max(query_id) from query_history))").fetchall()
    assert_same_rows(got, exp)


def test_clustered_quotes_hold_disjoint_dates(spark, odd_dir):
    stored = W.quotes_clustered_write_job(spark, odd_dir)
    from pyspark.sql import functions as F
    spans = (stored.groupBy(F.input_file_name().alias("f"))
             .agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi")).orderBy("lo").collect())
    for a, b in zip(spans, spans[1:]):
        assert a.hi < b.lo


def test_quantiles_of_a_large_group(spark):
    from pyspark.sql import functions as F
    df = spark.range(0, 20000).select(F.lit("WH").alias("warehouse_name"), (F.col("id") + 1).alias("total_elapsed_time"),
                                      F.lit(None).cast("string").alias("error_code"))
    r = W.query_time_quantiles(df).collect()[0]
    assert r.n_queries == 20000
    assert (r.p50_ms, r.p95_ms, r.p99_ms) == (10000, 19000, 19800)


def test_longest_tasks_equal_a_sorted_filter(spark, odd_dir):
    got = [(r.run_id, r.duration_seconds) for r in W.longest_tasks_job(spark, odd_dir).collect()]
    rows = duck(odd_dir).execute(f"""select run_id, date_diff('second', query_start_time, completed_time) d from '{odd_dir}/task_history.parquet'
        where upper(state) = 'SUCCEEDED' and query_start_time >= timestamp '2024-03-30 23:59:59' order by d desc nulls last""").fetchall()
    assert len(got) > 5 and sorted(map(str, got)) == sorted(map(str, rows)) and [d for _, d in got] == [d for _, d in rows]


def test_log_lookup_takes_exact_senders_and_each_line_once(spark, odd_dir):
    schema = "log_id long, logged_at timestamp, sender_ip string, receiver_ip string, error_message string"
    rows = [(1, None, "10.0.0.1", "10.0.0.9", "timeout"), (1, None, "10.0.0.1", "10.0.0.9", "timeout"), (2, None, "10.0.0.1", "10.0.0.8", None),
            (3, None, "10.0.0.1:80", "10.0.0.9", "x"), (4, None, " 10.0.0.1", "10.0.0.9", "x"), (5, None, "10.0.0.11", "10.0.0.9", "x"), (6, None, None, "10.0.0.9", "x")]
    found = W.lines_of_senders(spark.createDataFrame(rows, schema), ["10.0.0.1", "10.0.0.7"]).collect()
    assert sorted(map(tuple, found), key=str) == [("10.0.0.1", "timeout", "10.0.0.9"), ("10.0.0.1", None, "10.0.0.8")]
    by_job = W.log_point_lookup_job(spark, odd_dir)
    senders = [r.sender_ip for r in by_job.select("sender_ip").distinct().collect()]
    log = duck(odd_dir).execute(f"select distinct log_id, sender_ip, error_message, receiver_ip from '{odd_dir}/network_log.parquet'").fetchall()
    assert len(senders) == 3 and sorted(map(str, map(tuple, by_job.collect()))) == sorted(str(r[1:]) for r in log if r[1] in senders)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_trade_book_layout_skips_files_by_ticker_and_by_day(spark, request, which):
    tables = request.getfixturevalue(which)
    files = W.trade_book_layout_job(spark, tables).collect()
    tickers, days, total = (duck(tables).execute(f"select {x} from trade_book").fetchone()[0] for x in (
        "list(distinct ticker) filter (ticker is not null)", "list(distinct trade_date)", "count(*)"))
    assert len({f.file for f in files}) == len(files) >= 64 and sum(f.row_count for f in files) == total
    assert max(f.row_count for f in files) <= total / 20
    read = lambda values, low, high: sum(f[low] is not None and f[low] <= v <= f[high] for v in values for f in files) / len(values) / len(files)
    assert read(tickers, "min_ticker", "max_ticker") <= 1 / 3 and read(days, "min_trade_date", "max_trade_date") <= 1 / 3


def test_chargeback_adds_up_to_busy_time(spark):
    schema = "warehouse_name string, user_name string, start_time timestamp_ntz, total_elapsed_time long"
    hour = 3_600_000
    rows = [(None, "a", datetime(2024, 1, 31, 23), 2 * hour), (None, "b", datetime(2024, 1, 31, 23, 30), 30 * 60_000),
            ("W", "a", datetime(2024, 1, 1), 72 * hour), ("W", "a", datetime(2024, 1, 2), 24 * hour), ("W", "b", datetime(2024, 1, 2), 0)]
    got = {(r.month.month, r.warehouse_name, r.user_name): (r.queries, r.run_seconds, r.charged_seconds)
           for r in W.warehouse_chargeback(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(1, None, "a"): (1, 3600, 2700), (1, None, "b"): (1, 1800, 900), (2, None, "a"): (1, 3600, 3600),
                   (1, "W", "a"): (2, 96 * 3600, 72 * 3600)}


def test_one_task_with_many_runs(spark):
    states = ["SUCCEEDED", "FAILED", "FAILED", "SKIPPED", "FAILED", "succeeded"]
    rows = [(i, "T", states[i % 6], datetime(2024, 1, 1) + timedelta(minutes=i // 2), f"e{i}") for i in range(6000)]
    runs = spark.createDataFrame(rows, "run_id long, name string, state string, scheduled_time timestamp_ntz, error_message string")
    got = sorted(W.task_outages(runs).collect(), key=lambda r: r.first_run_id)
    assert [(r.first_run_id, r.failed_runs, r.last_error) for r in got] == [(6 * i + 1, 3, f"e{6 * i + 4}") for i in range(1000)]
    assert got[-1].recovered_at is None and {r.outage_seconds for r in got[:-1]} == {180.0}
