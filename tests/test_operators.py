"""Operators and recorded semantics, on small rows built here (with odd rows: NULLs, ties, repeats)."""

from collections import Counter
from datetime import date, datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from stratum.functions.documents import parse_lenient, parse_strict
from stratum.functions.scalar import row_hash, split_fields
from stratum.operators.changes import diff_snapshots, restore_rows, scd1_merge, update_from, upsert
from stratum.operators.masking import mask_constant, mask_partial
from stratum.operators.quality import check_not_null, check_unique
from stratum.operators.relational import delete_where, filter_by_scalar, join_any_key, rows_at_max
from stratum.operators.windows import global_row_number, moving_average, running_total, split_running_total
from stratum.plans import documents as D
from stratum.plans import trading as T

from .compare import assert_same_rows

TRADE_SCHEMA = ("trade_id long, trade_date date, trader_name string, desk string, ticker string, quantity long, "
                "price double, trade_type string, notes string")
QUOTE_SCHEMA = "run_date date, ticker string, open double, high double, low double, close double, volume long"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_worked_example_doubles_pnl_per_leg(spark):
    # The desk's worked example: one stock, one buy and one sell on each of three days.
    days = [(date(2024, 3, 1), 100, 175.50, 178.25), (date(2024, 3, 4), 150, 176.25, 179.50),
            (date(2024, 3, 5), 200, 177.50, 180.25)]
    rows, quotes = [], []
    for i, (d, q, b, s) in enumerate(days):
        rows.append((10 * i + 1, d, "Avery", "Equity Desk", "AAPL", q, b, "BUY", None))
        rows.append((10 * i + 2, d, "Avery", "Equity Desk", "AAPL", q, s, "SELL", "took profit"))
        quotes.append((d, "AAPL", 170.0, 190.0, 160.0, 185.0, 1000))
    trades = spark.createDataFrame(rows, TRADE_SCHEMA)
    prices = T.stage_stock_prices(spark.createDataFrame(quotes, QUOTE_SCHEMA))
    mart = T.pnl_by_desk(T.equity_trade_pnl(trades, prices)).orderBy("trade_date").collect()
    assert [r.total_trades for r in mart] == [1, 2, 3]
    assert [r.total_pnl_usd for r in mart] == [550.0, 1775.0, 3250.0]
    assert [r.cumulative_pnl_usd for r in mart] == [550.0, 2325.0, 5575.0]
    assert T.pnl_ranking(T.pnl_by_desk(T.equity_trade_pnl(trades, prices))).first().total_pnl == 8450.0
    assert T.match_equity_trades(trades).count() == 6


def test_unquoted_leg_drops_only_its_row_and_zero_total_is_on_target(spark):
    rows = [(1, date(2024, 3, 1), "Blake", "Equity Desk", "MSFT", 10, 100.0, "BUY", None),
            (2, date(2024, 3, 4), "Blake", "Equity Desk", "MSFT", 10, 100.0, "SELL", None),
            (3, date(2024, 3, 4), "Blake", "Equity Desk", "MSFT", 5, None, "BUY", None),
            (4, date(2024, 3, 4), "Blake", "Equity desk", "MSFT", 5, 90.0, "SELL", None)]
    trades = spark.createDataFrame(rows, TRADE_SCHEMA)
    prices = T.stage_stock_prices(spark.createDataFrame([(date(2024, 3, 4), "MSFT", 100.0, 101.0, 99.0, 100.0, None)],
                                                        QUOTE_SCHEMA))
    legs = T.equity_trade_pnl(trades, prices).collect()
    # Pair (1, 2) keeps only its quoted sell leg; pair (3, 2) has a NULL price, so NULL P&L.
    assert sorted((r.trade_id, r.buy_trade_id) for r in legs) == [(2, 1), (2, 3), (3, 3)]
    assert {r.buy_trade_id: r.pnl for r in legs if r.trade_id == 2} == {1: 0.0, 3: None}
    weights = spark.createDataFrame([("North America", "Equity Desk", 0.75)], "region string, desk string, target_allocation double")
    target = T.pnl_vs_target(T.pnl_by_desk(T.trade_pnl(T.equity_trade_pnl(trades, prices),
                                                       T.equity_trade_pnl(trades.limit(0), prices))), weights).first()
    assert target.actual_allocation is None and target.allocation_status == "On Target"
    q = T.execution_quality(trades, prices).where("trade_id = 3").first()
    assert q.vs_open_price == "Equal to open" and q.vs_open_performance_pct is None


def test_any_key_join_equals_or_join_without_nested_loops(spark):
    left = spark.createDataFrame([(i, f"v{i}") for i in range(10)], "id long, v string")
    right = spark.createDataFrame([(1, 2), (3, 3), (4, None), (11, 12)], "a long, b long")
    got = join_any_key(left, right, "id", ["a", "b"])
    naive = left.join(right, (F.col("id") == F.col("a")) | (F.col("id") == F.col("b")))
    assert_same_rows(got, [tuple(r) for r in naive.collect()])
    plan = _plan(got)
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_global_row_number_and_moving_average_match_plain_windows(spark):
    # A hot leading key holding a third of the rows, ties broken by the second key, some NULL values.
    rows = [(0 if i % 3 == 0 else i % 17, i, None if i % 11 == 0 else float(i % 7)) for i in range(600)]
    df = spark.createDataFrame(rows, "k long, r long, v double")
    plain = Window.orderBy("k", "r")
    numbered = global_row_number(df, ["k", "r"], "g", ranges=7)
    exp = df.withColumn("g", F.row_number().over(plain))
    assert_same_rows(numbered, [tuple(r) for r in exp.collect()])
    got = moving_average(df, ["k", "r"], "v", 30, "avg_v", block_rows=41)
    exp = df.withColumn("avg_v", F.avg("v").over(plain.rowsBetween(-29, 0)))
    assert_same_rows(got, [tuple(r) for r in exp.collect()], rel=1e-12)
    # The only single-partition exchange carries the per-range counts (one row per range).
    lines = _plan(got).splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles and all("HashAggregate(keys=[__range_id" in lines[i + 1] for i in singles)


def test_null_safe_changes_upsert_and_update(spark):
    schema = "id string, price double, category string, last_updated_at timestamp_ntz"
    target = spark.createDataFrame([("P1", 10.0, "a", datetime(2024, 1, 1)), ("P2", None, "b", datetime(2024, 1, 1))], schema)
    changes = spark.createDataFrame([("P1", None, "a", datetime(2024, 2, 1)), ("P2", None, "b", datetime(2024, 2, 1)),
                                     ("P3", 1.0, "c", datetime(2024, 2, 1))],
                                    "id string, price double, category string, changed_at timestamp_ntz")
    out = {r.id: r for r in scd1_merge(target, changes, ["id"], ["price", "category"], "last_updated_at",
                                       "changed_at").collect()}
    assert out["P1"].price is None and out["P1"].last_updated_at == datetime(2024, 2, 1)
    assert out["P2"].last_updated_at == datetime(2024, 1, 1)
    assert out["P3"].price == 1.0
    up = {r.id: r for r in upsert(target, changes.withColumnRenamed("changed_at", "last_updated_at"), ["id"]).collect()}
    assert up["P1"].price is None and len(up) == 3
    upd = update_from(target, changes, ["id"], {"category": F.col("s.category"), "last_updated_at": F.col("s.changed_at")},
                      where=F.col("s.price").isNotNull())
    assert sorted((r.id, r.last_updated_at) for r in upd.collect()) == [("P1", datetime(2024, 1, 1)), ("P2", datetime(2024, 1, 1))]


def test_diff_restore_and_delete(spark):
    old = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 3.0)], "k string, v double")
    new = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("d", 4.0)], "k string, v double")
    diff = {r.k: r.change_type for r in diff_snapshots(old, new, ["k"], ["v"]).collect()}
    assert diff == {"b": "update", "c": "delete", "d": "insert"}
    once = restore_rows(new, old, ["k"])
    twice = restore_rows(once.drop("restored"), old, ["k"])
    assert once.count() == 4 and twice.count() == 4
    kept = delete_where(old, F.col("v") > 2.0)
    assert sorted(r.k for r in kept.collect()) == ["a", "b"]
    bound = spark.createDataFrame([], "b double")
    assert filter_by_scalar(old, "v", bound, 0.5, ">").count() == 2


def test_json_parsing_and_fields(spark):
    df = spark.createDataFrame([('{"a": {"b": 1,\n}}',), ('{"a": "x,}"}',), ('{"a": 1', )], "s string")
    got = df.select(parse_strict("s").isNotNull().alias("strict"), parse_lenient("s").isNotNull().alias("lenient")).collect()
    assert [(r.strict, r.lenient) for r in got] == [(False, True), (True, True), (False, False)]
    parts = spark.createDataFrame([("a/b/c/d/e/f",), ("a/b",), (None,)], "m string").select(
        *split_fields("m", "/", ["p1", "p2", "p3", "p4", "p5"])).collect()
    assert tuple(parts[0]) == ("a", "b", "c", "d", "e") and tuple(parts[1]) == ("a", "b", None, None, None)
    h = spark.createDataFrame([("ab", "c", " a ", "bc")], "x string, y string, z string, w string").select(
        row_hash(["x", "y"]).alias("h1"), row_hash(["z", "w"]).alias("h2")).first()
    assert h.h1 == h.h2


def test_masks_checks_and_ordering(spark):
    df = spark.createDataFrame([("12-345-678-9012", 5.5), (None, None)], "phone string, bal double")
    out = df.select(mask_partial("phone", "ANALYST").alias("p"),
                    mask_constant("bal", 0, df.schema["bal"].dataType, "ANALYST").alias("b")).collect()
    assert [(r.p, r.b) for r in out] == [("##-###-###-9012", 0.0), (None, 0.0)]
    assert df.select(mask_partial("phone", "SALES_ADMIN").alias("p")).first().p == "12-345-678-9012"
    rows = spark.createDataFrame([(1, None, "x"), (1, 2, ""), (None, None, None)], "a long, b long, c string")
    bad = check_not_null(rows, ["a", "b", "c"]).select("failed_columns").collect()
    assert sorted(r.failed_columns for r in bad) == ["a,b,c", "b"]
    assert check_unique(rows, "a").first().n_records == 2
    sales = spark.createDataFrame([("x", None), ("y", 5.0), ("z", 5.0), (None, 1.0)], "region string, totalsales double")
    assert [r.region for r in D.purchase_sales_by_region(sales).collect()] == ["x", "y", "z", None]
    assert D.top_region(sales).first().region == "x"
    assert [r.region for r in D.lowest_sales_countries(sales.withColumnRenamed("region", "country"), 2)
            .withColumnRenamed("country", "region").collect()] == [None, "y"]
    ties = spark.createDataFrame([(1, 9), (2, 9), (3, None)], "id long, cost long")
    assert sorted(r.id for r in rows_at_max(ties, "cost").collect()) == [1, 2]


def test_spread_only_when_partitions_are_few(spark):
    from stratum.operators.relational import spread
    few = spark.range(0, 100).coalesce(1)
    many = spark.range(0, 100).repartition(spark.sparkContext.defaultParallelism)
    assert spread(few).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spread(many) is many
    assert sorted(r.id for r in spread(few).collect()) == list(range(100))


def test_date_helpers(spark):
    from stratum.functions.scalar import minus_months, seconds_between, year_quarter
    df = spark.createDataFrame([(datetime(2024, 1, 1, 0, 0, 0, 900000), datetime(2024, 1, 1, 0, 0, 1, 100000))],
                               "a timestamp_ntz, b timestamp_ntz")
    # 0.2 s apart but across a second boundary: one boundary crossed.
    assert df.select(seconds_between("a", "b").alias("s")).first().s == 1
    assert minus_months(datetime(2024, 3, 31, 23, 59, 59), 1) == datetime(2024, 2, 29, 23, 59, 59)
    assert minus_months(datetime(2024, 1, 15, 8), 1) == datetime(2023, 12, 15, 8)
    y, q = year_quarter(F.lit(date(2024, 8, 21)))
    row = spark.range(1).select(y.alias("y"), q.alias("q")).first()
    assert (row.y, row.q) == (2024, "Q3")


def test_split_running_total_equals_the_plain_window(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 10 < 7, "hot").when(F.col("id") % 10 == 7, F.lit(None)).otherwise((F.col("id") % 50).cast("string")).alias("k"),
                                    (F.col("id") * 7919 % 1000).alias("at"), F.when(F.col("id") % 3 > 0, F.col("id") % 11 - 5).alias("v"))
    split = split_running_total(rows, ["k"], ["at"], "v", "total", ranges=16)
    assert Counter(split.collect()) == Counter(running_total(rows, ["k"], "at", "v", "total").collect())
    assert split_running_total(rows.limit(0), ["k"], ["at"], "v", "total").count() == 0
