"""Streams fed in chunks, stopped and restarted, and replayed after a lost progress record."""

import os
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stratum.plans import employees as E
from stratum.plans import products as P
from stratum.plans import trading as T
from stratum.session import read_table
from stratum.streaming.batches import table_source
from stratum.streaming.employees import EmployeePayloadStream
from stratum.streaming.network import ReceiverErrorStream, receiver_errors_stream_job
from stratum.streaming.products import ProductDimensionStream
from stratum.streaming.trading import PnlMartStream

from .compare import assert_same_rows
from .conftest import duck


def _chunks(src, sort_col, n):
    table = pq.read_table(src).sort_by(sort_col)
    size = -(-table.num_rows // n)
    return [table.slice(i * size, size) for i in range(n)]


def _drop_last_commit(checkpoint):
    commits = sorted(Path(checkpoint, "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last = commits[-1]
    os.remove(last)
    crc = last.with_name(f".{last.name}.crc")
    if crc.exists():
        os.remove(crc)


@pytest.fixture
def landing():
    return tempfile.mkdtemp(prefix="landing-", dir="/tmp")


def _feed_in_two_runs(job, chunks, landing, with_replay=True):
    half = len(chunks) // 2
    for i, c in enumerate(chunks[:half]):
        pq.write_table(c, f"{landing}/part-{i:04d}.parquet")
    job.run(landing, max_files_per_trigger=1)
    if with_replay:
        _drop_last_commit(f"{job.root}/_checkpoint")
    for i, c in enumerate(chunks[half:], start=half):
        pq.write_table(c, f"{landing}/part-{i:04d}.parquet")
    job.run(landing, max_files_per_trigger=1)
    job.run(landing, max_files_per_trigger=1)


def test_product_streams_equal_replay(spark, odd_dir, landing):
    from stratum.session import work_dir
    feed = pq.read_table(f"{odd_dir}/product_feed.parquet")
    batches = sorted(set(feed.column("batch_id").to_pylist()))
    import pyarrow.compute as pc
    chunks = [feed.filter(pc.equal(feed.column("batch_id"), b)) for b in batches]
    scd1 = ProductDimensionStream(spark, work_dir(spark, "t_scd1"), "scd1")
    scd2 = ProductDimensionStream(spark, work_dir(spark, "t_scd2"), "scd2")
    _feed_in_two_runs(scd1, chunks, landing)
    scd2.run(landing, max_files_per_trigger=1)
    spark_feed = P._feed(spark, odd_dir)
    assert_same_rows(scd1.current(), [tuple(r) for r in P.scd1_replay(spark_feed).collect()])
    assert_same_rows(scd2.current(), [tuple(r) for r in P.scd2_replay(spark_feed).collect()])


def test_pnl_stream_equals_rebuild(spark, sf_dir, landing):
    from stratum.session import work_dir
    job = PnlMartStream(spark, work_dir(spark, "t_pnl_stream"),
                        T.stage_stock_prices(read_table(spark, sf_dir, "stock_quotes")),
                        T.stage_fx_rates(read_table(spark, sf_dir, "fx_quotes")),
                        T.stage_weights(read_table(spark, sf_dir, "desk_targets")))
    _feed_in_two_runs(job, _chunks(f"{sf_dir}/trade_book.parquet", "booked_at", 4), landing)
    assert_same_rows(job.desk_mart(), [tuple(r) for r in T.pnl_by_desk_job(spark, sf_dir).collect()], rel=1e-9)
    assert_same_rows(job.target_mart(), [tuple(r) for r in T.pnl_vs_target_job(spark, sf_dir).collect()], rel=1e-9)


def test_employee_stream_equals_batch_load(spark, odd_dir, landing):
    from stratum.session import work_dir
    job = EmployeePayloadStream(spark, work_dir(spark, "t_emp_stream"))
    _feed_in_two_runs(job, _chunks(f"{odd_dir}/employee_payloads.parquet", "insert_dts", 4), landing)
    load = E.EmployeeLoad(spark, work_dir(spark, "t_emp_batch"))
    full = load.run(E._payloads(spark, odd_dir), watermark=False).select(*E.TARGET_COLUMNS)
    assert_same_rows(job.current(), [tuple(r) for r in full.collect()])


@pytest.mark.parametrize("kind", ["scd1", "scd2"])
def test_product_stream_in_any_order(spark, odd_dir, landing, kind):
    """Files of a folder table in reverse order, each change batch split over two, and the first micro-batch replayed."""
    from stratum.session import work_dir
    table = Path(landing) / "product_feed.parquet"
    table.mkdir()
    feed = pq.read_table(f"{odd_dir}/product_feed.parquet")
    size = -(-feed.num_rows // 4)
    for i in range(4):
        name = table / f"part-{i}.parquet"
        pq.write_table(feed.slice(i * size, size), name)
        os.utime(name, (1_700_000_000 - 60 * i,) * 2)
    job = ProductDimensionStream(spark, work_dir(spark, "t_any_order"), kind)
    job.run(*table_source(spark, landing, "product_feed"), max_files_per_trigger=2)
    replay = P.scd1_replay if kind == "scd1" else P.scd2_replay
    expected = [tuple(r) for r in replay(P._feed(spark, odd_dir)).collect()]
    assert_same_rows(job.current(), expected)
    first = job.log.read(0)
    job.apply(first, 0)
    assert_same_rows(job.table.read(0), [tuple(r) for r in replay(first).collect()])


def test_receiver_errors_equal_a_plain_group_by(spark, odd_dir, landing):
    from stratum.plans import reference_sql
    from stratum.session import work_dir
    expected = duck(odd_dir).execute(reference_sql("receiver_errors_stream")).fetchall()
    assert_same_rows(receiver_errors_stream_job(spark, odd_dir), expected)
    job = ReceiverErrorStream(spark, work_dir(spark, "test_receiver_errors"))
    chunks = _chunks(f"{odd_dir}/network_log.parquet", "error_message", 3)
    _feed_in_two_runs(job, [*chunks, chunks[0]], landing)  # lines shipped again in a later batch
    assert_same_rows(job.current(), expected)


@pytest.mark.parametrize("kind", ["scd1", "scd2"])
def test_a_product_batch_writes_only_its_products(spark, tmp_path, kind):
    from datetime import datetime
    from stratum.streaming.products import FEED_SCHEMA
    job = ProductDimensionStream(spark, str(tmp_path), kind)
    row = lambda key, price, batch: (key, "Lamp", "Home", price, 1.0, "Norvel", 4.0, "U" if batch else "I", batch, datetime(2024, 1, 1 + batch))
    first, second = [row(f"P{i}", 1.0, 0) for i in range(300)] + [row(None, 1.0, 0)], [row("P7", 2.0, 1), row(None, 2.0, 1)]
    job.apply(spark.createDataFrame(first, FEED_SCHEMA), 0)
    job.apply(spark.createDataFrame(second, FEED_SCHEMA), 1)
    assert {r.productid for r in job.table.versions.read(1).collect()} == {"P7", None}
    replay = P.scd1_replay if kind == "scd1" else P.scd2_replay
    assert_same_rows(job.current(), [tuple(r) for r in replay(spark.createDataFrame(first + second, FEED_SCHEMA)).collect()])
    assert job.table.read(0).count() == 301


def test_a_product_batch_does_not_shuffle_the_log(spark, tmp_path, monkeypatch):
    from datetime import datetime
    from stratum.streaming import products
    row = lambda key, batch: (key, "Lamp", "Home", 1.0 + batch, 1.0, "Norvel", 4.0, "U", batch, datetime(2024, 1, 1 + batch))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        job = ProductDimensionStream(spark, str(tmp_path))
        job.apply(spark.createDataFrame([row(f"P{i}", 0) for i in range(50)], products.FEED_SCHEMA), 0)
        plans = []
        write = job.table.write
        monkeypatch.setattr(job.table, "write", lambda rows, epoch: (plans.append(rows._jdf.queryExecution().executedPlan().toString()), write(rows, epoch)))
        for epoch, limit in ((1, 1_000_000), (2, 0)):  # a batch above the limit gives the same products
            monkeypatch.setattr(products, "BROADCAST_CHANGES", limit, raising=False)
            job.apply(spark.createDataFrame([row("P7", epoch), row("P7", epoch)], products.FEED_SCHEMA), epoch)
        assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
        assert [(r.productid, r.price) for r in job.table.versions.read(2).collect()] == [("P7", 3.0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
