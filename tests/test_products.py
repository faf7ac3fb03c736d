"""Product dimensions against a brute-force replay of the batch rules in plain Python."""

import pyarrow.parquet as pq
import pytest

from stratum.operators.changes import scd1_merge, scd2_merge
from stratum.plans import products as P

from .compare import assert_same_rows

ATTRS = P.ATTRIBUTES


def _feed_rows(tables_dir):
    return pq.read_table(f"{tables_dir}/product_feed.parquet").to_pylist()


def _tie_key(r):
    # Newest first; ties by greatest (category, price, stock, rating) with NULL lowest.
    def v(x):
        return (x is not None, x if x is not None else 0)
    return (r["changed_at"], v(r["category"]), v(r["price"]), v(r["stockquantity"]), v(r["rating"]),
            v(r["productname"]), v(r["supplier"]), v(r["op"]))


def _batches(rows):
    per = {}
    for r in rows:
        if r["op"] == "D":
            continue
        k = (r["batch_id"], r["productid"])
        if k not in per or _tie_key(r) > _tie_key(per[k]):
            per[k] = r
    out = {}
    for (b, _), r in per.items():
        out.setdefault(b, []).append(r)
    return [out[b] for b in sorted(out)]


def brute_scd1(rows):
    dim = {}
    for batch in _batches(rows):
        for c in batch:
            cur = dim.get(c["productid"])
            if cur is None or any(cur[a] != c[a] for a in ATTRS):
                dim[c["productid"]] = {**{a: c[a] for a in ATTRS}, "last_updated_at": c["changed_at"]}
    return [(k, *[v[a] for a in ATTRS], v["last_updated_at"]) for k, v in dim.items()]


def brute_scd2(rows):
    closed, active = [], {}
    for batch in _batches(rows):
        for c in batch:
            a = active.get(c["productid"])
            t = c["changed_at"]
            if a is None or a["price"] != c["price"]:
                if a is not None:
                    closed.append({**a, "is_active": False, "end_date": t, "last_updated_at": t})
                active[c["productid"]] = {**{x: c[x] for x in ATTRS}, "productid": c["productid"], "is_active": True,
                                          "start_date": t, "end_date": None, "last_updated_at": t}
            elif a["category"] != c["category"]:
                a["category"] = c["category"]
                a["last_updated_at"] = t
    return [tuple(r[c] for c in P.SCD2_COLUMNS) for r in closed + list(active.values())]


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_replays_match_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = _feed_rows(tables)
    feed = P._feed(spark, tables)
    assert_same_rows(P.scd1_replay(feed), brute_scd1(rows))
    assert_same_rows(P.scd2_replay(feed), brute_scd2(rows))


def test_batch_merges_equal_replay(spark, odd_dir):
    feed = P._feed(spark, odd_dir)
    changes = P.batch_changes(feed)
    batches = sorted(r.batch_id for r in changes.select("batch_id").distinct().collect())
    d1 = spark.createDataFrame([], P._feed(spark, odd_dir).select(P.KEY, *ATTRS, "changed_at").withColumnRenamed(
        "changed_at", "last_updated_at").schema)
    d2 = spark.createDataFrame([], P.scd2_replay(feed).schema)
    for b in batches:
        c = changes.where(f"batch_id = {b}")
        d1 = \
            scd1_merge(d1, c, [P.KEY], ATTRS, "last_updated_at", "changed_at").checkpoint()
        d2 = scd2_merge(d2, c, [P.KEY], ATTRS, P.VERSIONED, P.OVERWRITTEN, "changed_at").checkpoint()
    assert_same_rows(d1, [tuple(r) for r in P.scd1_replay(feed).collect()])
    assert_same_rows(d2.select(*P.SCD2_COLUMNS), [tuple(r) for r in P.scd2_replay(feed).collect()])
    again = scd2_merge(d2, changes.where(f"batch_id = {batches[-1]}"), [P.KEY], ATTRS, P.VERSIONED, P.OVERWRITTEN,
                       "changed_at")
    assert_same_rows(again.select(*P.SCD2_COLUMNS), [tuple(r) for r in d2.select(*P.SCD2_COLUMNS).collect()])
    assert d2.where("is_active").groupBy(P.KEY).count().where("count > 1").count() == 0


def test_snapshots_diff_restore(spark, odd_dir):
    rows = _feed_rows(odd_dir)

    def snap(k):
        best = {}
        for r in rows:
            if r["batch_id"] <= k:
                key = (r["batch_id"], *_tie_key(r))
                if r["productid"] not in best or key > best[r["productid"]][0]:
                    best[r["productid"]] = (key, r)
        return {p: r for p, (_, r) in best.items() if r["op"] != "D"}

    feed = P._feed(spark, odd_dir)
    before = snap(5)
    assert_same_rows(P.product_state_before(feed, 6),
                     [(p, *[r[a] for a in ATTRS], r["changed_at"]) for p, r in before.items()])
    old, new = snap(4), snap(10)
    exp = []
    for p in set(old) | set(new):
        if p not in old:
            exp.append((p, "insert", *[new[p][a] for a in ATTRS]))
        elif p not in new:
            exp.append((p, "delete", *[old[p][a] for a in ATTRS]))
        elif any(old[p][a] != new[p][a] for a in ATTRS):
            exp.append((p, "update", *[new[p][a] for a in ATTRS]))
    assert_same_rows(P.product_snapshot_diff(feed), exp)
    restored = P.product_restore_deleted(feed, 6)
    current = snap(10 ** 9)
    assert restored.where("not restored").count() == len(current)
    assert {r.productid for r in restored.where("restored").collect()} == set(before) - set(current)


def test_full_load_then_four_changes(spark):
    from datetime import datetime
    schema = ("productid string, productname string, category string, price double, stockquantity double, "
              "supplier string, rating double, op string, batch_id long, changed_at timestamp_ntz")
    load = [(f"P{i:03d}", f"Item {i}", "Tools", 100.0 + i, 300.0 + i, "Acme", 3.0, "I", 0, datetime(2024, 1, 1))
            for i in range(1, 101)]
    t = datetime(2024, 1, 8)
    changes = [("P001", "Item 1", "Tools", 500.13, 301.0, "Acme", 3.0, "U", 1, t),   # price: new version
               ("P050", "Item 50", "Tools", 150.0, 250.0, "Acme", 3.0, "U", 1, t),   # stock only: ignored by type 2
               ("P075", "Item 75", "Tools", 175.0, 375.0, "Acme", 4.3, "U", 1, t),   # rating only: ignored by type 2
               ("P100", "Item 100", "Tools", 250.35, 400.0, "Acme", 3.0, "U", 1, t)]  # price: new version
    feed = spark.createDataFrame(load + changes, schema)
    scd1 = P.scd1_replay(feed)
    assert scd1.count() == 100 and scd1.where("last_updated_at = timestamp_ntz'2024-01-08'").count() == 4
    scd2 = P.scd2_replay(feed)
    assert scd2.count() == 102 and scd2.where("is_active").count() == 100
    closed = {r.productid: r.end_date for r in scd2.where("not is_active").collect()}
    assert closed == {"P001": t, "P100": t}
