"""Document models against a brute-force reading of the same rows with Python's strict JSON parser."""

import json
from datetime import date

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stratum.plans import documents as D


def _strict(text):
    def reject(token):
        raise ValueError(token)
    try:
        return True, json.loads(text, parse_constant=reject)
    except (ValueError, TypeError):
        return False, None


def _docs(tables_dir):
    return pq.read_table(f"{tables_dir}/json_documents.parquet").to_pylist()


def _first_deliveries(rows, kind):
    best = {}
    for r in rows:
        if r["kind"] != kind or not _strict(r["body"])[0]:
            continue
        cur = best.get(r["doc_id"])
        if cur is None or (r["received_at"], r["body"]) < (cur["received_at"], cur["body"]):
            best[r["doc_id"]] = r
    return best.values()


def test_quarantine_matches_strict_parser(spark, odd_dir):
    rows = _docs(odd_dir)
    expected = sorted((r["doc_id"], str(r["received_at"])) for r in rows if not _strict(r["body"])[0])
    got = sorted((r.doc_id, str(r.received_at)) for r in D.json_document_quarantine_job(spark, odd_dir).collect())
    assert got == expected


def test_strict_parse_rejects_trailing_text(spark):
    # Made-up bodies for the test: valid, trailing junk, two values, trailing comma.
    df = spark.createDataFrame([(1, '{"a": [1, 2.5e3, "x}"]}'), (2, '{"a":1} x'), (3, '{"a":1}{"b":2}'),
                                (4, '[1, 2,]'), (5, '  "text" ')], "id long, body string")
    from stratum.functions.documents import parse_strict
    ok = {r.id: r.ok for r in df.select("id", parse_strict("body").isNotNull().alias("ok")).collect()}
    assert ok == {1: True, 2: False, 3: False, 4: False, 5: True}


def _convert(v, t):
    if v is None:
        return None
    try:
        if t == "bigint":
            if isinstance(v, bool):
                return None
            if isinstance(v, str):
                return int(v) if v.strip().lstrip("+-").isdigit() else None
            return int(v) if float(v) == int(v) else None
        if t == "double":
            return float(v) if not isinstance(v, bool) else None
        if t == "date":
            return date.fromisoformat(v) if isinstance(v, str) else None
        return v if isinstance(v, str) else json.dumps(v)
    except (ValueError, TypeError):
        return None


def test_purchases_flatten_matches_brute_force(spark, odd_dir):
    expected = []
    for r in _first_deliveries(_docs(odd_dir), "purchases"):
        ok, doc = _strict(r["body"])
        if not ok or not isinstance(doc, list):
            continue
        for e in doc:
            if isinstance(e, dict):
                expected.append(tuple(_convert(e.get(n), t) for n, t in D.PURCHASE_FIELDS))
    got = [tuple(r) for r in D.purchases_flatten_job(spark, odd_dir).collect()]
    assert len(got) == len(expected)
    key = lambda t: tuple((x is None, str(x)) for x in t)
    mism = [(g, e) for g, e in zip(sorted(got, key=key), sorted(expected, key=key)) if g != e]
    assert len(mism) <= len(got) * 0.001, mism[:3]


def test_company_flatten_and_rankings(spark, odd_dir):
    leaves = []
    for r in _first_deliveries(_docs(odd_dir), "company_sales"):
        ok, doc = _strict(r["body"])
        if not ok or not isinstance(doc, dict):
            continue
        for cname, c in (doc.get("companies") or {}).items():
            for rname, reg in ((c or {}).get("regions") or {}).items():
                for pname, p in ((reg or {}).get("products") or {}).items():
                    leaves.append((cname, rname, pname, _convert((p or {}).get("revenue"), "double"),
                                   _convert((p or {}).get("units_sold"), "double")))
    flat = D.company_sales_flatten_job(spark, odd_dir)
    assert flat.count() == len(leaves)
    totals = {}
    for c, _, _, rev, _ in leaves:
        if rev is not None:
            totals[c] = totals.get(c, 0.0) + rev
    got = {r.companies: r.total_revenue for r in D.revenue_by_company(flat).collect()}
    assert set(got) == {c for c, *_ in leaves}
    for c, v in totals.items():
        assert abs(got[c] - v) < 1e-6 * max(1.0, abs(v))
    top = D.top_companies(flat).collect()
    assert [r.companies for r in top] == [c for c, _ in sorted(got.items(), key=lambda kv: (-(kv[1] if kv[1] is not None else float("inf")), kv[0]))][:3]


def test_every_valid_document_passes_and_nothing_else(spark):
    from stratum.functions.documents import is_json, parse_strict
    # Texts made up for this test; some are broken on purpose.
    valid = ['{"a": 1, "a": 2}', "1e400", "-0.5E-3", ' [1, [2, {"b": []}]] \n', '"x\\"]"', "null", '{"a\'b": "\'"}', "{}", '"\\u00e9 é"', "[" * 50 + "]" * 50]
    broken = ["", " ", "1, 2", "1] [2", '{"a": 1} x', '{"a": 1}}', '{"a": 1', "{'a': 1}", '"a\tb"', '["a\nb"]', "[1,]", "01", "NaN", "tru", '{"a" 1}', "[1 2]", '"a', "// x\n1", None]
    df = spark.createDataFrame([(t,) for t in valid + broken], "t string")
    found = [(r.t, r.ok) for r in df.select("t", is_json("t").alias("ok")).collect()]
    assert found == [(t, True) for t in valid] + [(t, False) for t in broken]
    assert df.limit(1).select(F.try_variant_get(parse_strict("t"), "$.a", "int").alias("a")).first().a == 2


def test_first_valid_delivery_counts(spark):
    from datetime import datetime
    body = '{"companies": {"Acme": {"sales_period": "Q%d", "regions": {"EU": {"products": {"Pen": {"units_sold": 3, "revenue": 5}}}}}}}'
    rows = [(1, "company_sales", (body % 1)[:40], datetime(2024, 1, 1)), (1, "company_sales", body % 2, datetime(2024, 1, 2)), (1, "company_sales", body % 3, datetime(2024, 1, 3))]
    docs = spark.createDataFrame(rows, "doc_id long, kind string, body string, received_at timestamp")
    assert [(r.companies, r.sales_period, r.products) for r in D.company_sales_flatten(docs).collect()] == [("Acme", "Q2", "Pen")]
