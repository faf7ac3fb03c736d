"""Employee load against a brute-force reading of the payloads in plain Python."""

import hashlib
import json
import re
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from stratum.plans import employees as E
from stratum.session import work_dir

from .compare import assert_same_rows

TRAILING = re.compile(r'("(?:[^"\\]|\\.)*")|,(?=\s*[}\]])')


def _parse(text):
    def reject(token):
        raise ValueError(token)
    for candidate in (text, TRAILING.sub(lambda m: m.group(1) or "", text)):
        try:
            return json.loads(candidate, parse_constant=reject)
        except (ValueError, TypeError):
            continue
    return None


def _int(s):
    return int(s.strip()) if isinstance(s, str) and re.fullmatch(r"[+-]?[0-9]+", s.strip()) else None


def _ts(s):
    try:
        return datetime.fromisoformat(s.replace("Z", "")) if isinstance(s, str) else None
    except ValueError:
        return None


def _date_ok(s):
    try:
        return bool(re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s)) and date.fromisoformat(s) is not None
    except ValueError:
        return False


def brute(tables_dir):
    rows = pq.read_table(f"{tables_dir}/employee_payloads.parquet").to_pylist()
    violations, versions = [], []
    for r in rows:
        doc = _parse(r["json_payload"])
        key = (r["payload_number"], r["insert_dts"])
        if not isinstance(doc, dict):
            violations.append((*key, "unparsable"))
            continue
        d, m = doc.get("data") or {}, doc.get("metadata") or {}
        broken = []
        if d.get("empId") is None:
            broken.append("empid_missing")
        elif _int(d["empId"]) is None:
            broken.append("empid_not_integer")
        if _int(d.get("age")) is None:
            broken.append("age_not_integer")
        for f in ("name", "gender", "location"):
            if d.get(f) is None:
                broken.append(f"{f}_missing")
        if d.get("date") is not None and not _date_ok(d["date"]):
            broken.append("date_invalid")
        lm = _ts(m.get("lastModified"))
        if lm is None:
            broken.append("last_modified_invalid")
        violations += [(*key, b) for b in broken]
        if not broken:
            h = hashlib.md5("".join(str(d[f]).strip() for f in ("empId", "name", "age", "gender", "location"))
                            .encode()).hexdigest()
            versions.append(dict(empid=_int(d["empId"]), name=d["name"], age=_int(d["age"]), gender=d["gender"],
                                 location=d["location"], date=date.fromisoformat(d["date"]) if d.get("date") else None,
                                 record_timestamp=lm, record_status=m.get("status"), md5_hash=h,
                                 order=(lm, r["payload_number"], r["insert_dts"])))
    hist = {}
    for v in versions:
        k = (v["empid"], v["md5_hash"])
        if k not in hist or v["order"] > hist[k]["order"]:
            hist[k] = v
    target = {}
    for v in hist.values():
        if v["empid"] not in target or v["order"] > target[v["empid"]]["order"]:
            target[v["empid"]] = v
    return violations, hist, target


@pytest.fixture(scope="module")
def expected(odd_dir):
    return brute(odd_dir)


def test_violations(spark, odd_dir, expected):
    violations, _, _ = expected
    assert_same_rows(E.employee_contract_violations_job(spark, odd_dir), violations)


def test_history_and_target(spark, odd_dir, expected):
    _, hist, target = expected
    load = E.EmployeeLoad(spark, work_dir(spark, "employee_test"))
    got_target = load.run(E._payloads(spark, odd_dir)).select(*E.TARGET_COLUMNS)
    assert_same_rows(load.history().select(*E.HISTORY_COLUMNS),
                     [tuple(v[c] for c in E.HISTORY_COLUMNS) for v in hist.values()])
    assert_same_rows(got_target, [tuple(v[c] for c in E.HISTORY_COLUMNS) for v in target.values()])


def test_failed_run_then_rerun_gives_same_tables(spark, odd_dir, expected):
    _, hist, target = expected
    load = E.EmployeeLoad(spark, work_dir(spark, "employee_fail"))
    payloads = E._payloads(spark, odd_dir)
    with pytest.raises(RuntimeError):
        load.run(payloads, fail_after_history=True)
    assert load.low_watermark() == E.DEFAULT_LOW
    statuses = sorted(r.status for r in load.ledger().collect())
    assert statuses == ["Failed", "Running"]
    got = load.run(payloads).select(*E.TARGET_COLUMNS)
    assert_same_rows(got, [tuple(v[c] for c in E.HISTORY_COLUMNS) for v in target.values()])
    assert load.low_watermark() == E.DEFAULT_AS_OF
    # A second run with the same input adds nothing.
    again = load.run(payloads, as_of=datetime(2024, 7, 2)).select(*E.TARGET_COLUMNS)
    assert_same_rows(again, [tuple(v[c] for c in E.HISTORY_COLUMNS) for v in target.values()])


def test_empty_source_stops_early(spark):
    load = E.EmployeeLoad(spark, work_dir(spark, "employee_empty"))
    assert load.run(spark.createDataFrame([], E.PAYLOAD_SCHEMA)) is None
    assert load.low_watermark() == E.DEFAULT_LOW


def test_late_payloads(spark, odd_dir):
    rows = pq.read_table(f"{odd_dir}/employee_payloads.parquet").to_pylist()
    low = E.DEFAULT_LATE_LOW
    exp = []
    for r in rows:
        doc = _parse(r["json_payload"])
        if doc is None:
            continue
        lm = _ts(((doc.get("metadata") or {}) if isinstance(doc, dict) else {}).get("lastModified"))
        if r["insert_dts"] > low and lm is not None and lm <= low:
            exp.append((r["payload_number"], r["insert_dts"], _int((doc.get("data") or {}).get("empId")), lm))
    assert_same_rows(E.late_payloads_job(spark, odd_dir), exp)


def test_recent_runs_report(spark, odd_dir):
    rows = E.recent_load_runs_job(spark, odd_dir).collect()
    assert len(rows) == 4
    assert sorted(r.status for r in rows) == ["Running", "Running", "Success", "Success"]
    times = [r.insert_dts for r in rows]
    assert times == sorted(times, reverse=True)


def _payload(emp, name, age, location, modified, status="insert"):
    # Made-up HR payload for the test, with the trailing comma the landed documents carry.
    return ('{"data": {"empId": "%s", "name": "%s", "age": "%s", "gender": "Female", "location": "%s", '
            '"date": "2023-01-02"}, "metadata": {"status": "%s", "lastModified": "%sT10:00:00.000000Z",\n}}'
            % (emp, name, age, location, status, modified))


def test_two_batches_with_watermark(spark):
    from decimal import Decimal
    batch1 = [(_payload(100 + i, f"Person {i}", 30 + i, "Dallas" if i == 2 else "Austin", "2023-06-16"),
               Decimal(i), datetime(2023, 6, 16, 12)) for i in range(1, 6)]
    batch2 = [(_payload(102, "Person 2", 32, "Texas", "2023-07-23"), Decimal(6), datetime(2023, 7, 23, 12)),
              (_payload(107, "Person 7", 37, "Austin", "2023-07-23", "update"), Decimal(7), datetime(2023, 7, 23, 12))]
    first = spark.createDataFrame(batch1, E.PAYLOAD_SCHEMA)
    both = spark.createDataFrame(batch1 + batch2, E.PAYLOAD_SCHEMA)
    load = E.EmployeeLoad(spark, work_dir(spark, "employee_batches"))
    t1 = load.run(first, as_of=datetime(2023, 7, 1))
    first_insert = {r.employee_id: r.insert_dts for r in t1.collect()}
    t2 = load.run(both, as_of=datetime(2023, 8, 1))
    assert load.history().count() == 7 and t2.count() == 6
    rows = {r.employee_id: r for r in t2.collect()}
    assert rows[102].employee_location == "Texas" and rows[102].insert_dts == first_insert[102]
    assert rows[107].record_status == "update"
    # With a first run after the second batch's source time, that batch arrives late and is skipped.
    late = E.EmployeeLoad(spark, work_dir(spark, "employee_late"))
    late.run(first, as_of=datetime(2023, 8, 1))
    assert late.run(both, as_of=datetime(2023, 9, 1)).count() == 5
    windows = E.load_windows(load.ledger(), load.ledger(), datetime(2023, 9, 1)).first()
    assert windows.low_watermark_datetime == datetime(2023, 8, 1)


def test_second_run_with_nothing_new_changes_no_row(spark, odd_dir):
    from stratum.session import work_dir
    load = E.EmployeeLoad(spark, work_dir(spark, "t_emp_twice"))
    payloads = E._payloads(spark, odd_dir)
    first = load.run(payloads).collect()
    from datetime import timedelta
    second = load.run(payloads.limit(1), as_of=E.DEFAULT_AS_OF + timedelta(days=1)).collect()
    assert sorted(map(str, first)) == sorted(map(str, second))


def test_long_employee_ids(spark):
    from stratum.functions.scalar import integer_from_text
    texts = spark.createDataFrame([("0000000000000000000042",), ("9223372036854775807",), ("9223372036854775808",), ("n/a",)], "t string")
    assert [r[0] for r in texts.select(integer_from_text("t")).collect()] == [42, 9223372036854775807, None, None]


def test_headcount_by_month_equals_a_plain_count(spark, odd_dir):
    versions = E.valid_versions(spark.read.parquet(f"{odd_dir}/employee_payloads.parquet")).collect()
    month = lambda r: r.record_timestamp.year * 12 + r.record_timestamp.month - 1
    span = range(min(map(month, versions)), max(map(month, versions)) + 1)
    at_end = {span[0] - 1: {}}
    for m in span:
        upto = sorted((r for r in versions if month(r) <= m), key=lambda r: (r.record_timestamp, r.payload_number, r.source_insert_dts))
        at_end[m] = {r.empid: r.location.strip(" ").lower() for r in upto}
    expected = {}
    for m in span:
        now, before = at_end[m], at_end[m - 1]
        for place in {*now.values(), *before.values()}:
            here, there = {e for e in now if now[e] == place}, {e for e in before if before[e] == place}
            expected[m, place] = (len(here), len(here - before.keys()), len((here & before.keys()) - there), len(there - here))
    got = {(r.month.year * 12 + r.month.month - 1, r.location): (r.employees, r.joined, r.moved_in, r.moved_out)
           for r in E.headcount_by_month_job(spark, odd_dir).collect()}
    assert got == expected and len(got) > 20


def test_filters_do_not_parse_payloads_again(spark, odd_dir):
    payloads = E._payloads(spark, odd_dir)
    for rows in (E.contract_violations(payloads), E.valid_versions(payloads), E.late_payloads(payloads)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert not [line for line in plan.splitlines() if "Filter" in line and "json_payload" in line]


def test_headcount_parses_payloads_once(spark, odd_dir):
    plan = E.headcount_by_month(E.valid_versions(E._payloads(spark, odd_dir)))._jdf.queryExecution().optimizedPlan().toString()
    assert "json_payload" not in plan
