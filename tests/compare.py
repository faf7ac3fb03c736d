"""Multiset comparison of a Spark result with rows from DuckDB, with a float tolerance."""

import math
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _is_float(v):
    return isinstance(v, float)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if _is_float(a) or _is_float(b):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def _key(row):
    return tuple(None if _is_float(v) else v for v in row)


def _sort_key(row):
    return tuple((v is None, v if v is not None else 0) if _is_float(v) or v is None else (False, 0) for v in row)


def assert_same_rows(spark_df, duck_rows, rel=1e-6, ordered=False):
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs duckdb {len(exp)}"
    if ordered:
        for i, (g, e) in enumerate(zip(got, exp)):
            assert all(_close(a, b, rel) for a, b in zip(g, e)), f"row {i}: spark {g} vs duckdb {e}"
        return
    groups_g, groups_e = defaultdict(list), defaultdict(list)
    for r in got:
        groups_g[_key(r)].append(r)
    for r in exp:
        groups_e[_key(r)].append(r)
    only_g = [k for k in groups_g if len(groups_g[k]) != len(groups_e.get(k, []))]
    assert not only_g, f"groups differ, e.g. spark {only_g[:3]} vs duckdb {[k for k in groups_e if k not in groups_g][:3]}"
    for k, rows_g in groups_g.items():
        rows_e = groups_e[k]
        rows_g, rows_e = sorted(rows_g, key=_sort_key), sorted(rows_e, key=_sort_key)
        for g, e in zip(rows_g, rows_e):
            assert all(_close(a, b, rel) for a, b in zip(g, e)), f"spark {g} vs duckdb {e}"
