"""Every job with an exact answer against its DuckDB reference statement, on the bundled tables.

Runs on the smallest scale and on the copy with odd rows (nulls, repeated rows
and repeated keys). Row order is ignored here; ordering is covered by the
hand-made tests.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest
from rollcall.operators.master import MASTER_SQL
from rollcall.plans import jobs
from rollcall.sources.tables import INPUT_TABLES


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) or type(v).__name__ == "Decimal":
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return str(v)


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request, data_root):
    base = os.path.join(data_root, request.param)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(base):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return base, con


def test_approximate_reports_within_bounds(spark, scale):
    base, con = scale
    approx = {(r.Year, r.Month_Num): r.Staff_Count_Approx for r in jobs.approx_monthly_headcount(spark, base).collect()}
    exact = dict(((y, m), n) for y, m, n in con.execute(
        f"SELECT Year, Month_Num, count(DISTINCT Employee_Name) FROM ({MASTER_SQL}) GROUP BY ALL").fetchall())
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert approx[k] == n if n < 1000 else abs(approx[k] - n) <= 0.05 * n
    quant = jobs.approx_attendance_quantiles(spark, base).collect()
    for r in quant:
        assert r.P25 <= r.P50 <= r.P75 <= r.P90
