"""Reports over small hand-made master tables: gaps, ties, pay changes, histograms."""

from __future__ import annotations

from pyspark.sql import functions as F

from rollcall.operators import explore
from rollcall.plans.catalog import sequential_ids

from .helpers import master_rows

TREND_A = [("May", 100), ("June", 90), ("August", 70), ("December", 80), ("January", 60)]
FULL_YEAR = ["May", "June", "July", "August", "September", "October", "November", "December",
             "January", "February", "March", "April"]


def trend_master(spark):
    rows = [{"Employee_Name": "Ana Example", "Month": m, "Attendance_Pct": v} for m, v in TREND_A]
    rows += [{"Employee_Name": "Bo Sample", "Month": m, "Attendance_Pct": 90} for m in FULL_YEAR]
    return master_rows(spark, rows)


def test_steepest_decliners_adjacency(spark):
    m = trend_master(spark)
    got = {r.Employee_Name: r.MoM_Avg_Change for r in explore.steepest_decliners(m).collect()}
    assert got["Ana Example"] == -10.0 and got["Bo Sample"] == 0.0
    chrono = {r.Employee_Name: r.MoM_Avg_Change for r in explore.steepest_decliners(m, order="chronological").collect()}
    assert chrono["Ana Example"] == -15.0
    series = explore.decliner_series(m, k=1).collect()
    assert [r.Employee_Name for r in series] == ["Ana Example"] * 12
    assert sum(r.Attendance_Pct is None for r in series) == 7


SALARIES = {"Admin": [350, 90, 90, 85], "Primary": [200, 200, 190, 190, 130, 120],
            "Secondary": [220, 210, 210, 200, 140]}


def salary_master(spark, departments=SALARIES):
    rows = []
    for dept, pays in departments.items():
        for i, pay in enumerate(pays):
            rows.append({"Employee_Name": f"{dept} Person {i}", "Department": dept, "Basic_Salary": pay})
    return master_rows(spark, rows)


def test_histogram_counts_and_last_bin(spark):
    rows = [{"Employee_Name": f"P{i}", "Attendance_Pct": v} for i, v in enumerate([0, 5, 50, 99.99, 100, 100])]
    rows.append({"Employee_Name": "Q", "Attendance_Pct": None})
    h = explore.attendance_histogram(master_rows(spark, rows)).collect()
    assert len(h) == 20 and sum(r["count"] for r in h) == 6
    assert h[-1]["count"] == 3 and h[-1].bin_end == 100.0 and h[0]["count"] == 1 and h[1]["count"] == 1
    const = explore.attendance_histogram(master_rows(spark, [{"Attendance_Pct": 80}] * 2)).collect()
    assert const[0].bin_start == 79.5 and const[-1].bin_end == 80.5 and sum(r["count"] for r in const) == 2


def test_sequential_ids_are_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("k"), F.col("id").alias("v")).repartition(7)
    ids = sequential_ids(df, [F.asc("k"), F.asc("v")], "rid").collect()
    assert sorted(r.rid for r in ids) == list(range(1, 5001))
    ordered = [(r.k, r.v) for r in sorted(ids, key=lambda r: r.rid)]
    assert ordered == sorted(ordered)
