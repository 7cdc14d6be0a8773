"""Pay runs, service history, school summaries and corrections on hand-worked registers (all people are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from rollcall.operators import ratings, staffing
from rollcall.operators.register import clean_register
from rollcall.plans.pay_run import publish_pay_corrections, publish_pay_run
from tests.helpers import calendar


def _row(name, days="30", lwp="0", present="30", late="0"):
    return ["1", name, days, present, "0", lwp, "0", "0", late]


SHEETS = {
    "a/may.xlsx": [_row("Ann Lee"), _row("Ann Lee"), _row("MR.  bo  Ray"), _row("Total")],
    "a/june.xlsx": [_row("Ann Lee", lwp="2"), _row("Cy Poe", days="0")],
    "a/june_revised.xlsx": [_row("Cy Poe", days="0"), _row("Ann Lee", lwp="3.0"), _row("Dee Fox", lwp="0.0")],
    "a/august.xlsx": [_row("Cy Poe"), _row("Cy Poe", lwp="1")],
    "a/september.xlsx": [_row("Ann Lee", present="15", late="11")],
}


@pytest.fixture(scope="module")
def tables(spark):
    files = [(f"r/{p}", "a", p[2:], dt.datetime(2025, 6, 3)) for p in SHEETS]
    months = ["May", "June", "July", "August", "September"]
    manifest = [("a", m, f"{m.lower()}.xlsx") for m in months] + [("b", "May", "may.xlsx")]
    rows = [(f"r/{p}", i, cells) for p, sheet in SHEETS.items() for i, cells in enumerate([["Sr.No", "Name"], *sheet])]
    roster = [("Ann Lee", Decimal("30000.00")), ("Bo Ray", Decimal("9000.00")), ("Cy Poe", Decimal("9000.00"))]
    return {
        "sheet_rows": spark.createDataFrame(rows, "source string, row_idx long, cells array<string>"),
        "sheet_files": spark.createDataFrame(files, "path string, folder string, file_name string, modified_at timestamp_ntz"),
        "period_manifest": spark.createDataFrame(manifest, "folder string, Month string, file_name string"),
        "name_aliases": spark.createDataFrame([("ann lee", "Ann Lee")], "alias string, Employee_Name string"),
        "month_calendar": calendar(spark),
        "staff_roster": spark.createDataFrame(roster, "Employee_Name string, Basic_Salary decimal(10,2)").selectExpr(
            "Employee_Name", "'Jr. Teacher' Designation", "'Primary' Department", "Basic_Salary", "'N/A' Teaching_Style"
        ),
    }


def _register(tables, **options):
    inputs = {k: v for k, v in tables.items() if k != "staff_roster"}
    return clean_register(**inputs, all_columns=True, **options)


def test_pay_run_pays_each_month_once_and_keeps_the_doubtful_apart(spark, tables, scratch):
    register = _register(tables, use_revised=True)
    for _ in range(2):
        lines = publish_pay_run(register, tables["staff_roster"], scratch)
    assert {(r.Employee_Name, r.Month_Num, r.LWP, r.Net_Salary_Payable) for r in lines.collect()} == {
        ("Ann Lee", 5, 0.0, Decimal("30000.00")), ("Ann Lee", 6, 3.0, Decimal("27000.00")), ("Ann Lee", 9, 0.0, Decimal("30000.00")),
    }
    assert sorted((r.Employee_Name, r.Month_Num, r.reason) for r in spark.read.parquet(scratch + "/quarantined").collect()) == [
        ("Cy Poe", 6, "no days"), ("Cy Poe", 8, "rows disagree"), ("Cy Poe", 8, "rows disagree"),
        ("Dee Fox", 6, "not on the roster"), ("MR.  bo  Ray", 5, "not on the roster"), ("Total", 5, "not on the roster"),
    ]


def test_suggested_aliases(tables):
    rows = staffing.suggest_aliases(_register(tables), tables["staff_roster"]).collect()
    assert [tuple(r) for r in rows] == [("mr.  bo  ray", "Bo Ray", 1)]


def test_service_spells_bridge_missing_registers(tables):
    rows = staffing.service_spells(_register(tables), tables["month_calendar"]).collect()
    assert {(r.Employee_Name, r.First_Month_Num, r.Last_Month_Num, r.Months, r.Joined, r.Left) for r in rows} == {
        ("Ann Lee", 5, 6, 2, False, True), ("Ann Lee", 9, 9, 1, True, False), ("Cy Poe", 6, 8, 2, True, True),
        ("MR.  bo  Ray", 5, 5, 1, False, True), ("Total", 5, 5, 1, False, True),
    }


def test_school_summary(tables):
    rows = staffing.school_annual_summary(_register(tables), tables["staff_roster"], tables["period_manifest"]).collect()
    a, b = sorted(rows, key=lambda r: r.folder)
    # eight rows with days, one of them at 50 %
    assert (a.Months_Expected, a.Months_Loaded, a.Staff_Count, a.Avg_Attendance_Pct, a.Total_LWP) == (5, 4, 4, Decimal("93.75"), 3.0)
    assert (a.Total_Basic, a.Total_LWP_Deduction, a.Deduction_Pct_Of_Basic) == (Decimal("171000.00"), Decimal("2300.00"), Decimal("1.35"))
    assert tuple(b) == ("b", 1, 0, 0, None, None, None, None, None, None)


def test_revised_sheet_changes_ignore_order(tables):
    rows = staffing.revised_sheet_changes(tables["sheet_rows"], tables["sheet_files"], tables["name_aliases"]).collect()
    assert [tuple(r) for r in rows] == [("r/a/june_revised.xlsx", "Ann Lee", 1, 2.0, 3.0)]


def test_ratings_from_appraisals(spark, tables):
    appraisals = spark.createDataFrame([("Ann Lee", 5), ("Cy Poe", 6), ("Total", None)], "Employee_Name string, stars int")
    rows = ratings.rate_from_appraisals(_register(tables), appraisals).collect()
    assert {(r.Employee_Name, r.appraised, r.base_stars, r.Performance_Score) for r in rows} == {
        ("Ann Lee", True, 5, 4), ("Cy Poe", False, 3, 3), ("MR.  bo  Ray", False, 3, 3), ("Total", False, 3, 3),
    }
    assert ratings.misfit_appraisals(appraisals).count() == 2


def test_corrections_pay_what_revised_sheets_change(spark, tables, scratch):
    paid, revised = _register(tables), _register(tables, use_revised=True)
    rows = publish_pay_corrections(paid, revised, tables["staff_roster"], scratch).collect()
    assert [tuple(r[c] for c in ("Employee_Name", "Month_Num", "Paid_Net", "Due_Net", "Correction")) for r in rows] == [
        ("Ann Lee", 6, Decimal("28000.00"), Decimal("27000.00"), Decimal("-1000.00"))
    ]
    assert spark.read.parquet(scratch + "/set_aside").count() == 0
    assert publish_pay_corrections(paid, paid, tables["staff_roster"], scratch).count() == 0
    # without the June rows, and with May rows that disagree, nothing is claimed back
    doubtful = paid.where("Month_Num = 5").union(paid.where("Month_Num = 5").withColumn("LWP", F.lit(9.0)))
    assert publish_pay_corrections(paid, doubtful, tables["staff_roster"], scratch).count() == 0
    assert {(r.Employee_Name, r.Month_Num, r.reason) for r in spark.read.parquet(scratch + "/set_aside").collect()} == {
        ("Ann Lee", 5, "rows disagree"), ("Ann Lee", 6, "no longer listed"), ("Ann Lee", 9, "no longer listed"),
    }
