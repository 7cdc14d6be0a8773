"""Raw sheets to the typed register: header location, slicing, names, files, pay."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from rollcall.operators.files import locate_header, resolve_period_files
from rollcall.operators.master import assemble_master
from rollcall.operators.payroll import pay_and_attendance
from rollcall.operators.ratings import employee_dimension, employee_ratings
from rollcall.operators.register import canonical_names, clean_register

from .helpers import calendar

SRC = "registers/branch_0000001/attendance_May_2025-26.xlsx"

# A made-up sheet: title row, header, employees with dirty cells, a nameless row and a footer.
SHEET = [
    (SRC, 0, ["Example School"]),
    (SRC, 1, ["Sr. No", "Name", "Days", "Present", "CL", "LWP", "LOP", "Early", "Late", "Note"]),
    (SRC, 2, ["1", "MS. ADA EXAMPLE", "30", "27 ½", "1", "1 ½", None, None, "2", "x"]),
    (SRC, 3, ["2", "Bo Sample", "30", None, None, None, None, None, None]),
    (SRC, 4, ["3", None, "30", "30"]),
    (SRC, 5, ["4", "   ", "30", "30"]),
    (SRC, 6, [None, "Total"]),
    ("registers/branch_0000001/leave_summary.xlsx", 0, ["Leave summary"]),
    ("registers/branch_0000001/leave_summary.xlsx", 1, ["Name", "Days"]),
]


def inputs(spark):
    rows = spark.createDataFrame(SHEET, "source string, row_idx long, cells array<string>")
    files = spark.createDataFrame(
        [
            (SRC, "branch_0000001", "attendance_May_2025-26.xlsx"),
            ("registers/branch_0000001/leave_summary.xlsx", "branch_0000001", "leave_summary.xlsx"),
        ],
        "path string, folder string, file_name string",
    )
    manifest = spark.createDataFrame(
        [("branch_0000001", "May", "attendance_May_2025-26.xlsx")],
        "folder string, Month string, file_name string",
    )
    aliases = spark.createDataFrame([("ms. ada example", "Ada Example")], "alias string, Employee_Name string")
    return rows, files, manifest, aliases


def test_locate_header(spark):
    rows, *_ = inputs(spark)
    got = {r.source: r.header_idx for r in locate_header(rows).collect()}
    assert got == {SRC: 1, "registers/branch_0000001/leave_summary.xlsx": None}


def test_clean_register_hand_worked(spark):
    rows, files, manifest, aliases = inputs(spark)
    reg = clean_register(rows, files, manifest, aliases, calendar(spark))
    got = {r.row_idx: r for r in reg.collect()}
    assert sorted(got) == [2, 3, 6]
    ada = got[2]
    assert ada.Employee_Name == "Ada Example"
    assert (ada.Total_Days, ada.Present_Days, ada.CL, ada.LWP, ada.LOP, ada.Early_Mark, ada.Late_Mark) == (
        30.0, 27.5, 1.0, 1.5, 0.0, 0.0, 2.0,
    )
    assert (ada.Month, ada.Month_Num, ada.Year, ada.Academic_Year) == ("May", 5, 2025, "2025-26")
    assert got[3].Present_Days == 0.0
    assert got[6].Employee_Name == "Total" and got[6].Total_Days == 0.0
    imputed = clean_register(rows, files, manifest, aliases, calendar(spark), blank_present="total")
    assert {r.row_idx: r.Present_Days for r in imputed.collect()}[3] == 30.0


def test_canonical_names(spark):
    rows, _, _, aliases = inputs(spark)
    got = {r.raw_name: (r.Employee_Name, r.matched) for r in canonical_names(rows, aliases).collect()}
    assert got["MS. ADA EXAMPLE"] == ("Ada Example", True)
    assert got["Bo Sample"] == ("Bo Sample", False)
    assert "   " not in got and "Name" in got


def test_resolve_period_files_rules(spark):
    files = spark.createDataFrame(
        [
            ("f/a", "s1", "attendance_May_2025-26.xlsx"),
            ("f/b", "s1", "MAY_attendance.xlsx"),
            ("f/c", "s1", "att_june_final.xlsx"),
            ("f/d", "s1", "Staff Register - June.xlsx"),
            ("f/e", "s1", "July.pdf"),
            ("f/g", "s2", "attendance_July_2025-26.XLSX"),
        ],
        "path string, folder string, file_name string",
    )
    manifest = spark.createDataFrame(
        [
            ("s1", "May", "attendance_May_2025-26.xlsx"),
            ("s1", "June", "attendance_June_2025-26.xlsx"),
            ("s1", "July", "attendance_July_2025-26.xlsx"),
            ("s2", "July", "attendance_July_2025-26.xlsx"),
        ],
        "folder string, Month string, file_name string",
    )
    got = {(r.folder, r.Month): (r.path, r.status) for r in resolve_period_files(manifest, files).collect()}
    assert got[("s1", "May")] == ("f/a", "exact")
    assert got[("s1", "June")] == ("f/c", "matched")
    assert got[("s1", "July")] == (None, "missing")
    assert got[("s2", "July")] == (None, "missing")


def test_pay_hand_worked(spark):
    reg = spark.createDataFrame(
        [
            ("s", 1, "Ana Example", 30.0, 27.5, 1.5, 0.0, 0.0),
            ("s", 2, "Bo Sample", 31.0, 12.5, 18.5, 0.0, 0.0),
            ("s", 3, "Cy Trial", 31.0, 30.5, 0.5, 0.5, 0.0),
            ("s", 4, "Di Probe", 30.0, 29.5, 0.5, 1.0, 1.0),
            ("s", 5, "Ana Example", 31.0, 0.0, 31.0, 0.0, 2.5),
            ("s", 6, "Ana Example", 28.0, 21.0, 7.0, 0.0, 0.0),
            ("s", 7, "Ana Example", 0.0, 0.0, 0.0, 0.0, 0.0),
        ],
        "source string, row_idx long, Employee_Name string, Total_Days double, Present_Days double, "
        "LWP double, Late_Mark double, Early_Mark double",
    )
    roster = spark.createDataFrame(
        [
            ("Bo Sample", "Support Staff", "Admin", Decimal("9000.00"), "N/A"),
            ("Cy Trial", "Jr. Teacher", "Primary", Decimal("13000.00"), "Montessori"),
            ("Di Probe", "Jr. Teacher", "Primary", Decimal("13000.00"), "Montessori"),
        ],
        "Employee_Name string, Designation string, Department string, Basic_Salary decimal(10,2), Teaching_Style string",
    )
    out = {r.row_idx: r for r in pay_and_attendance(reg, roster).collect()}
    D = Decimal
    assert (out[1].Per_Day_Salary, out[1].LWP_Deduction, out[1].Net_Salary_Payable, out[1].Attendance_Pct) == (
        D("400.00"), D("600.00"), D("11400.00"), D("91.67"))
    assert out[1].Designation == "Jr. Teacher" and out[1].Teaching_Style == "Direct Instruction"
    assert (out[2].Per_Day_Salary, out[2].LWP_Deduction, out[2].Net_Salary_Payable, out[2].Attendance_Pct) == (
        D("290.32"), D("5370.92"), D("3629.08"), D("40.32"))
    assert (out[3].Per_Day_Salary, out[3].LWP_Deduction, out[3].Attendance_Pct) == (D("419.35"), D("209.68"), D("98.39"))
    assert (out[4].Per_Day_Salary, out[4].LWP_Deduction, out[4].Attendance_Pct) == (D("433.33"), D("216.66"), D("98.33"))
    assert (out[5].Per_Day_Salary, out[5].LWP_Deduction, out[5].Net_Salary_Payable) == (D("387.10"), D("12000.10"), D("-0.10"))
    assert out[6].Attendance_Pct == D("75.00")
    assert (out[7].Per_Day_Salary, out[7].LWP_Deduction, out[7].Net_Salary_Payable, out[7].Attendance_Pct) == (None,) * 4
    assert [out[i].Punctuality_Flag for i in (1, 3, 4, 5)] == ["Good", "At Risk", "At Risk", "Poor"]


def test_master_law_and_ratings(spark):
    rows, files, manifest, aliases = inputs(spark)
    reg = clean_register(rows, files, manifest, aliases, calendar(spark))
    roster = spark.createDataFrame(
        [("Ada Example", "Sr. Teacher", "Secondary", Decimal("20000.00"), "Montessori")],
        "Employee_Name string, Designation string, Department string, Basic_Salary decimal(10,2), Teaching_Style string",
    )
    weights = spark.createDataFrame([("Sr. Teacher", [0, 5, 15, 45, 35])], "Designation string, weights array<int>")
    m = assemble_master(reg, employee_dimension(reg, roster, weights))
    assert m.count() == 3
    bad = m.where(
        (F.col("Total_Days") > 0) & (F.col("Net_Salary_Payable") + F.col("LWP_Deduction") != F.col("Basic_Salary"))
    ).count()
    assert bad == 0
    ratings = {r.Employee_Name: r for r in employee_ratings(reg, roster, weights).collect()}
    assert ratings["Ada Example"].Designation == "Sr. Teacher"
    assert ratings["Bo Sample"].Designation == "Jr. Teacher"
    assert all(1 <= r.Performance_Score <= 5 for r in ratings.values())
