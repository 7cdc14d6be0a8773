"""Small builders for hand-made test tables (all names are invented for the tests)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators.master import MASTER_COLUMNS, MASTER_SCHEMA

MONTHS = [
    ("May", 5, 2025, 0),
    ("June", 6, 2025, 1),
    ("July", 7, 2025, 2),
    ("August", 8, 2025, 3),
    ("September", 9, 2025, 4),
    ("October", 10, 2025, 5),
    ("November", 11, 2025, 6),
    ("December", 12, 2025, 7),
    ("January", 1, 2026, 8),
    ("February", 2, 2026, 9),
    ("March", 3, 2026, 10),
    ("April", 4, 2026, 11),
]
MONTH = {m: (n, y) for m, n, y, _ in MONTHS}


def calendar(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [("2025-26", m, n, y, p) for m, n, y, p in MONTHS],
        "Academic_Year string, Month string, Month_Num int, Year int, period_idx int",
    )


def master_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A master table from partial rows; unspecified columns get plain defaults."""
    out = []
    for r in rows:
        month = r.get("Month", "May")
        num, year = MONTH[month]
        base = {
            "Academic_Year": "2025-26",
            "Month": month,
            "Month_Num": num,
            "Year": year,
            "Employee_Name": "Ana Example",
            "Designation": "Jr. Teacher",
            "Department": "Primary",
            "Teaching_Style": "Montessori",
            "Total_Days": Decimal("30.0"),
            "Present_Days": Decimal("30.0"),
            "CL": Decimal("0.0"),
            "LWP": Decimal("0.0"),
            "LOP": Decimal("0.0"),
            "Early_Mark": Decimal("0.0"),
            "Late_Mark": Decimal("0.0"),
            "Attendance_Pct": Decimal("100.00"),
            "Punctuality_Flag": "Good",
            "Basic_Salary": Decimal("12000.00"),
            "Per_Day_Salary": Decimal("400.00"),
            "LWP_Deduction": Decimal("0.00"),
            "Net_Salary_Payable": Decimal("12000.00"),
            "Performance_Score": 3,
            "Performance_Label": "Average",
        }
        for k, v in r.items():
            if isinstance(v, (int, float)) and k not in ("Month_Num", "Year", "Performance_Score"):
                scale = "0.01" if k in ("Attendance_Pct",) or "Salary" in k or k in ("LWP_Deduction", "Net_Salary_Payable", "Per_Day_Salary") else "0.1"
                v = Decimal(str(v)).quantize(Decimal(scale))
            base[k] = v
        out.append(tuple(base[c] for c in MASTER_COLUMNS))
    return spark.createDataFrame(out, MASTER_SCHEMA)
