"""Roster enrichment and the monthly pay and attendance figures of each register row."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.labels import punctuality_flag
from rollcall.functions.numbers import cents, safe_ratio, to_decimal

ROSTER_ATTRIBUTES = ("Designation", "Department", "Basic_Salary", "Teaching_Style")


@dataclass(frozen=True)
class RosterDefaults:
    """Attributes given to a register name that is not on the roster."""

    designation: str = "Jr. Teacher"
    department: str = "Primary"
    basic_salary: str = "12000.00"
    teaching_style: str = "Direct Instruction"


def roster_attributes(roster: DataFrame) -> DataFrame:
    """The roster keyed by name, with a marker telling matched rows from misses."""
    return roster.select(
        "Employee_Name", *ROSTER_ATTRIBUTES, F.lit(True).alias("_on_roster")
    )


def with_roster_defaults(df: DataFrame, defaults: RosterDefaults = RosterDefaults()) -> DataFrame:
    """Fill the four roster columns of rows whose name had no roster match.

    Defaults apply when the key was unmatched, not when a matched value is NULL.
    """
    missing = F.col("_on_roster").isNull()
    values = {
        "Designation": F.lit(defaults.designation),
        "Department": F.lit(defaults.department),
        "Basic_Salary": F.lit(defaults.basic_salary).cast("decimal(10,2)"),
        "Teaching_Style": F.lit(defaults.teaching_style),
    }
    out = df
    for name, default in values.items():
        out = out.withColumn(name, F.when(missing, default).otherwise(F.col(name)))
    return out.drop("_on_roster")


def pay_columns() -> list[Column]:
    """Per-day pay, unpaid-leave deduction, net pay and attendance percentage.

    Each figure is computed in binary double and rounded to cents with ties to
    even, reusing the rounded figure before it, then stored as a decimal. A zero
    total-days month has no rate, so all four are NULL; a percentage that does
    not fit decimal(5,2) is NULL too.
    """
    basic = F.col("Basic_Salary").cast("double")
    per_day = cents(safe_ratio(basic, F.col("Total_Days")))
    deduction = cents(F.col("LWP") * per_day)
    net = cents(basic - deduction)
    pct = cents(safe_ratio(F.col("Present_Days"), F.col("Total_Days")) * 100)
    return [
        to_decimal(per_day, 10, 2).alias("Per_Day_Salary"),
        to_decimal(deduction, 10, 2).alias("LWP_Deduction"),
        to_decimal(net, 10, 2).alias("Net_Salary_Payable"),
        to_decimal(F.when(F.abs(pct) < 1000, pct), 5, 2).alias("Attendance_Pct"),
        punctuality_flag(F.col("Late_Mark"), F.col("Early_Mark")).alias("Punctuality_Flag"),
    ]


def pay_and_attendance(
    register: DataFrame, staff_roster: DataFrame, defaults: RosterDefaults = RosterDefaults()
) -> DataFrame:
    """Enrich register rows with roster attributes and derive pay and attendance.

    One left join on the exact name; unknown names get the roster defaults.
    Output: source, row_idx, Employee_Name, the four roster columns, the four
    pay/attendance figures and Punctuality_Flag.
    """
    enriched = with_roster_defaults(
        register.join(roster_attributes(staff_roster), "Employee_Name", "left"), defaults
    )
    return enriched.select(
        "source",
        "row_idx",
        "Employee_Name",
        "Designation",
        "Department",
        "Basic_Salary",
        "Teaching_Style",
        *pay_columns(),
    )
