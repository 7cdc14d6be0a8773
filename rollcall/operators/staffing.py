"""Staff and schools over the year: pay runs, service history, school summaries and register corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.numbers import mean_2dp, pct_2dp
from rollcall.functions.text import name_key
from rollcall.operators.files import locate_header
from rollcall.operators.payroll import pay_columns, roster_attributes, with_roster_defaults
from rollcall.operators.register import register_rows, revised_copies

EMPLOYEE_MONTH = ("Employee_Name", "Year", "Month_Num")
# One leading honorific with the white space after it, in lower case.
_HONORIFIC = r"(?U)^(mr\.|ms\.|mrs\.|miss\.|dr\.|smt\.|shri(?=\s))\s*"


def pay_decisions(register: DataFrame, staff_roster: DataFrame) -> DataFrame:
    """One row per employee and month with the pay, or the reason not to pay.

    Only rostered employees whose rows agree in days and unpaid leave are paid,
    so a row listed twice changes nothing.
    """
    months = register.groupBy(*EMPLOYEE_MONTH).agg(
        F.min("Total_Days").alias("Total_Days"),
        F.max("Total_Days").alias("most_days"),
        F.min("LWP").alias("LWP"),
        F.max("LWP").alias("most_lwp"),
    )
    reason = (
        F.when(F.col("on_roster").isNull(), "not on the roster")
        .when((F.col("Total_Days") != F.col("most_days")) | (F.col("LWP") != F.col("most_lwp")), "rows disagree")
        .when(F.col("Total_Days") <= 0, "no days")
    )
    roster = staff_roster.select("Employee_Name", "Basic_Salary", F.lit(True).alias("on_roster"))
    per_day, deduction, net = pay_columns()[:3]
    return months.join(roster, "Employee_Name", "left").select(
        *EMPLOYEE_MONTH, "Total_Days", "LWP", "Basic_Salary", per_day, deduction, net, reason.alias("reason")
    )


def plain_name(name: Column | str) -> Column:
    """A name in lower case without honorific, outer white space and repeated inner white space."""
    return F.regexp_replace(F.regexp_replace(name_key(name), _HONORIFIC, ""), r"(?U)\s+", " ")


def suggest_aliases(register: DataFrame, staff_roster: DataFrame) -> DataFrame:
    """Aliases for register names that miss the roster only by honorific, case or spacing.

    register needs in_alias_table. Rows are counted by name before any join.
    """
    missed = (
        register.where("not in_alias_table")
        .groupBy("Employee_Name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(staff_roster, "Employee_Name", "left_anti")
        .groupBy(F.lower("Employee_Name").alias("alias"))
        .agg(F.sum("rows").alias("register_rows"))
        .withColumn("plain", plain_name("alias"))
    )
    roster = staff_roster.select("Employee_Name", plain_name("Employee_Name").alias("plain"))
    return missed.join(roster, "plain").select("alias", "Employee_Name", "register_rows")


def service_spells(register: DataFrame, month_calendar: DataFrame) -> DataFrame:
    """Each unbroken run of a school's reported months that list an employee.

    register needs folder. Months without a register of the school neither
    break nor lengthen a spell.
    """
    periods = month_calendar.select("Month", "period_idx").dropDuplicates(["Month"])
    listed = register.select("folder", "Employee_Name", "Month", "Year", "Month_Num").distinct().join(periods, "Month")
    by_folder = Window.partitionBy("folder")
    reported = (
        listed.select("folder", "period_idx")
        .distinct()
        .withColumn("at", F.row_number().over(by_folder.orderBy("period_idx")))
        .withColumn("last_at", F.count(F.lit(1)).over(by_folder))
    )
    by_name = Window.partitionBy("folder", "Employee_Name").orderBy("at")
    month = F.struct("at", "Year", "Month_Num")
    return (
        listed.join(reported, ["folder", "period_idx"])
        .withColumn("spell", F.col("at") - F.row_number().over(by_name))
        .groupBy("folder", "Employee_Name", "spell")
        .agg(F.min(month).alias("first"), F.max(month).alias("last"), F.count(F.lit(1)).alias("Months"), F.max("last_at").alias("last_at"))
        .select(
            "folder",
            "Employee_Name",
            F.col("first.Year").alias("First_Year"),
            F.col("first.Month_Num").alias("First_Month_Num"),
            F.col("last.Year").alias("Last_Year"),
            F.col("last.Month_Num").alias("Last_Month_Num"),
            "Months",
            (F.col("first.at") > 1).alias("Joined"),
            (F.col("last.at") < F.col("last_at")).alias("Left"),
        )
    )


def school_annual_summary(register: DataFrame, staff_roster: DataFrame, period_manifest: DataFrame) -> DataFrame:
    """Registers, staff, attendance, unpaid leave and pay of every school in the manifest.

    register needs folder. Rows are summed by employee first, so the largest
    school is no single task's work.
    """
    paid = with_roster_defaults(register.join(roster_attributes(staff_roster), "Employee_Name", "left")).select("*", *pay_columns())
    sums = {"pct": "Attendance_Pct", "lwp": "LWP", "basic": "Basic_Salary", "deduction": "LWP_Deduction", "net": "Net_Salary_Payable"}
    by_employee = paid.groupBy("folder", "Employee_Name").agg(
        F.bit_or(F.expr("shiftleft(1, Month_Num)")).alias("months"),
        F.count("Attendance_Pct").alias("pcts"),
        *[F.sum(column).alias(name) for name, column in sums.items()],
    )
    schools = by_employee.groupBy("folder").agg(
        F.bit_count(F.bit_or("months")).cast("long").alias("loaded"),
        F.count(F.lit(1)).alias("staff"),
        F.sum("pcts").alias("pcts"),
        *[F.sum(name).alias(name) for name in sums],
    )
    money = "decimal(20,2)"
    return (
        period_manifest.groupBy("folder")
        .agg(F.count(F.lit(1)).alias("Months_Expected"))
        .join(schools, "folder", "left")
        .select(
            "folder",
            "Months_Expected",
            F.coalesce("loaded", F.lit(0)).cast("long").alias("Months_Loaded"),
            F.coalesce("staff", F.lit(0)).cast("long").alias("Staff_Count"),
            mean_2dp(F.col("pct"), F.col("pcts")).alias("Avg_Attendance_Pct"),
            F.col("lwp").alias("Total_LWP"),
            F.col("basic").cast(money).alias("Total_Basic"),
            F.col("deduction").cast(money).alias("Total_LWP_Deduction"),
            F.col("net").cast(money).alias("Total_Net"),
            pct_2dp(F.col("deduction").cast(money), F.col("basic").cast(money), 9).alias("Deduction_Pct_Of_Basic"),
        )
    )


def revised_sheet_changes(sheet_rows: DataFrame, sheet_files: DataFrame, name_aliases: DataFrame) -> DataFrame:
    """Employees whose unpaid leave differs between a revised workbook and its original.

    The n-th rows of a name on both sides correspond, wherever they stand; a
    missing row counts as no leave.
    """
    headers = locate_header(sheet_rows).where("header_idx is not null")
    pairs = (
        revised_copies(sheet_files)
        .join(headers, "source")
        .join(headers.select(F.col("source").alias("revised"), F.col("header_idx").alias("revised_header")), "revised")
    )
    sources = pairs.select("source", "header_idx", "revised").union(pairs.select("revised", "revised_header", "revised"))
    by_name = Window.partitionBy("revised", "source", "Employee_Name").orderBy("row_idx")
    is_revised = F.col("source") == F.col("revised")
    return (
        register_rows(sheet_rows.select("source", "row_idx", "cells"), sources, name_aliases)
        .withColumn("occurrence", F.row_number().over(by_name))
        .groupBy(F.col("revised").alias("source"), "Employee_Name", "occurrence")
        .agg(
            F.sum(F.when(is_revised, 0.0).otherwise(F.col("LWP"))).alias("Original_LWP"),
            F.sum(F.when(is_revised, F.col("LWP")).otherwise(0.0)).alias("Revised_LWP"),
        )
        .where("Original_LWP != Revised_LWP")
    )
