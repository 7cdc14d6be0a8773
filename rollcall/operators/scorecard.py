"""Combined views: per-employee scorecard, department-month summary and headline KPIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.labels import leave_pattern
from rollcall.functions.numbers import mean_2dp, pct_2dp
from rollcall.operators.sql_snippets import LEAVE_PATTERN_CASE
from rollcall.operators.sql_snippets import mean_2dp as sql_mean_2dp
from rollcall.operators.sql_snippets import pct_2dp as sql_pct_2dp


def employee_annual_scorecard(m: DataFrame, threshold: float = 75) -> DataFrame:
    """One row per employee joining leave, punctuality, attendance, deductions and rating.

    A single aggregate per name: the first row's attributes come from the
    minimum of an ordered struct, the distinct months from a set bounded by
    the calendar, everything else from sums and counts.
    """
    first = F.min(
        F.struct("Year", "Month_Num", "Designation", "Department", "Basic_Salary")
    )
    agg = m.groupBy("Employee_Name").agg(
        first.alias("_first"),
        F.size(F.collect_set(F.struct("Year", "Month_Num"))).cast("bigint").alias("Months"),
        F.count(F.lit(1)).alias("Rows"),
        F.sum("CL").alias("_cl"),
        F.sum("LWP").alias("_lwp"),
        F.sum("Late_Mark").cast("decimal(15,1)").alias("Total_Late"),
        F.sum("Early_Mark").cast("decimal(15,1)").alias("Total_Early"),
        F.coalesce(F.sum("LWP_Deduction"), F.lit(0)).cast("decimal(20,2)").alias(
            "Total_LWP_Deduction"
        ),
        F.sum("Attendance_Pct").alias("_sum"),
        F.count("Attendance_Pct").alias("_n"),
        F.count_if(F.col("Attendance_Pct") < F.lit(threshold)).alias("Low_Months"),
        F.min("Performance_Score").alias("Performance_Score"),
        F.min("Performance_Label").alias("Performance_Label"),
    )
    return agg.select(
        "Employee_Name",
        F.col("_first.Designation").alias("Designation"),
        F.col("_first.Department").alias("Department"),
        F.col("_first.Basic_Salary").alias("Basic_Salary"),
        "Months",
        "Rows",
        F.col("_cl").cast("decimal(15,1)").alias("Total_CL"),
        F.col("_lwp").cast("decimal(15,1)").alias("Total_LWP"),
        "Total_Late",
        "Total_Early",
        "Total_LWP_Deduction",
        mean_2dp(F.col("_sum"), F.col("_n")).alias("Avg_Attendance_Pct"),
        leave_pattern(F.col("_cl"), F.col("_lwp")).alias("Leave_Pattern"),
        F.col("Low_Months").cast("bigint"),
        "Performance_Score",
        "Performance_Label",
    )


EMPLOYEE_ANNUAL_SCORECARD_SQL = f"""
WITH f AS (
  SELECT Employee_Name, Designation, Department, Basic_Salary FROM (
    SELECT *, row_number() OVER (PARTITION BY Employee_Name ORDER BY Year, Month_Num,
      Designation NULLS FIRST, Department NULLS FIRST, Basic_Salary NULLS FIRST) AS rn FROM m) WHERE rn = 1
), a AS (
  SELECT Employee_Name, count(DISTINCT (Year, Month_Num)) AS Months, count(*) AS Rows,
         sum(CL)::DECIMAL(15,1) AS Total_CL, sum(LWP)::DECIMAL(15,1) AS Total_LWP,
         sum(Late_Mark)::DECIMAL(15,1) AS Total_Late, sum(Early_Mark)::DECIMAL(15,1) AS Total_Early,
         coalesce(sum(LWP_Deduction), 0)::DECIMAL(20,2) AS Total_LWP_Deduction,
         {sql_mean_2dp('sum(Attendance_Pct)', 'count(Attendance_Pct)')} AS Avg_Attendance_Pct,
         {LEAVE_PATTERN_CASE.format(cl='sum(CL)', lwp='sum(LWP)')} AS Leave_Pattern,
         count(*) FILTER (WHERE Attendance_Pct < 75) AS Low_Months,
         min(Performance_Score) AS Performance_Score, min(Performance_Label) AS Performance_Label
  FROM m GROUP BY Employee_Name
)
SELECT a.Employee_Name, f.Designation, f.Department, f.Basic_Salary, a.Months, a.Rows, a.Total_CL,
       a.Total_LWP, a.Total_Late, a.Total_Early, a.Total_LWP_Deduction, a.Avg_Attendance_Pct,
       a.Leave_Pattern, a.Low_Months, a.Performance_Score, a.Performance_Label
FROM a JOIN f ON f.Employee_Name = a.Employee_Name
"""


def department_month_summary(m: DataFrame, threshold: float = 75) -> DataFrame:
    """Per department and month: headcount, mean attendance, leave and pay totals."""
    return (
        m.groupBy("Department", "Year", "Month_Num", "Month")
        .agg(
            F.count_distinct("Employee_Name").alias("Staff_Count"),
            F.sum("Attendance_Pct").alias("_sum"),
            F.count("Attendance_Pct").alias("_n"),
            F.sum("CL").cast("decimal(15,1)").alias("Total_CL"),
            F.sum("LWP").cast("decimal(15,1)").alias("Total_LWP"),
            F.sum("Basic_Salary").cast("decimal(20,2)").alias("Total_Basic"),
            F.sum("LWP_Deduction").cast("decimal(20,2)").alias("Total_LWP_Deduction"),
            F.sum("Net_Salary_Payable").cast("decimal(20,2)").alias("Total_Net"),
            F.count_if(F.col("Attendance_Pct") < F.lit(threshold)).alias("Low_Attendance_Rows"),
        )
        .select(
            "Department",
            "Year",
            "Month_Num",
            "Month",
            "Staff_Count",
            mean_2dp(F.col("_sum"), F.col("_n")).alias("Avg_Attendance_Pct"),
            "Total_CL",
            "Total_LWP",
            "Total_Basic",
            "Total_LWP_Deduction",
            "Total_Net",
            F.col("Low_Attendance_Rows").cast("bigint"),
        )
        .orderBy("Department", "Year", "Month_Num")
    )


DEPARTMENT_MONTH_SUMMARY_SQL = f"""
SELECT Department, Year, Month_Num, Month, count(DISTINCT Employee_Name) AS Staff_Count,
       {sql_mean_2dp('sum(Attendance_Pct)', 'count(Attendance_Pct)')} AS Avg_Attendance_Pct,
       sum(CL)::DECIMAL(15,1) AS Total_CL, sum(LWP)::DECIMAL(15,1) AS Total_LWP,
       sum(Basic_Salary)::DECIMAL(20,2) AS Total_Basic,
       sum(LWP_Deduction)::DECIMAL(20,2) AS Total_LWP_Deduction,
       sum(Net_Salary_Payable)::DECIMAL(20,2) AS Total_Net,
       count(*) FILTER (WHERE Attendance_Pct < 75) AS Low_Attendance_Rows
FROM m GROUP BY Department, Year, Month_Num, Month ORDER BY Department, Year, Month_Num
"""


def headline_kpis(m: DataFrame) -> DataFrame:
    """One row of headline figures for the year, from one pass over the master.

    Rows are summed by employee and designation, then by department and
    designation. The few rows that remain are added up once more for each
    designation, each department and overall. Ties go to the alphabetically first.
    """
    first = F.min(F.struct("Year", "Month_Num", "Department", "Basic_Salary")).alias("first")
    by_employee = (
        m.groupBy("Employee_Name", "Designation")
        .agg(
            first,
            F.sum("LWP_Deduction").alias("deduction"),
            F.sum("Basic_Salary").alias("basic"),
            F.sum("LWP").alias("lwp"),
            F.max("LWP").alias("most_lwp"),
            F.min("Attendance_Pct").alias("least_pct"),
        )
        .groupBy("Employee_Name")
        .agg(
            F.min("first").alias("first"),
            F.sum("lwp").alias("lwp"),
            F.max("most_lwp").alias("most_lwp"),
            F.min("least_pct").alias("least_pct"),
            F.collect_list(F.struct("Designation", "deduction", "basic")).alias("held"),
        )
        .select("*", F.posexplode("held").alias("nth", "as"))
    )
    once = F.col("nth") == 0
    grid = by_employee.groupBy(F.col("first.Department").alias("Department"), F.col("as.Designation").alias("Designation")).agg(
        F.sum("as.deduction").alias("deduction"),
        F.sum("as.basic").alias("basic"),
        F.count_if(once).alias("staff"),
        F.count_if(once & (F.col("lwp") == 0)).alias("no_lwp"),
        F.sum(F.when(once, F.col("first.Basic_Salary"))).alias("salaries"),
        F.count(F.when(once, F.col("first.Basic_Salary"))).alias("salaried"),
        F.max("most_lwp").alias("most_lwp"),
        F.min("least_pct").alias("least_pct"),
    )
    sums = ("deduction", "basic", "staff", "no_lwp", "salaries", "salaried")
    levels = grid.groupingSets([["Designation"], ["Department"], []], "Designation", "Department").agg(
        F.grouping_id().alias("level"),
        *[F.sum(c).alias(c) for c in sums],
        F.max("most_lwp").alias("most_lwp"),
        F.min("least_pct").alias("least_pct"),
    )
    designation, department, overall = (F.col("level") == level for level in (1, 2, 3))

    def least(condition: Column, value: Column, name: str) -> Column:
        return F.min(F.when(condition & value.isNotNull(), F.struct(value.alias("value"), F.col(name).alias("name"))))

    def total(name: str) -> Column:
        return F.max(F.when(overall, F.col(name)))

    found = levels.agg(
        least(designation, -F.col("deduction"), "Designation").alias("costliest"),
        least(department, -F.col("staff"), "Department").alias("largest"),
        least(department, F.try_divide("salaries", "salaried"), "Department").alias("lowest"),
        *[total(c).alias(c) for c in (*sums, "most_lwp", "least_pct")],
    )
    money = "decimal(20,2)"
    return found.select(
        F.col("costliest.name").alias("Top_Deduction_Designation"),
        (-F.col("costliest.value")).cast(money).alias("Top_Deduction_Total"),
        F.col("largest.name").alias("Largest_Department"),
        pct_2dp((-F.col("largest.value")).cast(money), F.col("staff").cast(money), 9).alias("Largest_Department_Share_Pct"),
        F.col("lowest.name").alias("Lowest_Paid_Department"),
        pct_2dp(F.col("deduction").cast(money), F.col("basic").cast(money), 9).alias("Deduction_Pct_Of_Basic"),
        F.coalesce("no_lwp", F.lit(0)).alias("Zero_LWP_Employees"),
        F.col("most_lwp").alias("Max_Month_LWP"),
        F.col("least_pct").alias("Min_Month_Attendance_Pct"),
    )


HEADLINE_KPIS_SQL = f"""
WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Employee_Name ORDER BY Year, Month_Num) AS rn FROM m)
  WHERE rn = 1
), d AS (
  SELECT Designation, sum(LWP_Deduction) AS ded FROM m GROUP BY Designation
), top_d AS (SELECT * FROM d WHERE ded IS NOT NULL ORDER BY ded DESC, Designation LIMIT 1),
dept AS (SELECT Department, count(*) AS n, avg(Basic_Salary) AS avg_basic FROM f GROUP BY Department),
largest AS (SELECT * FROM dept ORDER BY n DESC, Department LIMIT 1),
lowest AS (SELECT * FROM dept WHERE avg_basic IS NOT NULL ORDER BY avg_basic, Department LIMIT 1),
tot AS (SELECT sum(LWP_Deduction) AS ded, sum(Basic_Salary) AS basic, max(LWP) AS max_lwp,
               min(Attendance_Pct) AS min_pct FROM m),
zero AS (SELECT count(*) AS z FROM (SELECT Employee_Name FROM m GROUP BY Employee_Name HAVING sum(LWP) = 0))
SELECT top_d.Designation AS Top_Deduction_Designation, top_d.ded::DECIMAL(20,2) AS Top_Deduction_Total,
       largest.Department AS Largest_Department,
       {sql_pct_2dp('largest.n', '(SELECT count(*) FROM f)', 9)} AS Largest_Department_Share_Pct,
       lowest.Department AS Lowest_Paid_Department,
       {sql_pct_2dp('tot.ded', 'tot.basic', 9)} AS Deduction_Pct_Of_Basic,
       zero.z AS Zero_LWP_Employees, tot.max_lwp AS Max_Month_LWP, tot.min_pct AS Min_Month_Attendance_Pct
FROM tot, zero LEFT JOIN top_d ON true LEFT JOIN largest ON true LEFT JOIN lowest ON true
"""
