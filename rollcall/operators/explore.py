"""Exploratory summaries of the master table (the notebook report set).

These differ from the SQL reports on purpose where the questions differ:
unrounded means, NULL-as-zero sums, per-employee rather than per-row averages,
month-number rather than calendar ordering. Per-employee summaries start from
``first_row_per_employee``, which picks each name's earliest row with one
aggregate (no window over fact rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.labels import RATING_LABELS_BEST_FIRST
from rollcall.functions.numbers import cents, safe_ratio
from rollcall.operators.master import EMPLOYEE_COLUMNS, MASTER_COLUMNS
from rollcall.operators.reports import top_salaries
from rollcall.operators.sql_snippets import mean_double as sql_mean

EMP = ("Employee_Name", "Designation", "Department")

# English month names in alphabetical order: the columns of the low-attendance grid.
MONTHS_ALPHABETICAL = (
    "April",
    "August",
    "December",
    "February",
    "January",
    "July",
    "June",
    "March",
    "May",
    "November",
    "October",
    "September",
)


def mean_of(col: str) -> Column:
    """Unrounded mean of a decimal column as a double (exact sum, one division)."""
    return F.sum(col).cast("double") / F.count(col)


def sum0(col: str, dtype: str = "double") -> Column:
    """Sum with NULLs counting as 0 (an all-NULL group sums to 0)."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(dtype)


# --- one row per employee ----------------------------------------------------

_FIRST_ROW_ORDER = ("Year", "Month_Num") + tuple(
    c for c in MASTER_COLUMNS if c not in ("Year", "Month_Num", "Employee_Name")
)


def first_row_per_employee(m: DataFrame) -> DataFrame:
    """Each name's row with the lowest (Year, Month_Num), ties broken by the other columns.

    One aggregate takes the minimum of a struct ordered (Year, Month_Num, then
    the remaining columns in table order, NULL first), so it combines map-side
    and needs no window over the fact rows.
    """
    first = F.min(F.struct(*_FIRST_ROW_ORDER)).alias("_first")
    return m.groupBy("Employee_Name").agg(first).select(
        *[
            F.col("Employee_Name") if c == "Employee_Name" else F.col(f"_first.{c}").alias(c)
            for c in MASTER_COLUMNS
        ]
    )


FIRST_ROW_PER_EMPLOYEE_SQL = f"""
SELECT {', '.join(MASTER_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY Employee_Name ORDER BY
    {', '.join(c + ' ASC NULLS FIRST' for c in _FIRST_ROW_ORDER)}) AS rn
  FROM m) WHERE rn = 1
"""

_F_SQL = f"(SELECT * FROM ({FIRST_ROW_PER_EMPLOYEE_SQL}))"


def headcount_by_designation(first_rows: DataFrame) -> DataFrame:
    """Employees per designation, most first."""
    return (
        first_rows.groupBy("Designation")
        .agg(F.count(F.lit(1)).alias("Headcount"))
        .orderBy(F.desc("Headcount"), "Designation")
    )


HEADCOUNT_BY_DESIGNATION_SQL = f"""
SELECT Designation, count(*) AS Headcount FROM {_F_SQL} GROUP BY Designation ORDER BY Headcount DESC
"""


def department_share(first_rows: DataFrame) -> DataFrame:
    """Employees per department and the department's share of all employees (unrounded %)."""
    counts = first_rows.groupBy("Department").agg(F.count(F.lit(1)).alias("Headcount"))
    total = first_rows.select(F.count(F.lit(1))).scalar()
    return counts.select(
        "Department", "Headcount", (F.col("Headcount") * 100.0 / total).alias("Share_Pct")
    ).orderBy(F.desc("Headcount"), "Department")


DEPARTMENT_SHARE_SQL = f"""
SELECT Department, count(*) AS Headcount,
       count(*) * 100.0 / (SELECT count(*) FROM {_F_SQL}) AS Share_Pct
FROM {_F_SQL} GROUP BY Department
"""


def salary_by_designation(first_rows: DataFrame) -> DataFrame:
    """Mean monthly basic salary per designation over employees, lowest first."""
    return (
        first_rows.groupBy("Designation")
        .agg(mean_of("Basic_Salary").alias("Avg_Salary"))
        .orderBy("Avg_Salary", "Designation")
    )


SALARY_BY_DESIGNATION_SQL = f"""
SELECT Designation, {sql_mean('sum(Basic_Salary)', 'count(Basic_Salary)')} AS Avg_Salary
FROM {_F_SQL} GROUP BY Designation ORDER BY Avg_Salary
"""


def rating_distribution(first_rows: DataFrame) -> DataFrame:
    """Employees per performance label, from Excellent to Very Poor; absent labels omitted."""
    order = F.array(*[F.lit(x) for x in RATING_LABELS_BEST_FIRST])
    return (
        first_rows.groupBy("Performance_Label")
        .agg(F.count(F.lit(1)).alias("Employees"))
        .orderBy(F.array_position(order, F.col("Performance_Label")), "Performance_Label")
    )


RATING_DISTRIBUTION_SQL = f"""
SELECT Performance_Label, count(*) AS Employees FROM {_F_SQL} GROUP BY Performance_Label
"""


def rating_by_designation(first_rows: DataFrame) -> DataFrame:
    """Mean performance score per designation over employees, lowest first."""
    return (
        first_rows.groupBy("Designation")
        .agg((F.sum("Performance_Score").cast("double") / F.count("Performance_Score")).alias(
            "Avg_Score"
        ))
        .orderBy("Avg_Score", "Designation")
    )


RATING_BY_DESIGNATION_SQL = f"""
SELECT Designation, avg(Performance_Score)::DOUBLE AS Avg_Score FROM {_F_SQL}
GROUP BY Designation ORDER BY Avg_Score
"""


def top_paid_first_salary(first_rows: DataFrame, k: int = 3) -> DataFrame:
    """Top k salary levels per department, each employee's salary taken from their first month."""
    return top_salaries(first_rows, k).orderBy(
        "Department", "Salary_Rank", "Employee_Name", "Designation"
    )


TOP_PAID_FIRST_SALARY_SQL = f"""
SELECT Department, Salary_Rank::INT AS Salary_Rank, Employee_Name, Designation, Basic_Salary FROM (
  SELECT *, dense_rank() OVER (PARTITION BY Department ORDER BY Basic_Salary DESC) AS Salary_Rank
  FROM {_F_SQL}) WHERE Salary_Rank <= 3 ORDER BY Department, Salary_Rank
"""


def distinct_employees(m: DataFrame) -> DataFrame:
    """Distinct employee attribute combinations found in the monthly facts."""
    return m.select(*EMPLOYEE_COLUMNS).distinct()


DISTINCT_EMPLOYEES_SQL = f"SELECT DISTINCT {', '.join(EMPLOYEE_COLUMNS)} FROM m"


# --- distribution of attendance ----------------------------------------------


def attendance_histogram(m: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of all employee-month attendance percentages, empty bins kept.

    Bounds come from one global aggregate (two scalars). A value's bin is the
    number of interior edges lo + i * step at or below it, so the maximum lands
    in the last bin. The per-row bin is a closed-form guess corrected by one
    edge comparison each way, which keeps it exact and inside code generation.
    """
    spark = m.sparkSession
    values = m.where(F.col("Attendance_Pct").isNotNull()).select(
        F.col("Attendance_Pct").cast("double").alias("v")
    )
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("v").alias("n"))
    lo_raw = bounds.select("lo").scalar()
    hi_raw = bounds.select("hi").scalar()
    n = bounds.select("n").scalar()
    same = lo_raw == hi_raw
    lo = F.when(same, lo_raw - 0.5).otherwise(lo_raw)
    hi = F.when(same, hi_raw + 0.5).otherwise(hi_raw)
    step = (hi - lo) / F.lit(float(bins))

    def edge(i: Column) -> Column:
        return lo + i * step

    guess = F.least(F.greatest(F.floor((F.col("v") - lo) / step), F.lit(0)), F.lit(bins - 1))
    up = F.when((guess + 1 <= bins - 1) & (edge(guess + 1) <= F.col("v")), 1).otherwise(0)
    down = F.when((guess >= 1) & (edge(guess) > F.col("v")), 1).otherwise(0)
    counts = (
        values.select((guess + up - down).cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin")).where(n > 0)
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            "bin",
            edge(F.col("bin")).alias("bin_start"),
            F.when(F.col("bin") == bins - 1, hi).otherwise(edge(F.col("bin") + 1)).alias("bin_end"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin")
    )


ATTENDANCE_HISTOGRAM_SQL = """
WITH v AS (SELECT Attendance_Pct::DOUBLE AS v FROM m WHERE Attendance_Pct IS NOT NULL),
b0 AS (SELECT min(v) AS lo0, max(v) AS hi0, count(*) AS n FROM v),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi, n FROM b0),
s AS (SELECT lo, hi, (hi - lo) / 20.0 AS step, n FROM b),
binned AS (
  SELECT (SELECT count(*) FROM range(1, 20) e(i) WHERE s.lo + e.i * s.step <= v.v) AS bin
  FROM v, s
)
SELECT r.i::INT AS bin, s.lo + r.i * s.step AS bin_start,
       CASE WHEN r.i = 19 THEN s.hi ELSE s.lo + (r.i + 1) * s.step END AS bin_end,
       (SELECT count(*) FROM binned WHERE binned.bin = r.i) AS count
FROM range(0, 20) r(i), s WHERE s.n > 0 ORDER BY bin
"""


def monthly_attendance(m: DataFrame) -> DataFrame:
    """Unrounded mean attendance per calendar month, listed by month number."""
    return (
        m.groupBy("Month", "Month_Num")
        .agg(mean_of("Attendance_Pct").alias("Avg_Attendance"))
        .orderBy("Month_Num", "Month")
    )


MONTHLY_ATTENDANCE_SQL = f"""
SELECT Month, Month_Num, {sql_mean('sum(Attendance_Pct)', 'count(Attendance_Pct)')} AS Avg_Attendance
FROM m GROUP BY Month, Month_Num ORDER BY Month_Num
"""


def worst_month(monthly: DataFrame) -> DataFrame:
    """The month with the lowest mean attendance; the lowest month number wins a tie."""
    return (
        monthly.where(F.col("Avg_Attendance").isNotNull())
        .orderBy("Avg_Attendance", "Month_Num")
        .limit(1)
        .select("Month", "Month_Num", "Avg_Attendance")
    )


WORST_MONTH_SQL = f"""
SELECT Month, Month_Num, Avg_Attendance FROM ({MONTHLY_ATTENDANCE_SQL})
WHERE Avg_Attendance IS NOT NULL ORDER BY Avg_Attendance, Month_Num LIMIT 1
"""


def monthly_attendance_profile(m: DataFrame) -> DataFrame:
    """Per month: mean attendance, unpaid leave and headcount, flagging worst and best months.

    The flags compare each month with the lowest and highest means, taken over
    the month rows (at most one per month) after aggregation.
    """
    months = m.groupBy("Month", "Month_Num").agg(
        mean_of("Attendance_Pct").alias("Avg_Attendance"),
        sum0("LWP").alias("Total_LWP"),
        F.count_distinct("Employee_Name").alias("Staff_Count"),
    )
    everything = Window.partitionBy()
    lo = F.min("Avg_Attendance").over(everything)
    hi = F.max("Avg_Attendance").over(everything)
    avg = F.col("Avg_Attendance")
    return months.withColumn(
        "Flag", F.when(avg == lo, "Worst").when(avg == hi, "Best").otherwise("Normal")
    ).orderBy("Month_Num", "Month")


MONTHLY_ATTENDANCE_PROFILE_SQL = f"""
WITH months AS (
  SELECT Month, Month_Num, {sql_mean('sum(Attendance_Pct)', 'count(Attendance_Pct)')} AS Avg_Attendance,
         coalesce(sum(LWP), 0)::DOUBLE AS Total_LWP, count(DISTINCT Employee_Name) AS Staff_Count
  FROM m GROUP BY Month, Month_Num
)
SELECT *, CASE WHEN Avg_Attendance = (SELECT min(Avg_Attendance) FROM months) THEN 'Worst'
               WHEN Avg_Attendance = (SELECT max(Avg_Attendance) FROM months) THEN 'Best'
               ELSE 'Normal' END AS Flag
FROM months ORDER BY Month_Num
"""


# --- low attendance drill-down -------------------------------------------------


def low_attendance_detail(m: DataFrame, threshold: float = 75) -> DataFrame:
    """Employee-months below the threshold with their unpaid leave days."""
    return m.where(F.col("Attendance_Pct") < F.lit(threshold)).select(
        "Employee_Name", "Designation", "Month", "Year", "Attendance_Pct", "LWP"
    )


LOW_ATTENDANCE_DETAIL_SQL = """
SELECT Employee_Name, Designation, Month, Year, Attendance_Pct, LWP FROM m WHERE Attendance_Pct < 75
"""


def low_attendance_counts(detail: DataFrame) -> DataFrame:
    """Distinct employees and employee-months among the low-attendance rows."""
    return detail.agg(
        F.count_distinct("Employee_Name").alias("Employees"),
        F.count(F.lit(1)).alias("Employee_Months"),
    )


LOW_ATTENDANCE_COUNTS_SQL = f"""
SELECT count(DISTINCT Employee_Name) AS Employees, count(*) AS Employee_Months
FROM ({LOW_ATTENDANCE_DETAIL_SQL})
"""


def low_attendance_matrix(detail: DataFrame) -> DataFrame:
    """Employee by month-name grid of low-attendance means, 100 in every other cell.

    The twelve month columns are always present, in alphabetical order.
    """
    grid = (
        detail.groupBy("Employee_Name")
        .pivot("Month", list(MONTHS_ALPHABETICAL))
        .agg(mean_of("Attendance_Pct"))
    )
    return grid.select(
        "Employee_Name",
        *[F.coalesce(F.col(mn), F.lit(100.0)).alias(mn) for mn in MONTHS_ALPHABETICAL],
    )


LOW_ATTENDANCE_MATRIX_SQL = f"""
SELECT Employee_Name, {', '.join(
    f"coalesce({sql_mean(f'sum(CASE WHEN Month = {chr(39)}{mn}{chr(39)} THEN Attendance_Pct END)', f'count(CASE WHEN Month = {chr(39)}{mn}{chr(39)} THEN Attendance_Pct END)')}, 100.0) AS {mn}"
    for mn in MONTHS_ALPHABETICAL)}
FROM ({LOW_ATTENDANCE_DETAIL_SQL}) GROUP BY Employee_Name
"""


# --- punctuality and leave ---------------------------------------------------


def punctuality_offenders(m: DataFrame) -> DataFrame:
    """Employees with any late or early marks, NULLs as 0, most issues first."""
    return (
        m.groupBy("Employee_Name", "Designation")
        .agg(
            sum0("Late_Mark").alias("Total_Late"),
            sum0("Early_Mark").alias("Total_Early"),
            sum0("LWP").alias("Total_LWP"),
        )
        .withColumn("Total_Issues", F.col("Total_Late") + F.col("Total_Early"))
        .where(F.col("Total_Issues") > 0)
        .orderBy(F.desc("Total_Issues"), "Employee_Name", "Designation")
    )


PUNCTUALITY_OFFENDERS_SQL = """
SELECT * FROM (
  SELECT Employee_Name, Designation, coalesce(sum(Late_Mark), 0)::DOUBLE AS Total_Late,
         coalesce(sum(Early_Mark), 0)::DOUBLE AS Total_Early, coalesce(sum(LWP), 0)::DOUBLE AS Total_LWP,
         (coalesce(sum(Late_Mark), 0) + coalesce(sum(Early_Mark), 0))::DOUBLE AS Total_Issues
  FROM m GROUP BY Employee_Name, Designation) WHERE Total_Issues > 0 ORDER BY Total_Issues DESC
"""


def annual_lwp_bands(m: DataFrame) -> DataFrame:
    """Employees with any unpaid leave, their total and an alert band, most first."""
    total = F.col("Total_LWP")
    return (
        m.groupBy("Employee_Name")
        .agg(F.sum("LWP").cast("decimal(15,1)").alias("Total_LWP"))
        .where(total > 0)
        .withColumn(
            "Alert", F.when(total > 20, "Critical").when(total > 10, "Warning").otherwise("None")
        )
        .orderBy(F.desc("Total_LWP"), "Employee_Name")
    )


ANNUAL_LWP_BANDS_SQL = """
SELECT Employee_Name, sum(LWP)::DECIMAL(15,1) AS Total_LWP,
       CASE WHEN sum(LWP) > 20 THEN 'Critical' WHEN sum(LWP) > 10 THEN 'Warning' ELSE 'None' END AS Alert
FROM m GROUP BY Employee_Name HAVING sum(LWP) > 0 ORDER BY Total_LWP DESC
"""


def leave_mix(m: DataFrame) -> DataFrame:
    """Casual versus unpaid leave totals of every employee who took unpaid leave."""
    return (
        m.groupBy("Employee_Name")
        .agg(sum0("CL").alias("Total_CL"), sum0("LWP").alias("Total_LWP"))
        .where(F.col("Total_LWP") > 0)
        .orderBy(F.desc("Total_LWP"), "Employee_Name")
    )


LEAVE_MIX_SQL = """
SELECT * FROM (
  SELECT Employee_Name, coalesce(sum(CL), 0)::DOUBLE AS Total_CL, coalesce(sum(LWP), 0)::DOUBLE AS Total_LWP
  FROM m GROUP BY Employee_Name) WHERE Total_LWP > 0 ORDER BY Total_LWP DESC
"""


def attendance_excellence(m: DataFrame) -> DataFrame:
    """Employees with zero unpaid leave, their unrounded mean attendance and a >= 95 flag."""
    return (
        m.groupBy(*EMP)
        .agg(
            sum0("LWP").alias("_lwp"),
            sum0("Late_Mark").alias("Total_Late"),
            sum0("Early_Mark").alias("Total_Early"),
            mean_of("Attendance_Pct").alias("Avg_Attendance"),
        )
        .where(F.col("_lwp") == 0)
        .drop("_lwp")
        .withColumn("Excellent", F.coalesce(F.col("Avg_Attendance") >= 95, F.lit(False)))
        .orderBy(F.desc_nulls_last("Avg_Attendance"), *EMP)
    )


ATTENDANCE_EXCELLENCE_SQL = f"""
SELECT Employee_Name, Designation, Department, coalesce(sum(Late_Mark), 0)::DOUBLE AS Total_Late,
       coalesce(sum(Early_Mark), 0)::DOUBLE AS Total_Early,
       {sql_mean('sum(Attendance_Pct)', 'count(Attendance_Pct)')} AS Avg_Attendance,
       coalesce({sql_mean('sum(Attendance_Pct)', 'count(Attendance_Pct)')} >= 95, false) AS Excellent
FROM m GROUP BY Employee_Name, Designation, Department HAVING coalesce(sum(LWP), 0) = 0
ORDER BY Avg_Attendance DESC
"""


# --- salary series -----------------------------------------------------------


def salary_bill_series(m: DataFrame) -> DataFrame:
    """Monthly basic, deduction and net totals (NULLs as 0) by month number."""
    return (
        m.groupBy("Month", "Month_Num")
        .agg(
            sum0("Basic_Salary", "decimal(20,2)").alias("Total_Basic"),
            sum0("LWP_Deduction", "decimal(20,2)").alias("Total_Deductions"),
            sum0("Net_Salary_Payable", "decimal(20,2)").alias("Total_Net"),
        )
        .orderBy("Month_Num", "Month")
    )


SALARY_BILL_SERIES_SQL = """
SELECT Month, Month_Num, coalesce(sum(Basic_Salary), 0)::DECIMAL(20,2) AS Total_Basic,
       coalesce(sum(LWP_Deduction), 0)::DECIMAL(20,2) AS Total_Deductions,
       coalesce(sum(Net_Salary_Payable), 0)::DECIMAL(20,2) AS Total_Net
FROM m GROUP BY Month, Month_Num ORDER BY Month_Num
"""


def salary_bill_summary(series: DataFrame) -> DataFrame:
    """The year's total deductions and the month with the highest basic bill."""
    peak = F.max_by(
        F.struct("Month", "Month_Num", "Total_Basic"),
        F.struct(F.col("Total_Basic"), -F.col("Month_Num")),
    )
    return series.agg(
        F.sum("Total_Deductions").cast("decimal(20,2)").alias("Total_Deductions_Year"),
        peak.alias("_peak"),
    ).select(
        "Total_Deductions_Year",
        F.col("_peak.Month").alias("Peak_Basic_Month"),
        F.col("_peak.Month_Num").alias("Peak_Basic_Month_Num"),
        F.col("_peak.Total_Basic").alias("Peak_Basic_Total"),
    )


SALARY_BILL_SUMMARY_SQL = f"""
WITH s AS ({SALARY_BILL_SERIES_SQL}), peak AS (SELECT * FROM s ORDER BY Total_Basic DESC, Month_Num LIMIT 1)
SELECT (SELECT sum(Total_Deductions) FROM s)::DECIMAL(20,2) AS Total_Deductions_Year,
       peak.Month AS Peak_Basic_Month, peak.Month_Num AS Peak_Basic_Month_Num,
       peak.Total_Basic AS Peak_Basic_Total
FROM peak
"""


def costliest_absentees_by_employee(m: DataFrame, k: int = 5) -> DataFrame:
    """The k employees with the largest annual deductions; a pay change does not split them."""
    first_pay = F.min(F.struct("Year", "Month_Num", "Basic_Salary"))
    return (
        m.groupBy(*EMP)
        .agg(
            F.sum("LWP").cast("decimal(15,1)").alias("Total_LWP"),
            sum0("LWP_Deduction", "decimal(20,2)").alias("Annual_LWP_Deduction"),
            first_pay.alias("_first"),
        )
        .select(
            *EMP, "Total_LWP", "Annual_LWP_Deduction", F.col("_first.Basic_Salary").alias("Basic_Salary")
        )
        .orderBy(F.desc("Annual_LWP_Deduction"), *EMP)
        .limit(k)
    )


COSTLIEST_ABSENTEES_BY_EMPLOYEE_SQL = """
SELECT Employee_Name, Designation, Department, sum(LWP)::DECIMAL(15,1) AS Total_LWP,
       coalesce(sum(LWP_Deduction), 0)::DECIMAL(20,2) AS Annual_LWP_Deduction,
       arg_min(Basic_Salary, {'y': Year, 'm': Month_Num, 'b': Basic_Salary}) AS Basic_Salary
FROM m GROUP BY Employee_Name, Designation, Department
ORDER BY Annual_LWP_Deduction DESC, Employee_Name, Designation, Department LIMIT 5
"""


def salary_gap_pct(m: DataFrame) -> DataFrame:
    """Unrounded mean basic and net pay per designation, their gap and the gap as % of basic."""
    return (
        m.groupBy("Designation")
        .agg(
            mean_of("Basic_Salary").alias("Avg_Basic"),
            mean_of("Net_Salary_Payable").alias("Avg_Net"),
            sum0("LWP_Deduction").alias("Total_Deductions"),
        )
        .withColumn("Avg_Gap", F.col("Avg_Basic") - F.col("Avg_Net"))
        .withColumn("Gap_Pct", safe_ratio(100 * F.col("Avg_Gap"), F.col("Avg_Basic")))
        .select("Designation", "Avg_Basic", "Avg_Net", "Avg_Gap", "Total_Deductions", "Gap_Pct")
        .orderBy("Designation")
    )


SALARY_GAP_PCT_SQL = f"""
WITH g AS (
  SELECT Designation, {sql_mean('sum(Basic_Salary)', 'count(Basic_Salary)')} AS Avg_Basic,
         {sql_mean('sum(Net_Salary_Payable)', 'count(Net_Salary_Payable)')} AS Avg_Net,
         coalesce(sum(LWP_Deduction), 0)::DOUBLE AS Total_Deductions
  FROM m GROUP BY Designation
)
SELECT Designation, Avg_Basic, Avg_Net, Avg_Basic - Avg_Net AS Avg_Gap, Total_Deductions,
       CASE WHEN Avg_Basic <> 0 THEN 100 * (Avg_Basic - Avg_Net) / Avg_Basic END AS Gap_Pct
FROM g ORDER BY Designation
"""


def cost_cut_with_net(m: DataFrame) -> DataFrame:
    """Per designation: totals, deduction % (2 dp, ties to even) and a whole-rupee 10% target."""
    basic = F.col("Total_Basic").cast("double")
    return (
        m.groupBy("Designation")
        .agg(
            F.count_distinct("Employee_Name").alias("Headcount"),
            sum0("Basic_Salary", "decimal(20,2)").alias("Total_Basic"),
            sum0("LWP_Deduction", "decimal(20,2)").alias("Total_Deductions"),
            sum0("Net_Salary_Payable", "decimal(20,2)").alias("Total_Net"),
        )
        .withColumn(
            "Deduction_Pct",
            cents(safe_ratio(100 * F.col("Total_Deductions").cast("double"), F.col("Total_Basic"))),
        )
        .withColumn("Target_10pct_Cut", F.rint(basic * 0.10))
        .orderBy(F.desc_nulls_last("Deduction_Pct"), "Designation")
    )


COST_CUT_WITH_NET_SQL = """
WITH g AS (
  SELECT Designation, count(DISTINCT Employee_Name) AS Headcount,
         coalesce(sum(Basic_Salary), 0)::DECIMAL(20,2) AS Total_Basic,
         coalesce(sum(LWP_Deduction), 0)::DECIMAL(20,2) AS Total_Deductions,
         coalesce(sum(Net_Salary_Payable), 0)::DECIMAL(20,2) AS Total_Net
  FROM m GROUP BY Designation
)
SELECT *, CASE WHEN Total_Basic <> 0
               THEN round_even(100 * Total_Deductions::DOUBLE / Total_Basic::DOUBLE * 100, 0) / 100 END
          AS Deduction_Pct,
       round_even(Total_Basic::DOUBLE * 0.10, 0) AS Target_10pct_Cut
FROM g ORDER BY Deduction_Pct DESC
"""


# --- per-employee month grid and decliners -----------------------------------


def employee_month_means(m: DataFrame) -> DataFrame:
    """Mean attendance per (employee, month number), with the month's year; gaps absent."""
    return m.groupBy("Employee_Name", "Month_Num").agg(
        mean_of("Attendance_Pct").alias("Attendance_Pct"), F.min("Year").alias("Year")
    )


def attendance_matrix(m: DataFrame) -> DataFrame:
    """Employee by month-number grid (m1..m12) of mean attendance; gaps stay NULL."""
    grid = m.groupBy("Employee_Name").pivot("Month_Num", list(range(1, 13))).agg(
        mean_of("Attendance_Pct")
    )
    return grid.select("Employee_Name", *[F.col(str(i)).alias(f"m{i}") for i in range(1, 13)])


ATTENDANCE_MATRIX_SQL = f"""
SELECT Employee_Name, {', '.join(
    f"{sql_mean(f'sum(CASE WHEN Month_Num = {i} THEN Attendance_Pct END)', f'count(CASE WHEN Month_Num = {i} THEN Attendance_Pct END)')} AS m{i}"
    for i in range(1, 13))}
FROM m GROUP BY Employee_Name
"""


def mom_average_change(m: DataFrame, order: str = "month_number") -> DataFrame:
    """Mean change between adjacent month positions per employee (NULL without a step).

    Positions are the months present anywhere in the table, by month number
    (January first) or, with order='chronological', by (Year, Month_Num). The
    employee's cells are at most one per month, so the ordered window per
    employee is bounded by the number of months.
    """
    if order not in ("month_number", "chronological"):
        raise ValueError("order must be 'month_number' or 'chronological'")
    cells = employee_month_means(m)
    present = m.groupBy("Month_Num").agg(F.min("Year").alias("Year"))
    rank_keys = ["Month_Num"] if order == "month_number" else ["Year", "Month_Num"]
    positions = F.broadcast(
        present.withColumn("_pos", F.row_number().over(Window.orderBy(*rank_keys))).select(
            "Month_Num", "_pos"
        )
    )
    placed = cells.join(positions, "Month_Num")
    w = Window.partitionBy("Employee_Name").orderBy("_pos")
    prev_val = F.lag("Attendance_Pct").over(w)
    prev_pos = F.lag("_pos").over(w)
    steps = placed.select(
        "Employee_Name",
        F.when(
            (prev_pos == F.col("_pos") - 1) & prev_val.isNotNull(),
            F.col("Attendance_Pct") - prev_val,
        ).alias("_change"),
    )
    return steps.groupBy("Employee_Name").agg(F.avg("_change").alias("MoM_Avg_Change"))


def steepest_decliners(m: DataFrame, k: int = 8, order: str = "month_number") -> DataFrame:
    """The k employees with the lowest mean month-over-month change, NULL last."""
    return (
        mom_average_change(m, order)
        .orderBy(F.asc_nulls_last("MoM_Avg_Change"), "Employee_Name")
        .limit(k)
        .withColumn("Declining", F.coalesce(F.col("MoM_Avg_Change") < 0, F.lit(False)))
    )


STEEPEST_DECLINERS_SQL = f"""
WITH cells AS (
  SELECT Employee_Name, Month_Num, {sql_mean('sum(Attendance_Pct)', 'count(Attendance_Pct)')} AS v
  FROM m GROUP BY Employee_Name, Month_Num
), pos AS (
  SELECT Month_Num, row_number() OVER (ORDER BY Month_Num) AS p FROM (SELECT DISTINCT Month_Num FROM m)
), names AS (SELECT DISTINCT Employee_Name FROM m),
steps AS (
  SELECT a.Employee_Name, b.v - a.v AS d
  FROM cells a JOIN pos pa ON pa.Month_Num = a.Month_Num
  JOIN pos pb ON pb.p = pa.p + 1
  JOIN cells b ON b.Employee_Name = a.Employee_Name AND b.Month_Num = pb.Month_Num
  WHERE a.v IS NOT NULL AND b.v IS NOT NULL
), avgd AS (
  SELECT n.Employee_Name, avg(s.d) AS MoM_Avg_Change
  FROM names n LEFT JOIN steps s ON s.Employee_Name = n.Employee_Name GROUP BY n.Employee_Name
)
SELECT Employee_Name, MoM_Avg_Change, coalesce(MoM_Avg_Change < 0, false) AS Declining
FROM avgd ORDER BY MoM_Avg_Change ASC NULLS LAST, Employee_Name LIMIT 8
"""


def decliner_series(m: DataFrame, k: int = 3) -> DataFrame:
    """Monthly series (gaps as NULL) of the first k steepest decliners, with their rank.

    The list of months present is a scalar array (at most twelve entries per
    year), exploded per chosen employee; no cross join is involved.
    """
    top = (
        steepest_decliners(m, k)
        .select(
            "Employee_Name",
            F.row_number()
            .over(Window.orderBy(F.asc_nulls_last("MoM_Avg_Change"), "Employee_Name"))
            .alias("Rank"),
        )
    )
    months = m.select(F.array_sort(F.collect_set("Month_Num"))).scalar()
    frame = top.select("Rank", "Employee_Name", F.explode(months).alias("Month_Num"))
    chosen = m.join(F.broadcast(top.select("Employee_Name")), "Employee_Name", "left_semi")
    cells = employee_month_means(chosen).select("Employee_Name", "Month_Num", "Attendance_Pct")
    return (
        frame.join(cells, ["Employee_Name", "Month_Num"], "left")
        .select(F.col("Rank").cast("int"), "Employee_Name", "Month_Num", "Attendance_Pct")
        .orderBy("Rank", "Month_Num")
    )


DECLINER_SERIES_SQL = f"""
WITH top AS (
  SELECT Employee_Name, row_number() OVER (ORDER BY MoM_Avg_Change ASC NULLS LAST, Employee_Name) AS Rank
  FROM ({STEEPEST_DECLINERS_SQL})
), months AS (SELECT DISTINCT Month_Num FROM m),
cells AS (
  SELECT Employee_Name, Month_Num, {sql_mean('sum(Attendance_Pct)', 'count(Attendance_Pct)')} AS v
  FROM m GROUP BY Employee_Name, Month_Num
)
SELECT t.Rank::INT AS Rank, t.Employee_Name, mo.Month_Num, c.v AS Attendance_Pct
FROM top t JOIN months mo ON true
LEFT JOIN cells c ON c.Employee_Name = t.Employee_Name AND c.Month_Num = mo.Month_Num
WHERE t.Rank <= 3 ORDER BY Rank, Month_Num
"""


def master_preview(m: DataFrame, n: int = 10) -> DataFrame:
    """The first n master rows in export order (Month_Num, Employee_Name, then the rest)."""
    rest = [c for c in MASTER_COLUMNS if c not in ("Month_Num", "Employee_Name")]
    keys = [F.asc_nulls_first(c) for c in ("Month_Num", "Employee_Name", *rest)]
    return m.orderBy(*keys).limit(n)


MASTER_PREVIEW_SQL = f"""
SELECT * FROM m ORDER BY {', '.join(c + ' ASC NULLS FIRST' for c in ('Month_Num', 'Employee_Name', *[c for c in MASTER_COLUMNS if c not in ('Month_Num', 'Employee_Name')]))}
LIMIT 10
"""
