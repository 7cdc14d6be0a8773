"""The employee-month master table: register + roster + pay + ratings, 23 typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from rollcall.functions.labels import RATING_SEED
from rollcall.functions.numbers import to_decimal
from rollcall.operators.payroll import RosterDefaults, pay_columns
from rollcall.operators.ratings import employee_dimension
from rollcall.operators.register import REGISTER_SQL, COUNT_NAMES, clean_register
from rollcall.operators.sql_snippets import cents_sql
from rollcall.sources.tables import Inputs

_D51 = DecimalType(5, 1)
_D52 = DecimalType(5, 2)
_D102 = DecimalType(10, 2)

# The master's columns, in table order, with their types.
MASTER_SCHEMA = StructType(
    [
        StructField("Academic_Year", StringType()),
        StructField("Month", StringType()),
        StructField("Month_Num", IntegerType()),
        StructField("Year", IntegerType()),
        StructField("Employee_Name", StringType()),
        StructField("Designation", StringType()),
        StructField("Department", StringType()),
        StructField("Teaching_Style", StringType()),
        *[StructField(c, _D51) for c in COUNT_NAMES],
        StructField("Attendance_Pct", _D52),
        StructField("Punctuality_Flag", StringType()),
        StructField("Basic_Salary", _D102),
        StructField("Per_Day_Salary", _D102),
        StructField("LWP_Deduction", _D102),
        StructField("Net_Salary_Payable", _D102),
        StructField("Performance_Score", IntegerType()),
        StructField("Performance_Label", StringType()),
    ]
)
MASTER_COLUMNS = tuple(f.name for f in MASTER_SCHEMA.fields)

# Per-employee attribute columns of the master (the content of an employee dimension).
EMPLOYEE_COLUMNS = (
    "Employee_Name",
    "Designation",
    "Department",
    "Basic_Salary",
    "Teaching_Style",
    "Performance_Score",
    "Performance_Label",
)


def assemble_master(register: DataFrame, employees: DataFrame) -> DataFrame:
    """Join register rows to their employee attributes and derive the 23 columns.

    employees has one row per register name (see employee_dimension). Pay is
    computed from the parsed double counts; the counts are then stored as
    decimal(5,1), NULL where a value does not fit.
    """
    joined = register.join(employees, "Employee_Name")
    derived = joined.select("*", *pay_columns())
    return derived.select(
        *[
            to_decimal(F.col(f.name), 5, 1).alias(f.name) if f.name in COUNT_NAMES else F.col(f.name)
            for f in MASTER_SCHEMA.fields
        ]
    )


def build_master(
    inputs: Inputs,
    defaults: RosterDefaults = RosterDefaults(),
    seed: int = RATING_SEED,
    blank_present: str = "zero",
) -> DataFrame:
    """The whole monthly ETL as one lazy plan: raw sheet rows to the master table.

    Repeated rows, footers and unknown names stay, exactly as the registers
    list them. Output columns: MASTER_COLUMNS.
    """
    register = clean_register(
        inputs.sheet_rows,
        inputs.sheet_files,
        inputs.period_manifest,
        inputs.name_aliases,
        inputs.month_calendar,
        blank_present=blank_present,
    )
    employees = employee_dimension(
        register, inputs.staff_roster, inputs.rating_weights, defaults, seed
    )
    return assemble_master(register, employees)


# ---------------------------------------------------------------------------
# The same ETL written as one DuckDB SQL statement over the seven input tables
# (registered as views under their own names). Tests run it next to the Spark
# job as an independent statement of what the master must contain.
# ---------------------------------------------------------------------------





# Register rows enriched with roster attributes (defaults for unknown names) and pay.
PAY_SQL = f"""
WITH register AS ({REGISTER_SQL}
), enriched AS (
  SELECT r.*,
         CASE WHEN o.Employee_Name IS NULL THEN 'Jr. Teacher' ELSE o.Designation END AS Designation,
         CASE WHEN o.Employee_Name IS NULL THEN 'Primary' ELSE o.Department END AS Department,
         CASE WHEN o.Employee_Name IS NULL THEN 12000.00::DECIMAL(10,2) ELSE o.Basic_Salary END AS Basic_Salary,
         CASE WHEN o.Employee_Name IS NULL THEN 'Direct Instruction' ELSE o.Teaching_Style END AS Teaching_Style
  FROM register r LEFT JOIN staff_roster o ON o.Employee_Name = r.Employee_Name
), rate AS (
  SELECT *, CASE WHEN Total_Days <> 0 THEN {cents_sql('Basic_Salary::DOUBLE / Total_Days')} END AS per_day,
         CASE WHEN Total_Days <> 0 THEN {cents_sql('Present_Days / Total_Days * 100')} END AS pct
  FROM enriched
), deduction AS (
  SELECT *, {cents_sql('LWP * per_day')} AS ded FROM rate
)
SELECT *,
       TRY_CAST(per_day AS DECIMAL(10,2)) AS Per_Day_Salary,
       TRY_CAST(ded AS DECIMAL(10,2)) AS LWP_Deduction,
       TRY_CAST({cents_sql('Basic_Salary::DOUBLE - ded')} AS DECIMAL(10,2)) AS Net_Salary_Payable,
       TRY_CAST(CASE WHEN abs(pct) < 1000 THEN pct END AS DECIMAL(5,2)) AS Attendance_Pct,
       CASE WHEN Late_Mark + Early_Mark = 0 THEN 'Good'
            WHEN Late_Mark + Early_Mark <= 2 THEN 'At Risk' ELSE 'Poor' END AS Punctuality_Flag
FROM deduction
"""

# One rating per register name.
RATINGS_SQL = f"""
WITH pay AS ({PAY_SQL}
), totals AS (
  SELECT Employee_Name, sum(LWP) AS total_lwp, sum(Late_Mark) AS total_late,
         sum(Early_Mark) AS total_early,
         arg_min(Designation, {{'y': Year, 'm': Month_Num, 's': source, 'r': row_idx}}) AS Designation
  FROM pay GROUP BY Employee_Name
), drawn AS (
  SELECT t.*, (('0x' || substr(md5('42:' || t.Employee_Name), 1, 8))::UBIGINT % 100)::INT AS bucket,
         coalesce(w.weights, [10, 20, 40, 20, 10]) AS wt
  FROM totals t LEFT JOIN rating_weights w ON w.Designation = t.Designation
), based AS (
  SELECT *, (1 + (wt[1] <= bucket)::INT + (wt[1] + wt[2] <= bucket)::INT
              + (wt[1] + wt[2] + wt[3] <= bucket)::INT
              + (wt[1] + wt[2] + wt[3] + wt[4] <= bucket)::INT)::INT AS base_stars
  FROM drawn
), scored AS (
  SELECT *, greatest(1, base_stars - (total_lwp > 20)::INT - (total_lwp > 40)::INT
                        - (total_late + total_early > 10)::INT)::INT AS Performance_Score
  FROM based
)
SELECT Employee_Name, Designation, total_lwp, total_late, total_early, base_stars, Performance_Score,
       CASE Performance_Score WHEN 1 THEN 'Very Poor' WHEN 2 THEN 'Poor' WHEN 3 THEN 'Average'
            WHEN 4 THEN 'Good' WHEN 5 THEN 'Excellent' ELSE 'Average' END AS Performance_Label
FROM scored
"""

# The 23-column master table.
MASTER_SQL = f"""
WITH pay AS ({PAY_SQL}
), ratings AS ({RATINGS_SQL}
)
SELECT p.Academic_Year, p.Month, p.Month_Num, p.Year, p.Employee_Name, p.Designation, p.Department,
       p.Teaching_Style,
       TRY_CAST(p.Total_Days AS DECIMAL(5,1)) AS Total_Days,
       TRY_CAST(p.Present_Days AS DECIMAL(5,1)) AS Present_Days,
       TRY_CAST(p.CL AS DECIMAL(5,1)) AS CL,
       TRY_CAST(p.LWP AS DECIMAL(5,1)) AS LWP,
       TRY_CAST(p.LOP AS DECIMAL(5,1)) AS LOP,
       TRY_CAST(p.Early_Mark AS DECIMAL(5,1)) AS Early_Mark,
       TRY_CAST(p.Late_Mark AS DECIMAL(5,1)) AS Late_Mark,
       p.Attendance_Pct, p.Punctuality_Flag, p.Basic_Salary, p.Per_Day_Salary, p.LWP_Deduction,
       p.Net_Salary_Payable, r.Performance_Score, r.Performance_Label
FROM pay p JOIN ratings r ON r.Employee_Name = p.Employee_Name
"""


# Every roster member with the rating of the same name, or 3 ('Average') without attendance.
ROSTER_WITH_RATINGS_SQL = f"""
WITH r AS ({RATINGS_SQL})
SELECT o.Employee_Name, o.Designation, o.Department, o.Basic_Salary, o.Teaching_Style,
       coalesce(r.Performance_Score, 3) AS Performance_Score,
       CASE coalesce(r.Performance_Score, 3) WHEN 1 THEN 'Very Poor' WHEN 2 THEN 'Poor' WHEN 3 THEN 'Average'
            WHEN 4 THEN 'Good' WHEN 5 THEN 'Excellent' ELSE 'Average' END AS Performance_Label
FROM staff_roster o LEFT JOIN r ON r.Employee_Name = o.Employee_Name
"""


def over_master(report_sql: str) -> str:
    """A report statement written against ``m``, prefixed with the master's definition."""
    body = report_sql.strip()
    if body[:4].upper() == "WITH":
        return f"WITH m AS ({MASTER_SQL}),\n{body[4:]}"
    return f"WITH m AS ({MASTER_SQL})\n{body}"
