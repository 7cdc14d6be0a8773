"""Publishing the master and the employee dimension as catalog tables with numbered rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rollcall.operators.explore import distinct_employees
from rollcall.operators.master import EMPLOYEE_COLUMNS, MASTER_COLUMNS, MASTER_SCHEMA, MASTER_SQL
from rollcall.plans.warehouse import fresh_path, work_path

DEFAULT_DATABASE = "hr"
ATTENDANCE_TABLE = "Attendance_Monthly"
EMPLOYEE_TABLE = "Employee_Master"


def sequential_ids(df: DataFrame, order: list[Column], id_col: str) -> DataFrame:
    """Number rows 1..n in the given order without a single-partition window.

    The rows are range-partitioned and sorted on the order keys (plus a random
    last key, so that a run of identical rows can still be split), then
    checkpointed to the shared checkpoint folder, which fixes partition
    contents and order. Each partition's row count is a tiny table whose
    running sum gives the partition's first id; every row adds its position
    inside its partition. Identical rows take their ids in any order.
    """
    keyed = df.withColumn("_tie", F.rand(17))
    keys = [*order, F.col("_tie")]
    ordered = keyed.repartitionByRange(*keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    placed = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    sizes = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid")) - F.col("_size")).alias("_offset"),
    )
    return (
        placed.join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, (F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
        .drop("_tie", "_pid", "_pos", "_offset")
    )


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _recreate_table(spark: SparkSession, database: str, table: str, schema: StructType) -> str:
    """Create the database if absent, drop the table if present, recreate it at a new location.

    The table is external with a fresh folder per run, so dropping the old
    definition never deletes data files.
    """
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{work_path(spark, database + '.db')}'"
    )
    spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
    location = fresh_path(spark, f"{database}.{table.lower()}")
    spark.sql(
        f"CREATE TABLE {database}.{table} ({_ddl(schema)}) USING parquet LOCATION '{location}'"
    )
    return f"{database}.{table}"


def _export_order(columns: tuple[str, ...], first: tuple[str, ...]) -> list[Column]:
    rest = [c for c in columns if c not in first]
    return [F.asc_nulls_first(c) for c in (*first, *rest)]


def publish_attendance_table(
    spark: SparkSession, m: DataFrame, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Recreate Attendance_Monthly, load the master and number it 1..n in export order.

    Record_ID follows Month_Num, Employee_Name, then the other columns in table
    order (ascending, NULL first). Returns the stored table.
    """
    table_schema = StructType([StructField("Record_ID", LongType()), *MASTER_SCHEMA.fields])
    name = _recreate_table(spark, database, ATTENDANCE_TABLE, table_schema)
    numbered = sequential_ids(
        m.select(*MASTER_COLUMNS), _export_order(MASTER_COLUMNS, ("Month_Num", "Employee_Name")), "Record_ID"
    )
    numbered.select("Record_ID", *MASTER_COLUMNS).write.insertInto(name)
    return spark.table(name)


def populate_employee_table(
    spark: SparkSession, m: DataFrame, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Recreate Employee_Master from the distinct employee attributes in the facts, ids 1..n.

    Employee_ID follows Employee_Name, then the other attributes (ascending,
    NULL first). Returns the stored table.
    """
    fields = {f.name: f for f in MASTER_SCHEMA.fields}
    table_schema = StructType(
        [StructField("Employee_ID", LongType()), *[fields[c] for c in EMPLOYEE_COLUMNS]]
    )
    name = _recreate_table(spark, database, EMPLOYEE_TABLE, table_schema)
    numbered = sequential_ids(
        distinct_employees(m), _export_order(EMPLOYEE_COLUMNS, ("Employee_Name",)), "Employee_ID"
    )
    numbered.select("Employee_ID", *EMPLOYEE_COLUMNS).write.insertInto(name)
    return spark.table(name)


def table_row_counts(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Row count of each published HR table as a labelled list."""
    parts = [
        spark.table(f"{database}.{t}").agg(F.count(F.lit(1)).alias("Row_Count")).select(
            F.lit(t).alias("TableName"), "Row_Count"
        )
        for t in (EMPLOYEE_TABLE, ATTENDANCE_TABLE)
    ]
    return parts[0].unionByName(parts[1])



# Reference statements in DuckDB SQL over the input tables.

def _numbered_sql(id_col: str, columns: tuple[str, ...], first: tuple[str, ...], source: str) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in (*first, *[c for c in columns if c not in first]))
    return (
        f"SELECT row_number() OVER (ORDER BY {order}) AS {id_col}, {', '.join(columns)} FROM ({source})"
    )


PUBLISHED_ATTENDANCE_SQL = _numbered_sql(
    "Record_ID", MASTER_COLUMNS, ("Month_Num", "Employee_Name"), MASTER_SQL
)
PUBLISHED_EMPLOYEES_SQL = _numbered_sql(
    "Employee_ID",
    EMPLOYEE_COLUMNS,
    ("Employee_Name",),
    f"SELECT DISTINCT {', '.join(EMPLOYEE_COLUMNS)} FROM ({MASTER_SQL})",
)
TABLE_ROW_COUNTS_SQL = f"""
SELECT 'Employee_Master' AS TableName, count(*) AS Row_Count FROM ({PUBLISHED_EMPLOYEES_SQL})
UNION ALL SELECT 'Attendance_Monthly', count(*) FROM ({MASTER_SQL})
"""
