"""Hand-over files: the master as CSV, a strict CSV loader, and the two BI datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rollcall.operators.master import MASTER_COLUMNS, MASTER_SCHEMA

# CSV dialect of the hand-over files: comma-separated, '"' quoting with inner
# quotes doubled, NULL as an empty field, empty text as "", one header line per file.
# Spaces around values and line breaks within them are kept.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The reader tells an empty field from "" only if NULL has a text of its own, one that no cell of a sheet can hold.
READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\x00", "emptyValue": "", "multiLine": "true"}
# A file with quoted line breaks is read by one task, so files are kept small.
MAX_ROWS_PER_FILE = 1_000_000


def export_master_csv(m: DataFrame, path: str) -> None:
    """Write the master as CSV part files with a header line, replacing any earlier export.

    Every task writes its own part file, so the export scales with the cluster;
    decimals keep their scale (27.5, 11400.00).
    """
    m.select(*MASTER_COLUMNS).write.mode("overwrite").options(**CSV_OPTIONS).option(
        "maxRecordsPerFile", MAX_ROWS_PER_FILE
    ).csv(path)


def read_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported master folder strictly with the fixed 23-column schema.

    Each file's header line must name the schema's columns in order. A line
    with another number of fields, or a value that does not fit its type, fails
    the read. All errors name the file. Whether the case of header names matters
    follows the session's ``spark.sql.caseSensitive`` when the rows are read.
    """
    as_text = StructType([StructField(f.name, StringType()) for f in MASTER_SCHEMA.fields])
    reader = spark.read.options(**READ_OPTIONS).schema(as_text)
    texts = reader.option("enforceSchema", "false").option("mode", "FAILFAST").csv(path)
    return texts.select(*[_exact_value(f).alias(f.name) for f in MASTER_SCHEMA.fields])


def _exact_value(field: StructField) -> Column:
    """The text column as its type; a value that the type would change stops the read."""
    text = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return text
    value = text.try_cast(field.dataType)
    # Exported values read back as the same text; only other spellings need the comparison of numbers.
    exact = (value.cast("string") == text) | (text.try_cast("decimal(38,12)") == value.cast("decimal(38,12)"))
    error = F.raise_error(F.concat(F.lit(f"{field.name} can't hold "), text, F.lit(" in "), F.col("_metadata.file_path")))
    return F.when(text.isNull() | exact, value).otherwise(error.cast(field.dataType))


def load_master_csv(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load an exported master CSV folder into a typed Parquet table at ``target``.

    Header names must match in case, too. The table is written only when every
    file parsed: a failing read aborts the write job before anything is
    committed, so nothing is half loaded. Returns the loaded table.
    """
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        read_master_csv(spark, path).write.mode("overwrite").parquet(target)
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)
    return spark.read.schema(MASTER_SCHEMA).parquet(target).select(*MASTER_COLUMNS)


def export_bi_tables(m: DataFrame, employees: DataFrame, folder: str) -> DataFrame:
    """Publish the monthly facts (partitioned by Year, Month_Num) and the rated employee dimension.

    Both datasets replace earlier ones. Returns one row per written partition
    with its row count, read back from what was written.
    """
    spark = m.sparkSession
    facts_path = f"{folder.rstrip('/')}/attendance_monthly"
    dim_path = f"{folder.rstrip('/')}/employee_master"
    m.write.mode("overwrite").partitionBy("Year", "Month_Num").parquet(facts_path)
    employees.write.mode("overwrite").parquet(dim_path)
    facts = spark.read.schema(MASTER_SCHEMA).parquet(facts_path)
    fact_counts = facts.groupBy("Year", "Month_Num").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("attendance_monthly").alias("dataset"),
        F.format_string("Year=%d/Month_Num=%d", "Year", "Month_Num").alias("partition"),
        "row_count",
    )
    dim_count = spark.read.parquet(dim_path).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("employee_master").alias("dataset"), F.lit("").alias("partition"), "row_count"
    )
    return fact_counts.unionByName(dim_count)


def _export_bi_tables_sql() -> str:
    from rollcall.operators.master import MASTER_SQL

    return f"""
SELECT 'attendance_monthly' AS dataset, format('Year={{}}/Month_Num={{}}', Year, Month_Num) AS partition,
       count(*) AS row_count
FROM ({MASTER_SQL}) GROUP BY Year, Month_Num
UNION ALL
SELECT 'employee_master', '', count(*) FROM staff_roster
"""


EXPORT_BI_TABLES_SQL = _export_bi_tables_sql()
