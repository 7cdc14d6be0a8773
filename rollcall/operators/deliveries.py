"""What to follow up with the schools: late, missing and unusable registers, and unsettled names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from rollcall.functions.text import is_blank, name_key, strip
from rollcall.operators.files import resolve_period_files


def late_deliveries(period_manifest: DataFrame, sheet_files: DataFrame, month_calendar: DataFrame) -> DataFrame:
    """Days from each month's last day to the date of the workbook chosen for it.

    The date is the stored one, whatever the session's time zone. Months without
    a workbook stay, with NULL.
    """
    modified = F.col("modified_at")
    if isinstance(sheet_files.schema["modified_at"].dataType, TimestampType):
        modified = F.to_utc_timestamp(modified, F.current_timezone())
    delivered = sheet_files.select("path", F.to_date(modified).alias("delivered"))
    calendar = month_calendar.select("Month", "Year", "Month_Num").dropDuplicates(["Month"])
    month_end = F.last_day(F.make_date("Year", "Month_Num", F.lit(1)))
    return (
        resolve_period_files(period_manifest, sheet_files)
        .join(delivered, "path", "left")
        .join(calendar, "Month", "left")
        .select("folder", "Month", "Year", "path", F.date_diff("delivered", month_end).alias("days_after_month_end"))
    )


def skipped_months(headers: DataFrame, sheet_files: DataFrame, period_manifest: DataFrame) -> DataFrame:
    """School months that load nothing: no workbook was found, or no header row in it.

    headers has source and header_idx of every workbook.
    """
    loaded = headers.where("header_idx is not null").select(F.col("source").alias("path"))
    return (
        resolve_period_files(period_manifest, sheet_files)
        .join(loaded, "path", "left_anti")
        .select("folder", "Month", "path", F.when(F.col("path").isNull(), "no file").otherwise("no header").alias("reason"))
    )


def name_variants(sheet_rows: DataFrame, name_aliases: DataFrame) -> DataFrame:
    """The spellings of every name that the sheets spell in several ways.

    Rows are counted for each raw name before any join, so a name on most rows
    costs no more than others.
    """
    raw = sheet_rows.select(F.get("cells", F.lit(1)).alias("raw_name")).where(~is_blank(F.col("raw_name")))
    aliases = name_aliases.select(F.col("alias").alias("spelling"), F.col("Employee_Name").alias("alias_name"))
    spelled = (
        raw.groupBy("raw_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("spelling", name_key("raw_name"))
        .join(aliases, "spelling", "left")
        .groupBy(F.coalesce("alias_name", strip("raw_name")).alias("Employee_Name"), "spelling")
        .agg(F.max(F.col("alias_name").isNotNull()).alias("in_alias_table"), F.sum("rows").alias("sheet_row_count"))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("Employee_Name"))
    return spelled.withColumn("spellings", spellings).where("spellings > 1").drop("spellings")
