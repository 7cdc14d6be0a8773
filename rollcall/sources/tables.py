"""Input tables of the attendance warehouse, read from one folder of Parquet files.

Each table is one Parquet dataset named after it (``<folder>/<name>.parquet``).
Readers return lazy DataFrames, so filters and column choices made later reach
the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Raw register rows: one row per spreadsheet row, cells kept as text.
SHEET_ROWS = "sheet_rows"
# Listing of delivered workbook files.
SHEET_FILES = "sheet_files"
# Expected file per school and month.
PERIOD_MANIFEST = "period_manifest"
# Lower-case name spellings and the canonical name they stand for.
NAME_ALIASES = "name_aliases"
# One row per known employee: designation, department, salary, style.
STAFF_ROSTER = "staff_roster"
# The twelve months of the academic year.
MONTH_CALENDAR = "month_calendar"
# Star-rating percentages per designation.
RATING_WEIGHTS = "rating_weights"

INPUT_TABLES = (
    SHEET_ROWS,
    SHEET_FILES,
    PERIOD_MANIFEST,
    NAME_ALIASES,
    STAFF_ROSTER,
    MONTH_CALENDAR,
    RATING_WEIGHTS,
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class Inputs:
    """The seven input tables as lazy DataFrames."""

    sheet_rows: DataFrame
    sheet_files: DataFrame
    period_manifest: DataFrame
    name_aliases: DataFrame
    staff_roster: DataFrame
    month_calendar: DataFrame
    rating_weights: DataFrame


def read_inputs(spark: SparkSession, base_dir: str) -> Inputs:
    """Read all input tables from one folder."""
    return Inputs(**{name: read_table(spark, base_dir, name) for name in INPUT_TABLES})
