"""Which workbook holds which month, and where each sheet's register starts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import row_has_header_cell
from rollcall.operators.sql_snippets import strip_sql

WORKBOOK_SUFFIX = ".xlsx"


def resolve_period_files(period_manifest: DataFrame, sheet_files: DataFrame) -> DataFrame:
    """Pick the delivered workbook for every school and month of the manifest.

    Candidates are the school's files ending in '.xlsx'. A file whose name equals
    the expected name wins ('exact'); otherwise the smallest path whose file name
    contains the month name in any case ('matched'); otherwise the month is
    'missing' with a NULL path. The year is never read from a file name.

    The join is an equi-join on the school folder, so its fan-out is bounded by
    one school's files times twelve months; the per-month choice is an aggregate
    on keys that already co-locate with the join, so it adds no shuffle.
    Output: folder, Month, path, status.
    """
    manifest = period_manifest.select("folder", "Month", "file_name").dropDuplicates(
        ["folder", "Month"]
    )
    candidates = sheet_files.where(F.col("file_name").endswith(WORKBOOK_SUFFIX)).select(
        "folder", F.col("file_name").alias("candidate_name"), "path"
    )
    exact = F.col("candidate_name") == F.col("file_name")
    month_in_name = F.lower(F.col("candidate_name")).contains(F.lower(F.col("Month")))
    picked = (
        manifest.join(candidates, "folder", "left")
        .groupBy("folder", "Month")
        .agg(
            F.min(F.when(exact, F.col("path"))).alias("exact_path"),
            F.min(F.when(month_in_name, F.col("path"))).alias("matched_path"),
        )
    )
    return picked.select(
        "folder",
        "Month",
        F.coalesce("exact_path", "matched_path").alias("path"),
        F.when(F.col("exact_path").isNotNull(), "exact")
        .when(F.col("matched_path").isNotNull(), "matched")
        .otherwise("missing")
        .alias("status"),
    )


def locate_header(sheet_rows: DataFrame) -> DataFrame:
    """First row of every sheet with a serial-number heading cell.

    header_idx is NULL for a sheet without one (a leave summary, say); later
    steps skip such sheets. The aggregate combines map-side, so a very large
    sheet costs one partial row per input partition, not a hot reducer.
    Output: source, header_idx.
    """
    has_marker = row_has_header_cell(F.col("cells"))
    return sheet_rows.groupBy("source").agg(
        F.min(F.when(has_marker, F.col("row_idx"))).alias("header_idx")
    )


# Reference statements in DuckDB SQL over the input tables (views named after them).

RESOLVE_PERIOD_FILES_SQL = """
WITH manifest AS (SELECT DISTINCT ON (folder, Month) folder, Month, file_name FROM period_manifest),
candidates AS (SELECT folder, file_name AS candidate_name, path FROM sheet_files WHERE suffix(file_name, '.xlsx')),
picked AS (
  SELECT m.folder, m.Month,
         min(CASE WHEN c.candidate_name = m.file_name THEN c.path END) AS exact_path,
         min(CASE WHEN contains(lower(c.candidate_name), lower(m.Month)) THEN c.path END) AS matched_path
  FROM manifest m LEFT JOIN candidates c ON c.folder = m.folder GROUP BY m.folder, m.Month
)
SELECT folder, Month, coalesce(exact_path, matched_path) AS path,
       CASE WHEN exact_path IS NOT NULL THEN 'exact' WHEN matched_path IS NOT NULL THEN 'matched'
            ELSE 'missing' END AS status
FROM picked
"""


def _locate_header_sql() -> str:
    marker = f"len(list_filter(cells, lambda c: lower({strip_sql('c')}) IN ('sr.no', 'sr. no'))) > 0"
    return f"SELECT source, min(CASE WHEN {marker} THEN row_idx END) AS header_idx FROM sheet_rows GROUP BY source"


LOCATE_HEADER_SQL = _locate_header_sql()
