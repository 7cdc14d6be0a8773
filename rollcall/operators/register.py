"""From raw sheet rows to the typed employee-month register.

A register sheet has title rows, a header row, then one row per employee with
cells in a fixed position order: serial number, name, total days, present days,
casual leave (CL), leave without pay (LWP), LOP, early marks, late marks.
Cells are read by position whatever the header says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.numbers import with_day_counts
from rollcall.functions.text import is_blank, name_key, row_has_header_cell, strip
from rollcall.operators.files import locate_header, resolve_period_files
from rollcall.operators.sql_snippets import day_count_sql, strip_sql

# Day-count columns and their cell positions (0-based) in a register row.
COUNT_COLUMNS = (
    ("Total_Days", 2),
    ("Present_Days", 3),
    ("CL", 4),
    ("LWP", 5),
    ("LOP", 6),
    ("Early_Mark", 7),
    ("Late_Mark", 8),
)
COUNT_NAMES = tuple(name for name, _ in COUNT_COLUMNS)
PERIOD_COLUMNS = ("Academic_Year", "Month", "Month_Num", "Year")

# Largest file listing for which the per-workbook table is broadcast (about
# 100 bytes per workbook, so well under 100 MB).
MAX_BROADCAST_FILES = 500_000

REGISTER_COLUMNS = (
    "source",
    "row_idx",
    *PERIOD_COLUMNS,
    "Sr_No",
    "Employee_Name",
    *COUNT_NAMES,
)


def _cell(i: int) -> Column:
    """Cell i of the row, NULL when the row is shorter."""
    return F.get(F.col("cells"), i)


def spread_rows(sheet_rows: DataFrame) -> DataFrame:
    """Spread raw rows over all task slots when the scan yields fewer partitions.

    Parsing cells is CPU work; a scan of a few large files can leave most of the
    cluster's cores idle. Only then are the rows dealt out round-robin; a scan
    that keeps more than half of them busy is left as it is (no shuffle).
    """
    slots = sheet_rows.sparkSession.sparkContext.defaultParallelism
    if 2 * sheet_rows.rdd.getNumPartitions() <= slots:
        return sheet_rows.repartition(slots)
    return sheet_rows


def with_register_counts(df: DataFrame, blank_present: str = "zero") -> DataFrame:
    """Add the seven parsed day counts of each raw row (column ``cells``).

    blank_present='zero' reads a blank present-days cell as 0 like any blank;
    'total' reads it as the row's total days (a full month present).
    """
    if blank_present not in ("zero", "total"):
        raise ValueError("blank_present must be 'zero' or 'total'")
    out = with_day_counts(df, {name: _cell(pos) for name, pos in COUNT_COLUMNS})
    if blank_present == "total":
        out = out.withColumn(
            "Present_Days",
            F.when(is_blank(_cell(3)), F.col("Total_Days")).otherwise(F.col("Present_Days")),
        )
    return out


def parsed_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Every sheet row with its cells parsed, whatever month its workbook may be loaded for.

    Output: source, row_idx, width (number of cells), heading (whether it can be
    a header row), Sr_No, raw_name (stripped), blank_present and the seven counts.
    """
    rows = sheet_rows.select(
        "source",
        "row_idx",
        "cells",
        F.size("cells").alias("width"),
        row_has_header_cell(F.col("cells")).alias("heading"),
        _cell(0).alias("Sr_No"),
        strip(_cell(1)).alias("raw_name"),
        is_blank(_cell(3)).alias("blank_present"),
    )
    return with_register_counts(rows).drop("cells")


def workbook_profiles(sheets: DataFrame) -> DataFrame:
    """Per workbook of parsed sheets: raw_rows, max_width and header_idx, its header row (NULL without one)."""
    return sheets.groupBy("source").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.max("width").alias("max_width"),
        F.min(F.when(F.col("heading"), F.col("row_idx"))).alias("header_idx"),
    )


def register_from_sheets(
    sheets: DataFrame, sources: DataFrame, name_aliases: DataFrame, blank_present: str = "zero"
) -> DataFrame:
    """The register of parsed sheets; sources has one row for each chosen workbook (see chosen_sources).

    Its ``batch`` names the batch in which the workbook was read last; rows of earlier ones are left out.
    Output: REGISTER_COLUMNS, folder and in_alias_table.
    """
    rows = sheets.join(sources, ["source", "batch"]).where((F.col("row_idx") > F.col("header_idx")) & (F.col("raw_name") != ""))
    if blank_present == "total":
        present = F.when(F.col("blank_present"), F.col("Total_Days")).otherwise(F.col("Present_Days"))
        rows = rows.withColumn("Present_Days", present)
    aliases = name_aliases.select("alias", F.col("Employee_Name").alias("alias_name"))
    named = rows.join(aliases, F.lower("raw_name") == F.col("alias"), "left").withColumns(
        {"Employee_Name": F.coalesce("alias_name", "raw_name"), "in_alias_table": F.col("alias").isNotNull()}
    )
    return named.select(*REGISTER_COLUMNS, "folder", "in_alias_table")


def clean_day_counts(sheet_rows: DataFrame) -> DataFrame:
    """The seven day-count cells of every raw row as numbers (blanks and junk are 0).

    Output: source, row_idx and the seven counts as doubles.
    """
    return with_register_counts(spread_rows(sheet_rows).select("source", "row_idx", "cells")).drop(
        "cells"
    )


def canonical_names(sheet_rows: DataFrame, name_aliases: DataFrame) -> DataFrame:
    """Every distinct raw name spelling and the canonical name it resolves to.

    The stripped, lower-cased spelling is looked up in the alias table; a miss
    keeps the stripped spelling with its case and inner spaces. Distinct names
    are found before the lookup, so the join sees each spelling once.
    Output: raw_name, Employee_Name, matched.
    """
    raw = (
        sheet_rows.select(_cell(1).alias("raw_name"))
        .where(~is_blank(F.col("raw_name")))
        .distinct()
    )
    aliases = name_aliases.select("alias", F.col("Employee_Name").alias("alias_name"))
    joined = raw.join(aliases, name_key("raw_name") == F.col("alias"), "left")
    return joined.select(
        "raw_name",
        F.coalesce("alias_name", strip("raw_name")).alias("Employee_Name"),
        F.col("alias").isNotNull().alias("matched"),
    )


def revised_copies(sheet_files: DataFrame) -> DataFrame:
    """The path of every workbook of which the same folder holds a revised copy, and the copy's path."""
    original_name = F.regexp_replace("file_name", r"_revised\.xlsx$", ".xlsx")
    copies = sheet_files.where(F.col("file_name").endswith("_revised.xlsx")).select(
        "folder", original_name.alias("file_name"), F.col("path").alias("revised")
    )
    return sheet_files.join(copies, ["folder", "file_name"]).groupBy(F.col("path").alias("source")).agg(F.min("revised").alias("revised"))


def chosen_sources(
    headers: DataFrame,
    sheet_files: DataFrame,
    period_manifest: DataFrame,
    month_calendar: DataFrame,
    use_revised: bool = False,
) -> DataFrame:
    """One row per (source, month) to load: its header row and period columns.

    headers has source, header_idx and any columns to keep. Sheets without a header and months
    without a file drop out here. This table has one row per delivered workbook, never one per sheet row. With
    ``use_revised``, a revised copy with a header takes its original's place.
    Output: source, header_idx, folder, Academic_Year, Month, Month_Num, Year and the columns kept.
    """
    calendar = F.broadcast(month_calendar.select(*PERIOD_COLUMNS).dropDuplicates(["Month"]))
    chosen = (
        resolve_period_files(period_manifest, sheet_files)
        .where(F.col("path").isNotNull())
        .select(F.col("path").alias("source"), "folder", "Month")
        .join(calendar, "Month")
    )
    headers = headers.where(F.col("header_idx").isNotNull())
    if use_revised:
        usable = revised_copies(sheet_files).join(headers.select(F.col("source").alias("revised")), "revised")
        chosen = chosen.join(usable, "source", "left").withColumn("source", F.coalesce("revised", "source")).drop("revised")
    return chosen.join(headers, "source")


def register_rows(raw: DataFrame, sources: DataFrame, name_aliases: DataFrame, blank_present: str = "zero") -> DataFrame:
    """The employee rows of some sheets, with canonical names and parsed day counts.

    sources has source, header_idx and any columns to keep. ``in_alias_table``
    tells whether the alias table knows the name.
    """
    kept = [c for c in sources.columns if c not in ("source", "header_idx")]
    rows = (
        raw.join(sources, "source")
        .where(F.col("row_idx") > F.col("header_idx"))
        .select("*", strip(_cell(1)).alias("_name"))
        .where(F.col("_name") != "")
    )
    aliases = name_aliases.select("alias", F.col("Employee_Name").alias("alias_name"))
    named = rows.join(aliases, F.lower(F.col("_name")) == F.col("alias"), "left").select(
        "source",
        "row_idx",
        *kept,
        _cell(0).alias("Sr_No"),
        F.coalesce("alias_name", "_name").alias("Employee_Name"),
        F.col("alias").isNotNull().alias("in_alias_table"),
        "cells",
    )
    return with_register_counts(named, blank_present).drop("cells")


def clean_register(
    sheet_rows: DataFrame,
    sheet_files: DataFrame,
    period_manifest: DataFrame,
    name_aliases: DataFrame,
    month_calendar: DataFrame,
    blank_present: str = "zero",
    max_broadcast_files: int = MAX_BROADCAST_FILES,
    use_revised: bool = False,
    all_columns: bool = False,
) -> DataFrame:
    """The typed employee-month register of the chosen monthly sheets.

    Every row below a sheet's header is a register row; rows with a blank name
    are dropped, while footers, repeated headers and repeated rows stay (they are
    part of what the sheets say). Names go through the alias table, counts
    through the half-day parser, and period columns come from the month the
    file was chosen for, never from its name.

    The per-workbook table (header row and period of each chosen file) is
    broadcast to the sheet rows when the file listing proves it small
    (``max_broadcast_files`` rows); beyond that the join is a shuffle join,
    where adaptive execution splits the partition of an oversized workbook.
    The sheet rows themselves are never the broadcast side.

    With ``use_revised``, revised copies are read instead of their originals.
    Output columns: REGISTER_COLUMNS; with ``all_columns`` also folder and in_alias_table.
    """
    raw = spread_rows(sheet_rows.select("source", "row_idx", "cells"))
    sources = chosen_sources(locate_header(raw), sheet_files, period_manifest, month_calendar, use_revised)
    if sheet_files.count() <= max_broadcast_files:
        # One row per listed workbook at most, so the listing bounds its size.
        sources = F.broadcast(sources)
    rows = register_rows(raw, sources, name_aliases, blank_present)
    return rows if all_columns else rows.select(*REGISTER_COLUMNS)


# Reference statements in DuckDB SQL over the input tables (views named after them).

def _count_cells_sql(blank_present: str) -> str:
    cols = []
    for name, pos in COUNT_COLUMNS:
        value = day_count_sql(f"r.cells[{pos + 1}]")
        if name == "Present_Days" and blank_present == "total":
            cell = f"r.cells[{pos + 1}]"
            value = (
                f"(CASE WHEN {cell} IS NULL OR {strip_sql(cell)} = '' "
                f"THEN {day_count_sql('r.cells[3]')} ELSE {value} END)"
            )
        cols.append(f"{value} AS {name}")
    return ", ".join(cols)



def register_sql(blank_present: str = "zero") -> str:
    """Register rows (one per kept sheet row) with canonical names and parsed counts."""
    return f"""
WITH manifest AS (
  SELECT DISTINCT ON (folder, Month) folder, Month, file_name FROM period_manifest
), candidates AS (
  SELECT folder, file_name AS candidate_name, path FROM sheet_files WHERE suffix(file_name, '.xlsx')
), resolved AS (
  SELECT m.folder, m.Month,
         min(CASE WHEN c.candidate_name = m.file_name THEN c.path END) AS exact_path,
         min(CASE WHEN contains(lower(c.candidate_name), lower(m.Month)) THEN c.path END) AS matched_path
  FROM manifest m LEFT JOIN candidates c ON c.folder = m.folder
  GROUP BY m.folder, m.Month
), headers AS (
  SELECT source,
         min(CASE WHEN len(list_filter(cells, lambda c: lower({strip_sql('c')}) IN ('sr.no', 'sr. no'))) > 0
             THEN row_idx END) AS header_idx
  FROM sheet_rows GROUP BY source
), calendar AS (
  SELECT DISTINCT ON (Month) Academic_Year, Month, Month_Num, Year FROM month_calendar
), chosen AS (
  SELECT coalesce(r.exact_path, r.matched_path) AS source, k.Academic_Year, k.Month, k.Month_Num,
         k.Year, h.header_idx
  FROM resolved r
  JOIN calendar k ON k.Month = r.Month
  JOIN headers h ON h.source = coalesce(r.exact_path, r.matched_path)
  WHERE h.header_idx IS NOT NULL
), raw AS (
  SELECT s.source, s.row_idx, c.Academic_Year, c.Month, c.Month_Num, c.Year, s.cells
  FROM sheet_rows s JOIN chosen c ON c.source = s.source
  WHERE s.row_idx > c.header_idx AND s.cells[2] IS NOT NULL AND {strip_sql('s.cells[2]')} <> ''
)
SELECT r.source, r.row_idx, r.Academic_Year, r.Month, r.Month_Num, r.Year, r.cells[1] AS Sr_No,
       coalesce(a.Employee_Name, {strip_sql('r.cells[2]')}) AS Employee_Name,
       {_count_cells_sql(blank_present)}
FROM raw r LEFT JOIN name_aliases a ON a.alias = lower({strip_sql('r.cells[2]')})
"""


REGISTER_SQL = register_sql()
IMPUTED_REGISTER_SQL = register_sql("total")


CLEAN_DAY_COUNTS_SQL = f"""
SELECT r.source, r.row_idx, {_count_cells_sql("zero")} FROM sheet_rows r
"""

CANONICAL_NAMES_SQL = f"""
WITH raw AS (
  SELECT DISTINCT cells[2] AS raw_name FROM sheet_rows
  WHERE cells[2] IS NOT NULL AND {strip_sql('cells[2]')} <> ''
)
SELECT r.raw_name, coalesce(a.Employee_Name, {strip_sql('r.raw_name')}) AS Employee_Name,
       a.alias IS NOT NULL AS matched
FROM raw r LEFT JOIN name_aliases a ON a.alias = lower({strip_sql('r.raw_name')})
"""
