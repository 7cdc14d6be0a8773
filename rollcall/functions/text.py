"""Text normalisation expressions used to turn raw register cells into keys.

Everything here is a plain Column expression, so it stays inside Spark's
whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing whitespace, where "whitespace" is any Unicode white space
# (tabs, no-break spaces, ideographic spaces...). Spark's own trim() only removes
# ASCII spaces, which is not enough for cells typed in spreadsheets.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
_ANY_SPACE = r"(?U)\s+"

# Serial-number headings that mark the header row of a register sheet, compared
# after stripping and lower-casing. Other spellings ("sr.no.", "s.no") do not count.
HEADER_MARKERS = ("sr.no", "sr. no")


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, _OUTER_SPACE, "")


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or holds only whitespace."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (strip(col) == "")


def name_key(c: Column | str) -> Column:
    """Lookup key for a name spelling: stripped and lower-cased, inner spaces kept."""
    return F.lower(strip(c))


def split_on_space(c: Column) -> Column:
    """Split text on runs of Unicode whitespace."""
    return F.split(c, _ANY_SPACE)


def is_header_cell(c: Column) -> Column:
    """True for a cell that reads as a serial-number heading.

    A cheap pattern test on the raw text runs first; only cells that could be
    a heading pay for the Unicode-aware strip.
    """
    return F.when(F.lower(c).like("%sr%no%"), F.lower(strip(c)).isin(*HEADER_MARKERS)).otherwise(
        F.when(c.isNotNull(), F.lit(False))
    )


# Separator used to test all cells of a row at once; a control character that
# spreadsheet cells do not contain.
_CELL_SEP = "\u0001"
_HEADER_IN_ROW = r"(?U)(^|\u0001)\s*sr\. ?no\s*(\u0001|$)"


def row_has_header_cell(cells: Column) -> Column:
    """True when any cell of the row reads as a serial-number heading.

    The cells are joined with a control-character separator, so one
    code-generated test per row replaces a per-cell lambda. Every heading has a
    point; only rows with one are lower-cased, and plain text searches run
    before the regular expression.
    """
    joined = F.array_join(cells, _CELL_SEP)
    lowered = F.lower(joined)
    marked = lowered.contains("sr.no") | lowered.contains("sr. no")
    return F.coalesce(F.when(joined.contains(".") & marked, lowered.rlike(_HEADER_IN_ROW)), F.lit(False))


def file_base_name(path: Column | str) -> Column:
    """Last component of a slash-separated path."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)
