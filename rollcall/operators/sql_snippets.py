"""Reusable DuckDB SQL fragments for the reference statements kept beside each report.

Each report module keeps a plain SQL statement of what it computes; tests run
those statements in DuckDB over the same tables and compare with Spark. These
helpers spell out the rounding rules once, in SQL.
"""

from __future__ import annotations

# Any Unicode white space, as a regular-expression character class.
_WS = r"[\t\n\x0b\f\r \x{85}\p{Z}]"
_NUM = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def day_count_sql(x: str) -> str:
    t = f"replace(replace({strip_sql(x)}, '½', '.5'), ' .5', '.5')"
    tok = f"regexp_split_to_array({t}, '{_WS}+')"
    one = f"CASE WHEN regexp_full_match({t}, '{_NUM}') THEN TRY_CAST({t} AS DOUBLE) END"
    two = (
        f"CASE WHEN len({tok}) = 2 AND regexp_full_match({tok}[1], '{_NUM}') "
        f"AND regexp_full_match({tok}[2], '{_NUM}') "
        f"THEN TRY_CAST({tok}[1] AS DOUBLE) + TRY_CAST({tok}[2] AS DOUBLE) END"
    )
    v = f"coalesce({one}, {two})"
    return f"(CASE WHEN {x} IS NOT NULL AND {v} IS NOT NULL AND isfinite({v}) THEN {v} ELSE 0.0 END)"


def cents_sql(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100)"


def half_up_div(p: str, q: str) -> str:
    """Round the exact integer quotient p / q, halves away from zero (HUGEINT arithmetic)."""
    pp = f"(({p})::HUGEINT)"
    qq = f"(({q})::HUGEINT)"
    mag = f"((2 * abs({pp}) + abs({qq})) // (2 * abs({qq})))"
    return (
        f"(CASE WHEN {qq} = 0 THEN NULL WHEN ({pp} < 0) <> ({qq} < 0) AND {pp} <> 0 "
        f"THEN -{mag} ELSE {mag} END)"
    )


def mean_2dp(total: str, n: str, precision: int = 9) -> str:
    """Exact mean of scale-2 decimals, rounded to 2 dp halves away from zero."""
    units = f"(({total}) * 100)"
    return (
        f"(CASE WHEN ({n}) > 0 THEN "
        f"(({half_up_div(units, n)})::DECIMAL(38,0) * 0.01)::DECIMAL({precision},2) END)"
    )


def pct_2dp(part: str, whole: str, precision: int = 12) -> str:
    """100 * part / whole of scale-2 decimals, exact, rounded to 2 dp halves away from zero."""
    p = f"((({part}) * 100)::HUGEINT * 10000)"
    q = f"(({whole}) * 100)"
    return f"(({half_up_div(p, q)})::DECIMAL(38,0) * 0.01)::DECIMAL({precision},2)"


def mean_double(total: str, n: str) -> str:
    """Unrounded mean as a double: the exact sum converted once, then divided."""
    return f"(CASE WHEN ({n}) > 0 THEN ({total})::DOUBLE / ({n}) END)"


LEAVE_PATTERN_CASE = """CASE WHEN {cl} >= 12 AND {lwp} > 5 THEN 'Exhausted CL → moved to LWP'
     WHEN {cl} >= 12 THEN 'Exhausted CL'
     WHEN {lwp} > 10 THEN 'High LWP (skipped CL)'
     ELSE 'Normal' END"""
