"""Numeric expressions: day-count parsing, cent rounding and exact rounded means.

All functions return Column expressions evaluated on the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Every Unicode white-space character; each is read as a plain space when
# splitting a day-count text into numerals.
WHITESPACE_CHARS = (
    "\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# Characters a plain decimal numeral can contain.
NUMERAL_CHARS = "0123456789.eE+-"

_INF = float("inf")


def _finite(c: Column) -> Column:
    """The value when it is a finite number, else NULL."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(_INF)), c)


def _spaced(cell: Column) -> Column:
    """Halves rewritten as '.5', every white space read as a plain space, ends trimmed."""
    halves = F.replace(F.replace(cell, F.lit("½"), F.lit(".5")), F.lit(" .5"), F.lit(".5"))
    return F.trim(F.translate(halves, WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS)))


def _numeral(spaced: Column, first: Column, rest: Column) -> Column:
    """The value of the spaced text, its first token and the text after it; NULL if it is not one or two numerals."""
    plain = (F.length(F.translate(spaced, NUMERAL_CHARS + " ", "")) == 0) & (spaced != "")
    one = F.when(rest == "", first.try_cast("double"))
    two = F.when(
        (rest != "") & (F.instr(rest, " ") == 0),
        first.try_cast("double") + rest.try_cast("double"),
    )
    return _finite(F.when(plain, F.coalesce(one, two)))


def _value(spaced: Column, first: Column, rest: Column) -> Column:
    return F.coalesce(_numeral(spaced, first, rest), F.lit(0.0))


def _first_token(spaced: Column) -> Column:
    return F.substring_index(spaced, " ", 1)


def _after_first(spaced: Column, first: Column) -> Column:
    return F.ltrim(F.substring(spaced, F.length(first) + 2, 1 << 30))


def day_count(cell: Column) -> Column:
    """Parse one register day-count cell; NULL, blank and junk read as 0.

    Half days are written with a vulgar half: '27 ½', '27½' and '½' read as
    27.5, 27.5 and 0.5. A text of two numerals separated by whitespace is their
    sum ('1 2' is 3). Junk ('abc', '1 1/2', '¼', '1d', 'inf') reads as 0.

    Only plain string functions are used (no regular expressions). A token is
    accepted only when it is made of numeral characters, and within that
    alphabet the double cast accepts exactly the plain numerals (sign, digits,
    point, fraction, exponent), so suffixes, hex and words are junk. For many
    cells at once prefer ``with_day_counts``, which computes each intermediate
    text once.
    """
    spaced = _spaced(cell)
    first = _first_token(spaced)
    return _value(spaced, first, _after_first(spaced, first))


def is_unreadable_count(cell: Column) -> Column:
    """Whether ``day_count`` makes 0 of a text that is no number; blank cells and a single ``-`` mean none.

    Most cells hold only digits and are settled by the first test.
    """
    spaced = _spaced(cell)
    first = _first_token(spaced)
    return ~cell.rlike("^[0-9]{1,9}$") & ~spaced.isin("", "-") & _numeral(spaced, first, _after_first(spaced, first)).isNull()


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _lean_day_count(cell: Column) -> Column:
    """``day_count`` in one small expression that reads empty cells and plain digits first."""

    def parsed(spaced: Column) -> Column:
        return _bound(_first_token(spaced), lambda first: _value(spaced, first, _after_first(spaced, first)))

    only_digits = F.btrim(cell, F.lit("0123456789.")) == ""
    return (
        F.when(cell.isNull() | (cell == "-"), F.lit(0.0))
        .when(only_digits, F.coalesce(_finite(cell.try_cast("double")), F.lit(0.0)))
        .otherwise(_bound(_spaced(cell), parsed))
    )


def with_day_counts(df: DataFrame, cells: dict[str, Column]) -> DataFrame:
    """Add one parsed day-count column per entry of ``cells`` (name -> cell expression).

    All are added in one projection, since each further one would copy every
    row. Most cells are empty or plain digits; only the others are normalised
    and split into numerals, with each intermediate text computed once.
    """
    return df.select("*", *[_lean_day_count(c).alias(n) for n, c in cells.items()])


def cents(x: Column) -> Column:
    """Round a double to cents the way binary-double arithmetic does.

    The value is scaled by 100 and rounded to the nearest integer with ties to
    even, then scaled back, matching NumPy/pandas rounding of doubles.
    """
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as doubles; NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def to_decimal(x: Column, precision: int, scale: int) -> Column:
    """Cast to decimal, giving NULL instead of an error when it does not fit."""
    return x.try_cast(f"decimal({precision},{scale})")


def _int_div_floor(a: Column, b: Column) -> Column:
    """Exact floor division of two non-negative integral decimals."""
    return (a - (a % b)) / b


def div_round_half_up(p: Column, q: Column) -> Column:
    """Round the exact quotient p / q of two integers to an integer, halves away from zero.

    Works on decimal(38,0) so sums of any realistic size stay exact; NULL when q is 0.
    """
    p38 = p.cast("decimal(38,0)")
    q38 = q.cast("decimal(38,0)")
    a = F.abs(p38) * 2 + F.abs(q38)
    b = F.abs(q38) * 2
    magnitude = _int_div_floor(a, b).cast("decimal(38,0)")
    negative = (p38 < 0) != (q38 < 0)
    return F.when(q38 != 0, F.when(negative & (p38 != 0), -magnitude).otherwise(magnitude))


def mean_2dp(total: Column, n: Column, precision: int = 9) -> Column:
    """Exact mean of values held with two decimals, rounded to 2 dp halves away from zero.

    total is the exact decimal sum (scale 2) and n the number of values summed.
    """
    units = (total * 100).cast("decimal(38,0)")
    rounded = div_round_half_up(units, n)
    return F.when(n > 0, (rounded / 100).cast(f"decimal({precision},2)"))


def pct_2dp(part: Column, whole: Column, precision: int = 12) -> Column:
    """100 * part / whole of two scale-2 decimals, exact, rounded to 2 dp halves away from zero."""
    p = (part * 100).cast("decimal(38,0)") * 10000
    q = (whole * 100).cast("decimal(38,0)")
    rounded = div_round_half_up(p, q)
    return (rounded / 100).cast(f"decimal({precision},2)")
