"""Column functions: day-count parsing, cent rounding, exact rounded means, labels."""

from __future__ import annotations

import hashlib
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollcall.functions.labels import (
    base_stars,
    leave_pattern,
    penalised_score,
    punctuality_flag,
    rating_bucket,
    rating_label,
)
from rollcall.functions.numbers import cents, day_count, mean_2dp, pct_2dp, with_day_counts
from rollcall.functions.text import is_header_cell, row_has_header_cell, strip

DAY_CASES = [
    ("27 ½", 27.5),
    ("15 ½", 15.5),
    ("½", 0.5),
    ("30", 30.0),
    ("0", 0.0),
    ("28.5", 28.5),
    (None, 0.0),
    ("27½", 27.5),
    ("27  ½", 27.5),
    ("27 ½", 27.5),
    ("27.0", 27.0),
    ("1 2", 3.0),
    ("-1 ½", -1.5),
    ("", 0.0),
    ("-", 0.0),
    ("abc", 0.0),
    ("1 1/2", 0.0),
    ("¼", 0.0),
    ("1.5½", 0.0),
    ("1 2 3", 0.0),
    ("1d", 0.0),
    ("inf", 0.0),
    ("1_0", 0.0),
    ("NA", 0.0),
    ("A", 0.0),
    ("  29 ", 29.0),
    ("1e400", 0.0),
    ("5.", 5.0),
    ("+3", 3.0),
    ("0x10", 0.0),
]


def test_day_count_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in DAY_CASES], "cell string")
    single = [r[0] for r in df.select(day_count(F.col("cell"))).collect()]
    staged = [r[0] for r in with_day_counts(df, {"v": F.col("cell")}).select("v").collect()]
    expected = [e for _, e in DAY_CASES]
    assert single == expected
    assert staged == expected


def test_day_counts_of_many_cells_copy_each_row_once(spark, capsys):
    df = spark.createDataFrame([(["31", "27 ½"],)], "cells array<string>")
    counts = with_day_counts(df, {name: F.get("cells", F.lit(i)) for i, name in enumerate("ab")})
    assert [tuple(r) for r in counts.select("a", "b").collect()] == [(31.0, 27.5)]
    counts.explain()
    assert capsys.readouterr().out.count("Project [") == 1


NUMERALS = st.sampled_from(["0", "7", "27", "3.25", "+4", "-2", "1e1", ".5", "31."])
SPACES = st.text(alphabet=" \t\xa0\u2003", max_size=3)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(NUMERALS, NUMERALS.filter(lambda n: n != ".5"), SPACES, st.sampled_from("abd¼/%½½")), min_size=1, max_size=20))
def test_day_count_laws(spark, parts):
    """Outer spaces change nothing, two numerals add up (but for ``.5``, which is read as a half), a half adds 0.5 to a whole number, and other signs make 0."""
    cells = []
    for one, two, space, sign in parts:
        cells += [
            (f"{space}{one}{space}", float(one)),
            (f"{one} {space}{two}", float(one) + float(two)),
            (f"{one} {sign}x", 0.0),
            (f"{abs(int(float(one)))}{' ' if space else ''}½", abs(int(float(one))) + 0.5),
        ]
    df = spark.createDataFrame([(text,) for text, _ in cells], "cell string")
    assert [r[0] for r in with_day_counts(df, {"v": F.col("cell")}).select("v").collect()] == [value for _, value in cells]


def test_cents_rounds_half_even_on_doubles(spark):
    rows = [(12000 / 30,), (13000 / 31,), (13000 / 30,), (1.5 * 400.0,), (0.5 * 419.35,), (0.5 * 433.33,)]
    df = spark.createDataFrame(rows, "x double")
    got = [r[0] for r in df.select(cents(F.col("x"))).collect()]
    assert got == [400.0, 419.35, 433.33, 600.0, 209.68, 216.66]


def test_mean_2dp_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("0.25"), 2), (Decimal("-0.25"), 2), (Decimal("10.00"), 3), (Decimal("1.00"), 0)],
        "s decimal(15,2), n long",
    )
    got = [r[0] for r in df.select(mean_2dp(F.col("s"), F.col("n"))).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("3.33"), None]


def test_pct_2dp_exact(spark):
    df = spark.createDataFrame(
        [(Decimal("1.00"), Decimal("8.00")), (Decimal("1.00"), Decimal("0.00")), (Decimal("2.00"), Decimal("3.00"))],
        "a decimal(20,2), b decimal(20,2)",
    )
    got = [r[0] for r in df.select(pct_2dp(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("12.50"), None, Decimal("66.67")]


def test_strip_and_header_cells(spark):
    df = spark.createDataFrame(
        [("  Sr.No \t",), (" sr. no",), ("SR. NO",), ("Sr.No.",), ("S.No",), ("sr no",), (None,)],
        "c string",
    )
    got = [r[0] for r in df.select(is_header_cell(F.col("c"))).collect()]
    assert got == [True, True, True, False, False, False, None]
    assert df.select(strip(F.col("c"))).first()[0] == "Sr.No"


def test_rows_with_a_header_cell(spark):
    rows = [["Name", "\xa0SR. NO\u2003"], ["Sr.No"], ["Sr.No.", "1.5"], ["sr no", "."], ["Mr. sr", ".no"], [None, "sr.no"], [None], []]
    df = spark.createDataFrame([(r,) for r in rows], "cells array<string>")
    got = [r[0] for r in df.select(row_has_header_cell(F.col("cells"))).collect()]
    assert got == [True, True, False, False, False, True, False, False]


def test_labels(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, 12.0, 5.5), (0.5, 0.0, 12.0, 5.0), (1.0, 1.0, 11.5, 10.5), (2.0, 0.5, 11.5, 10.0)],
        "late double, early double, cl double, lwp double",
    )
    out = df.select(
        punctuality_flag(F.col("late"), F.col("early")).alias("p"),
        leave_pattern(F.col("cl"), F.col("lwp")).alias("l"),
    ).collect()
    assert [r.p for r in out] == ["Good", "At Risk", "At Risk", "Poor"]
    assert [r.l for r in out] == [
        "Exhausted CL → moved to LWP",
        "Exhausted CL",
        "High LWP (skipped CL)",
        "Normal",
    ]
    scores = spark.createDataFrame([(1,), (5,), (0,), (None,)], "s int")
    assert [r[0] for r in scores.select(rating_label(F.col("s"))).collect()] == [
        "Very Poor",
        "Excellent",
        "Average",
        "Average",
    ]


def test_rating_bucket_matches_md5(spark):
    # Invented names, made up for the test.
    names = ["Ana Example", "Bo Sample", "Émile Testé", "Total"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(rating_bucket(F.col("n"))).collect()]
    expected = [int(hashlib.md5(f"42:{n}".encode()).hexdigest()[:8], 16) % 100 for n in names]
    assert got == expected


def test_base_stars_and_penalties(spark):
    df = spark.createDataFrame(
        [(0, [5, 15, 35, 35, 10]), (4, [5, 15, 35, 35, 10]), (5, [5, 15, 35, 35, 10]), (99, [0, 0, 10, 30, 60]), (0, [0, 0, 10, 30, 60])],
        "b int, w array<int>",
    )
    got = [r[0] for r in df.select(base_stars(F.col("b"), F.col("w"))).collect()]
    assert got == [1, 1, 2, 5, 3]
    pen = spark.createDataFrame(
        [(5, 20.0, 10.0), (5, 20.5, 10.0), (5, 40.0, 0.0), (5, 40.5, 11.0), (2, 41.0, 11.0)],
        "b int, lwp double, marks double",
    )
    scores = [r[0] for r in pen.select(penalised_score(F.col("b"), F.col("lwp"), F.col("marks"))).collect()]
    assert scores == [5, 4, 4, 2, 1]
