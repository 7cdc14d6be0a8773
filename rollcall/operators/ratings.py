"""Annual star ratings per employee and the rated employee dimension.

The rating is a keyed weighted draw by designation (the source data holds no
real performance measure), minus penalties for heavy unpaid leave and many
punctuality marks. Because the draw is keyed by name, each employee's rating is
computed independently: no ordering, no single random stream, no driver step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.labels import (
    DEFAULT_RATING_WEIGHTS,
    RATING_SEED,
    base_stars,
    penalised_score,
    rating_bucket,
    rating_label,
)
from rollcall.operators.payroll import RosterDefaults, roster_attributes, with_roster_defaults

# Score and label of a roster member with no attendance at all.
NEUTRAL_SCORE = 3


def employee_totals(register: DataFrame) -> DataFrame:
    """Annual unpaid leave, late marks and early marks per name (repeated rows count).

    A plain sum per name: partial sums are combined map-side, so even a name
    that fills a third of the register reaches the reducer as a handful of rows.
    """
    return register.groupBy("Employee_Name").agg(
        F.sum("LWP").alias("total_lwp"),
        F.sum("Late_Mark").alias("total_late"),
        F.sum("Early_Mark").alias("total_early"),
    )


def rate(totals: DataFrame, rating_weights: DataFrame, seed: int = RATING_SEED) -> DataFrame:
    """Add bucket, base_stars, Performance_Score and Performance_Label to per-name totals.

    totals needs Employee_Name, Designation, total_lwp, total_late, total_early.
    rating_weights is a fixed lookup with one row per designation, so it is
    broadcast; a designation without a row uses DEFAULT_RATING_WEIGHTS.
    """
    weights = F.broadcast(
        rating_weights.select("Designation", F.col("weights").alias("_weights")).dropDuplicates(
            ["Designation"]
        )
    )
    default = F.array(*[F.lit(w) for w in DEFAULT_RATING_WEIGHTS])
    joined = totals.join(weights, "Designation", "left")
    w = F.coalesce(F.col("_weights"), default)
    bucket = rating_bucket(F.col("Employee_Name"), seed)
    stars = base_stars(bucket, w)
    score = penalised_score(
        stars, F.col("total_lwp"), F.col("total_late") + F.col("total_early")
    )
    return (
        joined.withColumn("base_stars", stars)
        .withColumn("Performance_Score", score)
        .withColumn("Performance_Label", rating_label(F.col("Performance_Score")))
        .drop("_weights")
    )


def employee_ratings(
    register: DataFrame,
    staff_roster: DataFrame,
    rating_weights: DataFrame,
    defaults: RosterDefaults = RosterDefaults(),
    seed: int = RATING_SEED,
) -> DataFrame:
    """One annual rating per distinct register name.

    The designation is the roster's (or the default for unknown names), which is
    what every row of the name carries, hence also its first row's.
    Output: Employee_Name, Designation, total_lwp, total_late, total_early,
    base_stars, Performance_Score, Performance_Label.
    """
    totals = with_roster_defaults(
        employee_totals(register).join(roster_attributes(staff_roster), "Employee_Name", "left"),
        defaults,
    )
    return rate(totals, rating_weights, seed).select(
        "Employee_Name",
        "Designation",
        "total_lwp",
        "total_late",
        "total_early",
        "base_stars",
        "Performance_Score",
        "Performance_Label",
    )


def employee_dimension(
    register: DataFrame,
    staff_roster: DataFrame,
    rating_weights: DataFrame,
    defaults: RosterDefaults = RosterDefaults(),
    seed: int = RATING_SEED,
) -> DataFrame:
    """Per register name: roster attributes (or defaults) and the annual rating.

    This is everything the master needs per employee, gathered on the
    aggregated side so the fact rows take part in a single join.
    Output: Employee_Name, Designation, Department, Basic_Salary,
    Teaching_Style, Performance_Score, Performance_Label.
    """
    totals = with_roster_defaults(
        employee_totals(register).join(roster_attributes(staff_roster), "Employee_Name", "left"),
        defaults,
    )
    return rate(totals, rating_weights, seed).select(
        "Employee_Name",
        "Designation",
        "Department",
        "Basic_Salary",
        "Teaching_Style",
        "Performance_Score",
        "Performance_Label",
    )


def roster_with_ratings(staff_roster: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every roster member with a rating; members without attendance get 3, 'Average'.

    Output: the five roster columns, Performance_Score, Performance_Label.
    """
    scores = ratings.select("Employee_Name", F.col("Performance_Score").alias("_score"))
    score = F.coalesce(F.col("_score"), F.lit(NEUTRAL_SCORE)).cast("int")
    return (
        staff_roster.select(
            "Employee_Name", "Designation", "Department", "Basic_Salary", "Teaching_Style"
        )
        .join(scores, "Employee_Name", "left")
        .withColumn("Performance_Score", score)
        .withColumn("Performance_Label", rating_label(F.col("Performance_Score")))
        .drop("_score")
    )


def misfit_appraisals(appraisals: DataFrame) -> DataFrame:
    """Appraisals whose stars are missing or outside 1 to 5."""
    return appraisals.where(~F.coalesce(F.col("stars").between(1, 5), F.lit(False)))


def rate_from_appraisals(register: DataFrame, appraisals: DataFrame) -> DataFrame:
    """Annual ratings that start from appraisal stars (Employee_Name, stars) instead of a draw.

    Employees without an appraisal from 1 to 5 start from the neutral score.
    """
    stars = appraisals.where(F.col("stars").between(1, 5)).select("Employee_Name", F.col("stars").cast("int").alias("stars"))
    score = penalised_score(F.col("base_stars"), F.col("total_lwp"), F.col("total_late") + F.col("total_early"))
    return (
        employee_totals(register)
        .join(stars, "Employee_Name", "left")
        .select(
            "Employee_Name",
            F.col("stars").isNotNull().alias("appraised"),
            F.coalesce("stars", F.lit(NEUTRAL_SCORE)).alias("base_stars"),
            "total_lwp",
            "total_late",
            "total_early",
        )
        .withColumn("Performance_Score", score)
        .withColumn("Performance_Label", rating_label(F.col("Performance_Score")))
    )
