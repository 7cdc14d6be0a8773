"""Business labels: punctuality flags, rating labels, leave patterns and rating draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Star rating to label, 1 to 5.
RATING_LABELS = ("Very Poor", "Poor", "Average", "Good", "Excellent")

# Labels from best to worst, the order rating summaries are listed in.
RATING_LABELS_BEST_FIRST = tuple(reversed(RATING_LABELS))

# Leave-usage pattern names, in rule order.
LEAVE_PATTERN_MOVED = "Exhausted CL → moved to LWP"
LEAVE_PATTERN_EXHAUSTED = "Exhausted CL"
LEAVE_PATTERN_HIGH_LWP = "High LWP (skipped CL)"
LEAVE_PATTERN_NORMAL = "Normal"

# Star weights used for a designation without its own row in rating_weights:
# percentages for 1, 2, 3, 4 and 5 stars.
DEFAULT_RATING_WEIGHTS = (10, 20, 40, 20, 10)

# Seed mixed into the keyed rating draw.
RATING_SEED = 42


def punctuality_flag(late: Column, early: Column) -> Column:
    """'Good' with no marks, 'At Risk' with at most two, 'Poor' beyond that."""
    marks = late + early
    return F.when(marks == 0, "Good").when(marks <= 2, "At Risk").otherwise("Poor")


def rating_label(score: Column) -> Column:
    """Star score to label; anything outside 1..5 reads as 'Average'."""
    labels = F.array(*[F.lit(x) for x in RATING_LABELS])
    return F.coalesce(
        F.when((score >= 1) & (score <= len(RATING_LABELS)), F.get(labels, score - 1)),
        F.lit("Average"),
    )


def leave_pattern(total_cl: Column, total_lwp: Column) -> Column:
    """Classify annual casual and unpaid leave totals; the first matching rule wins."""
    return (
        F.when((total_cl >= 12) & (total_lwp > 5), LEAVE_PATTERN_MOVED)
        .when(total_cl >= 12, LEAVE_PATTERN_EXHAUSTED)
        .when(total_lwp > 10, LEAVE_PATTERN_HIGH_LWP)
        .otherwise(LEAVE_PATTERN_NORMAL)
    )


def rating_bucket(name: Column, seed: int = RATING_SEED) -> Column:
    """Keyed draw in 0..99: first eight hex digits of md5('<seed>:<name>') modulo 100.

    The draw depends only on the name, so adding employees never shifts anyone
    else's rating and the job needs no ordering or single-task random stream.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), name).cast("binary"))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def base_stars(bucket: Column, weights: Column) -> Column:
    """1 plus the number of cumulative weight cut points at or below the bucket."""
    cuts = [
        F.aggregate(F.slice(weights, 1, i), F.lit(0), lambda acc, w: acc + w) for i in range(1, 5)
    ]
    return (F.lit(1) + sum((F.when(c <= bucket, 1).otherwise(0) for c in cuts), F.lit(0))).cast(
        "int"
    )


def penalised_score(base: Column, total_lwp: Column, total_marks: Column) -> Column:
    """Lose a star for annual LWP > 20, another for LWP > 40, one for marks > 10; at least 1."""
    penalty = (
        (total_lwp > 20).cast("int") + (total_lwp > 40).cast("int") + (total_marks > 10).cast("int")
    )
    return F.greatest(F.lit(1), base - penalty).cast("int")
