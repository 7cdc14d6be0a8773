"""Approximate monitoring summaries for very large registers.

Sketch-based aggregates keep a fixed-size state per group, so they cost the
same whatever the number of rows or distinct names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantiles reported per month.
QUANTILES = (0.25, 0.50, 0.75, 0.90)

# Binary logarithm of the number of hashes that a headcount sketch keeps. Up to
# so many names the count is exact; beyond, it stays within about 1 %.
SKETCH_LOG_SIZE = 14


def approx_monthly_headcount(m: DataFrame) -> DataFrame:
    """Estimated distinct staff per month, in one pass and constant memory for each month."""
    count = F.theta_sketch_estimate(F.theta_sketch_agg("Employee_Name", SKETCH_LOG_SIZE))
    return m.groupBy("Year", "Month_Num").agg(count.cast("double").alias("Staff_Count_Approx"))


def approx_attendance_quantiles(m: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of attendance per month.

    percentile_approx returns observed values with rank error at most
    1/accuracy of the month's count.
    """
    q = F.percentile_approx(
        F.col("Attendance_Pct").cast("double"), list(QUANTILES), accuracy
    )
    return (
        m.where(F.col("Attendance_Pct").isNotNull())
        .groupBy("Year", "Month_Num")
        .agg(q.alias("_q"))
        .select(
            "Year",
            "Month_Num",
            *[F.col("_q")[i].alias(f"P{int(p * 100)}") for i, p in enumerate(QUANTILES)],
        )
    )
