"""The monthly pay run and its later corrections, each with what is set aside and why."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.staffing import EMPLOYEE_MONTH, pay_decisions
from rollcall.plans.warehouse import fresh_path


def publish_pay_run(register: DataFrame, staff_roster: DataFrame, folder: str) -> DataFrame:
    """Write ``pay_lines`` and ``quarantined`` below ``folder``, replacing earlier ones; returns the pay lines.

    Every register row is either behind one pay line or quarantined. The
    decisions are written first, so that the join can split a name on many rows.
    """
    spark = register.sparkSession
    register = register.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        decided = fresh_path(spark, "pay_decisions")
        pay_decisions(register, staff_roster).write.parquet(decided)
        decisions = spark.read.parquet(decided)
        decisions.where("reason is null").drop("reason").write.mode("overwrite").parquet(f"{folder}/pay_lines")
        reasons = decisions.where("reason is not null").select(*EMPLOYEE_MONTH, "reason")
        register.join(reasons, list(EMPLOYEE_MONTH)).write.mode("overwrite").parquet(f"{folder}/quarantined")
    finally:
        register.unpersist()
    return spark.read.parquet(f"{folder}/pay_lines")


def publish_pay_corrections(paid: DataFrame, revised: DataFrame, staff_roster: DataFrame, folder: str) -> DataFrame:
    """What employees are owed (positive) or were overpaid since a pay run on the register ``paid``.

    Writes ``corrections`` and ``set_aside`` below ``folder``, replacing earlier
    ones, and returns the corrections. Pay that the register ``revised`` no
    longer supports is never claimed back, but set aside with a reason.
    """
    spark = paid.sparkSession
    lines = pay_decisions(paid, staff_roster).where("reason is null").select(*EMPLOYEE_MONTH, F.col("Net_Salary_Payable").alias("Paid_Net"))
    now = pay_decisions(revised, staff_roster).select(
        *EMPLOYEE_MONTH, F.col("Net_Salary_Payable").alias("Due_Net"), "reason", F.lit(True).alias("listed")
    )
    compared = fresh_path(spark, "pay_compared")
    lines.join(now, list(EMPLOYEE_MONTH), "full").write.parquet(compared)
    both = spark.read.parquet(compared)
    lost = both.where("Paid_Net is not null and (listed is null or reason is not null)")
    lost.select(*EMPLOYEE_MONTH, "Paid_Net", F.coalesce("reason", F.lit("no longer listed")).alias("reason")).write.mode(
        "overwrite"
    ).parquet(f"{folder}/set_aside")
    due = both.where("listed and reason is null").withColumn("Paid_Net", F.coalesce("Paid_Net", F.lit(0)).cast("decimal(10,2)"))
    due.withColumn("Correction", F.col("Due_Net") - F.col("Paid_Net")).where("Correction != 0").drop("reason", "listed").write.mode(
        "overwrite"
    ).parquet(f"{folder}/corrections")
    return spark.read.parquet(f"{folder}/corrections")
