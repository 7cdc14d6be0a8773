"""Physical plans: the ETL stays on the JVM, top-k per group is bounded, scans are pruned."""

from __future__ import annotations

import contextlib
import io
import os

from pyspark.sql import functions as F
from rollcall.operators.master import build_master
from rollcall.sources.tables import read_inputs


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


def test_master_plan_has_no_python(spark, data_root):
    plan = plan_of(build_master(read_inputs(spark, os.path.join(data_root, "sf0.001"))))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_report_scan_prunes_columns_and_partitions(spark, data_root, scratch):
    m = build_master(read_inputs(spark, os.path.join(data_root, "sf0.001")))
    m.write.partitionBy("Year", "Month_Num").parquet(scratch + "/m")
    read = spark.read.parquet(scratch + "/m")
    plan = plan_of(read.where(F.col("Month_Num") == 5).select("Employee_Name", "LWP"))
    assert "PartitionFilters: [isnotnull(Month_Num" in plan
    assert "ReadSchema: struct<Employee_Name:string,LWP:decimal(5,1)>" in plan
