"""The attendance warehouse: the master and what it was built from, kept under the shared folder.

Reports read the master table many times, so it is built once for each state of
the inputs and written under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``). When the files of the input tables change, the next
report builds a new version; reports on the old one keep working.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.register import REGISTER_COLUMNS, chosen_sources, register_from_sheets
from rollcall.plans.refresh import Version, latest_version, refresh_master, saved_sheets
from rollcall.sources.tables import INPUT_TABLES, read_inputs, table_path

#: Reports on employees group about so many master rows in one task.
ROWS_PER_TASK = 500_000

#: The versions that this application has seen, by store.
_SEEN: dict[str, Version] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    Raises when none is set: on a cluster a machine-local folder would lose
    data with its executor, so the caller must name a shared one.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for materialised tables")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under this package's folder inside the shared root."""
    return "/".join([shared_root(spark), "rollcall", *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run's output."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def _input_key(base_dir: str) -> str:
    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]


def input_path(spark: SparkSession, name: str, base_dir: str) -> str:
    """The one path for the output ``name`` of the inputs in ``base_dir``."""
    return work_path(spark, name, _input_key(base_dir))


def input_state(spark: SparkSession, base_dir: str) -> str:
    """A digest of the names, sizes and times of change of the input tables' files, which are not opened."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load([table_path(base_dir, name) for name in INPUT_TABLES])
    )
    total = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return str(tuple(files.agg(F.count(F.lit(1)), total).first()))


def build_master(spark: SparkSession, base_dir: str) -> Version:
    """Build the master anew from all input tables, as the latest version."""
    store = input_path(spark, "master", base_dir)
    _SEEN[store] = refresh_master(read_inputs(spark, base_dir), store, input_state(spark, base_dir), full=True)
    return _SEEN[store]


def current_version(spark: SparkSession, base_dir: str) -> Version:
    """The version of the master that fits the input tables as they are now; it is built if there is none."""
    store = input_path(spark, "master", base_dir)
    version = _SEEN.get(store) or latest_version(spark, store)
    if version is None or version.inputs != input_state(spark, base_dir):
        return build_master(spark, base_dir)
    _SEEN[store] = version
    return version


def master_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The master table for the inputs in ``base_dir`` as they are now."""
    return current_version(spark, base_dir).table(spark, "master")


def master_by_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    """The master for reports that group by employee, with all rows of an employee in one partition.

    The saved files hold one month each, in which hardly any employee occurs twice, so
    grouping them as they are read keeps nearly every row of a file in memory. Here the
    number of partitions grows with the table instead. A table that gives each task
    slot few rows anyway is left as it is.
    """
    m = master_table(spark, base_dir)
    parts = -(-m.count() // ROWS_PER_TASK)
    return m.repartition(parts, "Employee_Name") if parts > spark.sparkContext.defaultParallelism else m


def register_table(
    spark: SparkSession, base_dir: str, blank_present: str = "zero", use_revised: bool = False, all_columns: bool = False
) -> DataFrame:
    """The employee-month register of the inputs in ``base_dir``, from sheets that are parsed once.

    The options are those of ``clean_register``.
    """
    version = current_version(spark, base_dir)
    register = version.table(spark, "register")
    if use_revised or blank_present != "zero":
        t, workbooks = read_inputs(spark, base_dir), version.table(spark, "workbooks")
        headers = workbooks.select("source", "header_idx", "batch")
        sources = chosen_sources(headers, t.sheet_files, t.period_manifest, t.month_calendar, use_revised)
        sheets = saved_sheets(spark, input_path(spark, "master", base_dir), workbooks)
        register = register_from_sheets(sheets, sources, t.name_aliases, blank_present)
    return register if all_columns else register.select(*REGISTER_COLUMNS)
