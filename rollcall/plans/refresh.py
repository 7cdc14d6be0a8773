"""Building the master in versions, and bringing it up to date after new deliveries.

A store is a folder with the parsed sheets of every workbook that was read, in
batches, and the tables of each version: which workbooks it rests on, what
changed, which months were skipped, the register, the employees and the master.
A version is complete before a line in the store's log makes it the latest one,
and nothing is ever overwritten. So a failed run changes nothing, and reports on
an older version keep working.

A refresh reads only the workbooks that are new or whose size or time of change
differs. Everything after the parsing is built anew, since a new month can change
an employee's rating in all months. All joins are between written tables, so that
Spark knows their sizes and splits a workbook or a name on very many rows.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.deliveries import skipped_months
from rollcall.operators.files import WORKBOOK_SUFFIX
from rollcall.operators.master import MASTER_COLUMNS, MASTER_SCHEMA, assemble_master
from rollcall.operators.ratings import employee_dimension
from rollcall.operators.register import chosen_sources, parsed_sheets, register_from_sheets, spread_rows, workbook_profiles
from rollcall.sources.tables import Inputs

LOG_SCHEMA = "number long, folder string, lookups string, inputs string"
WORKBOOKS = "source string, size_bytes long, modified_at timestamp, batch string, raw_rows long, max_width int, header_idx long"


@dataclass(frozen=True)
class Version:
    """A complete version of the master; ``folder`` holds its tables.

    ``lookups`` is a digest of the small input tables. ``inputs`` names the
    state of the inputs as the caller knows it.
    """

    number: int
    folder: str
    lookups: str
    inputs: str

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """One of the tables workbooks, changes, skipped, register, employees and master."""
        if name == "master":
            return spark.read.schema(MASTER_SCHEMA).parquet(f"{self.folder}/master").select(*MASTER_COLUMNS)
        return spark.read.parquet(f"{self.folder}/{name}")


def latest_version(spark: SparkSession, store: str) -> Version | None:
    """The version that the store's log names last, or None for a new store."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{store}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = log.orderBy(F.desc("number"), "folder").first()
    return last and Version(**last.asDict())


def _digest(tables: list[DataFrame]) -> str:
    """A digest of all rows, in any order."""
    rows = [df.select(F.lit(i).alias("table"), F.xxhash64(*df.columns).alias("row")) for i, df in enumerate(tables)]
    total = F.sum(F.xxhash64("table", "row").cast("decimal(38,0)"))
    return str(reduce(DataFrame.union, rows).agg(F.count(F.lit(1)), total).first())


def _changes(listed: DataFrame, known: DataFrame) -> DataFrame:
    """(source, change) of every workbook that was added, replaced or removed since ``known``."""
    old, new = F.col("known.source"), F.col("listed.source")
    same: Column = F.col("known.size_bytes").eqNullSafe(F.col("listed.size_bytes")) & F.col("known.modified_at").eqNullSafe(
        F.col("listed.modified_at")
    )
    change = F.when(old.isNull(), "added").when(new.isNull(), "removed").when(~same, "replaced")
    return (
        listed.alias("listed")
        .join(known.alias("known"), old == new, "full")
        .select(F.coalesce(old, new).alias("source"), change.alias("change"))
        .where("change is not null")
    )


def saved_sheets(spark: SparkSession, store: str, workbooks: DataFrame) -> DataFrame:
    """The parsed rows of every batch that is the last one of some workbook.

    They can include earlier rows of workbooks that were read again, which
    ``register_from_sheets`` leaves out in the join that it makes anyway.
    """
    batches = F.broadcast(workbooks.select("batch").distinct())
    return spark.read.parquet(f"{store}/sheets").join(batches, "batch", "left_semi")


def refresh_master(inputs: Inputs, store: str, state: str = "", full: bool = False) -> Version:
    """Bring the store's master up to date with the inputs; returns the version that holds it.

    Without any change this is the latest version, and no workbook is read. With
    ``full``, all workbooks are read again, whatever the store knows of them. One
    refresh of a store may run at a time.
    """
    spark = inputs.sheet_rows.sparkSession
    last = None if full else latest_version(spark, store)
    numbered = latest_version(spark, store)
    folder = f"{store}/version-{uuid.uuid4().hex[:12]}"
    batch = folder.rsplit("/", 1)[1]  # begins with a letter, so Spark never reads it as a number

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    is_workbook = F.col("file_name").endswith(WORKBOOK_SUFFIX)
    listed = inputs.sheet_files.where(is_workbook).select(
        F.col("path").alias("source"), "size_bytes", F.col("modified_at").cast("timestamp").alias("modified_at")
    )
    known = last.table(spark, "workbooks") if last else spark.createDataFrame([], WORKBOOKS)
    changes = written(_changes(listed, known), "changes")
    lookups = _digest([inputs.period_manifest, inputs.name_aliases, inputs.month_calendar, inputs.staff_roster, inputs.rating_weights])
    if last and last.lookups == lookups and changes.isEmpty():
        return last

    to_read = changes.where("change != 'removed'").select("source")
    rows = spread_rows(inputs.sheet_rows)
    if last:  # otherwise every workbook is read
        rows = rows.join(to_read, "source", "left_semi")
    parsed_sheets(rows).withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("batch").parquet(f"{store}/sheets")
    profiles = workbook_profiles(spark.read.parquet(f"{store}/sheets").where(F.col("batch") == batch))
    fresh = listed.join(to_read, "source").withColumn("batch", F.lit(batch)).join(profiles, "source", "left")
    unchanged = known.join(changes, "source", "left_anti")
    workbooks = written(unchanged.unionByName(fresh), "workbooks")
    headers = workbooks.select("source", "header_idx", "batch")
    written(skipped_months(headers, inputs.sheet_files, inputs.period_manifest), "skipped")
    sources = written(chosen_sources(headers, inputs.sheet_files, inputs.period_manifest, inputs.month_calendar), "sources")
    register = written(register_from_sheets(saved_sheets(spark, store, workbooks), sources, inputs.name_aliases), "register")
    employees = written(employee_dimension(register, inputs.staff_roster, inputs.rating_weights), "employees")
    assemble_master(register, employees).write.partitionBy("Year", "Month_Num").parquet(f"{folder}/master")
    version = Version(numbered.number + 1 if numbered else 1, folder, lookups, state)
    spark.createDataFrame([tuple(asdict(version).values())], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/log")
    return version
