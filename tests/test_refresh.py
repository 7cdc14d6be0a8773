"""Versions of the master and refreshes after new deliveries. All names and sheets are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rollcall.operators.master import assemble_master
from rollcall.operators.register import register_from_sheets
from rollcall.plans import jobs, refresh, warehouse
from rollcall.plans.refresh import latest_version, refresh_master, saved_sheets
from rollcall.sources.tables import INPUT_TABLES, Inputs, read_inputs
from tests.helpers import calendar

HEADER = ["Sr.No", "Name", "Total", "Present", "CL", "LWP", "LOP", "Early", "Late"]
TYPES = {
    "sheet_rows": "source string, row_idx long, cells array<string>",
    "sheet_files": "path string, folder string, file_name string, size_bytes long, modified_at timestamp",
    "period_manifest": "folder string, Month string, file_name string",
    "name_aliases": "alias string, Employee_Name string",
    "staff_roster": "Employee_Name string, Designation string, Department string, Basic_Salary decimal(10,2), Teaching_Style string",
    "rating_weights": "Designation string, weights array<int>",
}


def inputs(spark, books: dict[str, tuple[int, list]], aliases=()) -> Inputs:
    """Input tables with the given workbooks of one school: name -> (size, rows of employee cells)."""
    rows = {
        "sheet_rows": [(f"r/{b}", i, cells) for b, (_, sheet) in books.items() for i, cells in enumerate(sheet)],
        "sheet_files": [(f"r/{b}", "s", b, size, dt.datetime(2026, 5, 1)) for b, (size, _) in books.items()],
        "period_manifest": [("s", m, f"{m}.xlsx") for m in ("May", "June", "July")],
        "name_aliases": list(aliases),
        "staff_roster": [("Ann", "Principal", "Admin", Decimal(30000), "N/A")],
        "rating_weights": [("Principal", [0, 0, 10, 30, 60])],
    }
    tables = {name: spark.createDataFrame(rows[name], types) for name, types in TYPES.items()}
    return Inputs(**tables, month_calendar=calendar(spark))


def sheet(*lwp: tuple[str, str]) -> list:
    return [["Title"], HEADER, *[[str(i), name, "30", "28", "0", days, "0", "0", "0"] for i, (name, days) in enumerate(lwp)]]


def master(version, spark) -> Counter:
    return Counter(version.table(spark, "master").collect())


@pytest.fixture()
def parsed(monkeypatch) -> list[int]:
    """The number of sheet rows that each refresh parses."""
    seen: list[int] = []
    parse = refresh.parsed_sheets
    monkeypatch.setattr(refresh, "parsed_sheets", lambda rows: seen.append(rows.count()) or parse(rows))
    return seen


def test_refresh_reads_changed_workbooks_only(spark, scratch, parsed):
    store = f"{scratch}/store"
    first = {"May.xlsx": (10, sheet(("Ann", "9"), ("Bo", "1"), ("Bo", "1"))), "early june.xlsx": (20, sheet(("Ann", "9")))}
    one = refresh_master(inputs(spark, first), store)
    before = one.table(spark, "master")
    assert (parsed, before.count()) == ([8], 4)
    assert refresh_master(inputs(spark, first), store) == one == latest_version(spark, store)

    # a corrected May sheet, a better file for June, a July sheet without a header
    second = first | {
        "May.xlsx": (11, sheet(("Ann", "9"), ("Bo", "2"))),
        "June.xlsx": (30, sheet(("Ann", "9"), ("Cy", "0"))),
        "July.xlsx": (40, [["Leave summary"]]),
    }
    two = refresh_master(inputs(spark, second), store)
    assert parsed == [8, 9]
    assert {tuple(r) for r in two.table(spark, "changes").collect()} == {
        ("r/May.xlsx", "replaced"), ("r/June.xlsx", "added"), ("r/July.xlsx", "added"),
    }
    assert [tuple(r) for r in two.table(spark, "skipped").collect()] == [("s", "July", "r/July.xlsx", "no header")]
    assert master(two, spark) == master(refresh_master(inputs(spark, second), f"{scratch}/new"), spark)
    assert before.count() == 4

    # without the June sheet the earlier choice comes back, from rows that were read before
    third = {k: v for k, v in second.items() if k != "June.xlsx"}
    three = refresh_master(inputs(spark, third), store)
    assert [tuple(r) for r in three.table(spark, "changes").collect()] == [("r/June.xlsx", "removed")]
    assert parsed[2:] == [12, 0]
    assert master(three, spark) == master(refresh_master(inputs(spark, third), f"{scratch}/newer"), spark)


def test_new_aliases_need_no_parsing(spark, scratch, parsed):
    books = {"May.xlsx": (10, sheet(("Annie", "1")))}
    refresh_master(inputs(spark, books), scratch)
    renamed = refresh_master(inputs(spark, books, [("annie", "Ann")]), scratch)
    assert parsed == [3, 0]
    assert [r.Employee_Name for r in renamed.table(spark, "master").collect()] == ["Ann"]


def test_reports_follow_the_inputs(spark, scratch):
    def save(books: dict) -> None:
        tables = inputs(spark, books)
        for name in INPUT_TABLES:
            getattr(tables, name).write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")

    save({"May.xlsx": (10, sheet(("Ann", "1")))})
    earlier = jobs.master_preview(spark, scratch)
    assert jobs.quality_report(spark, scratch).first()["records"] == 1
    save({"May.xlsx": (10, sheet(("Ann", "1"), ("Bo", "1")))})
    assert jobs.quality_report(spark, scratch).first()["records"] == 2
    assert [r.Employee_Name for r in earlier.collect()] == ["Ann"]
    jobs.build_attendance_master(spark, scratch)
    assert earlier.count() == 1


def test_a_large_workbook_and_name_are_split(spark, scratch):
    """Half of all rows have one name in one workbook; adaptive execution splits both in the joins."""
    many = sheet(*[("Ann", f"{i * 37 % 301 / 10}") for i in range(3000)])
    books = {"May.xlsx": (1, many)} | {f"{m}.xlsx": (2, sheet(*[(f"{m} {i}", "1") for i in range(1500)])) for m in ("June", "July")}
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.files.maxPartitionBytes": "8k",
        "spark.sql.files.openCostInBytes": "1k",
        "spark.sql.shuffle.partitions": "16",
    }
    version = refresh_master(inputs(spark, books), scratch)
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for name in ("register", "sheets"):
            source = version.table(spark, name) if name == "register" else saved_sheets(spark, scratch, version.table(spark, "workbooks"))
            source.repartition(8).write.parquet(f"{scratch}/in-parts/{name}")
        register, sheets = (spark.read.parquet(f"{scratch}/in-parts/{name}") for name in ("register", "sheets"))
        by_name = assemble_master(register, version.table(spark, "employees"))
        by_workbook = register_from_sheets(sheets, version.table(spark, "sources"), inputs(spark, {}).name_aliases)
        for joined in (by_name, by_workbook):
            assert len(joined.collect()) == 6000
            assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_corrected_workbook_replaces_its_earlier_rows_in_every_register(spark, scratch):
    """The revised and the imputed register are built from saved sheets, which still hold the earlier rows."""

    def save(books: dict) -> None:
        tables = inputs(spark, books)
        for name in INPUT_TABLES:
            getattr(tables, name).write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")

    june = {"June.xlsx": (20, sheet(("Cy", "0")))}
    save({"May.xlsx": (10, sheet(("Ann", "1"), ("Bo", "1")))} | june)
    jobs.build_attendance_master(spark, scratch)
    save({"May.xlsx": (11, sheet(("Ann", "2")))} | june)
    store = warehouse.input_path(spark, "master", scratch)
    state = warehouse.input_state(spark, scratch)
    warehouse._SEEN[store] = refresh_master(read_inputs(spark, scratch), store, state)
    assert sorted((r.Employee_Name, r.LWP) for r in jobs.impute_present_days(spark, scratch).collect()) == [("Ann", 2.0), ("Cy", 0.0)]


def test_sheets_are_shuffled_once_by_workbook(spark, scratch):
    """Finding the rows of the chosen workbooks takes one join of the sheets, however many batches there are."""
    version = refresh_master(inputs(spark, {"May.xlsx": (10, sheet(("Ann", "1")))}), scratch)
    sheets = saved_sheets(spark, scratch, version.table(spark, "workbooks"))
    register = register_from_sheets(sheets, version.table(spark, "sources"), inputs(spark, {}).name_aliases)
    plan = register._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 1


def test_employee_reports_use_more_tasks_for_larger_tables(spark, scratch, monkeypatch):
    names = [f"Employee {i}" for i in range(12)]
    tables = inputs(spark, {f"{m}.xlsx": (10, sheet(*[(n, "1") for n in names])) for m in ("May", "June")})
    for name in INPUT_TABLES:
        getattr(tables, name).write.parquet(f"{scratch}/{name}.parquet")
    few = warehouse.master_by_employee(spark, scratch)
    monkeypatch.setattr(warehouse, "ROWS_PER_TASK", 2)
    many = warehouse.master_by_employee(spark, scratch)
    assert many.rdd.getNumPartitions() == 12
    parts = many.select("Employee_Name", F.spark_partition_id().alias("part")).distinct()
    assert parts.count() == len(names)
    assert Counter(many.collect()) == Counter(few.collect())
