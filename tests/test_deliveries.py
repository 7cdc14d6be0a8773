"""Follow-up reports on hand-worked cases, and the fixes of hand-over files and top lists."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from rollcall.operators import deliveries
from rollcall.operators.files import locate_header
from rollcall.sources import exports
from tests.helpers import master_rows


@pytest.fixture(scope="module")
def tables(spark):
    manifest = [("a", "May", "may.xlsx"), ("a", "June", "june.xlsx"), ("b", "May", "may.xlsx"), ("b", "Never", "x.xlsx")]
    files = [
        ("r/a/may.xlsx", "a", "may.xlsx", dt.datetime(2025, 6, 3, 23, 59)),
        ("r/b/may.xlsx", "b", "may.xlsx", dt.datetime(2025, 5, 31, 0, 0)),
    ]
    rows = [
        ("r/a/may.xlsx", 0, ["Sr.No", "Name"]), ("r/a/may.xlsx", 1, ["1", "Mr. Ann Lee"]), ("r/a/may.xlsx", 2, ["2", " Ann Lee"]),
        ("r/a/may.xlsx", 3, ["2", "ANN LEE "]), ("r/b/may.xlsx", 0, ["Leave summary", None]), ("r/b/may.xlsx", 1, ["1", "Bo"]),
    ]
    return {
        "period_manifest": spark.createDataFrame(manifest, "folder string, Month string, file_name string"),
        "sheet_files": spark.createDataFrame(files, "path string, folder string, file_name string, modified_at timestamp_ntz"),
        "month_calendar": spark.createDataFrame([("May", 2025, 5), ("June", 2025, 6)], "Month string, Year int, Month_Num int"),
        "sheet_rows": spark.createDataFrame(rows, "source string, row_idx long, cells array<string>"),
        "name_aliases": spark.createDataFrame([("mr. ann lee", "Ann Lee")], "alias string, Employee_Name string"),
    }


def test_late_deliveries(tables):
    rows = deliveries.late_deliveries(tables["period_manifest"], tables["sheet_files"], tables["month_calendar"]).collect()
    assert {(r.folder, r.Month): (r.Year, r.days_after_month_end) for r in rows} == {
        ("a", "May"): (2025, 3), ("a", "June"): (2025, None), ("b", "May"): (2025, 0), ("b", "Never"): (None, None),
    }


def test_skipped_months(tables):
    rows = deliveries.skipped_months(locate_header(tables["sheet_rows"]), tables["sheet_files"], tables["period_manifest"]).collect()
    assert {tuple(r) for r in rows} == {
        ("a", "June", None, "no file"), ("b", "May", "r/b/may.xlsx", "no header"), ("b", "Never", None, "no file"),
    }


def test_name_variants(tables):
    rows = deliveries.name_variants(tables["sheet_rows"], tables["name_aliases"]).collect()
    assert {tuple(r) for r in rows} == {("Ann Lee", "mr. ann lee", True, 1), ("Ann Lee", "ann lee", False, 1)}


def test_exported_names_survive(spark, scratch):
    names = ["Ann\nLee", ' Ann "A" Lee ', "Lee, Ann", "", '""', "NULL"]
    m = master_rows(spark, [{"Employee_Name": n, "Teaching_Style": None} for n in names])
    exports.export_master_csv(m, scratch + "/csv")
    exports.export_master_csv(m, scratch + "/csv")
    loaded = exports.load_master_csv(spark, scratch + "/csv", scratch + "/table")
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, m.select(*loaded.columns).collect()))


def test_misfit_files_stop_the_load(spark, scratch):
    m = master_rows(spark, [{"Employee_Name": "Ann"}])

    def stopped_by(bad, folder: str) -> str:
        """The error of loading a good file together with a bad one, and the check that it names the latter."""
        m.coalesce(1).write.options(**exports.CSV_OPTIONS).csv(f"{scratch}/{folder}/good")
        bad.coalesce(1).write.options(**exports.CSV_OPTIONS).csv(f"{scratch}/{folder}/bad")
        with pytest.raises(Exception) as error:
            exports.load_master_csv(spark, f"{scratch}/{folder}/*", f"{scratch}/table")
        assert f"{folder}/bad/part-" in str(error.value)
        assert not os.path.exists(f"{scratch}/table/_SUCCESS")
        return str(error.value)

    assert "header" in stopped_by(m.toDF(*[c.lower() for c in m.columns]), "lower").lower()
    assert "header" in stopped_by(m.select(*reversed(m.columns)), "order").lower()
    assert "27.55" in stopped_by(m.withColumn("Total_Days", F.lit("27.55")), "misfit")
    stopped_by(m.drop("LOP"), "short")


def test_other_spellings_of_a_number_are_read(spark, scratch):
    m = master_rows(spark, [{"Employee_Name": "Ann"}])
    m.withColumn("Total_Days", F.lit("030.50")).write.options(**exports.CSV_OPTIONS).csv(f"{scratch}/csv")
    assert str(exports.read_master_csv(spark, f"{scratch}/csv").first().Total_Days) == "30.5"
