"""Runnable jobs: each takes a SparkSession and the folder of input tables.

These are the entry points a scheduler or a notebook calls. ETL jobs read the
raw tables; reports read the master table, which is built once for each
state of the inputs and written to the shared checkpoint folder (see
``rollcall.plans.warehouse``). Every job returns a lazy DataFrame unless it
has to write something first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import approx, deliveries, explore, files, quality, ratings, register, reports, scorecard, staffing
from rollcall.operators import payroll as pay
from rollcall.plans import catalog
from rollcall.plans.pay_run import publish_pay_corrections, publish_pay_run
from rollcall.plans.warehouse import (
    build_master,
    current_version,
    fresh_path,
    input_path,
    master_by_employee,
    master_table,
    register_table,
)
from rollcall.sources import exports
from rollcall.sources.tables import read_inputs


# --- ETL ---------------------------------------------------------------------


def resolve_period_files(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_inputs(spark, base_dir)
    return files.resolve_period_files(t.period_manifest, t.sheet_files)


def locate_header(spark: SparkSession, base_dir: str) -> DataFrame:
    return files.locate_header(read_inputs(spark, base_dir).sheet_rows)


def clean_day_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return register.clean_day_counts(read_inputs(spark, base_dir).sheet_rows)


def canonical_names(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_inputs(spark, base_dir)
    return register.canonical_names(t.sheet_rows, t.name_aliases)


def clean_register(spark: SparkSession, base_dir: str) -> DataFrame:
    return register_table(spark, base_dir)


def impute_present_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return register_table(spark, base_dir, blank_present="total")


def pay_and_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.pay_and_attendance(
        register_table(spark, base_dir), read_inputs(spark, base_dir).staff_roster
    )


def employee_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_inputs(spark, base_dir)
    return ratings.employee_ratings(register_table(spark, base_dir), t.staff_roster, t.rating_weights)


def build_attendance_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the master table anew from all sheets, then return it as written."""
    return build_master(spark, base_dir).table(spark, "master")


def load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    version = current_version(spark, base_dir)
    resolved = resolve_period_files(spark, base_dir)
    return quality.load_audit(version.table(spark, "workbooks"), resolved, version.table(spark, "register"))


def roster_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.roster_reconciliation(
        register_table(spark, base_dir), read_inputs(spark, base_dir).staff_roster
    )


# --- publishing --------------------------------------------------------------


def export_master_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the master as CSV in place of the last export, and return the files read back."""
    path = input_path(spark, "master_csv", base_dir)
    exports.export_master_csv(master_table(spark, base_dir), path)
    return exports.read_master_csv(spark, path)


def load_master_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the master as CSV, then load it strictly into a typed table."""
    path = fresh_path(spark, "master_csv")
    exports.export_master_csv(master_table(spark, base_dir), path)
    return exports.load_master_csv(spark, path, input_path(spark, "master_loaded", base_dir))


def roster_with_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings.roster_with_ratings(
        read_inputs(spark, base_dir).staff_roster,
        _employees(spark, base_dir).select("Employee_Name", "Performance_Score"),
    )


def export_bi_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return exports.export_bi_tables(
        master_table(spark, base_dir),
        roster_with_ratings(spark, base_dir),
        input_path(spark, "bi", base_dir),
    )


def publish_attendance_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.publish_attendance_table(spark, master_table(spark, base_dir))


def populate_employee_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.populate_employee_table(spark, master_by_employee(spark, base_dir))


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    catalog.publish_attendance_table(spark, master_table(spark, base_dir))
    catalog.populate_employee_table(spark, master_by_employee(spark, base_dir))
    return catalog.table_row_counts(spark)


def validate_master_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.validate_master_schema(master_table(spark, base_dir))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.quality_report(master_table(spark, base_dir))


def master_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.master_preview(master_table(spark, base_dir))


def first_row_per_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.first_row_per_employee(master_table(spark, base_dir))


def distinct_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.distinct_employees(master_by_employee(spark, base_dir))


# --- SQL report set ----------------------------------------------------------


def low_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.low_attendance(master_table(spark, base_dir))


def punctuality_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.punctuality_ranking(master_by_employee(spark, base_dir))


def worst_attendance_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.worst_attendance_months(master_table(spark, base_dir))


def monthly_salary_bill(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_salary_bill(master_table(spark, base_dir))


def costliest_absentees(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.costliest_absentees(master_by_employee(spark, base_dir))


def salary_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.salary_gap(master_table(spark, base_dir))


def leave_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.leave_patterns(master_by_employee(spark, base_dir))


def perfect_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.perfect_attendance(master_by_employee(spark, base_dir))


def attendance_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.attendance_trend(master_table(spark, base_dir))


def cost_cut(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.cost_cut(master_by_employee(spark, base_dir))


def top_paid(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_paid(master_table(spark, base_dir))


def top_paid_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three best-paid people of each department, with everyone who earns as much as the third."""
    return reports.top_paid(master_table(spark, base_dir), method="people")


def leave_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.leave_ledger(master_table(spark, base_dir))


def top_paid_from_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_paid_from_dimension(explore.distinct_employees(master_by_employee(spark, base_dir)))


def top_paid_with_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_paid_with_ties(master_table(spark, base_dir))


# --- notebook report set -----------------------------------------------------


def _employees(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per employee, written with the master: what is the same in all of an employee's rows."""
    return current_version(spark, base_dir).table(spark, "employees")


def headcount_by_designation(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.headcount_by_designation(_employees(spark, base_dir))


def department_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.department_share(_employees(spark, base_dir))


def salary_by_designation(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.salary_by_designation(_employees(spark, base_dir))


def rating_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.rating_distribution(_employees(spark, base_dir))


def rating_by_designation(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.rating_by_designation(_employees(spark, base_dir))


def top_paid_first_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.top_paid_first_salary(_employees(spark, base_dir))


def attendance_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.attendance_histogram(master_table(spark, base_dir))


def monthly_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.monthly_attendance(master_table(spark, base_dir))


def worst_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.worst_month(explore.monthly_attendance(master_table(spark, base_dir)))


def monthly_attendance_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.monthly_attendance_profile(master_table(spark, base_dir))


def annual_lwp_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.annual_lwp_bands(master_by_employee(spark, base_dir))


def low_attendance_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.low_attendance_detail(master_table(spark, base_dir))


def low_attendance_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.low_attendance_counts(explore.low_attendance_detail(master_table(spark, base_dir)))


def low_attendance_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.low_attendance_matrix(explore.low_attendance_detail(master_table(spark, base_dir)))


def punctuality_offenders(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.punctuality_offenders(master_by_employee(spark, base_dir))


def salary_bill_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.salary_bill_series(master_table(spark, base_dir))


def salary_bill_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.salary_bill_summary(explore.salary_bill_series(master_table(spark, base_dir)))


def costliest_absentees_by_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.costliest_absentees_by_employee(master_by_employee(spark, base_dir))


def salary_gap_pct(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.salary_gap_pct(master_table(spark, base_dir))


def leave_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.leave_mix(master_by_employee(spark, base_dir))


def attendance_excellence(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.attendance_excellence(master_by_employee(spark, base_dir))


def attendance_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.attendance_matrix(master_by_employee(spark, base_dir))


def steepest_decliners(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.steepest_decliners(master_table(spark, base_dir))


def decliner_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.decliner_series(master_table(spark, base_dir))


def cost_cut_with_net(spark: SparkSession, base_dir: str) -> DataFrame:
    return explore.cost_cut_with_net(master_by_employee(spark, base_dir))


# --- combined views and monitoring -------------------------------------------


def headline_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return scorecard.headline_kpis(master_table(spark, base_dir))


def employee_annual_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return scorecard.employee_annual_scorecard(master_by_employee(spark, base_dir))


def department_month_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return scorecard.department_month_summary(master_by_employee(spark, base_dir))


def approx_monthly_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_monthly_headcount(master_table(spark, base_dir))


def approx_attendance_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_attendance_quantiles(master_table(spark, base_dir))


# --- follow-up with the schools ------------------------------------------------


def late_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_inputs(spark, base_dir)
    return deliveries.late_deliveries(t.period_manifest, t.sheet_files, t.month_calendar)


def skipped_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_version(spark, base_dir).table(spark, "skipped")


def unreadable_day_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.unreadable_day_counts(read_inputs(spark, base_dir).sheet_rows, register_table(spark, base_dir))


def name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_inputs(spark, base_dir)
    return deliveries.name_variants(t.sheet_rows, t.name_aliases)


def suggest_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    roster = read_inputs(spark, base_dir).staff_roster
    return staffing.suggest_aliases(register_table(spark, base_dir, all_columns=True), roster)


def revised_sheet_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_inputs(spark, base_dir)
    return staffing.revised_sheet_changes(t.sheet_rows, t.sheet_files, t.name_aliases)


# --- staff and schools over the year -------------------------------------------


def payroll_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the pay lines and the rows set aside, then return the pay lines."""
    register = register_table(spark, base_dir, use_revised=True)
    return publish_pay_run(register, read_inputs(spark, base_dir).staff_roster, input_path(spark, "pay_run", base_dir))


def pay_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """What revised registers change in pay, compared with a run on the original ones."""
    paid, revised = (register_table(spark, base_dir, use_revised=use) for use in (False, True))
    roster = read_inputs(spark, base_dir).staff_roster
    return publish_pay_corrections(paid, revised, roster, input_path(spark, "pay_corrections", base_dir))


def service_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    return staffing.service_spells(register_table(spark, base_dir, all_columns=True), read_inputs(spark, base_dir).month_calendar)


def school_annual_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_inputs(spark, base_dir)
    return staffing.school_annual_summary(register_table(spark, base_dir, all_columns=True), t.staff_roster, t.period_manifest)
