"""The standard set of reports, run for one day and stored."""

import contextvars
import inspect
import threading
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlens.conventions import EXTRACT_DATE
from wardlens.jobs.parallel import run_in_parallel
from wardlens.operators.frames import create_literal_df
from wardlens.plans import (
    accounts,
    appointments,
    beds,
    billing_audit,
    departments,
    doctors,
    identity,
    labs,
    patients,
    prescriptions,
    readmissions,
    revenue,
    treatments,
)
from wardlens.sources.outputs import Run
from wardlens.sources.scratch import materialize, scratch_scope
from wardlens.sources.tables import Location, Source, Tables

STANDARD_REPORTS = (
    accounts.billing_year_over_year,
    accounts.largest_bills,
    accounts.latest_invoice,
    accounts.patient_balances,
    accounts.top_average_invoice,
    appointments.appointment_gaps,
    appointments.appointment_time_slots,
    appointments.average_appointment_gap,
    appointments.future_appointments,
    beds.available_beds,
    beds.bed_occupancy,
    beds.current_inpatients,
    beds.room_last_discharge,
    billing_audit.unbilled_patients,
    departments.department_daily_pivot,
    departments.length_of_stay_by_department,
    doctors.doctor_cancellation_ratio,
    doctors.doctor_no_show_rate,
    doctors.doctor_rank_in_department,
    doctors.doctor_recent_appointments,
    doctors.inactive_doctors,
    doctors.top_doctors,
    identity.duplicate_patients,
    labs.frequent_lab_tests,
    labs.patient_lab_results,
    labs.results_for_test,
    patients.admitted_patient_risk,
    patients.distinct_doctors_seen,
    patients.frequent_visitors,
    patients.monthly_encounters,
    patients.patients_by_age_group,
    prescriptions.active_prescriptions,
    prescriptions.average_prescriptions,
    prescriptions.top_medications,
    readmissions.readmissions,
    revenue.average_line_price,
    revenue.invoice_summary,
    revenue.monthly_revenue,
    treatments.average_admission_cost,
    treatments.common_treatments,
    treatments.complex_admissions,
    treatments.costliest_admissions,
)


class _SuiteTables(Tables):
    """Writes a shared aggregate when the first report asks for it, into the scratch scope that it was made in."""

    def __init__(self, spark: SparkSession, source: Source):
        super().__init__(spark, source)
        self._context = contextvars.copy_context()
        self._lock = threading.Lock()
        self._written: dict[Callable, DataFrame] = {}

    def shared(self, build: Callable[[Tables], DataFrame]) -> DataFrame:
        rows = build(self)
        with self._lock:
            if build not in self._written:
                self._written[build] = self._context.run(materialize, rows)
            return self._written[build]


def run_report_suite(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    *,
    as_of: date = EXTRACT_DATE,
    only: Sequence[str] = (),
) -> DataFrame:
    """Run the 42 standard reports for ``as_of``, store each in its own folder and count the rows stored.

    ``only`` narrows the run to the reports with those names. The totals per doctor and per stay are computed once for
    all reports, and of stored tables a report on a period reads only its months.
    """
    reports = {report.__name__: report for report in STANDARD_REPORTS}
    if unknown := sorted(set(only) - set(reports)):
        raise ValueError(f"Not among the standard reports: {', '.join(unknown)}")
    tables = Tables(spark, source, strict=True)
    # Opened once, so that the files are listed once and all reports see the same ones.
    tables.declared()

    with Run(
        "run_report_suite", tables, output_dir, as_of=as_of, only=sorted(only)
    ) as run, scratch_scope():
        inputs = _SuiteTables(spark, tables)

        def store(name: str) -> int:
            with scratch_scope():
                return run.store(
                    name, _run_report(reports[name], spark, inputs, as_of)
                ).count()

        counts = run_in_parallel(spark, dict.fromkeys(only or reports), store)
        summary = [
            {"report": name, "row_count": count} for name, count in counts.items()
        ]
        return run.store(
            "suite_summary",
            create_literal_df(spark, summary, "report string, row_count bigint"),
        )


def _run_report(
    report: Callable[..., DataFrame], spark: SparkSession, source: Source, as_of: date
) -> DataFrame:
    dated = "as_of" in inspect.signature(report).parameters
    return report(spark, source, as_of=as_of) if dated else report(spark, source)
