"""Boundary and null-handling tests for the remaining reports, checks and jobs, with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.building import rows
from tests.comparing import assert_same_rows, collect_rows
from wardlens.catalog import QUERIES


@pytest.fixture
def result(spark, extracts):
    """Return a function that runs a named query on the given table rows and collects the result."""
    return lambda name, **tables: collect_rows(QUERIES[name](spark, extracts(**tables)))


def test_year_over_year_billing_uses_calendar_years_and_excludes_undated_invoices(
    result,
):
    dates = [
        "2023-12-31",
        "2024-01-01",
        "2024-12-31",
        "2025-01-01",
        "2025-12-31",
        "2026-01-01",
        None,
    ]
    invoices = [
        *((1, day, str(2**i)) for i, day in enumerate(dates)),
        (2, "2025-03-01", None),
    ]
    patients = rows("first_name last_name", ("A", "B"), ("C", None))
    actual = result(
        "billing_year_over_year",
        patient=patients,
        invoice=rows("patient_id invoice_date total_amount", *invoices),
    )
    assert actual == [(1, "A B", 2 + 4, 8 + 16), (2, None, 0, 0)]


def test_receivables_aging_buckets_have_inclusive_upper_bounds(result):
    dates = [
        "2025-07-01",
        "2025-05-16",
        "2025-05-15",
        "2025-04-16",
        "2025-04-15",
        "2025-03-17",
        "2025-03-16",
    ]
    invoice_values = [
        *((1, day, "10", "4") for day in dates),
        (9, None, "5", None),
        (1, None, "5", "5"),
        (1, None, None, "-1"),
    ]
    invoices = rows("patient_id invoice_date total_amount paid_amount", *invoice_values)
    assert_same_rows(
        result(
            "receivables_aging",
            patient=rows("primary_insurance", "X"),
            invoice=invoices,
        ),
        [
            ("X", "0-30", 2, 12),
            ("X", "31-60", 2, 12),
            ("X", "61-90", 2, 12),
            ("X", "91+", 1, 6),
            (None, "undated", 1, 5),
        ],
    )


RECENT_STAYS = rows(
    "admit_date discharge_date status room_id",
    ("2025-03-14 23:59:59", None, "Admitted", 1),
    ("2025-03-15", "2025-03-20", "Admitted", 1),
    ("2025-06-16 01:00", None, "Admitted", 99),
    ("2025-06-14 23:00", None, "admitted", 1),
    (None, None, "Admitted", 2),
)


def test_current_inpatients_filters_by_status_with_three_month_lookback(result):
    assert sorted(
        (row[0], row[-1])
        for row in result("current_inpatients", admission=RECENT_STAYS)
    ) == [
        (2, 92),
        (3, -1),
    ]


def test_inpatients_with_room_filters_by_discharge_date_and_keeps_unmatched_rooms(
    result,
):
    actual = result(
        "inpatients_with_room",
        admission=RECENT_STAYS,
        room=rows("room_number ward", ("7", "ICU")),
    )
    assert sorted((row[0], *row[-3:]) for row in actual) == [
        (3, -1, None, None),
        (4, 1, "7", "ICU"),
    ]


def test_bed_occupancy_can_exceed_capacity_and_sorts_null_ward_last(result):
    rooms = rows("ward bed_count", (None, 1), ("ICU", 0), ("East", 5))
    assert result("bed_occupancy", admission=RECENT_STAYS, room=rooms) == [
        ("ICU", 2, 1),
        (None, 1, 2),
    ]


def test_unbilled_patients_ignores_invoice_status_and_null_patient_ids(result):
    patients = rows("first_name last_name", ("A", "B"), (None, "C"), (None, None))
    invoices = rows("patient_id status", (1, "Void"), (None, "Paid"))
    assert sorted(result("unbilled_patients", patient=patients, invoice=invoices)) == [
        (2, "C"),
        (3, ""),
    ]


def test_scorecard_treatment_attribution_prefers_admission_over_appointment(result):
    treatments = [
        (1, 1, "1", "2025-02-01"),
        (2, 1, "2", "2025-01-31 23:59"),
        (None, 1, None, "2025-01-02"),
        (1, 1, "8", None),
    ]
    actual = result(
        "department_monthly_scorecard",
        master_list=rows("kind", "department", "department"),
        doctor=rows("dept_id", 1, 2, 99),
        appointment=rows(
            "doctor_id appt_datetime status",
            (1, "2025-01-01", "No-Show"),
            (1, "2025-01-05", "No Show"),
        ),
        admission=rows(
            "doctor_id admit_date", (2, None), (None, "2025-01-01"), (3, "2025-01-01")
        ),
        treatment=rows(
            "admission_id appointment_id unit_cost performed_on", *treatments
        ),
        prescription=rows("doctor_id start_date", (2, "2025-02-28")),
        lab_result=rows("ordered_by sample_taken", (1, "2025-01-09")),
    )
    assert sorted(actual) == [
        (1, date(2025, 1, 1), 2, 1, 0, 0, 1, 2),
        (2, date(2025, 2, 1), 0, 0, 0, 1, 0, 1),
    ]


def test_patient_flow_skips_cancelled_visits_and_null_departments(result):
    visits = [
        (1, "01 23:00", "Completed"),
        (2, "02", "Cancelled"),
        (3, "02", "Completed"),
        *[(2, "04", "Completed")] * 2,
    ]
    appointments = [
        (7, doctor_id, f"2025-01-{time}", status) for doctor_id, time, status in visits
    ]
    actual = result(
        "department_patient_flow",
        doctor=rows("dept_id", 10, 20, None),
        appointment=rows("patient_id doctor_id appt_datetime status", *appointments),
    )
    assert sorted(actual) == [(10, 20, 1, 1, 3.0), (20, 20, 1, 1, 0.0)]


def test_lab_results_preserve_raw_values_and_truncate_timestamps_to_dates(result):
    lab_results = rows(
        "patient_id sample_taken result_value",
        (1, "2025-01-01 23:59", " 4,7"),
        (9, None, "1"),
        (None, None, "1"),
    )
    actual = result(
        "patient_lab_results", patient=rows("first_name", "A"), lab_result=lab_results
    )
    assert actual == [(1, None, 1, None, date(2025, 1, 1), " 4,7", None, None)]


def test_new_patients_are_counted_in_month_of_first_appointment_or_admission(result):
    actual = result(
        "monthly_new_patients",
        appointment=rows(
            "patient_id appt_datetime",
            (1, "2025-02-01"),
            (2, "2025-12-31"),
            (3, None),
            (None, "2024-01-01"),
        ),
        admission=rows("patient_id admit_date", (1, "2025-01-31 23:59:59"), (2, None)),
    )
    assert sorted(actual) == [(date(2025, 1, 1), 1), (date(2025, 12, 1), 1)]


def test_top_medications_groups_and_breaks_ties_by_id_not_name(result):
    catalogue = rows("kind entry_name", *[("medication", "Same")] * 28)
    actual = result(
        "top_medications",
        master_list=catalogue,
        prescription=rows("med_id", *range(2, 29), 28, None, 99, 99, 99),
    )
    assert actual == [
        (28, "Same", 2),
        *((med_id, "Same", 1) for med_id in range(2, 26)),
    ]


def test_average_prescriptions_includes_only_registered_patients_with_prescriptions(
    result,
):
    prescriptions = rows("patient_id", 1, 1, 2, 99, None)
    assert result(
        "average_prescriptions",
        patient=rows("patient_id", 1, 2, 3),
        prescription=prescriptions,
    ) == [(1.5,)]
    assert result("average_prescriptions", prescription=prescriptions) == [(None,)]


def test_line_values_round_half_away_from_zero_and_sort_nulls_last(result):
    lines = [
        ("a", 1, "0.01"),
        ("a", 0, "9"),
        ("a", None, "9"),
        (None, 1, "0.01"),
        ("b", -1, "0.01"),
        ("b", 1, "0"),
        ("c", 1, None),
    ]
    cent = Decimal("0.01")
    actual = result(
        "top_line_values", invoice_line=rows("item_desc quantity unit_price", *lines)
    )
    assert actual == [("a", cent), (None, cent), ("b", -cent), ("c", None)]


def test_catalogue_scan_filters_by_exact_kind_and_uses_declared_column_names(
    spark, extracts
):
    source = extracts(
        master_list=rows(
            "kind entry_name dept_floor",
            ("department", None, "2"),
            ("Department", "x", "3"),
        )
    )
    departments = QUERIES["scan_table"](spark, source, table="department")
    assert (departments.columns, collect_rows(departments)) == (
        ["dept_id", "name", "floor", "phone_ext"],
        [(1, None, "2", None)],
    )


def test_plausibility_check_allows_equal_dates_and_unpaid_credit_notes(result):
    actual = result(
        "check_plausibility",
        patient=rows("dob", "2025-06-15", "2025-06-16", None),
        prescription=rows(
            "start_date end_date", ("2025-01-01", "2025-01-01"), ("2025-01-01", None)
        ),
        invoice=rows(
            "total_amount paid_amount",
            ("5", "5"),
            ("5", "5.01"),
            ("-5", "0"),
            ("-5", "1"),
            (None, "1"),
        ),
    )
    assert {rule: violations for _, _, rule, violations in actual if violations} == {
        "in_the_future": 1,
        "above_total": 2,
    }


def test_duplicate_detection_handles_hash_collisions(result):
    # Spark's hash function skips nulls, so all these rows hash to the same value.
    appointments = rows(
        "patient_id doctor_id", (5, None), (None, 5), (5, None), (5, None)
    )
    actual = result(
        "double_entries", appointment=appointments, admission=rows("patient_id", 5)
    )
    assert actual == [("appointment", 1, 4, 3)]


def test_change_feed_merge_reports_row_counts_and_deduplicates_malformed_changes(
    result,
):
    changes = [
        (1, "D", "1"),
        (2, "D", "9"),
        (3, "U", "3"),
        (4, "I", "2"),
        (6, "I", "4"),
        (5, "D", "4"),
        *[(7, "I", "x")] * 2,
    ]
    feed = [
        (change_id, "room", op, [key, None, None, None, None])
        for change_id, op, key in changes
    ]
    actual = result(
        "merge_change_feed",
        room=rows("room_id", 1, 2),
        change_feed=rows("change_id target_table op row_values", *feed),
    )
    assert [row for row in actual if any(row[1:])] == [("room", 2, 3, 1)]


def test_daily_appointments_group_by_calendar_day_and_match_status_exactly(result):
    appointments = [
        (1, "2025-01-01", "Cancelled"),
        (1, "2025-01-01 23:59:59", "Canceled"),
        (1, "2025-01-02", "No-Show"),
    ]
    actual = result(
        "stream_department_daily_appointments",
        master_list=rows("kind", "department"),
        doctor=rows("dept_id", 1, 99),
        appointment=rows(
            "doctor_id appt_datetime status",
            *appointments,
            (1, None, None),
            (2, "2025-01-01", None),
        ),
    )
    assert sorted(actual) == [
        (1, date(2025, 1, 1), 2, 1, 0),
        (1, date(2025, 1, 2), 1, 0, 1),
    ]


def test_readmission_rates_count_every_discharge_followed_by_readmission(result):
    duplicates = [(1, "01-01", "01-02"), (1, "01-01", "01-02"), (1, "01-10", None)]
    overlapping = [(2, "02-01", "02-09"), (2, "02-03", "02-05"), (2, "02-09", None)]
    outside_window = [(3, "03-01", "03-01"), (3, "03-01", "03-01"), (3, "03-31", None)]
    stays = [
        (1, patient_id, f"2025-{start}", end and f"2025-{end}")
        for patient_id, start, end in duplicates + overlapping + outside_window
    ]
    actual = result(
        "readmission_rates",
        master_list=rows("kind", "department"),
        doctor=rows("dept_id", 1),
        admission=rows("doctor_id patient_id admit_date discharge_date", *stays),
    )
    assert [(month.month, *counts) for _, month, *counts in sorted(actual)] == [
        (1, 2, 2, 1.0),
        (2, 2, 2, 1.0),
        (3, 2, 0, 0.0),
    ]


def test_adherence_excludes_patients_with_only_one_distinct_prescription(result):
    intervals = [(1, 1, 4), (1, 1, 4), (2, 1, 2), (2, 1, 2), (2, 7, 8)]
    prescriptions = [
        (patient_id, 1, date(2025, 1, start), date(2025, 1, end))
        for patient_id, start, end in intervals
    ]
    actual = result(
        "medication_adherence",
        master_list=rows("kind", "medication"),
        prescription=rows("patient_id med_id start_date end_date", *prescriptions),
    )
    assert actual == [(1, None, 1, 0, 0.5)]


def test_concurrent_medication_days_include_both_endpoints_without_double_counting(
    result,
):
    prescriptions = [
        (1, 1, "2025-06-01", "2025-06-15"),
        (1, 1, "2025-06-10", "2025-06-15"),
        (1, 2, "2025-06-15", "9999-12-31"),
    ]
    prescriptions += [
        (1, 3, "2025-06-16", "2025-06-17"),
        (2, 2, "2024-01-01", "2024-12-31"),
        (2, 1, "2024-01-01", "2024-12-31"),
    ]
    prescriptions += [
        (2, 3, "2024-02-02", "2024-02-01"),
        (None, 1, "2024-01-01", "2024-01-02"),
        (None, 2, "2024-01-01", "2024-01-02"),
    ]
    actual = result(
        "concurrent_medications",
        prescription=rows("patient_id med_id start_date end_date", *prescriptions),
    )
    assert sorted(actual) == [(1, 2, 2, 1 + 366, 1), (2, 3, 1, 2, 0)]
