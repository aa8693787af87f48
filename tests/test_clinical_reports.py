"""Test the bed, admission, treatment, prescription and lab reports against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.building import rows
from tests.comparing import collect_rows
from wardlens.plans import beds, labs, prescriptions, readmissions, treatments


def test_available_beds_for_empty_partial_full_and_over_capacity_rooms(spark, extracts):
    source = extracts(
        room=rows("ward bed_count", *[("ICU", 4)] * 4),
        admission=rows(
            "room_id status",
            *[(room, "Admitted") for room in [2, *[3] * 4, *[4] * 5, 99]],
        ),
    )
    assert collect_rows(beds.available_beds(spark, source)) == [(3,)]
    assert [
        row[3]
        for row in sorted(collect_rows(beds.available_beds_by_room(spark, source)))
    ] == [4, 3, 0, 0]
    assert collect_rows(beds.total_occupancy(spark, source)) == [(3, 10)]
    assert collect_rows(beds.available_beds(spark, source, ward="General")) == [(None,)]


def test_room_last_discharge_counts_calendar_days(spark, extracts):
    source = extracts(
        admission=rows(
            "room_id discharge_date status", (1, "2025-06-14 23:00", "Discharged")
        )
    )
    assert collect_rows(beds.room_last_discharge(spark, source))[0][2] == "1 days"


def test_ward_census_counts_inpatients_at_midnight(spark, extracts):
    stays = [
        ("2025-06-12", "2025-06-14"),
        ("2025-06-12 00:01", "2025-06-14 00:01"),
        ("2020-01-01", None),
    ]
    stays += [("2025-06-13 08:00", "2025-06-13 20:00"), ("2025-06-15", "2025-06-12")]
    source = extracts(
        room=rows("ward bed_count", (None, 2)),
        admission=rows(
            "room_id admit_date discharge_date", *[(1, *stay) for stay in stays]
        ),
    )
    census_df = beds.daily_ward_census(spark, source, since=date(2025, 6, 11)).orderBy(
        "census_date"
    )
    assert [row[2:] for row in collect_rows(census_df)] == [
        (1, 2, 0.5),
        (2, 2, 1.0),
        (3, 2, 1.5),
        (2, 2, 1.0),
        (1, 2, 0.5),
    ]


def test_readmission_reports_differ_on_overlaps_day_30_and_open_stays(spark, extracts):
    second_stays = {
        1: ("2025-01-09", "2025-03-01"),
        2: ("2025-02-08", "2025-03-01"),
        3: ("2025-02-09", "2025-03-01"),
    }
    second_stays[4] = ("2025-01-15", None)
    stays = [
        (key, *stay)
        for key, second in second_stays.items()
        for stay in (("2025-01-01", "2025-01-10 23:00"), second)
    ]
    source = extracts(
        patient=rows("patient_id", *second_stays),
        admission=rows("patient_id admit_date discharge_date", *stays),
    )
    assert [
        row[5] for row in collect_rows(readmissions.readmissions(spark, source))
    ] == [-1, 29]
    assert [
        row[5]
        for row in collect_rows(readmissions.readmissions_including_open(spark, source))
    ] == [29, 30, 5]


def test_duplicate_admissions_share_predecessor_and_highest_id_continues_chain(
    spark, extracts
):
    duplicate_stays = [("2025-01-10", "2025-01-10")] * 2
    stays = [
        ("2025-01-01", "2025-01-02"),
        *duplicate_stays,
        ("2025-01-20", None),
        ("2025-02-09", None),
    ]
    source = extracts(
        admission=rows(
            "patient_id admit_date discharge_date", *[(7, *stay) for stay in stays]
        )
    )
    chains = sorted(collect_rows(readmissions.readmission_chains(spark, source)))
    assert chains == [
        (1, 7, 1, 0, 4),
        (2, 7, 1, 1, 4),
        (3, 7, 1, 1, 4),
        (4, 7, 1, 2, 4),
        (5, 7, 5, 0, 1),
    ]


def test_admission_costs_handle_missing_treatments_and_null_prices(spark, extracts):
    source = extracts(
        patient=rows("patient_id", 1),
        admission=rows("patient_id", 1, 1, 1, 1),
        treatment=rows(
            "admission_id unit_cost",
            (1, "120.00"),
            (1, "-20.00"),
            (2, None),
            (99, "5.00"),
        ),
    )
    assert collect_rows(treatments.average_admission_cost(spark, source)) == [(25.0,)]
    assert [
        row[2:] for row in collect_rows(treatments.costliest_admissions(spark, source))
    ] == [(2, None), (1, 100)]
    assert [
        row[2:]
        for row in collect_rows(
            treatments.costliest_admission_per_patient(spark, source)
        )
    ] == [(1, 100)]


def test_single_treatment_can_match_all_terms_and_terms_match_literally(
    spark, extracts
):
    source = extracts(
        patient=rows("patient_id", 1),
        admission=rows("patient_id", 1, 1),
        treatment=rows(
            "admission_id description",
            (1, "x-ray guided SURGERY"),
            (2, "Chest X-Ray"),
            (2, "Chest X-Ray"),
        ),
    )
    assert collect_rows(treatments.complex_admissions(spark, source)) == [(1, 1, None)]
    assert (
        collect_rows(treatments.complex_admissions(spark, source, terms=["X_Ray"]))
        == []
    )
    assert collect_rows(treatments.common_treatments(spark, source, limit=1)) == [
        ("Chest X-Ray", 2)
    ]


def test_lab_cost_is_charged_to_every_stay_containing_sample_time(spark, extracts):
    stays = [
        ("2025-06-01 23:00", "2025-06-03 01:00"),
        ("2025-06-03 01:00", None),
        ("2025-06-05", "2025-06-01"),
    ]
    source = extracts(
        master_list=rows("kind test_cost", ("lab_test", "7.50")),
        room=rows("daily_charge", "100.00"),
        admission=rows(
            "patient_id room_id admit_date discharge_date",
            *[(1, 1, *stay) for stay in stays],
        ),
        lab_result=rows(
            "patient_id lab_test_id sample_taken",
            (1, 1, "2025-06-03 01:00"),
            (1, 1, "2025-06-15 00:01"),
        ),
        treatment=rows("admission_id unit_cost", (1, "40.00")),
    )
    assert sorted(collect_rows(treatments.admission_full_cost(spark, source))) == [
        (1, 2, 200, 40, Decimal("7.50"), Decimal("247.50")),
        (2, 12, 1200, 0, Decimal("7.50"), Decimal("1207.50")),
        (3, 0, 0, 0, 0, 0),
    ]


def test_prescription_is_active_on_end_date_but_not_with_null_end_date(spark, extracts):
    orders = [(1, 5, "2025-06-01", "2025-06-15"), (1, 6, "2025-06-01", None)]
    source = extracts(
        patient=rows("patient_id", 1),
        prescription=rows("patient_id med_id start_date end_date", *orders),
    )
    assert [
        row[2]
        for row in collect_rows(prescriptions.active_prescriptions(spark, source))
    ] == [5]


def test_adjacent_or_nested_orders_merge_into_one_episode(spark, extracts):
    intervals = [(1, 10), (2, 3), (11, 12), (14, 14), (20, 19)]
    orders = [
        (1, 5, date(2025, 1, start), date(2025, 1, end)) for start, end in intervals
    ]
    source = extracts(
        prescription=rows("patient_id med_id start_date end_date", *orders)
    )
    assert [
        row[4:]
        for row in sorted(
            collect_rows(prescriptions.medication_episodes(spark, source))
        )
    ] == [(12, 3), (1, 1)]
    assert [
        row[4:]
        for row in collect_rows(
            prescriptions.medication_episodes(spark, source, grace_days=1)
        )
    ] == [(14, 4)]


def test_frequent_lab_tests_threshold_is_inclusive(spark, extracts):
    source = extracts(
        master_list=rows("kind test_code", ("lab_test", "A"), ("lab_test", "B")),
        lab_result=rows("lab_test_id", *[1] * 999, *[2] * 1000),
    )
    assert collect_rows(labs.frequent_lab_tests(spark, source)) == [(2, "B", 1000)]
    assert collect_rows(labs.frequent_lab_tests(spark, source, min_orders=1001)) == []


def test_lab_reports_return_distinct_values_or_latest_result(spark, extracts):
    results = [
        ("5", "2025-01-03 10:00"),
        ("5", "2025-01-01"),
        ("7", "2025-01-03 09:00"),
        ("5.0", None),
    ]
    source = extracts(
        master_list=rows("kind test_code", ("lab_test", "LT-102")),
        patient=rows("patient_id", 1),
        lab_result=rows(
            "patient_id lab_test_id result_value result_date",
            *[(1, 1, *result) for result in results],
        ),
    )
    assert [row[4] for row in collect_rows(labs.results_for_test(spark, source))] == [
        "5.0",
        "5",
        "7",
    ]
    assert [
        row[4] for row in collect_rows(labs.latest_result_for_test(spark, source))
    ] == ["5"]
    assert [row[2] for row in collect_rows(labs.latest_lab_result(spark, source))] == [
        1
    ]


def test_adjacent_stays_do_not_overlap(spark, extracts):
    stays = [
        ("2025-01-01", "2025-01-10"),
        ("2025-01-02", "2025-01-03"),
        ("2025-01-05", "2025-01-06"),
    ]
    stays += [("2025-01-10", None), ("2025-06-01", "2025-06-02")]
    source = extracts(
        admission=rows(
            "patient_id admit_date discharge_date", *[(7, *stay) for stay in stays]
        )
    )
    overlaps_df = beds.overlapping_stays(spark, source).select(
        "admission_id", "running_admission_id"
    )
    assert sorted(collect_rows(overlaps_df)) == [(2, 1), (3, 1), (5, 4)]


def test_readmission_rate_excludes_discharges_with_incomplete_follow_up(
    spark, extracts
):
    stays = [
        (1, "2025-05-01", "2025-05-02"),
        (1, "2025-05-10", "2025-05-16"),
        (2, "2025-05-01", "2025-05-17"),
    ]
    source = extracts(
        master_list=rows("kind", "department"),
        doctor=rows("dept_id", 1),
        admission=rows(
            "doctor_id patient_id admit_date discharge_date",
            *[(1, *stay) for stay in stays],
        ),
    )
    assert collect_rows(readmissions.readmission_rates(spark, source)) == [
        (1, date(2025, 5, 1), 2, 1, 0.5)
    ]


def test_adherence_is_proportion_of_days_covered(spark, extracts):
    intervals = [(1, 1, 4), (1, 7, 10), (2, 1, 2), (2, 9, 10), (3, 1, 10)]
    orders = [
        (patient, 1, date(2025, 1, start), date(2025, 1, end))
        for patient, start, end in intervals
    ]
    source = extracts(
        master_list=rows("kind", "medication"),
        prescription=rows("patient_id med_id start_date end_date", *orders),
    )
    assert collect_rows(prescriptions.medication_adherence(spark, source)) == [
        (1, None, 2, 1, pytest.approx(0.6))
    ]


def test_lab_turnaround_uses_discrete_percentiles(spark, extracts):
    result_dates = [
        None,
        "2024-12-31",
        *[f"2025-01-01 {hour:02}:59" for hour in range(1, 11)],
    ]
    source = extracts(
        master_list=rows("kind", "lab_test"),
        lab_result=rows(
            "lab_test_id sample_taken result_date",
            *[(1, "2025-01-01", time) for time in result_dates],
        ),
    )
    assert collect_rows(labs.lab_turnaround(spark, source)) == [(1, None, 10, 5, 9)]
