"""Test sketch-based estimates against exact counts and percentiles."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.building import read_extract, rows
from tests.comparing import collect_rows
from wardlens.plans.estimates import (
    approx_distinct_patients,
    approx_rolling_active_patients,
    approx_wait_percentiles,
)


@pytest.fixture(params=["medium", "odd"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_close(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(2, 0.03 * exact)


def test_approx_distinct_patients_within_tolerance(spark, source):
    dept_by_doctor = {
        doctor["doctor_id"]: doctor["dept_id"]
        for doctor in read_extract(source, "doctor")
    }
    groups = defaultdict(list)
    for visit in read_extract(source, "appointment"):
        dept = dept_by_doctor.get(visit["doctor_id"])
        if None not in (dept, visit["patient_id"], visit["appt_datetime"]):
            month = visit["appt_datetime"].date().replace(day=1)
            grains = {
                "department_month": (dept, month),
                "department": (dept, None),
                "month": (None, month),
            }
            for grain, key in {**grains, "all": (None, None)}.items():
                groups[grain, *key].append(visit["patient_id"])

    result = collect_rows(approx_distinct_patients(spark, source))
    assert len(result) == len(groups)
    for *key, appointment_count, patient_count in result:
        assert appointment_count == len(groups[*key])
        assert_close(patient_count, len(set(groups[*key])))


def test_approx_rolling_active_patients_within_tolerance(spark, source):
    visits = [
        visit
        for visit in read_extract(source, "appointment")
        if visit["status"] == "Completed"
    ]
    patients_by_day = defaultdict(list)
    for encounter in visits + read_extract(source, "admission"):
        event_time = encounter.get("appt_datetime") or encounter.get("admit_date")
        if event_time and encounter["patient_id"] is not None:
            patients_by_day[event_time.date()].append(encounter["patient_id"])

    result = collect_rows(approx_rolling_active_patients(spark, source))
    assert sorted(row[:2] for row in result) == sorted(
        (day, len(patients)) for day, patients in patients_by_day.items()
    )
    for day, _, estimate in result:
        assert_close(
            estimate,
            len(
                set().union(
                    *[
                        patients_by_day[other]
                        for other in patients_by_day
                        if 0 <= (day - other).days < 90
                    ]
                )
            ),
        )


def test_rolling_window_boundary_is_exact(spark, extracts):
    days = [
        "2025-01-01",
        "2025-01-02",
        "2025-03-31",
        "2025-04-01",
        "2025-04-02",
        "2026-01-01",
    ]
    source = extracts(admission=rows("patient_id admit_date", *enumerate(days)))
    assert [
        row[2]
        for row in sorted(collect_rows(approx_rolling_active_patients(spark, source)))
    ] == [1, 2, 3, 3, 3, 1]
    assert {
        row[2]
        for row in collect_rows(approx_rolling_active_patients(spark, source, days=1))
    } == {1}


def test_approx_wait_percentiles_within_tolerance(spark, source):
    waits_by_doctor = defaultdict(list)
    for visit in read_extract(source, "appointment"):
        appt_time = visit["appt_datetime"]
        booked_at = visit["created_at"]
        if (
            None not in (visit["doctor_id"], appt_time, booked_at)
            and booked_at <= appt_time
        ):
            waits_by_doctor[visit["doctor_id"]].append(
                (appt_time - booked_at) // timedelta(minutes=1)
            )

    result = collect_rows(approx_wait_percentiles(spark, source))
    assert sorted(row[:2] for row in result) == sorted(
        (doctor, len(waits)) for doctor, waits in waits_by_doctor.items()
    )
    for doctor, count, *estimates in result:
        waits = sorted(waits_by_doctor[doctor])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in waits
            assert bisect_left(waits, estimate) <= (quantile + 0.002) * count + 1
            assert bisect_right(waits, estimate) >= (quantile - 0.002) * count - 1
