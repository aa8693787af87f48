"""Test the doctor, appointment and department reports against hand-computed results."""

from datetime import date
from decimal import Decimal

from tests.building import rows
from tests.comparing import collect_rows
from wardlens.plans import appointments, departments, doctors


def make_appointments(*doctor_ids, **columns):
    return [{"doctor_id": doctor_id, **columns} for doctor_id in doctor_ids]


def test_doctor_reports_format_null_last_name_differently(spark, extracts):
    source = extracts(doctor=rows("first_name", "A"))
    assert collect_rows(doctors.top_doctors(spark, source)) == [(1, "A ", 0)]
    assert collect_rows(doctors.doctor_cancellation_ratio(spark, source)) == [
        (1, "A", 0, 0, None)
    ]
    assert collect_rows(doctors.inactive_doctors(spark, source)) == [(1, None)]


def test_tied_doctors_share_rank_and_next_rank_is_skipped(spark, extracts):
    source = extracts(
        doctor=rows("dept_id", 1, 1, 1, 1, None, None),
        appointment=make_appointments(*[1] * 5, *[2] * 5, *[3] * 3, 5, 6, 6),
    )
    ranks_df = doctors.doctor_rank_in_department(spark, source).select(
        "doctor_id", "dc_rank"
    )
    assert sorted(collect_rows(ranks_df)) == [(1, 1), (2, 1), (3, 3), (5, 2), (6, 1)]


def test_satisfaction_rank_orders_by_cancellation_ratio_then_completed_count(
    spark, extracts
):
    source = extracts(
        doctor=rows("doctor_id", 1, 2, 3, 4, 5, 6),
        appointment=make_appointments(1, 2, 2, 3, 4, status="Completed")
        + make_appointments(1, 2, 2, 3, 5, status="Cancelled"),
    )
    ranks_df = doctors.doctor_satisfaction_rank(spark, source).select(
        "cancellation_ratio", "satisfaction_rank"
    )
    assert collect_rows(ranks_df) == [
        (1.0, 3),
        (1.0, 2),
        (1.0, 3),
        (0.0, 1),
        (None, 5),
        (None, 5),
    ]


def test_future_appointments_count_toward_no_show_rate_but_not_recent_ranking(
    spark, extracts
):
    visits = [
        (1, "2024-12-14 23:59", "No-Show"),
        (1, "2024-12-15", "No-Show"),
        (1, "2025-06-16", "Scheduled"),
    ]
    source = extracts(
        doctor=rows("doctor_id", 1),
        appointment=rows("doctor_id appt_datetime status", *visits),
    )
    assert collect_rows(doctors.doctor_no_show_rate(spark, source)) == [
        (1, None, 1, 2, 0.5)
    ]
    assert collect_rows(doctors.top_doctors_recent(spark, source)) == [(1, " ", 1)]


def test_recent_appointments_list_patients_newest_first(spark, extracts):
    visits = [(1, patient, f"2025-01-0{patient}") for patient in range(1, 7)] + [
        (3, None, None),
        (3, 9, "2025-01-01"),
    ]
    source = extracts(
        doctor=rows("doctor_id", 1, 2, 3),
        appointment=rows("doctor_id patient_id appt_datetime", *visits),
    )
    assert [
        row[2]
        for row in collect_rows(doctors.doctor_recent_appointments(spark, source))
    ] == ["6,5,4,3,2", None, "9"]
    latest_df = doctors.doctor_recent_appointments(spark, source, appointments=1)
    assert [row[2] for row in collect_rows(latest_df)] == ["6", None, None]


def test_upcoming_and_future_appointments_split_at_day_30(spark, extracts):
    times = [
        "2025-06-15 00:00",
        "2025-07-14 23:59",
        "2025-07-14 23:59",
        "2025-07-15 00:00",
    ]
    source = extracts(
        appointment=rows("patient_id appt_datetime", *[(1, time) for time in times])
    )
    assert [
        row[1]
        for row in collect_rows(
            appointments.upcoming_appointment_per_patient(spark, source)
        )
    ] == [3]
    assert [
        row[1] for row in collect_rows(appointments.future_appointments(spark, source))
    ] == [4]


def test_appointment_gaps_use_calendar_days(spark, extracts):
    times = [
        "2025-03-01 08:00",
        "2025-03-01 09:00",
        "2025-03-08 23:00",
        "2025-03-16 01:00",
    ]
    visits = [(1, time) for time in times]
    source = extracts(
        doctor=rows("doctor_id", 1),
        appointment=rows("doctor_id appt_datetime", *visits),
    )
    assert collect_rows(appointments.appointment_gaps(spark, source)) == [
        (1, None, date(2025, 3, 8), date(2025, 3, 16), 8)
    ]
    assert [
        row[4]
        for row in collect_rows(
            appointments.appointment_gaps(spark, source, over_days=0)
        )
    ] == [7, 8]
    assert collect_rows(appointments.average_appointment_gap(spark, source)) == [
        (1, None, Decimal("5.0"))
    ]


def test_time_slot_includes_entire_last_hour(spark, extracts):
    times = ["2025-01-01 06:59", "2025-01-01 12:59", "2025-01-01 18:59", None]
    source = extracts(appointment=rows("appt_datetime", *times))
    slot_counts = dict(collect_rows(appointments.appointment_time_slots(spark, source)))
    assert slot_counts == {"12AM-6AM": 1, "7AM-12PM": 1, "1PM-6PM": 1, "7PM-12AM": 1}


def test_length_of_stay_uses_wall_clock_time_across_dst(spark, extracts):
    stays = [
        (1, "2025-03-08 00:00", "2025-03-09 12:00"),
        (1, "2025-06-14 12:00", None),
        (1, None, "2025-01-01"),
    ]
    source = extracts(
        master_list=rows("kind entry_name", ("department", "Surgery")),
        doctor=rows("dept_id", 1),
        admission=rows("doctor_id admit_date discharge_date", *stays),
    )
    assert collect_rows(departments.length_of_stay_by_department(spark, source)) == [
        (1, "Surgery", 1.0)
    ]


def test_daily_pivot_fills_zeros_and_omits_departments_without_any_appointments(
    spark, extracts
):
    source = extracts(
        master_list=rows("kind", "department", "department", "department"),
        doctor=rows("dept_id", 1, 2, 3),
        appointment=rows(
            "doctor_id appt_datetime",
            (1, "2025-06-09"),
            (1, "2025-06-15 23:59"),
            (2, "2025-06-08 23:59"),
        ),
    )
    assert collect_rows(departments.department_daily_pivot(spark, source)) == [
        (1, None, 1, 0, 0, 0, 0, 0, 1, 2),
        (2, None, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_doctor_without_appointments_is_inactive_not_underused(spark, extracts):
    source = extracts(
        doctor=rows("doctor_id", 1, 2, 3),
        appointment=make_appointments(2, 3, 3, appt_datetime="2024-12-31 23:59"),
    )
    assert collect_rows(doctors.inactive_doctors(spark, source)) == [(1, None)]
    assert collect_rows(
        doctors.underused_doctors(spark, source, max_appointments=1)
    ) == [(2, None, 2024, 1)]
    assert (
        collect_rows(doctors.underused_doctors(spark, source, max_appointments=0)) == []
    )
