"""Test the patient reports against hand-computed results. All names and contact details are synthetic."""

from datetime import date, datetime

from tests.building import rows
from tests.comparing import collect_rows
from wardlens.plans import flow, identity, patients


def test_age_groups_include_upper_bound_and_treat_null_age_as_oldest(spark, extracts):
    birth_dates = [
        "2004-06-16",
        "2004-06-15",
        "1984-06-16",
        "1984-06-15",
        "1964-06-16",
        "1964-06-15",
        None,
    ]
    result = patients.patients_by_age_group(
        spark, extracts(patient=rows("dob", *birth_dates))
    )
    assert collect_rows(result) == [
        ("0-20 Yr", 1),
        ("20-40 Yr", 2),
        ("40-60 Yr", 2),
        ("61+ Yr", 2),
    ]


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark, extracts):
    source = extracts(patient=rows("dob", "2000-02-29"))
    assert collect_rows(
        patients.patients_by_age_group(spark, source, as_of=date(2021, 2, 28))
    ) == [("0-20 Yr", 1)]
    assert collect_rows(
        patients.patients_by_age_group(spark, source, as_of=date(2021, 3, 1))
    ) == [("20-40 Yr", 1)]


def test_year_boundary_is_included_in_frequent_visitors_but_not_doctors_seen(
    spark, extracts
):
    source = extracts(
        patient=rows("first_name", "Ana"),
        appointment=rows(
            "patient_id doctor_id appt_datetime", *[(1, 7, "2025-01-01 00:00")] * 3
        ),
    )
    assert collect_rows(patients.frequent_visitors(spark, source)) == [
        (1, "Ana", 3, 0, 3)
    ]
    assert collect_rows(patients.frequent_visitors(spark, source, min_visits=4)) == []
    assert collect_rows(patients.distinct_doctors_seen(spark, source)) == []
    assert collect_rows(
        patients.distinct_doctors_seen(spark, source, as_of=date(2026, 1, 1))
    ) == [(1, None, 1)]


def test_limit_returns_top_patients_by_distinct_doctor_count(spark, extracts):
    patient_doctor_pairs = [(1, None), (2, 7), (2, 8), (3, 7), (3, 7)]
    source = extracts(
        patient=rows("patient_id", 1, 2, 3),
        appointment=rows(
            "patient_id doctor_id appt_datetime",
            *[(*pair, "2024-05-01") for pair in patient_doctor_pairs]
        ),
    )
    assert collect_rows(patients.distinct_doctors_seen(spark, source, limit=2)) == [
        (2, None, 2),
        (3, None, 1),
    ]


def test_monthly_encounters_requires_both_types_and_sorts_by_month_then_year(
    spark, extracts
):
    source = extracts(
        appointment=rows(
            "appt_datetime",
            "2024-03-01",
            "2024-03-31 23:59",
            "2025-01-05",
            "2024-04-01",
            None,
        ),
        admission=rows("admit_date", "2024-03-15", "2025-01-06", "2024-05-01", None),
    )
    assert collect_rows(patients.monthly_encounters(spark, source)) == [
        ("01-2025", 2),
        ("03-2024", 3),
    ]


def test_risk_labels(spark, extracts):
    cases = [
        ("1960-06-15", 2),
        ("1960-06-15", 1),
        ("1995-01-01", 2),
        ("1980-06-15", 1),
        ("1980-06-16", 1),
    ]
    cases += [(None, 1), ("2027-06-14", 1), ("1945-01-01", 0)]
    source = extracts(
        patient=rows("dob", *[dob for dob, _ in cases]),
        admission=rows(
            "patient_id",
            *[
                key
                for key, (_, num_stays) in enumerate(cases, 1)
                for _ in range(num_stays)
            ]
        ),
    )
    expected_admitted = [
        (65, 2, "Very High"),
        (65, 1, "High"),
        (30, 2, "High"),
        (45, 1, "Medium"),
        (44, 1, "Normal"),
    ]
    expected_admitted += [(None, 1, "Normal"), (-1, 1, "Normal")]
    assert [
        row[2:]
        for row in sorted(collect_rows(patients.admitted_patient_risk(spark, source)))
    ] == expected_admitted
    all_patients = sorted(collect_rows(patients.all_patient_risk(spark, source)))
    assert [row[2:] for row in all_patients] == [*expected_admitted, (80, 0, "High")]


def test_timeline_breaks_ties_by_event_type_and_resolves_treatment_patient(
    spark, extracts
):
    day = "2025-01-01"
    source = extracts(
        patient=rows("patient_id", 1),
        appointment=rows("patient_id appt_datetime", (1, day), (1, None), (2, day)),
        admission=rows(
            "patient_id admit_date discharge_date",
            (1, day, day),
            (None, day, None),
            (2, day, None),
        ),
        treatment=rows(
            "admission_id appointment_id performed_on",
            (2, 1, day),
            (3, 1, day),
            (99, 2, day),
        ),
        lab_result=rows("patient_id sample_taken", (1, day)),
        prescription=rows("patient_id start_date", (1, day)),
    )
    events = [("appointment", 1), ("admission", 1), ("treatment", 1), ("treatment", 3)]
    events += [("lab_result", 1), ("prescription", 1), ("discharge", 1)]
    expected = [
        (1, seq_no, datetime(2025, 1, 1), *event)
        for seq_no, event in enumerate(events, 1)
    ]
    assert sorted(collect_rows(patients.patient_timeline(spark, source))) == expected


def test_duplicates_match_on_concatenated_name(spark, extracts):
    records = [
        ("A B", "C", "1990-01-01"),
        ("A", "B C", "1990-01-01"),
        ("a", "B C", "1990-01-01"),
    ]
    source = extracts(patient=rows("first_name last_name dob", *records))
    assert collect_rows(identity.duplicate_patients(spark, source)) == [
        ("A B C", date(1990, 1, 1), 2)
    ]


def test_near_duplicates_detect_typo_at_end_of_long_name(spark, extracts):
    prefix = "ab" * 2000
    names = [
        ("Ana", prefix + "x"),
        (" ANA ", prefix + "y"),
        ("Ana", prefix + "zz"),
        ("Ána", prefix + "x"),
    ]
    source = extracts(
        patient=rows(
            "first_name last_name dob", *[(*name, "1900-01-01") for name in names]
        )
    )
    pairs = collect_rows(identity.near_duplicate_patients(spark, source).drop("dob"))
    assert sorted(pairs) == [(1, 2, 1), (1, 4, 1)]


def test_near_duplicates_with_null_empty_and_repeated_values(spark, extracts):
    names = [
        (1, "Ann", "Lee"),
        (1, "Ann", "Lee"),
        (2, "Ann", "Lea"),
        (3, "Bo", "Ek"),
        (3, "Bo", "Ek"),
    ]
    names += [
        (4, "", ""),
        (5, " ", "X"),
        (6, None, "Lee"),
        (7, "Ann", None),
        (8, "Cy", "Oh"),
        (None, "Cy", "Ohm"),
    ]
    records = [
        *((*name, "1980-01-01") for name in names),
        (9, "Ann", "Lee", None),
        (10, "Ann", "Lee", None),
    ]
    source = extracts(patient=rows("patient_id first_name last_name dob", *records))
    pairs = collect_rows(identity.near_duplicate_patients(spark, source).drop("dob"))
    assert sorted(pairs) == [(1, 2, 1), (1, 2, 1), (4, 5, 1), (8, 8, 1)]


def test_identity_clusters_are_transitive_and_ignore_placeholders(spark, extracts):
    records = [
        ("Ana", "Bo", "+999-1", None, "1990-01-01"),
        ("Ana", "Li", " +999-1", "A@x.example", "1990-01-01"),
        ("Anna", "Li", None, "a@x.example", "1990-01-01"),
        ("ANNA", "li ", "+999-0000-000000", "", "1990-01-01"),
        ("", "Li", "+999-0000-000000", "", "1990-01-01"),
        ("", "Li", None, "+999-1", "1990-01-01"),
        ("Ana", "Bo", "+999-1", None, "1990-01-02"),
    ]
    source = extracts(patient=rows("first_name last_name phone email dob", *records))
    clusters = sorted(collect_rows(identity.patient_identity_clusters(spark, source)))
    assert clusters == [
        (1, 1, 4),
        (2, 1, 4),
        (3, 1, 4),
        (4, 1, 4),
        (5, 5, 1),
        (6, 6, 1),
        (7, 7, 1),
    ]


def test_retention_counts_each_patient_once_per_month(spark, extracts):
    visits = [
        (1, "2025-02-28"),
        (2, "2025-02-01"),
        (1, "2025-04-01"),
        (1, "2025-04-30"),
    ]
    source = extracts(
        appointment=rows(
            "status patient_id appt_datetime",
            *[("Completed", *visit) for visit in visits]
        )
    )
    cohort = date(2025, 2, 1)
    assert sorted(collect_rows(flow.patient_retention(spark, source))) == [
        (cohort, 0, 2, 1.0),
        (cohort, 2, 1, 0.5),
    ]
