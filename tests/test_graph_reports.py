"""Test the graph reports against brute-force reference implementations."""

import itertools
from collections import Counter, defaultdict

import pytest

from tests.brute_force import exact_page_rank, master_patient_ids, root_and_depth
from tests.building import read_extract
from tests.comparing import assert_same_rows, collect_rows
from wardlens.plans.flow import doctor_referral_rank
from wardlens.plans.identity import patient_identity_clusters
from wardlens.plans.readmissions import readmission_chains
from wardlens.settings import HOT_GROUP_ROWS


@pytest.fixture(params=["small", "odd"])
def source(request, configure):
    if request.param == "odd":
        configure({HOT_GROUP_ROWS.key: 50})
    return request.getfixturevalue(request.param)


def group_records(records: list[dict], column: str) -> list[list[dict]]:
    groups = defaultdict(list)
    for record in records:
        groups[record[column]].append(record)
    groups.pop(None, None)
    return list(groups.values())


def test_identity_clusters_match_brute_force(spark, source):
    master_ids = master_patient_ids(read_extract(source, "patient"))
    cluster_sizes = Counter(master_ids.values())

    result_df = patient_identity_clusters(spark, source)
    assert result_df.dtypes == [
        ("patient_id", "bigint"),
        ("master_patient_id", "bigint"),
        ("cluster_size", "bigint"),
    ]
    assert_same_rows(
        collect_rows(result_df),
        [(key, master, cluster_sizes[master]) for key, master in master_ids.items()],
    )


def test_readmission_chains_match_brute_force(spark, source):
    stays = read_extract(source, "admission")
    parents = {}
    for patient_stays in group_records(
        [stay for stay in stays if stay["admit_date"]], "patient_id"
    ):
        for stay in patient_stays:
            admit_date = stay["admit_date"]
            prior_discharges = [
                (other["discharge_date"], other["admission_id"])
                for other in patient_stays
                if other["admit_date"] < admit_date
                and other["discharge_date"]
                and other["discharge_date"] <= admit_date
            ]
            if (
                prior_discharges
                and (admit_date.date() - max(prior_discharges)[0].date()).days < 30
            ):
                parents[stay["admission_id"]] = max(prior_discharges)[1]
    patient_by_admission = {stay["admission_id"]: stay["patient_id"] for stay in stays}
    chain_rows = [
        (key, patient, *root_and_depth(key, parents))
        for key, patient in patient_by_admission.items()
    ]
    chain_sizes = Counter(row[2] for row in chain_rows)

    result_df = readmission_chains(spark, source)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "int",
        "bigint",
    ]
    assert_same_rows(
        collect_rows(result_df), [(*row, chain_sizes[row[2]]) for row in chain_rows]
    )


def test_referral_rank_matches_exact_page_rank(spark, source):
    doctor_ids = [doctor["doctor_id"] for doctor in read_extract(source, "doctor")]
    visits = [
        visit
        for visit in read_extract(source, "appointment")
        if visit["status"] == "Completed"
        and visit["appt_datetime"]
        and visit["doctor_id"] in doctor_ids
    ]
    visits.sort(key=lambda visit: (visit["appt_datetime"], visit["appointment_id"]))
    edges = [
        (prev_visit["doctor_id"], next_visit["doctor_id"])
        for patient_visits in group_records(visits, "patient_id")
        for prev_visit, next_visit in itertools.pairwise(patient_visits)
        if prev_visit["doctor_id"] != next_visit["doctor_id"]
    ]
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)

    result = collect_rows(doctor_referral_rank(spark, source))
    assert_same_rows(
        [row[:3] for row in result],
        [(doctor, in_degree[doctor], out_degree[doctor]) for doctor in doctor_ids],
    )
    assert {row[0]: row[3] for row in result} == pytest.approx(
        exact_page_rank(doctor_ids, Counter(edges)), rel=1e-3
    )
