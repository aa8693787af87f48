"""Test row history, patient merges, streaming master IDs and treatment bundles against brute-force references."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from tests.brute_force import master_patient_ids
from tests.building import add_extract_file, read_extract, rows
from tests.comparing import assert_same_rows, collect_rows
from tests.stopping import stopped_while_writing
from wardlens.jobs.feed import conform_change_feed
from wardlens.jobs.history import build_row_history
from wardlens.jobs.merge_patients import merge_duplicate_patients
from wardlens.plans.treatments import treatment_bundles
from wardlens.settings import BATCHES_PER_COMPACTION, HOT_GROUP_ROWS, BLOOM_FILTER_SLOTS
from wardlens.sources.folders import Folder
from wardlens.sources.outputs import PublishedTables
from wardlens.sources.schema import CDC_TABLES, PATIENT
from wardlens.streaming.live_table import MergeOnReadTable
from wardlens.streaming.registrations import stream_patient_identity
from wardlens.streaming.runner import TriggerConfig


def replay_changes(
    snapshot: list[dict], changes: list[tuple], change_times: dict
) -> list[tuple]:
    versions_by_key = defaultdict(list)
    initial_inserts = [(None, "I", *row.values()) for row in snapshot]
    for change_id, op, *values in [
        *initial_inserts,
        *sorted(changes, key=lambda change: change[0]),
    ]:
        versions = versions_by_key[values[0]]
        current = versions[-1] if versions and versions[-1]["to"] is None else None
        if op != "D" and current and current["values"] == values:
            continue
        if current:
            current["to"] = change_id
        if op != "D":
            versions.append({"values": values, "from": change_id, "to": None})
    return [
        (
            *version["values"],
            version_no,
            version["from"],
            version["to"],
            change_times.get(version["from"]),
            change_times.get(version["to"]),
        )
        for versions in versions_by_key.values()
        for version_no, version in enumerate(versions, 1)
    ]


def test_history_matches_cdc_replay_including_hot_keys(spark, configure, odd, tmp_path):
    configure({HOT_GROUP_ROWS.key: 5})
    versions_df = build_row_history(spark, odd, tmp_path / "history")
    conform_change_feed(spark, odd, tmp_path / "typed")
    history = PublishedTables(spark, tmp_path / "history")
    conformed = PublishedTables(spark, tmp_path / "typed")
    change_times = {
        change["change_id"]: change["changed_at"]
        for change in read_extract(odd, "change_feed")
    }
    expected = {
        name: replay_changes(
            read_extract(odd, name), collect_rows(conformed[name]), change_times
        )
        for name in CDC_TABLES
    }
    for name in CDC_TABLES:
        assert_same_rows(collect_rows(history[f"{name}_history"]), expected[name])
    assert_same_rows(
        collect_rows(versions_df),
        [(name, row[0], *row[-5:]) for name in CDC_TABLES for row in expected[name]],
    )
    assert_same_rows(
        collect_rows(history["quarantine"]), collect_rows(conformed["quarantine"])
    )


def test_history_skips_noop_changes_and_is_idempotent_on_restart(
    spark, extracts, tmp_path
):
    changes = [
        ("U", " 02 "),
        ("D", "2"),
        ("D", "2"),
        ("I", "2"),
        ("I", "+2"),
        ("U", ""),
    ]
    feed = [
        ("room", op, datetime(2025, 7, day), ["1", None, None, beds, None])
        for day, (op, beds) in enumerate(changes, 1)
    ]
    source = extracts(
        room=rows("bed_count", 2),
        change_feed=rows("target_table op changed_at row_values", *feed),
    )
    with stopped_while_writing("/doctor_history/v"):
        build_row_history(spark, source, tmp_path / "out")
    assert sorted(collect_rows(build_row_history(spark, source, tmp_path / "out"))) == [
        ("room", 1, 1, None, 2, None, datetime(2025, 7, 2)),
        ("room", 1, 2, 4, 6, datetime(2025, 7, 4), datetime(2025, 7, 6)),
        ("room", 1, 3, 6, None, datetime(2025, 7, 6), None),
    ]


def test_history_preserves_unchanged_rows_with_null_or_duplicate_keys(
    spark, configure, extracts, tmp_path
):
    # Deletes of nonexistent rooms saturate the single-slot Bloom filter, so every stored row passes it.
    configure({BLOOM_FILTER_SLOTS.key: 1})
    changes = [("U", 2), *(("D", key) for key in range(100, 400))]
    feed = [("room", op, [str(key), None, "ICU", None, None]) for op, key in changes]
    source = extracts(
        room=rows("room_id", None, None, 1, 1, 2, 2),
        change_feed=rows(
            "target_table op row_values", *feed, (None, None, None), ("", "U", [])
        ),
    )
    versions_df = build_row_history(spark, source, tmp_path / "out").select(
        "row_id", "version_no", "to_change_id"
    )
    assert_same_rows(
        collect_rows(versions_df),
        [*[(None, 1, None), (1, 1, None)] * 2, (2, 1, 1), (2, 2, None)],
    )
    assert_same_rows(
        collect_rows(
            PublishedTables(spark, tmp_path / "out")["quarantine"].select(
                "target_table"
            )
        ),
        [(None,), ("",)],
    )


def test_history_of_empty_tables_is_empty(spark, empty):
    assert build_row_history(spark, empty).isEmpty()


def test_patient_merge_reassigns_events_and_publishes_atomically(spark, odd, tmp_path):
    with stopped_while_writing("/invoice/v"):
        merge_duplicate_patients(spark, odd, tmp_path)
    with pytest.raises(FileNotFoundError):
        PublishedTables(spark, tmp_path)
    summary_df = merge_duplicate_patients(spark, odd, tmp_path)
    published = PublishedTables(spark, tmp_path)

    patients = sorted(
        read_extract(odd, "patient"), key=lambda patient: patient["patient_id"]
    )
    master_ids = master_patient_ids(patients)
    event_counts = Counter()
    reassigned_counts = Counter()
    assert dict(collect_rows(published["patient_id_map"])) == master_ids
    for name in ("appointment", "admission", "prescription", "lab_result", "invoice"):
        original_rows = read_extract(odd, name)
        remapped_rows = [
            {**row, "patient_id": master_ids.get(row["patient_id"], row["patient_id"])}
            for row in original_rows
        ]
        assert_same_rows(
            collect_rows(published[name]),
            [tuple(row.values()) for row in remapped_rows],
        )
        event_counts.update(row["patient_id"] for row in remapped_rows)
        reassigned_counts.update(
            new["patient_id"]
            for old, new in zip(original_rows, remapped_rows)
            if old != new
        )

    golden_records = defaultdict(lambda: dict.fromkeys(PATIENT.columns[1:]))
    cluster_sizes = Counter(master_ids.values())
    for patient in patients:
        golden_records[master_ids[patient.pop("patient_id")]].update(
            {name: value for name, value in patient.items() if value is not None}
        )
    assert_same_rows(
        collect_rows(summary_df),
        [
            (
                key,
                *row.values(),
                cluster_sizes[key],
                event_counts[key],
                reassigned_counts[key],
            )
            for key, row in golden_records.items()
        ],
    )


def expected_patient_clusters(source: str) -> list[tuple]:
    patients_by_id = {
        patient["patient_id"]: patient for patient in read_extract(source, "patient")
    }
    for change in sorted(
        read_extract(source, "registration_feed"),
        key=lambda change: change["change_id"],
    ):
        if change["op"] == "D":
            patients_by_id.pop(change["patient_id"], None)
        elif change["op"] in ("I", "U") and change["patient_id"] is not None:
            patients_by_id[change["patient_id"]] = change
    master_ids = master_patient_ids(list(patients_by_id.values()))
    cluster_sizes = Counter(master_ids.values())
    return [
        (patient_id, master_id, cluster_sizes[master_id])
        for patient_id, master_id in master_ids.items()
    ]


def test_streaming_master_ids_match_reference_on_sample_data(spark, small):
    assert_same_rows(
        collect_rows(stream_patient_identity(spark, small)),
        expected_patient_clusters(small),
    )


def test_clusters_merge_and_split_regardless_of_arrival_order(
    spark, configure, extracts, odd_rows, tmp_path
):
    configure({BATCHES_PER_COMPACTION.key: 2})
    choice = random.Random(5).choice
    patients = odd_rows["patient"]
    changes = [
        {
            "change_id": change_id,
            "op": choice(["I", "U", "U", "D"] * 8 + ["u", None]),
            "patient_id": choice(
                [
                    *(patient["patient_id"] for patient in patients[:40]),
                    *range(5000, 5020),
                    None,
                ]
            ),
            **{
                name: choice(patients)[name]
                for name in ("first_name", "last_name", "dob", "phone", "email")
            },
        }
        for change_id in range(150)
    ]
    batches = [[choice(changes) for _ in range(size)] for size in (70, 70, 20)]
    source = extracts(patient=patients, registration_feed=batches[0])
    for batch in batches[1:]:
        add_extract_file(source, "registration_feed", batch)

    with stopped_while_writing("registrations/changes/v00000003"):
        stream_patient_identity(
            spark, source, tmp_path / "out", pace=TriggerConfig(files_per_batch=1)
        )
    assert_same_rows(
        collect_rows(stream_patient_identity(spark, source, tmp_path / "out")),
        expected_patient_clusters(source),
    )
    feed_rows = itertools.chain(*batches)
    invalid_ids = {
        (row["change_id"],)
        for row in feed_rows
        if row["patient_id"] is None or row["op"] in ("u", None)
    }
    quarantine_df = MergeOnReadTable(
        Folder(spark, tmp_path / "out/quarantine"), ["change_id"]
    ).read()
    assert sorted(collect_rows(quarantine_df.select("change_id"))) == sorted(
        invalid_ids
    )


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_treatment_bundles_match_brute_force_frequent_itemsets(spark, request, tables):
    source = request.getfixturevalue(tables)
    stays_by_item = defaultdict(set)
    admission_ids = {stay["admission_id"] for stay in read_extract(source, "admission")}
    for treatment in read_extract(source, "treatment"):
        if (
            treatment["admission_id"] in admission_ids
            and treatment["description"] is not None
        ):
            stays_by_item[treatment["description"]].add(treatment["admission_id"])
    treated_stays = set().union(*stays_by_item.values())

    def extend_itemset(itemset: list[str], stays: set):
        for item in sorted(stays_by_item):
            if (not itemset or item > itemset[-1]) and len(
                shared_stays := stays & stays_by_item[item]
            ) >= max(5, len(treated_stays) / 1000):
                yield [*itemset, item], len(shared_stays) / len(treated_stays), len(
                    shared_stays
                )
                yield from extend_itemset([*itemset, item], shared_stays)

    expected = [
        (
            itemset,
            num_stays,
            support,
            support
            / math.prod(
                len(stays_by_item[item]) / len(treated_stays) for item in itemset
            ),
        )
        for itemset, support, num_stays in extend_itemset([], treated_stays)
        if len(itemset) > 1
    ]
    assert expected
    assert_same_rows(collect_rows(treatment_bundles(spark, source)), expected)
