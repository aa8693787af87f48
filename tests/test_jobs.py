"""Test batch job outputs, reruns and recovery from interrupted writes."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import add_extract_file, rows
from tests.comparing import assert_matches_statement, assert_same_rows, collect_rows
from tests.stopping import stopped_while_writing
from wardlens.jobs.feed import (
    conform_change_feed,
    merge_appointment_changes,
    merge_change_feed,
)
from wardlens.jobs.load import load_tables
from wardlens.jobs.suite import run_report_suite
from wardlens.jobs.summary import patient_summary
from wardlens.quality.constraints import check_foreign_keys
from wardlens.sources.outputs import PublishedTables
from wardlens.sources.schema import CDC_TABLES, TABLE_SCHEMAS
from wardlens.sources.tables import MissingColumnsError, Tables
from wardlens.statements import duckdb_statements


def version_folders(table_dir: Path) -> list[str]:
    return sorted(path.name.partition("-")[0] for path in table_dir.iterdir())


def test_rejection_cascades_from_parent_to_child(spark, extracts, tmp_path):
    source = extracts(
        patient=rows("first_name", "😀" * 50, "x" * 50 + " "),
        invoice=rows(
            "patient_id status", (1, None), (2, None), (None, None), (99, "x" * 51)
        ),
        invoice_line=rows("invoice_id", 1, 2, 3, 4),
    )
    summary = {
        row[0]: row[1:]
        for row in collect_rows(load_tables(spark, source, tmp_path / "out"))
    }
    expected_counts = {
        "patient": (2, 1, 1, 0),
        "invoice": (4, 2, 1, 1),
        "invoice_line": (4, 2, 0, 2),
    }
    assert summary == dict.fromkeys(TABLE_SCHEMAS, (0, 0, 0, 0)) | expected_counts

    published = PublishedTables(spark, tmp_path / "out")
    rejected_df = published["invoice_quarantine"].select(
        "invoice_id", "rejected_as", "rejected_column"
    )
    assert sorted(collect_rows(rejected_df)) == [
        (2, "orphaned", "patient_id"),
        (4, "too_long", "status"),
    ]
    for name, schema in TABLE_SCHEMAS.items():
        assert published[name].dtypes == [
            (field.name, field.type) for field in schema.fields
        ]
    assert {row[3] for row in collect_rows(check_foreign_keys(spark, published))} == {0}


def test_interrupted_load_publishes_nothing_and_resumes_on_restart(
    spark, odd, tmp_path
):
    with stopped_while_writing("/admission/v"):
        load_tables(spark, odd, tmp_path)
    with pytest.raises(FileNotFoundError):
        PublishedTables(spark, tmp_path)

    assert_matches_statement(
        load_tables(spark, odd, tmp_path), duckdb_statements()["load_tables"], odd
    )
    assert version_folders(tmp_path / "patient") == ["v00000001"]


@pytest.mark.parametrize("job", [load_tables, merge_change_feed])
@pytest.mark.parametrize("position", [0, 1, 2])
def test_job_fails_when_column_is_missing_from_any_file(
    spark, extracts, tmp_path, job, position
):
    source = extracts(room=rows("room_id ward", (1, "ICU")))
    for room_id in (2, 3):
        add_extract_file(source, "room", rows("room_id ward", (room_id, "ICU")))
    path = sorted((Path(source) / "room.parquet").iterdir())[position]
    pq.write_table(pq.read_table(path).drop_columns("ward"), path)
    with pytest.raises(
        MissingColumnsError, match=f"room lacks the columns ward in .*{path.name}"
    ):
        job(spark, source, tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        PublishedTables(spark, tmp_path / "out")


def test_strict_mode_accepts_all_null_and_partition_columns(spark, tmp_path):
    path = add_extract_file(tmp_path, "room", rows("room_id ward", (1, "ICU")))
    pq.write_to_dataset(
        pq.read_table(path),
        tmp_path / "with space/room.parquet",
        partition_cols=["ward"],
    )
    assert collect_rows(
        Tables(spark, tmp_path / "with space", strict=True)["room"].select(
            "bed_count", "ward"
        )
    ) == [(None, "ICU")]


def test_load_fails_when_valid_row_shares_key_with_rejected_row(
    spark, extracts, tmp_path
):
    source = extracts(room=rows("room_id ward", (1, "ICU"), (1, "x" * 51)))
    with pytest.raises(ValueError, match="rows of room do not add up"):
        load_tables(spark, source, tmp_path / "out")


def test_suite_outputs_match_standalone_sql(spark, odd, tmp_path):
    row_counts = dict(collect_rows(run_report_suite(spark, odd, tmp_path)))
    published = PublishedTables(spark, tmp_path)
    statements = duckdb_statements()
    assert len(row_counts) == 42
    for name in row_counts:
        assert_matches_statement(
            published[name], f"SELECT * FROM ({statements[name]})", odd
        )


@pytest.fixture
def two_reports(spark, extracts, tmp_path):
    source = extracts(appointment=rows("appt_datetime", "2025-07-01", "2025-08-01"))

    def run_suite(**options) -> dict:
        report_names = ["appointment_time_slots", "future_appointments"]
        return dict(
            collect_rows(
                run_report_suite(
                    spark, source, tmp_path / "out", only=report_names, **options
                )
            )
        )

    return run_suite, source


def test_restarted_suite_computes_only_missing_reports(two_reports, tmp_path):
    run_suite, _ = two_reports
    with stopped_while_writing("/appointment_time_slots/v"):
        run_suite()
    assert run_suite() == {"appointment_time_slots": 1, "future_appointments": 1}
    assert version_folders(tmp_path / "out/future_appointments") == ["v00000001"]
    assert run_suite() == {"appointment_time_slots": 1, "future_appointments": 1}
    assert version_folders(tmp_path / "out/future_appointments") == [
        "v00000001",
        "v00000002",
    ]


def test_interrupted_suite_does_not_resume_when_as_of_date_or_inputs_change(
    two_reports,
):
    run_suite, source = two_reports
    with stopped_while_writing("/appointment_time_slots/v"):
        run_suite()
    assert run_suite(as_of=date(2025, 1, 1))["future_appointments"] == 2

    with stopped_while_writing("/appointment_time_slots/v"):
        run_suite()
    add_extract_file(
        source, "appointment", rows("appointment_id appt_datetime", (3, "2025-09-01"))
    )
    assert run_suite()["future_appointments"] == 2


def test_rerun_replaces_patient_summary(spark, extracts, tmp_path):
    for patient_id in (1, 2):
        patient_summary(
            spark, extracts(patient=rows("patient_id", patient_id)), tmp_path / "out"
        )
    assert collect_rows(
        PublishedTables(spark, tmp_path / "out")["patient_summary"]
    ) == [(2, None, 0, 0, 0, 0, 0, None, 0, 0)]


def test_conformed_changes_are_typed_and_deduplicated(spark, extracts, tmp_path):
    # The malformed values are synthetic.
    valid = (1, "room", "I", [" 007 ", " A ", None, "", "1.005"])
    invalid = (2, "room", "U", ["7", "A", "ICU", "n/a", "$1"])
    source = extracts(
        change_feed=rows(
            "change_id target_table op row_values", valid, valid, invalid, invalid
        )
    )
    for _ in range(2):
        validation_df = conform_change_feed(spark, source, tmp_path / "out")
    assert sorted(collect_rows(validation_df)) == [
        (1, "room", "ok", None),
        (2, "room", "bad_value", "bed_count"),
    ]

    published = PublishedTables(spark, tmp_path / "out")
    assert set(published) == {*CDC_TABLES, "quarantine", "verdicts"}
    assert collect_rows(published["room"]) == [
        (1, "I", 7, " A ", None, None, Decimal("1.01"))
    ]
    assert collect_rows(published["quarantine"]) == [
        (2, "room", "U", None, invalid[3], "bad_value", "bed_count")
    ]


def appointment_change(
    change_id: int, op: str, appointment_id: str, appt_datetime: str | None = None
) -> dict:
    values = [appointment_id, None, None, appt_datetime, None, None, None]
    return {
        "change_id": change_id,
        "target_table": "appointment",
        "op": op,
        "row_values": values,
    }


def test_merge_applies_latest_valid_change_and_keeps_previous_table_if_interrupted(
    spark, extracts, tmp_path
):
    output_dir = tmp_path / "out"
    base_rows = rows("status", "old", "old", "old")
    changes = [
        appointment_change(5, "U", "1", "2025-02-30 10:00:00"),
        appointment_change(4, "I", "1", "2025-02-01 10:00:00"),
        appointment_change(3, "D", "1"),
        appointment_change(2, "D", "2"),
        appointment_change(1, "U", "9"),
    ]
    previous_rows = collect_rows(
        merge_appointment_changes(spark, extracts(appointment=base_rows), output_dir)
    )
    source = extracts(appointment=base_rows, change_feed=changes * 2)
    with stopped_while_writing("/appointment/v"):
        merge_appointment_changes(spark, source, output_dir)
    assert_same_rows(
        collect_rows(PublishedTables(spark, output_dir)["appointment"]), previous_rows
    )

    merged_df = merge_appointment_changes(spark, source, output_dir)
    expected = [(1, datetime(2025, 2, 1, 10), None), (3, None, "old"), (9, None, None)]
    assert (
        sorted(
            collect_rows(merged_df.select("appointment_id", "appt_datetime", "status"))
        )
        == expected
    )
    quarantine_df = PublishedTables(spark, output_dir)["quarantine"]
    assert collect_rows(quarantine_df.select("change_id", "verdict")) == [
        (5, "bad_value")
    ]

    replay_source = {
        "appointment": merged_df,
        "change_feed": spark.read.parquet(f"{source}/change_feed.parquet"),
    }
    assert_same_rows(
        collect_rows(merge_appointment_changes(spark, replay_source, output_dir)),
        collect_rows(merged_df),
    )
