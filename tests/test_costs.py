"""Test that reports, loads and streams scan, shuffle and write in proportion to the data they need."""

from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, nullif, when

from tests.building import rows, write_extracts
from tests.comparing import assert_same_rows, collect_rows
from tests.measuring import measured_writes, rows_scanned, rows_shuffled
from wardlens.catalog import QUERIES
from wardlens.jobs.history import build_row_history
from wardlens.jobs.load import load_tables
from wardlens.jobs.suite import run_report_suite
from wardlens.operators.sieve import BloomFilter
from wardlens.operators.spelling import find_pairs_within_one_edit
from wardlens.settings import BATCHES_PER_COMPACTION, BLOOM_FILTER_SLOTS
from wardlens.sources.folders import Folder
from wardlens.sources.outputs import PublishedTables, Run
from wardlens.sources.schema import CDC_TABLES
from wardlens.sources.scratch import materialize
from wardlens.streaming.live_table import MergeOnReadTable, as_changes
from wardlens.streaming.reach import quarter_patient_sort_order, lower_bound_filter

ROWS = 20_000
PAGE_ROW_LIMIT_KEY = "parquet.page.row.count.limit"


@pytest.fixture(scope="module")
def three_years(tmp_path_factory):
    events = [
        (1 + i, datetime(2023, 1, 1) + timedelta(i * 7 % 1096)) for i in range(ROWS)
    ]
    return write_extracts(
        tmp_path_factory.mktemp("years"),
        doctor=rows("doctor_id", 1),
        patient=rows("patient_id", *range(3, ROWS + 1)),
        appointment=rows(
            "doctor_id patient_id appt_datetime",
            *((1, *event) for event in [*events, events[-1]]),
        ),
        admission=rows(
            "status patient_id admit_date", *(("Admitted", *event) for event in events)
        ),
        invoice=rows("invoice_id patient_id", (123, 777)),
    )


@pytest.fixture(scope="module")
def loaded(spark, three_years, tmp_path_factory):
    """Return the published tables and the number of full rows shuffled to find rejected appointments."""
    session = spark.newSession()
    output_dir = tmp_path_factory.mktemp("loaded")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    session.conf.set(PAGE_ROW_LIMIT_KEY, "500")
    original_store, shuffle_counts = Run.store, []

    def measured_store(run, name, result):
        if name == "appointment_quarantine":
            shuffle_counts.append(rows_shuffled(result, "reason"))
        return original_store(run, name, result)

    with mock.patch.object(Run, "store", measured_store):
        load_tables(session, three_years, output_dir)
    return PublishedTables(spark, output_dir), shuffle_counts


def test_load_shuffles_full_rows_only_for_rejected_records(loaded):
    assert loaded[1] == [2]


def test_row_history_avoids_shuffling_unchanged_rows(
    spark, configure, extracts, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    changed_keys = range(1, ROWS, 100)
    updates = [
        ("room", "U", [str(key), None, "ICU", None, None]) for key in changed_keys
    ]
    source = extracts(
        room=rows("ward", *["General"] * ROWS),
        change_feed=rows("target_table op row_values", *updates),
    )
    original_store, shuffle_counts = Run.store, []

    def record_shuffle(df):
        shuffle_counts.append(rows_shuffled(df, "ward"))
        return df

    with (
        mock.patch.object(
            Run,
            "store",
            lambda run, name, result: original_store(run, name, record_shuffle(result)),
        ),
        mock.patch(
            "wardlens.jobs.history.materialize",
            lambda df: materialize(record_shuffle(df)),
        ),
    ):
        history_df = build_row_history(spark, source, tmp_path / "out")
    expected = [
        *((key, 1) for key in range(1, ROWS + 1)),
        *((key, 2) for key in changed_keys),
    ]
    assert_same_rows(collect_rows(history_df.select("row_id", "version_no")), expected)
    assert len(changed_keys) <= sum(shuffle_counts) < ROWS / 20


def test_row_history_scans_base_table_at_most_twice(spark, extracts):
    updates = [
        ("room", "U", [str(key), None, "ICU", None, None])
        for key in range(1, ROWS, 100)
    ]
    source = extracts(
        room=rows("ward", *["General"] * ROWS),
        change_feed=rows("target_table op row_values", *updates),
    )
    with measured_writes(lambda df: rows_scanned(df, "ward")) as scan_counts:
        build_row_history(spark, source)
    assert ROWS <= sum(scan_counts) < 2.1 * ROWS


def test_each_history_table_scans_only_its_own_changes_and_versions(spark, extracts):
    inserts = [
        (name, "I", [str(key), *[None] * (len(table.columns) - 1)])
        for key in range(ROWS // len(CDC_TABLES))
        for name, table in CDC_TABLES.items()
    ]
    source = extracts(change_feed=rows("target_table op row_values", *inserts))
    with measured_writes(
        lambda df: [rows_scanned(df, name) for name in ("verdict", "version_no")]
    ) as scan_counts:
        build_row_history(spark, source)
    changes_scanned, versions_scanned = map(sum, zip(*scan_counts))
    assert ROWS <= changes_scanned < 2 * ROWS and ROWS <= versions_scanned < 2 * ROWS


def test_row_history_samples_for_hot_keys_once_without_per_table_counts(spark, tiny):
    df_class = type(spark.range(0))
    with (
        mock.patch.object(
            df_class, "sample", autospec=True, side_effect=df_class.sample
        ) as sample_spy,
        mock.patch.object(
            df_class, "count", autospec=True, side_effect=df_class.count
        ) as count_spy,
    ):
        build_row_history(spark, tiny)
    assert (sample_spy.call_count, count_spy.call_count) == (1, 0)


def test_row_history_cleans_up_intermediate_tables(spark, tiny, tmp_path):
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    paths_before = set(checkpoint_dir.iterdir())
    build_row_history(spark, tiny, tmp_path)
    assert set(checkpoint_dir.iterdir()) == paths_before


@pytest.mark.parametrize(
    ("name", "column", "share"),
    [
        # The sort scans the selected months twice, once to sample for range partitioning.
        ("future_appointments", "appt_datetime", 2 * 6.2 / 36),
        ("upcoming_appointment_per_patient", "appt_datetime", 2.1 / 36),
        ("distinct_doctors_seen", "appt_datetime", 12.2 / 36),
        ("current_inpatients", "admit_date", 10.2 / 36),
        ("invoice_summary", "first_name", 0.05),
    ],
)
def test_report_on_published_tables_prunes_months_or_parquet_pages(
    spark, loaded, name, column, share
):
    published, _ = loaded
    result_df = QUERIES[name](spark, published)
    assert 0 < rows_scanned(result_df, column) <= share * ROWS
    unpruned = {
        table: published[table]
        for table in ("patient", "appointment", "admission", "invoice")
    }
    assert_same_rows(
        collect_rows(result_df), collect_rows(QUERIES[name](spark, unpruned))
    )


def test_suite_scans_only_months_required_by_report(spark, loaded, tmp_path):
    original_store, scan_counts = Run.store, {}

    def measured_store(run, name, result):
        scan_counts[name] = rows_scanned(result, "appt_datetime")
        return original_store(run, name, result)

    with mock.patch.object(Run, "store", measured_store):
        run_report_suite(spark, loaded[0], tmp_path, only=["distinct_doctors_seen"])
    assert 0 < scan_counts["distinct_doctors_seen"] <= 12.2 / 36 * ROWS


def test_suite_materializes_shared_aggregates_once_without_changing_results(
    spark, odd, tmp_path
):
    doctor_reports = [
        "top_doctors",
        "doctor_rank_in_department",
        "doctor_cancellation_ratio",
        "average_appointment_gap",
    ]
    report_names = [*doctor_reports, "average_admission_cost", "costliest_admissions"]
    with mock.patch(
        "wardlens.jobs.suite.materialize", wraps=materialize
    ) as materialize_spy:
        run_report_suite(spark, odd, tmp_path, only=report_names)
    assert materialize_spy.call_count == 2
    published = PublishedTables(spark, tmp_path)
    for name in report_names:
        assert_same_rows(
            collect_rows(published[name]), collect_rows(QUERIES[name](spark, odd))
        )


def test_standalone_report_prunes_unused_shared_aggregate_columns(spark, three_years):
    assert (
        rows_scanned(QUERIES["top_doctors"](spark, three_years), "appt_datetime") == 0
    )


def test_double_entries_shuffles_full_rows_only_for_duplicate_candidates(
    spark, three_years
):
    assert (
        0
        < rows_shuffled(QUERIES["double_entries"](spark, three_years), "reason")
        < ROWS / 100
    )


def test_unmatched_names_are_shuffled_once_without_their_variants(
    spark, configure, extracts
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    # Synthetic names at least two edits apart, plus one copy with a typo and one exact duplicate.
    patients = [
        (f"First{n}", f"Last{n}", date(1980, 1, 1) + timedelta(n % 500))
        for n in range(ROWS)
    ]
    patients += [("First0", "Lost0", date(1980, 1, 1)), patients[1]]
    source = extracts(patient=rows("first_name last_name dob", *patients))

    def count_shuffled_rows(df):
        return rows_shuffled(df, "text"), rows_shuffled(df, "variant")

    with measured_writes(count_shuffled_rows) as shuffle_counts:
        pairs_df = QUERIES["near_duplicate_patients"](spark, source)
    names_shuffled, variants_shuffled = map(
        sum, zip(*shuffle_counts, count_shuffled_rows(pairs_df))
    )
    assert_same_rows(
        collect_rows(pairs_df.drop("dob")), [(1, ROWS + 1, 1), (2, ROWS + 2, 0)]
    )
    assert ROWS <= names_shuffled < 1.01 * ROWS and 0 < variants_shuffled < 100


def test_skewed_block_is_not_shuffled_to_single_task(spark):
    # Year 0 is valid in Spark but out of range for Python dates.
    block_expr = "IF(id % 2 = 0, DATE '0000-01-01', date_add('1980-01-01', int(id % 500))) AS block"
    texts_df = spark.range(ROWS).selectExpr("id", block_expr, "md5(string(id)) AS text")
    with measured_writes(
        lambda df: rows_shuffled(df.select("id"), "block")
    ) as shuffle_counts:
        assert find_pairs_within_one_edit(texts_df).isEmpty()
    assert shuffle_counts == [ROWS / 2]


@pytest.mark.parametrize(("slots", "most_suspects"), [(1 << 20, 1500), (1, 20_001)])
def test_bloom_filter_anti_join_is_exact_even_when_saturated(
    spark, configure, slots, most_suspects
):
    configure({BLOOM_FILTER_SLOTS.key: slots})
    ids_df = spark.range(-1, 20_000).select(nullif("id", lit(-1)).alias("id"))
    bloom_filter = BloomFilter(spark.range(0, 20_000, 20))
    assert 1000 <= bloom_filter.suspects(ids_df, col("id")).count() <= most_suspects
    assert_same_rows(
        collect_rows(bloom_filter.without(ids_df, col("id"))),
        [(None,), *((n,) for n in range(20_000) if n % 20)],
    )


@pytest.mark.parametrize("slots", [1 << 20, 1])
def test_bloom_filter_semi_and_anti_joins_share_lookup_with_null_and_duplicate_keys(
    spark, configure, slots
):
    configure({BLOOM_FILTER_SLOTS.key: slots})
    ids_df = spark.range(4000).select(nullif(col("id") % 2000, lit(7)).alias("id"))
    bloom_filter = BloomFilter(ids_df.filter("id IS NULL OR id % 4 = 0"))
    key = col("id")
    lookup_df = materialize(bloom_filter.look_up(ids_df, key))
    for join_fn in (bloom_filter.among, bloom_filter.without):
        assert_same_rows(
            collect_rows(join_fn(ids_df, key, lookup_df)),
            collect_rows(join_fn(ids_df, key)),
        )


@pytest.mark.parametrize(
    ("name", "tables"), [("patient_identity_clusters", 1), ("doctor_referral_rank", 2)]
)
def test_retains_only_intermediate_tables_read_by_result(spark, tiny, name, tables):
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    paths_before = set(checkpoint_dir.iterdir())
    QUERIES[name](spark, tiny)
    assert len(set(checkpoint_dir.iterdir()) - paths_before) <= tables


def test_small_batches_do_not_rewrite_large_table(spark, configure, tmp_path):
    configure({BATCHES_PER_COMPACTION.key: 6})
    table = MergeOnReadTable(Folder(spark, tmp_path), ["id"])
    table.create(spark.range(100_000).selectExpr("id", "xxhash64(id) AS value"))
    for version in range(1, 41):
        change_df = spark.range(1, numPartitions=1).selectExpr(
            f"{version % 25}L AS id", f"{version}L AS value"
        )
        table.apply(
            as_changes(change_df, sequence=version, deleted=version == 30), version
        )
        if version == 20:
            table = MergeOnReadTable(Folder(spark, tmp_path), ["id"])

    assert len(list(tmp_path.glob("snapshots/v*"))) == 1
    assert dict(collect_rows(table.read().filter("id < 25"))) == {
        n % 25: n for n in range(16, 41) if n != 30
    }
    active_dirs = {str(path) for path in tmp_path.glob("*/v*")} - set(
        table.superseded()
    )
    assert {
        str(Path(urlparse(file).path).parent) for file in table.read().inputFiles()
    } == active_dirs
    assert len(active_dirs) <= 7


def test_late_arriving_row_does_not_trigger_full_history_scan(
    spark, configure, tmp_path
):
    configure({PAGE_ROW_LIMIT_KEY: 200})
    table = MergeOnReadTable(
        Folder(spark, tmp_path), ["id"], sorted_by=quarter_patient_sort_order()
    )
    last_day_expr = "date_add('2023-01-01', int(id % 1096)) AS last_day"
    table.create(
        spark.range(100_000).selectExpr("id", "id % 4999 AS patient_id", last_day_expr)
    )
    lower_bound = when(col("id") == 77, date(2023, 2, 1)).otherwise(date(2025, 12, 1))
    lower_bounds_df = spark.range(500).select(
        col("id").alias("patient_id"), lower_bound.alias("reach")
    )

    filtered_df = table.read().filter(
        lower_bound_filter(lower_bounds_df, "patient_id", "last_day")
    )
    required_df = (
        table.read().join(lower_bounds_df, "patient_id").filter("last_day >= reach")
    )
    assert required_df.join(filtered_df, "id", "left_anti").isEmpty()
    assert rows_scanned(filtered_df, "last_day") < 20_000
