"""Test that the data quality checks detect synthetic violations without false positives."""

from tests.building import rows
from tests.comparing import collect_rows
from tests.measuring import merge_join_tasks, max_broadcast_rows, rows_shuffled
from wardlens.quality.constraints import (
    check_column_limits,
    check_foreign_keys,
    check_primary_keys,
)
from wardlens.quality.profile import profile_tables


def collect_violations(df, rules: int) -> set[tuple]:
    rule_results = collect_rows(df)
    assert len(rule_results) == rules
    return {row for row in rule_results if row[-1]}


def test_detects_null_and_duplicate_keys_in_stored_rows_and_pending_inserts(
    spark, extracts
):
    inserts = [(1, [" 007"]), (2, ["8"]), (2, ["8"]), (3, []), (4, ["x"])]
    source = extracts(
        patient=rows("patient_id", 1, 1, 1, None),
        room=rows("room_id", 7),
        change_feed=rows(
            "target_table op change_id row_values",
            *[("room", "I", *insert) for insert in inserts]
        ),
    )
    assert collect_violations(check_primary_keys(spark, source), rules=26) == {
        ("patient", "patient_id", "null_key", 1),
        ("patient", "patient_id", "repeated_key", 1),
        ("room", "room_id", "null_key", 2),
        ("room", "room_id", "repeated_key", 1),
    }


def test_foreign_key_check_allows_nulls_and_rejects_parent_of_wrong_kind(
    spark, extracts
):
    source = extracts(
        master_list=rows("kind", "lab_test"),
        doctor=rows("dept_id", 1),
        invoice=rows("patient_id", -1, -1, None),
    )
    assert collect_violations(check_foreign_keys(spark, source), rules=16) == {
        ("doctor", "dept_id", "foreign_key", 1),
        ("invoice", "patient_id", "foreign_key", 2),
    }


def test_foreign_key_check_partitions_large_parent_and_preaggregates_hot_key(
    spark, configure, extracts
):
    configure({"spark.wardlens.keysPerTask": 100})
    source = extracts(
        patient=rows("patient_id", *range(1, 1999), 1, None),
        invoice=rows("invoice_id patient_id", (1, 7)),
        prescription=rows("patient_id", *[1] * 5000, 2, -1, -1, 1 << 40, None),
    )
    result = check_foreign_keys(spark, source)
    assert collect_violations(result, rules=16) == {
        ("prescription", "patient_id", "foreign_key", 3)
    }
    assert max_broadcast_rows(result) <= 100
    assert set(merge_join_tasks(result)) == {20}
    assert rows_shuffled(result, "key") < 5000


def test_column_limits_count_oversized_stored_strings_and_each_invalid_cdc_value(
    spark, extracts
):
    change = (1, "treatment", None, ["x", None, None, None, None, "100000000.00", None])
    source = extracts(
        patient=rows("first_name", "x" * 51, "😀" * 50),
        change_feed=rows("change_id target_table op row_values", change, change),
    )
    assert collect_violations(check_column_limits(spark, source), rules=87) == {
        ("patient", "first_name", "max_length", 1),
        ("treatment", "treatment_id", "type", 1),
        ("treatment", "unit_cost", "type", 1),
    }


def test_profile_counts_code_points_and_distinguishes_empty_string_from_null(
    spark, extracts
):
    profile_df = profile_tables(
        spark, extracts(room=rows("ward", " 😀 ", "", None))
    ).filter("table_name = 'room'")
    assert {row[1]: row[2:] for row in collect_rows(profile_df)} == {
        "room_id": (3, 0, None),
        "room_number": (3, 3, None),
        "ward": (3, 1, 3),
        "bed_count": (3, 3, None),
        "daily_charge": (3, 3, None),
    }
