"""Test physical plan properties that matter at cluster scale but are not visible in results on small datasets."""

import contextlib
import io
import re

import pytest
from pyspark.sql.functions import greatest, lit

from tests.comparing import collect_rows
from wardlens.catalog import CHECKS, QUERIES, REPORTS
from wardlens.jobs.bucketing import bucket_tables
from wardlens.operators.joins import join_group_values, lookup

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def explain_plan(df, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.mark.parametrize("query", [*REPORTS, *CHECKS], ids=lambda query: query.__name__)
def test_plan_has_no_python_udfs_cross_joins_or_unbounded_broadcasts(
    spark, configure, empty, query
):
    configure(NO_AUTOMATIC_BROADCAST)
    plan = explain_plan(query(spark, empty))
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )
    # These broadcasts are bounded: a single row selected by primary key, and filters with a configured size limit.
    assert ("BroadcastExchange" in plan) == (
        query.__name__ in ("invoice_summary", "double_entries")
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("active_prescriptions", "GreaterThanOrEqual(end_date,2025-06-15)"),
        ("billing_year_over_year", "GreaterThanOrEqual(invoice_date,2024-01-01)"),
        ("invoice_summary", "EqualTo(invoice_id,123)"),
        ("trailing_revenue", "GreaterThanOrEqual(invoice_date,2024-07-01)"),
    ],
)
def test_predicates_are_pushed_down_to_scan(spark, tiny, name, pushed):
    assert pushed in "".join(
        re.findall("PushedFilters: .*", explain_plan(QUERIES[name](spark, tiny)))
    )


def test_appointment_count_prunes_unused_columns(spark, tiny):
    assert "ReadSchema: struct<doctor_id:bigint>" in explain_plan(
        QUERIES["top_doctors"](spark, tiny)
    )


@pytest.mark.parametrize(
    "name", ["costliest_admissions", "largest_bills", "top_doctors", "top_line_values"]
)
def test_top_n_avoids_global_sort(spark, tiny, name):
    plan = explain_plan(QUERIES[name](spark, tiny))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name", ["costliest_admission_per_patient", "doctor_recent_appointments"]
)
def test_window_group_limit_applies_before_shuffle(spark, tiny, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", explain_plan(QUERIES[name](spark, tiny))
    )


@pytest.mark.parametrize(
    ("name", "shuffled_once"),
    [
        ("doctor_rank_in_department", "doctor_id"),
        ("doctor_satisfaction_rank", "doctor_id"),
        ("near_duplicate_patients", "variant"),
    ],
)
def test_shared_subplan_is_shuffled_once(spark, tiny, name, shuffled_once):
    result = QUERIES[name](spark, tiny)
    result.collect()
    final_plan = explain_plan(result, "simple").partition("== Initial Plan ==")[0]
    assert final_plan.count(f"- Exchange hashpartitioning({shuffled_once}#") == 1


def test_bucketed_parent_table_is_joined_without_shuffle(spark, configure, tiny):
    configure(NO_AUTOMATIC_BROADCAST)
    spark.sql("CREATE DATABASE bucketed")
    unbucketed_df, bucketed_df = [
        QUERIES["all_patient_risk"](spark, s)
        for s in (tiny, bucket_tables(spark, tiny, "bucketed"))
    ]
    assert [
        explain_plan(df).count("hashpartitioning")
        for df in (unbucketed_df, bucketed_df)
    ] == [2, 1]
    assert sorted(collect_rows(bucketed_df)) == sorted(collect_rows(unbucketed_df))


@pytest.mark.parametrize("parents_are", ["stored", "aggregated"])
def test_aqe_splits_skewed_join_partition(spark, configure, parents_are):
    configure(
        {
            **NO_AUTOMATIC_BROADCAST,
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    child_df = spark.range(90_000, numPartitions=12).withColumn(
        "key", greatest("id", lit(30_000))
    )
    if parents_are == "stored":
        joined_df = lookup(
            child_df,
            spark.range(90_000).selectExpr("id AS key", "id AS value"),
            "key",
            row_id="id",
        )
    else:
        joined_df = join_group_values(
            child_df, child_df.groupBy("key").count(), ["key"]
        )
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in explain_plan(joined_df)
