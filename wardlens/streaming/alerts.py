"""Streaming alerts for abnormal lab results and readmissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, greatest

from wardlens.conventions import READMISSION_DAYS
from wardlens.functions.dates import to_day
from wardlens.functions.lab_values import abnormal_flag, numeric_value, range_bounds
from wardlens.operators.frames import union_by_name
from wardlens.operators.joins import join_group_values
from wardlens.plans.readmissions import link_readmissions
from wardlens.sources.schema import ADMISSION, LAB_RESULT
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import Location, Tables
from wardlens.streaming.live_table import MergeOnReadTable, as_changes
from wardlens.streaming.reach import quarter_patient_sort_order, lower_bound_filter
from wardlens.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    create_empty_extract,
    run_append_stream,
    run_micro_batches,
    prepare_stream_folder,
)


def flag_abnormal_results(
    lab_results_df: DataFrame, lab_tests_df: DataFrame
) -> DataFrame:
    """Return numeric results outside their test's normal range, flagged ``low`` or ``high`` (batch or streaming)."""
    ranges_df = lab_tests_df.select(
        "lab_test_id", "normal_range", range_bounds("normal_range").alias("bounds")
    )
    flag = abnormal_flag(col("value"), col("bounds")).alias("flag")
    return (
        lab_results_df.withColumn("value", numeric_value("result_value"))
        .join(ranges_df, "lab_test_id")
        .select(
            "lab_result_id",
            "patient_id",
            "lab_test_id",
            "result_value",
            "normal_range",
            "result_date",
            flag,
        )
        .filter(col("flag").isNotNull())
    )


def stream_abnormal_lab_alerts(
    spark: SparkSession,
    source: Location,
    output_dir: Location | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append an alert for each incoming numeric lab result outside its test's normal range.

    The job is stateless, and Spark's file sink writes each alert exactly once.
    """
    output = prepare_stream_folder(spark, output_dir, "stream_abnormal_lab_alerts")
    lab_tests_df = Tables(spark, source, strict=True)["lab_test"]
    return run_append_stream(
        source,
        LAB_RESULT,
        lambda df: flag_abnormal_results(df, lab_tests_df),
        output,
        "alerts",
        pace,
    )


def stream_readmission_alerts(
    spark: SparkSession,
    source: Location,
    output_dir: Location | None = None,
    *,
    under_days: int = READMISSION_DAYS,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain an alert for each admission less than ``under_days`` days after the same patient's discharge.

    A late-arriving stay can create or update alerts for later stays but never retract one, since it can only
    supply a more recent discharge. Each micro-batch therefore recomputes readmissions for its patients, starting
    from each patient's earliest new admission, and upserts the results.
    """
    output = prepare_stream_folder(
        spark, output_dir, "stream_readmission_alerts", under_days=under_days
    )
    stays = MergeOnReadTable(
        output / "stays", ["admission_id"], sorted_by=quarter_patient_sort_order()
    )
    alerts = MergeOnReadTable(output / "alerts", ["admission_id"])
    empty_stays_df = _get_stay_intervals(create_empty_extract(spark, ADMISSION))
    stays.create(empty_stays_df)
    alerts.create(link_readmissions(empty_stays_df, under_days))

    def process_batch(batch_df: DataFrame, version: int) -> None:
        batch_df = stays.apply(as_changes(batch_df, sequence=version), version).select(
            *batch_df.columns
        )
        lookback_start = date_sub(to_day(F.min("admit_date")), under_days).alias(
            "reach"
        )
        bounds_df = batch_df.groupBy("patient_id").agg(
            F.min("admit_date").alias("since"), lookback_start
        )
        history_df = stays.read(version - 1).filter(
            lower_bound_filter(bounds_df, "patient_id", "last_day")
        )
        patient_stays_df = join_group_values(
            union_by_name([history_df, batch_df]), bounds_df, ["patient_id"]
        )
        candidate_stays_df = materialize(
            patient_stays_df.filter(col("last_day") >= col("reach"))
        )
        readmissions_df = link_readmissions(
            candidate_stays_df, under_days, only=col("admit_date") >= col("since")
        )
        alerts.apply(as_changes(readmissions_df, sequence=version), version)

    run_micro_batches(
        source, ADMISSION, _get_stay_intervals, process_batch, output, pace
    )
    return alerts.read()


def _get_stay_intervals(admissions: DataFrame) -> DataFrame:
    valid_df = admissions.filter(
        col("patient_id").isNotNull() & col("admit_date").isNotNull()
    )
    last_day = to_day(greatest("admit_date", "discharge_date")).alias("last_day")
    return valid_df.select(
        "admission_id", "patient_id", "admit_date", "discharge_date", last_day
    )
