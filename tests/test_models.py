"""Model tests: accuracy on the holdout period and absence of data leakage."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import coalesce, col, expr, lit, when, year

from tests.building import read_extract, rows
from tests.comparing import assert_same_rows, connect_duckdb, collect_rows
from wardlens.models.additive import fit_additive_model
from wardlens.models.demand import forecast_department_demand
from wardlens.models.no_shows import predict_no_shows
from wardlens.models.segments import patient_segments
from wardlens.models.stays import predict_length_of_stay, predict_readmissions
from wardlens.plans.patients import ACTIVITY_COUNTS
from wardlens.sources.tables import Tables
from wardlens.statements import duckdb_statements

CUTOFF = datetime(2025, 1, 1)


def area_under_roc(outcomes: pd.Series, scores: pd.Series) -> float:
    positives = (outcomes == 1).sum()
    negatives = (outcomes == 0).sum()
    return (scores.rank()[outcomes == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def with_transformed_table(spark, folder: str, name: str, transform) -> dict:
    tables = dict(Tables(spark, folder))
    return {**tables, name: transform(tables[name])}


def collect_predictions(df) -> dict:
    return {row[0]: row[-1] for row in collect_rows(df)}


@pytest.mark.parametrize("logistic", [False, True])
def test_additive_model_learns_high_cardinality_feature_including_rare_values(
    spark, logistic
):
    frequent_df = spark.range(500_000).selectExpr(
        "string(id % 5000) AS reason", "id % 2 AS label"
    )
    train_df = frequent_df.union(spark.sql("VALUES ('once', 1), (NULL, 0)"))
    model = fit_additive_model(train_df, ["reason"], col("label"), logistic=logistic)
    predictions = collect_predictions(
        model.predict(train_df.distinct().union(spark.sql("VALUES ('unseen', 0)")))
    )
    assert all(abs(predictions[str(value)] - value % 2) < 0.1 for value in range(5000))
    assert predictions[None] < predictions["unseen"] == 0.5 < predictions["once"]


def test_additive_model_does_not_double_count_collinear_features(spark):
    train_df = spark.range(10_000).selectExpr(
        "id % 2 AS one", "id % 2 AS same", "id % 5 AS other"
    )
    model = fit_additive_model(
        train_df, train_df.columns, expr("10 * one + other"), logistic=False
    )
    assert all(
        abs(row[3] - 10 * row[0] - row[2]) < 0.05
        for row in collect_rows(model.predict(train_df.distinct()))
    )


def test_no_show_model_meets_auc_and_calibration_thresholds(spark, medium):
    scored = predict_no_shows(spark, medium).toArrow().to_pandas().dropna()
    assert area_under_roc(scored.outcome, scored.no_show_probability) >= 0.70
    assert scored.no_show_probability.mean() == pytest.approx(
        scored.outcome.mean(), abs=0.015
    )


def test_no_show_model_has_no_target_leakage(spark, tiny):
    status = when(year("appt_datetime") >= 2025, "No-Show").otherwise(col("status"))
    altered_tables = with_transformed_table(
        spark, tiny, "appointment", lambda df: df.withColumn("status", status)
    )
    assert collect_predictions(
        predict_no_shows(spark, altered_tables)
    ) == pytest.approx(collect_predictions(predict_no_shows(spark, tiny)))


def test_no_show_model_scores_every_holdout_appointment(spark, odd):
    holdout = [
        visit
        for visit in read_extract(odd, "appointment")
        if (visit["appt_datetime"] or datetime.min) >= CUTOFF
    ]
    result = collect_rows(predict_no_shows(spark, odd))
    outcomes = [
        (visit["appointment_id"], {"No-Show": 1, "Completed": 0}.get(visit["status"]))
        for visit in holdout
    ]
    assert_same_rows([row[:2] for row in result], outcomes)
    assert all(0 <= row[2] <= 1 for row in result)


@pytest.mark.parametrize(
    ("past", "expected"), [([], 0.0), (["Completed"], 0.0), (["No-Show"] * 30, 1.0)]
)
def test_no_show_model_handles_empty_or_single_class_training_data(
    spark, extracts, past, expected
):
    visits = [(1, "2025-02-01", None), *[(1, "2024-02-01", status) for status in past]]
    source = extracts(appointment=rows("patient_id appt_datetime status", *visits))
    assert collect_rows(predict_no_shows(spark, source)) == [(1, None, expected)]


def test_length_of_stay_model_beats_training_median_baseline(spark, medium):
    stays = pd.DataFrame(read_extract(medium, "admission"))
    days = (stays.discharge_date - stays.admit_date) / timedelta(1)
    median = days[(stays.discharge_date < CUTOFF) & (days >= 0)].median()
    scored = predict_length_of_stay(spark, medium).toArrow().to_pandas().dropna()
    assert (scored.predicted_days - scored.actual_days).abs().mean() <= 0.8 * (
        median - scored.actual_days
    ).abs().mean()


def test_length_of_stay_model_has_no_target_leakage(spark, tiny):
    is_before_cutoff = coalesce(year("admit_date") < 2025, lit(True))
    masked_columns = {
        name: when(is_before_cutoff, col(name)) for name in ("discharge_date", "status")
    }
    altered_tables = with_transformed_table(
        spark, tiny, "admission", lambda df: df.withColumns(masked_columns)
    )
    expected = collect_predictions(predict_length_of_stay(spark, tiny))
    assert collect_predictions(
        predict_length_of_stay(spark, altered_tables)
    ) == pytest.approx(expected)


def test_length_of_stay_model_scores_every_holdout_admission(spark, odd):
    def get_stay_days(stay: dict) -> float | None:
        start = stay["admit_date"]
        end = stay["discharge_date"]
        return (end - start) / timedelta(1) if end and end >= start else None

    holdout = [
        stay
        for stay in read_extract(odd, "admission")
        if (stay["admit_date"] or datetime.min) >= CUTOFF
    ]
    result = collect_rows(predict_length_of_stay(spark, odd))
    assert_same_rows(
        [row[:2] for row in result],
        [(stay["admission_id"], get_stay_days(stay)) for stay in holdout],
    )
    assert all(0 <= row[2] < float("inf") for row in result)


def test_readmission_model_meets_auc_and_calibration_thresholds(spark, medium):
    scored = predict_readmissions(spark, medium).toArrow().to_pandas()
    assert area_under_roc(scored.outcome, scored.readmission_probability) >= 0.68
    assert scored.readmission_probability.mean() == pytest.approx(
        scored.outcome.mean(), abs=0.025
    )


def test_readmission_model_ignores_post_discharge_data(spark, small):
    def snapshot_as_of_february(df):
        snapshot_df = df.where(
            "admit_date IS NULL OR admit_date < '2025-03-01' OR discharge_date < '2025-03-01'"
        )
        return snapshot_df.withColumn(
            "discharge_date",
            expr("if(discharge_date < '2025-03-01', discharge_date, NULL)"),
        )

    snapshot_scores = collect_predictions(
        predict_readmissions(
            spark,
            with_transformed_table(spark, small, "admission", snapshot_as_of_february),
        )
    )
    current_scores = collect_predictions(predict_readmissions(spark, small))
    assert len(snapshot_scores) > 100
    assert snapshot_scores == pytest.approx(
        {key: current_scores[key] for key in snapshot_scores}
    )


def test_readmission_outcomes(spark, odd):
    stays = [
        stay
        for stay in read_extract(odd, "admission")
        if stay["patient_id"] is not None
    ]

    def is_readmitted(stay: dict) -> bool:
        discharged_at = stay["discharge_date"]
        other_stays = [
            other
            for other in stays
            if other["patient_id"] == stay["patient_id"] and other is not stay
        ]
        admit_dates = [other["admit_date"] for other in other_stays]
        return any(
            admit
            and admit >= discharged_at
            and (admit.date() - discharged_at.date()).days < 30
            for admit in admit_dates
        )

    holdout = [
        stay
        for stay in stays
        if CUTOFF <= (stay["discharge_date"] or datetime.min) < datetime(2025, 5, 16)
    ]
    result = collect_rows(predict_readmissions(spark, odd))
    assert_same_rows(
        [row[:2] for row in result],
        [(stay["admission_id"], int(is_readmitted(stay))) for stay in holdout],
    )
    assert all(0 <= row[2] <= 1 for row in result)


def daily_demand(folder: str) -> dict:
    with connect_duckdb(folder) as connection:
        counts = connection.sql(
            duckdb_statements()["stream_department_daily_appointments"]
        ).fetchall()
    return {(dept, day): appointments for dept, day, appointments, *_ in counts}


@pytest.mark.parametrize(("tables", "bound"), [("small", 0.7), ("medium", 0.25)])
def test_forecast_beats_four_week_mean_baseline(spark, request, tables, bound):
    folder = request.getfixturevalue(tables)
    demand = daily_demand(folder)
    result = collect_rows(forecast_department_demand(spark, folder))
    start = min(row[1] for row in result)
    lookback_dates = [start - timedelta(offset) for offset in range(1, 29)]
    baseline = {
        dept: np.mean([demand.get((dept, day), 0) for day in lookback_dates])
        for dept, *_ in result
    }
    squared_error = sum((forecast - actual) ** 2 for _, _, actual, forecast in result)
    assert squared_error <= bound * sum(
        (baseline[dept] - actual) ** 2 for dept, _, actual, _ in result
    )


def test_forecast_covers_full_horizon_without_leakage(spark, odd):
    demand = daily_demand(odd)
    start = datetime(2025, 5, 18).date()
    forecast_keys = {
        (dept, start + timedelta(offset))
        for dept, day in demand
        if day < start
        for offset in range(28)
    }
    result = collect_rows(forecast_department_demand(spark, odd))
    assert_same_rows(
        [row[:3] for row in result],
        [(*key, demand.get(key, 0)) for key in forecast_keys],
    )

    train_tables = with_transformed_table(
        spark, odd, "appointment", lambda df: df.where("appt_datetime < '2025-05-18'")
    )
    expected = [(dept, day, 0, forecast) for dept, day, _, forecast in result]
    assert_same_rows(
        collect_rows(forecast_department_demand(spark, train_tables)), expected
    )


def test_segments_are_compact_and_ordered_by_utilization(spark, small):
    result = patient_segments(spark, small).toArrow().to_pandas()
    points = np.log1p(result[list(ACTIVITY_COUNTS)].to_numpy())
    segments = result.segment.to_numpy()
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.97
    assert (
        distances[np.arange(len(points)), segments].sum()
        <= 0.37 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))
    assert result.groupby(list(ACTIVITY_COUNTS)).segment.nunique().max() == 1


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, extracts):
    source = extracts(
        patient=rows("patient_id", 1, 2, 3), invoice=rows("patient_id", 3, 3, None, 99)
    )
    segmented = sorted(collect_rows(patient_segments(spark, source)))
    assert segmented == [
        (1, 0, 0, 0, 0, 0, 0),
        (2, 0, 0, 0, 0, 0, 0),
        (3, 0, 0, 0, 0, 2, 1),
    ]
