"""Predict length of stay and readmission risk."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, greatest, least, lit, log, when

from wardlens.conventions import EXTRACT_DATE, READMISSION_DAYS, TRAINING_CUTOFF
from wardlens.functions.dates import (
    completed_years,
    elapsed_days,
    midnight,
    one_microsecond,
)
from wardlens.functions.names import normalize_for_matching
from wardlens.models.additive import age_bucket, log2_bucket, fit_additive_model
from wardlens.operators.intervals import sum_in_ranges
from wardlens.operators.joins import lookup
from wardlens.sources.scratch import materialize, settled
from wardlens.sources.tables import Source, Tables

# One hour, added to every length of stay to avoid log(0) for zero-length stays.
_LENGTH_OFFSET_DAYS = 1 / 24


def _with_patient_and_ward(stays_df: DataFrame, tables: Tables) -> DataFrame:
    with_patient_df = lookup(
        stays_df,
        tables["patient"].select("patient_id", "dob"),
        "patient_id",
        row_id="admission_id",
    )
    return lookup(
        with_patient_df,
        tables["room"].select("room_id", "ward"),
        "room_id",
        row_id="admission_id",
    )


def _stay_features(as_of_col: str) -> dict[str, Column]:
    return {
        "reason": normalize_for_matching("admit_reason"),
        "unit": normalize_for_matching("ward"),
        "age": age_bucket(completed_years("dob", as_of_col)),
    }


def _length_of_stay_days() -> Column:
    return when(
        col("discharge_date") >= col("admit_date"),
        elapsed_days("admit_date", "discharge_date"),
    )


@settled
def predict_length_of_stay(
    spark: SparkSession, source: Source, *, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict length of stay in days for admissions on or after ``cutoff``, training on stays completed before it.

    Uses only features known at admission: reason, ward and age. The model is linear in log length of stay, so it
    predicts the typical stay and is robust to a few very long ones.
    """
    tables = Tables(spark, source)
    features = _stay_features("admit_date")
    stays_df = _with_patient_and_ward(tables["admission"], tables).withColumns(
        {**features, "actual_days": _length_of_stay_days()}
    )

    train_df = stays_df.filter(
        (col("discharge_date") < midnight(cutoff)) & col("actual_days").isNotNull()
    )
    log_days = log(col("actual_days") + _LENGTH_OFFSET_DAYS)
    # Use two sweeps because ward is correlated with admission reason.
    model = fit_additive_model(
        train_df, list(features), log_days, logistic=False, sweeps=2
    )

    predicted_days = greatest(exp("prediction") - _LENGTH_OFFSET_DAYS, lit(0.0))
    predictions_df = model.predict(
        stays_df.filter(col("admit_date") >= midnight(cutoff))
    )
    return predictions_df.select(
        "admission_id", "actual_days", predicted_days.alias("predicted_days")
    )


@settled
def predict_readmissions(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = TRAINING_CUTOFF,
    as_of: date = EXTRACT_DATE,
    under_days: int = READMISSION_DAYS,
) -> DataFrame:
    """Predict the probability of readmission in under ``under_days`` days for discharges on or after ``cutoff``.

    An outcome is known only once that follow-up period ends. The model therefore trains on discharges whose outcome
    was known by the cutoff, and scores those known by ``as_of``. Features use no data from after the discharge.
    """
    tables = Tables(spark, source)
    discharge = col("discharge_date")
    in_training_period = discharge < midnight(cutoff, days=-under_days - 1)
    in_scoring_period = (discharge >= midnight(cutoff)) & (
        discharge < midnight(as_of, days=-under_days)
    )

    follow_up_range = (
        discharge,
        midnight(discharge, days=under_days) - one_microsecond(),
    )
    admission_counts_df = sum_in_ranges(
        tables["admission"].filter(
            col("patient_id").isNotNull() & (in_training_period | in_scoring_period)
        ),
        tables["admission"].selectExpr(
            "patient_id", "admission_id AS id", "admit_date AS time", "1 AS value"
        ),
        key="patient_id",
        row_id="admission_id",
        ranges={
            "soon_after": follow_up_range,
            "year_before": (
                midnight(discharge, months=-12),
                discharge - one_microsecond(),
            ),
        },
    )
    # A stay recorded as ending before it begins falls in its own follow-up period; don't count it as a readmission.
    self_match_count = when(col("admit_date").between(*follow_up_range), 1).otherwise(0)
    features = {
        **_stay_features("discharge_date"),
        "length": log2_bucket(_length_of_stay_days()),
        "recent_stays": least("year_before", lit(8)),
    }
    stays_df = materialize(
        _with_patient_and_ward(admission_counts_df, tables)
        .withColumns(
            {**features, "outcome": (col("soon_after") > self_match_count).cast("int")}
        )
        .select("admission_id", "discharge_date", "outcome", *features)
    )
    model = fit_additive_model(
        stays_df.filter(in_training_period),
        list(features),
        col("outcome"),
        logistic=True,
    )
    return model.predict(stays_df.filter(in_scoring_period)).select(
        "admission_id", "outcome", col("prediction").alias("readmission_probability")
    )
