"""Predict appointment no-shows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, hour, lit, weekday, when

from wardlens.conventions import COMPLETED, NO_SHOW, TRAINING_CUTOFF
from wardlens.functions.dates import calendar_days, completed_years, to_day, midnight
from wardlens.functions.names import normalize_for_matching
from wardlens.models.additive import age_bucket, log2_bucket, fit_additive_model
from wardlens.operators.joins import lookup
from wardlens.sources.scratch import materialize, settled
from wardlens.sources.tables import Source, Tables

# Pseudo-count added to each patient's observed and expected no-shows, so a short history has little influence.
_PRIOR_NO_SHOWS = 1.5


@settled
def predict_no_shows(
    spark: SparkSession, source: Source, *, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the no-show probability of each appointment on or after ``cutoff``, training on earlier appointments.

    ``outcome`` is 1 for a no-show, 0 for a completed visit and null otherwise. A logistic model estimates the odds
    from booking and patient features. The odds are then scaled by the patient's ratio of observed to expected
    no-shows before the cutoff.
    """
    tables = Tables(spark, source)
    features = {
        "lead_time": log2_bucket(calendar_days("created_at", "appt_datetime")),
        "weekday": weekday(to_day("appt_datetime")),
        "hour": hour("appt_datetime"),
        "purpose": normalize_for_matching("reason"),
        "age": age_bucket(completed_years("dob", "appt_datetime")),
        "insurer": normalize_for_matching("primary_insurance"),
    }
    outcome = when(col("status") == NO_SHOW, 1).when(col("status") == COMPLETED, 0)
    patients_df = tables["patient"].select("patient_id", "dob", "primary_insurance")
    is_past = col("appt_datetime") < midnight(cutoff)
    eligible_df = tables["appointment"].filter(
        col("appt_datetime").isNotNull() & (~is_past | outcome.isNotNull())
    )
    features_df = materialize(
        lookup(eligible_df, patients_df, "patient_id", row_id="appointment_id")
        .withColumns({**features, "outcome": outcome, "is_past": is_past})
        .select("appointment_id", "patient_id", "outcome", "is_past", *features)
    )

    train_df = features_df.filter(col("is_past"))
    model = fit_additive_model(train_df, list(features), col("outcome"), logistic=True)
    odds_multiplier = (F.sum("outcome") + _PRIOR_NO_SHOWS) / (
        F.sum("prediction") + _PRIOR_NO_SHOWS
    )
    multipliers_df = materialize(
        model.predict(train_df)
        .groupBy("patient_id")
        .agg(odds_multiplier.alias("habit"))
    )

    predictions_df = model.predict(features_df.filter(~col("is_past")))
    no_show_weight = col("prediction") * coalesce("habit", lit(1.0))
    attendance_weight = 1 - col("prediction")
    return lookup(
        predictions_df, multipliers_df, "patient_id", row_id="appointment_id"
    ).select(
        "appointment_id",
        "outcome",
        (no_show_weight / (no_show_weight + attendance_weight)).alias(
            "no_show_probability"
        ),
    )
