"""Prescription volume, medication episode and adherence reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, desc, lit

from wardlens.conventions import EXTRACT_DATE
from wardlens.functions.dates import calendar_days
from wardlens.operators.intervals import merge_intervals, find_overlapping_pairs
from wardlens.plans.people import with_patient_name
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import Source, Tables


def top_medications(
    spark: SparkSession, source: Source, *, limit: int = 25
) -> DataFrame:
    """Return the most prescribed medications. Forms and strengths that share a name are counted separately."""
    tables = Tables(spark, source)
    order_counts = (
        tables["prescription"].groupBy("med_id").agg(count("*").alias("no_of_order"))
    )
    medications = tables["medication"].select("med_id", "name")
    return (
        medications.join(order_counts, "med_id")
        .orderBy(desc("no_of_order"), "med_id")
        .limit(limit)
    )


def average_prescriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with the mean prescription count across registered patients who have at least one."""
    tables = Tables(spark, source)
    counts = (
        tables["prescription"]
        .groupBy("patient_id")
        .count()
        .join(tables["patient"], "patient_id")
    )
    return counts.agg(avg("count").alias("avg_no_of_prescription"))


def active_prescriptions(
    spark: SparkSession, source: Source, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return prescriptions active on ``as_of``, with patient names. Rows with a null start or end date are excluded."""
    tables = Tables(spark, source)
    active = tables["prescription"].filter(
        lit(as_of).between(col("start_date"), col("end_date"))
    )
    return (
        with_patient_name(active, tables)
        .orderBy("patient_id", "prescription_id")
        .select("patient_id", "patient_name", "med_id", "dosage", "freq", "notes")
    )


def _get_valid_prescriptions(tables: Tables) -> DataFrame:
    """Return prescriptions with non-null patient and medication ids and a date range of at least one day."""
    is_valid = (
        col("patient_id").isNotNull()
        & col("med_id").isNotNull()
        & (col("start_date") <= col("end_date"))
    )
    prescriptions = tables["prescription"].filter(is_valid)
    return prescriptions.selectExpr(
        "patient_id", "med_id", "start_date AS start", "end_date AS end"
    )


def _build_medication_episodes(
    prescriptions: DataFrame, grace_days: int = 0
) -> DataFrame:
    intervals = prescriptions.withColumn("members", lit(1))
    return merge_intervals(
        intervals, ["patient_id", "med_id"], max_gap_days=1 + grace_days
    )


def medication_episodes(
    spark: SparkSession, source: Source, *, grace_days: int = 0
) -> DataFrame:
    """Merge overlapping or adjacent prescriptions into continuous episodes per patient and medication.

    Gaps of up to ``grace_days`` days between prescriptions are bridged and count as part of the episode.
    """
    return _build_medication_episodes(
        _get_valid_prescriptions(Tables(spark, source)), grace_days
    ).select(
        "patient_id",
        "med_id",
        col("start").alias("episode_start"),
        col("end").alias("episode_end"),
        (calendar_days("start", "end") + 1).alias("days_covered"),
        col("members").alias("prescriptions"),
    )


def medication_adherence(
    spark: SparkSession, source: Source, *, adherent_percent: int = 80
) -> DataFrame:
    """Summarize the proportion of days covered (PDC) per medication, from each patient's first to last covered day.

    Prescriptions with identical dates are deduplicated. Only patients with two or more are included, since a single
    prescription always gives full coverage. A patient is adherent if their PDC is at least ``adherent_percent``.
    """
    tables = Tables(spark, source)
    covered_days = col("covered")
    total_days = col("days")
    coverage = (
        _build_medication_episodes(_get_valid_prescriptions(tables).distinct())
        .groupBy("patient_id", "med_id")
        .agg(
            F.sum(calendar_days("start", "end") + 1).alias("covered"),
            (calendar_days(F.min("start"), F.max("end")) + 1).alias("days"),
            F.sum("members").alias("orders"),
        )
        .filter(col("orders") >= 2)
        .groupBy("med_id")
        .agg(
            count("*").alias("patients"),
            count_if(covered_days * 100 >= total_days * adherent_percent).alias(
                "adherent_patients"
            ),
            avg(covered_days / total_days).alias("mean_share_covered"),
        )
    )
    return tables["medication"].select("med_id", "name").join(coverage, "med_id")


def concurrent_medications(
    spark: SparkSession, source: Source, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return concurrent medication pairs with counts of patients, patient-days and patients taking both on ``as_of``.

    Intended for drug interaction reviews. Prescriptions are merged into episodes first to avoid double-counting days.
    """
    episodes = materialize(
        _build_medication_episodes(
            _get_valid_prescriptions(Tables(spark, source))
        ).drop("members")
    )
    overlaps = find_overlapping_pairs(episodes, "patient_id", "med_id")
    per_patient = overlaps.groupBy("med_id", "other_med_id", "patient_id").agg(
        F.sum(calendar_days("start", "end") + 1).alias("days"),
        bool_or(lit(as_of).between(col("start"), col("end"))).alias("today"),
    )
    return per_patient.groupBy("med_id", "other_med_id").agg(
        count("*").alias("patients"),
        F.sum("days").alias("patient_days"),
        count_if("today").alias("patients_today"),
    )
