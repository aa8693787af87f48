"""Patient flow and retention reports, based on completed visits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, months_between

from wardlens.conventions import COMPLETED
from wardlens.functions.dates import calendar_days, month_start
from wardlens.operators.ordered import OrderedGroups
from wardlens.operators.page_rank import page_rank
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import Source, Tables


def get_completed_visits(appointments: DataFrame) -> DataFrame:
    """Return completed appointments with a non-null patient id and timestamp."""
    has_patient_and_time = (
        col("patient_id").isNotNull() & col("appt_datetime").isNotNull()
    )
    return appointments.filter((col("status") == COMPLETED) & has_patient_and_time)


def _get_visit_transitions(
    appointments: DataFrame, doctors: DataFrame, node_col: str
) -> DataFrame:
    """Return one row per pair of consecutive visits by a patient.

    ``source`` and ``target`` hold the two doctors' ``node_col`` values, and ``days`` is the gap between the visits.
    """
    visits = get_completed_visits(appointments).select(
        "patient_id", "appt_datetime", "appointment_id", "doctor_id"
    )
    node_lookup = doctors.filter(col(node_col).isNotNull()).select(
        "doctor_id", col(node_col).alias("place")
    )
    visits_with_node = visits.join(node_lookup, "doctor_id").drop("doctor_id")
    return (
        OrderedGroups(
            visits_with_node,
            "patient_id",
            ["appt_datetime", "appointment_id"],
            sized_like=visits,
        )
        .with_previous(["place", "appt_datetime"], "before")
        .filter(col("before").isNotNull())
        .select(
            "patient_id",
            col("before.place").alias("source"),
            col("place").alias("target"),
            calendar_days("before.appt_datetime", "appt_datetime").alias("days"),
        )
    )


def department_patient_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Return the transition count, distinct patients and mean gap in days for each pair of departments.

    Transitions within the same department are included.
    """
    tables = Tables(spark, source)
    return (
        _get_visit_transitions(tables["appointment"], tables["doctor"], "dept_id")
        .groupBy(col("source").alias("from_dept_id"), col("target").alias("to_dept_id"))
        .agg(
            count("*").alias("moves"),
            count_distinct("patient_id").alias("patients"),
            (F.sum("days") / count("*")).alias("avg_days"),
        )
    )


def doctor_referral_rank(
    spark: SparkSession,
    source: Source,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-3
) -> DataFrame:
    """Compute each doctor's PageRank centrality in the patient handover graph.

    A handover is two consecutive visits by one patient to different doctors. The scores sum to 1.
    """
    tables = Tables(spark, source)
    handovers = materialize(
        _get_visit_transitions(tables["appointment"], tables["doctor"], "doctor_id")
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    doctors = tables["doctor"].select(col("doctor_id").alias("node"))

    def get_weighted_degree(endpoint_col: str, output_col: str) -> DataFrame:
        return handovers.groupBy(col(endpoint_col).alias("node")).agg(
            F.sum("weight").alias(output_col)
        )

    return (
        page_rank(doctors, handovers, damping=damping, tolerance=tolerance)
        .join(get_weighted_degree("target", "handovers_in"), "node", "left")
        .join(get_weighted_degree("source", "handovers_out"), "node", "left")
        .fillna(0, ["handovers_in", "handovers_out"])
        .select(
            col("node").alias("doctor_id"), "handovers_in", "handovers_out", "score"
        )
    )


def patient_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly cohort retention: patients who completed a visit 0, 1, 2, ... months after their first.

    The window inputs stay small: one row per patient and month, then one per cohort and month.
    """
    first_month = F.min("month").over(Window.partitionBy("patient_id"))
    cohort_size = F.max("patients").over(Window.partitionBy("cohort_month"))
    return (
        get_completed_visits(Tables(spark, source)["appointment"])
        .select("patient_id", month_start("appt_datetime").alias("month"))
        .distinct()
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("patients"))
        .select(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_later"),
            "patients",
            (col("patients") / cohort_size).alias("share"),
        )
    )
