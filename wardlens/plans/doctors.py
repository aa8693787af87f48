"""Doctor workload and appointment outcome reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    expr,
    floor,
    log1p,
    try_divide,
    year,
)

from wardlens.conventions import CANCELLED, COMPLETED, EXTRACT_DATE, NO_SHOW
from wardlens.functions.dates import year_bounds, midnight
from wardlens.functions.names import join_non_null_name_parts, full_name_with_blanks
from wardlens.operators.ranking import top_n_per_key, rank_overall, rank_within_group
from wardlens.plans.people import get_doctor_names
from wardlens.sources.tables import Source, Tables


def doctor_totals(tables: Tables) -> DataFrame:
    """Return the aggregates shared by the all-time reports, for each ``doctor_id`` with appointments.

    Spark prunes the columns that a report does not use.
    """
    return (
        tables["appointment"]
        .groupBy("doctor_id")
        .agg(
            count("*").alias("no_of_appointments"),
            count_if(col("status") == COMPLETED).alias("completed_appointments"),
            count_if(col("status") == CANCELLED).alias("cancelled_appointments"),
            count("appt_datetime").alias("dated_appointments"),
            F.min("appt_datetime").alias("first_appointment"),
            F.max("appt_datetime").alias("last_appointment"),
        )
    )


def top_doctors(spark: SparkSession, source: Source, *, limit: int = 10) -> DataFrame:
    """Return the doctors with the highest all-time appointment counts."""
    tables = Tables(spark, source)
    return _get_busiest_doctors(
        tables["doctor"],
        tables.shared(doctor_totals).select("doctor_id", "no_of_appointments"),
        limit,
    )


def top_doctors_recent(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = EXTRACT_DATE,
    months: int = 6,
    limit: int = 10
) -> DataFrame:
    """Return the doctors with the most appointments in the last ``months`` months, through the end of ``as_of``."""
    tables = Tables(spark, source)
    recent = tables.during(
        "appointment", midnight(as_of, months=-months), midnight(as_of, days=1)
    )
    return _get_busiest_doctors(
        tables["doctor"],
        recent.groupBy("doctor_id").agg(count("*").alias("no_of_appointments")),
        limit,
    )


def _get_busiest_doctors(
    doctors: DataFrame, workload: DataFrame, limit: int
) -> DataFrame:
    return (
        doctors.select("doctor_id", full_name_with_blanks().alias("name"))
        .join(workload, "doctor_id", "left")
        .fillna(0, ["no_of_appointments"])
        .orderBy(desc("no_of_appointments"), "doctor_id")
        .limit(limit)
    )


def doctor_rank_in_department(spark: SparkSession, source: Source) -> DataFrame:
    """Rank doctors by appointment count within their department.

    Doctors without appointments are excluded. Those with a null department are ranked as one group.
    """
    tables = Tables(spark, source)
    workload = tables.shared(doctor_totals).select(
        "doctor_id", col("no_of_appointments").alias("total_app")
    )
    doctors = tables["doctor"].select(
        "doctor_id", join_non_null_name_parts().alias("doctor_name"), "dept_id"
    )
    ranked = rank_within_group(
        doctors.join(workload, "doctor_id"), "dept_id", {"total_app": desc}, "dc_rank"
    )
    return ranked.withColumn("dc_rank", col("dc_rank").cast("int"))


def _get_cancellation_stats(tables: Tables) -> DataFrame:
    count_cols = ["completed_appointments", "cancelled_appointments"]
    return (
        get_doctor_names(tables, join_non_null_name_parts())
        .join(
            tables.shared(doctor_totals).select("doctor_id", *count_cols),
            "doctor_id",
            "left",
        )
        .fillna(0, count_cols)
        .withColumn(
            "cancellation_ratio",
            try_divide("cancelled_appointments", "completed_appointments"),
        )
    )


def doctor_cancellation_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Return each doctor's ratio of cancelled to completed appointments, or null if none were completed."""
    return _get_cancellation_stats(Tables(spark, source)).orderBy("doctor_id")


def doctor_satisfaction_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all doctors by ascending cancellation ratio, a proxy for satisfaction.

    Null ratios rank last. Ties go to the doctor with more completed appointments.
    """
    ordering = {"cancellation_ratio": asc_nulls_last, "completed_appointments": desc}
    # The bucket index stays within 44,000 for any ratio of two 64-bit counts.
    bucket = floor(log1p("cancellation_ratio") * 1000)
    ranked = rank_overall(
        _get_cancellation_stats(Tables(spark, source)),
        bucket,
        ordering,
        "satisfaction_rank",
    )
    return ranked.withColumn(
        "satisfaction_rank", col("satisfaction_rank").cast("int")
    ).orderBy("doctor_id")


def doctor_no_show_rate(
    spark: SparkSession, source: Source, *, as_of: date = EXTRACT_DATE, months: int = 6
) -> DataFrame:
    """Return each doctor's no-show rate since ``months`` months before ``as_of``, including future appointments."""
    tables = Tables(spark, source)
    attendance = (
        tables.during("appointment", midnight(as_of, months=-months))
        .groupBy("doctor_id")
        .agg(
            count_if(col("status") == NO_SHOW).alias("no_show"),
            count("*").alias("total_app"),
        )
        .withColumn("no_show_rate", col("no_show") / col("total_app"))
    )
    return get_doctor_names(tables).join(attendance, "doctor_id").orderBy("doctor_id")


def inactive_doctors(
    spark: SparkSession, source: Source, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return doctors with no appointments in the previous calendar year, including those hired since."""
    tables = Tables(spark, source)
    active_ids = (
        tables.during("appointment", *year_bounds(as_of.year - 1))
        .select("doctor_id")
        .distinct()
    )
    return (
        get_doctor_names(tables)
        .join(active_ids, "doctor_id", "left_anti")
        .orderBy("doctor_id")
    )


def underused_doctors(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = EXTRACT_DATE,
    max_appointments: int = 12
) -> DataFrame:
    """Return doctors with between 1 and ``max_appointments`` appointments in the previous calendar year.

    See :func:`inactive_doctors` for those with none.
    """
    tables = Tables(spark, source)
    low_volume_doctors = (
        tables.during("appointment", *year_bounds(as_of.year - 1))
        .groupBy("doctor_id", year("appt_datetime").alias("year"))
        .agg(count("*").alias("no_of_appt"))
        .filter(col("no_of_appt") <= max_appointments)
    )
    return (
        get_doctor_names(tables)
        .join(low_volume_doctors, "doctor_id")
        .orderBy("doctor_id")
    )


def doctor_recent_appointments(
    spark: SparkSession, source: Source, *, appointments: int = 5
) -> DataFrame:
    """Return every doctor with the comma-separated patient ids of their latest appointments, newest first.

    Undated appointments sort as the newest. An appointment with a null patient id counts toward the limit but is
    omitted from the list.
    """
    tables = Tables(spark, source)
    newest_first = [desc_nulls_first("appt_datetime"), desc("appointment_id")]
    patient_list = expr(
        "listagg(CAST(patient_id AS string), ',') WITHIN GROUP (ORDER BY place)"
    )
    recent = (
        top_n_per_key(tables["appointment"], ["doctor_id"], newest_first, appointments)
        .groupBy("doctor_id")
        .agg(patient_list.alias("recent_appointments"))
    )
    return (
        get_doctor_names(tables).join(recent, "doctor_id", "left").orderBy("doctor_id")
    )
