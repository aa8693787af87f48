"""Appointment reports: upcoming bookings, peak hours and scheduling gaps."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, lead, unix_date, when

from wardlens.conventions import EXTRACT_DATE
from wardlens.functions.dates import calendar_days, to_day, midnight
from wardlens.functions.money import rounded_quotient
from wardlens.operators.ranking import latest_per_key
from wardlens.plans.doctors import doctor_totals
from wardlens.plans.people import get_doctor_names
from wardlens.sources.tables import Source, Tables


def _get_appointments_in_range(
    tables: Tables, start: Column, end: Column | None = None
) -> DataFrame:
    appointments = tables.during("appointment", start, end)
    return appointments.select(
        "patient_id", "appointment_id", "appt_datetime", "reason", "status"
    )


def future_appointments(
    spark: SparkSession, source: Source, *, as_of: date = EXTRACT_DATE, days: int = 30
) -> DataFrame:
    """Return the appointments scheduled at least ``days`` days after ``as_of``."""
    return _get_appointments_in_range(
        Tables(spark, source), midnight(as_of, days=days)
    ).orderBy("appt_datetime", "appointment_id")


def upcoming_appointment_per_patient(
    spark: SparkSession, source: Source, *, as_of: date = EXTRACT_DATE, days: int = 30
) -> DataFrame:
    """Return each patient's latest appointment in the ``days``-day period starting on ``as_of``."""
    upcoming = _get_appointments_in_range(
        Tables(spark, source), midnight(as_of), midnight(as_of, days=days)
    )
    bookings = upcoming.filter(col("patient_id").isNotNull())
    sort_cols = ["appt_datetime", "appointment_id"]
    return latest_per_key(bookings, ["patient_id"], sort_cols).orderBy(*sort_cols)


def appointment_time_slots(spark: SparkSession, source: Source) -> DataFrame:
    """Count appointments per time-of-day slot, busiest first.

    A slot includes all of its last hour, so 06:59 is in ``12AM-6AM``. Null timestamps fall into ``7PM-12AM``.
    """
    hour = F.hour("appt_datetime")
    slot = (
        when(hour < 7, "12AM-6AM")
        .when(hour < 13, "7AM-12PM")
        .when(hour < 19, "1PM-6PM")
        .otherwise("7PM-12AM")
    )
    return (
        Tables(spark, source)["appointment"]
        .groupBy(slot.alias("daily_hour"))
        .agg(count("*").alias("patient_cnt"))
        .orderBy(desc("patient_cnt"), "daily_hour")
    )


def appointment_gaps(
    spark: SparkSession, source: Source, *, over_days: int = 7
) -> DataFrame:
    """Find gaps of more than ``over_days`` days between a doctor's consecutive appointment dates.

    No such gap fits inside a bucket of ``over_days`` + 1 days, so only the first and last date of each bucket
    are shuffled. The window partition size is bounded by the date range, even for the busiest doctor.
    """
    tables = Tables(spark, source)
    appt_date = to_day("appt_datetime")
    next_appt_date = lead("first_day").over(
        Window.partitionBy("doctor_id").orderBy("block")
    )
    gaps = (
        tables["appointment"]
        .filter(col("appt_datetime").isNotNull())
        .groupBy(
            "doctor_id", floor(unix_date(appt_date) / (over_days + 1)).alias("block")
        )
        .agg(
            F.min(appt_date).alias("first_day"), F.max(appt_date).alias("appt_datetime")
        )
        .select("doctor_id", "appt_datetime", next_appt_date.alias("next_appt_date"))
        .withColumn("gaps_between", calendar_days("appt_datetime", "next_appt_date"))
        .filter(col("gaps_between") > over_days)
    )
    return (
        get_doctor_names(tables)
        .join(gaps, "doctor_id")
        .orderBy("doctor_id", "appt_datetime")
    )


def average_appointment_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Return each doctor's average gap in days between consecutive appointments, or null with fewer than two.

    The gaps sum to the span between the first and last appointment, so no sort is needed.
    """
    tables = Tables(spark, source)
    span_days = calendar_days("first_appointment", "last_appointment").cast(
        "decimal(10,0)"
    )
    mean_gap = rounded_quotient(
        span_days, col("dated_appointments") - 1, places=1
    ).cast("decimal(12,1)")
    gaps = tables.shared(doctor_totals).select(
        "doctor_id", mean_gap.alias("avg_gaps_between")
    )
    return get_doctor_names(tables).join(gaps, "doctor_id", "left").orderBy("doctor_id")
