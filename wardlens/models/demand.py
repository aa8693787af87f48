"""Forecast appointment demand by department."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, sequence, weekday

from wardlens.conventions import EXTRACT_DATE
from wardlens.functions.dates import calendar_days, to_day, midnight
from wardlens.plans.departments import sum_by_department
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import Source, Tables

# Weekly exponential decay factor with a half-life of four weeks.
_WEEKLY_DECAY = 0.5 ** (1 / 4)

# Appointment count at which a department's weekday pattern has the same weight as the hospital-wide prior.
_PATTERN_PRIOR_APPOINTMENTS = 1000


def forecast_department_demand(
    spark: SparkSession, source: Source, *, as_of: date = EXTRACT_DATE, days: int = 28
) -> DataFrame:
    """Return forecast and actual daily appointments per department for the ``days`` days before ``as_of``.

    The forecast uses only data from before that period. It multiplies the department's exponentially smoothed weekly
    demand by the weekday's share of the week. For small departments, that share shrinks toward the hospital-wide one.
    To forecast ahead, set ``as_of`` to a future date; ``actual`` then holds the appointments booked so far.
    """
    tables = Tables(spark, source)
    start_date = as_of - timedelta(days)
    end_date = as_of - timedelta(1)
    doctor_demand_df = (
        tables["appointment"]
        .filter(col("appt_datetime") < midnight(as_of))
        .groupBy("doctor_id", to_day("appt_datetime").alias("day"))
        .agg(count("*").alias("demand"))
    )
    daily_demand_df = materialize(
        sum_by_department(doctor_demand_df, tables, "day").drop("name")
    )
    history_df = daily_demand_df.filter(col("day") < start_date)

    levels_df = history_df.groupBy("dept_id").agg(
        _weighted_weekly_demand(start_date).alias("level"),
        F.sum("demand").alias("all_days"),
    )
    weekday_demand_df = history_df.groupBy(
        "dept_id", weekday("day").alias("weekday")
    ).agg(F.sum("demand").alias("on_weekday"))

    day_window = Window.partitionBy("day")
    hospital_share = F.sum("on_weekday").over(day_window) / F.sum("all_days").over(
        day_window
    )
    prior_weight = _PATTERN_PRIOR_APPOINTMENTS
    weekday_share = (col("on_weekday") + prior_weight * hospital_share) / (
        col("all_days") + prior_weight
    )
    return (
        levels_df.withColumn("day", explode(sequence(lit(start_date), lit(end_date))))
        .withColumn("weekday", weekday("day"))
        .join(weekday_demand_df, ["dept_id", "weekday"], "left")
        .join(daily_demand_df, ["dept_id", "day"], "left")
        .fillna(0, ["on_weekday", "demand"])
        .select(
            "dept_id",
            col("day").alias("forecast_date"),
            col("demand").alias("actual"),
            (col("level") * weekday_share).alias("forecast"),
        )
    )


def _weighted_weekly_demand(start_date: date) -> Column:
    """Build an aggregate expression for exponentially weighted mean weekly demand.

    Covers every week from the department's first up to ``start_date``, including weeks with no appointments.
    """
    weeks_back = floor((calendar_days("day", start_date) - 1) / 7)
    total_weight = (1 - F.pow(lit(_WEEKLY_DECAY), F.max(weeks_back) + 1)) / (
        1 - _WEEKLY_DECAY
    )
    return F.sum(col("demand") * F.pow(lit(_WEEKLY_DECAY), weeks_back)) / total_weight
