"""Department activity reports. Events map to their doctor's department and are excluded if either is unknown."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, try_divide

from wardlens.conventions import EXTRACT_DATE, NO_SHOW
from wardlens.functions.dates import (
    SECONDS_PER_DAY,
    to_day,
    elapsed_seconds,
    midnight,
    month_start,
)
from wardlens.functions.money import money_or_zero
from wardlens.operators.frames import union_by_name
from wardlens.plans.treatments import get_treatments_with_id
from wardlens.sources.tables import Source, Tables


def sum_by_department(per_doctor: DataFrame, tables: Tables, *keys: str) -> DataFrame:
    """Sum all measures in ``per_doctor`` by department (``dept_id`` and ``name``) and ``keys``.

    Both joins run on pre-aggregated rows, so neither a high-volume doctor nor a large department causes join skew.
    """
    measures = [name for name in per_doctor.columns if name not in ("doctor_id", *keys)]
    totals = (
        per_doctor.join(tables["doctor"].select("doctor_id", "dept_id"), "doctor_id")
        .groupBy("dept_id", *keys)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    return tables["department"].select("dept_id", "name").join(totals, "dept_id")


def length_of_stay_by_department(
    spark: SparkSession, source: Source, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return the mean length of stay, in 24-hour days, by the admitting doctor's department.

    Stays without a discharge date are measured up to the start of ``as_of``.
    """
    tables = Tables(spark, source)
    stay_seconds = elapsed_seconds(
        "admit_date", coalesce("discharge_date", midnight(as_of))
    )
    per_doctor = (
        tables["admission"]
        .groupBy("doctor_id")
        .agg(F.sum(stay_seconds).alias("seconds"), count("admit_date").alias("stays"))
    )
    mean_days = try_divide(col("seconds").cast("double"), "stays") / SECONDS_PER_DAY
    totals = sum_by_department(per_doctor, tables)
    return totals.select("dept_id", "name", mean_days.alias("avg_stay")).orderBy(
        "dept_id"
    )


def department_daily_pivot(
    spark: SparkSession, source: Source, *, as_of: date = EXTRACT_DATE, days: int = 7
) -> DataFrame:
    """Pivot appointment counts per department into one column for each of the last ``days`` days.

    ``d0`` is the earliest day. Every department that ever had an appointment is included, with a row of zeros
    if it had none in the period.
    """
    tables = Tables(spark, source)
    day_columns = {
        f"d{offset}": as_of - timedelta(days - 1 - offset) for offset in range(days)
    }
    per_doctor = (
        tables["appointment"]
        .select("doctor_id", to_day("appt_datetime").alias("day"))
        .groupBy("doctor_id")
        .agg(
            *[
                count_if(col("day") == day).alias(name)
                for name, day in day_columns.items()
            ]
        )
    )
    totals = sum_by_department(per_doctor, tables)
    return totals.withColumn(
        "total_appt", sum(col(name) for name in day_columns)
    ).orderBy("dept_id")


def department_monthly_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly activity metrics per department.

    The metrics are appointments, no-shows, admissions, prescriptions, lab orders and treatment cost.
    """
    tables = Tables(spark, source)

    def agg_monthly(
        df: DataFrame, doctor_col: str, time_col: str, **measures: Column
    ) -> DataFrame:
        return (
            df.filter(col(time_col).isNotNull())
            .groupBy(
                col(doctor_col).alias("doctor_id"),
                month_start(time_col).alias("month_start"),
            )
            .agg(*[measure.alias(name) for name, measure in measures.items()])
        )

    row_count = count("*")
    no_shows = count_if(col("status") == NO_SHOW)
    treatments = get_treatments_with_id(tables, "doctor_id")
    per_doctor = union_by_name(
        [
            agg_monthly(
                tables["appointment"],
                "doctor_id",
                "appt_datetime",
                appointments=row_count,
                no_shows=no_shows,
            ),
            agg_monthly(
                tables["admission"], "doctor_id", "admit_date", admissions=row_count
            ),
            agg_monthly(
                tables["prescription"],
                "doctor_id",
                "start_date",
                prescriptions=row_count,
            ),
            agg_monthly(
                tables["lab_result"], "ordered_by", "sample_taken", lab_orders=row_count
            ),
            agg_monthly(
                treatments,
                "doctor_id",
                "performed_on",
                treatment_cost=F.sum("unit_cost"),
            ),
        ]
    )
    totals = sum_by_department(per_doctor, tables, "month_start").drop("name")
    return totals.withColumn("treatment_cost", money_or_zero("treatment_cost")).fillna(
        0
    )
