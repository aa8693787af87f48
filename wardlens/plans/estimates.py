"""Approximate distinct counts and percentiles, using compact sketches that are merged before the shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    unix_date,
    when,
)

from wardlens.functions.dates import to_day, month_start, elapsed_whole_units
from wardlens.operators.frames import union_by_name
from wardlens.plans.flow import get_completed_visits
from wardlens.sources.tables import Source, Tables

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def _patient_sketch() -> Column:
    return hll_sketch_agg("patient_id", _HLL_LG_CONFIG_K).alias("sketch")


def approx_distinct_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Count appointments and estimate distinct patients per department and month, with subtotals and a grand total.

    HLL sketches are built once at the finest grain, then merged to compute the totals.
    """
    tables = Tables(spark, source)
    has_dept = col("dept_id").isNotNull()
    has_month = col("month_start").isNotNull()
    grain = (
        when(has_dept & has_month, "department_month")
        .when(has_dept, "department")
        .when(has_month, "month")
        .otherwise("all")
    )
    return (
        tables["appointment"]
        .filter(col("patient_id").isNotNull() & col("appt_datetime").isNotNull())
        .join(tables["doctor"].filter(has_dept), "doctor_id")
        .groupBy("dept_id", month_start("appt_datetime").alias("month_start"))
        .agg(count("*").alias("appointments"), _patient_sketch())
        .cube("dept_id", "month_start")
        .agg(
            F.sum("appointments").alias("appointments"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("patients"),
        )
        .select(grain.alias("grain"), "*")
    )


def approx_rolling_active_patients(
    spark: SparkSession, source: Source, *, days: int = 90
) -> DataFrame:
    """Estimate distinct patients over a trailing window of ``days`` days, for each day with encounters.

    An encounter is a completed appointment or an admission.
    """
    tables = Tables(spark, source)
    visits = get_completed_visits(tables["appointment"]).select(
        "patient_id", to_day("appt_datetime").alias("day")
    )
    stays = (
        tables["admission"]
        .select("patient_id", to_day("admit_date").alias("day"))
        .dropna()
    )
    daily = (
        union_by_name([visits, stays])
        .groupBy("day")
        .agg(count("*").alias("encounters"), _patient_sketch())
    )
    return _with_trailing_sketch(daily, days).select(
        col("day").alias("activity_date"),
        "encounters",
        hll_sketch_estimate("trailing").alias("active_patients"),
    )


def _with_trailing_sketch(daily: DataFrame, days: int) -> DataFrame:
    """Add ``trailing``, the union of the sketches in the window of ``days`` days ending on each ``day``.

    Dates are partitioned into blocks of that length, so every window is a suffix of one block plus a prefix of
    the next. Each row is replicated into the next block, where both parts are computed as running unions. Each
    sketch is therefore merged twice, rather than once per window that contains it.
    """
    epoch_day = unix_date("day")
    is_replica = col("carried")
    replicated = daily.withColumn("carried", explode(lit([False, True]))).withColumns(
        {
            "block": floor(epoch_day / days) + is_replica.cast("int"),
            "offset": pmod(epoch_day, lit(days)),
        }
    )
    running_window = Window.partitionBy("block").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward = running_window.orderBy("offset", "carried")
    backward = running_window.orderBy(desc("offset"), "carried")
    prefix_sketch = hll_union_agg(when(~is_replica, col("sketch"))).over(forward)
    suffix_sketch = hll_union_agg(when(is_replica, col("sketch"))).over(backward)
    # An empty union has the default lgConfigK, so it cannot be merged with these sketches.
    trailing = when(
        bool_or(is_replica).over(backward), hll_union(prefix_sketch, suffix_sketch)
    ).otherwise(prefix_sketch)
    return replicated.withColumn("trailing", trailing).filter(~is_replica)


def approx_wait_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each doctor's p50, p90 and p99 wait from booking to visit, in whole minutes.

    Each percentile is an observed wait for that doctor, with a relative rank error of at most 0.1%. Appointments
    created after the visit are excluded.
    """
    percentiles = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
    minutes = elapsed_whole_units("minute", "created_at", "appt_datetime")
    return (
        Tables(spark, source)["appointment"]
        .filter(
            col("doctor_id").isNotNull() & (col("created_at") <= col("appt_datetime"))
        )
        .groupBy("doctor_id")
        .agg(
            count("*").alias("waits"),
            percentile_approx(minutes, list(percentiles.values()), 1000).alias("found"),
        )
        .select(
            "doctor_id",
            "waits",
            *[col("found")[index].alias(name) for index, name in enumerate(percentiles)]
        )
    )
