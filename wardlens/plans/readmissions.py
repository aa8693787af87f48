"""Readmission reports: patients admitted again shortly after a discharge."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from wardlens.conventions import EXTRACT_DATE, READMISSION_DAYS
from wardlens.functions.dates import (
    calendar_days,
    to_day,
    midnight,
    month_start,
    one_microsecond,
)
from wardlens.operators.graphs import find_roots, with_tree_sizes
from wardlens.operators.intervals import sum_in_ranges
from wardlens.operators.ordered import OrderedGroups
from wardlens.plans.departments import sum_by_department
from wardlens.plans.people import with_patient_name
from wardlens.sources.tables import Source, Tables


def readmissions(
    spark: SparkSession, source: Source, *, under_days: int = READMISSION_DAYS
) -> DataFrame:
    """Return completed stays where the patient's next completed stay starts under ``under_days`` days after discharge.

    Overlapping stays are included with a negative gap. Open stays are ignored.
    """
    tables = Tables(spark, source)
    completed_stays = tables["admission"].filter(col("discharge_date").isNotNull())
    return _get_consecutive_stays(
        tables, completed_stays, col("gaps_between_next_admit") < under_days
    )


def readmissions_including_open(
    spark: SparkSession, source: Source, *, days: int = READMISSION_DAYS
) -> DataFrame:
    """Return stays where the patient's next stay, open or completed, starts 0 to ``days`` days after discharge."""
    tables = Tables(spark, source)
    return _get_consecutive_stays(
        tables, tables["admission"], col("gaps_between_next_admit").between(0, days)
    )


def _get_consecutive_stays(
    tables: Tables, admissions: DataFrame, gap_condition: Column
) -> DataFrame:
    dated_admissions = admissions.filter(col("admit_date").isNotNull())
    stays = dated_admissions.select(
        "admission_id", "patient_id", "admit_date", "discharge_date"
    )
    gaps = (
        OrderedGroups(stays, "patient_id", ["admit_date", "admission_id"])
        .with_previous(["admit_date", "discharge_date"], "earlier")
        .select(
            "patient_id",
            "admission_id",
            to_day("earlier.admit_date").alias("admit_date"),
            to_day("earlier.discharge_date").alias("discharge_date"),
            to_day("admit_date").alias("next_admit_date"),
            calendar_days("earlier.discharge_date", "admit_date").alias(
                "gaps_between_next_admit"
            ),
        )
        .filter(gap_condition)
    )
    return (
        with_patient_name(gaps, tables)
        .orderBy("patient_id", "admit_date", "admission_id")
        .drop("admission_id")
    )


def link_readmissions(
    admissions: DataFrame, under_days: int, *, only: Column | bool = True
) -> DataFrame:
    """Link each readmission to its prior stay, returning ``prior_admission_id`` and ``gap_days``.

    The prior stay is the most recently discharged of those that started earlier and had ended by this admission,
    with ties broken by highest id. The gap must be fewer than ``under_days`` calendar days. ``only`` filters
    the candidate readmissions, but not the candidate prior stays.

    This is an as-of lookup that avoids a self-join. Each stay emits an event when it first becomes eligible as a
    prior stay, and each admission takes the running maximum over those events.
    """
    eligible_from = greatest("discharge_date", col("admit_date") + one_microsecond())
    event_structs = [
        struct(
            when(col("discharge_date").isNotNull(), eligible_from).alias("time"),
            lit(False).alias("admits"),
        ),
        struct(
            when(lit(only), col("admit_date")).alias("time"), lit(True).alias("admits")
        ),
    ]
    events = (
        admissions.filter(col("admit_date").isNotNull())
        .select(
            "patient_id",
            "admission_id",
            "discharge_date",
            inline(array(*event_structs)),
        )
        .filter(col("time").isNotNull())
    )
    prior_candidate = when(~col("admits"), struct("discharge_date", "admission_id"))
    return (
        OrderedGroups(events, "patient_id", ["time", "admits", "admission_id"])
        .running_max(prior_candidate, "prior")
        .filter(col("admits"))
        .select(
            "admission_id",
            "patient_id",
            col("time").alias("admit_date"),
            col("prior.admission_id").alias("prior_admission_id"),
            calendar_days("prior.discharge_date", "time").alias("gap_days"),
        )
        .filter(col("gap_days") < under_days)
    )


def readmission_chains(
    spark: SparkSession, source: Source, *, under_days: int = READMISSION_DAYS
) -> DataFrame:
    """Map every stay to the index stay at the start of its readmission chain.

    ``depth`` is the number of links to the index stay, and ``chain_size`` is the number of stays that share it.
    """
    admissions = Tables(spark, source)["admission"]
    edges = link_readmissions(admissions, under_days).selectExpr(
        "admission_id AS node", "prior_admission_id AS parent"
    )
    chains = with_tree_sizes(find_roots(edges)).withColumnRenamed(
        "node", "admission_id"
    )
    return admissions.join(chains, "admission_id", "left").select(
        "admission_id",
        "patient_id",
        coalesce("root", "admission_id").alias("index_admission_id"),
        zeroifnull("depth").alias("depth"),
        coalesce("size", lit(1)).alias("chain_size"),
    )


def readmission_rates(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = EXTRACT_DATE,
    under_days: int = READMISSION_DAYS
) -> DataFrame:
    """Compute the readmission rate by department and discharge month.

    A discharge counts as readmitted if the patient has a stay with a later admit date that starts at or after the
    discharge, and fewer than ``under_days`` calendar days after it. Duplicate and overlapping stays are evaluated
    independently. Discharges without a complete follow-up window are excluded, since they would bias the rate
    downward.
    """
    tables = Tables(spark, source)
    stays = tables["admission"].filter(
        col("patient_id").isNotNull() & col("admit_date").isNotNull()
    )
    window_start = greatest("discharge_date", col("admit_date") + one_microsecond())
    discharges = sum_in_ranges(
        stays.filter(col("discharge_date") < midnight(as_of, days=1 - under_days)),
        stays.selectExpr(
            "patient_id", "admission_id AS id", "admit_date AS time", "1 AS value"
        ),
        key="patient_id",
        row_id="admission_id",
        ranges={
            "returns": (
                window_start,
                midnight("discharge_date", days=under_days) - one_microsecond(),
            )
        },
    )
    per_doctor = discharges.groupBy(
        "doctor_id", month_start("discharge_date").alias("month_start")
    ).agg(
        count("*").alias("discharges"), count_if(col("returns") > 0).alias("readmitted")
    )
    totals = sum_by_department(per_doctor, tables, "month_start").drop("name")
    return totals.withColumn("readmission_rate", col("readmitted") / col("discharges"))
