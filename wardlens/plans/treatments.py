"""Treatment and admission cost reports."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    greatest,
    isnotnull,
    lit,
    lower,
    product,
    size,
    try_divide,
    zeroifnull,
)

from wardlens.conventions import EXTRACT_DATE
from wardlens.functions.dates import calendar_days, midnight
from wardlens.functions.money import MONEY, money_or_zero
from wardlens.operators.frames import union_by_name
from wardlens.operators.intervals import sum_in_ranges
from wardlens.operators.joins import lookup
from wardlens.operators.ranking import top_n_per_key
from wardlens.plans.people import with_patient_name
from wardlens.sources.scratch import materialize, settled
from wardlens.sources.tables import Source, Tables


def get_treatments_with_id(tables: Tables, id_column: str) -> DataFrame:
    """Return treatments with ``patient_id`` or ``doctor_id`` from the admission, falling back to the appointment."""
    stays = tables["admission"].select("admission_id", col(id_column).alias("of_stay"))
    visits = tables["appointment"].select(
        "appointment_id", col(id_column).alias("of_visit")
    )
    # Most treatments have a null appointment_id, so they bypass the join with appointment, the largest table.
    treatments = tables["treatment"]
    has_visit = isnotnull("appointment_id")
    with_visit = union_by_name(
        [
            treatments.filter(~has_visit),
            treatments.filter(has_visit).join(visits, "appointment_id", "left"),
        ]
    )
    enriched = lookup(with_visit, stays, "admission_id", row_id="treatment_id")
    return enriched.withColumn(id_column, coalesce("of_stay", "of_visit")).drop(
        "of_stay", "of_visit"
    )


def treatment_costs(tables: Tables) -> DataFrame:
    """Return the total ``treatment_cost`` per ``admission_id`` with treatments; null if all its costs are null."""
    return (
        tables["treatment"]
        .groupBy("admission_id")
        .agg(F.sum("unit_cost").cast(MONEY).alias("treatment_cost"))
    )


def common_treatments(
    spark: SparkSession, source: Source, *, limit: int | None = None
) -> DataFrame:
    """Count treatments by exact description, most frequent first.

    The ``patients`` column counts treatments, not distinct patients, so a patient treated twice counts twice.
    """
    counts = (
        Tables(spark, source)["treatment"]
        .groupBy("description")
        .agg(count("*").alias("patients"))
    )
    ranking = counts.orderBy(desc("patients"), asc_nulls_last("description"))
    return ranking if limit is None else ranking.limit(limit)


def average_admission_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean treatment cost per stay as a single row. Stays without treatments count as 0."""
    tables = Tables(spark, source)
    costs = tables["admission"].join(
        tables.shared(treatment_costs), "admission_id", "left"
    )
    total_cost = zeroifnull(F.sum("treatment_cost")).cast("double")
    return costs.agg(try_divide(total_cost, count("*")).alias("avg_admission_cost"))


def _get_stay_treatment_costs(tables: Tables) -> DataFrame:
    costs = tables.shared(treatment_costs).withColumnRenamed(
        "treatment_cost", "total_treatment_cost"
    )
    return (
        tables["admission"]
        .select("admission_id", "patient_id")
        .join(costs, "admission_id")
    )


def costliest_admissions(
    spark: SparkSession, source: Source, *, limit: int = 20
) -> DataFrame:
    """Return the stays with the highest treatment cost, with patient names.

    Stays whose treatment costs are all null sort first.
    """
    tables = Tables(spark, source)
    stays = with_patient_name(_get_stay_treatment_costs(tables), tables)
    return stays.orderBy(
        desc_nulls_first("total_treatment_cost"), "admission_id"
    ).limit(limit)


def costliest_admission_per_patient(
    spark: SparkSession, source: Source, *, limit: int = 20
) -> DataFrame:
    """Return the top patients ranked by their most expensive stay, one row per patient."""
    tables = Tables(spark, source)
    sort_order = [desc_nulls_last("total_treatment_cost"), asc("admission_id")]
    costliest_stays = top_n_per_key(
        _get_stay_treatment_costs(tables), ["patient_id"], sort_order, 1
    ).drop("place")
    return with_patient_name(costliest_stays, tables).orderBy(*sort_order).limit(limit)


def complex_admissions(
    spark: SparkSession, source: Source, *, terms: Sequence[str] = ("X-Ray", "Surgery")
) -> DataFrame:
    """Return stays where each of ``terms`` appears in at least one treatment description (case-insensitive)."""
    tables = Tables(spark, source)
    term_conditions = [lower("description").contains(term.lower()) for term in terms]
    matching_stays = (
        tables["treatment"]
        .filter(reduce(or_, term_conditions))
        .groupBy("admission_id")
        .agg(reduce(and_, map(bool_or, term_conditions)).alias("has_all"))
        .filter(col("has_all"))
    )
    return (
        with_patient_name(
            tables["admission"].join(matching_stays, "admission_id", "left_semi"),
            tables,
        )
        .select("admission_id", "patient_id", "patient_name")
        .orderBy("patient_id", "admission_id")
    )


def admission_full_cost(
    spark: SparkSession, source: Source, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute the room, treatment, lab and total cost of every stay.

    Open stays are charged up to the start of ``as_of``. A lab sample is charged to each of the patient's stays that
    covers the sample time. Missing prices count as 0.
    """
    tables = Tables(spark, source)
    stay_end = coalesce("discharge_date", midnight(as_of))
    samples = (
        tables["lab_result"]
        .join(tables["lab_test"], "lab_test_id")
        .selectExpr(
            "patient_id", "lab_result_id AS id", "sample_taken AS time", "cost AS value"
        )
    )
    stays = sum_in_ranges(
        tables["admission"],
        samples,
        key="patient_id",
        row_id="admission_id",
        ranges={"lab_cost": (col("admit_date"), stay_end)},
    ).join(treatment_costs(tables), "admission_id", "left")

    cost_components = {
        "room_cost": col("nights") * col("daily_charge"),
        "treatment_cost": col("treatment_cost"),
        "lab_cost": col("lab_cost"),
    }
    return (
        lookup(
            stays,
            tables["room"].select("room_id", "daily_charge"),
            "room_id",
            row_id="admission_id",
        )
        .withColumn("nights", greatest(calendar_days("admit_date", stay_end), lit(0)))
        .select(
            "admission_id",
            "nights",
            *[money_or_zero(cost).alias(name) for name, cost in cost_components.items()]
        )
        .withColumn(
            "total_cost", sum(col(name) for name in cost_components).cast(MONEY)
        )
    )


@settled
def treatment_bundles(
    spark: SparkSession, source: Source, *, min_stays: int = 5, one_in: int = 1000
) -> DataFrame:
    """Find sets of two or more treatments shared by at least ``min_stays`` stays, with support >= ``1 / one_in``.

    Treatments are identified by exact description, and only stays with a non-null treatment description count.
    ``support`` is the fraction of those stays that contain the set, and ``lift`` is its ratio to the support expected
    if the treatments were independent. Frequent itemsets are mined with FP-growth, which avoids enumerating the
    subsets of each stay.
    """
    tables = Tables(spark, source)
    treatments = tables["treatment"].filter(col("description").isNotNull())
    items = treatments.select("admission_id", "description").distinct()
    items = materialize(items.join(tables["admission"], "admission_id", "left_semi"))
    stay_count = items.select("admission_id").distinct().count()
    min_count = max(min_stays, -(-stay_count // one_in))

    # Infrequent items cannot be in a bundle. Pruning them caps basket size at the number of frequent items,
    # even for a hot key.
    frequent_items = materialize(
        items.groupBy("description").count().filter(col("count") >= min_count)
    )
    items_by_stay = items.join(frequent_items, "description", "left_semi").groupBy(
        "admission_id"
    )
    baskets = materialize(
        items_by_stay.agg(collect_list("description").alias("items")).filter(
            size("items") > 1
        )
    )
    # FPGrowth converts minSupport to a count by rounding up; subtract 0.5 to guard against floating-point error.
    min_support = (min_count - 0.5) / max(baskets.count(), min_count)
    bundles = (
        FPGrowth(minSupport=min_support)
        .fit(baskets)
        .freqItemsets.filter(size("items") > 1)
    )

    bundle_items = bundles.selectExpr(
        "sort_array(items) AS descriptions", "freq", "explode(items) AS description"
    )
    expected_support = product(col("count") / stay_count).alias("by_chance")
    support = col("freq") / stay_count
    return (
        bundle_items.join(frequent_items, "description")
        .groupBy("descriptions", "freq")
        .agg(expected_support)
        .select("descriptions", "freq", support, support / col("by_chance"))
        .toDF("descriptions", "stays", "support", "lift")
    )
