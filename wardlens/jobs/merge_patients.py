"""Merge duplicate registrations into one patient record per person."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    max_by,
    when,
    zeroifnull,
)

from wardlens.jobs.parallel import run_in_parallel
from wardlens.operators.frames import union_by_name
from wardlens.operators.joins import lookup
from wardlens.operators.sieve import BloomFilter
from wardlens.plans.identity import patient_identity_clusters
from wardlens.sources.outputs import Run
from wardlens.sources.schema import TABLE_SCHEMAS, PATIENT, Table
from wardlens.sources.scratch import materialize, scratch_scope
from wardlens.sources.tables import Location, Source, Tables

_PATIENT_CHILD_TABLES = [
    name
    for name, table in TABLE_SCHEMAS.items()
    if any(key.parent == PATIENT.name for key in table.foreign_keys)
]


def merge_duplicate_patients(
    spark: SparkSession, source: Source, output_dir: Location | None = None
) -> DataFrame:
    """Merge each identity cluster into one patient and reassign its visits, stays, orders, results and bills.

    The merged patient takes the cluster's lowest ID and, for every other column, the non-null value with the highest
    registration ID. Null and unknown patient IDs are preserved, and no events are dropped. The six tables are written
    along with ``patient_id_map``. For each merged patient, the result counts its ``registrations``, the
    ``event_rows`` that now reference it, and how many of those were reassigned (``moved_rows``).
    """
    tables = Tables(spark, source, strict=True)
    inputs = {name: tables[name] for name in [PATIENT.name, *_PATIENT_CHILD_TABLES]}
    with Run("merge_duplicate_patients", tables, output_dir) as run, scratch_scope():
        clusters_df = patient_identity_clusters(spark, tables).selectExpr(
            "patient_id", "master_patient_id AS merged_id"
        )
        id_map_df = materialize(
            run.store("patient_id_map", clusters_df).filter("patient_id != merged_id")
        )
        # Most rows belong to no cluster, so the Bloom filter lets them pass through without a shuffle.
        bloom_filter = BloomFilter(
            id_map_df.select(explode(array("patient_id", "merged_id")))
        )

        outputs = {
            name: _reassign_events(
                inputs[name], TABLE_SCHEMAS[name], id_map_df, bloom_filter
            )
            for name in _PATIENT_CHILD_TABLES
        }
        outputs[PATIENT.name] = _merge_patient_records(
            inputs[PATIENT.name], id_map_df, bloom_filter
        )
        written = run_in_parallel(
            spark,
            outputs,
            lambda name: run.store_declared(TABLE_SCHEMAS[name], outputs[name]),
        )
        return run.store("merge_summary", _build_summary(inputs, written, id_map_df))


def _merged_id() -> Column:
    return coalesce("merged_id", "patient_id")


def _reassign_events(
    events_df: DataFrame, table: Table, id_map_df: DataFrame, bloom_filter: BloomFilter
) -> DataFrame:
    candidates_df = lookup(
        bloom_filter.suspects(events_df, col("patient_id")),
        id_map_df,
        "patient_id",
        row_id=table.key,
    )
    unchanged_df = bloom_filter.strangers(events_df, col("patient_id"))
    return union_by_name(
        [
            unchanged_df,
            candidates_df.withColumn("patient_id", _merged_id()).drop("merged_id"),
        ]
    )


def _merge_patient_records(
    patients_df: DataFrame, id_map_df: DataFrame, bloom_filter: BloomFilter
) -> DataFrame:
    candidates_df = bloom_filter.suspects(patients_df, col("patient_id")).join(
        id_map_df, "patient_id", "left"
    )
    candidates_df = candidates_df.withColumns(
        {"registration": col("patient_id"), "patient_id": _merged_id()}
    )
    latest_non_null = [
        max_by(name, when(isnotnull(name), col("registration"))).alias(name)
        for name in PATIENT.columns[1:]
    ]
    return union_by_name(
        [
            bloom_filter.strangers(patients_df, col("patient_id")),
            candidates_df.groupBy("patient_id").agg(*latest_non_null),
        ]
    )


def _build_summary(
    inputs: dict[str, DataFrame], outputs: dict[str, DataFrame], id_map_df: DataFrame
) -> DataFrame:
    def count_events(tables: dict[str, DataFrame]) -> DataFrame:
        patient_ids_df = union_by_name(
            tables[name].select("patient_id") for name in _PATIENT_CHILD_TABLES
        )
        return patient_ids_df.groupBy("patient_id").agg(count("*").alias("event_rows"))

    merge_counts_df = (
        id_map_df.join(count_events(inputs), "patient_id", "left")
        .groupBy(col("merged_id").alias("patient_id"))
        .agg(count("*").alias("others"), F.sum("event_rows").alias("moved_rows"))
    )
    summary_df = (
        outputs[PATIENT.name]
        .join(count_events(outputs), "patient_id", "left")
        .join(merge_counts_df, "patient_id", "left")
    )
    return summary_df.select(
        *PATIENT.columns,
        (zeroifnull("others") + 1).alias("registrations"),
        zeroifnull("event_rows").alias("event_rows"),
        zeroifnull("moved_rows").alias("moved_rows"),
    )
