"""Duplicate detection and entity resolution for patient records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    desc,
    inline,
    lit,
    nullif,
    struct,
)

from wardlens.conventions import PLACEHOLDER_PHONE
from wardlens.functions.names import normalize_for_matching, full_name
from wardlens.operators.graphs import connected_components, with_tree_sizes
from wardlens.operators.joins import join_group_values
from wardlens.operators.spelling import find_pairs_within_one_edit
from wardlens.sources.tables import Source, Tables

MATCH_KEY_COLUMNS = ["dob", "trait", "parts"]


def duplicate_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full name and birth date combinations shared by two or more patient records.

    Names must match exactly. Nulls compare as equal, for both names and birth dates.
    """
    return (
        Tables(spark, source)["patient"]
        .groupBy(full_name().alias("patient_name"), "dob")
        .agg(count("*").alias("cnt"))
        .filter(col("cnt") >= 2)
        .orderBy(desc("cnt"), "patient_name", "dob")
    )


def near_duplicate_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of patient records with the same birth date and names within an edit distance of 1.

    Matching ignores leading and trailing spaces and ASCII letter case.
    """
    normalized_name = concat(
        normalize_for_matching("first_name"),
        lit(" "),
        normalize_for_matching("last_name"),
    )
    patients = (
        Tables(spark, source)["patient"]
        .dropna(subset=["first_name", "last_name", "dob"])
        .select(
            col("patient_id").alias("id"),
            col("dob").alias("block"),
            normalized_name.alias("text"),
        )
    )
    return find_pairs_within_one_edit(patients).withColumnsRenamed(
        {"id": "patient_id", "other_id": "other_patient_id", "block": "dob"}
    )


def patient_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Assign one master id to each cluster of directly or transitively linked patient records.

    Two records are linked if they share a birth date plus a phone, an email, or both first and last name. The
    master id is the lowest patient id in the cluster.
    """
    clustered = with_identity_cluster(Tables(spark, source)["patient"])
    return clustered.select("patient_id", "master_patient_id", "cluster_size")


def with_identity_cluster(patients: DataFrame) -> DataFrame:
    """Add ``master_patient_id`` and ``cluster_size``, based on the links among the given patient records."""
    clusters = with_tree_sizes(
        connected_components(_build_identity_edges(patients))
    ).withColumnRenamed("node", "patient_id")
    return patients.join(clusters, "patient_id", "left").select(
        *patients.columns,
        coalesce("root", "patient_id").alias("master_patient_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def build_match_keys(patients: DataFrame, passthrough_col: str) -> DataFrame:
    """Return ``passthrough_col`` and ``MATCH_KEY_COLUMNS``, with one row per patient record and match key.

    Records that share a match key are linked.
    """
    match_fields = {
        "phone": [nullif(normalize_for_matching("phone"), lit(PLACEHOLDER_PHONE))],
        "email": [normalize_for_matching("email")],
        "name": [
            normalize_for_matching("first_name"),
            normalize_for_matching("last_name"),
        ],
    }
    key_structs = [
        struct(lit(field).alias("trait"), array(*parts).alias("parts"))
        for field, parts in match_fields.items()
    ]
    return (
        patients.filter(col("dob").isNotNull()).select(
            passthrough_col, "dob", inline(array(*key_structs))
        )
        # A null part makes the predicate null, so keys with null parts are dropped along with those with empty parts.
        .filter(~array_contains("parts", ""))
    )


def _build_identity_edges(patients: DataFrame) -> DataFrame:
    """Build an edge from each record to the lowest patient id with the same match key.

    This connects a group of n records with n - 1 edges (plus a self-loop) instead of all pairs.
    """
    match_keys = build_match_keys(patients, "patient_id")
    key_stats = match_keys.groupBy(*MATCH_KEY_COLUMNS).agg(
        F.min("patient_id").alias("lowest"), count("*").alias("holders")
    )
    edges = join_group_values(
        match_keys, key_stats.filter(col("holders") > 1), MATCH_KEY_COLUMNS
    )
    return edges.select(col("patient_id").alias("a"), col("lowest").alias("b"))
