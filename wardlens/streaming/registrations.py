"""Incrementally maintain master patient ids from the registration feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from wardlens.operators.frames import union_by_name
from wardlens.operators.ranking import latest_per_key
from wardlens.operators.sieve import BloomFilter
from wardlens.plans.identity import (
    MATCH_KEY_COLUMNS,
    build_match_keys,
    with_identity_cluster,
)
from wardlens.sources.changes import DELETE, INSERT, UPDATE
from wardlens.sources.schema import REGISTRATION_FEED
from wardlens.sources.scratch import materialize, scratch_scope
from wardlens.sources.tables import Location, Tables
from wardlens.streaming.live_table import DELETED_COLUMN, MergeOnReadTable, as_changes
from wardlens.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    create_empty_extract,
    run_micro_batches,
    prepare_stream_folder,
)

_DETAIL_COLUMNS = ["patient_id", "first_name", "last_name", "dob", "phone", "email"]
_MASTER_ID_COLUMN = "master_patient_id"


def stream_patient_identity(
    spark: SparkSession,
    source: Location,
    output_dir: Location | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER
) -> DataFrame:
    """Maintain master patient ids as registrations are inserted, updated and deleted.

    The highest ``change_id`` wins for each registration, and the clusters match ``patient_identity_clusters``.
    Each micro-batch recomputes only the clusters that its registrations leave or match, which may split or merge them.
    Changes with a null patient id or an unknown operation are deduplicated and written to ``quarantine``.
    """
    tables = Tables(spark, source, strict=True)
    output = prepare_stream_folder(spark, output_dir, "stream_patient_identity")
    registrations = MergeOnReadTable(output / "registrations", ["patient_id"])
    quarantine = MergeOnReadTable(output / "quarantine", ["change_id"])
    quarantine.create(
        _with_validation_error(create_empty_extract(spark, REGISTRATION_FEED))
    )
    if not registrations.exists():
        with scratch_scope():
            initial_df = tables["patient"].select(
                *_DETAIL_COLUMNS, lit(None).cast("bigint").alias("change_id")
            )
            registrations.create(with_identity_cluster(initial_df))

    def process_batch(batch_df: DataFrame, version: int) -> None:
        batch_df = materialize(batch_df)
        invalid_df = batch_df.filter(col("fault").isNotNull()).dropDuplicates(
            ["change_id"]
        )
        quarantine.apply(as_changes(invalid_df, sequence=version), version)
        valid_df = batch_df.filter(col("fault").isNull()).select(
            *_DETAIL_COLUMNS, "change_id", "op"
        )
        previous_df = registrations.read_with_markers(version - 1)
        registrations.apply(
            _get_affected_registrations(
                materialize(_deciding(valid_df, previous_df)), previous_df, version
            ),
            version,
        )

    run_micro_batches(
        source, REGISTRATION_FEED, _with_validation_error, process_batch, output, pace
    )
    return registrations.read().select("patient_id", _MASTER_ID_COLUMN, "cluster_size")


def _with_validation_error(feed: DataFrame) -> DataFrame:
    is_valid_op = coalesce(col("op").isin(INSERT, UPDATE, DELETE), lit(False))
    return feed.withColumn(
        "fault",
        when(col("patient_id").isNull(), "null_key").when(~is_valid_op, "bad_op"),
    )


def _deciding(changes_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Return the latest change per registration with its previous master id, dropping stale changes."""
    existing_df = previous_df.join(changes_df, "patient_id", "left_semi").selectExpr(
        "patient_id", "change_id AS applied", _MASTER_ID_COLUMN
    )
    latest_df = latest_per_key(changes_df, ["patient_id"], ["change_id"]).join(
        existing_df, "patient_id", "left"
    )
    return latest_df.filter(
        col("applied").isNull() | (col("applied") < col("change_id"))
    ).drop("applied")


def _get_affected_registrations(
    changes_df: DataFrame, previous_df: DataFrame, version: int
) -> DataFrame:
    """Return the changed registrations and any others whose master id or cluster size changes as a result."""
    active_df = previous_df.filter(~col(DELETED_COLUMN))
    upserts_df = changes_df.filter(col("op") != DELETE).select(
        *_DETAIL_COLUMNS, "change_id"
    )
    new_match_keys_df = (
        build_match_keys(upserts_df, "patient_id").select(*MATCH_KEY_COLUMNS).distinct()
    )
    dob_candidates_df = BloomFilter(upserts_df.select("dob")).suspects(
        active_df, col("dob")
    )
    matched_df = build_match_keys(dob_candidates_df, _MASTER_ID_COLUMN).join(
        new_match_keys_df, MATCH_KEY_COLUMNS, "left_semi"
    )
    affected_clusters_df = materialize(
        union_by_name(
            [matched_df.select(_MASTER_ID_COLUMN), changes_df.select(_MASTER_ID_COLUMN)]
        ).distinct()
    )

    other_members_df = active_df.join(
        affected_clusters_df, _MASTER_ID_COLUMN, "left_semi"
    ).join(changes_df, "patient_id", "left_anti")
    cluster = struct(_MASTER_ID_COLUMN, "cluster_size")
    members_df = materialize(
        union_by_name(
            [
                upserts_df,
                other_members_df.select(
                    *upserts_df.columns, cluster.alias("old_cluster")
                ),
            ]
        )
    )
    reclustered_df = (
        with_identity_cluster(members_df)
        .filter(~cluster.eqNullSafe(col("old_cluster")))
        .drop("old_cluster")
    )
    deletes_df = changes_df.filter(col("op") == DELETE).select(
        "patient_id", "change_id"
    )
    return union_by_name(
        [
            as_changes(reclustered_df, sequence=version),
            as_changes(deletes_df, sequence=version, deleted=True),
        ]
    )
