"""Streaming upserts from the change feed. The change with the highest ``change_id`` wins for each key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wardlens.conventions import ADMITTED
from wardlens.operators.ranking import latest_per_key
from wardlens.plans.beds import room_occupancy
from wardlens.sources.changes import (
    DELETE,
    get_table_changes,
    get_invalid_changes,
    get_valid_changes,
)
from wardlens.sources.schema import ADMISSION, CHANGE_FEED, INVOICE, Table
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import Location, Tables
from wardlens.streaming.live_table import (
    DELETED_COLUMN,
    SEQUENCE_COLUMN,
    MergeOnReadTable,
    as_changes,
)
from wardlens.streaming.reach import lower_bound_filter
from wardlens.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    create_empty_extract,
    run_micro_batches,
    prepare_stream_folder,
)


def _deciding(changes_df: DataFrame, table: Table) -> DataFrame:
    latest_df = latest_per_key(changes_df, [table.key], ["change_id"])
    return as_changes(
        latest_df, sequence=col("change_id"), deleted=col("op") == DELETE
    ).drop("change_id", "op")


def stream_invoice_upserts(
    spark: SparkSession,
    source: Location,
    output_dir: Location | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER
) -> DataFrame:
    """Maintain a copy of the invoice table by applying inserts, updates and deletes from the change feed.

    Malformed invoice changes are deduplicated and written to ``quarantine``.
    """
    tables = Tables(spark, source, strict=True)
    output = prepare_stream_folder(spark, output_dir, "stream_invoice_upserts")
    invoices = MergeOnReadTable(output / "invoice", ["invoice_id"])
    quarantine = MergeOnReadTable(output / "quarantine", ["change_id"])
    invoices.create(tables["invoice"])
    quarantine.create(
        get_table_changes(create_empty_extract(spark, CHANGE_FEED), INVOICE)
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        batch_df = materialize(batch_df)
        quarantine.apply(
            as_changes(
                get_invalid_changes(batch_df).dropDuplicates(["change_id"]),
                sequence=version,
            ),
            version,
        )
        invoices.apply(
            _deciding(get_valid_changes(batch_df, INVOICE), INVOICE), version
        )

    run_micro_batches(
        source,
        CHANGE_FEED,
        lambda feed_df: get_table_changes(feed_df, INVOICE),
        process_batch,
        output,
        pace,
    )
    return invoices.read()


def stream_bed_occupancy(
    spark: SparkSession,
    source: Location,
    output_dir: Location | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER
) -> DataFrame:
    """Maintain the count of admitted patients per room as admissions, transfers and discharges arrive.

    The job's state holds the room and status of each stay that is admitted or has changed. Each micro-batch
    decrements its stays' old rooms, increments their new rooms, and upserts only the affected rooms.
    """
    tables = Tables(spark, source, strict=True)
    output = prepare_stream_folder(spark, output_dir, "stream_bed_occupancy")
    stays = MergeOnReadTable(
        output / "stays", ["admission_id"], sorted_by=["admission_id"]
    )
    occupancy = MergeOnReadTable(output / "occupancy", ["room_id"])
    state_columns = ["admission_id", "room_id", "status"]
    stays.create(
        tables["admission"].filter(col("status") == ADMITTED).select(*state_columns)
    )
    occupancy.create(room_occupancy(tables))

    def process_batch(batch_df: DataFrame, version: int) -> None:
        changes_df = stays.apply(_deciding(batch_df, ADMISSION), version)
        pruning_filter = lower_bound_filter(
            changes_df.withColumn("reach", col("admission_id")),
            "admission_id",
            "admission_id",
        )
        deltas_df = _compute_occupancy_deltas(
            changes_df, stays.read_with_markers(version - 1).filter(pruning_filter)
        )
        affected_rooms_df = occupancy.read(version - 1).join(deltas_df, "room_id")
        updated_rooms_df = affected_rooms_df.withColumn(
            "admitted_bed", col("admitted_bed") + col("arrivals")
        ).drop("arrivals")
        occupancy.apply(as_changes(updated_rooms_df, sequence=version), version)

    def parse_admission_changes(feed_df: DataFrame) -> DataFrame:
        return get_valid_changes(
            get_table_changes(feed_df, ADMISSION), ADMISSION
        ).select("change_id", "op", *state_columns)

    run_micro_batches(
        source, CHANGE_FEED, parse_admission_changes, process_batch, output, pace
    )
    return occupancy.read()


def _compute_occupancy_deltas(
    changes_df: DataFrame, previous_stays_df: DataFrame
) -> DataFrame:
    """Return the net change in occupied beds per room, ignoring stale changes."""
    occupied_room = when(
        ~col(DELETED_COLUMN) & (col("status") == ADMITTED), col("room_id")
    )
    previous_rooms_df = previous_stays_df.join(
        changes_df, "admission_id", "left_semi"
    ).select(
        "admission_id",
        occupied_room.alias("old_room"),
        col(SEQUENCE_COLUMN).alias("old_sequence"),
    )
    return (
        changes_df.select(
            "admission_id", occupied_room.alias("new_room"), SEQUENCE_COLUMN
        )
        .join(previous_rooms_df, "admission_id", "left")
        .filter(
            col("old_sequence").isNull() | (col("old_sequence") < col(SEQUENCE_COLUMN))
        )
        .selectExpr("stack(2, new_room, 1, old_room, -1) AS (room_id, step)")
        .groupBy("room_id")
        .agg(F.sum("step").alias("arrivals"))
        .filter(col("arrivals") != 0)
    )
