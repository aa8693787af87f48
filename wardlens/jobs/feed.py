"""Batch jobs that validate and merge the change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens.jobs.parallel import run_in_parallel
from wardlens.operators.frames import compact_partitions, create_literal_df
from wardlens.operators.ranking import latest_per_key
from wardlens.sources.changes import (
    DELETE,
    get_invalid_changes,
    get_valid_changes,
    with_validation_status,
)
from wardlens.sources.outputs import Run
from wardlens.sources.schema import APPOINTMENT, CDC_TABLES, TABLE_SCHEMAS, Table
from wardlens.sources.scratch import materialize_sorted, scratch_scope
from wardlens.sources.tables import Location, Source, Tables


def validate_changes(feed_df: DataFrame) -> DataFrame:
    """Validate changes once and materialize them, sorted so that filtered reads can skip irrelevant Parquet pages."""
    return materialize_sorted(
        with_validation_status(feed_df).sortWithinPartitions("verdict", "target_table")
    )


def deduplicate_changes(changes_df: DataFrame) -> DataFrame:
    """Drop redelivered changes, keeping one row per ``change_id``."""
    return changes_df.dropDuplicates(["change_id"])


def _merge_changes(
    target_df: DataFrame, validated_df: DataFrame, table: Table
) -> DataFrame:
    """Apply the latest valid upsert or delete for each key.

    The target is joined only to the changed keys, which avoids shuffling it as long as Spark can broadcast them.
    """
    changes_df = get_valid_changes(validated_df, table)
    unchanged_df = target_df.join(
        changes_df.select(table.key).distinct(), table.key, "left_anti"
    )
    upserts_df = latest_per_key(changes_df, [table.key], ["change_id"]).filter(
        col("op") != DELETE
    )
    return unchanged_df.unionByName(upserts_df.select(*table.columns))


def conform_change_feed(
    spark: SparkSession, source: Source, output_dir: Location | None = None
) -> DataFrame:
    """Parse the change feed, write one typed table per target and return each change's validation status.

    Redelivered changes are deduplicated. Invalid changes are written to ``quarantine`` with their raw values and
    validation status.
    """
    tables = Tables(spark, source, strict=True)
    with Run("conform_change_feed", tables, output_dir) as run, scratch_scope():
        validated_df = validate_changes(deduplicate_changes(tables["change_feed"]))
        outputs = {
            name: get_valid_changes(validated_df, table)
            for name, table in CDC_TABLES.items()
        }
        outputs["quarantine"] = compact_partitions(get_invalid_changes(validated_df))
        outputs["verdicts"] = validated_df.select(
            "change_id", "target_table", "verdict", "bad_column"
        )
        return run_in_parallel(
            spark, outputs, lambda name: run.store(name, outputs[name])
        )["verdicts"]


def merge_appointment_changes(
    spark: SparkSession, source: Source, output_dir: Location | None = None
) -> DataFrame:
    """Merge the change feed into the appointment table, then write and return the result.

    For each appointment, the valid change with the highest ``change_id`` is applied: a delete removes the row, and an
    insert or update upserts the full row. Invalid changes are written to ``quarantine``. The inputs are not modified.
    """
    tables = Tables(spark, source, strict=True)
    with Run("merge_appointment_changes", tables, output_dir) as run, scratch_scope():
        validated_df = validate_changes(
            tables["change_feed"].filter(col("target_table") == APPOINTMENT.name)
        )
        run.store("quarantine", deduplicate_changes(get_invalid_changes(validated_df)))
        return run.store_declared(
            APPOINTMENT,
            _merge_changes(tables["appointment"], validated_df, APPOINTMENT),
        )


def merge_change_feed(
    spark: SparkSession, source: Source, output_dir: Location | None = None
) -> DataFrame:
    """Merge the change feed into all ten CDC tables and return their row counts before and after the merge.

    Uses the same merge rules as :func:`merge_appointment_changes`. The three reference tables are copied unchanged,
    so the output is a complete source for the reports or the load job.
    """
    tables = Tables(spark, source, strict=True)
    inputs = tables.declared()
    with Run("merge_change_feed", tables, output_dir) as run, scratch_scope():
        validated_df = validate_changes(tables["change_feed"])
        outputs = inputs | {
            name: _merge_changes(inputs[name], validated_df, table)
            for name, table in CDC_TABLES.items()
        }
        quarantine_df = run.store(
            "quarantine", deduplicate_changes(get_invalid_changes(validated_df))
        )
        written = run_in_parallel(
            spark,
            outputs,
            lambda name: run.store_declared(TABLE_SCHEMAS[name], outputs[name]),
        )

        def count_rows(name: str) -> dict[str, object]:
            return {
                "table_name": name,
                "rows_before": inputs[name].count(),
                "rows_after": written[name].count(),
                "quarantined": quarantine_df.filter(
                    col("target_table") == name
                ).count(),
            }

        summary_rows = list(run_in_parallel(spark, CDC_TABLES, count_rows).values())
        schema = "table_name string, rows_before bigint, rows_after bigint, quarantined bigint"
        return run.store(
            "merge_summary", create_literal_df(spark, summary_rows, schema)
        )
