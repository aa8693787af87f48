"""Row version history (SCD Type 2) for auditing updates and deletes."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bitwise_not,
    col,
    concat_ws,
    get,
    lit,
    when,
)

from wardlens.jobs.feed import validate_changes, deduplicate_changes
from wardlens.jobs.parallel import run_in_parallel
from wardlens.operators.frames import compact_partitions, union_by_name
from wardlens.operators.ordered import OrderedGroups, find_hot_keys
from wardlens.operators.sieve import BloomFilter
from wardlens.sources.changes import DELETE, get_invalid_changes, get_valid_changes
from wardlens.sources.outputs import Run
from wardlens.sources.schema import CDC_TABLES, Table
from wardlens.sources.scratch import (
    bind_current_scope,
    materialize,
    materialize_sorted,
    scratch_scope,
)
from wardlens.sources.tables import Location, Source, Tables

_VERSION_COLUMNS = [
    "version_no",
    "from_change_id",
    "to_change_id",
    "valid_from",
    "valid_to",
]


class _RowSplit(NamedTuple):
    """A table's snapshot rows, split by whether any change references their key."""

    touched: DataFrame
    untouched: DataFrame


def build_row_history(
    spark: SparkSession, source: Source, output_dir: Location | None = None
) -> DataFrame:
    """Write SCD Type 2 history for the ten CDC tables and return each row version with its validity period.

    A snapshot row is the first version of its key. Valid changes are deduplicated and applied in ``change_id`` order.
    A delete closes the current version. An insert or update closes it and opens a new one, unless no value changes.
    Each ``<table>_history`` also includes the typed column values. Invalid changes are written to ``quarantine``.
    """
    tables = Tables(spark, source, strict=True)
    snapshots = {name: tables[name] for name in CDC_TABLES}
    with Run("build_row_history", tables, output_dir) as run, scratch_scope():
        validated_df = validate_changes(deduplicate_changes(tables["change_feed"]))
        run.store("quarantine", compact_partitions(get_invalid_changes(validated_df)))
        changes_df = materialize(
            union_by_name(
                _changed_states(validated_df, table) for table in CDC_TABLES.values()
            )
        )
        key_counts = dict(
            changes_df.groupBy("table_name")
            .agg(approx_count_distinct("row_id"))
            .collect()
        )

        # Shuffle only the rows that may have changes; the rest are copied directly to the history table.
        def split_snapshot(name: str) -> _RowSplit:
            bloom_filter = BloomFilter(
                _changed_keys(changes_df, name), size=key_counts.get(name, 0)
            )
            return _split_by_changed_keys(
                snapshots[name], bloom_filter, CDC_TABLES[name]
            )

        splits = run_in_parallel(spark, CDC_TABLES, bind_current_scope(split_snapshot))
        initial_df = union_by_name(
            _stored_states(splits[name].touched, table)
            for name, table in CDC_TABLES.items()
        )
        # The window operations already sort the versions by a key prefixed with the table name.
        versions_df = materialize_sorted(_build_versions(changes_df, initial_df))

        def write_history(name: str) -> DataFrame:
            table = CDC_TABLES[name]
            history_df = run.store(
                f"{name}_history", _history(splits[name].untouched, versions_df, table)
            )
            return history_df.select(
                lit(name).alias("table_name"),
                col(table.key).alias("row_id"),
                *_VERSION_COLUMNS,
            )

        return union_by_name(run_in_parallel(spark, CDC_TABLES, write_history).values())


def _state_columns(table: Table, row_exists: Column | bool) -> list[Column]:
    """Project a row onto a schema shared by all tables. ``state`` holds its values as strings, or null if deleted."""
    values = when(
        lit(row_exists), array(*(col(name).cast("string") for name in table.columns))
    )
    return [
        lit(table.name).alias("table_name"),
        col(table.key).alias("row_id"),
        values.alias("state"),
    ]


def _changed_states(validated_df: DataFrame, table: Table) -> DataFrame:
    typed_df = get_valid_changes(validated_df, table, "changed_at")
    return typed_df.select(
        *_state_columns(table, col("op") != DELETE), "change_id", "changed_at"
    )


def _changed_keys(changes_df: DataFrame, table_name: str) -> DataFrame:
    return materialize(
        changes_df.filter(col("table_name") == table_name).select("row_id").distinct()
    )


def _split_by_changed_keys(
    df: DataFrame, bloom_filter: BloomFilter, table: Table
) -> _RowSplit:
    key = col(table.key)
    lookup_df = materialize(bloom_filter.look_up(df, key))
    return _RowSplit(
        bloom_filter.among(df, key, lookup_df), bloom_filter.without(df, key, lookup_df)
    )


def _stored_states(snapshot_df: DataFrame, table: Table) -> DataFrame:
    return snapshot_df.select(*_state_columns(table, True))


def _build_versions(changes_df: DataFrame, initial_df: DataFrame) -> DataFrame:
    """Build numbered row versions, dropping no-op changes. Each remaining change closes the previous state."""
    row_key = concat_ws(" ", "table_name", "row_id").alias("row_key")
    keyed_df = union_by_name([changes_df, initial_df]).select("*", row_key)
    hot_keys = find_hot_keys(changes_df.select(row_key), "row_key")
    # Snapshot rows have a null change_id, so they sort first.
    lagged_df = OrderedGroups(
        keyed_df, "row_key", ["change_id"], hot=hot_keys
    ).with_previous(["state"], "before")
    transitions_df = materialize(
        lagged_df.filter(~col("state").eqNullSafe(col("before.state"))).drop("before")
    )

    opens_version = col("state").isNotNull()
    numbered_df = OrderedGroups(
        transitions_df, "row_key", ["change_id"], hot=hot_keys
    ).running_sum(opens_version.cast("int"), "version_no")
    reverse_order = {
        "is_stored": col("change_id").isNull(),
        "age": bitwise_not("change_id"),
    }
    latest_first = OrderedGroups(
        numbered_df.withColumns(reverse_order),
        "row_key",
        list(reverse_order),
        hot=hot_keys,
    )
    versions_df = latest_first.with_previous(
        ["change_id", "changed_at"], "closing"
    ).filter(opens_version)
    return versions_df.selectExpr(
        "table_name",
        "state",
        "version_no",
        "change_id AS from_change_id",
        "closing.change_id AS to_change_id",
        "changed_at AS valid_from",
        "closing.changed_at AS valid_to",
    )


def _history(
    unchanged_df: DataFrame, versions_df: DataFrame, table: Table
) -> DataFrame:
    typed_columns = [
        get("state", i).cast(field.type).alias(field.name)
        for i, field in enumerate(table.fields)
    ]
    changed_df = versions_df.filter(col("table_name") == table.name).select(
        *typed_columns, *_VERSION_COLUMNS
    )
    return union_by_name([changed_df, unchanged_df.withColumn("version_no", lit(1))])
