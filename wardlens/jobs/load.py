"""Load the extracts into tables that satisfy all schema constraints."""

from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, get, lit, struct, when

from wardlens.jobs.parallel import run_in_parallel
from wardlens.operators.frames import (
    compact_partitions,
    create_literal_df,
    union_by_name,
)
from wardlens.operators.joins import lookup
from wardlens.quality.constraints import is_overlong, overlong_columns
from wardlens.sources.outputs import Run
from wardlens.sources.schema import TABLE_SCHEMAS, Field, Table
from wardlens.sources.scratch import materialize, scratch_scope
from wardlens.sources.tables import Location, Source, Tables

TOO_LONG = "too_long"
ORPHANED = "orphaned"

_SUMMARY_SCHEMA = f"table_name string, rows_read bigint, rows_stored bigint, {TOO_LONG} bigint, {ORPHANED} bigint"


@dataclass(frozen=True)
class _LoadResult:
    rows: DataFrame
    counts: dict[str, int]


def load_tables(
    spark: SparkSession, source: Source, output_dir: Location | None = None
) -> DataFrame:
    """Load the 13 declared tables, rejecting length and foreign key violations, and return row counts per table.

    A foreign key must reference a loaded row, so rejections cascade from parent to child. Rejected rows are
    written to ``<table>_quarantine`` with ``rejected_as`` and ``rejected_column``.
    """
    tables = Tables(spark, source, strict=True)
    inputs = tables.declared()
    sorter = TopologicalSorter(
        {
            name: [fk.parent for fk in table.foreign_keys]
            for name, table in TABLE_SCHEMAS.items()
        }
    )
    sorter.prepare()
    loaded: dict[str, _LoadResult] = {}
    with Run("load_tables", tables, output_dir) as run:
        while ready := sorter.get_ready():
            loaded |= run_in_parallel(
                spark,
                ready,
                lambda name: _load_table(
                    run, inputs[name], TABLE_SCHEMAS[name], loaded
                ),
            )
            sorter.done(*ready)
        summary_rows = [
            {"table_name": name, **loaded[name].counts} for name in TABLE_SCHEMAS
        ]
        return run.store(
            "load_summary", create_literal_df(spark, summary_rows, _SUMMARY_SCHEMA)
        )


def _load_table(
    run: Run, df: DataFrame, table: Table, parents: dict[str, _LoadResult]
) -> _LoadResult:
    """Quarantine rejected rows, write the valid rows and reconcile the row counts.

    Rejected rows are written first, so the anti join needs no shuffle as long as they are small enough to broadcast.
    """
    with scratch_scope():
        rejected_df = run.store(
            f"{table.name}_quarantine",
            compact_partitions(_find_rejected_rows(df, table, parents)),
        )
    valid_df = run.store_declared(table, df.join(rejected_df, table.key, "left_anti"))

    reason_counts_df = rejected_df.agg(
        *[
            count_if(col("rejected_as") == reason).alias(reason)
            for reason in (TOO_LONG, ORPHANED)
        ]
    )
    counts = {
        "rows_read": df.count(),
        "rows_stored": valid_df.count(),
        **reason_counts_df.first().asDict(),
    }
    if (
        counts["rows_read"]
        != counts["rows_stored"] + counts[TOO_LONG] + counts[ORPHANED]
    ):
        raise ValueError(
            f"The rows of {table.name} do not add up, so a primary key is null or repeated: {counts}"
        )
    return _LoadResult(valid_df, counts)


def _find_rejected_rows(
    df: DataFrame, table: Table, parents: dict[str, _LoadResult]
) -> DataFrame:
    def build_violation(reason: str, column: Column) -> Column:
        return struct(lit(reason).alias("rejected_as"), column.alias("rejected_column"))

    first_violation = when(
        is_overlong(table), build_violation(TOO_LONG, get(overlong_columns(table), 0))
    )
    flagged_df = df
    orphan_keys_df = (
        _find_orphan_keys(df, table, parents) if table.foreign_keys else None
    )
    for field in table.foreign_keys:
        orphan_flags_df = (
            orphan_keys_df.select(field.name)
            .dropna()
            .withColumn(f"{field.name}_orphaned", lit(True))
        )
        flagged_df = lookup(flagged_df, orphan_flags_df, field.name, row_id=table.key)
        first_violation = first_violation.when(
            col(f"{field.name}_orphaned"), build_violation(ORPHANED, lit(field.name))
        )
    rejected_df = flagged_df.withColumn("fault", first_violation).filter(
        col("fault").isNotNull()
    )
    return rejected_df.select(*table.columns, "fault.*")


def _find_orphan_keys(
    df: DataFrame, table: Table, parents: dict[str, _LoadResult]
) -> DataFrame:
    """Return foreign key values that have no parent row, with one column per foreign key.

    Only distinct values are joined to the parent tables. Full rows are then joined only to these orphan keys, which
    Spark broadcasts when there are few enough.
    """

    def find_unmatched_keys(field: Field) -> DataFrame:
        parent_keys_df = parents[field.parent].rows.select(
            col(TABLE_SCHEMAS[field.parent].key).alias(field.name)
        )
        return (
            df.select(field.name)
            .dropna()
            .distinct()
            .join(parent_keys_df, field.name, "left_anti")
        )

    return materialize(union_by_name(map(find_unmatched_keys, table.foreign_keys)))
