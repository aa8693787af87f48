"""Parse and validate the change feed (CDC): inserts, updates and deletes that carry a full row as a string array.

All transformations are stateless and row-level, so they work for both batch and streaming DataFrames.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    from_json,
    get,
    lit,
    trim,
    try_element_at,
    when,
)

from wardlens.functions.parsing import cast_text, conforms_to_type
from wardlens.sources.schema import CDC_TABLES, Table

INSERT, UPDATE, DELETE = "I", "U", "D"
VALID_STATUS = "ok"


def _target_fields() -> Column:
    """Return the declared fields of the change's target table, or null if the table is unknown."""
    fields_by_table = {
        name: [vars(field) for field in table.fields]
        for name, table in CDC_TABLES.items()
    }
    schema = "map<string, array<struct<name: string, type: string, max_length: int>>>"
    return try_element_at(
        from_json(lit(json.dumps(fields_by_table)), schema), "target_table"
    )


def has_expected_column_count() -> Column:
    """Return whether the change targets a known table and has exactly one value per column."""
    return coalesce(
        array_size("row_values") == array_size(_target_fields()), lit(False)
    )


def invalid_columns() -> Column:
    """Return the names of the columns whose values fail type or length validation, in schema order."""

    def is_invalid(field: Column, index: Column) -> Column:
        return ~conforms_to_type(
            get("row_values", index), field["type"], field["max_length"]
        )

    return F.filter(_target_fields(), is_invalid)["name"]


def with_validation_status(feed: DataFrame) -> DataFrame:
    """Add ``verdict`` (``ok`` or the first validation error) and ``bad_column`` (the first invalid column, if any)."""
    envelope_error = (
        when(_target_fields().isNull(), "unknown_table")
        .when(col("op").isNull() | ~col("op").isin(INSERT, UPDATE, DELETE), "bad_op")
        .when(~has_expected_column_count(), "wrong_width")
    )
    bad_column = when(envelope_error.isNull(), get(invalid_columns(), 0))
    key = trim(get("row_values", 0))
    status = (
        envelope_error.when(col("bad_column").isNotNull(), "bad_value")
        .when(key.isNull() | (key == ""), "null_key")
        .otherwise(VALID_STATUS)
    )
    return feed.withColumn("bad_column", bad_column).select(
        *feed.columns, status.alias("verdict"), "bad_column"
    )


def get_table_changes(feed: DataFrame, table: Table) -> DataFrame:
    """Return the changes that target ``table``, with their validation status."""
    return with_validation_status(feed.filter(col("target_table") == table.name))


def get_valid_changes(
    validated_feed: DataFrame, table: Table, *passthrough_columns: str
) -> DataFrame:
    """Return a table's valid changes as ``change_id``, ``op``, any ``passthrough_columns`` and its typed columns."""
    typed_columns = [
        cast_text(get("row_values", index), field.type).alias(field.name)
        for index, field in enumerate(table.fields)
    ]
    valid_changes = validated_feed.filter(
        (col("target_table") == table.name) & (col("verdict") == VALID_STATUS)
    )
    return valid_changes.select("change_id", "op", *passthrough_columns, *typed_columns)


def get_invalid_changes(validated_feed: DataFrame) -> DataFrame:
    """Return the invalid changes to quarantine, in raw form with their validation status."""
    return validated_feed.filter(col("verdict") != VALID_STATUS)
