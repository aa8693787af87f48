"""Primary key, foreign key and column limit checks.

Each check returns ``table_name``, ``column_name``, ``rule`` and ``violations``, with one row per rule,
including rules with no violations.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    when,
    zeroifnull,
)

from wardlens.functions.parsing import try_cast_text
from wardlens.operators.frames import create_literal_df, union_by_name
from wardlens.settings import KEYS_PER_TASK, SHUFFLE_PARTITIONS
from wardlens.sources.changes import INSERT, has_expected_column_count, invalid_columns
from wardlens.sources.schema import CDC_TABLES, TABLE_SCHEMAS, ID, Field, Table
from wardlens.sources.tables import Source, Tables


def overlong_columns(table: Table) -> Column:
    """Return the names of a row's columns that exceed their maximum length, in schema order."""
    name_exprs = ", ".join(
        f"if(length({f.name}) > {f.max_length}, '{f.name}', NULL)"
        for f in table.limited_fields
    )
    return expr(f"array_compact(array({name_exprs}))")


def is_overlong(table: Table) -> Column:
    """Return whether any column in the row exceeds its maximum length. Treat a null result as false."""
    return expr(
        " OR ".join(
            f"length({field.name}) > {field.max_length}"
            for field in table.limited_fields
        )
    )


def summarize_rule_violations(
    counts: DataFrame, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Return one row per rule with its ``violations`` from ``counts``, joined on the rule's columns or ``number``."""
    columns = ("table_name", "column_name", "rule")
    rows = [
        {"number": rule_index, **dict(zip(columns, rule))}
        for rule_index, rule in enumerate(rules)
    ]
    rules_df = create_literal_df(
        counts.sparkSession,
        rows,
        "number int, table_name string, column_name string, rule string",
    )
    rule_counts = rules_df.join(
        counts, [name for name in counts.columns if name != "violations"], "left"
    )
    return rule_counts.select(*columns, zeroifnull("violations").alias("violations"))


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and duplicate primary keys per table, including pending inserts from the change feed.

    A key that is missing or is not a valid 64-bit integer counts as null. Each duplicated key value counts once.
    """
    tables = Tables(spark, source)
    # All keys share one shuffle. Tag them with the table index, which is cheaper to shuffle than the table name.
    stored_keys = [
        tables[table.name].selectExpr(f"{index} AS owner", f"{table.key} AS key")
        for index, table in enumerate(TABLE_SCHEMAS.values())
    ]
    table_index = (
        array_position(lit(list(TABLE_SCHEMAS)), col("target_table")) - 1
    ).cast("int")
    pending_keys = (
        tables["change_feed"]
        .filter((col("op") == INSERT) & col("target_table").isin(*CDC_TABLES))
        .select(
            "change_id",
            table_index.alias("owner"),
            try_cast_text(get("row_values", 0), ID).alias("key"),
        )
        .distinct()
        .drop("change_id")
    )
    is_null = col("key").isNull()
    counts = (
        union_by_name([*stored_keys, pending_keys])
        .groupBy("owner", "key")
        .count()
        .filter(is_null | (col("count") > 1))
        .groupBy(
            get(lit(list(TABLE_SCHEMAS)), "owner").alias("table_name"),
            when(is_null, "null_key").otherwise("repeated_key").alias("rule"),
        )
        .agg(F.sum(when(is_null, col("count")).otherwise(1)).alias("violations"))
    )
    rules = [
        (name, table.key, rule)
        for name, table in TABLE_SCHEMAS.items()
        for rule in ("null_key", "repeated_key")
    ]
    return summarize_rule_violations(counts, rules)


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count orphan rows per foreign key: those with a non-null value that matches no parent row.

    Child rows are pre-aggregated by key, so a hot key contributes a single row to the join.

    Spark estimates join size from compressed bytes, but keys are many times larger in memory, so it would broadcast
    millions of them or sort them in too few tasks. Large parent tables therefore use a sort-merge join with a
    partition count based on their row count.
    """
    tables = Tables(spark, source)
    foreign_keys = [
        (table, field)
        for table in TABLE_SCHEMAS.values()
        for field in table.foreign_keys
    ]
    parents = union_by_name(
        tables[name].select(lit(name).alias("parent"))
        for name in sorted({f.parent for _, f in foreign_keys})
    )
    parent_row_counts = dict(parents.groupBy("parent").count().collect())

    def count_orphans(rule_index: int, table: Table, field: Field) -> DataFrame:
        child_counts = (
            tables[table.name]
            .selectExpr(f"{field.name} AS key")
            .dropna()
            .groupBy("key")
            .count()
        )
        parent_keys = tables[field.parent].selectExpr(
            f"{TABLE_SCHEMAS[field.parent].key} AS key"
        )
        if (
            min_partitions := math.ceil(
                parent_row_counts.get(field.parent, 0) / KEYS_PER_TASK.of(spark)
            )
        ) > 1:
            # Matching the session's shuffle partition count avoids reshuffling the aggregated child keys.
            num_partitions = max(min_partitions, SHUFFLE_PARTITIONS.of(spark))
            child_counts = child_counts.repartition(num_partitions, "key")
            parent_keys = parent_keys.repartition(num_partitions, "key").hint("merge")
        return child_counts.join(parent_keys, "key", "left_anti").selectExpr(
            f"{rule_index} AS number", "count"
        )

    orphans = union_by_name(
        count_orphans(rule_index, *foreign_key)
        for rule_index, foreign_key in enumerate(foreign_keys)
    )
    counts = orphans.groupBy("number").agg(F.sum("count").alias("violations"))
    return summarize_rule_violations(
        counts,
        [(table.name, field.name, "foreign_key") for table, field in foreign_keys],
    )


def check_column_limits(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per column, stored strings that are too long plus change feed values with an invalid type or length.

    Redelivered changes count once. Changes without exactly one value per column are skipped.
    """
    tables = Tables(spark, source)
    stored_violations = [
        tables[name]
        .filter(is_overlong(table))
        .select(lit(name).alias("table_name"), overlong_columns(table).alias("columns"))
        for name, table in TABLE_SCHEMAS.items()
    ]
    pending_violations = (
        tables["change_feed"]
        .filter(has_expected_column_count())
        .select(
            "change_id",
            col("target_table").alias("table_name"),
            invalid_columns().alias("columns"),
        )
        .filter(array_size("columns") > 0)
        .distinct()
        .drop("change_id")
    )
    counts = (
        union_by_name([*stored_violations, pending_violations])
        .select("table_name", explode("columns").alias("column_name"))
        .groupBy("table_name", "column_name")
        .agg(count("*").alias("violations"))
    )
    rules = [
        (name, field.name, "max_length" if field.max_length else "type")
        for name, table in TABLE_SCHEMAS.items()
        for field in table.fields
    ]
    return summarize_rule_violations(counts, rules)
