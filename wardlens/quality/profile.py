"""Basic data profiling for every table."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.frames import union_by_name
from wardlens.sources.schema import TABLE_SCHEMAS, TEXT, Field, Table
from wardlens.sources.tables import Source, Tables


def scan_table(
    spark: SparkSession, source: Source, *, table: str = "appointment"
) -> DataFrame:
    """Read all rows of a table using its declared schema."""
    if table not in TABLE_SCHEMAS:
        raise ValueError(f"{table} is not one of {', '.join(TABLE_SCHEMAS)}")
    return Tables(spark, source, strict=True)[table]


def profile_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the row count, null count and maximum string length of each declared column, in one scan per table."""
    tables = Tables(spark, source)
    return union_by_name(
        _profile_table(tables[name], table) for name, table in TABLE_SCHEMAS.items()
    )


def _profile_table(df: DataFrame, table: Table) -> DataFrame:
    profile_exprs = ", ".join(map(_column_profile_sql, table.fields))
    column_stats = df.selectExpr(f"array({profile_exprs}) AS columns")
    return column_stats.selectExpr(f"'{table.name}' AS table_name", "inline(columns)")


def _column_profile_sql(field: Field) -> str:
    max_length_expr = (
        f"max(length({field.name}))" if field.type == TEXT else "CAST(NULL AS int)"
    )
    return (
        f"struct('{field.name}' AS column_name, count(*) AS row_count,"
        f" count(*) - count({field.name}) AS null_count, {max_length_expr} AS max_length)"
    )
