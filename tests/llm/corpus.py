"""Helpers for building and checking small synthetic corpora."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ren tu sha vel on dri pa es gor ni bu é zan qui fe ho wy".split()

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = "row id data spans count rate draw salt label kept score words seed position sieve_key sieve_slot `a.b`".split()


def random_words(
    seed: object, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(
    seed: object, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(random_words(seed, num_words, syllables))


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
    )


def create_documents(
    spark: SparkSession, rows: Iterable[tuple], **extra_columns: pa.DataType
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and any ``extra_columns``, coalesced to two partitions."""
    return table(
        spark, rows, doc_id=pa.int64(), text=pa.string(), **extra_columns
    ).coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name.strip("`")) for name in CLASHING_NAMES)
    )


def assert_columns_untouched(
    result_df: DataFrame, source_df: DataFrame, rows: Sequence[tuple]
) -> None:
    assert result_df.dtypes[: len(source_df.columns)] == source_df.dtypes
    assert {row[name.strip("`")] for row in rows for name in CLASHING_NAMES} == {"mine"}


def sorted_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_statement(
    result_df: DataFrame, statement: str, **tables: DataFrame
) -> None:
    """Assert that ``result_df`` matches a DuckDB query over ``tables``, comparing only the query's output columns."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        expected = connection.sql(statement)
        assert sorted_rows(
            result_df.select(*expected.columns).collect()
        ) == sorted_rows(expected.fetchall())
