"""Bucketed table copies optimized for repeated reporting."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.jobs.parallel import run_in_parallel
from wardlens.settings import SHUFFLE_PARTITIONS
from wardlens.sources.schema import CDC_TABLES, TABLE_SCHEMAS
from wardlens.sources.tables import Source, Tables

_PARENT_TABLES = {
    field.parent for table in TABLE_SCHEMAS.values() for field in table.foreign_keys
}
_MUTABLE_PARENT_TABLES = _PARENT_TABLES & CDC_TABLES.keys()


def catalog_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Read the 13 tables from a database in the session catalog, for use as a source for any report."""
    return {name: spark.table(f"{database}.{name}") for name in TABLE_SCHEMAS}


def bucket_tables(
    spark: SparkSession, source: Source, database: str
) -> dict[str, DataFrame]:
    """Copy the 13 tables into an empty ``database``, bucketing and sorting large parent tables by primary key.

    Most reports aggregate a fact table by a foreign key and join it to the parent, so bucketing avoids shuffling
    the parent. Fact tables are not bucketed by foreign key because a hot patient key would skew the buckets.
    The bucket count equals the session's shuffle partition count; run the reports with the same setting.
    """
    tables = Tables(spark, source, strict=True).declared()
    num_buckets = SHUFFLE_PARTITIONS.of(spark)

    def copy_table(name: str) -> None:
        df, key = tables[name], TABLE_SCHEMAS[name].key
        if name in _MUTABLE_PARENT_TABLES:
            # Repartition to match the bucketing so that each bucket is written as a single file.
            writer = (
                df.repartition(num_buckets, key)
                .write.bucketBy(num_buckets, key)
                .sortBy(key)
            )
        else:
            writer = df.write
        writer.format("parquet").saveAsTable(f"{database}.{name}")

    run_in_parallel(spark, tables, copy_table)
    return catalog_tables(spark, database)
