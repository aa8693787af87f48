"""Checks for records that satisfy every declared constraint but are still likely to be wrong."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from wardlens.conventions import ADMITTED, DISCHARGED, EXTRACT_DATE
from wardlens.operators.frames import union_by_name
from wardlens.operators.sieve import BloomFilter
from wardlens.quality.constraints import summarize_rule_violations
from wardlens.sources.schema import TABLE_SCHEMAS
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import Source, Tables

_EVENT_TABLES = (
    "appointment",
    "admission",
    "treatment",
    "prescription",
    "lab_result",
    "invoice",
    "invoice_line",
)


def check_plausibility(
    spark: SparkSession, source: Source, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Count rows with inconsistent column values or impossible dates, per rule.

    A credit note (an invoice with a negative total) counts as overpaid only if its paid amount is positive.
    """
    tables = Tables(spark, source)
    status = col("status")
    discharge_date = col("discharge_date")
    paid_amount = col("paid_amount")
    rules = {
        ("patient", "dob", "in_the_future"): col("dob") > as_of,
        ("appointment", "created_at", "after_the_visit"): col("created_at")
        > col("appt_datetime"),
        ("admission", "discharge_date", "before_admission"): discharge_date
        < col("admit_date"),
        ("admission", "status", "admitted_with_discharge"): (status == ADMITTED)
        & discharge_date.isNotNull(),
        ("admission", "status", "discharged_without_date"): (status == DISCHARGED)
        & discharge_date.isNull(),
        ("prescription", "end_date", "before_start"): col("end_date")
        < col("start_date"),
        ("lab_result", "result_date", "before_sample"): col("result_date")
        < col("sample_taken"),
        ("invoice", "paid_amount", "above_total"): (paid_amount > col("total_amount"))
        & (paid_amount > 0),
    }
    violations = union_by_name(
        tables[table].filter(is_violation).select(lit(rule_index).alias("number"))
        for rule_index, ((table, _, _), is_violation) in enumerate(rules.items())
    )
    return summarize_rule_violations(
        violations.groupBy("number").agg(count("*").alias("violations")), rules
    )


def double_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Find groups of event rows that are identical except for their id. Reports do not deduplicate these rows.

    Duplicates are rare, so 64-bit content hashes are counted first. Only rows whose hash may be duplicated are
    shuffled in full and compared, which also rules out hash collisions.
    """
    tables = Tables(spark, source)
    hashes = union_by_name(
        tables[table_name].select(_content_hash(table_name).alias("hash"))
        for table_name in _EVENT_TABLES
    )
    bloom_filter = BloomFilter(
        materialize(
            hashes.groupBy("hash").count().filter(col("count") > 1).select("hash")
        )
    )

    def find_duplicates(table_name: str) -> DataFrame:
        key, *content_columns = TABLE_SCHEMAS[table_name].columns
        agg_exprs = [
            F.min(key).alias("first_id"),
            F.max(key).alias("last_id"),
            count("*").alias("entries"),
        ]
        candidates = bloom_filter.suspects(
            tables[table_name], _content_hash(table_name)
        )
        duplicate_groups = (
            candidates.groupBy(*content_columns)
            .agg(*agg_exprs)
            .filter(col("entries") > 1)
        )
        return duplicate_groups.select(
            lit(table_name).alias("table_name"), "first_id", "last_id", "entries"
        )

    return union_by_name(map(find_duplicates, _EVENT_TABLES))


def _content_hash(table_name: str) -> Column:
    return xxhash64(lit(table_name), *TABLE_SCHEMAS[table_name].columns[1:])
