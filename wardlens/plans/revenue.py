"""Revenue reports by month, line item and invoice."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    broadcast,
    col,
    date_format,
    desc_nulls_first,
    desc_nulls_last,
    lit,
    lower,
    make_date,
    month,
    rpad,
)

from wardlens.conventions import DEFAULT_INVOICE_ID, EXTRACT_DATE
from wardlens.functions.dates import month_start
from wardlens.functions.money import MONEY, line_value, rounded_mean_amount
from wardlens.functions.names import join_non_null_name_parts
from wardlens.plans.people import get_patient_names
from wardlens.sources.tables import Source, Tables


def monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Sum invoice totals by month of the year, across all years.

    Month names are lowercased and padded to nine characters so that they align when printed.
    """
    first_day = make_date(lit(2000), "month_num", lit(1))
    return (
        Tables(spark, source)["invoice"]
        .filter(col("invoice_date").isNotNull())
        .groupBy(month("invoice_date").alias("month_num"))
        .agg(F.sum("total_amount").cast(MONEY).alias("revenue"))
        .select(
            "month_num",
            rpad(lower(date_format(first_day, "MMMM")), 9, " ").alias("month"),
            "revenue",
        )
        .orderBy("month_num")
    )


def trailing_revenue(
    spark: SparkSession, source: Source, *, as_of: date = EXTRACT_DATE, months: int = 12
) -> DataFrame:
    """Sum invoice totals for each of the last ``months`` calendar months, up to and including ``as_of``."""
    return (
        Tables(spark, source)["invoice"]
        .filter(
            col("invoice_date").between(
                add_months(month_start(as_of), 1 - months), lit(as_of)
            )
        )
        .groupBy(month_start("invoice_date").alias("month_start"))
        .agg(F.sum("total_amount").cast(MONEY).alias("revenue"))
        .orderBy("month_start")
    )


def average_line_price(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean unit price per billed item, unweighted by quantity. Items with no price sort first."""
    lines = Tables(spark, source)["invoice_line"]
    avg_prices = lines.groupBy("item_desc").agg(
        rounded_mean_amount("unit_price").alias("avg_value")
    )
    return avg_prices.orderBy(
        desc_nulls_first("avg_value"), asc_nulls_last("item_desc")
    )


def top_line_values(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Return the billed items with the highest mean line value (quantity times unit price)."""
    lines = Tables(spark, source)["invoice_line"]
    avg_values = lines.groupBy("item_desc").agg(
        rounded_mean_amount(line_value()).alias("avg_value")
    )
    return avg_values.orderBy(
        desc_nulls_last("avg_value"), asc_nulls_last("item_desc")
    ).limit(limit)


def invoice_summary(
    spark: SparkSession, source: Source, *, invoice_id: int = DEFAULT_INVOICE_ID
) -> DataFrame:
    """Return one invoice with its patient and outstanding balance, or no rows if the invoice or patient is missing."""
    tables = Tables(spark, source)
    invoice = tables["invoice"].filter(col("invoice_id") == invoice_id)
    # Unlike a join, a scalar subquery pushes the patient id down to the scan, which skips the other row groups.
    patient = get_patient_names(tables, join_non_null_name_parts()).filter(
        col("patient_id") == invoice.select("patient_id").scalar()
    )
    # Broadcast explicitly: Spark cannot infer that a primary key filter returns at most one row.
    return (
        broadcast(invoice)
        .join(patient, "patient_id")
        .select(
            "invoice_id",
            "patient_id",
            "patient_name",
            "invoice_date",
            "total_amount",
            "paid_amount",
            "status",
            (col("total_amount") - col("paid_amount"))
            .cast(MONEY)
            .alias("remain_amount"),
        )
    )


def invoice_line_breakdown(
    spark: SparkSession, source: Source, *, invoice_id: int = DEFAULT_INVOICE_ID
) -> DataFrame:
    """Return the line items of one invoice with a ``line_total`` column."""
    lines = Tables(spark, source)["invoice_line"].filter(
        col("invoice_id") == invoice_id
    )
    return lines.withColumn("line_total", line_value().cast(MONEY))
