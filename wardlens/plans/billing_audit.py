"""Billing audit reports: unbilled care and invoice reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, date_add, lit, when

from wardlens.conventions import EXTRACT_DATE
from wardlens.functions.dates import to_day, midnight
from wardlens.functions.money import MONEY, line_value, money_or_zero
from wardlens.functions.names import join_non_null_name_parts
from wardlens.operators.intervals import sum_in_ranges
from wardlens.plans.people import get_patient_names
from wardlens.plans.treatments import treatment_costs
from wardlens.sources.tables import Source, Tables


def unbilled_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Return the patients who have never been invoiced, including those with no visits."""
    tables = Tables(spark, source)
    billed_patient_ids = tables["invoice"].select("patient_id").distinct()
    return get_patient_names(tables, join_non_null_name_parts()).join(
        billed_patient_ids, "patient_id", "left_anti"
    )


def unbilled_discharges(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = EXTRACT_DATE,
    grace_days: int = 30
) -> DataFrame:
    """Find completed stays whose patient was not invoiced from the admission date to ``grace_days`` after discharge.

    Stays still within the grace period are excluded. The treatment cost indicates the revenue at risk.
    """
    tables = Tables(spark, source)
    overdue = tables["admission"].filter(
        col("patient_id").isNotNull()
        & col("admit_date").isNotNull()
        & (col("discharge_date") < midnight(as_of, days=1 - grace_days))
    )
    invoices = tables["invoice"].selectExpr(
        "patient_id", "invoice_id AS id", "invoice_date AS time", "1 AS value"
    )
    billing_period = (
        to_day("admit_date"),
        date_add(to_day("discharge_date"), grace_days),
    )
    return (
        sum_in_ranges(
            overdue,
            invoices,
            key="patient_id",
            row_id="admission_id",
            ranges={"invoices": billing_period},
        )
        .filter(col("invoices") == 0)
        .join(treatment_costs(tables), "admission_id", "left")
        .select(
            "admission_id",
            "patient_id",
            "discharge_date",
            money_or_zero("treatment_cost").alias("treatment_cost"),
        )
    )


def invoice_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find invoices whose total does not match their line items, and orphaned line items.

    ``finding`` is the first that applies, in order: ``no_invoice``, ``no_lines``, ``incomplete`` (a null total,
    quantity or unit price) or ``mismatch``.
    """
    tables = Tables(spark, source)
    line_totals = (
        tables["invoice_line"]
        .filter(col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(
            count("*").alias("line_count"),
            bool_or(col("quantity").isNull() | col("unit_price").isNull()).alias(
                "unpriced"
            ),
            F.sum(line_value()).alias("lines_total"),
        )
    )
    finding = (
        when(col("issued").isNull(), "no_invoice")
        .when(col("line_count") == 0, "no_lines")
        .when(col("total_amount").isNull() | col("unpriced"), "incomplete")
        .when(col("difference") != 0, "mismatch")
    )
    return (
        tables["invoice"]
        .withColumn("issued", lit(True))
        .join(line_totals, "invoice_id", "full")
        .fillna(0, ["line_count"])
        .withColumn("lines_total", money_or_zero("lines_total"))
        .withColumn(
            "difference", (col("total_amount") - col("lines_total")).cast(MONEY)
        )
        .select(
            "invoice_id",
            "total_amount",
            "line_count",
            "lines_total",
            "difference",
            finding.alias("finding"),
        )
        .filter(col("finding").isNotNull())
    )
