"""Patient billing and outstanding balance reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_first, when

from wardlens.conventions import EXTRACT_DATE
from wardlens.functions.dates import calendar_days
from wardlens.functions.money import (
    MONEY,
    amount_due,
    rounded_mean_amount,
    money_or_zero,
)
from wardlens.functions.names import join_non_null_name_parts
from wardlens.operators.ranking import latest_per_key
from wardlens.plans.people import get_patient_names
from wardlens.sources.tables import Source, Tables


def largest_bills(spark: SparkSession, source: Source, *, limit: int = 50) -> DataFrame:
    """Return the patients with the highest billed totals, with their invoice line counts."""
    tables = Tables(spark, source)
    line_counts = (
        tables["invoice_line"].groupBy("invoice_id").agg(count("*").alias("lines"))
    )
    billing_totals = (
        tables["invoice"]
        .join(line_counts, "invoice_id", "left")
        .groupBy("patient_id")
        .agg(
            F.sum("total_amount").alias("total_billing_amount"),
            F.sum("lines").alias("no_of_invoice_line"),
        )
    )
    return (
        get_patient_names(tables, join_non_null_name_parts())
        .join(billing_totals, "patient_id", "left")
        .withColumn("total_billing_amount", money_or_zero("total_billing_amount"))
        .fillna(0, ["no_of_invoice_line"])
        .orderBy(desc("total_billing_amount"), "patient_id")
        .limit(limit)
    )


def top_average_invoice(
    spark: SparkSession, source: Source, *, min_invoices: int = 2, limit: int = 10
) -> DataFrame:
    """Return the patients with the highest average invoice, among those with at least ``min_invoices`` invoices.

    Invoices with a null total are counted but excluded from the average. Patients with only null totals sort first.
    """
    tables = Tables(spark, source)
    invoice_averages = (
        tables["invoice"]
        .groupBy("patient_id")
        .agg(
            rounded_mean_amount("total_amount").alias("avg_inv_amount"),
            count("*").alias("no_invoice"),
        )
        .filter(col("no_invoice") >= min_invoices)
    )
    eligible_patients = get_patient_names(tables).join(invoice_averages, "patient_id")
    return eligible_patients.orderBy(
        desc_nulls_first("avg_inv_amount"), "patient_id"
    ).limit(limit)


def latest_invoice(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date and total of each patient's latest invoice; both are null for patients with no invoices."""
    tables = Tables(spark, source)
    invoices = tables["invoice"].select(
        "patient_id", "invoice_id", "invoice_date", "total_amount"
    )
    latest_invoices = latest_per_key(
        invoices, ["patient_id"], ["invoice_date", "invoice_id"]
    ).select(
        "patient_id", col("invoice_date").alias("last_invoice_date"), "total_amount"
    )
    return (
        get_patient_names(tables)
        .join(latest_invoices, "patient_id", "left")
        .orderBy("patient_id")
    )


def billing_year_over_year(
    spark: SparkSession, source: Source, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return each patient's billed totals for the previous and current calendar years, one column per year."""
    tables = Tables(spark, source)
    years = {"previous_year_bill": as_of.year - 1, "current_year_bill": as_of.year}
    yearly_totals = [
        F.sum(when(F.year("invoice_date") == year, col("total_amount"))).alias(name)
        for name, year in years.items()
    ]
    in_date_range = col("invoice_date").between(
        date(as_of.year - 1, 1, 1), date(as_of.year, 12, 31)
    )
    return (
        get_patient_names(tables)
        .join(
            tables["invoice"]
            .filter(in_date_range)
            .groupBy("patient_id")
            .agg(*yearly_totals),
            "patient_id",
            "left",
        )
        .withColumns({name: money_or_zero(name) for name in years})
        .orderBy("patient_id")
    )


def patient_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's balance (billed minus paid) over the invoices where both amounts are non-null.

    The patient name column is called ``doctor_name`` because consumers of this report expect that name.
    """
    tables = Tables(spark, source)
    total_due = F.sum(col("total_amount") - col("paid_amount")).alias("total_due")
    return (
        get_patient_names(tables, join_non_null_name_parts())
        .withColumnRenamed("patient_name", "doctor_name")
        .join(
            tables["invoice"].groupBy("patient_id").agg(total_due), "patient_id", "left"
        )
        .withColumn("total_due", money_or_zero("total_due"))
        .orderBy(desc("total_due"), "patient_id")
    )


def outstanding_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return the patients with an outstanding balance, with the amount due.

    An invoice without a recorded payment is due in full. Overpayments offset a patient's other invoices.
    """
    tables = Tables(spark, source)
    balances = (
        tables["invoice"]
        .groupBy("patient_id")
        .agg(F.sum(amount_due()).cast(MONEY).alias("total_due"))
    )
    debtors = get_patient_names(tables, join_non_null_name_parts()).join(
        balances.filter(col("total_due") > 0), "patient_id"
    )
    return debtors.orderBy(desc("total_due"), "patient_id")


def receivables_aging(
    spark: SparkSession, source: Source, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Aggregate outstanding invoices by the patient's insurer and aging bucket (invoice age in days).

    Uninsured and unknown patients are grouped together under a null insurer.
    """
    tables = Tables(spark, source)
    age_days = calendar_days("invoice_date", as_of)
    aging_bucket = (
        when(age_days.isNull(), "undated")
        .when(age_days <= 30, "0-30")
        .when(age_days <= 60, "31-60")
        .when(age_days <= 90, "61-90")
        .otherwise("91+")
    )
    return (
        tables["invoice"]
        .select("patient_id", aging_bucket.alias("age_band"), amount_due().alias("due"))
        .filter(col("due") > 0)
        .groupBy("patient_id", "age_band")
        .agg(count("*").alias("invoices"), F.sum("due").alias("due"))
        .join(tables["patient"], "patient_id", "left")
        .groupBy("primary_insurance", "age_band")
        .agg(
            F.sum("invoices").alias("invoices"),
            F.sum("due").cast(MONEY).alias("total_due"),
        )
    )
