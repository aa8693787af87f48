"""Lab test and result reports. Result values are treated as strings, so ``5`` and ``5.0`` are distinct."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_first, desc_nulls_last, when

from wardlens.conventions import DEFAULT_TEST_CODE
from wardlens.functions.dates import to_day, elapsed_whole_units
from wardlens.operators.ranking import latest_per_key
from wardlens.plans.people import with_patient_name
from wardlens.sources.tables import Source, Tables


def frequent_lab_tests(
    spark: SparkSession, source: Source, *, min_orders: int = 1000
) -> DataFrame:
    """Return the lab tests ordered at least ``min_orders`` times."""
    tables = Tables(spark, source)
    order_counts = (
        tables["lab_result"]
        .groupBy("lab_test_id")
        .agg(count("*").alias("no_of_lab_tests"))
    )
    return (
        tables["lab_test"]
        .select("lab_test_id", "test_code")
        .join(order_counts, "lab_test_id", "left")
        .fillna(0, ["no_of_lab_tests"])
        .filter(col("no_of_lab_tests") >= min_orders)
        .orderBy("lab_test_id")
    )


def _latest_per_patient(results: DataFrame) -> DataFrame:
    return latest_per_key(results, ["patient_id"], ["result_date", "lab_result_id"])


def _build_lab_report(tables: Tables, results: DataFrame) -> DataFrame:
    report = results.select(
        "patient_id",
        "lab_result_id",
        "lab_test_id",
        to_day("sample_taken").alias("sample_taken"),
        "result_value",
        "units",
        to_day("result_date").alias("result_date"),
    )
    return with_patient_name(report, tables).orderBy("patient_id", "lab_result_id")


def patient_lab_results(spark: SparkSession, source: Source) -> DataFrame:
    """Return every lab result with the patient's name, truncating timestamps to dates."""
    tables = Tables(spark, source)
    return _build_lab_report(tables, tables["lab_result"])


def latest_lab_result(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's latest released lab result, falling back to a pending one if none is released."""
    tables = Tables(spark, source)
    return _build_lab_report(
        tables, _latest_per_patient(tables["lab_result"].drop("ordered_by"))
    )


def _get_results_for_test(tables: Tables, test_code: str) -> DataFrame:
    tests = tables["lab_test"].filter(col("test_code") == test_code)
    return (
        tables["lab_result"]
        .join(tests, "lab_test_id")
        .select(
            "patient_id",
            "lab_test_id",
            "test_code",
            "result_value",
            "units",
            "result_date",
            "lab_result_id",
        )
    )


def results_for_test(
    spark: SparkSession, source: Source, *, test_code: str = DEFAULT_TEST_CODE
) -> DataFrame:
    """Return each patient's distinct result values for ``test_code``, with the latest result date of each."""
    tables = Tables(spark, source)
    keys = ["patient_id", "lab_test_id", "test_code", "result_value", "units"]
    values = (
        _get_results_for_test(tables, test_code)
        .groupBy(*keys)
        .agg(F.max("result_date").alias("result_date"))
    )
    return with_patient_name(values, tables).orderBy(
        desc_nulls_first("result_date"), *keys
    )


def latest_result_for_test(
    spark: SparkSession, source: Source, *, test_code: str = DEFAULT_TEST_CODE
) -> DataFrame:
    """Return each patient's latest result for ``test_code``."""
    tables = Tables(spark, source)
    latest = _latest_per_patient(_get_results_for_test(tables, test_code)).drop(
        "lab_result_id"
    )
    return with_patient_name(latest, tables).orderBy(
        desc_nulls_last("result_date"), "patient_id"
    )


def lab_turnaround(spark: SparkSession, source: Source) -> DataFrame:
    """Return each test's p50 and p90 turnaround time from sample to result, in whole hours.

    The percentiles are exact. Results are pre-aggregated into an hourly histogram, so even the most common test has
    only one window row per distinct turnaround time. Pending results and those dated before their sample are excluded.
    """
    tables = Tables(spark, source)
    test_window = Window.partitionBy("lab_test_id")
    histogram = (
        tables["lab_result"]
        .filter(col("sample_taken") <= col("result_date"))
        .groupBy(
            "lab_test_id",
            elapsed_whole_units("hour", "sample_taken", "result_date").alias("hours"),
        )
        .count()
        .withColumn("results", F.sum("count").over(test_window))
        .withColumn("reached", F.sum("count").over(test_window.orderBy("hours")))
    )
    percentiles = [
        F.min(
            when(col("reached") * 100 >= col("results") * percent, col("hours"))
        ).alias(f"p{percent}_hours")
        for percent in (50, 90)
    ]
    tests = tables["lab_test"].select("lab_test_id", "test_code")
    return tests.join(
        histogram.groupBy("lab_test_id", "results").agg(*percentiles), "lab_test_id"
    )
