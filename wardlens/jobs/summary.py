"""Build the patient summary table used by dashboards."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlens.conventions import EXTRACT_DATE
from wardlens.plans.patients import patient_activity
from wardlens.sources.outputs import Run
from wardlens.sources.tables import Location, Source, Tables


def patient_summary(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    *,
    as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Write and return one record per patient summarizing their clinical activity and billing."""
    tables = Tables(spark, source, strict=True)
    with Run("patient_summary", tables, output_dir, as_of=as_of) as run:
        summary_df = patient_activity(spark, tables, as_of=as_of)
        return run.store(
            "patient_summary", summary_df.sortWithinPartitions("patient_id")
        )
