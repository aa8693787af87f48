"""Streaming tables updated incrementally as appointments arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub

from wardlens.conventions import CANCELLED, NO_SHOW
from wardlens.functions.dates import to_day
from wardlens.operators.frames import union_by_name
from wardlens.operators.intervals import merge_intervals
from wardlens.plans.departments import sum_by_department
from wardlens.plans.flow import get_completed_visits
from wardlens.sources.schema import APPOINTMENT
from wardlens.sources.scratch import materialize
from wardlens.sources.stored import VersionedTable
from wardlens.sources.tables import Location, Tables
from wardlens.streaming.live_table import MergeOnReadTable, as_changes
from wardlens.streaming.reach import quarter_patient_sort_order, lower_bound_filter
from wardlens.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    create_empty_extract,
    run_micro_batches,
    prepare_stream_folder,
)

# Number of previous versions of the daily counts to retain for in-flight readers.
_RETAINED_VERSIONS = 10


def stream_department_daily_appointments(
    spark: SparkSession,
    source: Location,
    output_dir: Location | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Incrementally update daily counts of appointments, cancellations and no-shows per department.

    Each micro-batch is pre-aggregated by doctor before the join to doctors, then added to the stored counts. The
    table has one row per department and day regardless of appointment volume, so it is rewritten in full.
    """
    tables = Tables(spark, source, strict=True)
    output = prepare_stream_folder(
        spark, output_dir, "stream_department_daily_appointments"
    )
    counts_table = VersionedTable(output / "daily_appointments")
    measures = {
        "appointments": count("*"),
        "cancelled": count_if(col("status") == CANCELLED),
        "no_shows": count_if(col("status") == NO_SHOW),
    }

    def aggregate_daily_counts(appointments: DataFrame) -> DataFrame:
        by_day = appointments.groupBy(
            "doctor_id", to_day("appt_datetime").alias("appt_date")
        )
        per_doctor = by_day.agg(
            *[measure.alias(name) for name, measure in measures.items()]
        )
        return sum_by_department(per_doctor, tables, "appt_date").drop("name")

    def process_batch(appointments: DataFrame, version: int) -> None:
        grouped = union_by_name(
            [aggregate_daily_counts(appointments), counts_table.read(version - 1)]
        ).groupBy("dept_id", "appt_date")
        counts_table.write(
            grouped.agg(*[F.sum(name).alias(name) for name in measures]), version
        )
        counts_table.discard(version - _RETAINED_VERSIONS - 1)

    if not counts_table.versions():
        counts_table.write(
            aggregate_daily_counts(create_empty_extract(spark, APPOINTMENT)), 0
        )
    run_micro_batches(
        source, APPOINTMENT, _filter_dated_appointments, process_batch, output, pace
    )
    return counts_table.read()


def _filter_dated_appointments(appointments: DataFrame) -> DataFrame:
    return appointments.filter(col("appt_datetime").isNotNull()).select(
        "doctor_id", "appt_datetime", "status"
    )


def stream_care_episodes(
    spark: SparkSession,
    source: Location,
    output_dir: Location | None = None,
    *,
    max_gap_days: int = 30,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Incrementally update each patient's care episodes: runs of completed visits at most ``max_gap_days`` apart.

    Merging a new visit only requires an episode's first and last visit, so individual visits are not stored. Each
    micro-batch is merged with the stored episodes in its lookback window; a late-arriving visit can merge two episodes.
    """
    output = prepare_stream_folder(
        spark, output_dir, "stream_care_episodes", max_gap_days=max_gap_days
    )
    keys = ["patient_id", "first_visit"]
    episodes_table = MergeOnReadTable(
        output / "episodes",
        keys,
        sorted_by=quarter_patient_sort_order(),
        late_changes=False,
    )

    def process_batch(visits: DataFrame, version: int) -> None:
        visits = materialize(visits)
        lower_bounds = visits.groupBy("patient_id").agg(
            date_sub(F.min("last_day"), max_gap_days).alias("reach")
        )
        existing = (
            episodes_table.read(version - 1)
            .filter(lower_bound_filter(lower_bounds, "patient_id", "last_day"))
            .join(lower_bounds, "patient_id")
            .filter(col("last_day") >= col("reach"))
            .drop("reach")
        )
        merged = _merge_episodes(union_by_name([visits, existing]), max_gap_days)
        changes = union_by_name(
            [
                as_changes(existing, sequence=version, deleted=True),
                as_changes(merged, sequence=version),
            ]
        )
        episodes_table.apply(changes, version)

    episodes_table.create(_visits_to_episodes(create_empty_extract(spark, APPOINTMENT)))
    run_micro_batches(
        source, APPOINTMENT, _visits_to_episodes, process_batch, output, pace
    )
    return episodes_table.read().drop("last_day")


def _intervals_to_episodes(intervals: DataFrame) -> DataFrame:
    renamed = intervals.withColumnsRenamed(
        {"start": "first_visit", "end": "last_visit", "members": "visits"}
    )
    return renamed.withColumn("last_day", to_day("last_visit"))


def _visits_to_episodes(appointments: DataFrame) -> DataFrame:
    """Convert each completed visit to a single-visit episode."""
    visits = get_completed_visits(appointments)
    return _intervals_to_episodes(
        visits.selectExpr(
            "patient_id",
            "appt_datetime AS start",
            "appt_datetime AS end",
            "1L AS members",
        )
    )


def _merge_episodes(episodes: DataFrame, max_gap_days: int) -> DataFrame:
    intervals = episodes.selectExpr(
        "patient_id", "first_visit AS start", "last_visit AS end", "visits AS members"
    )
    return _intervals_to_episodes(
        merge_intervals(intervals, ["patient_id"], max_gap_days=max_gap_days)
    )
