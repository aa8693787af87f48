"""Inpatient, bed occupancy and bed availability reports.

Current occupancy is based on status alone: every ``Admitted`` stay occupies a bed, regardless of its dates.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from wardlens.conventions import (
    ADMITTED,
    DISCHARGED,
    EXTRACT_DATE,
    FIRST_RECORDED_DAY,
    INTENSIVE_CARE,
)
from wardlens.functions.dates import calendar_days, midnight, ceil_to_day
from wardlens.operators.frames import union_by_name
from wardlens.operators.joins import lookup
from wardlens.operators.ordered import OrderedGroups
from wardlens.sources.tables import Source, Tables


def _get_recent_stays(tables: Tables, as_of: date, months: int) -> DataFrame:
    recent_stays = tables.during("admission", midnight(as_of, months=-months))
    return recent_stays.withColumn("days_admitted", calendar_days("admit_date", as_of))


def current_inpatients(
    spark: SparkSession, source: Source, *, as_of: date = EXTRACT_DATE, months: int = 3
) -> DataFrame:
    """Return ``Admitted`` stays that began in the last ``months`` months, with the days since admission."""
    return _get_recent_stays(Tables(spark, source), as_of, months).filter(
        col("status") == ADMITTED
    )


def inpatients_with_room(
    spark: SparkSession, source: Source, *, as_of: date = EXTRACT_DATE, months: int = 3
) -> DataFrame:
    """Return stays with no discharge date that began in the last ``months`` months, with their room and ward."""
    tables = Tables(spark, source)
    open_stays = _get_recent_stays(tables, as_of, months).filter(
        col("discharge_date").isNull()
    )
    return lookup(
        open_stays,
        tables["room"].select("room_id", "room_number", "ward"),
        "room_id",
        row_id="admission_id",
    )


def room_occupancy(tables: Tables) -> DataFrame:
    """Return each room's ``ward``, ``bed_count`` and admitted patient count, ``admitted_bed``.

    ``admitted_bed`` can exceed ``bed_count``.
    """
    admitted_counts = (
        tables["admission"]
        .filter(col("status") == ADMITTED)
        .groupBy("room_id")
        .agg(count("*").alias("admitted_bed"))
    )
    rooms = tables["room"].select("room_id", "ward", "bed_count")
    return rooms.join(admitted_counts, "room_id", "left").fillna(0, ["admitted_bed"])


def _get_occupied_rooms(tables: Tables) -> DataFrame:
    return room_occupancy(tables).filter(col("admitted_bed") > 0)


def bed_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Return the occupied bed count for each room with at least one admitted patient."""
    rooms = _get_occupied_rooms(Tables(spark, source)).select(
        "ward", "room_id", "admitted_bed"
    )
    return rooms.orderBy(asc_nulls_last("ward"), "room_id")


def total_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total counts of occupied rooms and beds as a single row."""
    return _get_occupied_rooms(Tables(spark, source)).agg(
        count("*").alias("occupied_rooms"),
        zeroifnull(F.sum("admitted_bed")).alias("occupied_beds"),
    )


def available_beds_by_room(
    spark: SparkSession, source: Source, *, ward: str = INTENSIVE_CARE
) -> DataFrame:
    """Return the available bed count for each room in a ward; 0 if the room's capacity is exceeded or unknown."""
    free_beds = greatest(col("bed_count") - col("admitted_bed"), lit(0))
    rooms = room_occupancy(Tables(spark, source)).filter(col("ward") == ward)
    return rooms.select(
        "room_id", "bed_count", "admitted_bed", free_beds.alias("bed_available")
    )


def available_beds(
    spark: SparkSession, source: Source, *, ward: str = INTENSIVE_CARE
) -> DataFrame:
    """Return the total available beds in a ward's partially occupied rooms as a single row.

    Empty rooms are excluded. The total is null if no room is partially occupied.
    """
    is_partially_occupied = (col("admitted_bed") > 0) & (col("bed_available") > 0)
    rooms = available_beds_by_room(spark, source, ward=ward).filter(
        is_partially_occupied
    )
    return rooms.agg(F.sum("bed_available").alias("sum"))


def room_last_discharge(
    spark: SparkSession, source: Source, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return each room's latest discharge, with the elapsed days as a string such as ``12 days``."""
    days_since = calendar_days("last_discharge", as_of).cast("string")
    return (
        Tables(spark, source)["admission"]
        .filter(col("status") == DISCHARGED)
        .groupBy("room_id")
        .agg(F.max("discharge_date").alias("last_discharge"))
        .withColumn("room_empty", concat(days_since, lit(" days")))
        .orderBy(asc_nulls_last("room_id"))
    )


def daily_ward_census(
    spark: SparkSession,
    source: Source,
    *,
    since: date = FIRST_RECORDED_DAY,
    as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return each ward's occupied beds and occupancy rate at every midnight from ``since`` to ``as_of``.

    The census is based on dates rather than status. It is a running sum in which each stay contributes +1 at its
    first midnight and -1 at the first midnight it no longer covers, so the cost is independent of length of stay.
    """
    if since > as_of:
        raise ValueError("since must not be later than as_of")
    tables = Tables(spark, source)
    census_changes = _get_ward_census_changes(tables, since).filter(
        col("census_date") <= as_of
    )
    date_spine = (
        tables["room"]
        .groupBy("ward")
        .agg(zeroifnull(F.sum("bed_count")).alias("beds"))
        .withColumn("census_date", explode(sequence(lit(since), lit(as_of))))
        .withColumn("step", lit(0))
    )
    occupied_beds = F.sum("step").over(
        Window.partitionBy("ward").orderBy("census_date")
    )
    return (
        union_by_name([date_spine, census_changes])
        .groupBy("ward", "census_date")
        .agg(F.sum("step").alias("step"), F.max("beds").alias("beds"))
        .select("ward", "census_date", occupied_beds.alias("occupied_beds"), "beds")
        .withColumn(
            "occupancy_rate", when(col("beds") > 0, col("occupied_beds") / col("beds"))
        )
    )


def _get_ward_census_changes(tables: Tables, since: date) -> DataFrame:
    """Return two rows per stay: +1 on the ``census_date`` it enters its ``ward`` census and -1 on the one it exits."""
    entry_date = greatest(ceil_to_day("admit_date"), lit(since))
    # Null for an open stay. A discharge before admission is clamped to the entry date, so the deltas cancel out.
    exit_date = when(
        col("discharge_date").isNotNull(),
        greatest(ceil_to_day("discharge_date"), entry_date),
    )
    deltas = [
        struct(entry_date.alias("census_date"), lit(1).alias("step")),
        struct(exit_date.alias("census_date"), lit(-1).alias("step")),
    ]
    return (
        tables["admission"]
        .filter(col("admit_date").isNotNull())
        .join(tables["room"], "room_id")
        .select("ward", inline(array(*deltas)))
    )


def overlapping_stays(spark: SparkSession, source: Source) -> DataFrame:
    """Find stays that begin during an earlier stay of the same patient, who is then double-counted in the census.

    If several earlier stays overlap, the one that ends last is reported; open stays are treated as never ending.
    Ties on admission time are broken by ID, with the lower ID treated as earlier.
    """
    # Emit each stay twice: a probe row that sees only earlier stays, then a row that adds it to the running max.
    stay_events = (
        Tables(spark, source)["admission"]
        .filter(col("admit_date").isNotNull())
        .select("patient_id", "admission_id", "admit_date", "discharge_date")
        .withColumn("joins", explode(lit([False, True])))
    )
    stay_end = struct(
        col("discharge_date").isNull().alias("open"), "discharge_date", "admission_id"
    )
    is_overlapping = col("longest.open") | (
        col("longest.discharge_date") > col("admit_date")
    )
    return (
        OrderedGroups(
            stay_events, "patient_id", ["admit_date", "admission_id", "joins"]
        )
        .running_max(when(col("joins"), stay_end), "longest")
        .filter(~col("joins") & is_overlapping)
        .select(
            "admission_id",
            "patient_id",
            "admit_date",
            col("longest.admission_id").alias("running_admission_id"),
        )
    )
