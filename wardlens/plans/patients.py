"""Patient demographics, visit frequency, risk and history reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    desc,
    get,
    greatest,
    lit,
    when,
    zeroifnull,
)

from wardlens.conventions import EXTRACT_DATE
from wardlens.functions.dates import (
    year_bounds,
    completed_years,
    midnight,
    month_start,
    one_microsecond,
)
from wardlens.functions.money import amount_due, money_or_zero
from wardlens.functions.names import full_name, join_non_null_name_parts
from wardlens.operators.frames import union_by_name
from wardlens.operators.ordered import OrderedGroups
from wardlens.plans.people import get_patient_names
from wardlens.plans.treatments import get_treatments_with_id
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import Source, Tables

# Maps each count column of :func:`patient_activity` to its source table.
ACTIVITY_COUNTS = {
    "appointments": "appointment",
    "admissions": "admission",
    "prescriptions": "prescription",
    "lab_results": "lab_result",
    "invoices": "invoice",
}


def patients_by_age_group(
    spark: SparkSession, source: Source, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Count patient records per age group.

    Upper bounds are inclusive. Patients without a birth date count as ``61+ Yr``.
    """
    age = col("age")
    age_group = (
        when(age <= 20, "0-20 Yr")
        .when(age <= 40, "20-40 Yr")
        .when(age <= 60, "40-60 Yr")
        .otherwise("61+ Yr")
    )
    ages = Tables(spark, source)["patient"].select(
        completed_years("dob", as_of).alias("age")
    )
    return ages.groupBy(age_group.alias("age_group")).count().orderBy("age_group")


def _get_encounters(appointments: DataFrame, admissions: DataFrame) -> DataFrame:
    """Union appointments and admissions as ``patient_id``, ``time`` and ``inpatient``, dropping undated rows."""
    visits = appointments.selectExpr(
        "patient_id", "appt_datetime AS time", "false AS inpatient"
    )
    stays = admissions.selectExpr(
        "patient_id", "admit_date AS time", "true AS inpatient"
    )
    return union_by_name([visits, stays]).filter(col("time").isNotNull())


def frequent_visitors(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = EXTRACT_DATE,
    min_visits: int = 3
) -> DataFrame:
    """Return patients with at least ``min_visits`` appointments plus admissions in the previous calendar year.

    The end bound, midnight at the start of the following year, is inclusive.
    """
    tables = Tables(spark, source)
    start, end = year_bounds(as_of.year - 1)
    visit_counts = (
        _get_encounters(
            *(
                tables.during(name, start, end + one_microsecond())
                for name in ("appointment", "admission")
            )
        )
        .groupBy("patient_id")
        .agg(
            count_if(~col("inpatient")).alias("no_of_appointments"),
            count_if("inpatient").alias("no_of_admissions"),
            count("*").alias("total_visit"),
        )
        .filter(col("total_visit") >= min_visits)
    )
    patients = tables["patient"].select(
        "patient_id", join_non_null_name_parts().alias("name")
    )
    return patients.join(visit_counts, "patient_id").orderBy("patient_id")


def monthly_encounters(spark: SparkSession, source: Source) -> DataFrame:
    """Count appointments plus admissions for each month that has both.

    ``total_patients`` counts events, not distinct patients. The label, such as ``03-2024``, sorts by month before year.
    """
    tables = Tables(spark, source)
    has_both = bool_or(col("inpatient")) & bool_or(~col("inpatient"))
    return (
        _get_encounters(tables["appointment"], tables["admission"])
        .groupBy(month_start("time").alias("month"))
        .agg(count("*").alias("total_patients"), has_both.alias("has_both"))
        .filter(col("has_both"))
        .select(date_format("month", "MM-yyyy").alias("month_year"), "total_patients")
        .orderBy("month_year")
    )


def monthly_new_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Count patients, registered or not, by the month of their first appointment or admission."""
    tables = Tables(spark, source)
    return (
        _get_encounters(tables["appointment"], tables["admission"])
        .filter(col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.min("time").alias("first_contact"))
        .groupBy(month_start("first_contact").alias("month_start"))
        .agg(count("*").alias("new_patients"))
    )


def distinct_doctors_seen(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = EXTRACT_DATE,
    limit: int | None = None
) -> DataFrame:
    """Count the distinct doctors each patient had appointments with in the previous calendar year.

    If ``limit`` is set, return only the patients with the highest counts.
    """
    tables = Tables(spark, source)
    doctor_counts = (
        tables.during("appointment", *year_bounds(as_of.year - 1))
        .groupBy("patient_id")
        .agg(count_distinct("doctor_id").alias("dist_dr"))
    )
    report = get_patient_names(tables).join(doctor_counts, "patient_id")
    return (
        report
        if limit is None
        else report.orderBy(desc("dist_dr"), "patient_id").limit(limit)
    )


def all_patient_risk(
    spark: SparkSession, source: Source, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Assign every patient a risk label based on age and admission count.

    Patients aged 65 or older, or with two or more admissions, are ``High``; those meeting both conditions are
    ``Very High``. The rest are ``Medium`` if aged 45 or older and ``Normal`` otherwise.
    """
    return _assign_risk_labels(Tables(spark, source), as_of, join_type="left")


def admitted_patient_risk(
    spark: SparkSession, source: Source, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Assign risk labels to patients with at least one admission.

    See :func:`all_patient_risk` for the rule.
    """
    return _assign_risk_labels(Tables(spark, source), as_of, join_type="inner")


def _assign_risk_labels(tables: Tables, as_of: date, join_type: str) -> DataFrame:
    admission_counts = (
        tables["admission"].groupBy("patient_id").agg(count("*").alias("add_cnt"))
    )
    is_elderly = col("age") >= 65
    is_readmitted = col("add_cnt") >= 2
    label = (
        when(is_elderly & is_readmitted, "Very High")
        .when(is_elderly | is_readmitted, "High")
        .when(col("age") >= 45, "Medium")
        .otherwise("Normal")
    )
    return (
        tables["patient"]
        .select(
            "patient_id",
            full_name().alias("patient_name"),
            completed_years("dob", as_of).alias("age"),
        )
        .join(admission_counts, "patient_id", join_type)
        .fillna(0, ["add_cnt"])
        .withColumn("risk_label", label)
    )


def patient_activity(
    spark: SparkSession, source: Source, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return each patient's record counts, last encounter up to ``as_of``, and amounts billed and due.

    Each table is aggregated to one row per patient before joining, which avoids join fan-out and lets the joins
    reuse the partitioning of the aggregates.
    """
    tables = Tables(spark, source)

    def get_latest_time(time_col: str) -> Column:
        return F.max(
            when(col(time_col) < midnight(as_of, days=1), col(time_col))
        ).alias(time_col)

    extra_aggs = {
        "appointment": [get_latest_time("appt_datetime")],
        "admission": [get_latest_time("admit_date")],
        "invoice": [
            F.sum("total_amount").alias("billed"),
            F.sum(amount_due()).alias("due"),
        ],
    }
    activity = get_patient_names(tables)
    for count_col, table in ACTIVITY_COUNTS.items():
        totals = (
            tables[table]
            .groupBy("patient_id")
            .agg(count("*").alias(count_col), *extra_aggs.get(table, []))
        )
        activity = activity.join(totals, "patient_id", "left")
    return activity.select(
        "patient_id",
        "patient_name",
        *[zeroifnull(count_col).alias(count_col) for count_col in ACTIVITY_COUNTS],
        greatest("appt_datetime", "admit_date").alias("last_encounter"),
        money_or_zero("billed").alias("total_billed"),
        money_or_zero("due").alias("total_due"),
    )


def patient_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Combine each patient's visits, stays, treatments, lab samples and prescriptions into one numbered sequence.

    Timestamp ties are broken by event type (appointment, admission, treatment, lab result, prescription,
    discharge) and then by id. Undated events are excluded.
    """
    tables = Tables(spark, source)
    event_sources = {
        "appointment": (tables["appointment"], "appointment_id", "appt_datetime"),
        "admission": (tables["admission"], "admission_id", "admit_date"),
        "treatment": (
            get_treatments_with_id(tables, "patient_id"),
            "treatment_id",
            "performed_on",
        ),
        "lab_result": (tables["lab_result"], "lab_result_id", "sample_taken"),
        "prescription": (tables["prescription"], "prescription_id", "start_date"),
        "discharge": (tables["admission"], "admission_id", "discharge_date"),
    }
    events = union_by_name(
        df.select(
            "patient_id",
            col(time_col).cast("timestamp_ntz").alias("event_time"),
            lit(type_index).alias("kind"),
            col(id_col).alias("source_id"),
        )
        for type_index, (df, id_col, time_col) in enumerate(event_sources.values())
    ).filter(col("event_time").isNotNull())

    # Materialize once: detecting and splitting skewed patient keys would otherwise scan five tables several times.
    events = materialize(events)
    registered_events = events.join(tables["patient"], "patient_id", "left_semi")
    ordered = OrderedGroups(
        registered_events,
        "patient_id",
        ["event_time", "kind", "source_id"],
        sized_like=events,
    )
    event_type = get(lit(list(event_sources)), "kind").alias("event_type")
    return ordered.numbered("event_no").select(
        "patient_id", "event_no", "event_time", event_type, "source_id"
    )
