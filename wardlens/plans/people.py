"""Patient and doctor name lookups for reports."""

from pyspark.sql import Column, DataFrame

from wardlens.functions.names import full_name
from wardlens.sources.tables import Tables


def get_patient_names(tables: Tables, name_expr: Column | None = None) -> DataFrame:
    """Return ``patient_id`` and ``patient_name``, using ``name_expr`` if given and the full name otherwise."""
    return tables["patient"].select(
        "patient_id",
        (full_name() if name_expr is None else name_expr).alias("patient_name"),
    )


def with_patient_name(df: DataFrame, tables: Tables) -> DataFrame:
    """Inner join ``df`` to the patients' full names, with ``patient_id`` and ``patient_name`` as the first columns.

    Intended for inputs with many rows per patient. ``df`` is on the left side of the join because a sort-merge
    join buffers the right side's rows for each key in memory.
    """
    other_cols = [name for name in df.columns if name != "patient_id"]
    return df.join(get_patient_names(tables), "patient_id").select(
        "patient_id", "patient_name", *other_cols
    )


def get_doctor_names(tables: Tables, name_expr: Column | None = None) -> DataFrame:
    """Return ``doctor_id`` and ``doctor_name``, using ``name_expr`` if given and the full name otherwise."""
    return tables["doctor"].select(
        "doctor_id",
        (full_name() if name_expr is None else name_expr).alias("doctor_name"),
    )
