"""Test schemas, source reads, parsing and intermediate tables."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, explode, lit

from tests.building import rows
from tests.comparing import collect_rows
from wardlens.functions.parsing import conforms_to_type, try_cast_text
from wardlens.plans.revenue import monthly_revenue
from wardlens.sources.changes import with_validation_status
from wardlens.sources.schema import (
    AMOUNT,
    DATE,
    TABLE_SCHEMAS,
    ID,
    INT,
    PRICE,
    TEXT,
    TIME,
)
from wardlens.sources.scratch import materialize, scratch_scope, get_shared_folder
from wardlens.sources.tables import MissingColumnsError, Tables


def test_declared_schema_is_complete():
    assert len(TABLE_SCHEMAS) == 13
    assert sum(len(table.fields) for table in TABLE_SCHEMAS.values()) == 87
    assert sum(len(table.foreign_keys) for table in TABLE_SCHEMAS.values()) == 16


def test_every_table_is_queryable_in_sql_with_declared_types(spark, odd, odd_rows):
    session = spark.newSession()
    Tables(session, odd).register_views()
    for name, table in TABLE_SCHEMAS.items():
        expected = odd_rows.get(name) or [
            entry for entry in odd_rows["master_list"] if entry["kind"] == name
        ]
        df = session.sql(f"SELECT * FROM {name}")
        assert df.dtypes == [(field.name, field.type) for field in table.fields]
        assert len(collect_rows(df)) == len(expected)


def test_external_dataframes_are_conformed_to_schema(spark, tmp_path):
    path = tmp_path / "invoices.csv"
    header = "STATUS,invoice_id,patient_id,invoice_date,total_amount,paid_amount,extra"
    path.write_text(f"{header}\nPaid,1,2,2025-05-01,9.5,,x\n")
    invoices_df = spark.read.csv(str(path), header=True)
    assert collect_rows(monthly_revenue(spark, {"invoice": invoices_df})) == [
        (5, "may      ", Decimal("9.50"))
    ]
    with pytest.raises(MissingColumnsError, match="paid_amount"):
        monthly_revenue(spark, {"invoice": invoices_df.drop("paid_amount")})


# The malformed strings are synthetic test data.
@pytest.mark.parametrize(
    ("declared_type", "fitting", "unfit"),
    [
        (
            ID,
            {" 007 ": 7, "+5": 5, str(-(2**63)): -(2**63), "  ": None},
            ["7.0", "7\n", " 7", "٧", str(2**63), "-"],
        ),
        (INT, {"2147483647": 2**31 - 1}, ["2147483648"]),
        (
            PRICE,
            {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01")},
            ["99999999.995", "5.", ".5", "1e3", "$12.00"],
        ),
        (AMOUNT, {"100000000.00": 100_000_000}, ["10000000000"]),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min},
            ["2025-02-29", "0000-01-01", "2025-6-1"],
        ),
        (
            TIME,
            {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)},
            ["2025-06-01 24:00:00", "2025-06-01T10:00:00"],
        ),
        (TEXT, {" 😀 ": " 😀 ", "": "", None: None}, ["abc "]),
    ],
)
def test_parsing(spark, declared_type, fitting, unfit):
    text_col = col("text")
    df = spark.range(1).select(explode(lit([*fitting, *unfit])).alias("text"))
    parsed_rows = collect_rows(
        df.select(
            text_col,
            conforms_to_type(text_col, lit(declared_type), lit(3)),
            try_cast_text(text_col, declared_type),
        )
    )
    assert {text: value for text, is_valid, value in parsed_rows if is_valid} == fitting


def test_change_validation_reports_first_failing_rule(spark, extracts):
    changes = {
        "unknown_table": ("department", "x", None),
        "bad_op": ("room", "i", None),
        "wrong_width": ("room", "I", ["x"]),
        "bad_value": ("room", "D", [None, None, None, "x", "x"]),
        "null_key": ("room", "U", [" ", None, None, None, None]),
        "ok": ("room", "U", ["1", None, None, None, None]),
    }
    feed_df = Tables(
        spark,
        extracts(change_feed=rows("target_table op row_values", *changes.values())),
    )["change_feed"]
    statuses = collect_rows(
        with_validation_status(feed_df).select("verdict", "bad_column")
    )
    assert statuses == [
        (status, "bed_count" if status == "bad_value" else None) for status in changes
    ]


def test_scratch_scope_deletes_only_tables_created_within_it(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    unscoped_paths = get_input_paths(materialize(spark.range(3)))
    with scratch_scope():
        scoped_paths = get_input_paths(materialize(spark.range(3)))
        assert all(
            path.is_relative_to(urlparse(get_shared_folder(spark).path).path)
            and path.exists()
            for path in scoped_paths
        )
    assert not any(path.exists() for path in scoped_paths)
    assert all(path.exists() for path in unscoped_paths)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
