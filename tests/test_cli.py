"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from tests.building import rows
from tests.comparing import connect_duckdb, collect_rows
from wardlens.catalog import QUERIES
from wardlens.cli import build_parser, execute, main
from wardlens.sources.outputs import PublishedTables
from wardlens.statements import duckdb_statements


def run(spark, *argv):
    return collect_rows(execute(spark, build_parser().parse_args(map(str, argv))))


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_docs_list_every_query_with_its_columns(empty):
    markdown = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    documented_columns = dict(
        re.findall(r"^\| `(\w+)`.* \| (.*) \|$", markdown, re.MULTILINE)
    )
    assert set(documented_columns) == set(QUERIES)
    with connect_duckdb(empty) as connection:
        for name, statement in duckdb_statements().items():
            assert documented_columns[name] == ", ".join(
                connection.sql(statement).columns
            ), name


def test_prints_report_to_stdout(spark, extracts, capsys):
    main(
        [
            "patients_by_age_group",
            extracts(patient=rows("dob", "2000-01-01")),
            "--as-of",
            "2050-01-01",
        ]
    )
    assert "40-60 Yr" in capsys.readouterr().out


def test_writes_report_to_output_path(spark, extracts, tmp_path):
    run(
        spark,
        "top_doctors",
        extracts(doctor=rows("doctor_id", 1, 2)),
        "--limit",
        1,
        "--output",
        tmp_path / "out",
    )
    assert collect_rows(PublishedTables(spark, tmp_path / "out")["top_doctors"]) == [
        (1, " ", 0)
    ]


def test_sql_command_queries_published_tables(spark, extracts, tmp_path):
    source = extracts(invoice=rows("patient_id", None, 99))
    run(spark, "load_tables", source, "--output", tmp_path / "out")
    assert run(
        spark.newSession(),
        "sql",
        tmp_path / "out",
        "SELECT invoice_id FROM invoice",
        "--published",
    ) == [(1,)]


def test_streaming_query_accepts_files_per_batch_option(spark, extracts, tmp_path):
    source = extracts(room=rows("ward", "ICU"))
    result = run(
        spark,
        "stream_bed_occupancy",
        source,
        "--output",
        tmp_path / "out",
        "--files-per-batch",
        1,
    )
    assert result == [(1, "ICU", None, 0)]
