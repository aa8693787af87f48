"""Report definitions, grouped by subject area.

Each report is a function that takes a SparkSession and a source (see :data:`wardlens.sources.tables.Source`) and
returns a DataFrame. Unless its docstring says otherwise, rows are neither filtered by status nor deduplicated.
Fact tables are aggregated before being joined to their parent tables to avoid partition skew, and every sort
ends with a key as a tiebreaker to keep the order deterministic.

The ``sql`` folder contains the equivalent DuckDB queries; the tests compare the two implementations.
"""
