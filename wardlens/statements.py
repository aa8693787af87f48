"""DuckDB reference SQL that defines the expected query results independently of Spark.

The statements live in ``sql`` folders next to the code and read the extracts as views. They favour obvious
correctness over performance. ``${name}`` includes the contents of another file; files prefixed with an
underscore are include-only fragments.
"""

from pathlib import Path
from string import Template


def duckdb_statements() -> dict[str, str]:
    """Return the expanded reference SQL for each query that has it, keyed by query name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    templates = {
        path.stem: Template(path.read_text(encoding="utf-8")) for path in files
    }

    def expand(name: str) -> str:
        return templates[name].substitute(
            {
                fragment: expand(fragment)
                for fragment in templates[name].get_identifiers()
            }
        )

    return {name: expand(name) for name in templates if not name.startswith("_")}
