"""DuckDB SQL that states independently what a query returns.

Each ``<name>.sql`` file in a ``sql`` folder of the package is a query over the
landed tables registered as views under their table names.  Tests run it next
to the Spark job of the same name and compare the results.
"""

from __future__ import annotations

from pathlib import Path


def oracle_queries() -> dict[str, str]:
    root = Path(__file__).parent
    return {path.stem: path.read_text() for path in sorted(root.glob("**/sql/*.sql"))}
