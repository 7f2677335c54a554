"""DuckDB SQL that states independently what some queries return (expected results).

Each ``<query>.sql`` file beside the plans is one statement over the raw tables
registered as views under their own names. Tests run it next to the Spark plan
and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def available() -> list[str]:
    """Names of the queries that have expected-result SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """The expected-result SQL of one query."""
    return (_HERE / f"{name}.sql").read_text()
