"""DuckDB SQL that states what a query returns, used to test the Spark jobs.

Each file is a standalone query over views named after the landed tables
(``telemetry``, ``match_docs``, ...). The SQL is written independently of the
Spark code, straight from the meaning of each query.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
