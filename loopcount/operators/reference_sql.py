"""Reference statements in DuckDB's dialect, one file per query, beside
the operators they check.  Statements over raw lines are completed with
the shared ``parsed_lines.sql`` prelude, which states the line rules a
second time, cell by cell, independently of the Spark expressions."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PRELUDE = "parsed_lines.sql"


def statement(name: str) -> str:
    """Complete DuckDB statement for query ``name``."""
    body = (_HERE / f"{name}.sql").read_text()
    if body.lstrip().upper().startswith("WITH") or "-- standalone" in body:
        return body
    return (_HERE / _PRELUDE).read_text() + body


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.name != _PRELUDE)
