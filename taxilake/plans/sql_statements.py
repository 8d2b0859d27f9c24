"""SQL statements stating what queries return, in DuckDB's dialect, over the input
tables registered as views under their names. Tests run them beside the Spark plans
and compare the rows."""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    """Query name -> SQL text, one ``.sql`` file per query."""
    return {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}
