"""DuckDB SQL stating what some jobs return, used to test them.

Each ``<job>.sql`` file is one query over views named like the tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name to SQL text, for every job that has one."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
