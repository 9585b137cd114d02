"""DuckDB SQL that restates what some queries return, one ``.sql`` file per query in
``plans/sql``; the SQL reads the raw input tables registered as views by their names."""

from __future__ import annotations

from importlib import resources


def oracle_sql() -> dict[str, str]:
    folder = resources.files(__package__) / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
