"""Reference SQL of the operators, for checking them against another engine.

Each ``sql/<job>.sql`` file states in plain SQL (DuckDB dialect, with the shop
tables as views under their own names) what the job of the same name in
``shoplens.plans.jobs`` returns with its default parameters.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    folder = resources.files("shoplens.operators") / "sql"
    return {
        entry.name[:-4]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
