"""DuckDB SQL that states what some queries return, for testing them.

Each ``.sql`` file beside the operator, plan or source module it checks is
named for the query it computes and reads the input tables as views under
their table names.  Page extraction and report wording have no SQL form and
no file.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("gondola.operators", "gondola.plans", "gondola.sources")
# Queries whose rows equal another query's SQL.
_SAME_ROWS = {"history_build": "daily_history"}


def all_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    for name, source in _SAME_ROWS.items():
        out[name] = out[source]
    return out
