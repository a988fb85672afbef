"""Query plans over the order tables.

Each job function takes the tables as DataFrames and returns a DataFrame;
each ``*_job(spark, folder)`` wrapper loads them from a folder first.

Beside the plan modules, ``<query>.sql`` files hold reference SQL (DuckDB
dialect, tables registered as views under their names) that states what the
named query returns, for the queries SQL can state exactly.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL text, for every ``.sql`` file beside the plans."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
