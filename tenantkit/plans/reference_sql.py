"""Reference SQL for jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes the job's result over the snapshot
tables registered as views under their table names (DuckDB dialect). The test
suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("tenantkit.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
