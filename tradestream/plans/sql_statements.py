"""Reference SQL statements of the named jobs, collected by job name."""

from __future__ import annotations

from collections.abc import Callable

from tradestream.plans import log_jobs, serving_jobs, store_jobs, stream_jobs, symbol_jobs

_MODULES = (store_jobs, symbol_jobs, serving_jobs, log_jobs, stream_jobs)


def jobs_with_reference_sql() -> dict[str, tuple[Callable, str]]:
    """``{job name: (job function, DuckDB SQL)}`` for every job whose result SQL states exactly."""
    out: dict[str, tuple[Callable, str]] = {}
    for module in _MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith(("SQL_", "_")):
                name = attr[: -len("_SQL")].lower()
                out[name] = (getattr(module, f"{name}_job"), getattr(module, attr))
    return out


def reference_sql() -> dict[str, str]:
    """``{job name: DuckDB SQL}`` for every job whose result SQL can state exactly."""
    return {name: sql for name, (_, sql) in jobs_with_reference_sql().items()}
