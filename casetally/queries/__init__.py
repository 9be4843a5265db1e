"""Ready-to-run reports: each takes a SparkSession and a data directory and returns a DataFrame.

Reports connect the plans and jobs to the directory's tables and to a ``Run``, which holds the
settings, run time, period and tenants. A report that persists a table writes it to a new scratch
location and reads it back; to persist a table across runs, call the job directly.

The files in ``sql/`` are reference implementations in plain DuckDB SQL and are not designed to
scale. The tests compare each report's output with its reference query.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

_FULL_LOG_CTES = (
    "horizon AS (SELECT TIMESTAMPTZ 'infinity' AS arrived_by), {views_at_horizon}"
)


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all reports by name: the public functions of this package's public modules."""
    public_modules = [
        info.name for info in pkgutil.iter_modules(__path__) if info.name[0] != "_"
    ]
    return {
        name: function
        for module in (import_module(f"{__name__}.{name}") for name in public_modules)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and name[0] != "_"
    }


def load_report_sql(report_name: str) -> str:
    """Load the report's self-contained DuckDB query over views named after the input tables."""
    return expand_shared_ctes(_read_sql_file(report_name))


def expand_shared_ctes(query: str) -> str:
    """Replace the query's placeholders with the shared common table expressions."""
    shared_ctes = _read_sql_file("shared_views")
    return query.replace("{views}", _FULL_LOG_CTES).replace(
        "{views_at_horizon}", shared_ctes
    )


def _read_sql_file(name: str) -> str:
    return (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
