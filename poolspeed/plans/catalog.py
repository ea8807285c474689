"""Catalog of standard runs and their reference SQL queries."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from poolspeed.plans import (
    actuals,
    audit,
    fits,
    inputs,
    portfolio,
    projections,
    runoff,
    streams,
    valuation,
)

PLAN_MODULES = (
    projections,
    inputs,
    audit,
    portfolio,
    runoff,
    valuation,
    actuals,
    fits,
    streams,
)

_SQL_DIR = resources.files(__package__) / "sql"


def get_standard_runs() -> dict[str, Callable[..., DataFrame]]:
    """Return all standard runs, keyed by name."""
    return {
        name: run
        for module in PLAN_MODULES
        for name, run in vars(module).items()
        if inspect.isfunction(run)
        and run.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql() -> dict[str, str]:
    """Return a DuckDB query over the input tables for each run with an exact SQL equivalent.

    These are unoptimized, row-by-row reference implementations that the tests compare the runs
    against.
    """
    return {
        name: read_sql_file(name)
        for name in get_standard_runs()
        if (_SQL_DIR / f"{name}.sql").is_file()
    }


def read_sql_file(name: str) -> str:
    """Read a query from ``sql/`` and prepend the shared definitions.

    Files named ``exact_*`` compute the exact results that a run approximates or extends.
    """
    return with_shared_definitions((_SQL_DIR / f"{name}.sql").read_text())


def with_shared_definitions(query: str) -> str:
    """Build a complete statement from ``query`` and the definitions in ``sql/shared_terms.sql``."""
    return f"{(_SQL_DIR / 'shared_terms.sql').read_text()}SELECT * FROM (\n{query})"
