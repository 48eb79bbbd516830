"""Registry of jobs and their equivalent SQL queries.

A job is a public function of ``(spark, data_dir, settings=DEFAULT_SETTINGS)``. Its SQL file sits next to its module
and targets DuckDB, using the warehouse tables and the default settings. A query may reference another query's result
by name and declares these dependencies in its ``-- uses:`` line.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from ringsieve import account_run, runs
from ringsieve.behavior import (
    account_days,
    accounts,
    addresses,
    arbitrage,
    claims,
    sequence,
)
from ringsieve.extracts import exchange, orders, profile
from ringsieve.gangs import (
    account_links,
    cross_line,
    evolution,
    fingerprints,
    identity,
    routes,
    tags,
)
from ringsieve.investigation import (
    cases,
    communities,
    devices,
    lookups,
    quality,
    watchlist,
)
from ringsieve.scoring import (
    anomaly,
    explanations,
    features,
    forecast,
    monitoring,
    reasons,
    rules,
    sequence_study,
    supervised,
    tiers,
)
from ringsieve.settings import DEFAULT_SETTINGS
from ringsieve.streaming import arrivals

JOB_MODULES_BY_CATEGORY = {
    "Whole runs": [runs, account_run],
    "Extracts": [profile, orders, exchange],
    "Behaviour": [sequence, addresses, arbitrage, claims, accounts, account_days],
    "Scoring": [
        rules,
        features,
        anomaly,
        supervised,
        tiers,
        sequence_study,
        forecast,
        monitoring,
    ],
    "Explanations": [explanations, reasons],
    "Gangs": [
        identity,
        tags,
        routes,
        fingerprints,
        evolution,
        cross_line,
        account_links,
    ],
    "Investigation": [lookups, communities, devices, cases, watchlist, quality],
    "Streams": [arrivals],
}

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for modules in JOB_MODULES_BY_CATEGORY.values()
    for module in modules
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and function.__defaults__ == (DEFAULT_SETTINGS,)
}

# SQL files by result name. Covers most jobs, plus intermediate steps shared by several queries.
SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def build_sql_query(name: str) -> str:
    """Build a self-contained query for the result ``name``, with its dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = SQL_FILES[cte_name].read_text(encoding="utf-8")
            for line in _USES_DIRECTIVE_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
