"""Query discovery and the reference SQL that defines the expected results of most queries."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tallyguard.queries import (
    drills,
    ingest,
    layers,
    models,
    quality,
    risk,
    signals,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (ingest, layers, drills, quality, signals, risk, models, streams)
_SQL = files(__package__) / "sql"
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) ([a-z_]+)")


def discover_queries() -> dict[str, Query]:
    """Return the functions that take ``spark`` and ``data_dir``, keyed by name in module order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL.

    Only deterministic queries do; approximations, random samples and model fits do not.
    """
    return (_SQL / f"{name}.sql").is_file()


def build_reference_sql(name: str) -> str:
    """Build a naive DuckDB equivalent of the query as one statement over an extract's tables.

    The SQL documents the query and serves as its test oracle. A file in ``sql/`` may select from
    another by name; these dependencies are prepended as common table expressions.
    """
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql(cte)})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return (_SQL / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        table
        for table in _TABLE_REFERENCE_PATTERN.findall(_read_sql(name))
        if has_sql(table)
    ]
    all_deps = [dep for table in direct_deps for dep in _resolve_dependencies(table)]
    return list(dict.fromkeys([*all_deps, name]))
