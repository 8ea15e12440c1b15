"""Query discovery, so that the CLI and the tests need no hard-coded list of queries.

A query is a public function that can be called with just `spark` and `data_dir`.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = ("ingest", "analytics", "plans", "incremental", "streaming", "models")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by name, in package order."""
    queries = {}
    for package_name in QUERY_PACKAGES:
        package = import_module(f"marketloom.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(import_module(module.name))
            queries |= {
                name: member for name, member in members.items() if _is_query(member)
            }
    return queries


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]
