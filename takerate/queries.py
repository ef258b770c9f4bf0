"""Registry of queries: jobs that can be run by name on a folder of source tables."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_QUERIES: dict[str, Query] = {}


def query(func: Query) -> Query:
    """Register a function taking ``(spark, data_dir)`` as a query. Additional parameters must have defaults."""
    _QUERIES[func.__name__] = func
    return func


def all_queries() -> dict[str, Query]:
    """Discover and return all queries in the package, keyed by name."""
    for package in map(
        importlib.import_module, ("takerate.plans", "takerate.streaming")
    ):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_QUERIES.items(), key=lambda entry: entry[1].__module__))
