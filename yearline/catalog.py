"""Registry of named queries: every job and report that runs over a directory of exported tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from yearline.analytics import queries as analytics
from yearline.audits import queries as audits
from yearline.history import queries as history
from yearline.models import queries as models
from yearline.plans import (
    bronze_queries,
    gold_queries,
    silver_queries,
    warehouse_queries,
)
from yearline.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    bronze_queries,
    silver_queries,
    gold_queries,
    warehouse_queries,
    streaming,
    history,
    audits,
    analytics,
    models,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def summary(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
