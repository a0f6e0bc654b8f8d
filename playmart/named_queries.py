"""Registry of named queries, built from the public functions in each package's `queries` module.

A query takes a SparkSession and a data directory. If its second parameter is named `source`, it also
accepts a warehouse, in which case it reads the warehouse's stored tables.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playmart.audits import queries as audits
from playmart.matching import queries as matching
from playmart.models import queries as models
from playmart.plans import queries as plans
from playmart.reports import queries as reports
from playmart.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, audits, matching, reports, streaming, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_description(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]


def supports_warehouse(name: str) -> bool:
    """Return whether the query can run on a warehouse as well as on a data directory."""
    return "source" in inspect.signature(QUERIES[name]).parameters
