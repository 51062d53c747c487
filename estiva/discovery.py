"""Discover the built-in queries for the CLI and tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from estiva.plans.contacts import queries as contacts
from estiva.plans.keys import queries as keys
from estiva.plans.migration import queries as migration
from estiva.plans.sales import queries as sales
from estiva.plans.uploads import queries as uploads
from estiva.plans.web import queries as web
from estiva.plans.workbooks import queries as workbooks
from estiva.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of all ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (
            sales,
            uploads,
            keys,
            migration,
            workbooks,
            contacts,
            web,
            streaming,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
