"""Registry of the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesflow.plans import files, models, quality, reports, streams, updates

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the query modules' public functions by name. Each is described by its docstring."""
    return {
        name: member
        for module in (files, reports, quality, updates, streams, models)
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and not name.startswith("_")
    }
