"""Predefined queries that take a Spark session and a directory of input tables.

The input directory is never modified. Queries that run jobs use a new warehouse in the checkpoint
directory.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farelake.queries import (
    auditing,
    collecting,
    following,
    predicting,
    publishing,
    reporting,
)

QueryFn = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, QueryFn]:
    """Return all public query functions, keyed by name."""
    return {
        name: query_fn
        for module in (
            collecting,
            publishing,
            auditing,
            reporting,
            following,
            predicting,
        )
        for name, query_fn in vars(module).items()
        if inspect.isfunction(query_fn)
        and query_fn.__module__ == module.__name__
        and not name.startswith("_")
    }
