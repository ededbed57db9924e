"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from codeloom.queries import (
    analysis,
    discovery,
    estimates,
    loads,
    parsing,
    revisions,
    stores,
    streams,
    topics,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            discovery,
            parsing,
            revisions,
            loads,
            topics,
            stores,
            streams,
            analysis,
            estimates,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
