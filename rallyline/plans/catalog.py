"""Registry of the named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rallyline.plans import (
    commentary,
    dashboard,
    feeds,
    live,
    monitoring,
    racing,
    storage,
    tennis,
)

QUERY_MODULES = (
    tennis,
    racing,
    dashboard,
    commentary,
    feeds,
    live,
    storage,
    monitoring,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name in definition order."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
