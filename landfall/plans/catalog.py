"""Registry of predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from landfall.plans import (
    dashboard,
    estimates,
    loading,
    maintenance,
    publishing,
    quality,
    streams,
    traffic,
    wellbeing,
)

QUERY_MODULES = (
    loading,
    publishing,
    dashboard,
    quality,
    maintenance,
    traffic,
    wellbeing,
    streams,
    estimates,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
