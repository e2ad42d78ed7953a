"""Registry for looking up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rolebook.plans import (
    audits,
    loads,
    maintenance,
    models,
    parties,
    searches,
    streams,
    tables,
    timelines,
)

PLAN_MODULES = (
    loads,
    tables,
    audits,
    searches,
    maintenance,
    timelines,
    parties,
    models,
    streams,
)


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
