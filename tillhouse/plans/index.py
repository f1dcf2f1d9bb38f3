"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.plans import (
    accounts,
    dashboards,
    ingest,
    lakehouse,
    ordering,
    predictions,
    shoppers,
    warehouse,
)

PLAN_MODULES = (
    ingest,
    lakehouse,
    dashboards,
    shoppers,
    ordering,
    warehouse,
    accounts,
    predictions,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name in definition order."""
    return {
        name: plan
        for module in PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
