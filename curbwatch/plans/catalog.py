"""Plan lookup by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from curbwatch.plans import (
    climate,
    datasets,
    estimates,
    feed_quality,
    fleet_health,
    ingest,
    live,
    maps,
    roads,
    upkeep,
)

Plan = Callable[..., DataFrame]

_MODULES = (
    ingest,
    datasets,
    upkeep,
    feed_quality,
    fleet_health,
    roads,
    climate,
    maps,
    live,
    estimates,
)


def all_plans() -> dict[str, Plan]:
    """Return the plan modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def get_reference_sql(plan: Plan) -> str | None:
    """Return the plan's DuckDB reference query, or None if it has no exact SQL equivalent."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
