"""Registry for looking up plans by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from framewell.plans import (
    audits,
    classes,
    clips,
    learning,
    loading,
    storage,
    streams,
    tracks,
    uploads,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    loading,
    storage,
    uploads,
    audits,
    clips,
    classes,
    tracks,
    streams,
    learning,
)


def get_all_plans() -> dict[str, Plan]:
    """Return a mapping of plan names to functions, in `PLAN_MODULES` order."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
