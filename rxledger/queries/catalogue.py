"""Registry for looking up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from rxledger.queries import (
    dashboard,
    deductions,
    divergence,
    estimates,
    general_ledger,
    inventory,
    metrics,
    quality,
    revenue,
    staging,
    warehouse,
)

QUERY_MODULES = (
    warehouse,
    staging,
    revenue,
    divergence,
    dashboard,
    metrics,
    quality,
    general_ledger,
    deductions,
    inventory,
    estimates,
)


def build_query_registry(
    modules: Iterable[ModuleType] = QUERY_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
