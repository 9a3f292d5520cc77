"""Registry of built-in queries, used by the CLI to look them up by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = (
    "plans.reports",
    "plans.runs",
    "plans.extraction",
    "plans.profiles",
    "plans.loading",
    "plans.accounts",
    "plans.analytics",
    "plans.estimates",
    "plans.models",
    "streaming",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every package's ``queries`` module by name. Each takes ``(spark, data_dir)``."""
    modules = [
        importlib.import_module(f"trastienda.{package}.queries")
        for package in _PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
