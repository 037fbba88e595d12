"""Registry of query entry points from all packages, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = ("plans", "models", "quality", "reports", "streaming", "learning")


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public ``queries`` functions by name. Each takes a session and a directory."""
    modules = [import_module(f"ledgerloom.{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
