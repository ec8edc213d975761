"""Discover the jobs, reports, models and replays that can be run by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

ENTRY_POINT_PACKAGES = ("jobs", "reports", "learning", "streaming")


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the entry points in ``ENTRY_POINT_PACKAGES``, keyed by name.

    An entry point is a public function that takes ``(spark, location, settings)`` as its first
    parameters and returns a DataFrame.
    """
    entry_points = {}
    for package_name in ENTRY_POINT_PACKAGES:
        package = importlib.import_module(f"watchledger.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for member in vars(importlib.import_module(module_info.name)).values():
                if _is_entry_point(member) and member.__module__ == module_info.name:
                    entry_points[member.__name__] = member
    return entry_points


def _is_entry_point(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    leading_params = list(signature.parameters)[:3]
    return (
        leading_params == ["spark", "location", "settings"]
        and signature.return_annotation == "DataFrame"
    )
