"""Discover the folder-level queries: the functions that take `(spark, source)` in each package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "warehouse",
    "quality",
    "maintenance",
    "reminders",
    "sales",
    "stock",
    "models",
)

# These reports include headers without lines, which the warehouse does not store.
_HEADER_REPORTS = ("order_lead_times", "fill_exchange_rates")


def discover_queries(
    packages: tuple[str, ...] = PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions of the given packages, keyed by name."""
    modules = [import_module(f"plantbook.{package}.queries") for package in packages]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def warehouse_reports() -> list[str]:
    """Return the names of the queries that can also run on a published warehouse via `get_report_tables`."""
    return [
        name
        for name in discover_queries(("sales", "stock"))
        if name not in _HEADER_REPORTS
    ]
