"""Entry points: one function per report, taking a SparkSession and an archive or warehouse directory.

The ``sql`` directory contains equivalent SQL queries, which the tests use as reference implementations.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tenantry.queries import (
    accounts,
    acquisition,
    companies,
    conversion,
    extracts,
    feed_checks,
    identity,
    monthly,
    reconciliation,
    retention,
    revenue,
    search,
    signups,
    source_checks,
)

_MODULES = (
    accounts,
    monthly,
    identity,
    signups,
    acquisition,
    conversion,
    search,
    companies,
    retention,
    revenue,
    source_checks,
    feed_checks,
    reconciliation,
    extracts,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all report functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
