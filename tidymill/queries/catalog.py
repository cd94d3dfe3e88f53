"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tidymill.queries import (
    audits,
    exports,
    groups,
    prices,
    profiles,
    rows,
    sales,
    series,
    shapes,
    values,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return the `(spark, data_dir)` functions defined in the query modules by name, excluding `load_` helpers."""
    return {
        name: function
        for module in (
            sales,
            audits,
            prices,
            values,
            rows,
            groups,
            profiles,
            shapes,
            series,
            exports,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and not name.startswith("load_")
    }
