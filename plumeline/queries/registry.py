"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from plumeline.queries import audits, ingestion, models, reports


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in (
            ingestion,
            models,
            audits,
            reports,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
