"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from mailclock.plans import (
    evaluation,
    exploration,
    incremental,
    labels,
    modelling,
    preparation,
    quality,
)

TOPIC_MODULES = (
    quality,
    preparation,
    labels,
    exploration,
    evaluation,
    modelling,
    incremental,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the topic modules, by name, in definition order."""
    return {
        name: member
        for module in TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
