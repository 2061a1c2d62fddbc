"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from quayside.plans import (
    books,
    chats,
    evaluation,
    features,
    feeds,
    generation,
    manifests,
    passengers,
    questions,
    streams,
    survival,
    workflow,
)

MODULES = (
    *(manifests, passengers, features, survival, workflow, evaluation),
    *(questions, chats, generation, feeds, books, streams),
)


def jobs(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
