"""Helpers that control how Spark evaluates expensive or large expressions, without changing their results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once."""
    return F.get(F.transform(F.array(value), body), 0)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so Catalyst does not inline it into downstream filters and projections."""
    return F.explode(F.array(value))


def without_codegen(array: Column | str) -> Column:
    """Return ``array`` with code generation disabled, so that exploding it streams rows one at a time.

    Generated code buffers all rows exploded from an array, each with a copy of the other columns. Spark skips code
    generation for expressions that contain a lambda.
    """
    return let(array, lambda x: x)
