"""Specifications for table schemas, field constraints and model features."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column, named ``name`` in tables and ``external`` in CSV headers and JSON bodies.

    Like SQL CHECK constraints, all constraints except ``required`` accept null. ``default`` applies only when the
    source omits the field entirely.
    """

    name: str
    external: str
    type: str
    required: bool = False
    default: int | float | str | None = None
    allowed: tuple[int | str, ...] = ()
    minimum: float | None = None
    maximum: float | None = None
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table schema with a unique integer ``key`` and constrained ``values``."""

    key: Field
    values: tuple[Field, ...]

    @property
    def fields(self) -> tuple[Field, ...]:
        return (self.key, *self.values)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        return [field.name for field in self.values]


@dataclass(frozen=True)
class FeatureSpec:
    """A model's feature columns, grouped by how they are preprocessed.

    Missing values are imputed with the median in ``continuous`` columns and with the mode in ``categorical`` (string)
    and ``discrete`` (integer) columns. Categorical columns are then one-hot encoded. For tree models, each continuous
    column is discretized into ``bins`` bins of roughly equal size.
    """

    continuous: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    discrete: tuple[str, ...] = ()
    bins: int = 32

    @property
    def columns(self) -> list[str]:
        return [*self.continuous, *self.categorical, *self.discrete]

    def only(self, names: Collection[str]) -> FeatureSpec:
        groups = self.continuous, self.categorical, self.discrete
        return FeatureSpec(
            *(tuple(name for name in group if name in names) for group in groups),
            self.bins,
        )


@dataclass(frozen=True)
class Task:
    """A classification task: predict the 0/1 column ``label`` from ``features``, on rows with a unique ``key``."""

    key: str
    label: str
    features: FeatureSpec

    @property
    def columns(self) -> list[str]:
        return [self.key, self.label, *self.features.columns]
