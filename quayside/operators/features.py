"""Feature preprocessing: fit imputation values and categories on training data, then apply them to any DataFrame."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quayside.functions.numbers import nan_to_null
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import (
    group_total,
    rows_before,
    sum_before,
    with_running_aggregates,
    with_running_aggregates_by_range,
)
from quayside.runtime import run_concurrently, materialize, shuffle_partition_count
from quayside.schema import FeatureSpec

Statistics = dict[tuple[int, str], list[Row]]


@dataclass(frozen=True)
class Preparation:
    """Fitted feature encoding. ``edges`` holds the bin edges of continuous columns; ``rows`` is the training row count."""

    spec: FeatureSpec
    fills: dict[str, Any]
    categories: dict[str, list[str]] = field(default_factory=dict)
    edges: dict[str, list[float]] = field(default_factory=dict)
    rows: int = 0

    @property
    def names(self) -> list[str]:
        """The feature name of each element of :meth:`vector`."""
        indicators = [
            f"{name}={category}"
            for name in self.spec.categorical
            for category in self.categories[name]
        ]
        return [*self.spec.continuous, *indicators, *self.spec.discrete]

    def filled(self, name: str) -> Column:
        """Return the column with missing values imputed. They stay null if no fill value was fitted."""
        value = (
            nan_to_null(F.col(name)) if name in self.spec.continuous else F.col(name)
        )
        return F.coalesce(value, F.lit(self.fills.get(name)))

    def fill(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.filled(name) for name in self.spec.columns})

    def indicators(self, name: str) -> list[Column]:
        """One-hot encode a column as one 0/1 indicator per fitted category. Unseen values encode as all zeros."""
        value = self.filled(name)
        return [
            value.eqNullSafe(category).cast("int") for category in self.categories[name]
        ]

    def bin_number(self, name: str) -> Column:
        """Return a continuous column's bin index: the number of bin edges below its imputed value."""
        edges = self.edges[name]
        missing_clause = f"WHEN `{name}` IS NULL OR isnan(`{name}`) THEN {bisect_left(edges, self.fills[name])}"
        bin_clauses = " ".join(
            f"WHEN `{name}` <= double('{edge}') THEN {index}"
            for index, edge in enumerate(edges)
        )
        return F.expr(f"CASE {missing_clause} {bin_clauses} ELSE {len(edges)} END")

    def numbers(self, binned: bool = False) -> list[Column]:
        """Return the numeric feature columns in order. With ``binned``, continuous columns become bin indices."""
        continuous = [
            self.bin_number(name) if binned else self.filled(name)
            for name in self.spec.continuous
        ]
        indicators = [
            indicator
            for name in self.spec.categorical
            for indicator in self.indicators(name)
        ]
        return [
            *continuous,
            *indicators,
            *[self.filled(name) for name in self.spec.discrete],
        ]

    def vector(self, binned: bool = False) -> Column:
        return F.array(*self.numbers(binned)).cast("array<double>")

    def to_dict(self) -> dict[str, Any]:
        return asdict(self) | {"names": self.names}

    @classmethod
    def from_dict(cls, state: dict[str, Any]) -> Preparation:
        spec = FeatureSpec(**state["spec"]).only(state["fills"])
        return cls(
            spec, state["fills"], state["categories"], state["edges"], state["rows"]
        )


def fit_preprocessor(df: DataFrame, spec: FeatureSpec) -> Preparation:
    """Fit exact medians, modes (the smallest value on a tie) and sorted categories, ignoring null and NaN.

    Columns with only missing values are dropped from the result's ``spec``. Every category is collected to the driver,
    as for any model on these features; :func:`category_table` and :func:`one_hot` keep them distributed instead.
    """
    return _fit_subsets(df, spec, [F.lit(True)])[0]


def fit_imputer(df: DataFrame, spec: FeatureSpec) -> Preparation:
    """Fit only the fill values of :func:`fit_preprocessor`, which stay small regardless of category cardinality."""
    return _fit_subsets(df, spec, [F.lit(True)], with_categories=False)[0]


def fit_fold_imputers(
    df: DataFrame, spec: FeatureSpec, num_folds: int
) -> list[Preparation]:
    """For each ``fold``, fit an imputer (see :func:`fit_imputer`) on all other folds, using a single scan."""
    return _fit_subsets(
        df,
        spec,
        [F.col("fold") != fold for fold in range(num_folds)],
        with_categories=False,
    )


def category_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each ``feature``'s distinct non-null values as ``category``, indexed by ``place`` in code point order."""
    categories_df = (
        df.unpivot([], list(columns), "feature", "category").dropna().distinct()
    )
    return materialize(
        with_running_aggregates_by_range(
            categories_df, ["category"], ["feature"], place=rows_before()
        )
    )


def one_hot(df: DataFrame, categories_df: DataFrame, name: str, key: str) -> DataFrame:
    """Add ``<name>_indicators``, the one-hot encoding of the column. Unseen values encode as all zeros."""
    index_df = (
        categories_df.where(F.col("feature") == name)
        .select("category", "place")
        .toDF(name, "_place")
    )
    zeros = F.array_repeat(F.lit(0), index_df.count())
    indicators = F.transform(
        zeros, lambda _, index: index.eqNullSafe(F.col("_place")).cast("int")
    )
    return lookup_join(df, index_df, [name], salt_by=key).select(
        *df.columns, indicators.alias(f"{name}_indicators")
    )


def fit_fold_preprocessors(
    df: DataFrame, spec: FeatureSpec, num_folds: int
) -> tuple[list[Preparation], Preparation]:
    """Fit one preprocessor per ``fold`` on all other folds, plus one on the full dataset, using a single scan."""
    *per_fold, overall = _fit_subsets(
        df, spec, [*[F.col("fold") != fold for fold in range(num_folds)], F.lit(True)]
    )
    return per_fold, overall


def approx_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = 4000
) -> DataFrame:
    """Return exact ``known`` and ``missing`` counts and an approximate median as ``fill_value`` for each ``feature``.

    The median's rank error is at most ``1 / accuracy`` of the non-missing count. Only quantile sketches are shuffled.
    """
    summaries = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("known"),
            F.count_if(F.isnull(name)).alias("missing"),
            F.percentile_approx(name, 0.5, accuracy).alias("fill_value"),
        )
        for name in columns
    ]
    numeric_df = df.select(
        *[_to_nullable_double(name).alias(name) for name in columns]
    ).coalesce(shuffle_partition_count(df.sparkSession))
    return numeric_df.agg(F.array(*summaries).alias("features")).select(
        F.inline("features")
    )


def _to_nullable_double(name: str) -> Column:
    return nan_to_null(F.col(name).cast("double"))


def _fit_subsets(
    df: DataFrame,
    spec: FeatureSpec,
    subset_filters: list[Column],
    with_categories: bool = True,
) -> list[Preparation]:
    counts = materialize(_value_counts(df, spec, subset_filters))
    category_cols = spec.categorical if with_categories else ()
    jobs = [
        partial(_modes, counts),
        partial(_quantiles, counts, spec),
        partial(_categories, counts, category_cols),
    ]
    modes, quantiles, categories = run_concurrently(df.sparkSession, jobs)

    def get_fill_value(subset: int, name: str) -> Any:
        if name in spec.continuous:
            middle_values = [
                row.number for row in quantiles[subset, name] if row.is_middle
            ]
            return (
                sum(value / len(middle_values) for value in middle_values)
                if middle_values
                else None
            )
        mode = next((row.mode for row in modes[subset, name]), None)
        return mode and (mode.text if name in spec.categorical else int(mode.number))

    def build_preprocessor(subset: int) -> Preparation:
        fill_values = {name: get_fill_value(subset, name) for name in spec.columns}
        return Preparation(
            spec.only(
                [name for name, value in fill_values.items() if value is not None]
            ),
            fill_values,
            {
                name: sorted(row.text for row in categories[subset, name])
                for name in category_cols
            },
            {
                name: sorted(
                    row.number for row in quantiles[subset, name] if row.ends_bin
                )
                for name in spec.continuous
            },
            sum(row.rows for row in modes[subset, spec.columns[0]]),
        )

    return [build_preprocessor(subset) for subset in range(len(subset_filters))]


def _value_counts(
    df: DataFrame, spec: FeatureSpec, subset_filters: list[Column]
) -> DataFrame:
    """Count the occurrences of each value (``number`` or ``text``) per ``feature`` and row ``subset``."""

    def to_value_struct(name: str) -> Column:
        is_categorical = name in spec.categorical
        number, text = (
            (F.lit(None), F.col(name))
            if is_categorical
            else (_to_nullable_double(name), F.lit(None))
        )
        return F.struct(
            F.lit(name).alias("feature"),
            number.cast("double").alias("number"),
            text.cast("string").alias("text"),
        )

    values_df = df.select(
        F.array(*subset_filters).alias("member"),
        F.inline(F.array(*map(to_value_struct, spec.columns))),
    )
    subset_counts = F.array(
        *[
            F.expr(f"count_if(member[{subset}])")
            for subset in range(len(subset_filters))
        ]
    )
    counts = values_df.groupBy("feature", "number", "text").agg(
        subset_counts.alias("sizes")
    )
    return counts.select(
        "feature", "number", "text", F.posexplode("sizes").alias("subset", "size")
    ).where("size > 0")


def _modes(counts: DataFrame) -> Statistics:
    sort_key = "if(number IS NULL AND text IS NULL, NULL, struct(-size, number, text))"
    mode = F.expr(f"min_by(struct(number, text), {sort_key}) AS mode")
    return _group_by_feature(
        counts.groupBy("subset", "feature")
        .agg(mode, F.sum("size").alias("rows"))
        .collect()
    )


def _quantiles(counts: DataFrame, spec: FeatureSpec) -> Statistics:
    """Find the bin edges and the median's one or two middle values using a distributed cumulative count."""
    if not spec.continuous:
        return _group_by_feature([])
    non_null_df = counts.where(
        F.col("feature").isin(*spec.continuous) & F.isnotnull("number")
    ).drop("text")
    ranked_df = with_running_aggregates(
        non_null_df,
        by=["subset", "feature"],
        order="number",
        below=sum_before("size"),
        total=group_total("size"),
    )
    num_bins = spec.bins
    flagged_df = ranked_df.selectExpr(
        "subset",
        "feature",
        "number",
        "total BETWEEN 2 * below AND 2 * (below + size) AS is_middle",
        f"below + size < total AND {num_bins} * below div total < {num_bins} * (below + size) div total AS ends_bin",
    )
    return _group_by_feature(flagged_df.where("is_middle OR ends_bin").collect())


def _categories(counts: DataFrame, columns: Sequence[str]) -> Statistics:
    categories_df = counts.where("text IS NOT NULL").select("subset", "feature", "text")
    return _group_by_feature(categories_df.collect() if columns else [])


def _group_by_feature(rows: list[Row]) -> Statistics:
    statistics = defaultdict(list)
    for row in rows:
        statistics[row.subset, row.feature].append(row)
    return statistics
