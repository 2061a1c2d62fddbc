"""Jobs that split the passenger table and preprocess its features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.models.uploads import read_uploads
from quayside.operators import splits
from quayside.operators.constraints import coerce_request_bodies, normalize_missing
from quayside.operators.features import (
    Preparation,
    approx_medians,
    category_table,
    fit_imputer,
    fit_fold_imputers,
    fit_preprocessor,
    one_hot,
)
from quayside.plans.passenger_table import (
    KEY,
    PREDICTION_FIELDS,
    read_csv_texts,
    read_passengers,
    read_requests,
)
from quayside.plans.survival_model import FEATURES, SURVIVAL
from quayside.runtime import materialize, create_local_dataframe
from quayside.schema import FeatureSpec
from quayside.sources.store import Store


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a deterministic 80/20 train/test split, stratified by survival with exact per-class counts."""
    return splits.stratified_split(
        read_passengers(spark, data_dir).select(KEY, SURVIVAL.label),
        SURVIVAL.label,
        KEY,
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each passenger to one of five stratified cross-validation folds."""
    return splits.stratified_folds(
        read_passengers(spark, data_dir).select(KEY, SURVIVAL.label),
        SURVIVAL.label,
        KEY,
    )


def coerce_predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse prediction request bodies into typed feature rows and report invalid fields."""
    return coerce_request_bodies(
        read_requests(spark, data_dir, ("predict",), "body"), PREDICTION_FIELDS
    )


def impute_median(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing ages and fares with their exact medians, and save the medians for reuse on new data."""
    passengers = normalize_missing(
        read_passengers(spark, data_dir), FEATURES.continuous
    )
    imputer = _save_preprocessor(
        fit_preprocessor(passengers, FeatureSpec(continuous=FEATURES.continuous)),
        Store(spark, out_dir),
    )
    return passengers.select(
        KEY,
        *[imputer.filled(name).alias(name) for name in FEATURES.continuous],
        F.isnull("age").alias("age_filled"),
        *[
            F.lit(imputer.fills[name]).cast("double").alias(f"{name}_median")
            for name in FEATURES.continuous
        ],
    )


def approx_median_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median age and fare in a single scan, for tables where exact medians are too expensive."""
    return approx_medians(read_passengers(spark, data_dir), FEATURES.continuous)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical and discrete values in uploaded records with the passenger table's modes."""
    spec = FeatureSpec(categorical=FEATURES.categorical, discrete=FEATURES.discrete)
    imputer = fit_imputer(read_passengers(spark, data_dir), spec)
    records = read_uploads(
        read_csv_texts(spark, data_dir, "upload"), PREDICTION_FIELDS
    ).where("reason IS NULL")
    null_count = sum(F.isnull(name).cast("int") for name in spec.columns)
    return imputer.fill(
        records.select(
            "file_id", "record_no", *spec.columns, null_count.alias("filled_count")
        )
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode ``sex`` and ``embarked`` in prediction requests using the passenger table's categories."""
    categorical_cols = FEATURES.categorical
    passengers = read_passengers(spark, data_dir)
    accepted = (
        coerce_predict_requests(spark, data_dir)
        .where("accepted")
        .select("seq", *categorical_cols)
    )
    requests = materialize(
        fit_imputer(passengers, FeatureSpec(categorical=categorical_cols)).fill(
            accepted
        )
    )
    categories = category_table(passengers, categorical_cols)
    for name in categorical_cols:
        requests = one_hot(requests, categories, name, "seq")
    return requests


def build_feature_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a dense feature vector for each passenger, and save the fitted preprocessor for reuse on new data."""
    passengers = read_passengers(spark, data_dir)
    preprocessor = _save_preprocessor(
        fit_preprocessor(passengers, FEATURES), Store(spark, out_dir)
    )
    return passengers.select(
        KEY, SURVIVAL.label, preprocessor.vector().alias("features")
    )


def fold_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputation values for each cross-validation fold, fitted on the other four folds."""
    passengers = read_passengers(spark, data_dir).select(*SURVIVAL.columns)
    passengers_with_folds = splits.stratified_folds(passengers, SURVIVAL.label, KEY)
    fold_imputers = fit_fold_imputers(
        passengers_with_folds, FEATURES, splits.DEFAULT_FOLDS
    )
    aliases = {
        name: f"{name}_{'median' if name in FEATURES.continuous else 'mode'}"
        for name in FEATURES.columns
    }
    rows = [
        {"fold": fold, "train_rows": imputer.rows}
        | {aliases[name]: value for name, value in imputer.fills.items()}
        for fold, imputer in enumerate(fold_imputers)
    ]
    dtypes = dict(passengers.dtypes)
    columns_ddl = ", ".join(
        f"{alias} {dtypes[name]}" for name, alias in aliases.items()
    )
    return create_local_dataframe(
        spark, rows, f"fold int, train_rows bigint, {columns_ddl}"
    )


def _save_preprocessor(preparation: Preparation, store: Store) -> Preparation:
    """Save the preprocessor as commit metadata. Restore it with ``Preprocessor.from_dict(store.latest().notes)``."""
    with store.commit(**preparation.to_dict()):
        return preparation
