"""Survival model definition: features, label and default hyperparameters."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from quayside.models.base import Model
from quayside.models.forest import RandomForestLearner
from quayside.models.logistic import LogisticModel
from quayside.models.registry import ModelRegistry
from quayside.models.training import train
from quayside.operators.features import Preparation
from quayside.plans.passenger_table import KEY
from quayside.schema import FeatureSpec, Task
from quayside.sources.store import Store

FEATURES = FeatureSpec(
    continuous=("age", "fare"),
    categorical=("sex", "embarked"),
    discrete=("pclass", "sibsp", "parch"),
)

SURVIVAL = Task(key=KEY, label="survived", features=FEATURES)

FOREST_PARAMS = {"trees": 200, "max_depth": 10, "min_split": 10}
LOGISTIC_PARAMS = {"c": 0.1, "class_weight": "none"}

# Logistic model with hard-coded coefficients, used for scoring when no trained model is supplied.
BASELINE_MODEL = LogisticModel(
    Preparation(
        FEATURES,
        fills={"age": 28.0, "embarked": "S"},
        categories={"sex": ["female"], "embarked": ["C", "Q"]},
    ),
    intercept=2.41421356,
    coefficients={
        "age": -0.03,
        "fare": 0.002,
        "sex=female": 2.5,
        "embarked=C": 0.4,
        "embarked=Q": 0.1,
        "pclass": -1.1,
        "sibsp": -0.3,
        "parch": -0.1,
    },
)


def has_both_classes(passengers: DataFrame, at_least: int = 1) -> bool:
    [class_counts] = passengers.selectExpr(
        *(f"count_if({SURVIVAL.label} = {label})" for label in (0, 1))
    ).collect()
    return min(class_counts) >= at_least


def load_or_train_forest(
    passengers: DataFrame, model_store: Store, **notes: Any
) -> Model:
    """Load the current model from the registry, first training a random forest if no model matches ``notes``."""
    registry = ModelRegistry(model_store)
    if not registry.has_model(**notes):
        train(
            passengers,
            SURVIVAL,
            RandomForestLearner(),
            FOREST_PARAMS,
            registry,
            **notes,
        )
    return registry.current().model
