"""Shared helpers for supervised models: train/test splitting, persistence and evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import alias_exprs
from tallyhouse.model import PURCHASED_AT
from tallyhouse.sources.stored import VersionedFolder
from tallyhouse.sources.warehouse import MODELS, Warehouse

log = logging.getLogger(__name__)

IS_TRAINING = "split = 'train'"
IS_TEST = "split = 'test'"


def split_by_purchase_date(test_from: str) -> str:
    """Build a split expression that holds out orders from ``test_from`` on, as a deployed model only sees later orders."""
    return f"if({PURCHASED_AT} < TIMESTAMP_NTZ'{test_from}', 'train', 'test')"


def log_scale(expr: str) -> str:
    """Build a log1p expression for a long-tailed value, preserving nulls and clipping negatives to 0."""
    return f"ln(1 + CASE WHEN {expr} < 0 THEN 0 ELSE {expr} END)"


def fit(
    dataset: DataFrame, features: Sequence[str], *estimators: Estimator
) -> PipelineModel | None:
    """Fit a pipeline on the training split, or return None if that split is empty.

    The pipeline imputes missing features with their training mean, so no rows are dropped.
    """
    train_df = dataset.where(IS_TRAINING)
    mean_exprs = alias_exprs(
        **{name: f"coalesce(avg(double({name})), 0)" for name in features}
    )
    means = train_df.selectExpr("count(*) AS example_count", *mean_exprs).first()
    if means.example_count == 0:
        return None
    imputation_sql = ", ".join(
        f"coalesce({name}, {means[name]!r}D) AS filled_{name}" for name in features
    )
    preprocessing_stages = [
        SQLTransformer(statement=f"SELECT *, {imputation_sql} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"filled_{name}" for name in features], outputCol="features"
        ),
    ]
    return Pipeline(stages=[*preprocessing_stages, *estimators]).fit(train_df)


def save_model_with_metrics(
    model: PipelineModel, metrics: DataFrame, warehouse: Warehouse, name: str
) -> None:
    """Save a model to ``models/<name>`` and its single row of test metrics to ``models/<name>_scores``."""
    save_model(model, warehouse, name)
    save_metrics(metrics, warehouse, name)


def save_model(model: PipelineModel, warehouse: Warehouse, name: str) -> None:
    """Save ``model`` as the latest version under ``name``."""
    with VersionedFolder(warehouse.root / MODELS / name).new_version() as version:
        model.save(version.folder.path)


def save_metrics(metrics: DataFrame, warehouse: Warehouse, name: str) -> None:
    """Save and log the single row of test metrics for the named model."""
    saved_metrics = warehouse.table(MODELS, f"{name}_scores").replace(metrics)
    log.info("%s on held-out rows: %s", name, saved_metrics.first().asDict())


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest version of the named model."""
    return PipelineModel.load(
        VersionedFolder(warehouse.root / MODELS / name).current()[-1].folder.path
    )
