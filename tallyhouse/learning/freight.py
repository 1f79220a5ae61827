"""Detect freight charges that are within range but implausible for the product's weight and size."""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.model import MEASUREMENT_COLUMNS, PRODUCTS, WEIGHT_COLUMN
from tallyhouse.operators.frames import literal_table, filter_without_pushdown
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.picking import deduplicate_and_cast
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import MODELS, Warehouse

MODEL_NAME = "freight_tariff"
FEATURES = ("weight", "volume")

# An RMSE below half a cent means the fit is exact, so outlier scores would only reflect rounding error.
MIN_SPREAD = 0.005


@dataclass(frozen=True)
class TariffModel:
    """Linear model of freight by weight (grams) and volume (cubic centimetres)."""

    base: float
    per_gram: float
    per_cubic_cm: float

    @property
    def expected_freight(self) -> str:
        return f"({self.base!r}D + {self.per_gram!r}D * weight + {self.per_cubic_cm!r}D * volume)"


def find_freight_outliers(
    items: DataFrame,
    raw_products: DataFrame,
    warehouse: Warehouse,
    threshold: float = 4.0,
) -> DataFrame:
    """Fit and save a tariff model, and return items whose absolute residual exceeds ``threshold`` times the RMSE."""
    feature_columns = alias_columns(
        weight=f"double({WEIGHT_COLUMN})",
        volume=" * ".join(f"double({column})" for column in MEASUREMENT_COLUMNS[1:]),
    )
    has_valid_measurements = " AND ".join(
        f"{column} > 0" for column in MEASUREMENT_COLUMNS
    )
    products = filter_without_pushdown(
        deduplicate_and_cast(raw_products, PRODUCTS), has_valid_measurements
    ).select("product_id", *feature_columns)
    output_columns = ["order_id", "order_item_id", "product_id", "freight_value"]
    valid_items = filter_without_pushdown(
        items.select(output_columns), "freight_value >= 0"
    )
    charges = materialize(
        join_dimension(valid_items, products, "product_id", "inner", skew_from=items),
        MODEL_NAME,
    )

    tariff = fit_tariff(charges)
    residual_expr = f"(freight_value - {tariff.expected_freight})"
    rmse = charges.selectExpr(
        f"coalesce(sqrt(avg({residual_expr} * {residual_expr})), 0)"
    ).first()[0]
    schema = "base DOUBLE, per_gram DOUBLE, per_cubic_cm DOUBLE, spread DOUBLE"
    warehouse.table(MODELS, MODEL_NAME).replace(
        literal_table(warehouse.spark, [(*astuple(tariff), rmse)], schema)
    )

    score_expr = f"{residual_expr} / {rmse!r}D" if rmse >= MIN_SPREAD else "0D"
    scored = charges.select(
        *output_columns,
        *alias_columns(
            expected_freight=tariff.expected_freight, outlier_score=score_expr
        ),
    )
    return scored.where(f"abs(outlier_score) > {threshold}")


def fit_tariff(charges: DataFrame) -> TariffModel:
    """Fit an ordinary least squares model from centred moments computed in a single pass.

    The two normal equations are solved with the pseudo-inverse of the correlation matrix, so fitted
    values stay correct for features that are constant, collinear or on very different scales.
    """
    moments = charges.select(
        *alias_columns(
            mean_freight="avg(double(freight_value))",
            means=_aggregate_features("avg({0})"),
            varies=_aggregate_features("min({0}) < max({0})"),
            with_freight=_aggregate_features("covar_pop({0}, freight_value)"),
            covariances=_aggregate_features(
                _aggregate_features("covar_pop({{0}}, {0})")
            ),
        )
    ).first()
    if moments.mean_freight is None:
        return TariffModel(0.0, 0.0, 0.0)
    covariances = np.array(moments.covariances)
    inverse_stddev = np.power(
        covariances.diagonal(), -0.5, out=np.zeros(len(FEATURES)), where=moments.varies
    )
    correlations = covariances * np.outer(inverse_stddev, inverse_stddev)
    coefficients = inverse_stddev * (
        np.linalg.pinv(correlations, rcond=1e-12)
        @ (inverse_stddev * moments.with_freight)
    )
    return TariffModel(
        float(moments.mean_freight - coefficients @ moments.means),
        *coefficients.tolist(),
    )


def _aggregate_features(agg_template: str) -> str:
    return f"array({', '.join(map(agg_template.format, FEATURES))})"
