"""Predict missing product categories."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.learning.training import IS_TEST, fit, save_model_with_metrics
from tallyhouse.model import LISTING_COUNT_COLUMNS, MEASUREMENT_COLUMNS, PRODUCTS
from tallyhouse.operators.picking import deduplicate_and_cast
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

MODEL_NAME = "product_category"
FEATURES = {
    f"log_{column}": f"CASE WHEN {column} > 0 THEN ln({column}) END"
    for column in (*LISTING_COUNT_COLUMNS, *MEASUREMENT_COLUMNS)
}


def predict_categories(raw_products: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return each product's actual and predicted category without modifying the products table.

    Measurements and counts are roughly log-normal within a category, so Gaussian naive Bayes on their
    logarithms fits well, and it trains in one aggregation. Ids ending in 0, 1 or 2 are held out for testing.
    """
    split_expr = """CASE WHEN product_category_name IS NULL THEN 'missing'
                    WHEN right(product_id, 1) IN ('0', '1', '2') THEN 'test' ELSE 'train' END"""
    columns = alias_columns(
        split=split_expr, actual_category="product_category_name", **FEATURES
    )
    products = materialize(
        deduplicate_and_cast(raw_products, PRODUCTS).select("product_id", *columns),
        MODEL_NAME,
    )
    output_columns = ["product_id", "split", "actual_category"]

    label_indexer = StringIndexer(inputCol="actual_category", outputCol="label")
    fitted_pipeline = fit(
        products,
        list(FEATURES),
        label_indexer,
        NaiveBayes(modelType="gaussian", probabilityCol=""),
    )
    if fitted_pipeline is None:
        return products.select(
            *output_columns, *alias_columns(predicted_category="CAST(NULL AS STRING)")
        )

    # Drop the label indexer so that the saved model needs only features, and decode predictions to category names.
    *feature_stages, indexer_model, classifier = fitted_pipeline.stages
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_category",
        labels=indexer_model.labels,
    )
    model = PipelineModel([*feature_stages, classifier, label_decoder])
    predictions = model.transform(products).select(
        *output_columns, "predicted_category"
    )
    metrics = alias_columns(
        test_products="count(*)",
        accuracy="avg(int(predicted_category = actual_category))",
    )
    save_model_with_metrics(
        model, predictions.where(IS_TEST).select(*metrics), warehouse, MODEL_NAME
    )
    return predictions
