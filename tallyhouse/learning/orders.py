"""Order-level models that predict delivery time and the probability of a low review score."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tallyhouse.analysis.delivery import IS_LATE, QUANTILE_ACCURACY, deliveries
from tallyhouse.cleaning.tables import HAS_VALID_SCORE, clean_tables
from tallyhouse.functions.calendar import days_between
from tallyhouse.functions.expressions import alias_columns, ratio
from tallyhouse.learning.training import (
    IS_TEST,
    IS_TRAINING,
    fit,
    load_model,
    log_scale,
    save_model,
    split_by_purchase_date,
    save_model_with_metrics,
    save_metrics,
)
from tallyhouse.marts.facts import with_customer
from tallyhouse.model import (
    DELIVERED,
    ORDERS,
    PRODUCTS,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    SELLERS,
    WEIGHT_COLUMN,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.picking import deduplicate_by_key, deduplicate_and_cast
from tallyhouse.sources.datasets import Tables
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

DELIVERY_MODEL = "delivery_days"
REVIEW_MODEL = "low_review"

# Use only features known at purchase time to avoid data leakage.
DELIVERY_FEATURES = {
    "promised_days": log_scale(days_between(PURCHASED_AT, ESTIMATED_DELIVERY_AT)),
    "handover_days": log_scale(days_between(PURCHASED_AT, "last_deadline")),
    "crosses_states": "int(upper(customer_state) <> first_seller_state OR first_seller_state <> last_seller_state)",
    "basket_items": log_scale("items"),
    "freight_per_item": log_scale("mean_freight"),
    "heaviest_item": log_scale("max_weight"),
}

REVIEW_FEATURES = {
    "is_marked_delivered": "int(lower(trim(order_status)) = 'delivered')",
    "lacks_delivery": f"int({DELIVERED} IS NULL)",
    "came_late": f"int({IS_LATE})",
    "waiting_days": log_scale(days_between(PURCHASED_AT, DELIVERED)),
    "basket_items": log_scale("items"),
    "basket_value": log_scale("gmv"),
}

# Cap predictions so that extreme inputs give finite values. The supported date range is about e ** 15 days.
MAX_LOG_DAYS = 15

# Number of probability bins used to approximate ROC AUC.
ROC_STEPS = 10_000


def predict_delivery_days(
    staging: Tables, warehouse: Warehouse, test_from: str
) -> DataFrame:
    """Return actual and predicted delivery days for every delivered order.

    The target is log-transformed, so back-transformed predictions estimate a typical duration rather
    than the mean. This keeps the absolute error low when a few deliveries are extremely slow.
    """
    items = clean_tables(staging)["order_items"]
    items_with_seller = join_dimension(
        items,
        deduplicate_by_key(staging["sellers"], SELLERS, "seller_state"),
        "seller_id",
    )
    items_with_weight = join_dimension(
        items_with_seller,
        deduplicate_and_cast(staging["products"], PRODUCTS, WEIGHT_COLUMN),
        "product_id",
        skew_from=items,
    )
    baskets = items_with_weight.groupBy("order_id").agg(
        *alias_columns(
            items="count(*)",
            mean_freight="avg(freight_value)",
            max_weight=f"max({WEIGHT_COLUMN})",
            last_deadline="max(shipping_limit_date)",
            first_seller_state="min(upper(seller_state))",
            last_seller_state="max(upper(seller_state))",
        )
    )
    orders = with_customer(
        deliveries(staging["orders"]), staging, "customer_state"
    ).join(baskets, "order_id", "left")
    columns = alias_columns(
        split=split_by_purchase_date(test_from),
        actual_days="delivery_days",
        label="ln(1 + delivery_days)",
    )
    dataset = materialize(
        orders.select("order_id", *columns, *alias_columns(**DELIVERY_FEATURES)),
        DELIVERY_MODEL,
    )
    output_columns = ["order_id", "split", "actual_days"]

    inverse_transform_sql = f"SELECT *, expm1(greatest(least(prediction, {MAX_LOG_DAYS}), 0)) AS predicted_days FROM __THIS__"
    model = fit(
        dataset,
        list(DELIVERY_FEATURES),
        LinearRegression(regParam=1e-4),
        SQLTransformer(statement=inverse_transform_sql),
    )
    if model is None:
        return dataset.select(
            *output_columns, *alias_columns(predicted_days="CAST(NULL AS DOUBLE)")
        )

    predictions = model.transform(dataset).select(*output_columns, "predicted_days")
    training_median = dataset.where(IS_TRAINING).selectExpr(
        f"percentile_approx(actual_days, 0.5, {QUANTILE_ACCURACY})"
    )
    test_predictions = predictions.where(IS_TEST).withColumn(
        "training_median", training_median.scalar()
    )
    metric_columns = alias_columns(
        test_orders="count(*)",
        mean_absolute_error="avg(abs(predicted_days - actual_days))",
        error_of_training_median="avg(abs(training_median - actual_days))",
    )
    save_model_with_metrics(
        model, test_predictions.select(*metric_columns), warehouse, DELIVERY_MODEL
    )
    return predictions


def predict_low_reviews(
    staging: Tables, warehouse: Warehouse, test_from: str
) -> DataFrame:
    """Predict the probability that each reviewed order's lowest score is 1 or 2."""
    cleaned_tables = clean_tables(staging)
    child_dfs = [
        cleaned_tables["order_items"].selectExpr(
            "order_id", "true AS is_item", "price"
        ),
        cleaned_tables["order_reviews"]
        .where(HAS_VALID_SCORE)
        .select("order_id", "review_score"),
    ]
    order_aggregates = alias_columns(
        items="count(is_item)", gmv="sum(price)", is_low="min(review_score) <= 2"
    )
    reviewed_orders = (
        union_all(child_dfs)
        .groupBy("order_id")
        .agg(*order_aggregates)
        .where("is_low IS NOT NULL")
    )
    orders = (
        deduplicate_and_cast(staging["orders"], ORDERS)
        .where(f"{PURCHASED_AT} IS NOT NULL")
        .join(reviewed_orders, "order_id")
    )
    columns = alias_columns(
        split=split_by_purchase_date(test_from),
        is_low="is_low",
        label="double(is_low)",
        **REVIEW_FEATURES,
    )
    dataset = materialize(orders.select("order_id", *columns), REVIEW_MODEL)
    output_columns = ["order_id", "split", "is_low"]

    model = fit(
        dataset,
        list(REVIEW_FEATURES),
        LogisticRegression(family="binomial", regParam=1e-4, tol=1e-4),
    )
    if model is None:
        return dataset.select(
            *output_columns, *alias_columns(low_probability="CAST(NULL AS DOUBLE)")
        )

    # Save and reload the model to drop its training summary. The summary references the SparkSession,
    # which cannot be serialised to executors once it has observed metrics.
    save_model(model, warehouse, REVIEW_MODEL)
    scored = load_model(warehouse, REVIEW_MODEL).transform(dataset)
    predictions = scored.select(
        *output_columns, vector_to_array("probability")[1].alias("low_probability")
    )
    save_metrics(
        compute_classification_metrics(predictions.where(IS_TEST)),
        warehouse,
        REVIEW_MODEL,
    )
    return predictions


def compute_classification_metrics(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and calibration metrics from a histogram of predicted probabilities."""
    histogram = predictions.groupBy(
        *alias_columns(step=f"floor(low_probability * {ROC_STEPS})")
    ).agg(
        *alias_columns(
            low="count_if(is_low)",
            others="count_if(NOT is_low)",
            expected_low="sum(low_probability)",
        )
    )
    negatives_below_expr = "sum(others) OVER (ORDER BY step) - others / 2"
    return histogram.select("*", *alias_columns(outranked=negatives_below_expr)).select(
        *alias_columns(
            test_orders="sum(low + others)",
            area_under_roc=ratio(
                "sum(low * outranked)", "double(sum(low)) * sum(others)"
            ),
            share_low=ratio("sum(low)", "sum(low + others)"),
            mean_probability=ratio("sum(expected_low)", "sum(low + others)"),
        )
    )
