"""Models beat naive baselines on held-out data and are robust to edge cases and outliers."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.learning import categories, forecast, freight, orders, queries, segments
from tallyhouse.learning.rules import propose_rules
from tallyhouse.learning.training import load_model
from tallyhouse.model import (
    APPROVED_AT,
    DELIVERED,
    FOREIGN_KEYS,
    PURCHASED_AT,
    SHIPPED_AT,
    TABLES,
)
from tallyhouse.operators.frames import literal_table
from tallyhouse.quality.catalog import evaluate_catalog
from tallyhouse.sources.datasets import read_staging
from tallyhouse.sources.warehouse import MODELS
from tests.compare import collect_sorted_rows, get_expected_rows
from tests.support import check_selected_names, make_staging_tables


def test_category_model_beats_majority_class_baseline(spark, large_dir, warehouse):
    products = queries.learn_missing_category(
        spark, large_dir, warehouse.root.path
    ).toPandas()
    assert sorted(products.product_id) == sorted(
        row[0] for row in get_expected_rows("lead_products", large_dir)
    )
    train, test = (products[products.split == split] for split in ("train", "test"))
    accuracy = (test.predicted_category == test.actual_category).mean()
    assert (
        accuracy
        >= (test.actual_category == train.actual_category.mode()[0]).mean() + 0.2
    )
    assert products.predicted_category.isin(train.actual_category).all()
    assert warehouse.read(MODELS)[
        f"{categories.MODEL_NAME}_scores"
    ].first().accuracy == pytest.approx(accuracy)

    all_null_df = spark.range(1).selectExpr(
        *(f"double(NULL) AS {feature}" for feature in categories.FEATURES)
    )
    assert (
        load_model(warehouse, categories.MODEL_NAME)
        .transform(all_null_df)
        .first()
        .predicted_category
        is not None
    )


def test_held_out_labels_do_not_leak_into_category_predictions(
    spark, sample_dir, warehouse
):
    products = read_staging(spark, sample_dir)["products"]
    products = products.join(
        products.groupBy("product_id").count().where("count = 1"),
        "product_id",
        "left_semi",
    )
    mask_expr = (
        "if(right(product_id, 1) IN ('0', '1', '2'), 'hidden', product_category_name)"
    )
    before, after = (
        collect_sorted_rows(
            categories.predict_categories(df, warehouse).select(
                "product_id", "predicted_category"
            )
        )
        for df in (
            products,
            products.withColumn("product_category_name", expr(mask_expr)),
        )
    )
    assert before == after


def test_delivery_model_beats_training_median_baseline(spark, large_dir, warehouse):
    predictions = queries.learn_delivery_days(
        spark, large_dir, warehouse.root.path
    ).toPandas()
    assert sorted(predictions.order_id) == sorted(
        row[0] for row in get_expected_rows("delivered_orders", large_dir)
    )
    train, test = (
        predictions[predictions.split == split] for split in ("train", "test")
    )
    mae = (test.predicted_days - test.actual_days).abs().mean()
    assert mae <= 0.92 * (test.actual_days - train.actual_days.median()).abs().mean()
    assert warehouse.read(MODELS)[
        f"{orders.DELIVERY_MODEL}_scores"
    ].first().mean_absolute_error == pytest.approx(mae)


def test_low_review_model_meets_auc_and_calibration_thresholds(
    spark, large_dir, warehouse
):
    predictions = queries.learn_low_review(
        spark, large_dir, warehouse.root.path
    ).toPandas()
    assert (
        predictions.order_id.is_unique
        and predictions.low_probability.between(0, 1).all()
    )
    test = predictions[predictions.split == "test"]
    n_pos = test.is_low.sum()
    n_neg = (~test.is_low).sum()
    auc = (test.low_probability.rank()[test.is_low].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc >= 0.70 and abs(test.low_probability.mean() - test.is_low.mean()) <= 0.05
    scores = warehouse.read(MODELS)[f"{orders.REVIEW_MODEL}_scores"].first()
    assert scores.area_under_roc == pytest.approx(auc, abs=0.002)


@pytest.mark.parametrize(
    ("first_purchase", "has_model"), [("2024-01-01", True), ("2024-08-01", False)]
)
def test_order_models_handle_one_or_zero_training_rows(
    spark, warehouse, first_purchase, has_model
):
    purchases = {"first": first_purchase, "second": "2024-09-01"}
    staging = make_staging_tables(
        spark,
        orders=[
            {"order_id": name, PURCHASED_AT: day, DELIVERED: "2024-09-09"}
            for name, day in purchases.items()
        ],
        order_reviews=[{"order_id": name, "review_score": "1"} for name in purchases],
    )
    for predict in (orders.predict_delivery_days, orders.predict_low_reviews):
        predictions = [
            row[-1]
            for row in predict(staging, warehouse, queries.TEST_START_DATE).collect()
        ]
        assert len(predictions) == 2
        assert all(
            0 <= value < math.inf if has_model else value is None
            for value in predictions
        )


def test_low_review_model_runs_in_session_with_observed_metrics(spark, warehouse):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    staging = make_staging_tables(
        spark,
        orders=[
            {"order_id": name, "order_status": name, PURCHASED_AT: "2024-01-01"}
            for name in ("lost", "delivered")
        ],
        order_reviews=[
            {"order_id": "lost", "review_score": "1"},
            {"order_id": "delivered", "review_score": "5"},
        ],
    )
    predictions = orders.predict_low_reviews(
        staging, warehouse, queries.TEST_START_DATE
    )
    probabilities = dict(predictions.select("order_id", "low_probability").collect())
    assert probabilities["delivered"] < 0.5 < probabilities["lost"]
    assert warehouse.read(MODELS)[f"{orders.REVIEW_MODEL}_scores"].count() == 1


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_customer_clusters_are_compact_and_converged(
    spark, data_root, warehouse, scale
):
    customers = queries.learn_customer_segments(
        spark, str(data_root / scale), warehouse.root.path
    ).toPandas()
    log_features = np.log1p(customers[list(segments.FEATURES)].astype(float))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    sq_distances = np.stack(
        [
            ((scaled_features - centroid) ** 2).sum(axis=1)
            for _, centroid in centroids.iterrows()
        ]
    )
    assigned_sq_distances = sq_distances[customers.segment, customers.index]
    assert assigned_sq_distances.sum() <= 0.5 * (scaled_features**2).sum().sum()
    assert (assigned_sq_distances <= sq_distances.min(axis=0)).mean() >= 0.95
    segment_sizes = (
        warehouse.read(MODELS)[segments.CENTROIDS_TABLE]
        .select("segment", "customers")
        .collect()
    )
    assert dict(segment_sizes) == Counter(customers.segment)


@pytest.mark.parametrize("volume", ["weight * 1e6", "8000", "id % 7"])
def test_tariff_fit_handles_collinear_and_constant_features(spark, volume):
    weights = spark.range(50).selectExpr("id", "double(id * id) AS weight")
    charges = weights.selectExpr(
        "weight",
        f"double({volume}) AS volume",
        "5 + weight / 100 + id % 3 AS freight_value",
    )
    pdf = charges.selectExpr(
        "*", f"{freight.fit_tariff(charges).expected_freight} AS fitted"
    ).toPandas()
    design_matrix = pd.DataFrame(
        {
            "one": 1.0,
            "weight": pdf.weight / 1e3,
            "volume": pdf.volume / pdf.volume.max(),
        }
    )
    coefficients, *_ = np.linalg.lstsq(design_matrix, pdf.freight_value)
    assert list(pdf.fitted) == pytest.approx(list(design_matrix @ coefficients))


def test_forecast_beats_naive_last_month_baseline(spark, large_dir, warehouse):
    forecast_rows = queries.learn_sales_forecast(
        spark, large_dir, warehouse.root.path
    ).collect()
    assert {row.forecast_month for row in forecast_rows} == {
        date(2025, month, 1) for month in (1, 2, 3)
    }
    assert set(Counter(row.product_category for row in forecast_rows).values()) == {3}
    assert all(
        0 <= row.gmv_low <= row.gmv_forecast <= row.gmv_high for row in forecast_rows
    )
    assert all(
        0 <= row.orders_low <= row.orders_forecast <= row.orders_high
        for row in forecast_rows
    )
    scores = warehouse.read(MODELS)[forecast.SCORES_TABLE].collect()
    assert {score.measure for score in scores} == set(forecast.MEASURES)
    assert all(score.relative_error < score.error_of_last_month for score in scores)
    assert all(0.7 <= score.share_in_range <= 0.95 for score in scores)


def test_forecast_extrapolates_linear_trend(spark):
    history = [("books", "gmv", month, 100.0 + 10 * month) for month in range(24)]
    schema = "product_category STRING, measure STRING, month_no INT, value DOUBLE"
    forecast_df = forecast.forecast(
        literal_table(spark, history, schema), origin=23, months=2, coverage=0.8
    )
    assert [row[-3:] for row in collect_sorted_rows(forecast_df)] == [
        pytest.approx([value] * 3) for value in (340, 350)
    ]


def test_forecast_fits_long_series_on_full_history(spark):
    books = [50.0 + 30 * (month < 12) + month for month in range(60)]
    # The two categories sum to a constant, so there is no seasonality.
    series = {"books": books, "toys": [500 - value for value in books]}
    history = [
        (name, "gmv", month, value)
        for name, values in series.items()
        for month, value in enumerate(values)
    ]
    schema = "product_category STRING, measure STRING, month_no INT, value DOUBLE"
    forecast_df = forecast.forecast(
        literal_table(spark, history, schema), origin=59, months=1, coverage=0.8
    )
    assert collect_sorted_rows(forecast_df)[0][3] == pytest.approx(
        np.polyval(np.polyfit(range(60), books, 1), 60)
    )


def test_sales_spike_and_outlier_dates_do_not_shift_forecast_origin(spark, warehouse):
    daily_counts = {f"2024-{month:02d}-10": 20 for month in range(1, 13)} | {
        "2024-03-11": 1_500,
        "2025-01-01": 2,
    }
    sales = [
        (day, "books") for day, count in daily_counts.items() for _ in range(count)
    ]
    sales += [("1970-01-01", "antiques"), ("2099-05-05", "rockets")]
    staging = make_staging_tables(
        spark,
        orders=[
            {"order_id": str(i), PURCHASED_AT: day} for i, (day, _) in enumerate(sales)
        ],
        order_items=[
            {"order_id": str(i), "product_id": name}
            for i, (_, name) in enumerate(sales)
        ],
        products=[
            {"product_id": name, "product_category_name": name}
            for name in ("antiques", "books", "rockets")
        ],
    )
    for last_month, expected_start in (
        (None, date(2025, 1, 1)),
        (date(2024, 6, 30), date(2024, 7, 1)),
    ):
        forecast_df = forecast.forecast_sales(staging, warehouse, last_month=last_month)
        assert collect_sorted_rows(
            forecast_df.groupBy("product_category").agg(
                F.min("forecast_month"), F.count("*")
            )
        ) == [(name, expected_start, 3) for name in ("antiques", "books", "rockets")]


def test_primary_and_foreign_keys_are_inferred_from_dirty_tables(spark, sample_dir):
    def corrupt_table(df):
        """Deliberately corrupt the test data by nulling 2% of the values and duplicating 5% of the rows."""
        bucket_expr = "pmod(xxhash64(_metadata.row_index, '{}'), 100)"
        exprs = [
            f"if({bucket_expr.format(column)} < 2, NULL, {column}) AS {column}"
            for column in df.columns
        ]
        return df.selectExpr(*exprs).union(
            df.where(f"{bucket_expr.format('row')} < 5").selectExpr(*exprs)
        )

    tables = {
        name: corrupt_table(df) for name, df in read_staging(spark, sample_dir).items()
    }
    rules = {rule.rule_id: rule for rule in propose_rules(spark, tables).collect()}
    assert rules.keys() >= {
        f"REFERENTIAL-{key.child}-{key.column}-{key.parent}-{key.column}"
        for key in FOREIGN_KEYS
    }
    keys = {
        (rule.table_name, *rule.column_names)
        for rule in rules.values()
        if rule.quality_dimension == "UNIQUENESS"
    }
    assert keys >= {(key.parent, key.column) for key in FOREIGN_KEYS}
    assert {key for key in keys if len(key) > 2} <= {
        (name, *spec.key) for name, spec in TABLES.items()
    }


def test_inferred_rules_match_data_model(spark, large_dir):
    proposals_df = queries.learn_quality_rules(spark, large_dir)
    rules = {rule.rule_id: rule for rule in proposals_df.collect()}
    unique_keys = {
        f"UNIQUENESS-{name}-{'-'.join(TABLES[name].key)}"
        for name in TABLES.keys() - {"order_reviews"}
    }
    foreign_keys = {
        f"REFERENTIAL-{key.child}-{key.column}-{key.parent}-{key.column}"
        for key in FOREIGN_KEYS
    }
    assert rules.keys() >= unique_keys | foreign_keys | {
        f"CONSISTENCY-orders-{PURCHASED_AT}-{APPROVED_AT}"
    }
    assert f"CONSISTENCY-orders-{PURCHASED_AT}-{SHIPPED_AT}" not in rules
    assert "COMPLETENESS-order_reviews-review_comment_title" not in rules
    score_rule = rules["VALIDITY-order_reviews-review_score"]
    assert (score_rule.min_value, score_rule.max_value) == (1, 5)

    columns = ["rule_id", "total_records", "failed_records"]
    results_df = evaluate_catalog(proposals_df, read_staging(spark, large_dir))
    assert collect_sorted_rows(results_df.select(columns)) == collect_sorted_rows(
        proposals_df.select(columns)
    )


@pytest.fixture(scope="class")
def runs(request, spark, awkward_dir, empty_dir):
    def check_query(name):
        assert getattr(queries, name)(spark, empty_dir).collect() == []
        rows = getattr(queries, name)(spark, awkward_dir).collect()
        assert rows and all(
            math.isfinite(value)
            for row in rows
            for value in row
            if isinstance(value, float)
        )

    return check_selected_names(request, check_query)


class TestEdgeCaseInput:
    @pytest.mark.parametrize(
        "name",
        [
            "learn_missing_category",
            "learn_delivery_days",
            "learn_low_review",
            "learn_customer_segments",
            "learn_sales_forecast",
            "learn_quality_rules",
        ],
    )
    def test_returns_no_rows_for_empty_input_and_finite_values_for_edge_cases(
        self, runs, name
    ):
        runs[name].result()
