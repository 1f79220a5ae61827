"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from tallyhouse.functions.calendar import day_of
from tallyhouse.functions.expressions import alias_columns
from tallyhouse.marts.persons import PERSON_KEY
from tallyhouse.operators.frames import unpivot_exprs
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import MODELS, Warehouse

FEATURES = ("recency_days", "total_orders", "total_gmv")
SCALING_TABLE = "customer_segment_scaling"
CENTROIDS_TABLE = "customer_segment_centres"


def segment_customers(
    customer_analysis: DataFrame,
    warehouse: Warehouse,
    num_segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Assign every paying customer to a k-means segment, numbered by ascending monetary value.

    The RFM features are long-tailed and on different scales, so they are log-transformed and standardised
    first. The scaling parameters and each segment's centroid and size are saved under ``models``.
    """
    paying_customers = customer_analysis.where(
        f"{PERSON_KEY} IS NOT NULL AND last_order_date IS NOT NULL AND total_gmv > 0"
    )
    paying_customers = materialize(
        paying_customers.select(
            PERSON_KEY,
            *alias_columns(last_day=day_of("last_order_date")),
            *FEATURES[1:],
        ),
        "segments",
    )
    latest_epoch_day = paying_customers.selectExpr("unix_date(max(last_day))").first()[
        0
    ]
    customers = paying_customers.select(
        PERSON_KEY,
        *alias_columns(recency_days=f"{latest_epoch_day or 0} - unix_date(last_day)"),
        *FEATURES[1:],
    )
    if latest_epoch_day is None:
        return customers.select("*", *alias_columns(segment="CAST(NULL AS INT)"))

    features_df = _standardise_features(customers, warehouse)
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=1e-2).fit(features_df)
    centroid_gmv = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_gmv = sorted(range(len(centroid_gmv)), key=centroid_gmv.__getitem__)
    segment_expr = f"int(array_position(array({', '.join(map(str, clusters_by_gmv))}), prediction) - 1)"
    assignments = model.transform(features_df).select(
        "*", *alias_columns(segment=segment_expr)
    )

    centroid_exprs = {
        f"scaled_{feature}": f"avg(scaled_{feature})" for feature in FEATURES
    }
    warehouse.table(MODELS, CENTROIDS_TABLE).replace(
        assignments.groupBy("segment").agg(
            *alias_columns(customers="count(*)", **centroid_exprs)
        )
    )
    return assignments.select(*customers.columns, "segment")


def _standardise_features(customers: DataFrame, warehouse: Warehouse) -> DataFrame:
    moment_exprs = [
        (
            f"'{name}'",
            f"avg(log1p({name}))",
            f"if(min({name}) = max({name}), 0, stddev_pop(log1p({name})))",
        )
        for name in FEATURES
    ]
    feature_stats = unpivot_exprs(
        customers, ["feature", "log_mean", "log_deviation"], moment_exprs
    )
    scaling_params = warehouse.table(MODELS, SCALING_TABLE).replace(feature_stats)
    scaled_exprs = {
        f"scaled_{name}": (
            f"(log1p({name}) - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        )
        for name, mean, stddev in scaling_params.take(len(FEATURES))
    }
    assembler = VectorAssembler(
        inputCols=[f"scaled_{name}" for name in FEATURES], outputCol="features"
    )
    return assembler.transform(customers.select("*", *alias_columns(**scaled_exprs)))
