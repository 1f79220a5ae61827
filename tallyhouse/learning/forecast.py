"""Forecast monthly orders and GMV per category.

Each series is modeled as a linear trend times a seasonal factor. Two or three years of data are too little
to estimate seasonality for a small category, so the factors come from the whole marketplace. Every fit is
a grouped regression aggregate, so the method scales to a large number of categories.
"""

from __future__ import annotations

from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallyhouse.cleaning.tables import clean_table
from tallyhouse.functions.calendar import month_index
from tallyhouse.functions.expressions import alias_columns, ratio
from tallyhouse.marts.facts import product_categories, with_category
from tallyhouse.model import ORDERS, PURCHASED_AT
from tallyhouse.operators.frames import unpivot_exprs, union_all
from tallyhouse.operators.picking import deduplicate_and_cast
from tallyhouse.sources.datasets import Tables
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import MODELS, Warehouse

SCORES_TABLE = "sales_forecast_scores"
MEASURES = ("orders", "gmv")
SERIES_KEYS = ["product_category", "measure"]

# Small groups of orders at least this many months from all others are assumed to have mistyped dates.
OUTLIER_GAP_MONTHS = 3
OUTLIER_SHARE = 0.01

# The last month is incomplete if its order count is below this fraction of each of the previous three months.
INCOMPLETE_MONTH_SHARE = 0.5


def forecast_sales(
    staging: Tables,
    warehouse: Warehouse,
    months: int = 3,
    coverage: float = 0.8,
    last_month: date | None = None,
) -> DataFrame:
    """Forecast the next ``months`` for each category with a dated sale, with prediction intervals at level ``coverage``.

    The fit uses the full history up to ``last_month``, which defaults to the last complete month. The method
    is first backtested on the most recent observed months, and the metrics are stored.
    """
    history = materialize(build_monthly_history(staging), "forecast")
    first_month, origin = _find_active_period(history)
    if last_month is not None:
        origin = 12 * last_month.year + last_month.month - 1
    # Null out sales dated before the marketplace opened, keeping the rows so their categories are still forecast.
    history = history.withColumn(
        "value", expr(f"if(month_no < {first_month}, NULL, value)")
    )
    warehouse.table(MODELS, SCORES_TABLE).replace(
        backtest(history, origin - months, months, coverage)
    )
    pivot_exprs = {
        f"{measure}_{estimate}": f"max(CASE WHEN measure = '{measure}' THEN {estimate} END)"
        for measure in MEASURES
        for estimate in ("forecast", "low", "high")
    }
    month_columns = alias_columns(
        forecast_month="make_date(int(month_no DIV 12), month_no % 12 + 1, 1)",
        months_ahead=f"month_no - {origin}",
    )
    return (
        forecast(history, origin, months, coverage)
        .groupBy("product_category", *month_columns)
        .agg(*alias_columns(**pivot_exprs))
    )


def build_monthly_history(staging: Tables) -> DataFrame:
    """Return the ``value`` of each measure per category and ``month_no``, for months with sales."""
    items = with_category(
        clean_table(staging["order_items"], "order_items"),
        product_categories(staging["products"]),
    )
    orders = deduplicate_and_cast(staging["orders"], ORDERS, PURCHASED_AT)
    order_months = orders.select(
        "order_id", *alias_columns(month_no=month_index(PURCHASED_AT))
    ).dropna()
    monthly_sales = (
        items.groupBy("order_id", "product_category")
        .agg(*alias_columns(gmv="sum(price)"))
        .join(order_months, "order_id")
        .groupBy("product_category", "month_no")
        .agg(*alias_columns(orders="count(*)", gmv="coalesce(sum(gmv), 0)"))
    )
    row_exprs = [
        ("product_category", f"'{measure}'", "month_no", f"double({measure})")
        for measure in MEASURES
    ]
    return unpivot_exprs(monthly_sales, [*SERIES_KEYS, "month_no", "value"], row_exprs)


def forecast(
    history: DataFrame, origin: int, months: int, coverage: float
) -> DataFrame:
    """Fit each series through ``origin`` and return ``forecast``, ``low`` and ``high`` for the following months."""
    is_observed = f"month_no <= {origin} AND value IS NOT NULL"
    observations = history.where(is_observed)
    # Small enough to broadcast: at most twelve rows per measure.
    seasonal_factors = broadcast(_compute_seasonal_factors(observations))

    def with_seasonal_factor(df: DataFrame) -> DataFrame:
        season_df = df.selectExpr("*", "month_no % 12 AS season")
        return season_df.join(seasonal_factors, ["measure", "season"], "left").fillna(
            1.0, ["factor"]
        )

    # Zero-fill missing months from each series' first sale onward.
    zeros = history.groupBy(SERIES_KEYS).agg(
        *alias_columns(since=f"min(if({is_observed}, month_no, {origin}))")
    )
    zeros = zeros.selectExpr(
        *SERIES_KEYS, f"explode(sequence(since, {origin})) AS month_no", "0D AS value"
    )
    filled_history = (
        union_all([observations, zeros])
        .groupBy(*SERIES_KEYS, "month_no")
        .agg(*alias_columns(value="sum(value)"))
    )
    moments = alias_columns(
        n="count(*)",
        centre="avg(month_no)",
        mean="avg(level)",
        sxx="regr_sxx(level, month_no)",
        sxy="regr_sxy(level, month_no)",
        syy="regr_syy(level, month_no)",
    )
    trends = (
        with_seasonal_factor(filled_history)
        .selectExpr("*", "value / factor AS level")
        .groupBy(SERIES_KEYS)
        .agg(*moments)
    )

    # Fewer than four months are too few to fit a trend, so the mean is used as both the level and the margin.
    trend_expr = "greatest(if(n < 4, mean, mean + sxy / sxx * (month_no - centre)), 0)"
    # The variance of counts and their sums grows with the level, so scale the residual variance accordingly.
    variance_scale = "greatest(coalesce(try_divide(trend, mean), 1), 1)"
    variance = f"greatest(syy - sxy * sxy / sxx, 0) / (n - 2) * ({variance_scale} + 1 / n + pow(month_no - centre, 2) / sxx)"
    z = NormalDist().inv_cdf((1 + coverage) / 2)
    student_t = f"({z}D + {(z**3 + z) / 4}D / (n - 2))"
    forecast_columns = alias_columns(
        forecast="trend * factor",
        low="greatest(trend - margin, 0) * factor",
        high="(trend + margin) * factor",
    )
    return (
        with_seasonal_factor(
            trends.selectExpr(
                "*", f"explode(sequence({origin + 1}, {origin + months})) AS month_no"
            )
        )
        .select("*", *alias_columns(trend=trend_expr))
        .select(
            "*",
            *alias_columns(
                margin=f"if(n < 4, abs(mean), {student_t} * sqrt({variance}))"
            ),
        )
        .select(*SERIES_KEYS, "month_no", *forecast_columns)
    )


def backtest(
    history: DataFrame, origin: int, months: int, coverage: float
) -> DataFrame:
    """Evaluate a forecast made at ``origin`` per measure, alongside a naive last-value baseline."""
    naive_baseline = history.where(f"month_no = {origin}").select(
        *SERIES_KEYS, *alias_columns(last_value="value")
    )
    metrics = alias_columns(
        relative_error=ratio("sum(abs(forecast - value))", "sum(abs(value))"),
        error_of_last_month=ratio("sum(abs(last_value - value))", "sum(abs(value))"),
        share_in_range="avg(int(value BETWEEN low AND high))",
    )
    return (
        forecast(history, origin, months, coverage)
        .join(history, [*SERIES_KEYS, "month_no"], "left")
        .join(naive_baseline, SERIES_KEYS, "left")
        .fillna(0.0, ["value", "last_value"])
        .groupBy("measure")
        .agg(*metrics)
    )


def _find_active_period(history: DataFrame) -> tuple[int, int]:
    """Return the marketplace's first month and last complete month, collecting only one total per month."""
    orders_by_month = dict(
        history.where("measure = 'orders'").groupBy("month_no").sum("value").collect()
    )
    periods: list[list[int]] = []
    for month in sorted(orders_by_month):
        if not periods or month - periods[-1][-1] >= OUTLIER_GAP_MONTHS:
            periods.append([])
        periods[-1].append(month)
    order_counts = [sum(map(orders_by_month.get, period)) for period in periods]
    valid_periods = [
        period
        for period, count in zip(periods, order_counts, strict=True)
        if count >= OUTLIER_SHARE * max(order_counts)
    ]
    if not valid_periods:
        return 0, 0
    *prior_months, last_month = valid_periods[-1][-4:]
    is_incomplete = prior_months and orders_by_month[
        last_month
    ] < INCOMPLETE_MONTH_SHARE * min(map(orders_by_month.get, prior_months))
    return valid_periods[0][0], prior_months[-1] if is_incomplete else last_month


def _compute_seasonal_factors(observations: DataFrame) -> DataFrame:
    """Compute each calendar month's ratio to the marketplace trend, shrunk towards 1 when observations are few."""
    args_over_window = "(value, month_no) OVER (PARTITION BY measure)"
    return (
        observations.groupBy("measure", "month_no")
        .agg(*alias_columns(value="sum(value)"))
        .select(
            "*",
            *alias_columns(
                trend=f"regr_intercept{args_over_window} + regr_slope{args_over_window} * month_no"
            ),
        )
        .where("trend > 0 AND value > 0")
        .groupBy("measure", *alias_columns(season="month_no % 12"))
        .agg(
            *alias_columns(
                factor="(sum(value) + avg(trend) / 2) / (sum(trend) + avg(trend) / 2)"
            )
        )
    )
