"""Prediction of a load's cost or revenue from the data available when it is offered.

Both are roughly proportional to distance, so the model predicts a per-mile rate: a regression on distance,
handling, seasonality and trend, plus premiums for the pickup, dropoff and lane. Rates are asinh-transformed,
which is logarithmic for typical values but also defined for zero and negative ones. The transform and clamping
limit the influence of mistyped amounts. Premiums are stored as DataFrames because they grow with the lane count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr, lit, stddev_pop, var_pop

from haulbook.functions.labels import LANE_COLUMNS
from haulbook.functions.numbers import as_sql, clamp_sql
from haulbook.models.features import OFFER_FEATURES, build_linear_formula, with_features
from haulbook.operators.joins import lookup_join
from haulbook.sources.scratch import stage, stage_measuring

CLAMP_DEVIATIONS = 3
# Rate in dollars per mile around which the asinh transform changes from linear to logarithmic.
RATE_UNIT = 0.5
PREMIUM_KEYS = (["pickup_location"], ["dropoff_location"], LANE_COLUMNS)


@dataclass(frozen=True)
class PerMileModel:
    """A fitted model. `regression` is SQL for the log rate; without training data it is None and predictions are 0."""

    regression: str | None = None
    premiums: tuple[DataFrame, ...] = ()
    log_rate_range: tuple[float, float] = (0.0, 0.0)

    def predict(self, loads: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted amount as `output_col`. Unseen locations and lanes get no premium."""
        if self.regression is None:
            return loads.withColumn(output_col, lit(0.0))
        df = loads.withColumn("premiums", lit(0.0))
        for join_keys, premiums in zip(PREMIUM_KEYS, self.premiums):
            df = lookup_join(df, premiums, join_keys, "left")
            df = df.withColumn(
                "premiums", expr("premiums + coalesce(premium, 0)")
            ).drop("premium")
        log_rate = clamp_sql(f"{self.regression} + premiums", *self.log_rate_range)
        rate_per_mile = f"greatest({as_sql(RATE_UNIT)} * sinh({log_rate}), 0)"
        return df.selectExpr(
            *loads.columns, f"total_miles * {rate_per_mile} AS {output_col}"
        )


def fit_per_mile_model(loads: DataFrame, target_col: str) -> PerMileModel:
    """Fit a per-mile model of `target_col` on all loads, including those where it is zero or negative."""
    # Spark's asinh loses all precision for large negative inputs, so apply the sign afterwards.
    log_rate = f"sign({target_col}) * asinh(double(abs({target_col})) / total_miles / {as_sql(RATE_UNIT)}) AS log_rate"
    train_df = loads.selectExpr(
        *LANE_COLUMNS, "load_date", "total_miles", "is_drop_and_hook", log_rate
    )
    train_df, stats = stage_measuring(
        train_df,
        centre=avg("log_rate"),
        spread=stddev_pop("log_rate"),
        middle_day=expr("avg(unix_date(load_date))"),
        day_spread=expr("stddev_pop(unix_date(load_date))"),
    )
    if stats["centre"] is None:
        return PerMileModel()

    log_rate_range = _compute_clamp_bounds(stats["centre"], stats["spread"])
    trend = clamp_sql(
        f"unix_date(load_date) - {as_sql(stats['middle_day'])}",
        *_compute_clamp_bounds(0.0, stats["day_spread"]),
    )
    features = (*OFFER_FEATURES, trend)
    examples = with_features(train_df, features).withColumn(
        "label", expr(clamp_sql("log_rate", *log_rate_range))
    )
    regression = build_linear_formula(
        LinearRegression(solver="normal", regParam=1e-3).fit(examples), features
    )
    residuals = examples.selectExpr(*LANE_COLUMNS, f"label - {regression} AS error")
    return PerMileModel(regression, _fit_premiums(residuals), log_rate_range)


def _compute_clamp_bounds(mean: float, stddev: float) -> tuple[float, float]:
    return mean - CLAMP_DEVIATIONS * stddev, mean + CLAMP_DEVIATIONS * stddev


def _fit_premiums(residuals: DataFrame) -> tuple[DataFrame, ...]:
    """Fit the mean remaining residual for each of `PREMIUM_KEYS` in turn, shrinking small groups toward 0.

    The shrinkage strength is estimated from the data (empirical Bayes): the higher the ratio of within-lane
    to between-lane variance, the less weight a lane's own mean gets.
    """
    lanes = residuals.groupBy(LANE_COLUMNS).agg(
        count("*").alias("n"),
        avg("error").alias("error"),
        var_pop("error").alias("scatter"),
    )
    lanes, variance = stage_measuring(
        lanes,
        within=expr("sum(n * scatter) / greatest(sum(n - 1), 1)"),
        total=expr("sum(n * (scatter + error * error)) / sum(n)"),
    )
    between_variance = variance["total"] - variance["within"]
    if between_variance <= 0:
        return ()
    prior_loads = max(variance["within"] / between_variance, 0.5)

    premiums = []
    lane_weight = f"n / (n + {as_sql(prior_loads)})"
    # Average over lanes rather than loads so that one high-volume lane doesn't dominate a location's premium.
    location_premium = expr(
        f"sum({lane_weight} * error) / (sum({lane_weight}) + 1) AS premium"
    )
    for keys in PREMIUM_KEYS[:-1]:
        premiums.append(stage(lanes.groupBy(keys).agg(location_premium)))
        lanes = (
            lookup_join(lanes, premiums[-1], keys)
            .withColumn("error", expr("error - premium"))
            .drop("premium")
        )
    return (
        *premiums,
        stage(lanes.selectExpr(*LANE_COLUMNS, f"{lane_weight} * error AS premium")),
    )
