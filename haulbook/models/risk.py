"""Prediction of the probability that an offered load results in a loss.

A load loses money when its margin over the typical cost for its distance is too small to absorb a
repair or a fine. A logistic regression models how the risk falls as that margin grows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from haulbook.functions.numbers import as_sql, clamp_sql
from haulbook.models.features import OFFER_FEATURES, build_linear_formula, with_features
from haulbook.sources.scratch import stage_measuring


@dataclass(frozen=True)
class LossRiskModel:
    """A fitted model. `probability` is a SQL expression over the columns of an offered load."""

    probability: str

    def predict(self, loads: DataFrame, output_col: str) -> DataFrame:
        """Add each load's loss probability as `output_col`. The load's actual costs are not used."""
        return loads.withColumn(output_col, expr(self.probability))


def fit_loss_risk_model(load_metrics: DataFrame) -> LossRiskModel:
    """Fit on the `compute_load_metrics` output for completed loads. Single-class data yields a constant model."""
    examples, stats = stage_measuring(
        load_metrics.selectExpr(
            "load_date",
            "total_miles",
            "revenue",
            "is_drop_and_hook",
            "cost_per_mile",
            "double(net_profit < 0) AS label",
        ),
        base_rate=expr("coalesce(avg(label), 0)"),
        usual_cost_per_mile=expr("coalesce(exp(avg(ln(cost_per_mile))), 1)"),
    )
    if stats["base_rate"] in (0, 1):
        return LossRiskModel(as_sql(stats["base_rate"]))

    typical_cost = f"total_miles * {as_sql(stats['usual_cost_per_mile'])}"
    margin = f"double(revenue) - {typical_cost}"
    coverage_ratio = f"double(revenue) / ({typical_cost})"
    # Near break-even, revenue determines the outcome; well above it, only a rare large expense causes a loss.
    features = (
        *OFFER_FEATURES,
        f"log1p(greatest({margin}, 0) / 50)",
        clamp_sql(coverage_ratio, 0.5, 1.5),
        clamp_sql(coverage_ratio, 1.5, 3.0),
    )
    classifier = LogisticRegression(regParam=1e-4, tol=1e-4).fit(
        with_features(examples, features)
    )
    return LossRiskModel(
        f"1 / (1 + exp(-{build_linear_formula(classifier, features)}))"
    )
