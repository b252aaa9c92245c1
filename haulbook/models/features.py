"""Numeric MLlib features built from the data available when a load is offered."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from haulbook.functions.numbers import as_sql

# Clamp miles to a realistic range so that one-mile overhead loads can't distort the fit.
CLAMPED_MILES = "least(greatest(total_miles, 25), 5000)"
YEAR_ANGLE = "2 * pi() * dayofyear(load_date) / 365.25"

OFFER_FEATURES = (
    f"ln({CLAMPED_MILES})",
    f"100 / {CLAMPED_MILES}",
    "int(is_drop_and_hook IS TRUE)",
    f"sin({YEAR_ANGLE})",
    f"cos({YEAR_ANGLE})",
)


def with_features(df: DataFrame, features: Iterable[str]) -> DataFrame:
    """Add a `features` vector column assembled from SQL expressions."""
    features_sql = ", ".join(f"double({feature})" for feature in features)
    return df.withColumn("features", array_to_vector(expr(f"array({features_sql})")))


def build_linear_formula(
    model: LinearRegressionModel | LogisticRegressionModel, features: Iterable[str]
) -> str:
    """Build a SQL expression for a fitted model's linear predictor over `features`.

    Scoring in SQL stays within whole-stage codegen and avoids allocating a vector per row.
    """
    terms = [
        f"{as_sql(weight)} * double({feature})"
        for weight, feature in zip(model.coefficients.toArray(), features)
    ]
    return f"({' + '.join([as_sql(model.intercept), *terms])})"
