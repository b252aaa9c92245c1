"""Ridge regression on two categorical factors of unbounded cardinality.

MLlib would hold one coefficient per level in a single process. Here the coefficients are stored in a
DataFrame that is never broadcast, and only a few dot products per iteration are collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from haulbook.functions.numbers import as_sql
from haulbook.operators.joins import lookup_join, union_all
from haulbook.sources.scratch import stage_measuring

DOT_PRODUCTS = (
    ("error", "error"),
    ("error", "slope"),
    ("slope", "slope"),
    ("direction", "slope"),
)


def fit_two_way_effects(
    cells: DataFrame, penalty: float, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Fit the row and column effects that minimize squared error plus `penalty` times the squared effects.

    `cells` has one row per `row_level` and `column_level`, with the observation count `n` and their sum
    `total`. It is scanned repeatedly, so stage it first. Each result has the level, its `n` and its `effect`.
    Every effect is within `tolerance` of its optimum given all the others.

    The column effects have a closed-form solution given the row effects. Eliminating them leaves a symmetric
    system in the row effects, which the conjugate gradient method solves in a third of the iterations that
    alternating least squares would need.
    """
    weight = f"(n + {as_sql(penalty)})"
    metric_exprs = {"worst": expr("coalesce(max(abs(error)), 0)")}
    row_totals = cells.groupBy("row_level").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    state = _with_row_sums(
        row_totals, cells, _solve_column_effects(cells, "total", penalty)
    )
    state = state.selectExpr(
        "row_level",
        "n",
        "0D AS effect",
        f"(total - through_columns) / {weight} AS error",
    )
    state, metrics = stage_measuring(
        state.withColumn("direction", col("error")), **metric_exprs
    )

    metric_exprs |= {
        f"{left}_{right}": expr(f"sum({weight} * {left} * {right})")
        for left, right in DOT_PRODUCTS
    }
    while metrics["worst"] > tolerance:
        cells_with_direction = lookup_join(
            cells,
            state.select("row_level", "direction"),
            ["row_level"],
            may_broadcast=False,
        )
        state_with_slope = _with_row_sums(
            state,
            cells,
            _solve_column_effects(cells_with_direction, "n * direction", penalty),
        )
        state_with_slope = state_with_slope.selectExpr(
            *state.columns, f"direction - through_columns / {weight} AS slope"
        )
        state, metrics = stage_measuring(state_with_slope, **metric_exprs)
        if metrics["worst"] > tolerance:
            state = _conjugate_gradient_step(state, metrics)

    row_effects = state.select("row_level", "n", "effect")
    cells_with_effects = lookup_join(
        cells, row_effects.drop("n"), ["row_level"], may_broadcast=False
    )
    return row_effects, _solve_column_effects(
        cells_with_effects, "total - n * effect", penalty
    )


def _conjugate_gradient_step(
    state: DataFrame, dot_products: dict[str, float]
) -> DataFrame:
    """Take the optimal step along `direction` and compute the next conjugate search direction.

    `error` is the preconditioned residual of each effect, and `slope` is its rate of decrease along `direction`.
    """
    step_size = dot_products["error_error"] / dot_products["direction_slope"]
    next_sq_norm = (
        dot_products["error_error"]
        - 2 * step_size * dot_products["error_slope"]
        + step_size**2 * dot_products["slope_slope"]
    )
    next_residual = f"error - {as_sql(step_size)} * slope"
    return state.selectExpr(
        "row_level",
        "n",
        f"effect + {as_sql(step_size)} * direction AS effect",
        f"{next_residual} AS error",
        f"{next_residual} + {as_sql(next_sq_norm / dot_products['error_error'])} * direction AS direction",
    )


def _solve_column_effects(
    cells: DataFrame, target_sql: str, penalty: float
) -> DataFrame:
    """Compute the closed-form ridge estimates of the column effects for the per-cell totals in `target_sql`."""
    effect = expr(f"sum({target_sql}) / (sum(n) + {as_sql(penalty)}) AS effect")
    return cells.groupBy("column_level").agg(F.sum("n").alias("n"), effect)


def _with_row_sums(
    row_levels: DataFrame, cells: DataFrame, column_effects: DataFrame
) -> DataFrame:
    """Add `through_columns`, the sum of the column effects over each row level's observations."""
    contributions = lookup_join(
        cells, column_effects.drop("n"), ["column_level"], may_broadcast=False
    )
    contributions = contributions.selectExpr(
        "row_level", "n * effect AS through_columns"
    )
    # Union the row levels into the aggregation to share its shuffle and avoid a join in every iteration.
    passthrough_cols = [
        F.max(name).alias(name) for name in row_levels.columns if name != "row_level"
    ]
    grouped = union_all([row_levels, contributions]).groupBy("row_level")
    return grouped.agg(
        *passthrough_cols, F.sum("through_columns").alias("through_columns")
    )
