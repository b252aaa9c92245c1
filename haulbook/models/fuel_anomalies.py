"""Anomaly scoring of fuel purchases to detect card misuse and data entry errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from haulbook.functions.labels import format_month
from haulbook.functions.numbers import as_sql, clamp_sql, safe_divide
from haulbook.operators.joins import lookup_join
from haulbook.operators.partitioning import coalesce_for_sketching
from haulbook.reports.profit import IS_OVERHEAD_LOAD
from haulbook.sources.scratch import stage

QUANTILE_ACCURACY = 1000
# Interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349
MIN_SPREAD = 0.02
# Shrink each station's markup toward 0 with this many zero-markup pseudo-stops, and clamp each stop's markup to 20%.
PRIOR_STOPS = 3
MAX_MARKUP = 0.2

# Log-scale signals by name: actual price relative to expected price, fill volume,
# and total fuel purchased on the trip relative to its miles.
ANOMALY_SIGNALS = {
    "price": "ln(price_per_gallon / expected_price)",
    "volume": "ln(gallons)",
    "mileage": "-ln(trip_mpg)",
}


def score_fuel_anomalies(
    loads: DataFrame, fuel_stops: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return each fuel stop with per-signal scores, their max as `anomaly_score`, and a `reason` if >= `threshold`.

    Scores are robust z-scores based on the fleet-wide median and IQR, so outliers can't mask themselves by
    inflating the spread. The price score is two-sided; volume and mileage only flag excess fuel. An overhead
    load's one mile is a placeholder, so its stops are scored on price and volume only.
    """
    stops = stage(_with_trip_mpg(_with_expected_price(fuel_stops), loads, fuel_stops))
    quartiles = (
        coalesce_for_sketching(stops)
        .selectExpr(
            *(
                f"percentile_approx({signal}, array(0.25, 0.5, 0.75), {QUANTILE_ACCURACY})"
                for signal in ANOMALY_SIGNALS.values()
            )
        )
        .first()
    )

    def z_score_sql(name: str) -> str:
        q1, median, q3 = dict(zip(ANOMALY_SIGNALS, quartiles))[name] or (0.0, 0.0, 0.0)
        return f"({ANOMALY_SIGNALS[name]} - {as_sql(median)}) / {as_sql(max((q3 - q1) / IQR_PER_STDDEV, MIN_SPREAD))}"

    scored = stops.selectExpr(
        "*",
        f"abs({z_score_sql('price')}) AS price_score",
        f"greatest({z_score_sql('volume')}, 0) AS volume_score",
        f"greatest({z_score_sql('mileage')}, 0) AS mileage_score",
    ).selectExpr(
        "*", "greatest(price_score, volume_score, mileage_score) AS anomaly_score"
    )
    return scored.selectExpr(
        "*",
        f"anomaly_score >= {as_sql(threshold)} AS is_suspect",
        f"""CASE
            WHEN anomaly_score < {as_sql(threshold)} THEN NULL
            WHEN anomaly_score = mileage_score THEN 'too_much_fuel_for_trip'
            WHEN anomaly_score = volume_score THEN 'fill_too_large'
            WHEN price_per_gallon > expected_price THEN 'price_too_high'
            ELSE 'price_too_low'
        END AS reason""",
    )


def _with_expected_price(fuel_stops: DataFrame) -> DataFrame:
    """Add `expected_price`: the fleet-wide monthly median price adjusted by the station's typical markup."""
    base_cols = ["fuel_id", "load_id", "stop_date", "location", "gallons", "total_cost"]
    stops = fuel_stops.select(
        *base_cols,
        safe_divide("total_cost", "gallons").alias("price_per_gallon"),
        format_month("stop_date").alias("month"),
    )
    median_price = expr(
        f"percentile_approx(price_per_gallon, 0.5, {QUANTILE_ACCURACY}) AS usual"
    )
    stops = lookup_join(
        stops,
        stage(coalesce_for_sketching(stops).groupBy("month").agg(median_price)),
        ["month"],
    )

    markup = f"sum({clamp_sql('ln(price_per_gallon / usual)', -MAX_MARKUP, MAX_MARKUP)}) / (count(*) + {PRIOR_STOPS})"
    station_markups = (
        stops.filter("location IS NOT NULL")
        .groupBy("location")
        .agg(expr(f"{markup} AS markup"))
    )
    return lookup_join(stops, stage(station_markups), ["location"], "left").selectExpr(
        *base_cols,
        "price_per_gallon",
        "usual * exp(coalesce(markup, 0)) AS expected_price",
    )


def _with_trip_mpg(
    stops: DataFrame, loads: DataFrame, fuel_stops: DataFrame
) -> DataFrame:
    gallons_per_load = fuel_stops.groupBy("load_id").agg(
        F.sum("gallons").alias("bought")
    )
    non_overhead_loads = loads.filter(f"NOT ({IS_OVERHEAD_LOAD})")
    trip_mpg = gallons_per_load.join(non_overhead_loads, "load_id").select(
        "load_id", safe_divide("total_miles", "bought").alias("trip_mpg")
    )
    return lookup_join(stops, stage(trip_mpg), ["load_id"], "left")
