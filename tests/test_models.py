"""Evaluate the models on holdout data and check for target leakage."""

import math
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from haulbook.models import queries
from haulbook.models.budget import YEARLY_DECAY, forecast_spend
from haulbook.models.categories import fit_category_model
from haulbook.models.fuel_anomalies import score_fuel_anomalies
from haulbook.models.pricing import fit_per_mile_model
from haulbook.models.segments import cluster_lanes
from haulbook.reports.duckdb_sql import FIGURES
from haulbook.reports.profit import IS_OVERHEAD_LOAD, compute_load_metrics
from haulbook.sources.tables import read_books
from tests import brute_force
from tests.build import (
    books,
    day,
    append_parquet_files,
    expense,
    create_df,
    fuel,
    load,
    money,
)
from tests.compare import assert_same_rows, collect_sorted_rows, fetch_sql_rows
from tests.odd_data import generate_edge_case_tables

BEFORE_CUTOFF_FILTER = f"load_date < '{queries.TRAINING_CUTOFF}'"
PREDICTION_QUERIES = [
    queries.trip_cost_model,
    queries.rate_quote_model,
    queries.loss_risk_model,
    queries.monthly_spend_forecast,
]


@pytest.fixture(params=["medium_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def mean_absolute_error(rows):
    return fmean(abs(float(actual) - predicted) for *_, actual, predicted in rows)


def test_cost_model_beats_median_baseline(spark, data_dir):
    baseline_expr = (
        f"(SELECT median(total_cost) FROM figures WHERE {BEFORE_CUTOFF_FILTER})::DOUBLE"
    )
    baseline = fetch_sql_rows(
        data_dir,
        f"WITH {FIGURES} SELECT load_id, total_cost, {baseline_expr} FROM figures WHERE NOT {BEFORE_CUTOFF_FILTER}",
    )
    predictions = collect_sorted_rows(queries.trip_cost_model(spark, data_dir))
    assert_same_rows([row[:2] for row in predictions], [row[:2] for row in baseline])
    assert mean_absolute_error(predictions) < 0.7 * mean_absolute_error(baseline)


def test_quote_model_beats_median_rate_baseline(spark, data_dir):
    baseline_expr = f"total_miles * (SELECT median(revenue::DOUBLE / total_miles) FROM loads WHERE {BEFORE_CUTOFF_FILTER})"
    baseline = fetch_sql_rows(
        data_dir,
        f"SELECT load_id, revenue, {baseline_expr} FROM loads WHERE NOT {BEFORE_CUTOFF_FILTER}",
    )
    predictions = collect_sorted_rows(queries.rate_quote_model(spark, data_dir))
    assert_same_rows([row[:2] for row in predictions], [row[:2] for row in baseline])
    assert mean_absolute_error(predictions) < 0.6 * mean_absolute_error(baseline)


def test_loss_risk_model_meets_auc_threshold_and_is_calibrated(spark, large_dir):
    predictions = collect_sorted_rows(
        queries.loss_risk_model(spark, large_dir), "is_loss", "loss_probability"
    )
    assert brute_force.roc_auc(predictions) >= 0.7
    assert fmean(probability for _, probability in predictions) == pytest.approx(
        fmean(is_loss for is_loss, _ in predictions), abs=0.01
    )


def test_category_model_meets_accuracy_threshold(spark, data_dir):
    predictions = collect_sorted_rows(queries.expense_category_model(spark, data_dir))
    assert fmean(label == predicted for _, label, predicted in predictions) > 0.85


def test_category_model_ignores_case_and_handles_null_and_unseen_text(spark):
    labeled_items = [
        ("Food ", "lunch"),
        ("FOOD", "late lunch"),
        ("food", "coffee"),
        ("Péage", "Straße"),
        ("péage", "bridge"),
    ]
    train_rows = [
        expense(expense_id, 1, category=category, item=item)
        for expense_id, (category, item) in enumerate(labeled_items)
    ]
    test_items = ["straße", "STRASSE", "LUNCH", None, "never seen"]
    test_df = create_df(
        spark,
        "expenses",
        [
            expense(expense_id, 1, item=item)
            for expense_id, item in enumerate(test_items)
        ],
    )
    scored_df = fit_category_model(create_df(spark, "expenses", train_rows)).predict(
        test_df, "suggested"
    )
    predicted_labels = [
        label for _, label in collect_sorted_rows(scored_df, "expense_id", "suggested")
    ]
    assert predicted_labels == ["péage", "péage", "food", "food", "food"]


def test_forecast_is_close_to_actual_spend(spark, large_dir):
    forecasts = collect_sorted_rows(queries.monthly_spend_forecast(spark, large_dir))
    actual_spend_sql = """SELECT category, month, sum(if(strftime(expense_date, '%Y-%m') = month, amount, 0))
        FROM (SELECT *, unnest(['2025-10', '2025-11', '2025-12']) AS month FROM expenses)
        GROUP BY 1, 2 HAVING min(expense_date) < '2025-10-01'"""
    assert_same_rows(
        [row[:3] for row in forecasts], fetch_sql_rows(large_dir, actual_spend_sql)
    )
    assert mean_absolute_error(forecasts) < 0.15 * fmean(row[2] for row in forecasts)


def test_forecast_with_short_history_treats_missing_months_as_zero(spark):
    rows = [
        expense(1, 1, 90, on="2025-07-04"),
        expense(2, 1, 5, on="2025-10-04"),
        expense(3, 1, 5, "New", "2025-10-04"),
    ]
    forecast_df = forecast_spend(
        create_df(spark, "expenses", rows), day("2025-10-01"), months=2
    )
    expected_forecast = 90 / sum(
        YEARLY_DECAY ** (-month_offset / 12) for month_offset in range(3)
    )
    assert_same_rows(
        forecast_df,
        [
            ("Food", "2025-10", 5, expected_forecast),
            ("Food", "2025-11", 0, expected_forecast),
        ],
    )


def test_oldest_month_affects_forecast(spark):
    def run_forecast(first_amount):
        months = [f"{2023 + n // 12}-{n % 12 + 1:02d}-15" for n in range(33)]
        rows = [
            expense(n, 1, 100 if n else first_amount, on=month)
            for n, month in enumerate(months)
        ]
        return (
            forecast_spend(
                create_df(spark, "expenses", rows), day("2025-10-01"), months=4
            )
            .orderBy("month")
            .collect()
        )

    assert [row.forecast_spent for row in run_forecast(100)] == pytest.approx([100] * 4)
    assert run_forecast(10_000)[-1].forecast_spent > 1000


def test_oldest_sample_expenses_affect_quarterly_forecast(spark, medium_dir):
    expenses_df = read_books(spark, medium_dir).expenses
    inflated_df = expenses_df.withColumn(
        "amount", expr("amount * if(expense_date < '2023-02-01', 100, 1)")
    )
    baseline, perturbed = (
        collect_sorted_rows(forecast_spend(df, queries.BUDGET_START))
        for df in (expenses_df, inflated_df)
    )
    assert [row[-1] for row in baseline] != pytest.approx(
        [row[-1] for row in perturbed], rel=0.01
    )


def test_category_model_predicts_rare_label(spark, large_dir):
    rare_label_df = create_df(
        spark,
        "expenses",
        [expense(-n, 1, 40, "Kennel", item="dog boarding fee") for n in range(50)],
    )
    model = fit_category_model(
        read_books(spark, large_dir).expenses.union(rare_label_df)
    )
    assert set(
        collect_sorted_rows(model.predict(rare_label_df, "suggested"), "suggested")
    ) == {("kennel",)}


def test_non_positive_revenue_lowers_quote(spark):
    def predict_quote(revenues):
        loads_df = create_df(
            spark,
            "loads",
            [load(load_id, revenue) for load_id, revenue in enumerate(revenues)],
        )
        return (
            fit_per_mile_model(loads_df, "revenue")
            .predict(loads_df, "quote")
            .first()
            .quote
        )

    assert (
        predict_quote([290, 300, 310])
        > predict_quote([290, 300, 310, 0])
        > predict_quote([290, 300, 310, -50])
        > 0
    )


def test_lane_clusters_are_compact_and_converged(spark, data_dir):
    lanes = collect_sorted_rows(queries.lane_segments(spark, data_dir))
    features_sql = f"""WITH {FIGURES} SELECT pickup_location, dropoff_location, avg(total_miles),
            avg(revenue::DOUBLE / total_miles), avg(cost_per_mile), avg(coalesce(wait_time_hours, 0)::DOUBLE)
        FROM figures GROUP BY 1, 2 HAVING count(pickup_location || dropoff_location) >= 5"""
    assert_same_rows(
        [row[:-1] for row in lanes], fetch_sql_rows(data_dir, features_sql)
    )

    points, segments = np.array([row[2:6] for row in lanes]), np.array(
        [row[6] for row in lanes]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(6))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize(
    "miles, segments",
    [([100], 1), ([100, 100, 200, 300], 3), ([1, 2, 3, 4, 900, 10**6, 10**9], 6)],
)
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, miles, segments):
    loads = [
        load(5 * lane + trip, miles=distance, pickup=str(lane))
        for lane, distance in enumerate(miles)
        for trip in range(5)
    ]
    assignments = collect_sorted_rows(
        cluster_lanes(compute_load_metrics(books(spark, loads))), "segment"
    )
    assert len(assignments) == len(miles) and len(set(assignments)) == segments


def test_detects_injected_fuel_anomalies_with_few_false_positives(spark, medium_dir):
    tables = read_books(spark, medium_dir)
    # Synthetic purchases, each on a separate load: (miles, cost, gallons, expected reason).
    cases = [
        (450, 2700, 70, "price_too_high"),
        (450, 27, 70, "price_too_low"),
        (6000, 3500, 900, "fill_too_large"),
        (40, 270, 70, "too_much_fuel_for_trip"),
        (450, 270, 70, None),
    ]
    loads_df = create_df(
        spark,
        "loads",
        [load(-i, miles=case[0]) for i, case in enumerate(cases, start=1)],
    )
    stops_df = create_df(
        spark,
        "fuel_stops",
        [fuel(-i, -i, *case[1:3]) for i, case in enumerate(cases, start=1)],
    )
    scored_df = score_fuel_anomalies(
        tables.loads.union(loads_df), tables.fuel_stops.union(stops_df)
    )
    reasons = dict(collect_sorted_rows(scored_df, "fuel_id", "reason"))
    assert [reasons[-i] for i in range(1, 6)] == [case[3] for case in cases]
    assert len(reasons) == tables.fuel_stops.count() + len(cases)
    assert scored_df.agg(avg(col("is_suspect").cast("int"))).first()[0] < 0.05


def test_overhead_load_stops_are_checked_for_price_but_not_mileage(spark, medium_dir):
    tables = read_books(spark, medium_dir)
    overhead_load_id = tables.loads.filter(IS_OVERHEAD_LOAD).first().load_id
    # A synthetic purchase at ten times the typical price.
    stops_df = tables.fuel_stops.union(
        create_df(spark, "fuel_stops", [fuel(-1, overhead_load_id, 2700, 70)])
    )
    scored_df = score_fuel_anomalies(tables.loads, stops_df).filter(
        col("load_id") == overhead_load_id
    )
    injected_reason, *other_reasons = (
        reason for _, reason in collect_sorted_rows(scored_df, "fuel_id", "reason")
    )
    assert (
        injected_reason == "price_too_high"
        and len(other_reasons) > 20
        and other_reasons.count(None) > 0.9 * len(other_reasons)
    )


@pytest.mark.parametrize("query", PREDICTION_QUERIES)
def test_predictions_are_finite_for_edge_case_and_minimal_data(
    spark, odd_dir, tmp_path, query
):
    holdout_load = load(2, 1, 2**31 - 1, "9999-12-31", None, "Unseen", None)
    minimal_dir = append_parquet_files(
        tmp_path,
        loads=[load(1), holdout_load],
        fuel_stops=[fuel(1, 1)],
        expenses=[expense(1, 1)],
    )
    for input_dir in (odd_dir, minimal_dir):
        predictions = [row[-1] for row in query(spark, input_dir).collect()]
        assert predictions and all(
            math.isfinite(value) and value >= 0 for value in predictions
        )


@pytest.mark.parametrize(
    "query, table, position, value",
    [
        (queries.trip_cost_model, "fuel_stops", 4, money(7777)),
        (queries.loss_risk_model, "fuel_stops", 4, money(7777)),
        (queries.rate_quote_model, "loads", 5, money(7777)),
        (queries.expense_category_model, "expenses", 3, "Changed"),
        (queries.monthly_spend_forecast, "expenses", 4, money(7777)),
    ],
)
def test_holdout_targets_do_not_leak_into_predictions(
    spark, tmp_path, query, table, position, value
):
    tables = generate_edge_case_tables()
    cutoff = (
        queries.BUDGET_START
        if query is queries.monthly_spend_forecast
        else queries.TRAINING_CUTOFF
    )
    holdout_load_ids = {row[0] for row in tables["loads"] if row[1] >= cutoff}
    is_holdout = {
        "loads": lambda row: row[0] in holdout_load_ids,
        "fuel_stops": lambda row: row[1] in holdout_load_ids,
        "expenses": lambda row: row[2] >= cutoff,
    }[table]
    modified_rows = [
        (*row[:position], value, *row[position + 1 :]) if is_holdout(row) else row
        for row in tables[table]
    ]
    baseline = collect_sorted_rows(
        query(spark, append_parquet_files(tmp_path / "plain", **tables))
    )
    perturbed = collect_sorted_rows(
        query(
            spark,
            append_parquet_files(
                tmp_path / "changed", **tables | {table: modified_rows}
            ),
        )
    )
    assert [row[-2] for row in baseline] != [row[-2] for row in perturbed]
    assert_same_rows(
        [(*row[:-2], row[-1]) for row in baseline],
        [(*row[:-2], row[-1]) for row in perturbed],
    )
