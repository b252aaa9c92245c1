"""Check the physical plan properties that determine whether queries scale to large tables."""

import re

import pytest

from haulbook.cli import discover_queries

QUERIES = discover_queries()


def get_physical_plan(spark, data_dir, query_name) -> str:
    return (
        QUERIES[query_name](spark, data_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("clean_blanks", 0),
        ("coerce_types", 0),
        ("monthly_expenses", 1),
        ("export_header_check", 1),
        ("ingest_tabs", 1),
        ("load_profitability", 2),
        ("load_profitability_fanout", 2),
        ("bottom_trips", 2),
        ("reload_diff", 2),
        ("route_performance", 3),
        ("toll_heavy_lanes", 3),
    ],
)
def test_plan_has_no_extra_shuffles_forced_broadcasts_or_python_udfs(
    spark, small_dir, without_broadcasts, name, shuffles
):
    plan = get_physical_plan(spark, small_dir, name)
    assert plan.count("Exchange ") == shuffles
    assert not re.search("Broadcast|Cartesian|Python|rangepartitioning", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, large_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    assert "notes" not in get_physical_plan(spark, large_dir, "load_profitability")
    assert "gallons" not in get_physical_plan(spark, large_dir, "bottom_trips")
    assert "EqualTo(category,Toll)" in get_physical_plan(
        spark, large_dir, "toll_heavy_lanes"
    )
    assert re.search(
        r"PushedFilters: \[.*(In|EqualTo)\(load_id",
        get_physical_plan(spark, large_dir, "trip_drilldown"),
    )


def test_each_cell_is_parsed_once_per_scan(spark, small_dir):
    assert (
        get_physical_plan(spark, small_dir, "reload_diff").count("as decimal(10,2))")
        == 1
    )


def test_assign_ids_reads_staged_rows_without_reparsing_sheet(spark, small_dir):
    assert "load_sheet" not in get_physical_plan(spark, small_dir, "assign_ids")
