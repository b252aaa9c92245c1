import pytest

from haulbook.cli import main
from haulbook.sources.store import TableStore
from tests.build import (
    append_parquet_files,
    expense,
    expense_row,
    fuel,
    fuel_row,
    load,
    load_row,
)
from tests.compare import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `@name` to a path under `tmp_path` and returns stdout and stderr."""
    append_parquet_files(
        tmp_path / "input",
        load_sheet=[
            load_row(2),
            load_row(3, dropoff="Elm, EE"),
            load_row(4, miles="0"),
        ],
        fuel_sheet=[fuel_row(2), fuel_row(3)],
        expense_sheet=[expense_row(2, amount="450")],
        loads=[load(10)],
        fuel_stops=[fuel(1, 10)],
        expenses=[expense(1, 10, on="2025-01-01")],
    )

    def run_command(command: str, status: int = 0) -> str:
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
            == status
        )
        return "".join(capsys.readouterr())

    return run_command


def test_pipeline_end_to_end(spark, tmp_path, run):
    assert "LOADS.total_miles: range" in run(
        "reload --input @input --warehouse @warehouse --strict", status=1
    )
    output = run(
        "run --input @input --warehouse @warehouse --output @reports --legacy-costs"
    )
    assert (
        "quarantine: 1 rows" in output
        and "it paid $1000.00 and cost $1100.00" in output
    )
    assert "trip_comparison_summary: " in run("tables @reports")

    run("query bottom_trips --input @warehouse --save-to @answers")
    assert collect_sorted_rows(
        TableStore(spark, tmp_path / "answers").read("bottom_trips")
    ) == [(1, 1, 350), (2, 2, 1000)]


def test_import_merge_and_refresh(run):
    run("import --input @input --warehouse @warehouse")
    assert "by_month: 2 rows" in run(
        "refresh-months --input @input --warehouse @warehouse --output @reports"
    )
    merge_output = run("merge --input @input --warehouse @warehouse").splitlines()
    assert {
        "loads: 2 rows",
        "fuel_stops: 2 rows",
        "expenses: 2 rows",
        "loads_held_back: 1 rows",
    } <= set(merge_output)
    assert run("compact expenses --warehouse @warehouse") == "expenses: 1 file(s)\n"
    assert "dashboard_cube: " in run(
        "dashboard --warehouse @warehouse --output @reports"
    )


def test_check_keys(tmp_path, run):
    append_parquet_files(tmp_path / "input", expenses=[expense(2, 404)])
    assert "unknown_load" in run("check-keys --warehouse @input")


def test_jdbc_round_trip(tmp_path, run, configure):
    configure("spark.haulbook.jdbc.url", f"jdbc:derby:{tmp_path}/database;create=true")
    run("to-database --warehouse @input")
    assert "fuel_stops: 1 rows" in run("from-database --warehouse @copy")


def test_sql_runtime_error_reports_file_name(tmp_path, run):
    (tmp_path / "share.sql").write_text(
        "SELECT sum(revenue) / int(:parts) AS share FROM loads"
    )
    assert "250.0" in run("sql @share.sql --warehouse @input --param parts=4")
    assert "share.sql" in run(
        "sql @share.sql --warehouse @input --param parts=0", status=1
    )


def test_stream(run):
    assert "monthly_expenses: 1 rows" in run(
        "stream monthly_expenses --input @input --output @live"
    )
    assert "no expenses.parquet" in run(
        "stream monthly_expenses --input @nowhere --output @live", status=1
    )
