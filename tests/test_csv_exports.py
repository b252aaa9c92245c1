"""Test reading CSV exports. All file contents, including the malformed ones, are synthetic."""

import csv
import io
import re

import pytest
from haulbook.sources import csv_records
from haulbook.sources.csv_exports import (
    check_export_headers,
    parse_export_cells,
    land_exports,
)
from haulbook.sources.csv_folders import read_csv_workbook
from haulbook.sources.files import FileSystem
from tests.build import create_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.odd_data import TEXTS, generate_edge_case_tables

LOAD_HEADER = "Load Date,Pickup Location,Dropoff Location,Total Miles,Revenue,Is Drop and Hook,Wait Time Hours,Notes\n"
FUEL_HEADER = "Trip,Stop Date,Gallons,Total Cost,Location,Notes\n"


def write_files(folder, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_parsed_cells_match_python_csv_reader(spark):
    exports = generate_edge_case_tables()["tab_exports"] + [
        (99, "FUEL", 'a,b\n"' + 'x"",\n' * 20_000 + '",end')
    ]
    expected = []
    for export_id, tab, content in set(exports):
        header, *records = filter(
            None, csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        )
        for record_no, record in enumerate(records, start=1):
            cells = zip(header, record + [""] * len(header))
            expected += [
                (export_id, tab, record_no, column_no, name, value or None)
                for column_no, (name, value) in enumerate(cells, 1)
            ]
    assert_same_rows(
        parse_export_cells(create_df(spark, "tab_exports", exports)), expected
    )


def test_header_check_reports_missing_and_unexpected_columns(spark):
    invalid_export = (
        1,
        "FUEL",
        '\ufeffNotes,trip,Gallons ,x,x,Stop Date,Total Cost,Location\r\n\r\n"a\nb"\r\n,',
    )
    actual = collect_sorted_rows(
        check_export_headers(
            create_df(
                spark,
                "tab_exports",
                [
                    invalid_export,
                    invalid_export,
                    (2, "FUEL", FUEL_HEADER),
                    (3, "TYRES", ""),
                ],
            )
        )
    )
    assert actual == [
        (1, "FUEL", 2, 2, ["Trip", "Gallons"], ["trip", "Gallons ", "x", "x"], False),
        (2, "FUEL", 1, 0, [], [], True),
        (3, "TYRES", 1, 0, [], [], False),
    ]


@pytest.mark.parametrize("block_bytes", ["128m", "97"])
def test_parsed_records_are_independent_of_split_size(
    spark, tmp_path, configure, block_bytes
):
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    notes = [*TEXTS[1:-1], 'line,"\n\n' * 60, "\n", '"'] * 3
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [f"trip {record_no}", "", "", "", "", note]
        for record_no, note in enumerate(notes, start=1)
    )
    folder = write_files(
        tmp_path / "with space",
        {"fuel.csv": "\ufeff" + FUEL_HEADER + buffer.getvalue()},
    )
    actual = collect_sorted_rows(
        read_csv_workbook(spark, folder).workbook.fuel_sheet,
        "record_no",
        "source_file",
        "trip",
        "notes",
    )
    assert actual == [
        (record_no, "fuel.csv", f"trip {record_no}", note)
        for record_no, note in enumerate(notes, start=1)
    ]


def test_exports_are_partitioned_by_tab_and_read_with_partition_pruning(
    spark, tmp_path
):
    export_ids = [-5, 3, 20, 100, 2**40]
    exports = [
        (export_id, "FUEL", f"{FUEL_HEADER}{export_id}") for export_id in export_ids * 2
    ] + [(7, "LOADS", LOAD_HEADER)]
    land_exports(
        create_df(spark, "tab_exports", exports[::-1]), str(tmp_path / "landing")
    )
    partition_dirs = sorted(
        str(file.parent.relative_to(tmp_path)) for file in tmp_path.rglob("part-*.txt")
    )
    assert partition_dirs == ["landing/tab=FUEL"] * 5 + ["landing/tab=LOADS"]

    sheet = read_csv_workbook(spark, str(tmp_path / "landing")).workbook.fuel_sheet
    assert [
        int(trip) for _, trip in collect_sorted_rows(sheet, "sheet_row", "trip")
    ] == export_ids
    assert re.search(
        r"PartitionFilters: \[[^]]*= FUEL",
        sheet._jdf.queryExecution().executedPlan().toString(),
    )


def test_mounted_output_matches_remote_output_without_sidecar_files(
    spark, tmp_path, monkeypatch
):
    contents = {
        None: "no id",
        -(2**63): "\ufeffa\r\nb",
        -1: "",
        9: None,
        10: "🚚",
        2**63 - 1: "last",
    }
    exports = create_df(
        spark,
        "export_id bigint, tab string, content string",
        [(n, "FUEL", contents[n]) for n in contents],
    )
    mounted_dir = tmp_path / "100% mounted"
    remote_dir = tmp_path / "remote"
    land_exports(exports.union(exports), str(mounted_dir))
    with pytest.raises(FileExistsError):
        land_exports(exports, str(mounted_dir))
    monkeypatch.setattr(FileSystem, "mounted_path", lambda *_: None)
    land_exports(exports, str(remote_dir))

    expected = [f"{content or ''}\n".encode() for content in contents.values()]
    assert [
        file.read_bytes() for file in sorted(mounted_dir.rglob("*")) if file.is_file()
    ] == expected
    assert [file.read_bytes() for file in sorted(remote_dir.rglob("*.txt"))] == expected


def test_small_files_are_scanned_once_by_few_tasks(spark, tmp_path, monkeypatch):
    scan_partition_counts = []
    original_stage = csv_records.stage

    def stage_spy(rows, **kwargs):
        if "FileScan text" in rows._jdf.queryExecution().executedPlan().toString():
            scan_partition_counts.append(
                spark.read.text(folder, recursiveFileLookup=True).rdd.getNumPartitions()
            )
        return original_stage(rows, **kwargs)

    monkeypatch.setattr(csv_records, "stage", stage_spy)
    cores = spark.sparkContext.defaultParallelism
    folder = write_files(
        tmp_path, {f"FUEL/{i}.csv": f"{FUEL_HEADER}{i}" for i in range(80 * cores)}
    )
    assert read_csv_workbook(spark, folder).workbook.fuel_sheet.count() == 80 * cores
    assert len(scan_partition_counts) == 1 and scan_partition_counts[0] <= cores + 1
