"""Test distributed file listing, block-wise sheet reads and streaming file ingestion. All sheets are synthetic."""

import time
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from herdstats.operators import sheets
from herdstats.plans.sheets import (
    LINE_COLUMNS,
    convert_v2_sheets,
    read_folder,
    read_sheets,
)
from herdstats.sources import sheet_files
from herdstats.sources.listing import FileLedger, list_files
from tests.support import rows
from tests.test_sheet_folders import COHORT, SHEET, write_sheet_folder

EDGE_CASE_FILE_NAMES = ("_late.csv", ".hidden.csv", "a b é%20#?.csv", "x[1]{2}*.csv")


@pytest.mark.parametrize(
    "glob, names",
    [
        ("one/*", [*EDGE_CASE_FILE_NAMES, "a.csv", "empty.csv"]),
        ("*/?.csv", ["a.csv", "b.csv", "c.csv"]),
        ("{one,_two}/[!b].{csv,txt}", ["a.csv", "c.csv"]),
        ("*/deeper/*", ["d.csv"]),
        (r"one/x\[1\]\{2\}\*.csv", ["x[1]{2}*.csv"]),
        ("absent/*", []),
    ],
)
def test_glob_matches_edge_case_file_names(spark, tmp_path, glob, names):
    write_sheet_folder(
        tmp_path / "one",
        a="a",
        empty="",
        **{name.removesuffix(".csv"): "odd" for name in EDGE_CASE_FILE_NAMES},
    )
    write_sheet_folder(tmp_path / "one" / "deeper", d="d")
    write_sheet_folder(tmp_path / "_two", b="b", c="c")
    (tmp_path / "one" / ".a.csv.crc").write_text("a checksum")
    files = list_files(spark, f"file:{tmp_path}/{glob}").collect()
    assert sorted(file.file_name for file in files) == sorted(names)
    assert all(
        Path(file.path.removeprefix("file:")).stat().st_size == file.size
        for file in files
    )


def test_driver_py4j_calls_do_not_grow_with_file_count(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda command, *args: calls.append(command) or send(command, *args),
    )

    def count_py4j_calls(n_folders: int) -> int:
        for folder in range(n_folders):
            write_sheet_folder(
                tmp_path / str(n_folders) / str(folder),
                **{f"sheet{i}": SHEET for i in range(20)},
            )
        calls.clear()
        assert (
            read_folder(spark, f"{tmp_path}/{n_folders}/*", "legacy").count()
            == 20 * n_folders
        )
        return sum(command.startswith("c\n") for command in calls)

    assert count_py4j_calls(1) >= count_py4j_calls(50)


@pytest.mark.parametrize("block_bytes", [1, 7, 150])
def test_block_read_matches_whole_file_read(spark, tmp_path, block_bytes):
    header, *lines = SHEET.splitlines()
    contents = {
        "plain": SHEET,
        "late_header": "\r\n\n" * 60 + "\r\n\r\n".join([f"{header}\r", *lines]),
        "long_line": "\n".join([header, f'"{"é," * 200}",1,x,,,10', *lines]),
        "header_only": header,
        "blank": "\n" * 200,
        "empty": "",
        "foreign": "Serial,Shelf\n" * 30,
    }
    pattern = sheet_files.sheet_pattern(
        spark, write_sheet_folder(tmp_path / "in", **contents)
    )
    blocks_df = sheet_files.tag_cohort(
        sheet_files.scan_files(spark, pattern, block_bytes), "legacy", *COHORT
    )
    files_df = (
        blocks_df.drop("csv_text", "rows_before")
        .distinct()
        .join(
            spark.createDataFrame(
                [(f"{name}.csv", text) for name, text in contents.items()],
                ["file_name", "csv_text"],
            ),
            "file_name",
        )
    )
    assert (
        blocks_df.filter("file_name = 'late_header.csv'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )
    assert (
        rows(sheets.sheet_lines(blocks_df), *LINE_COLUMNS)
        == rows(sheets.sheet_lines(files_df), *LINE_COLUMNS)
        != []
    )
    assert rows(sheets.validate_files(blocks_df)) == rows(
        sheets.validate_files(files_df)
    )
    rejected = [
        ("blank.csv", "empty"),
        ("empty.csv", "empty"),
        ("foreign.csv", "bad_header"),
    ]
    assert rows(sheets.rejected_files(blocks_df), "file_name", "verdict") == rejected


def test_ledger_assigns_one_offset_per_file(spark, tmp_path):
    folder = Path(
        write_sheet_folder(tmp_path / "in", **{f"sheet{i}": SHEET for i in range(5)})
    )
    ledger = FileLedger(
        spark, sheet_files.sheet_pattern(spark, str(folder)), tmp_path / "ledger"
    )
    assert (ledger.poll(2), ledger.poll(2)) == (5, 0)
    (folder / "_late.csv").write_text(SHEET)
    (folder / "next.csv._COPYING_").write_text(SHEET[:50])
    assert ledger.poll(2) == 1
    assert rows(ledger.entries(), "offset") == [(offset,) for offset in range(6)]
    assert rows(ledger.entries().filter("offset = 5"), "file_name") == [("_late.csv",)]
    assert rows(ledger.entries().groupBy("_metadata.file_name").count(), "count") == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]
