"""Test conversion of CSV sheet folders using synthetic sheets and hand-calculated expected records."""

import csv
from pathlib import Path

import pytest

from herdstats.operators import sheets
from herdstats.operators.records import LEGACY_COLUMNS, V2_COLUMNS, CausePatterns
from herdstats.plans.sheets import (
    check_sheet_files,
    convert_folder,
    read_folder,
    read_sheets,
    sheets_to_annual_rates,
)
from tests.support import assert_rows_equal, rows, table, write_tables

SHEET = """\
Animal_ID,Freq,Unit,CaptureDate,COD,1/15/2015,2/15/2015,3/15/2015,4/15/2015
d1,150.1,east,1/3/2015,,10,10,10,10
d2,150.2,east,1/4/2015,Harvest,10,0,11,0
d3,150.3,west,2/2/2015,Other,0,11,0,0
d4,150.4,west,1/5/2015,,0,0,0,0
d5,150.5,west,1/6/2015,Censored,10,10,0,0
d6,150.6,east,1/7/2015,Predation,10,11,0,0
d7,150.7,east,1/8/2015,Weather,10,11,0,0
d8,150.8,west,1/9/2015,,10,11,0,0
"""
V2_SHEET = "Latitude,Longitude," + SHEET.replace("\nd", "\n44.0,-103.0,d")
COHORT = ("Mule Deer", "adult", "f")


def write_sheet_folder(root: Path, **files: str) -> str:
    root.mkdir(parents=True)
    for name, text in files.items():
        (root / f"{name}.csv").write_text(text)
    return str(root)


def read_saved_lines(output_dir: Path) -> list[dict]:
    part_files = sorted((output_dir / "records").glob("*.csv"))
    return [
        line
        for part_file in part_files
        for line in csv.DictReader(part_file.read_text().splitlines())
    ]


def test_legacy_records(spark, tmp_path):
    records = convert_folder(
        spark, write_sheet_folder(tmp_path / "in", sheet=SHEET), "legacy", *COHORT
    )
    final_records = records.filter("collectiontype = 'Deer Mortality'")
    assert rows(
        final_records,
        "id",
        "seq",
        "date",
        "status",
        "dead",
        "censored",
        "cause_of_death",
    ) == [
        ("d1", 4, "04/15/2015", 1, False, True, None),
        ("d2", 2, "03/15/2015", 2, True, False, "harvest"),
        ("d3", 2, "02/15/2015", 3, True, False, "other"),
        ("d5", 2, "02/15/2015", 1, True, False, "censored"),
        ("d6", 2, "02/15/2015", 0, True, False, "predation"),
        ("d7", 2, "02/15/2015", 3, True, False, "weather"),
        ("d8", 2, "02/15/2015", 0, False, True, None),
    ]
    duplicated_rows = rows(
        records.filter("id = 'd3' AND seq = 1"),
        "date",
        "status",
        "collectiontype",
        "frequency2",
    )
    assert duplicated_rows == [("02/15/2015", 0, "Deer Capture", "150.3 ( d3 )")]


def test_v2_records(spark, tmp_path):
    records = convert_folder(
        spark, write_sheet_folder(tmp_path / "in", sheet=V2_SHEET), "v2", *COHORT
    )
    assert records.count() == 23
    assert rows(
        records.filter("id IN ('d3', 'd5')"),
        "id",
        "seq",
        "date1",
        "status",
        "fate",
        "dead",
        "latitude",
    ) == [
        ("d3", 1, "2/2/2015", 1, "other", None, 44.0),
        ("d3", 2, "2/2/2015", 1, None, None, None),
        ("d3", 3, "02/15/2015", 3, "other", True, None),
        ("d5", 1, "1/6/2015", 1, "censored", None, 44.0),
        ("d5", 2, "01/15/2015", 1, None, None, None),
        ("d5", 3, "02/15/2015", 1, "Alive", False, None),
    ]


def test_mixed_layout_parses_header_per_file(spark, tmp_path):
    id_columns = "Animal_ID,Freq,Unit,CaptureDate,COD,Latitude,Longitude,Gender"
    folder = write_sheet_folder(
        tmp_path / "in",
        a=f"{id_columns},11/15/2014,12/15/2014\ne1,1,east,11/1/2014,,,,f,10,10\ne2,2,west,11/2/2014,,,,m,10,0\n",
        b=f"12/15/2014,1/15/2015,{id_columns}\n10,11,e1,1,east,11/1/2014,Harvest,,,f\n10,10,e2,2,west,11/2/2014,,,,m\n",
    )
    records = convert_folder(
        spark, folder, "mixed", "Mule Deer", "adult", sex_column="Gender"
    )
    assert rows(records, "id", "seq", "sex", "date1", "status", "fate") == [
        ("e1", 1, "f", "11/1/2014", 1, None),
        ("e1", 2, "f", "11/15/2014", 1, None),
        ("e1", 3, "f", "12/15/2014", 1, None),
        ("e1", 4, "f", "01/15/2015", 2, "harvest"),
        ("e2", 1, "m", "11/2/2014", 1, None),
        ("e2", 2, "m", "11/15/2014", 1, None),
        ("e2", 3, "m", "01/15/2015", 1, "Alive"),
    ]


def test_cause_patterns_can_be_narrowed(spark, tmp_path):
    folder = write_sheet_folder(tmp_path / "in", sheet=SHEET)
    records = convert_folder(
        spark, folder, "legacy", *COHORT, patterns=CausePatterns(other="other")
    )
    assert rows(records.filter("status = 3"), "id") == [("d3",)]


@pytest.mark.parametrize(
    "layout, text, columns",
    [("legacy", SHEET, LEGACY_COLUMNS), ("v2", V2_SHEET, V2_COLUMNS)],
)
def test_overwrites_output_with_sorted_records_and_reports(
    spark, tmp_path, layout, text, columns
):
    text = text.replace("Predation", '" fence, ""old"" wire"')
    folder = write_sheet_folder(
        tmp_path / "in", sheet=text, stock="Serial,Shelf\n1,2\n"
    )
    output_dir = tmp_path / "out"
    convert_folder(spark, folder, layout, "Elk", "yoy", "m", str(output_dir))
    records = convert_folder(spark, folder, layout, *COHORT, str(output_dir))
    lines = read_saved_lines(output_dir)
    assert (
        list(lines[0]) == columns and len(columns) == {"legacy": 28, "v2": 27}[layout]
    )
    actual = [(line.get("Id") or line["ID"], line["CollectionType"]) for line in lines]
    assert actual == [
        (tag, collection_type)
        for tag, _, collection_type in rows(records, "id", "seq", "collectiontype")
    ]
    assert {(line["Species"], line["Weight"]) for line in lines} == {
        ("Mule Deer", "NA")
    }
    assert {line["Dead"] for line in lines} == {"TRUE", "FALSE", "NA"}
    assert any(' fence, "old" wire' in line.values() for line in lines)
    assert rows(spark.read.parquet(f"{output_dir}/dropped_animals"), "animal_tag") == [
        ("d4",)
    ]
    assert rows(
        spark.read.parquet(f"{output_dir}/rejected_files"), "file_name", "verdict"
    ) == [("stock.csv", "bad_header")]


@pytest.mark.parametrize(
    "path, output", [("in", "in"), ("in", "in/deeper/out"), ("*", "out"), ("*", ".")]
)
def test_rejects_output_path_inside_input_path(spark, tmp_path, path, output):
    write_sheet_folder(tmp_path / "in", sheet=SHEET)
    with pytest.raises(ValueError, match="outside"):
        convert_folder(
            spark, str(tmp_path / path), "legacy", *COHORT, str(tmp_path / output)
        )
    assert [file.name for file in tmp_path.rglob("*")] == ["in", "sheet.csv"]


@pytest.mark.parametrize(
    "path, files",
    [
        ("a [1]", ["one.csv", "two.csv"]),
        ("a [1]/one", ["one.csv"]),
        ("a [1]/two.csv", ["two.csv"]),
        ("*/t*.csv", ["two.csv"]),
        ("*", ["four.csv", "one.csv", "two.csv"]),
    ],
)
def test_reads_folder_file_or_glob_non_recursively(spark, tmp_path, path, files):
    write_sheet_folder(tmp_path / "a [1]", one=SHEET, two=SHEET)
    write_sheet_folder(tmp_path / "a [1]" / "year=2014", three=SHEET)
    write_sheet_folder(tmp_path / "b", four=SHEET)
    lines = sheets.sheet_lines(read_folder(spark, str(tmp_path / path), "legacy"))
    assert rows(lines.groupBy("file_name").count()) == [(name, 8) for name in files]


def test_files_spark_ignores_by_default_are_converted_or_rejected(spark, tmp_path):
    folder = write_sheet_folder(
        tmp_path / "in é%20",
        plain=SHEET,
        _late=SHEET.replace("\nd", "\nlate"),
        empty="",
    )
    (Path(folder) / "more.csv._COPYING_").write_text(SHEET.replace("\nd", "\nmore"))
    records = convert_folder(spark, folder, "legacy", *COHORT, str(tmp_path / "out"))
    assert rows(records.groupBy(records.id.substr(1, 1)).count()) == [
        ("d", 16),
        ("l", 16),
        ("m", 16),
    ]
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected_files"))
    assert rows(rejected, "file_name", "verdict") == [("empty.csv", "empty")]
    assert records.select("folder").distinct().count() == 1
    assert rows(read_folder(spark, f"{folder}/_late", "legacy"), "file_name") == [
        ("_late.csv",)
    ]


def test_reads_uploads_regardless_of_file_name(spark, tmp_path):
    names = ("_late.csv", ".csv", "late.csv._COPYING_", "../x.csv")
    uploads = [
        (i - 1, name, name, "legacy", *COHORT, None, SHEET)
        for i, name in enumerate(names)
    ]
    lines = read_sheets(spark, write_tables(tmp_path, collar_sheets=uploads))
    assert rows(lines.groupBy("file_name").count()) == [
        (name, 8) for name in sorted(names)
    ]


def test_rejects_missing_path_or_unknown_layout(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_folder(spark, str(tmp_path / "absent"), "legacy")
    with pytest.raises(ValueError, match="layout"):
        read_folder(spark, str(tmp_path), "v3")


@pytest.mark.parametrize(
    "job, report", [(read_sheets, "rejected_files"), (check_sheet_files, "quarantine")]
)
def test_invalid_archived_files_are_quarantined(spark, awkward, tmp_path, job, report):
    job(spark, awkward, str(tmp_path / "out"))
    rejected = table(awkward, "check_sheet_files").query("verdict != 'ok'")
    actual = spark.read.parquet(str(tmp_path / "out" / report)).select(
        "file_id", "verdict"
    )
    assert_rows_equal(actual, list(zip(rejected.file_id, rejected.verdict)))
    assert [entry.name for entry in tmp_path.iterdir()] == ["out"]


def test_sheets_to_annual_rates_accounts_for_every_animal(spark, tiny, tmp_path):
    sheets_to_annual_rates(spark, tiny, str(tmp_path))
    all_animals, included, excluded = (
        set(rows(spark.read.parquet(str(tmp_path / name)), *sheets.ANIMAL))
        for name in ("records", "histories", "left_out_animals")
    )
    assert (
        included
        and excluded
        and not included & excluded
        and included | excluded == all_animals
    )
