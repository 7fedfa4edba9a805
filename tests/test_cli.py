import inspect

import pandas as pd
import pytest

from herdstats import cli
from herdstats.jobs import discover_jobs
from tests.test_sheet_folders import SHEET, write_sheet_folder, read_saved_lines


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_every_job_is_listed_and_every_parameter_has_an_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    for name, job in discover_jobs().items():
        assert name in help_text and set(inspect.signature(job).parameters) <= {
            "spark",
            *cli.OPTIONS,
        }


def test_job_accepts_options_and_writes_result(tiny, tmp_path):
    options = ["--percentages", "10", "20", "--years-ahead", "1"]
    cli.main(
        [
            "harvest_scenarios",
            "--data-dir",
            tiny,
            "--output-dir",
            str(tmp_path),
            *options,
        ]
    )
    result = pd.read_parquet(tmp_path / "result")
    assert (
        set(result.harvest_pct) == {10, 20}
        and len(result) == 2 * result.dau_id.nunique()
    )


def test_converts_sheet_folder(tmp_path):
    folder = write_sheet_folder(tmp_path / "in", sheet=SHEET)
    cohort_args = [
        "--layout",
        "legacy",
        "--species",
        "Mule Deer",
        "--age-class",
        "adult",
        "--sex",
        "f",
    ]
    cli.main(
        [
            "convert_folder",
            "--path",
            folder,
            "--output-dir",
            str(tmp_path / "out"),
            *cohort_args,
        ]
    )
    assert len(read_saved_lines(tmp_path / "out")) == 16
