"""Test that streams and batch merges match a full recompute regardless of interruptions, reruns or arrival order."""

from datetime import UTC, datetime
from pathlib import Path

import pytest

from herdstats.jobs import discover_jobs
from herdstats.plans.runs import draws_to_estimates
from herdstats.sources import filesystem
from herdstats.streaming import merges, streams
from tests.support import assert_rows_equal, defined, read_tables, rows, write_tables

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if job.__module__ in (merges.__name__, streams.__name__)
}


def fail_at_second_commit(monkeypatch, after_commit: bool) -> None:
    """Inject a failure once the second batch's tables are written, either just before or just after its commit."""
    original_write = filesystem.write_new_file

    def failing_write(spark, path, content):
        is_second_commit = path.endswith("_commits/1.json")
        if after_commit or not is_second_commit:
            original_write(spark, path, content)
        if is_second_commit:
            raise InterruptedError

    monkeypatch.setattr(filesystem, "write_new_file", failing_write)


@pytest.fixture(scope="module")
def so_far(awkward, tmp_path_factory) -> str:
    """Write a snapshot of the ``awkward`` tables as of mid-2021 and return its folder."""

    def is_before_cutoff(row: dict) -> bool:
        arrived_at = row.get("received_at") or row.get("uploaded_at")
        return arrived_at is None or arrived_at < datetime(2021, 7, 1, tzinfo=UTC)

    tables = {
        name: list(filter(is_before_cutoff, table))
        for name, table in read_tables(awkward).items()
    }
    return write_tables(tmp_path_factory.mktemp("so_far"), **tables)


@pytest.mark.parametrize("name", JOBS)
def test_rerun_after_partial_year_matches_full_recompute(
    spark, awkward, so_far, tmp_path, name
):
    assert JOBS[name](spark, so_far, str(tmp_path)).count() > 0
    assert_rows_equal(JOBS[name](spark, awkward, str(tmp_path)), defined(awkward, name))


def test_changed_year_with_same_row_count_is_reloaded(spark, tmp_path):
    for survey_id in (1, 2):
        survey = (
            survey_id,
            1,
            1,
            2020,
            1,
            1,
            1,
            3,
            None,
            datetime(2020, 5, 1, tzinfo=UTC),
        )
        folder = write_tables(tmp_path / str(survey_id), herd_surveys=[survey])
        merged_df = merges.merge_survey_revisions(spark, folder, str(tmp_path / "out"))
    assert rows(merged_df, "survey_id") == [(1,), (2,)]
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("herdstats/temporary-*")
    )


def write_alternate_rows(source: str, name: str, folder, start: int = 0) -> str:
    tables = read_tables(source)
    return write_tables(folder, **tables | {name: tables[name][start::2]})


@pytest.mark.parametrize(
    "name, growing",
    [
        ("merge_sheet_uploads", "collar_sheets"),
        ("stream_sheet_arrivals", "collar_sheets"),
        ("merge_survey_revisions", "herd_surveys"),
    ],
)
def test_merges_rows_arriving_between_runs(spark, awkward, tmp_path, name, growing):
    JOBS[name](
        spark,
        write_alternate_rows(awkward, growing, tmp_path / "half"),
        str(tmp_path / "out"),
    )
    merged_df = JOBS[name](spark, awkward, str(tmp_path / "out")).drop("batch_yr")
    assert_rows_equal(merged_df, defined(awkward, name).select(merged_df.columns))


def test_publishing_runs_is_idempotent_and_order_independent(spark, awkward, tmp_path):
    for start in (1, 0, 1):
        subset_folder = write_alternate_rows(
            awkward, "model_runs", tmp_path / f"runs{start}", start
        )
        published_df = draws_to_estimates(spark, subset_folder, str(tmp_path / "out"))
    assert_rows_equal(published_df, defined(awkward, "draws_to_estimates"))
