"""Test that jobs are safe to run on a cluster: query plans without bottlenecks, and fallbacks for oversized groups."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, nullif, when

from herdstats.jobs import discover_jobs
from herdstats.operators import distribution
from herdstats.sources import workspace
from tests.support import assert_rows_equal, defined, explain_plan, rows

JOBS = discover_jobs()


@pytest.fixture
def small_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles span several partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_distributed_row_number_matches_window_function(spark, small_tasks):
    key = when(col("id") < 3000, 0).otherwise(nullif(col("id") % 50, lit(7)))
    df = spark.range(5000).select(
        "id", key.alias("key"), nullif(F.hash("id") % 9, lit(3)).alias("value")
    )
    args = df, ["key"], [desc("value"), "id"]
    actual, expected = (
        distribution.with_row_number(*args, max_rows, counted="value")
        for max_rows in (None, 5000)
    )
    assert rows(actual) == rows(expected)


@pytest.mark.parametrize(
    "name",
    [
        "convert_legacy_sheets",
        "encounter_matrix",
        "summarize_draws",
        "summarize_population",
        "decline_risk",
    ],
)
def test_oversized_group_fallback_matches_sql_definition(
    spark, awkward, small_tasks, monkeypatch, name
):
    monkeypatch.setattr(distribution, "MAX_WINDOW_ROWS", 1)
    assert_rows_equal(JOBS[name](spark, awkward), defined(awkward, name))


def test_collar_checks_scan_uses_column_pruning_and_predicate_pushdown(spark, tiny):
    plan = explain_plan(JOBS["observed_annual_rates"](spark, tiny))
    assert plan.count("collar_checks.parquet") == 1
    assert "struct<check_id:bigint,animal_id:bigint,checked_on:date,status:int>" in plan
    assert "In(status, [0,1,2,3])" in plan


def test_jobs_write_under_session_checkpoint_dir(spark, tiny):
    checkpoint_dir = workspace.get_checkpoint_folder(spark)
    assert spark.conf.get("spark.checkpoint.dir", checkpoint_dir) == checkpoint_dir
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in JOBS["harvest_totals"](spark, tiny).inputFiles()
    )


def test_table_overwrite_backs_up_existing_files(spark, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "notes.txt").write_text("keep me")
    assert rows(workspace.write_table(spark.range(2), str(tmp_path / "table"))) == [
        (0,),
        (1,),
    ]
    assert [file.read_text() for file in tmp_path.glob("_replaced/*/notes.txt")] == [
        "keep me"
    ]
