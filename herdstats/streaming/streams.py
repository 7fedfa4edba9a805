"""Structured Streaming jobs for incoming collar checks, surveys, harvest reports and sheets.

Field data arrives months late and may be re-sent years later, so these jobs use no watermark and never drop late
rows. Each ``track_`` function accepts a streaming DataFrame from any source. Each ``stream_`` job replays an archived
table through one of them and returns the stored result. Rerunning with the same ``output_dir`` processes only new rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.streaming import StreamingQuery

from herdstats.functions.demography import HARVESTS
from herdstats.operators import checks, harvest, histories, sheets, surveys
from herdstats.operators.surveys import CLASS_COUNTS
from herdstats.sources import sheet_files
from herdstats.sources.batch_store import BatchStore, StoredTable
from herdstats.sources.line_scan import read_file_chunks
from herdstats.sources.listing import FileLedger
from herdstats.sources.tables import Tables
from herdstats.sources.workspace import resolve_output_folder
from herdstats.streaming.runner import batch_size, start_upsert_stream, replay

ANIMAL_STATUS = StoredTable(
    "animal_status",
    "animal_id bigint, first_seen date, last_alive date, died_on date, death_status int, heard_after_death boolean",
    key=("animal_id",),
)
MONTHLY_CHECKS = StoredTable(
    "monthly_checks",
    "unit_code string, yr int, mon int, n_checks bigint, n_alive bigint, n_dead bigint, n_unheard bigint, "
    "n_invalid bigint",
    key=("unit_code", "yr", "mon"),
)
SURVEYS = StoredTable(
    "surveys",
    "survey_id bigint, revision int, dau_id bigint, yr int, young int, female int, male int, classified int, "
    "verdict string",
    key=("survey_id",),
)
COMPOSITION_COUNTS = StoredTable(
    "composition_counts",
    "dau_id bigint, yr int, n_surveys bigint, young bigint, female bigint, male bigint, yf double, mf double",
    key=("dau_id", "yr"),
)
UNIT_HARVEST = StoredTable(
    "unit_harvest",
    "dau_id bigint, yr int, unit_code string, n_reports bigint, "
    + ", ".join(f"{name} bigint" for name in HARVESTS.values()),
    key=("dau_id", "yr", "unit_code"),
)
HARVEST_PROGRESS = StoredTable(
    "harvest_progress",
    "dau_id bigint, yr int, females bigint, males bigint, n_reports bigint, units_missing int, complete boolean",
    key=("dau_id", "yr"),
)
OBSERVATIONS = StoredTable(
    "observations",
    "file_id bigint, row_no int, col_no int, folder string, layout string, animal_tag string, seen_on date, "
    "status int, cause string",
)
REJECTED_FILES = StoredTable(
    "rejected_files", "file_id bigint, folder string, file_name string, verdict string"
)
LEDGER_FOLDER = "_ledger"


def track_animal_status(
    checks_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert ``ANIMAL_STATUS`` from a stream of checks. The streaming state holds one row per animal."""
    return start_upsert_stream(
        checks.animal_status(checks_df), folder, ANIMAL_STATUS, interval
    )


def track_monthly_checks(
    checks_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert ``MONTHLY_CHECKS`` from a stream of checks. The streaming state includes every check ID."""
    return start_upsert_stream(
        checks.count_monthly_checks(checks_df), folder, MONTHLY_CHECKS, interval
    )


def _signed_survey_counts(surveys_df: DataFrame, sign: int) -> DataFrame:
    signed_counts = [(col(name) * sign).alias(name) for name in CLASS_COUNTS]
    valid_df = surveys_df.filter(col("verdict") == surveys.VALID)
    return valid_df.select("dau_id", "yr", lit(sign).alias("n_surveys"), *signed_counts)


def track_composition(
    revisions_df: DataFrame, herds: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert ``SURVEYS`` and ``COMPOSITION_COUNTS`` from a stream of survey revisions.

    When a survey changes, the counts from its stored version are retracted. A herd-year with no remaining surveys
    keeps a row of zeros, which ``current_composition`` filters out.
    """

    def compute_updates(
        batch_df: DataFrame, store: BatchStore
    ) -> dict[StoredTable, DataFrame]:
        validated_df = surveys.with_verdict(batch_df, herds)
        previous_df = store.read(SURVEYS, matching=batch_df.select("survey_id"))
        deltas_df = _signed_survey_counts(validated_df, 1).union(
            _signed_survey_counts(previous_df, -1)
        )
        stored_df = store.read(COMPOSITION_COUNTS).select(*deltas_df.columns)
        totals_df = (
            stored_df.withColumn("moved", lit(False))
            .union(deltas_df.withColumn("moved", lit(True)))
            .groupBy("dau_id", "yr")
            .agg(
                bool_or("moved").alias("moved"),
                *(F.sum(name).alias(name) for name in ("n_surveys", *CLASS_COUNTS)),
            )
            .filter("moved")
        )
        return {
            SURVEYS: validated_df,
            COMPOSITION_COUNTS: totals_df.withColumns(
                surveys.doe_ratios(*CLASS_COUNTS)
            ),
        }

    return start_upsert_stream(
        surveys.get_latest_revisions(revisions_df), folder, compute_updates, interval
    )


def current_composition(spark: SparkSession, folder: str) -> DataFrame:
    return (
        BatchStore(spark, folder).read(COMPOSITION_COUNTS).filter(col("n_surveys") > 0)
    )


def track_harvest(
    reports_df: DataFrame,
    game_units: DataFrame,
    herds: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert ``UNIT_HARVEST`` and ``HARVEST_PROGRESS`` from a stream of harvest reports."""
    units_df = histories.unit_herds(game_units, herds).drop("study_id")

    def compute_updates(
        totals_df: DataFrame, store: BatchStore
    ) -> dict[StoredTable, DataFrame]:
        updated_df = totals_df.join(units_df, "unit_code")
        stored_df = store.read(
            UNIT_HARVEST, matching=updated_df.select("dau_id", "yr").distinct()
        )
        merged_df = stored_df.join(
            totals_df, ["unit_code", "yr"], "left_anti"
        ).unionByName(updated_df)
        return {
            UNIT_HARVEST: updated_df,
            HARVEST_PROGRESS: harvest.harvest_progress(merged_df, game_units),
        }

    return start_upsert_stream(
        harvest.unit_harvest(harvest.filter_well_formed(reports_df)),
        folder,
        compute_updates,
        interval,
    )


def track_sheets(
    files_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append ``OBSERVATIONS`` from a stream of labelled files and record invalid files in ``REJECTED_FILES``.

    Input rows either include ``csv_text`` or are ``FileLedger`` entries, whose files are read on the executors.
    """

    def compute_updates(
        batch_df: DataFrame, _: BatchStore
    ) -> dict[StoredTable, DataFrame]:
        batch_df = (
            batch_df if "csv_text" in batch_df.columns else read_file_chunks(batch_df)
        )
        cells_df = sheets.unpivot(
            sheets.parse_status_codes(sheets.sheet_lines(batch_df))
        )
        return {
            OBSERVATIONS: cells_df.filter(col("status").isNotNull()),
            REJECTED_FILES: sheets.rejected_files(batch_df),
        }

    return start_upsert_stream(files_df, folder, compute_updates, interval)


def watch_folder(
    spark: SparkSession,
    path: str,
    layout: str,
    output_dir: str,
    files_per_batch: int = 10_000,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Incrementally ingest sheets from a folder, or a glob of folders, appending their observations to a stored table.

    Each file is processed once, regardless of name or size, and invalid sheets are recorded in ``rejected_files``. The
    job processes files added since its last run with this ``output_dir`` and returns all ``observations``. If
    ``poll_seconds`` is set, it polls at that interval until its streaming query is stopped.
    """
    sheets.validate_layout(layout)
    pattern = sheet_files.sheet_pattern(spark, path)
    sheet_files.validate_output_dir(spark, f"{output_dir}/{LEDGER_FOLDER}", pattern)
    ledger = FileLedger(spark, pattern, f"{output_dir}/{LEDGER_FOLDER}")
    ledger.poll(files_per_batch)
    files_df = sheet_files.tag_cohort(ledger.stream(), layout, None, None, None)
    query = track_sheets(
        files_df, str(output_dir), f"{poll_seconds} seconds" if poll_seconds else None
    )
    try:
        while poll_seconds and not query.awaitTermination(poll_seconds):
            ledger.poll(files_per_batch)
        query.awaitTermination()
    finally:
        query.stop()
    return BatchStore(spark, output_dir).read(OBSERVATIONS)


def stream_animal_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream collar checks and return each collared animal's current status and first reported death."""
    folder = resolve_output_folder(spark, output_dir, "stream_animal_status")
    archive_df = Tables(spark, data_dir).collar_checks.select(
        "check_id", "animal_id", "checked_on", "status"
    )
    track_animal_status(
        replay(archive_df, ["check_id"], folder), folder
    ).awaitTermination()
    return BatchStore(spark, folder).read(ANIMAL_STATUS)


def stream_monthly_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream collar checks and return monitoring effort and mortality signal counts per unit and month."""
    folder = resolve_output_folder(spark, output_dir, "stream_monthly_checks")
    archive_df = Tables(spark, data_dir).collar_checks.select(
        "check_id", "unit_code", "checked_on", "status"
    )
    track_monthly_checks(
        replay(archive_df, ["check_id"], folder), folder
    ).awaitTermination()
    return BatchStore(spark, folder).read(MONTHLY_CHECKS)


def stream_composition_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream surveys and their revisions and return class totals and ratios per herd and year."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "stream_composition_counts")
    archive_df = tables.herd_surveys.select(
        "survey_id", "revision", *surveys.SURVEY_VALUES
    )
    track_composition(
        replay(archive_df, ["survey_id", "revision"], folder), tables.herds, folder
    ).awaitTermination()
    return current_composition(spark, folder)


def stream_harvest_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream harvest reports and return each herd's yearly harvest and the number of units yet to report."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "stream_harvest_progress")
    archive_df = tables.harvest_reports.select(*harvest.REPORT_COLUMNS)
    track_harvest(
        replay(archive_df, ["report_id"], folder),
        tables.game_units,
        tables.herds,
        folder,
    ).awaitTermination()
    return BatchStore(spark, folder).read(HARVEST_PROGRESS)


def stream_sheet_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream sheets from their cohort folders, append their observations and return the full table."""
    uploads_df = Tables(spark, data_dir).collar_sheets
    folder = resolve_output_folder(spark, output_dir, "stream_sheet_arrivals")
    pattern, n_files = sheet_files.unpack_uploads(uploads_df, f"{folder}/sheets")
    files_df = sheet_files.watch_files(
        spark, pattern, batch_size(n_files), f"{folder}/{LEDGER_FOLDER}"
    )
    track_sheets(
        sheet_files.label_unpacked(files_df, uploads_df), folder
    ).awaitTermination()
    return BatchStore(spark, folder).read(OBSERVATIONS)
