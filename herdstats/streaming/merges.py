"""Resumable batch loads that merge new and late-arriving rows into stored tables, one batch per arrival year.

Each batch recomputes and writes only the affected animals, surveys or cells.
"""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    col,
    collect_list,
    flatten,
    greatest,
    inline_outer,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from herdstats.functions.calendar import utc_year
from herdstats.operators import histories, records, sheets, surveys
from herdstats.operators.distribution import ensure_min_partitions
from herdstats.operators.exposure import CELL, COUNTS, OUTCOME_STATES, raw_rates
from herdstats.plans.inputs import Inputs
from herdstats.sources.batch_store import BatchStore, StoredTable
from herdstats.sources.workspace import (
    checkpointed,
    fingerprint,
    resolve_output_folder,
    temporary_table,
)
from herdstats.streaming.streams import SURVEYS

_CELL_SCHEMA = "dau_id bigint, sex int, yr int, mon int"
_COUNTS_SCHEMA = "at_risk bigint, survived bigint, harvested bigint, other bigint"

LOADED_FILES = StoredTable(
    "loaded_files",
    "file_id bigint, folder string, file_name string, verdict string, batch_yr int",
)
SHEET_LINES = StoredTable(
    "sheet_lines",
    "folder string, layout string, animal_tag string, file_name string, row_no int, file_id bigint, freq string, "
    "unit_code string, capture_date string, species string, age_class string, sex string, latitude double, "
    "longitude double, cause string, dates array<date>, statuses array<int>, kept boolean",
)
RECORDS = StoredTable(
    "records",
    "folder string, layout string, animal_tag string, seq int, record_date string, status int, cause string, "
    "dead boolean, censored boolean, collectiontype string, batch_yr int",
    key=sheets.ANIMAL,
    one_row_per_key=False,
)
# Sightings and cell versions record the ``load`` that wrote them. Reloading a year supersedes its previous rows.
SIGHTINGS = StoredTable(
    "sightings",
    "load int, animal_id bigint, months array<int>, death struct<checked_on: date, check_id: bigint, status: int>",
)
EXPOSURE = StoredTable(
    "exposure",
    f"{_CELL_SCHEMA}, study_id bigint, {_COUNTS_SCHEMA}, n_filled bigint",
    key=CELL,
)
CHANGE_LOG = StoredTable(
    "change_log", f"load int, batch_yr int, action string, {EXPOSURE.schema}"
)


def _partition_by_year(df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Stage rows in a temporary table partitioned by ``batch_yr``, so the source is scanned once for all batches."""
    return temporary_table(df.sparkSession, df, ["batch_yr"])


def _compute_year_fingerprints(
    incoming: DataFrame, *key_columns: str
) -> dict[int, str]:
    """Return a fingerprint of the keys received in each year, ordered by year."""
    return dict(
        sorted(incoming.groupBy("batch_yr").agg(fingerprint(*key_columns)).collect())
    )


def _get_loaded_fingerprints(store: BatchStore) -> dict[int, str]:
    return {int(year): entry["keys"] for year, entry in store.progress.items()}


def _iter_pending_batches(
    df: DataFrame, fingerprints: dict[int, str], store: BatchStore
) -> Iterator[tuple[int, DataFrame, dict]]:
    """Yield the year, its rows and the progress to commit for each year whose fingerprint is new or has changed."""
    pending_years = sorted(
        year
        for year, _ in fingerprints.items() - _get_loaded_fingerprints(store).items()
    )
    if not pending_years:
        return
    with _partition_by_year(
        df.filter(col("batch_yr").isin(pending_years))
    ) as staged_df:
        for year in pending_years:
            progress = store.progress | {
                str(year): {"keys": fingerprints[year], "load": store.n_batches}
            }
            yield year, staged_df.filter(col("batch_yr") == year).drop(
                "batch_yr"
            ), progress


def load_surveys(revisions: DataFrame, herds: DataFrame, store: BatchStore) -> None:
    """Upsert survey revisions into ``SURVEYS``. A lower revision never replaces a higher one."""
    columns = ["survey_id", "revision", *surveys.SURVEY_VALUES]
    incoming = revisions.select(*columns, utc_year("received_at").alias("batch_yr"))
    for _, batch, progress in _iter_pending_batches(
        incoming, _compute_year_fingerprints(incoming, "survey_id", "revision"), store
    ):
        existing = store.read(SURVEYS, matching=batch.select("survey_id").distinct())
        latest_revisions = surveys.get_latest_revisions(
            existing.select(*columns).unionByName(batch)
        )
        store.commit({SURVEYS: surveys.with_verdict(latest_revisions, herds)}, progress)


def load_sheets(uploads: DataFrame, store: BatchStore) -> None:
    """Load uploads not yet in ``LOADED_FILES`` and rebuild ``RECORDS`` for the affected animals."""
    pending = uploads.join(store.read(LOADED_FILES), "file_id", "left_anti")
    upload_years = pending.select("file_id", utc_year("uploaded_at").alias("batch_yr"))
    files = checkpointed(sheets.classify_files(pending).join(upload_years, "file_id"))
    years = sorted(
        row.batch_yr for row in files.select("batch_yr").distinct().collect()
    )
    if not years:
        return
    with _partition_by_year(
        sheets.parse_animal_lines(pending).filter("kept").join(upload_years, "file_id")
    ) as lines:
        max_encounters = records.get_max_encounters(
            store.read(SHEET_LINES).unionByName(lines.drop("batch_yr"))
        )
        for year in years:
            in_batch = col("batch_yr") == year
            new_lines = lines.filter(in_batch).drop("batch_yr")
            existing = store.read(
                SHEET_LINES, matching=new_lines.select(*sheets.ANIMAL).distinct()
            )
            rebuilt_records = records.build_all_records(
                checkpointed(existing.unionByName(new_lines)), max_encounters
            )
            store.commit(
                {
                    RECORDS: rebuilt_records.withColumn("batch_yr", lit(year)),
                    SHEET_LINES: new_lines,
                    LOADED_FILES: files.filter(in_batch),
                }
            )


def _is_committed_load(progress: dict) -> Column:
    return col("load").isin([entry["load"] for entry in progress.values()])


def _exposure_changes(
    batch: DataFrame, animals: DataFrame, store: BatchStore
) -> DataFrame:
    """Return the cells changed by a batch of sightings, with their updated counts and ``*_change`` deltas."""
    existing = (
        store.read(SIGHTINGS, matching=batch.select("animal_id"))
        .filter(_is_committed_load(store.progress))
        .drop("load")
    )
    all_sightings = existing.withColumn("known", lit(True)).unionByName(
        batch.withColumn("known", lit(False))
    )

    def aggregate_history(sign: int, condition: Column) -> Column:
        months = array_distinct(flatten(collect_list(when(condition, col("months")))))
        death = F.min(when(condition, col("death")))
        return struct(
            lit(sign).alias("sign"), months.alias("months"), death.alias("death")
        )

    # For each affected animal, retract the intervals of its old history and add those of its new history.
    old_and_new = array(
        aggregate_history(-1, col("known")), aggregate_history(1, lit(True))
    )
    versions = all_sightings.groupBy("animal_id").agg(old_and_new.alias("versions"))
    tracks = histories.tracks(
        versions.select("animal_id", inline_outer("versions")), animals
    )
    count_conditions = {"at_risk": lit(True), "n_filled": col("filled")} | {
        name: col("to_state") == state for name, state in OUTCOME_STATES.items()
    }
    deltas = (
        histories.risk_intervals(histories.by_herd(tracks))
        .groupBy(*CELL)
        .agg(
            F.max("study_id").alias("study_id"),
            *(
                F.sum(cond.cast("int") * col("sign")).alias(f"{name}_change")
                for name, cond in count_conditions.items()
            ),
        )
        .filter(_any_change(count_conditions))
    )
    merged = deltas.join(store.read(EXPOSURE).drop("study_id"), list(CELL), "left")
    return merged.withColumns(
        {name: zeroifnull(name) + col(f"{name}_change") for name in count_conditions}
    )


def _any_change(columns: Iterable[str]) -> Column:
    return greatest(*(F.abs(f"{name}_change") for name in columns)) > 0


def _roll_back_from_year(year: int, store: BatchStore) -> None:
    """Roll ``EXPOSURE`` back to its state before ``year``, marking that year and all later years as pending."""
    retained_progress = {
        batch_year: entry
        for batch_year, entry in store.progress.items()
        if int(batch_year) < year
    }
    if retained_progress == store.progress:
        return
    versions = store.read(CHANGE_LOG).filter(_is_committed_load(store.progress))
    is_retained = _is_committed_load(retained_progress)
    prior_counts = (
        zeroifnull(max_by(name, when(is_retained, col("load")))).alias(name)
        for name in (*COUNTS, "n_filled")
    )
    cells = versions.groupBy(*CELL).agg(
        bool_and(is_retained).alias("stays"),
        F.max("study_id").alias("study_id"),
        *prior_counts,
    )
    empty_changes = {
        table: store.read(table).limit(0) for table in (SIGHTINGS, CHANGE_LOG)
    }
    store.commit(
        {EXPOSURE: cells.filter(~col("stays")), **empty_changes}, retained_progress
    )


def load_checks(checks: DataFrame, animals: DataFrame, store: BatchStore) -> None:
    """Merge checks into ``EXPOSURE`` and record every cell whose counts change in ``CHANGE_LOG``.

    A year with new checks is reloaded along with all later years, so the log holds one net change per year and cell.
    A cell with no remaining animals is kept as a row of zeros, which ``current_exposure`` filters out.
    """
    incoming = checks.withColumn("batch_yr", utc_year("received_at"))
    fingerprints = _compute_year_fingerprints(incoming, "check_id")
    if mismatches := fingerprints.items() ^ _get_loaded_fingerprints(store).items():
        _roll_back_from_year(min(year for year, _ in mismatches), store)

    animals = checkpointed(animals.select("animal_id", *histories.STRATUM))
    at_risk = col("at_risk")
    action = (
        when(at_risk == 0, "delete")
        .when(at_risk == col("at_risk_change"), "insert")
        .otherwise("update")
    )
    for year, batch, progress in _iter_pending_batches(
        histories.sightings(incoming, "batch_yr"), fingerprints, store
    ):
        updates = checkpointed(_exposure_changes(batch, animals, store))
        load_id = lit(store.n_batches)
        log_columns = {
            "load": load_id,
            "batch_yr": lit(year),
            "action": when(_any_change(COUNTS), action),
        }
        changes = {
            SIGHTINGS: batch.withColumn("load", load_id),
            EXPOSURE: updates,
            CHANGE_LOG: updates.withColumns(log_columns),
        }
        store.commit(changes, progress)


def current_changes(store: BatchStore) -> DataFrame:
    """Return one row per loaded year and changed cell, with the updated counts."""
    change_log = store.read(CHANGE_LOG).filter(
        _is_committed_load(store.progress) & col("action").isNotNull()
    )
    return change_log.select("batch_yr", *CELL, "action", *COUNTS)


def current_exposure(store: BatchStore) -> DataFrame:
    """Return the exposure counts and raw rates for all checks loaded so far."""
    return store.read(EXPOSURE).filter(col("at_risk") > 0).withColumns(raw_rates())


def merge_survey_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert surveys and their corrections into a stored table of current surveys with their validation results."""
    inputs = Inputs(spark, data_dir)
    store = BatchStore(
        spark, resolve_output_folder(spark, output_dir, "merge_survey_revisions")
    )
    load_surveys(inputs.herd_surveys, inputs.herds, store)
    return store.read(SURVEYS)


def merge_sheet_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge uploaded sheets of all layouts into a single stored records table."""
    store = BatchStore(
        spark, resolve_output_folder(spark, output_dir, "merge_sheet_uploads")
    )
    load_sheets(
        ensure_min_partitions(Inputs(spark, data_dir).collar_sheets, "file_id"), store
    )
    return store.read(RECORDS)


def refresh_exposure_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update stored exposure counts as late-arriving checks revise animal histories, and return the change log."""
    inputs = Inputs(spark, data_dir)
    store = BatchStore(
        spark, resolve_output_folder(spark, output_dir, "refresh_exposure_counts")
    )
    load_checks(inputs.collar_checks, inputs.placed_animals, store)
    return current_changes(store)
