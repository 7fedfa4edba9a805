"""Jobs that process wide-format radio-collar sheets from folders of CSV files or the ``collar_sheets`` archive."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from herdstats.models import KNOWN_FATE, MULTISTATE, SURVIVAL_VARIANTS, select_variants
from herdstats.operators import exposure, histories, records, repairs, sheets
from herdstats.operators.distribution import ensure_min_partitions
from herdstats.operators.records import CausePatterns
from herdstats.operators.sheets import LEGACY, MIXED, SEX_COLUMN, V2
from herdstats.plans.inputs import Inputs
from herdstats.plans.rate_fits import fit_variants, union_family_results
from herdstats.sources import sheet_files
from herdstats.sources.tables import Tables
from herdstats.sources.workspace import (
    checkpointed,
    resolve_output_folder,
    run_concurrently,
    write_table,
    write_tables,
)

LINE_COLUMNS = (
    "file_id row_no folder file_name layout animal_tag freq unit_code capture_date cod latitude longitude sex "
    "headers codes"
).split()
OBSERVATION_COLUMNS = (
    "file_id",
    "row_no",
    "col_no",
    *sheets.ANIMAL,
    "seen_on",
    "status",
    "cause",
)

# By default, an animal with an unknown unit is assigned to a herd only if that herd has a capture within this distance.
MAX_ASSIGNMENT_DISTANCE_KM = 25.0


def _read_archived_files(tables: Tables, folder: str, *layouts: str) -> DataFrame:
    """Unpack archived uploads into cohort folders and read them, optionally filtering by layout."""
    uploads = tables.collar_sheets
    if layouts:
        uploads = uploads.filter(col("layout").isin(*layouts))
    return sheet_files.read_unpacked(uploads, f"{folder}/sheets")


def _read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.parse_animal_lines(
        ensure_min_partitions(Tables(spark, data_dir).collar_sheets, "file_id")
    )


def _convert(
    files: DataFrame,
    layout: str,
    output_dir: str | None,
    sex_column: str = SEX_COLUMN,
    patterns: CausePatterns = CausePatterns(),
) -> DataFrame:
    lines = checkpointed(sheets.parse_animal_lines(files, sex_column))
    if layout == LEGACY:
        records_df, columns = (
            records.to_legacy_layout(records.build_legacy_records(lines, patterns)),
            records.LEGACY_COLUMNS,
        )
    else:
        records_df, columns = (
            records.to_v2_layout(records.build_v2_records(lines, patterns)),
            records.V2_COLUMNS,
        )
    if output_dir is None:
        return records_df

    def save_records() -> DataFrame:
        checkpointed_records = checkpointed(records_df)
        sheet_files.write_records(
            checkpointed_records, columns, f"{output_dir}/records"
        )
        return checkpointed_records

    save_reports = partial(
        write_tables,
        output_dir,
        rejected_files=sheets.rejected_files(files, sex_column),
        dropped_animals=sheets.dropped_animals(lines),
    )
    return run_concurrently(files.sparkSession, save_records, save_reports)[0]


def read_folder(
    spark: SparkSession,
    path: str,
    layout: str,
    species: str | None = None,
    age_class: str | None = None,
    sex: str | None = None,
) -> DataFrame:
    """Read a folder, a single sheet or a glob of either into the ``collar_sheets`` schema.

    Subfolders are not read. The ``.csv`` extension is optional for a single sheet. Large sheets are split into chunks.
    """
    sheets.validate_layout(layout)
    files = sheet_files.scan_files(spark, sheet_files.sheet_pattern(spark, path))
    return sheet_files.tag_cohort(files, layout, species, age_class, sex)


def convert_folder(
    spark: SparkSession,
    path: str,
    layout: str,
    species: str,
    age_class: str,
    sex: str | None = None,
    output_dir: str | None = None,
    sex_column: str = SEX_COLUMN,
    patterns: CausePatterns = CausePatterns(),
) -> DataFrame:
    """Convert one cohort's sheets into database records (28 columns for the legacy layout, 27 otherwise).

    See ``read_folder`` for ``path``. Mixed-layout sheets read each animal's sex from ``sex_column``
    and ignore ``sex``. If ``output_dir`` is set, it must be outside the input path. The job then writes ``records``
    as CSV plus the ``rejected_files`` and ``dropped_animals`` reports, overwriting any previous output.
    """
    if output_dir is not None:
        sheet_files.validate_output_dir(
            spark, f"{output_dir}/records", sheet_files.sheet_pattern(spark, path)
        )
    files = read_folder(spark, path, layout, species, age_class, sex)
    return _convert(files, layout, output_dir, sex_column, patterns)


def _convert_archive(
    spark: SparkSession, data_dir: str, layout: str, output_dir: str | None
) -> DataFrame:
    folder = resolve_output_folder(spark, output_dir, f"{layout}_records")
    return _convert(
        _read_archived_files(Tables(spark, data_dir), folder, layout), layout, folder
    )


def convert_legacy_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert and save all archived legacy cohorts at once, as ``convert_folder`` does for a single cohort."""
    return _convert_archive(spark, data_dir, LEGACY, output_dir)


def convert_v2_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert and save all archived cohorts with capture coordinates; each animal gets a capture record."""
    return _convert_archive(spark, data_dir, V2, output_dir)


def convert_mixed_sex_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert and save all archived mixed-sex cohorts, reading sex from each line."""
    return _convert_archive(spark, data_dir, MIXED, output_dir)


def read_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each sheet into a common schema using its own header, and report invalid files in ``rejected_files``."""
    folder = resolve_output_folder(spark, output_dir, "read_sheets")
    files = checkpointed(_read_archived_files(Tables(spark, data_dir), folder))
    write_table(sheets.rejected_files(files), f"{folder}/rejected_files")
    return sheets.sheet_lines(files).select(*LINE_COLUMNS)


def check_sheet_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every upload before conversion, and report invalid files in ``quarantine``."""
    folder = resolve_output_folder(spark, output_dir, "check_sheet_files")
    validation_results = checkpointed(
        sheets.validate_files(
            ensure_min_partitions(Tables(spark, data_dir).collar_sheets)
        )
    )
    rejected_files = validation_results.filter(col("verdict") != "ok").select(
        "file_id", "folder", "file_name", "verdict"
    )
    write_table(rejected_files, f"{folder}/quarantine")
    return validation_results.drop("folder", "file_name")


def sheet_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all sheets into one long-format table of dated, recoded encounters with cohort labels."""
    return sheets.unpivot_encounters(_read_archived_lines(spark, data_dir)).select(
        *OBSERVATION_COLUMNS, *sheets.LINE_DETAILS
    )


def dropped_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the animals that conversion drops from a file because they have no observations in it."""
    return sheets.dropped_animals(_read_archived_lines(spark, data_dir))


def conflicting_occasions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which overlapping sheets have conflicting observations of an animal."""
    return sheets.find_conflicting_occasions(
        checkpointed(_read_archived_lines(spark, data_dir))
    )


def animal_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each animal's fate under both the legacy and v2 rules, to show where they differ."""
    return sheets.animal_fates(_read_archived_lines(spark, data_dir))


def audit_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown labels and codes, impossible capture seasons, and causes that contradict the codes."""
    return sheets.audit_animals(checkpointed(_read_archived_lines(spark, data_dir)))


def link_misspelt_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match tags that refer to the same animal, whose history conversion would otherwise split.

    Two animals in a cohort are linked if their tags differ by at most one character, ignoring case and surrounding
    spaces, and some of their lines share a frequency and capture date. Returns each animal's ``n_links``, plus the
    minimum tag and size of its cluster (connected component).
    """
    return repairs.cluster_similar_tags(_read_archived_lines(spark, data_dir))


def assign_herds_by_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newer sheets' animals whose unit belongs to no herd, with the herd of the nearest capture that has one.

    Survival fits would otherwise lose them. Of equally near captures the lowest herd wins, and ``distance_km`` lets a
    user refuse a far-fetched one. An animal without valid coordinates is listed without a herd.
    """
    tables = Tables(spark, data_dir)
    files = ensure_min_partitions(
        tables.collar_sheets.filter(col("layout").isin(V2, MIXED)), "file_id"
    )
    captures = records.extract_captures(sheets.parse_animal_lines(files)).select(
        *sheets.ANIMAL, "unit_code", "latitude", "longitude"
    )
    animal_herds = checkpointed(
        histories.assign_herds(
            captures, histories.unit_herds(tables.game_units, tables.herds)
        )
    )
    nearest_herds = repairs.find_nearest_herds(animal_herds)
    return nearest_herds.select(
        *sheets.ANIMAL,
        col("unit_code").alias("capture_unit"),
        "dau_id",
        "study_id",
        "distance_km",
    )


def _build_animal_tracks(files: DataFrame, tables: Tables, folder: str) -> DataFrame:
    """Build animal tracks from v2 and mixed-layout sheets, and write ``records``, ``histories`` and exclusion reports."""
    lines = checkpointed(sheets.parse_animal_lines(files))
    saved_tables = write_tables(
        folder,
        records=records.build_v2_records(lines),
        rejected_files=sheets.rejected_files(files),
    )

    unit_herds = histories.unit_herds(tables.game_units, tables.herds)
    animal_herds = histories.assign_herds(
        records.build_animal_register(saved_tables["records"]), unit_herds
    )
    return _save_tracks(saved_tables["records"], animal_herds, folder)


def _save_tracks(
    records_df: DataFrame, animal_herds: DataFrame, folder: str
) -> DataFrame:
    animal_herds = animal_herds.drop("latitude", "longitude")
    tracks = checkpointed(
        histories.tracks(
            histories.sightings(records.records_as_checks(records_df)), animal_herds
        )
    )
    write_tables(
        folder,
        left_out_animals=histories.find_excluded_animals(animal_herds).select(
            "animal_id.*", "unit_code", "reason"
        ),
        histories=histories.encounter_histories(tracks)
        .select("animal_id.*", "*")
        .drop("animal_id"),
    )
    return tracks


def sheets_to_annual_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute annual survival and mortality by herd, sex and year from raw sheets.

    Legacy sheets are excluded because the legacy rule counts censored animals as dead. Writes ``records``,
    ``histories``, ``annual_rates``, ``left_out_animals`` and ``rejected_files``.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "sheets_to_annual_rates")
    exposure_counts = exposure.exposure_counts(
        _build_animal_tracks(
            _read_archived_files(tables, folder, V2, MIXED), tables, folder
        )
    )
    return write_table(
        exposure.observed_annual_rates(exposure_counts), f"{folder}/annual_rates"
    )


def repaired_annual_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_distance_km: float = MAX_ASSIGNMENT_DISTANCE_KM,
) -> DataFrame:
    """Compute the rates of ``sheets_to_annual_rates`` after merging misspelt tags and imputing herds from coordinates.

    Each ``link_misspelt_tags`` cluster is merged into one animal unless it contains both sexes. An animal still
    without a herd is assigned that of the nearest capture with a known herd, if within ``max_distance_km``. Writes the
    ``sheets_to_annual_rates`` tables, plus ``tag_merges`` and ``placements``, which list every accepted or rejected
    repair for review.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "repaired_annual_rates")
    files = _read_archived_files(tables, folder, V2, MIXED)
    lines = checkpointed(sheets.parse_animal_lines(files))
    saved_tables = write_tables(
        folder,
        tag_merges=repairs.tag_merges(lines),
        rejected_files=sheets.rejected_files(files),
    )
    merged_lines = checkpointed(
        repairs.with_merged_tags(lines, saved_tables["tag_merges"])
    )
    records_df = write_table(
        records.build_v2_records(merged_lines), f"{folder}/records"
    )

    unit_herds = histories.unit_herds(tables.game_units, tables.herds)
    animal_herds = checkpointed(
        histories.assign_herds(records.build_animal_register(records_df), unit_herds)
    )
    is_within_distance = coalesce(col("distance_km") <= max_distance_km, lit(False))
    nearest_herds = write_table(
        repairs.find_nearest_herds(animal_herds).withColumn(
            "accepted", is_within_distance
        ),
        f"{folder}/placements",
    )
    exposure_counts = exposure.exposure_counts(
        _save_tracks(
            records_df, repairs.with_imputed_herds(animal_herds, nearest_herds), folder
        )
    )
    return write_table(
        exposure.observed_annual_rates(exposure_counts), f"{folder}/annual_rates"
    )


def sheets_to_fitted_survival(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variants: Sequence[str] | None = None,
    path: str | None = None,
    sex: str | None = None,
) -> DataFrame:
    """Fit known-fate and multi-state models per study from raw sheets, using ``variants`` (default: all 16).

    Reads the archived v2 and mixed-layout sheets unless ``path`` is set. Sheets at ``path`` are read as v2 if ``sex``
    is given and as mixed otherwise. Returns ``parameters``, and writes the fit tables of ``fit_known_fate`` for both
    families, plus ``records``, ``histories``, ``left_out_animals`` and ``rejected_files``.
    """
    variants = select_variants(variants, SURVIVAL_VARIANTS)
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "sheets_to_fitted_survival")
    if path is None:
        files = _read_archived_files(inputs, folder, V2, MIXED)
    else:
        sheet_files.validate_output_dir(
            spark, f"{folder}/records", sheet_files.sheet_pattern(spark, path)
        )
        files = read_folder(spark, path, V2 if sex else MIXED, sex=sex)
    inputs.tracks = _build_animal_tracks(files, inputs, folder)
    results = union_family_results(
        spark,
        (KNOWN_FATE, MULTISTATE),
        partial(fit_variants, inputs.keep("exposure"), variants),
    )
    parameters = write_tables(folder, **results)["parameters"]
    return parameters.select("study_id", *parameters.drop("study_id").columns)
