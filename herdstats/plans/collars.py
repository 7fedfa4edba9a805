"""Jobs that turn the telemetry database's collar checks into histories, exposure and raw rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, size, when

from herdstats.operators import checks, exposure, histories
from herdstats.operators.intervals import with_overlaps
from herdstats.plans.inputs import Inputs
from herdstats.sources.exports import export_by_study
from herdstats.sources.workspace import checkpointed, resolve_output_folder, write_table


def encounter_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one monthly state history per animal, in known-fate and multi-state encodings."""
    return histories.encounter_histories(Inputs(spark, data_dir).tracks)


def occasion_calendar(
    spark: SparkSession, data_dir: str, year_start_month: int = 1
) -> DataFrame:
    """List each study's monthly occasions, numbered consecutively, with their model year and month."""
    return histories.occasion_calendar(Inputs(spark, data_dir, year_start_month).tracks)


def encounter_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export dense, consecutively indexed arrays for external survival samplers.

    Writes ``matrix``, ``calendar`` and ``dau_index``. Use ``sources.exports.read_study`` to read a single study.
    """
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "encounter_matrix")
    tracks = checkpointed(
        inputs.tracks.select("animal_id", *histories.STRATUM, "months", "final_state")
    )
    dau_index = histories.herd_index(inputs.herds)
    return export_by_study(
        output_path,
        matrix=histories.encounter_matrix(tracks, dau_index),
        calendar=histories.occasion_calendar(tracks),
        dau_index=dau_index,
    )["matrix"]


def risk_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the animal-months at risk used by the survival likelihoods, with unobserved months filled in."""
    return Inputs(spark, data_dir).intervals.select(
        "animal_id", "yr", "mon", *histories.STRATUM, "to_state", "filled", "gap_months"
    )


def exposure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count animals at risk, survivors, harvests and other deaths per herd, sex, year and month, with raw rates."""
    return Inputs(spark, data_dir).exposure


def observed_annual_rates(
    spark: SparkSession, data_dir: str, year_start_month: int = 1
) -> DataFrame:
    """Compute empirical annual survival, harvest and other mortality rates per herd, sex and year."""
    return exposure.observed_annual_rates(
        Inputs(spark, data_dir, year_start_month).exposure
    )


def age_class_at_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the animal's age class as of each check date. Age classes advance every 1 October."""
    inputs = Inputs(spark, data_dir)
    return checks.with_age_class(inputs.collar_checks, inputs.collar_animals)


def audit_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate collar checks against the animal register and model rules, returning one row per check and issue.

    A single pass writes every distinct check to either ``checks/verdict=clean`` or, with its issues,
    ``checks/verdict=quarantine``.
    """
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "audit_checks")
    # Checkpoint first: AQE only splits a skewed animal key when both join sides come directly from a shuffle.
    animal_facts = checkpointed(
        checks.build_animal_facts(inputs.collar_checks, inputs.placed_animals)
    )
    verdict = when(size("issues") == 0, "clean").otherwise("quarantine")
    audited = checks.audit(inputs.collar_checks, animal_facts).withColumn(
        "verdict", verdict
    )
    quarantined = write_table(audited, f"{output_path}/checks", ["verdict"]).filter(
        col("verdict") == "quarantine"
    )
    return quarantined.select("check_id", explode("issues").alias("issue"), "animal_id")


def age_class_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly survival and cause-specific mortality pooled by study, current age and sex."""
    return exposure.age_class_survival(Inputs(spark, data_dir).intervals)


def survival_since_collaring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves and cumulative mortality by months since an animal's first detection."""
    return exposure.survival_curves(Inputs(spark, data_dir).intervals)


def stratum_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each study's complete cell grid and write herd-years without a covariate to ``missing_covariates``."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "stratum_grid")
    cells = checkpointed(inputs.exposure.select(*exposure.CELL, "study_id", "at_risk"))
    grid = exposure.stratum_grid(cells, inputs.herds, inputs.winter_index)
    write_table(exposure.missing_covariates(grid), f"{output_path}/missing_covariates")
    return grid


def approx_monitored_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of animals detected alive per unit and year, with subtotals."""
    return checks.count_monitored_animals(Inputs(spark, data_dir).collar_checks)


def frequency_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each collar's conflicts: other collars transmitting on the same frequency at the same time.

    ``n_overlaps`` counts all conflicts, and ``n_in_study`` those within the animal's study, if any. ``shared_days``
    counts the collar's transmission days with at least one conflict. Frequencies are compared as strings.
    """
    inputs = Inputs(spark, data_dir)
    collar_cols = ("animal_id", "frequency", "study_id", "captured_on", "on_air_to")
    collars = checkpointed(
        checks.get_transmission_periods(
            inputs.placed_animals, inputs.collar_checks
        ).select(*collar_cols)
    )
    global_overlaps = with_overlaps(collars, ["frequency"], "captured_on", "on_air_to")
    study_overlaps = with_overlaps(
        collars, ["frequency", "study_id"], "captured_on", "on_air_to"
    )
    joined = global_overlaps.join(
        study_overlaps.select("animal_id", col("n_overlaps").alias("n_in_study")),
        "animal_id",
    )
    return joined.select(*collar_cols, "n_overlaps", "n_in_study", "shared_days")
