"""Jobs that prepare the population model's inputs, evaluate its equations and compute log-likelihoods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from herdstats.functions.demography import HARVESTS, class_totals
from herdstats.functions.numeric import sum_columns
from herdstats.models import FEMALE, INITIAL_SIZES, MALE
from herdstats.operators import (
    exposure,
    harvest,
    population,
    population_arrays,
    population_inputs,
    population_scores,
    projection,
    reconstruction,
)
from herdstats.operators.draws import DRAW
from herdstats.operators.population import HERD, HERD_YEAR, TOTALS
from herdstats.plans.inputs import Inputs
from herdstats.sources.exports import export_by_study
from herdstats.sources.workspace import (
    checkpointed,
    resolve_output_folder,
    write_table,
    write_tables,
)


def harvest_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate harvest by herd, year, age and sex. Writes ``totals``, and ``rejected_reports`` with reasons."""
    inputs = Inputs(spark, data_dir)
    rejected = harvest.rejected_reports(inputs.harvest_reports, inputs.unit_herds)
    output_path = resolve_output_folder(spark, output_dir, "harvest_totals")
    return write_tables(output_path, totals=inputs.harvest, rejected_reports=rejected)[
        "totals"
    ]


def check_population_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each herd's initial sizes, harvest and priors are complete enough for the population model."""
    inputs = Inputs(spark, data_dir)
    return population_inputs.build_input_report(
        inputs.readiness, inputs.field_estimates
    )


def export_population_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export consecutively indexed arrays for external population samplers.

    Herds with complete inputs are bundled by study and year range, since the arrays must be rectangular. Writes
    ``arrays``, ``dimensions`` and ``dau_index``; use ``sources.exports.read_study`` to read a single study.
    Excluded records are written to ``left_out_herds`` and ``left_out_estimates``.
    """
    inputs = Inputs(spark, data_dir).keep("readiness")
    output_path = resolve_output_folder(spark, output_dir, "export_population_inputs")
    ready_herds = checkpointed(population_arrays.index_ready_herds(inputs.readiness))
    arrays = population_arrays.build_input_arrays(
        ready_herds, inputs.harvest, inputs.field_estimates, inputs.rate_priors
    )
    exported = export_by_study(
        output_path, arrays=arrays, dau_index=ready_herds.drop(*INITIAL_SIZES)
    )
    export_by_study(
        output_path, dimensions=population_arrays.dimensions(exported["arrays"])
    )
    write_tables(
        output_path,
        left_out_herds=population_inputs.find_excluded_herds(inputs.readiness),
        left_out_estimates=population_arrays.left_out_estimates(
            inputs.field_estimates, ready_herds
        ),
    )
    return exported["arrays"]


def prior_rate_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's prior survival, harvest and other mortality as logits and as rates that sum to 1."""
    return population_inputs.prior_rate_logits(Inputs(spark, data_dir).rate_priors)


def recruitment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recruitment per herd and year for each population parameter set."""
    return population.herd_years_with_rates(
        Inputs(spark, data_dir).parameter_sets
    ).select(*HERD_YEAR, "r")


def vital_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual survival, harvest and other mortality by class for each population parameter set."""
    return population.vital_rates(
        population.herd_years_with_rates(Inputs(spark, data_dir).parameter_sets)
    )


def advance_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and variance of each year's juvenile and adult counts, given the previous year."""
    return population.advance_cohorts(Inputs(spark, data_dir).hunted_years)


def expected_fawns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's expected fawn count from that year's adult females and recruitment."""
    return population.expected_fawns(Inputs(spark, data_dir).rated_years)


def population_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute young, female and male totals and ratios per herd and year for each population parameter set."""
    return population.with_totals(Inputs(spark, data_dir).sized_years).select(
        *HERD_YEAR, *TOTALS
    )


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual growth rates per herd for each population parameter set."""
    return population.with_growth(population_totals(spark, data_dir)).select(
        *HERD_YEAR, "growth", "log_growth"
    )


def mean_growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric mean growth rate over the modelled years per herd and population parameter set."""
    return population.mean_growth(growth_rates(spark, data_dir))


def long_run_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute asymptotic growth per herd and population parameter set, holding vital rates at their means.

    Returns the long-run ``growth``, the stable female age distribution, and the elasticity of that growth to
    recruitment and to harvest and other mortality at each age, which shows where management would matter most.
    """
    herd_years = population.herd_years_with_rates(
        Inputs(spark, data_dir).parameter_sets
    )
    return projection.long_run_growth(projection.mean_female_rates(herd_years))


def _prior_paths(inputs: Inputs) -> DataFrame:
    rates = population_inputs.prior_rates(inputs.rate_priors)
    return reconstruction.project_from_priors(
        inputs.herds, inputs.yearly_harvest, rates
    )


def reconstruct_population(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project each herd forward using its recorded harvests and the prior rates.

    Herds that fail on an invalid size, a missing prior or a missing harvest are written to ``input_errors``.
    """
    trajectories = checkpointed(_prior_paths(Inputs(spark, data_dir)).drop("steps"))
    output_path = resolve_output_folder(spark, output_dir, "reconstruct_population")
    write_table(
        trajectories.filter(col("problem").isNotNull()).drop("path"),
        f"{output_path}/input_errors",
    )
    return reconstruction.explode_path_classes(trajectories, ["dau_id"])


def reconstruct_population_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each herd forward using each parameter set's initial sizes and rates."""
    return reconstruction.explode_path_classes(
        reconstruction.project_from_draws(Inputs(spark, data_dir).hunted_years), HERD
    )


def harvest_scenarios(
    spark: SparkSession,
    data_dir: str,
    percentages: Sequence[int] = reconstruction.HARVEST_PERCENTAGES,
    years_ahead: int = reconstruction.YEARS_AHEAD,
) -> DataFrame:
    """Forecast each herd beyond its recorded years under different harvest levels to support quota setting."""
    return reconstruction.harvest_scenarios(
        _prior_paths(Inputs(spark, data_dir)), percentages, years_ahead
    )


def initial_loglik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-likelihood of each parameter set's first-year sizes, given the herds' assumed initial sizes."""
    return population_scores.initial_loglik(Inputs(spark, data_dir).sized_years)


def process_loglik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-likelihood of each parameter set's sizes under yearly births, ageing, harvest and deaths."""
    return population_scores.process_loglik(Inputs(spark, data_dir).hunted_years)


def harvest_loglik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-likelihood of the recorded harvests for each population parameter set."""
    return population_scores.harvest_loglik(Inputs(spark, data_dir).hunted_years)


def match_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join field estimates to each parameter set's predictions and compute standardised residuals."""
    inputs = Inputs(spark, data_dir)
    matches = population_scores.match_estimates(
        inputs.rated_years, inputs.field_estimates
    )
    return matches.select(
        *DRAW, "estimate_id", "kind", "dau_id", "yr", "predicted", "z"
    )


def estimate_loglik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-likelihood of the field estimates by kind for each population parameter set."""
    inputs = Inputs(spark, data_dir)
    matches = population_scores.match_estimates(
        inputs.rated_years, inputs.field_estimates
    )
    return population_scores.estimate_loglik(matches)


def build_herd_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reconstructed abundance, harvest, survey ratios, collar survival and field abundance by herd and year."""
    inputs = Inputs(spark, data_dir)
    join_keys = ["dau_id", "yr"]
    sex_by_column = {"doe_survival": FEMALE, "buck_survival": MALE}
    abundance = population_inputs.usable_estimates(inputs.field_estimates).filter(
        col("kind") == "n"
    )
    sources = [
        inputs.yearly_harvest.select(
            *join_keys, sum_columns(HARVESTS.values()).alias("harvested")
        ),
        inputs.composition.select(*join_keys, "yf", "mf"),
        exposure.observed_annual_rates(inputs.exposure)
        .groupBy(*join_keys)
        .agg(
            *(
                F.max(when(col("sex") == sex, col("s_annual"))).alias(name)
                for name, sex in sex_by_column.items()
            )
        ),
        abundance.groupBy(*join_keys).agg(
            (F.sum(col("tau") * col("mean")) / F.sum("tau")).alias("field_total")
        ),
    ]
    herd_years = reconstruction.explode_path_years(
        _prior_paths(inputs), ["dau_id", "study_id"]
    )
    report = herd_years.select(
        *join_keys, "study_id", class_totals()["total"].alias("reconstructed")
    )
    for source in sources:
        report = report.join(source, join_keys, "left")
    return report
