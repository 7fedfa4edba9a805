"""Jobs that validate, score, compare, summarise and publish the draws of model runs."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from herdstats.functions.numeric import sum_columns, finite, strict_sum
from herdstats.models import FATES, KNOWN_FATE, MULTISTATE, POPULATION, RATE_FAMILIES
from herdstats.operators import (
    composition,
    population,
    population_scores,
    priors,
    summaries,
    survival,
)
from herdstats.operators.distribution import (
    broadcast_if_small,
    allow_subset_partitioning,
)
from herdstats.operators.draws import DRAW, NODE, get_max_draws
from herdstats.operators.population import TOTALS
from herdstats.operators.surveys import RATIOS, SHARES
from herdstats.plans.inputs import Inputs
from herdstats.sources.batch_store import BatchStore, StoredTable
from herdstats.sources.workspace import (
    checkpointed,
    resolve_output_folder,
    run_concurrently,
)

SCORE_COMPONENTS = ("log_prior", "log_process", "loglik")
PUBLISHED_ESTIMATES = StoredTable(
    "estimates",
    "kind string, dau_id bigint, yr int, age int, sex int, mean double, tau double, run_id bigint, "
    "submitted_at timestamp",
    key=summaries.ESTIMATE_KEY,
)


def check_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every parameter set against the nodes required by its family, variant, herds and years."""
    return priors.check_draws(Inputs(spark, data_dir).parameter_sets)


def rate_model_log_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log prior density of every survival and composition parameter set."""
    return priors.log_prior(
        Inputs(spark, data_dir).parameter_sets,
        [family.name for family in RATE_FAMILIES],
    )


def population_log_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log density of every population parameter set under its study's informative priors."""
    inputs = Inputs(spark, data_dir)
    return priors.log_prior(inputs.parameter_sets, [POPULATION], inputs.rate_priors)


def _to_score_component(
    scores: DataFrame, component: str, column: str = "loglik"
) -> DataFrame:
    return scores.select(
        *DRAW,
        *(
            (col(column) if name == component else lit(0.0)).alias(name)
            for name in SCORE_COMPONENTS
        ),
    )


def _sum_components(components: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, components)
        .groupBy(*DRAW)
        .agg(*(strict_sum(name).alias(name) for name in SCORE_COMPONENTS))
    )


def _prior_components(inputs: Inputs) -> list[DataFrame]:
    scores = priors.log_prior(
        inputs.parameter_sets, priors.ALL_FAMILIES, inputs.rate_priors
    )
    return [_to_score_component(scores, "log_prior", "log_prior")]


def _survival_components(inputs: Inputs) -> list[DataFrame]:
    param_sets = inputs.parameter_sets
    known_fate = survival.known_fate_loglik(
        param_sets, inputs.yearly_rates(KNOWN_FATE), inputs.spell_counts
    )
    multistate = survival.multistate_loglik(
        param_sets, inputs.yearly_rates(MULTISTATE), inputs.exposure
    )
    return [
        _to_score_component(known_fate, "loglik"),
        _to_score_component(multistate, "loglik"),
    ]


def _composition_components(inputs: Inputs) -> list[DataFrame]:
    param_sets = inputs.parameter_sets
    return [
        _to_score_component(
            composition.survey_loglik(
                param_sets, composition.class_shares(param_sets), inputs.usable_surveys
            ),
            "loglik",
        )
    ]


def _population_components(inputs: Inputs) -> list[DataFrame]:
    herd_years = inputs.keep("hunted_years").hunted_years
    matched_estimates = population_scores.match_estimates(
        herd_years, inputs.field_estimates
    )
    return [
        _to_score_component(
            population_scores.initial_loglik(herd_years), "log_process"
        ),
        _to_score_component(
            population_scores.process_loglik(herd_years), "log_process"
        ),
        _to_score_component(population_scores.harvest_loglik(herd_years), "loglik"),
        _to_score_component(
            population_scores.estimate_loglik(matched_estimates), "loglik"
        ),
    ]


def score_draws(inputs: Inputs) -> DataFrame:
    """Compute the prior, process and likelihood terms and their total for every draw of ``inputs.parameter_sets``."""

    def compute_scores(build_components) -> DataFrame:
        return checkpointed(_sum_components(build_components(inputs)))

    def pivot_draws() -> None:
        inputs.parameter_sets = inputs.parameter_sets.pivoted()

    run_concurrently(
        inputs.spark,
        pivot_draws,
        inputs.gather_tracks,
        partial(inputs.keep, "yearly_harvest"),
    )
    # Four concurrent query plans, each aggregated to one row per draw, are far cheaper to optimise than their union.
    component_builders = (
        _prior_components,
        _survival_components,
        _composition_components,
        _population_components,
    )
    with allow_subset_partitioning(inputs.spark):
        scores = _sum_components(
            run_concurrently(
                inputs.spark,
                *(partial(compute_scores, builder) for builder in component_builders),
            )
        )
    runs = inputs.parameter_sets.runs.select("run_id", "study_id", "model_family")
    total = sum_columns(SCORE_COMPONENTS).alias("total")
    return scores.join(runs, "run_id").select(
        *DRAW, "study_id", "model_family", *SCORE_COMPONENTS, total
    )


def log_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unnormalised log posterior of every parameter set across all four model families."""
    return score_draws(Inputs(spark, data_dir))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each study's variants by deviance information criterion (DIC) and report each run's best parameter set."""
    inputs = Inputs(spark, data_dir)
    return summaries.compare_runs(score_draws(inputs), inputs.model_runs)


def summarize_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, median and 95% interval per run and node."""
    draws = Inputs(spark, data_dir).model_draws
    return summaries.summarize(
        draws.withColumn("value", finite("val")),
        ["run_id", *NODE],
        get_max_draws(draws),
    )


def _annual_values(inputs: Inputs) -> DataFrame:
    """Unpivot each survival draw's annual rates into ``kind`` and ``value``. Known-fate runs have survival only."""
    annual_rates = survival.annual_rates(inputs.yearly_rates(KNOWN_FATE, MULTISTATE))
    rate_columns = [col(f"{fate}_annual").alias(fate) for fate in FATES]
    values = annual_rates.unpivot(
        ["run_id", "model_family", "dau_id", "sex", "yr"], rate_columns, "kind", "value"
    )
    return values.filter(
        (col("kind") == "s") | (col("model_family") == MULTISTATE.name)
    ).drop("model_family")


def _composition_values(inputs: Inputs, *kinds: str) -> DataFrame:
    shares = composition.class_shares(inputs.parameter_sets)
    return shares.unpivot(["run_id", "dau_id", "yr"], list(kinds), "kind", "value")


def _summarize(values: DataFrame, inputs: Inputs) -> DataFrame:
    group_keys = [name for name in values.columns if name != "value"]
    return summaries.summarize(values, group_keys, get_max_draws(inputs.model_draws))


def summarize_annual_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise annual survival and cause-specific mortality with 95% intervals per run, herd, sex and year."""
    inputs = Inputs(spark, data_dir)
    return _summarize(_annual_values(inputs), inputs)


def summarize_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise class shares and ratios with 95% intervals per run, herd and year."""
    inputs = Inputs(spark, data_dir)
    return _summarize(_composition_values(inputs, *SHARES, *RATIOS), inputs)


def summarize_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise abundance, ratios and growth per herd, and total abundance per study (null herd), with 95% intervals."""
    inputs = Inputs(spark, data_dir)
    kinds = [*TOTALS, "growth"]
    herd_years = population.with_growth(population.with_totals(inputs.sized_years))
    herd_years = checkpointed(herd_years.select(*population.HERD_YEAR, *kinds))
    herd_values = herd_years.unpivot(["run_id", "dau_id", "yr"], kinds, "kind", "value")
    study_totals = herd_years.groupBy(*DRAW, "yr").agg(
        lit("total").alias("kind"), strict_sum("total").alias("value")
    )
    return _summarize(
        herd_values.unionByName(study_totals.drop("draw"), allowMissingColumns=True),
        inputs,
    )


def decline_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all herds by probability of decline, using each study's latest population run."""
    param_sets = Inputs(spark, data_dir).parameter_sets
    latest_runs = checkpointed(
        summaries.latest_runs(param_sets.runs, param_sets.draws, POPULATION)
    )
    draws = param_sets.draws.join(
        broadcast_if_small(latest_runs.select("run_id")), "run_id", "left_semi"
    )
    param_sets = replace(param_sets, runs=latest_runs, draws=draws)
    totals = population.with_totals(
        population.with_sizes(population.herd_years(param_sets), param_sets)
    )
    growth = population.mean_growth(population.with_growth(totals))
    return summaries.decline_risk(
        growth, param_sets.herds, get_max_draws(param_sets.draws)
    )


def draws_to_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish survival and composition runs as observations for the population model.

    The estimates are upserted into a stored table, where a run only overwrites rows published by older runs.
    """
    inputs = Inputs(spark, data_dir)
    store = BatchStore(
        spark, resolve_output_folder(spark, output_dir, "draws_to_estimates")
    )
    values = _annual_values(inputs).unionByName(
        _composition_values(inputs, *RATIOS), allowMissingColumns=True
    )
    moments = values.groupBy("run_id", "dau_id", "sex", "yr", "kind").agg(
        *summaries.moment_columns()
    )
    submission_times = inputs.model_runs.select("run_id", "submitted_at")
    candidates = summaries.as_estimates(moments, "mean", "sd", "run_id").join(
        submission_times, "run_id"
    )
    store.commit(
        {
            PUBLISHED_ESTIMATES: summaries.newer_estimates(
                candidates, store.read(PUBLISHED_ESTIMATES)
            )
        }
    )
    return store.read(PUBLISHED_ESTIMATES).drop("submitted_at")
