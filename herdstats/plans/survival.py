"""Jobs that evaluate and score supplied known-fate and multi-state parameter sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from herdstats.models import ALIVE, FATES, KNOWN_FATE, MULTISTATE
from herdstats.operators import histories, survival
from herdstats.plans.inputs import Inputs
from herdstats.sources.workspace import checkpointed


def kf_monthly_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly survival per cell for every known-fate parameter set."""
    return survival.monthly_rates(Inputs(spark, data_dir).yearly_rates(KNOWN_FATE), "s")


def kf_annual_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual survival per herd, sex and year for every known-fate parameter set."""
    annual_rates = survival.annual_rates(
        Inputs(spark, data_dir).yearly_rates(KNOWN_FATE)
    )
    return annual_rates.select(*survival.YEAR, "n_months", "s_annual")


def kf_loglik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-likelihood of the collar histories for every known-fate parameter set."""
    inputs = Inputs(spark, data_dir)
    return survival.known_fate_loglik(
        inputs.parameter_sets, inputs.yearly_rates(KNOWN_FATE), inputs.spell_counts
    )


def death_month_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of each possible month of death for animals found dead after an observation gap."""
    inputs = Inputs(spark, data_dir)
    spells = histories.build_spells(inputs.tracks.filter(col("final_state") != ALIVE))
    gap_deaths = spells.filter(
        (col("end_state") != ALIVE) & (col("start") < col("end"))
    )
    gap_deaths = checkpointed(
        gap_deaths.select("animal_id", *histories.STRATUM, "start", "end")
    )
    return survival.death_month_probabilities(
        inputs.parameter_sets, inputs.yearly_rates(KNOWN_FATE), gap_deaths
    )


def approx_survival_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the range-wide spread of monthly known-fate survival by sex, year and month."""
    return survival.survival_bands(Inputs(spark, data_dir).yearly_rates(KNOWN_FATE))


def ms_monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly survival, harvest and other mortality per cell for every multi-state parameter set."""
    return survival.monthly_rates(
        Inputs(spark, data_dir).yearly_rates(MULTISTATE), *FATES
    )


def ms_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean monthly transition probabilities for each multi-state run.

    The states are alive, harvested, dead from other causes and previously dead.
    """
    return survival.mean_transitions(Inputs(spark, data_dir).yearly_rates(MULTISTATE))


def ms_monthly_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down annual harvest and other mortality by month of occurrence."""
    return survival.monthly_incidence(Inputs(spark, data_dir).yearly_rates(MULTISTATE))


def ms_annual_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual survival, harvest and other mortality for every multi-state parameter set."""
    return survival.annual_rates(Inputs(spark, data_dir).yearly_rates(MULTISTATE)).drop(
        "model_family"
    )


def ms_loglik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-likelihood of the collar histories and causes of death for every multi-state parameter set."""
    inputs = Inputs(spark, data_dir)
    return survival.multistate_loglik(
        inputs.parameter_sets, inputs.yearly_rates(MULTISTATE), inputs.exposure
    )
