"""Jobs that process classification surveys and supplied herd composition parameter sets."""

from pyspark.sql import DataFrame, SparkSession

from herdstats.operators import composition, surveys
from herdstats.plans.inputs import Inputs


def composition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count classified animals per herd and year, with raw class shares and fawn:doe and buck:doe ratios."""
    return Inputs(spark, data_dir).composition


def bootstrap_composition_ratios(
    spark: SparkSession, data_dir: str, resamples: int = 200
) -> DataFrame:
    """Compute raw ratios with cluster bootstrap standard errors by resampling whole surveys."""
    inputs = Inputs(spark, data_dir).keep("usable_surveys")
    return surveys.bootstrap_ratios(inputs.usable_surveys, inputs.herds, resamples)


def composition_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class shares and ratios per herd and year for each composition parameter set."""
    return composition.class_shares(Inputs(spark, data_dir).parameter_sets)


def composition_loglik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the multinomial log-likelihood of the surveys for each composition parameter set."""
    inputs = Inputs(spark, data_dir)
    parameter_sets = inputs.parameter_sets
    return composition.survey_loglik(
        parameter_sets, composition.class_shares(parameter_sets), inputs.usable_surveys
    )
