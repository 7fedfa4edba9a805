"""Compare scoring of draws partitioned by herd with scoring under finer-grained partitioning."""

from dataclasses import replace

from pyspark.sql import DataFrame

from herdstats.models import SURVIVAL_FAMILIES
from herdstats.operators import survival
from herdstats.operators.distribution import allow_subset_partitioning
from herdstats.plans.inputs import Inputs
from herdstats.session import unless_configured
from tests.support import assert_rows_equal, explain_plan


def find_hash_shuffles(df: DataFrame) -> list[str]:
    return [
        line
        for line in explain_plan(df).splitlines()
        if line.startswith("Arguments: hashpartitioning")
    ]


def test_partitioning_by_herd_avoids_shuffle_on_year(spark, awkward):
    inputs = Inputs(spark, awkward)
    parameter_sets = inputs.parameter_sets.pivoted()
    with unless_configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), allow_subset_partitioning(spark):
        by_herd, fine_grained = (
            survival.monthly_rates(
                survival.yearly_rates(params, inputs.winter_index, SURVIVAL_FAMILIES),
                "s",
                "h",
            )
            for params in (parameter_sets, replace(parameter_sets, gather_herds=False))
        )
        assert (
            sum("yr#" in keys for keys in find_hash_shuffles(by_herd))
            == 0
            < sum("yr#" in keys for keys in find_hash_shuffles(fine_grained))
        )
        assert_rows_equal(by_herd, fine_grained)
