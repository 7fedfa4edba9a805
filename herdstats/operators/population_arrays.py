"""Export population model inputs as long-format, consecutively indexed arrays for external samplers."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, when

from herdstats.functions.numeric import lookup
from herdstats.models import CLASSES, INITIAL_SIZES
from herdstats.operators.distribution import get_max_group_size, with_row_number
from herdstats.operators.population import explode_classes
from herdstats.operators.population_inputs import (
    is_usable_estimate,
    usable_estimates,
    filter_usable_priors,
)
from herdstats.sources.workspace import checkpointed

BUNDLE = ("study_id", "first_yr", "last_yr")
INDEXES = ("dau_index", "yr_index", "age", "sex")

# Array names that samplers expect for the initial sizes, the harvest and each estimate kind.
SIZE_ARRAY, HARVEST_ARRAY = "n1", "harv"
ESTIMATE_ARRAYS = {
    "n": "ndat",
    "yf": "yfdat",
    "mf": "mfdat",
    "s": "sdat",
    "h": "hmdat",
    "o": "omdat",
}


def index_ready_herds(readiness: DataFrame) -> DataFrame:
    """Return the ready herds with their initial sizes and a 1-based ``dau_index`` within each bundle."""
    ready_herds = readiness.filter("ready").select(*BUNDLE, "dau_id", *INITIAL_SIZES)
    numbered = with_row_number(
        ready_herds, BUNDLE, ["dau_id"], get_max_group_size(ready_herds, BUNDLE)
    )
    return numbered.select(
        *ready_herds.columns, col("position").cast("int").alias("dau_index")
    )


def _with_bundle_indexes(df: DataFrame, herds: DataFrame) -> DataFrame:
    joined = df.join(herds, "dau_id").filter(
        col("yr").between(col("first_yr"), col("last_yr"))
    )
    return joined.withColumn("yr_index", col("yr") - col("first_yr") + 1)


def build_input_arrays(
    herds: DataFrame, harvest: DataFrame, estimates: DataFrame, priors: DataFrame
) -> DataFrame:
    """Return one row per bundle and array entry, with ``row_no`` assigned in index order."""
    initial_sizes = dict(zip(CLASSES, map(col, INITIAL_SIZES)))
    mean = col("mean").alias("val")
    array_dfs = (
        herds.select(
            *BUNDLE,
            lit(SIZE_ARRAY).alias("array_name"),
            "dau_index",
            explode_classes(CLASSES, lambda age, sex: {"val": initial_sizes[age, sex]}),
        ),
        _with_bundle_indexes(harvest.drop("study_id"), herds).select(
            *BUNDLE,
            lit(HARVEST_ARRAY).alias("array_name"),
            *INDEXES,
            col("harvested").cast("double").alias("val"),
        ),
        _with_bundle_indexes(usable_estimates(estimates), herds).select(
            *BUNDLE,
            lookup("kind", ESTIMATE_ARRAYS).alias("array_name"),
            *INDEXES,
            mean,
            "tau",
            "estimate_id",
        ),
        filter_usable_priors(priors)
        .join(herds.select(*BUNDLE).distinct(), "study_id")
        .select(
            *BUNDLE,
            concat(lit("mean"), "kind").alias("array_name"),
            "age",
            "sex",
            mean,
            "tau",
        ),
    )
    entries = checkpointed(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), array_dfs)
    )
    array_keys = [*BUNDLE, "array_name"]
    numbered = with_row_number(
        entries,
        array_keys,
        [*INDEXES, "estimate_id"],
        get_max_group_size(entries, array_keys),
    )
    return numbered.select(
        *array_keys, col("position").alias("row_no"), *INDEXES, "val", "tau"
    )


def dimensions(arrays: DataFrame) -> DataFrame:
    """Return the row count and the maximum herd and year indexes for each bundle and array."""
    max_indexes = (F.max(index).alias(f"max_{index}") for index in INDEXES[:2])
    return arrays.groupBy(*BUNDLE, "array_name").agg(
        count("*").alias("n_rows"), *max_indexes
    )


def left_out_estimates(estimates: DataFrame, herds: DataFrame) -> DataFrame:
    """Return the estimates excluded from the arrays, each with the first applicable reason."""
    in_year_range = col("yr").between(col("first_yr"), col("last_yr"))
    reason = (
        when(~is_usable_estimate().eqNullSafe(True), "unusable")
        .when(col("dau_index").isNull(), "no_ready_herd")
        .when(~in_year_range.eqNullSafe(True), "outside_years")
    )
    return (
        estimates.join(herds, "dau_id", "left")
        .select("estimate_id", reason.alias("reason"))
        .dropna()
    )
