"""MCMC convergence and mixing diagnostics: rank-normalised split R-hat and effective sample size.

Definitions follow Vehtari et al. (2021). To support any chain length, ranks are computed by sorting, draws are
stored in fixed-size blocks, and more lags are evaluated only while the autocorrelations stay positive.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log10,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from herdstats.functions.densities import with_normal_quantile
from herdstats.operators import distribution
from herdstats.operators.distribution import with_row_number, get_task_count
from herdstats.sources.workspace import checkpointed

BLOCK_DRAWS = 256
# Multiplier applied to the lag range for chains that are still autocorrelated at the maximum lag.
LAG_GROWTH_FACTOR = 8
# Target number of values per task. Each task sorts its values several times, so the task count scales with the input.
VALUES_PER_TASK = 250_000


def _half_length() -> Column:
    return floor(col("n_draws") / 2)


def _rank_normalise(values: DataFrame, max_draws: int | None) -> DataFrame:
    """Add each value's split-chain ``half``, its zero-based ``step`` in that half and its rank-normalised ``z`` score.

    All three are null for missing values and for the middle draw of an odd-length chain.
    """
    position = col("position")
    n_draws = col("n_draws")
    value = col("value")
    second_half_offset = n_draws - _half_length()
    half = when(position <= _half_length(), 0).when(
        position.between(second_half_offset + 1, n_draws), 1
    )
    rows = (
        with_row_number(values, ["node"], [value.isNull(), "draw"], max_draws, "value")
        .withColumnRenamed("group_size", "n_draws")
        .withColumn("half", half)
        .withColumn("step", position - 1 - col("half") * second_half_offset)
        .select(
            "node",
            "n_draws",
            "half",
            "step",
            "draw",
            when(col("half").isNotNull(), value).alias("value"),
        )
    )
    # Averaging the row numbers from ascending and descending tie-breaks gives tied values their average rank.
    for name, tie_breaker in (("forwards", asc("draw")), ("backwards", desc("draw"))):
        ranked = with_row_number(
            rows, ["node"], [value.asc_nulls_last(), tie_breaker], max_draws
        )
        rows = ranked.withColumnRenamed("position", name).drop("group_size")
    rank = when(value.isNotNull(), (col("forwards") + col("backwards")) / 2)
    return with_normal_quantile(rows, (rank - 0.375) / (2 * _half_length() + 0.25), "z")


def _centred_blocks(scores: DataFrame) -> DataFrame:
    """Group the scores into blocks of consecutive ``values``, centred on their half-chain mean.

    Each block also has ``between``, the variance of the two half-chain means, and ``varies``, which is true if
    either half is non-constant.
    """
    chain_window = Window.partitionBy("node")
    half_window = Window.partitionBy("node", "half")
    ordered_z = sort_array(
        collect_list(when(col("z").isNotNull(), struct("step", "z")))
    ).z
    return (
        scores.groupBy(
            "node", "n_draws", "half", floor(col("step") / BLOCK_DRAWS).alias("block")
        )
        .agg(
            ordered_z.alias("values"),
            F.sum("z").alias("total"),
            F.min("z").alias("low"),
            F.max("z").alias("high"),
        )
        .withColumn(
            "mean", try_divide(F.sum("total").over(half_window), _half_length())
        )
        .withColumn(
            "varies", F.min("low").over(half_window) < F.max("high").over(half_window)
        )
        .select(
            *("node", "n_draws", "half", "block"),
            transform("values", lambda z: z - col("mean")).alias("values"),
            (
                (F.max("mean").over(chain_window) - F.min("mean").over(chain_window))
                ** 2
                / 2
            ).alias("between"),
            bool_or("varies").over(chain_window).alias("varies"),
        )
    )


def _lagged_products(blocks: DataFrame, max_offset: int, n_tasks: int) -> DataFrame:
    """Compute each block pair's contribution to its chain's ``covariance`` per ``lag``, up to ``max_offset`` blocks."""
    values, lead_values, offset, shift = map(col, ("values", "later", "apart", "shift"))
    remaining_blocks = floor((_half_length() - 1) / BLOCK_DRAWS) - col("block")
    overlap = sequence(
        greatest(-shift, lit(0)), least(size(values), size(lead_values) - shift) - 1
    )
    dot_product = aggregate(
        overlap, lit(0.0), lambda acc, i: acc + values[i] * lead_values[i + shift]
    )
    join_keys = ["node", "half", "block"]
    return (
        blocks.withColumn(
            "apart", explode(sequence(lit(0), least(remaining_blocks, lit(max_offset))))
        )
        .withColumn("block", col("block") + offset)
        .repartition(n_tasks, *join_keys)
        .join(blocks.select(*join_keys, values.alias("later")), join_keys)
        .withColumn(
            "shift",
            explode(
                sequence(
                    when(offset > 0, 1 - BLOCK_DRAWS).otherwise(0),
                    size(lead_values) - 1,
                )
            ),
        )
        .withColumn("lag", offset * BLOCK_DRAWS + shift)
        .filter(
            col("lag")
            < least(lit(max_offset * BLOCK_DRAWS), 2 * floor(_half_length() / 2))
        )
        .select(
            "node",
            "n_draws",
            "between",
            "lag",
            (dot_product / (2 * _half_length())).alias("covariance"),
        )
    )


def _initial_monotone_sums(products: DataFrame, n_lags: int, n_tasks: int) -> DataFrame:
    """Compute each chain's ``rhat``, and its ``ess`` using Geyer's initial monotone sequence estimator.

    ``settled`` is true if no further lags are needed.
    """
    n = _half_length()
    covariance = col("covariance")
    pooled_var = col("variance") + col("between")
    within_var = col("variance") * n / (n - 1)
    running_window = Window.partitionBy("node").orderBy("pair")
    # The lag-0 autocorrelation is 1 by definition, so substitute the sample variance for the lag-0 covariance.
    pair_covariance = when(
        col("pair") == 0, covariance - col("variance") + within_var
    ).otherwise(covariance)
    autocorr_time = 2 * F.sum(greatest("lowered", lit(0.0))) - 1
    return (
        products.withColumn("pair", floor(col("lag") / 2))
        .repartition(n_tasks, "node", "pair")
        .groupBy("node", "n_draws", "between", "pair")
        .agg(
            F.sum(covariance).alias("covariance"),
            F.sum(when(col("lag") == 0, covariance)).alias("variance"),
        )
        .repartition(n_tasks, "node")
        .withColumn("variance", first("variance").over(running_window))
        .withColumn(
            "lowered",
            F.min(2 - (2 * within_var - pair_covariance) / pooled_var).over(
                running_window
            ),
        )
        .groupBy("node", "n_draws")
        .agg(
            sqrt(F.max(pooled_var / within_var)).alias("rhat"),
            (2 * n / greatest(autocorr_time, 1 / log10(2 * n))).alias("ess"),
            ((F.min("lowered") <= 0) | (n <= n_lags)).alias("settled"),
        )
    )


def diagnose_chains(
    values: DataFrame, keys: Sequence[str], max_draws: int | None = None
) -> DataFrame:
    """Compute ``n_draws``, ``rhat`` and ``ess`` per key from the non-null ``value`` rows, ordered by ``draw``.

    Both diagnostics are null unless at least one half of the chain has two distinct values. ``max_draws`` is a known
    upper bound on the row count per key.
    """
    values = values.select(struct(*keys).alias("node"), "draw", "value")
    n_tasks = max(
        math.ceil(values.count() / VALUES_PER_TASK), get_task_count(values.sparkSession)
    )
    if max_draws is not None and max_draws <= distribution.MAX_WINDOW_ROWS:
        values = values.repartition(n_tasks, "node")
    blocks = checkpointed(_centred_blocks(_rank_normalise(values, max_draws)))
    pending_blocks = blocks.filter("varies AND half IS NOT NULL")
    max_offset = 1
    results = []
    while True:
        products = _lagged_products(pending_blocks, max_offset, n_tasks)
        diagnostics = checkpointed(
            _initial_monotone_sums(products, max_offset * BLOCK_DRAWS, n_tasks)
        )
        results.append(diagnostics.filter("settled").select("node", "rhat", "ess"))
        pending_chains = diagnostics.filter("NOT settled").select("node")
        if pending_chains.isEmpty():
            break
        pending_blocks = pending_blocks.join(pending_chains, "node")
        max_offset = max_offset * LAG_GROWTH_FACTOR
    chains = blocks.select("node", "n_draws").repartition(n_tasks, "node").distinct()
    return chains.join(reduce(DataFrame.union, results), "node", "left").select(
        "node.*", "n_draws", "rhat", "ess"
    )
