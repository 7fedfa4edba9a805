"""Mix sources to target weights by Poisson resampling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    md5,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from herdstats.llm.frames import staged, temp_column_name
from herdstats.operators import distribution
from herdstats.operators.distribution import spread, get_task_count

# When the CDF tables are too large to broadcast, this many of the largest sources are salted for the join.
SALTED_SOURCES = 1_000
# Maximum number of copies of one document generated by a single task.
COPIES_PER_TASK = 10_000


def _source_key(source: Column) -> Column:
    """Hash a source into a non-null join key of bounded size."""
    return coalesce(md5(source.cast("string")), lit(""))


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the ``documents`` count, total ``size``, target ``weight`` and sampling ``rate`` of each ``source``.

    Size is measured in documents, unless ``size`` gives a token or character count per document (null counts as 0).
    ``weights`` are normalized over sources of nonzero size. Unlisted sources get zero weight, and null is treated as
    a regular source. Without ``weights``, each source is weighted by its size to the power ``exponent``. The expected
    size of the mixture is ``epochs`` times that of the corpus.
    """
    if not all(
        0 <= value < float("inf") for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError("Weights and epochs must be finite and not negative")
    doc_size = lit(1.0) if size is None else greatest(size.cast("double"), lit(0.0))
    sources = docs.groupBy("source").agg(
        count("*").alias("documents"), F.sum(doc_size).alias("size")
    )
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", lit(exponent)))
    else:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        source_weights = docs.sparkSession.createDataFrame(
            rows, "named string, weight double"
        )
        sources = sources.join(
            source_weights, col("source").eqNullSafe(col("named")), "left"
        ).drop("named")
    sources = staged(
        sources.withColumn(
            "weight", coalesce(when(col("size") > 0, col("weight")), lit(0.0))
        )
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    normalized_weight = col("weight") / (total_weight or 1.0)
    rate = try_divide(normalized_weight * epochs * (total_size or 0.0), col("size"))
    return sources.withColumns(
        {"weight": normalized_weight, "rate": coalesce(rate, lit(0.0))}
    )


def _poisson_tables(rates: DataFrame) -> DataFrame:
    """Tabulate each source's Poisson CDF, starting at count ``lowest``. The truncated tail mass is below 1e-20."""
    half_width = 10 * sqrt("rate") + 20
    support = sequence(
        greatest(floor(col("rate") - half_width), lit(0)),
        ceil(col("rate") + half_width),
    )
    counts = rates.filter("rate > 0").select(
        _source_key(col("source")).alias("key"),
        "documents",
        "rate",
        explode(support).alias("count"),
    )
    # Build the PMF from the ratios of successive terms, rate / count, because exp(-rate) underflows at high rates.
    source_window = Window.partitionBy("key")
    cumulative_window = source_window.orderBy("count")
    log_mass = F.sum(log(col("rate") / greatest("count", lit(1)))).over(
        cumulative_window
    )
    masses = counts.withColumn("log_mass", log_mass).withColumn(
        "mass", exp(col("log_mass") - F.max("log_mass").over(source_window))
    )
    return (
        masses.withColumn(
            "at_most",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
        .groupBy("key", "documents")
        .agg(
            F.min("count").alias("lowest"),
            sort_array(collect_list("at_most")).alias("at_most"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times, at its source's rate, and shuffle the copies.

    See ``repetition_rates`` for the target weights. Adds a 1-based ``copy`` index and a ``shuffle_key``, by which the
    result is sorted. Their randomness depends only on ``seed`` and ``doc_id``, so the mixture is deterministic across
    partitionings and retries. Rows with a null ID are sampled by a hash of their text. Rows that share an ID get the
    same count and keys, so their copies are adjacent in the output. Texts are unchanged, including nulls, and empty
    input gives empty output. Other columns pass through, but existing ``copy`` and ``shuffle_key`` are overwritten.
    """
    cdf_tables = staged(
        _poisson_tables(repetition_rates(docs, weights, exponent, epochs, size))
    )
    n_entries, max_copies = cdf_tables.agg(
        F.sum(F.size("at_most")), F.max(col("lowest") + F.size("at_most"))
    ).first()
    cdf_col, salt_col, count_col, start_col = (temp_column_name() for _ in range(4))
    doc_hash = xxhash64(lit(seed), "doc_id", when(col("doc_id").isNull(), col("text")))

    cdf_tables = cdf_tables.select(struct("*").alias(cdf_col))
    same_source = _source_key(col("source")) == col(cdf_col).key
    if (n_entries or 0) <= distribution.MAX_BROADCAST_ROWS:
        joined = docs.join(broadcast(cdf_tables), same_source)
    else:
        largest_sources = (
            cdf_tables.orderBy(col(cdf_col).documents.desc())
            .limit(SALTED_SOURCES)
            .select(col(cdf_col).key)
        )
        hot_keys = [row[0] for row in largest_sources.collect()]
        n_salts = get_task_count(docs.sparkSession)
        salts_per_key = when(col(cdf_col).key.isin(hot_keys), n_salts).otherwise(1)
        doc_salt = when(
            _source_key(col("source")).isin(hot_keys), pmod(doc_hash, lit(n_salts))
        ).otherwise(0)
        salted = cdf_tables.withColumn(
            salt_col, explode(sequence(lit(0), salts_per_key - 1))
        )
        joined = docs.join(salted, same_source & (doc_salt == col(salt_col)))

    uniform = shiftrightunsigned(doc_hash, 11) / 2.0**53
    n_copies = col(cdf_col).lowest + F.size(
        F.filter(col(cdf_col).at_most, lambda mass: mass <= uniform)
    )
    sampled = joined.withColumn(count_col, n_copies)
    batches = sampled.withColumn(
        start_col,
        explode(
            when(
                col(count_col) > 0,
                sequence(lit(1), col(count_col), lit(COPIES_PER_TASK)),
            )
        ),
    )
    if (max_copies or 0) > COPIES_PER_TASK:
        batches = spread(batches, doc_hash, start_col)
    copy_indices = sequence(
        col(start_col), least(col(count_col), col(start_col) + COPIES_PER_TASK - 1)
    )
    return (
        batches.withColumn("copy", explode(copy_indices))
        .withColumn("shuffle_key", xxhash64(doc_hash, "copy"))
        .drop(cdf_col, salt_col, count_col, start_col)
        .orderBy("shuffle_key")
    )
