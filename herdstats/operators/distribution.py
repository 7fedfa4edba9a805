"""Partitioning, join and window utilities for handling data skew."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from herdstats.session import unless_configured
from herdstats.sources.workspace import checkpointed

# Maximum rows per group to sort in a single task.
MAX_WINDOW_ROWS = 1_000_000
# Maximum rows to broadcast, assuming a narrow table of a few numeric columns.
MAX_BROADCAST_ROWS = 2_000_000


def get_task_count(spark: SparkSession) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a step that fans out rows or is expensive per row.

    Adaptive query execution (AQE) coalesces partitions by input size, so it would give such a step too few tasks.
    """
    return rows.repartition(get_task_count(rows.sparkSession), *keys)


def ensure_min_partitions(scan: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Repartition a scan with fewer partitions than the core count or ``at_least``. Larger scans are unchanged."""
    min_partitions = max(scan.sparkSession.sparkContext.defaultParallelism, at_least)
    return (
        scan
        if scan.rdd.getNumPartitions() >= min_partitions
        else scan.repartition(min_partitions, *keys)
    )


def join_splittable(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that AQE skew join optimisation can split hot keys. The join keys must be non-null.

    AQE only splits a join if both sides come directly from a shuffle and no downstream step reuses its
    partitioning, which rules out joining rows back to their own aggregate. Joining on a temporary struct of
    the keys and then dropping it meets both conditions.
    """
    join_key = struct(*keys)
    joined = rows.withColumn("_key", join_key).join(
        other.withColumn("_key", join_key).drop(*keys), "_key", how
    )
    return joined.drop("_key")


def join_salted(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join with a salt hashed from the ``salt_by`` column to distribute each key's rows across all tasks.

    ``other`` is replicated only for the salts that occur with each key. ``rows`` is read twice, so it should be
    materialised.
    """
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(get_task_count(rows.sparkSession)))
    )
    replicated = salted.select(*keys, "_salt").distinct().join(other, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if there are at most ``MAX_BROADCAST_ROWS`` rows; otherwise fall back to a shuffle join.

    ``rows`` should be narrow and cheap to count.
    """
    return broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def get_max_group_size(
    rows: DataFrame, group: Sequence[str], weight: Column | None = None
) -> int:
    """Return the maximum row count of any group, or the maximum total ``weight`` if given."""
    group_size = count("*") if weight is None else F.sum(weight)
    return (
        rows.groupBy(*group).agg(group_size.alias("size")).agg(F.max("size")).first()[0]
        or 0
    )


def colocate_small_groups(
    rows: DataFrame, group: Sequence[str], largest: int
) -> DataFrame:
    """Repartition by ``group`` if the ``largest`` group fits in one task; otherwise return the input unchanged.

    Once repartitioned, generating, aggregating or windowing rows within a group needs no further shuffle.
    """
    return spread(rows, *group) if largest <= MAX_WINDOW_ROWS else rows


def split_by_group_size(
    rows: DataFrame, key: str, limit: int, weight: Column | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the groups within ``limit``, repartitioned by ``key``, and the oversized groups (None if there are none).

    Group size is the row count, or the total ``weight`` if given. ``rows`` is read repeatedly, so it should be
    materialised.
    """
    group_size = count("*") if weight is None else F.sum(weight)
    hot_keys = checkpointed(
        rows.groupBy(key)
        .agg(group_size.alias("size"))
        .filter(col("size") > limit)
        .select(key)
    )
    if hot_keys.isEmpty():
        return spread(rows, key), None
    hot_keys = broadcast_if_small(hot_keys)
    return spread(rows.join(hot_keys, key, "left_anti"), key), rows.join(
        hot_keys, key, "left_semi"
    )


def allow_subset_partitioning(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that avoids reshuffling rows already partitioned by a subset of the join keys."""
    return unless_configured(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )


def with_row_number(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    largest: int | None = None,
    counted: str = "*",
) -> DataFrame:
    """Add ``position``, the one-based row number per group, and ``group_size``, the non-null count of ``counted``.

    Uses a window if ``largest``, an upper bound on the rows per group, is small enough for one task.
    Otherwise uses a distributed sort, so a group, or the whole table, may be of any size.
    """
    if not group or largest is None or largest > MAX_WINDOW_ROWS:
        return _with_distributed_row_number(rows, group, order_by, counted)
    window = Window.partitionBy(*group).orderBy(*order_by)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "position": row_number().over(window).cast("long"),
            "group_size": count(counted).over(group_window),
        }
    )


def _with_distributed_row_number(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    counted: str,
) -> DataFrame:
    # Range partition boundaries are sampled, so checkpoint to ensure both branches below use the same ones.
    sorted_rows = checkpointed(
        rows.orderBy(*group, *order_by).withColumns(
            {
                "_group": struct(*group) if group else lit(0),
                "_range": spark_partition_id(),
                "_row": monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_rows.groupBy("_group", "_range").agg(
        F.min("_row").alias("first"),
        count("*").alias("size"),
        count(counted).alias("counted"),
    )
    group_window = Window.partitionBy("_group")
    preceding_count = F.sum("size").over(group_window.orderBy("_range")) - col("size")
    offsets = partition_stats.select(
        "_group",
        "_range",
        (preceding_count - col("first") + 1).alias("_shift"),
        F.sum("counted").over(group_window).alias("group_size"),
    )
    return sorted_rows.join(offsets, ["_group", "_range"]).select(
        *rows.columns, (col("_row") + col("_shift")).alias("position"), "group_size"
    )
