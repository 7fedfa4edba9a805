"""Count overlapping date intervals with a sweep line, avoiding a pairwise self-join.

The intervals that overlap a given one are those that started by its end, minus those that ended before its start.
Start and end events are aggregated by day into running totals, and each interval looks up two of those days. A
group's window partition has at most one row per day, regardless of how many intervals the group contains.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lag, lit, struct, unix_date, when

from herdstats.operators.distribution import join_splittable


def _daily_running_totals(
    intervals: DataFrame, group_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Compute running totals up to each ``_day`` that is an interval's start date or the day after its end date."""
    boundaries = ((unix_date(start_col), 1, 0), (unix_date(end_col) + 1, 0, 1))
    events = (
        struct(*map(lit, fields)).cast("struct<_day: int, opens: int, shuts: int>")
        for fields in boundaries
    )
    window = Window.partitionBy(*group_cols).orderBy("_day")
    has_overlap = lag(col("started") - col("over")).over(window) > 1
    return (
        intervals.dropna(subset=[*group_cols, start_col, end_col])
        .select(*group_cols, inline(array(*events)))
        .groupBy(*group_cols, "_day")
        .agg(F.sum("opens").alias("opens"), F.sum("shuts").alias("shuts"))
        .withColumns(
            {
                "started": F.sum("opens").over(window),
                "over": F.sum("shuts").over(window),
            }
        )
        .withColumn(
            "shared",
            when(has_overlap, col("_day") - lag("_day").over(window)).otherwise(0),
        )
        .withColumns(
            {
                "shared": F.sum("shared").over(window),
                "started": col("started") - col("opens"),
            }
        )
        .select(
            *group_cols, "_day", struct("started", "over", "shared").alias("_totals")
        )
    )


def with_overlaps(
    intervals: DataFrame, group_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Add counts of the other rows in the group that overlap each row (``n_overlaps``) and of its ``shared_days``.

    Date ranges are inclusive, and ``end_col`` must not precede ``start_col``. Both results are null if either
    date or any grouping column is null. ``intervals`` is read several times, so it should be materialized.
    """
    totals = _daily_running_totals(intervals, group_cols, start_col, end_col)
    join_keys = [*group_cols, "_day"]
    at_start = join_splittable(
        intervals.withColumn("_day", unix_date(start_col)), totals, join_keys, "left"
    )
    at_start = at_start.withColumnRenamed("_totals", "_before").withColumn(
        "_day", unix_date(end_col) + 1
    )
    start_totals = col("_before")
    end_totals = col("_totals")
    return join_splittable(at_start, totals, join_keys, "left").select(
        *intervals.columns,
        (end_totals.started - start_totals["over"] - 1).alias("n_overlaps"),
        (end_totals.shared - start_totals.shared).cast("int").alias("shared_days"),
    )
