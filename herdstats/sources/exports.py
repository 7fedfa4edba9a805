"""Export tables partitioned by study ID range for efficient single-study reads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright

from herdstats.sources.workspace import run_concurrently, write_table

# Studies whose IDs differ only in this many low bits share a partition, sorted by study. This keeps the data scanned
# per study independent of the total study count, and avoids the millions of small files of per-study partitioning.
STUDY_FOLDER_BITS = 6


def _write_by_study(rows: DataFrame, path: str) -> DataFrame:
    keyed_df = rows.withColumn(
        "study_folder", shiftright("study_id", STUDY_FOLDER_BITS)
    )
    clustered_df = keyed_df.hint("rebalance", "study_folder").sortWithinPartitions(
        "study_folder", "study_id"
    )
    return write_table(clustered_df, path, ["study_folder"]).drop("study_folder")


def export_by_study(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write each table to ``<folder>/<name>``, partitioned by ``study_id`` range, and return the written tables."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(_write_by_study, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))


def read_study(spark: SparkSession, path: str, study_id: int) -> DataFrame:
    """Read one study's rows from an exported table, using partition pruning."""
    predicate = (col("study_folder") == study_id >> STUDY_FOLDER_BITS) & (
        col("study_id") == study_id
    )
    return spark.read.parquet(path).filter(predicate).drop("study_folder")
