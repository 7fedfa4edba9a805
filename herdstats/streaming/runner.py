"""Create file streams and commit their micro-batches to a batch store exactly once."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from herdstats.operators.distribution import ensure_min_partitions
from herdstats.session import unless_configured
from herdstats.sources import filesystem
from herdstats.sources.batch_store import BatchStore, StoredTable
from herdstats.sources.listing import UNLIMITED_FILE_AGE
from herdstats.sources.workspace import checkpointed, temporary_table

# Target number of micro-batches when replaying an archive.
REPLAY_BATCHES = 3

# Streaming state grows without bound, so keep it on disk in RocksDB instead of on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

ChangeBuilder = Callable[[DataFrame, BatchStore], dict[StoredTable, DataFrame]]


def watch_table(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a folder."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.parquet(filesystem.literal_glob(folder))


def batch_size(n_files: int) -> int:
    return max(1, math.ceil(n_files / REPLAY_BATCHES))


def replay(archive: DataFrame, key_columns: Sequence[str], folder: str) -> DataFrame:
    """Append archived rows with new keys to ``<folder>/landing`` and return a stream over that folder.

    Each run adds the rows that arrived since the previous run, plus any that an interrupted run did not write.
    """
    spark = archive.sparkSession
    landing_dir = f"{folder}/landing"
    pattern = f"{filesystem.literal_glob(landing_dir)}/*.parquet"
    n_existing = filesystem.count_matches(spark, pattern)
    if n_existing:
        existing_df = spark.read.schema(archive.schema).parquet(
            filesystem.literal_glob(landing_dir)
        )
        archive = checkpointed(
            archive.join(existing_df, list(key_columns), "left_anti")
        )
    if not n_existing or not archive.isEmpty():
        ensure_min_partitions(archive, at_least=REPLAY_BATCHES).write.parquet(
            landing_dir, mode="append"
        )
    return watch_table(
        spark,
        landing_dir,
        archive.schema,
        batch_size(filesystem.count_matches(spark, pattern) - n_existing),
    )


def start_upsert_stream(
    stream: DataFrame,
    folder: str,
    target: StoredTable | ChangeBuilder,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts each micro-batch into the batch store at ``folder``.

    ``target`` is the destination table, or a function that builds the changes for several tables. The query
    stops once the available input is consumed, unless a trigger ``interval`` such as '1 minute' keeps it
    running. Commits are idempotent: a micro-batch that Spark replays after a restart is not applied twice.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Every branch must evaluate the batch exactly once, because evaluation advances the streaming state.
        store = BatchStore(spark, folder)
        if batch_id < store.n_batches:
            batch_df.write.format("noop").mode("append").save()
        elif isinstance(target, StoredTable):
            store.commit({target: batch_df})
        else:
            # Read back through the outer session: the streaming session has no adaptive execution to handle skew.
            with temporary_table(spark, batch_df) as staged_df:
                store.commit(target(staged_df, store))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/_stream"
    )
    with unless_configured(spark, STATE_SETTINGS):
        return writer.foreachBatch(process_batch).trigger(**trigger).start()
