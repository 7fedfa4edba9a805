"""Manage job checkpoints and outputs on shared storage that survives executor loss."""

import json
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, xxhash64

from herdstats.functions.numeric import as_column
from herdstats.sources import filesystem

log = logging.getLogger(__name__)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session in a single process may go without it."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="herdstats-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so downstream steps can reuse it without recomputation."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def new_scratch_folder(spark: SparkSession, label: str = "scratch") -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/herdstats/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch folder for the job."""
    folder = str(output_dir or new_scratch_folder(spark, job))
    log.info("%s writes to %s", job, folder)
    return folder


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, backing up and replacing any existing one, and return a DataFrame that reads it."""
    spark = rows.sparkSession
    filesystem.backup_existing_path(spark, path)
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(filesystem.literal_glob(path))


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame like ``checkpointed``, but as Parquet to allow column pruning downstream."""
    return write_table(rows, new_scratch_folder(rows.sparkSession))


@contextmanager
def temporary_table(
    spark: SparkSession, rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Write a scratch table, read it back through the given session, and delete it on exit."""
    with filesystem.temporary_folder(
        spark, f"{get_checkpoint_folder(spark)}/herdstats"
    ) as folder:
        rows.write.parquet(f"{folder}/rows", partitionBy=list(partition_by) or None)
        yield spark.read.schema(rows.schema).parquet(
            filesystem.literal_glob(f"{folder}/rows")
        )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``scratch_table`` whose tables are deleted on exit."""
    with filesystem.temporary_folder(
        spark, f"{get_checkpoint_folder(spark)}/herdstats"
    ) as folder:
        yield lambda rows: write_table(rows, f"{folder}/{uuid.uuid4().hex}")


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write each table to ``<folder>/<name>`` and return the written tables."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))


def fingerprint(*columns: str | Column) -> Column:
    """Return an aggregate expression for a checksum string of the given columns, independent of row order."""
    # xxhash64 skips nulls, so hash each column's null indicator as well.
    values = [as_column(column) for column in columns]
    row_hash = xxhash64(*values, *(value.isNull() for value in values))
    return concat_ws(":", count("*"), F.sum(row_hash.cast("decimal(20, 0)")))


def resumable_stage(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    sources: Sequence[DataFrame],
) -> DataFrame:
    """Reuse the table at ``path`` if a previous run completed it from the same inputs; otherwise build and write it."""
    marker = f"{path}/_FINISHED"
    fingerprints = [
        row[0]
        for row in run_concurrently(
            spark, *(df.agg(fingerprint(*df.columns)).first for df in sources)
        )
    ]
    metadata = (
        json.loads(filesystem.read_small_file(spark, marker))
        if filesystem.exists(spark, marker)
        else {}
    )
    if metadata.get("inputs") == fingerprints:
        return spark.read.schema(metadata["schema"]).parquet(
            filesystem.literal_glob(path)
        )
    table = write_table(build(), path)
    filesystem.write_new_file(
        spark,
        marker,
        json.dumps({"inputs": fingerprints, "schema": table.schema.toDDL()}).encode(),
    )
    return table
