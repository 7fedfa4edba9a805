"""Read-only lookup structures that Spark builds in shards and each executor memory-maps from local disk.

Mapped pages are shared by an executor's Python workers and can be evicted, so a structure may exceed their memory.
The files are stored in the shared folder, from which Spark also distributes them to executors that join later.
"""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from herdstats.session import ship_package
from herdstats.sources import filesystem
from herdstats.sources.workspace import new_scratch_folder

Arrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class MappedShards:
    """The file names of the non-empty shards. Each file stores its shard ID in the ``shard`` array."""

    files: tuple[str, ...]

    def open(self) -> dict[int, Arrays]:
        shards = (_memory_map_arrays(SparkFiles.get(name)) for name in self.files)
        return {arrays.pop("shard").item(): arrays for arrays in shards}


def _memory_map_arrays(path: str) -> Arrays:
    batch = pa.ipc.open_stream(pa.memory_map(path)).read_next_batch()
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _serialize_arrays(arrays: Arrays) -> bytes:
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(a)], a)
            for name, a in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def build_shards(
    df: DataFrame, n_shards: int, build_arrays: Callable[[pa.Table], Arrays]
) -> MappedShards:
    """Group rows by ``shard`` and write one file of arrays per group, from the task that builds it."""
    spark = df.sparkSession
    ship_package(spark)

    def build_shard(table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "content": [
                    _serialize_arrays(
                        build_arrays(table) | {"shard": table["shard"][:1].to_numpy()}
                    )
                ]
            }
        )

    serialized = (
        df.repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(build_shard, "content binary")
    )
    folder = new_scratch_folder(spark, "index")
    # The text writer supports any file system and preserves raw bytes. Its newline comes after the Arrow stream ends.
    serialized.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(folder, "none")
    sizes = filesystem.file_sizes(spark, f"{filesystem.literal_glob(folder)}/part-*")
    paths = sorted(path for path, size in sizes.items() if size)
    for path in paths:
        spark.sparkContext.addFile(path)
    return MappedShards(tuple(map(posixpath.basename, paths)))
