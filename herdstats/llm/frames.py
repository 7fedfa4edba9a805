"""DataFrame utilities shared by the operators."""

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from herdstats.llm.arrays import runs
from herdstats.llm.text import Chunk, iter_chunks
from herdstats.session import ship_package, unless_configured
from herdstats.sources.workspace import scratch_table, temporary_tables

# Number of keys a task buffers before merging its partial counts and, if still large, flushing them to Spark.
MAX_PARTIAL_COUNT_KEYS = 2_000_000


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which shuffle files are deleted as soon as each action finishes."""
    return unless_configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def staged(
    rows: DataFrame, store: Callable[[DataFrame], DataFrame] = scratch_table
) -> DataFrame:
    """Materialize a DataFrame as a Parquet table in the shared directory and clean up its shuffle files."""
    ship_package(rows.sparkSession)
    with shuffle_cleanup(rows.sparkSession):
        return store(rows)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of ``staged`` whose tables are deleted when the context exits."""
    with temporary_tables(spark) as store:
        yield partial(staged, store=store)


def arrow_struct_column(
    schema: str, func: Callable[..., Iterator[Mapping]], *inputs: Column
) -> Column:
    """Build a struct column by applying ``func`` to the input columns in an Arrow UDF.

    ``func`` takes Arrow arrays and yields a mapping of field names to values for each consecutive slice of rows.
    """
    spark_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def to_struct_array(data: Mapping) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [pa.array(data[f.name], f.type) for f in arrow_type],
            fields=list(arrow_type),
        )

    def evaluate(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array([], arrow_type), *map(to_struct_array, func(*columns))]
        )

    # Mark the UDF nondeterministic so Catalyst does not evaluate it again for a filter on its result.
    return arrow_udf(evaluate, spark_type).asNondeterministic()(*inputs)


def flatten_struct(rows: DataFrame, name: str) -> DataFrame:
    """Replace a struct column with its fields."""
    return rows.withColumns(
        {field: col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def with_arrow_columns(
    rows: DataFrame, schema: str, func: Callable, *inputs: Column
) -> DataFrame:
    """Add the fields of ``arrow_struct_column`` as columns. Only the input columns are serialized to Python."""
    ship_package(rows.sparkSession)
    temp_name = temp_column_name()
    return flatten_struct(
        rows.withColumn(temp_name, arrow_struct_column(schema, func, *inputs)),
        temp_name,
    )


def chunks_by_group(
    texts: pa.Array, groups: pa.Array
) -> Iterator[tuple[int, np.ndarray, Chunk]]:
    """Split a batch into single-group chunks, yielding the group, the row indices in the batch, and the chunk."""
    groups = groups.to_numpy()
    for group in np.unique(groups).tolist():
        rows = np.flatnonzero(groups == group)
        for chunk in iter_chunks(
            texts if len(rows) == len(texts) else texts.take(rows)
        ):
            yield group, rows[: len(chunk)], chunk
            rows = rows[len(chunk) :]


def _merge_counts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted ``(keys, counts)`` arrays, summing by key. Clears ``parts`` to free memory before sorting."""
    keys, counts = map(np.concatenate, zip(*parts))
    parts.clear()
    counts = counts[np.argsort(keys, kind="stable")]
    keys.sort(kind="stable")
    starts = runs(keys)[0]
    return keys[starts], np.add.reduceat(counts, starts)


def _count_partition_keys(
    keys_of: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partial_counts, n_buffered = defaultdict(list), 0

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while partial_counts:
            group, parts = partial_counts.popitem()
            keys, counts = _merge_counts(parts)
            table = pa.table(
                {
                    "group": np.full(len(keys), group, np.int32),
                    "key": keys,
                    "count": counts,
                }
            )
            yield from table.to_batches(1 << 17)

    for batch in batches:
        for group, _, chunk in chunks_by_group(batch["text"], batch["group"]):
            keys, counts = np.unique(
                keys_of(chunk, group).view(np.int64), return_counts=True
            )
            partial_counts[group].append((keys, counts))
            n_buffered += len(keys)
            if n_buffered > MAX_PARTIAL_COUNT_KEYS:
                partial_counts.update(
                    {
                        group: [_merge_counts(parts)]
                        for group, parts in partial_counts.items()
                    }
                )
                if (
                    sum(len(parts[0][0]) for parts in partial_counts.values())
                    > MAX_PARTIAL_COUNT_KEYS // 2
                ):
                    yield from flush_counts()
                n_buffered = sum(len(parts[0][0]) for parts in partial_counts.values())
    yield from flush_counts()


def count_keys(
    docs: DataFrame,
    keys_of: Callable[[Chunk, int], np.ndarray],
    group: Column | None = None,
) -> DataFrame:
    """Count the 64-bit keys that ``keys_of`` extracts from the texts of each group id. Returns ``group, key, count``.

    Counts are pre-aggregated map-side, so even a key that occurs in every text is emitted only a few times per task.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("text", (lit(0) if group is None else group).alias("group"))
    partial_counts = texts.mapInArrow(
        partial(_count_partition_keys, keys_of), "group int, key long, count long"
    )
    return partial_counts.groupBy("group", "key").agg(F.sum("count").alias("count"))
