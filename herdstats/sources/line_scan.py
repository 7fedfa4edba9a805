"""Read arbitrarily large text files with headers as independently parseable blocks.

A line belongs to the block in which it starts. Multi-block files are read in two passes. The first gets each block's
line count and first line, from which window functions derive the block's file header and row offset. The second reads
the text. Block text is never shuffled, and each task holds one block in memory at a time.
"""

import io
import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    first,
    get,
    greatest,
    lit,
    sequence,
    zeroifnull,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from herdstats.functions.text import split_lines
from herdstats.operators.distribution import get_task_count
from herdstats.session import ship_package
from herdstats.sources.listing import resolve_filesystem
from herdstats.sources.workspace import checkpointed

BLOCK_BYTES = 8 << 20
BLOCKS_PER_TASK = 4
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
FILE_OPEN_COST_BYTES = 16 << 10


def _read_lines_in_range(path: str, start: int, end: int, size: int) -> bytes:
    """Read the complete lines starting in the byte range ``[start, end)``, ignoring data appended beyond ``size``."""
    fs, fs_path = resolve_filesystem(path)
    with io.BufferedReader(fs.open_input_file(fs_path)) as file:
        if start:
            file.seek(start - 1)
            file.readline(end - start + 1)
        content = file.read(end - file.tell())
        return (
            content + file.readline(size - end)
            if content and not content.endswith(b"\n")
            else content
        )


def _read_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer = []
        buffered_bytes = 0
        block_metadata = batch.select(["path", "start", "size"]).to_pydict()
        for n_read, (path, start, size) in enumerate(zip(*block_metadata.values()), 1):
            buffer.append(
                _read_lines_in_range(path, start, min(start + block_bytes, size), size)
            )
            buffered_bytes += len(buffer[-1])
            if buffered_bytes >= block_bytes or n_read == batch.num_rows:
                yield batch[n_read - len(buffer) : n_read].append_column(
                    "csv_text", pa.array(buffer, pa.binary())
                )
                buffer, buffered_bytes = [], 0


def _with_text(blocks: DataFrame, block_bytes: int, n_tasks: int) -> DataFrame:
    schema = StructType([*blocks.schema, StructField("csv_text", BinaryType())])
    raw_blocks = blocks.repartition(n_tasks, "path", "start").mapInArrow(
        partial(_read_blocks, block_bytes), schema
    )
    return raw_blocks.withColumn("csv_text", col("csv_text").cast("string"))


def _with_header_and_row_offset(blocks: DataFrame) -> DataFrame:
    """Add ``header`` and ``rows_before`` from the preceding blocks of the same file, and drop the block text."""
    lines = split_lines("csv_text")
    n_lines = col("n_lines")
    stats = checkpointed(
        blocks.withColumns({"n_lines": F.size(lines), "header": get(lines, 0)}).drop(
            "csv_text"
        )
    )
    file_window = Window.partitionBy("path")
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        stats.withColumn("is_blank", F.max(n_lines).over(file_window) == 0)
        .filter((n_lines > 0) | (col("is_blank") & (col("start") == 0)))
        .withColumn("header", first("header", ignorenulls=True).over(preceding_window))
        .withColumn("rows_before", F.sum(n_lines).over(preceding_window) - 1)
        .drop("n_lines", "is_blank")
    )


def read_file_chunks(files: DataFrame, block_bytes: int | None = None) -> DataFrame:
    """Read the files in a materialized listing with ``path`` and ``size``, returning one row per chunk.

    Each chunk keeps the listing's other columns. Its ``csv_text`` holds the file's header (the first non-empty line)
    and about ``block_bytes`` of data rows. ``rows_before`` counts the data rows in preceding chunks and is null for the
    first chunk. Every file produces at least one chunk, even if it is empty.
    """
    spark = files.sparkSession
    block_bytes = block_bytes or BLOCK_BYTES
    size = col("size")
    ship_package(spark)
    n_files, n_bytes, max_size = files.agg(
        count("*"), zeroifnull(F.sum(size)), zeroifnull(F.max(size))
    ).first()
    min_tasks = math.ceil(
        (n_bytes + n_files * FILE_OPEN_COST_BYTES) / (BLOCKS_PER_TASK * BLOCK_BYTES)
    )
    n_tasks = max(
        min(get_task_count(spark), n_files + n_bytes // block_bytes), min_tasks, 1
    )

    start_offsets = sequence(lit(0), greatest(size - 1, lit(0)), lit(block_bytes))
    null_columns = {
        "header": lit(None).cast("string"),
        "rows_before": lit(None).cast("long"),
    }
    blocks = files.withColumn("start", explode(start_offsets)).withColumns(null_columns)
    if max_size > block_bytes:
        indexed_blocks = _with_header_and_row_offset(
            _with_text(blocks.filter(size > block_bytes), block_bytes, n_tasks)
        )
        blocks = blocks.filter(size <= block_bytes).unionByName(indexed_blocks)
    chunks = _with_text(blocks, block_bytes, n_tasks).withColumn(
        "csv_text", concat_ws("\r\n", "header", "csv_text")
    )
    return chunks.drop("path", "size", "start", "header")
