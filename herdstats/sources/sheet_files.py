"""Read collar sheets from CSV files in cohort folders, and write converted records as CSV.

Spark's CSV source applies one header to all files in a scan, which would assign the wrong check dates to the other
sheets. Files are instead listed by ``listing`` and read by ``line_scan``, in chunks that include their file's header.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    substring_index,
    upper,
    xxhash64,
)

from herdstats.functions.text import MISSING
from herdstats.operators.distribution import ensure_min_partitions
from herdstats.session import ship_package
from herdstats.sources import filesystem
from herdstats.sources.line_scan import read_file_chunks
from herdstats.sources.listing import FileLedger, list_files, resolve_filesystem
from herdstats.sources.workspace import checkpointed, new_scratch_folder


def sheet_pattern(spark: SparkSession, path: str) -> str:
    """Build a file glob from a path to a folder, a single sheet, or a glob of either.

    The ``.csv`` extension is optional for a single sheet.
    """
    path = filesystem.qualified(spark, path)
    if filesystem.is_folder(spark, path):
        return f"{filesystem.literal_glob(path)}/*"
    is_csv_path = "csv" in path.rpartition("/")[2]
    sheet_path = path if is_csv_path else f"{path}.csv"
    if filesystem.exists(spark, sheet_path):
        return filesystem.literal_glob(sheet_path)
    if filesystem.literal_glob(path) != path:
        return path if is_csv_path else f"{path}/*"
    raise FileNotFoundError(f"There is no folder or sheet at {path}")


def scan_files(
    spark: SparkSession, pattern: str, block_bytes: int | None = None
) -> DataFrame:
    """Read the folder, name, upload time and text of files matching a ``sheet_pattern``, via ``read_file_chunks``."""
    return read_file_chunks(checkpointed(list_files(spark, pattern)), block_bytes)


def watch_files(
    spark: SparkSession,
    pattern: str,
    files_per_batch: int,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Stream the files currently matching a ``sheet_pattern`` as ``FileLedger`` entries for ``read_file_chunks``.

    When the ``ledger_dir`` of a previous call is reused, a restarted stream gets only newly arrived files.
    """
    ledger = FileLedger(
        spark, pattern, ledger_dir or new_scratch_folder(spark, "ledger")
    )
    ledger.poll(files_per_batch)
    return ledger.stream()


def tag_cohort(
    files: DataFrame,
    layout: str,
    species: str | None,
    age_class: str | None,
    sex: str | None,
) -> DataFrame:
    """Add a ``file_id`` and the cohort labels shared by all their animals to listed or scanned files."""
    labels = {"layout": layout, "species": species, "age_class": age_class, "sex": sex}
    columns = {name: lit(label).cast("string") for name, label in labels.items()}
    return files.withColumns({"file_id": xxhash64("folder", "file_name"), **columns})


def _sanitize_path_segment(name: str) -> str:
    """Convert an untrusted name to a single path segment, preventing path traversal and hidden names."""
    return re.sub(r"[^A-Za-z0-9_()-]|^_|^$", "-", name)[-150:]


def _write_uploads(
    path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_filesystem(path)
    for batch in batches:
        for upload in batch.to_pylist():
            folder = f"{root}/{_sanitize_path_segment(upload['folder'])}"
            temp_path = f"{folder}/.{uuid.uuid4().hex}"
            fs.create_dir(folder)
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write((upload["csv_text"] or "").encode())
            fs.move(temp_path, f"{folder}/{upload['file_id']}.csv")
        yield pa.record_batch({"n_files": [batch.num_rows]})


def unpack_uploads(uploads: DataFrame, root: str) -> tuple[str, int]:
    """Restore archived uploads as files in cohort folders, and return their glob pattern and the file count.

    Files are written on executors and named only by ID, so task retries are idempotent.
    """
    spark = uploads.sparkSession
    ship_package(spark)
    root = filesystem.qualified(spark, root)
    files = ensure_min_partitions(uploads.select("file_id", "folder", "csv_text"))
    write_counts = files.mapInArrow(partial(_write_uploads, root), "n_files long")
    n_files = write_counts.agg(F.sum("n_files")).first()[0] or 0
    return f"{filesystem.literal_glob(root)}/*/*.csv", n_files


def label_unpacked(
    files: DataFrame, uploads: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a listing of files from ``unpack_uploads`` to their original upload IDs, names and cohort labels."""
    file_id = substring_index("file_name", ".", 1).try_cast("long")
    return files.select(file_id.alias("file_id"), "path", "size").join(
        uploads.drop("csv_text"), "file_id", how
    )


def read_unpacked(uploads: DataFrame, root: str) -> DataFrame:
    """Restore uploads under ``root`` and read them as sheet files. Raise an error if a restored file is missing."""
    pattern, _ = unpack_uploads(uploads, root)
    files = label_unpacked(list_files(uploads.sparkSession, pattern), uploads, "right")
    missing_file_error = raise_error(
        concat(lit("The restored file was not found for upload "), "file_id")
    )
    return read_file_chunks(
        checkpointed(files.withColumn("path", coalesce("path", missing_file_error)))
    )


def validate_output_dir(spark: SparkSession, output_dir: str, pattern: str) -> None:
    """Raise ``ValueError`` if ``output_dir`` is, or is inside, an input folder of the ``sheet_pattern``."""
    folder_glob = pattern.rpartition("/")[0]
    ancestor = "/".join(
        filesystem.qualified(spark, output_dir).split("/")[: folder_glob.count("/") + 1]
    )
    if filesystem.matches(spark, ancestor, folder_glob):
        raise ValueError(
            f"The output folder {output_dir} must lie outside the input folders"
        )


def write_records(records: DataFrame, columns: Sequence[str], path: str) -> None:
    """Write database records as CSV with headers, sorted by animal across part files in name order."""
    flags = {
        name: upper(col(name).cast("string"))
        for name, dtype in records.dtypes
        if dtype == "boolean"
    }
    sorted_records = records.orderBy("folder", "id", "seq").withColumns(flags)
    filesystem.backup_existing_path(records.sparkSession, path)
    sorted_records.select(
        *(col(name.lower()).alias(name) for name in columns)
    ).write.csv(
        path,
        header=True,
        nullValue=MISSING,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
