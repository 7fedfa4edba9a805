"""Distributed file listing and incremental file discovery, run on executors instead of the driver.

Spark's built-in file sources keep every path on the driver, and silently skip empty files and names that start with
``_`` or ``.``. This module expands a glob one directory level at a time in Spark tasks and returns a DataFrame.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit

from herdstats.operators.distribution import with_row_number, spread
from herdstats.session import ship_package
from herdstats.sources import filesystem
from herdstats.sources.workspace import temporary_table

FILE_SCHEMA = (
    "path string, folder string, file_name string, size bigint, uploaded_at timestamp"
)

# File streams ignore files much older than the newest one seen. Lift that limit so late uploads are never dropped.
UNLIMITED_FILE_AGE = "36500d"

_GLOB_TOKEN = re.compile(r"\\.|\[[^\]]+\]|\{[^}]*\}|.", re.DOTALL)
# Hadoop's naming conventions for local checksum sidecar files and in-progress copies.
_CHECKSUM = re.compile(r"\..+\.crc", re.DOTALL)
_IN_PROGRESS_SUFFIX = "._COPYING_"
_ENTRIES_PER_BATCH = 10_000


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and the path within it, for use on executors."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def _unescape_glob(glob: str) -> str:
    return re.sub(r"\\(.)", r"\1", glob)


def _is_literal(glob: str) -> bool:
    return filesystem.literal_glob(_unescape_glob(glob)) == glob


def _glob_to_regex(glob: str) -> str:
    def translate_token(token: str) -> str:
        if len(token) > 1 and token[0] == "[":
            return re.sub(r"^\[!", "[^", token)
        if len(token) > 1 and token[0] == "{":
            return f"(?:{'|'.join(map(_glob_to_regex, token[1:-1].split(',')))})"
        return {"*": ".*", "?": "."}.get(token, re.escape(token[-1]))

    return "".join(map(translate_token, _GLOB_TOKEN.findall(glob)))


def _iter_matching_entries(folder: str, glob: str) -> Iterator[FileInfo]:
    fs, fs_path = resolve_filesystem(folder)
    if _is_literal(glob):
        yield fs.get_file_info(f"{fs_path}/{_unescape_glob(glob)}")
        return
    name_regex = re.compile(_glob_to_regex(glob), re.DOTALL)
    for entry in fs.get_file_info(FileSelector(fs_path, allow_not_found=True)):
        if name_regex.fullmatch(entry.base_name) and not _CHECKSUM.fullmatch(
            entry.base_name
        ):
            yield entry


def _list_folders(
    glob: str, kind: FileType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (
        (
            f"{folder}/{entry.base_name}",
            folder,
            entry.base_name,
            entry.size,
            entry.mtime,
        )
        for batch in batches
        for folder in batch["path"].to_pylist()
        for entry in _iter_matching_entries(folder, glob)
        if entry.type == kind
    )
    types = (
        pa.string(),
        pa.string(),
        pa.string(),
        pa.int64(),
        pa.timestamp("us", "UTC"),
    )
    names = [field.split()[0] for field in FILE_SCHEMA.split(", ")]
    for entry_batch in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.record_batch(list(map(pa.array, zip(*entry_batch), types)), names)


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the files matching a qualified glob, including hidden and empty ones. Each folder is listed by one task.

    Every action recomputes the listing, so materialize the result when several steps need a consistent snapshot.
    """
    ship_package(spark)
    *folder_globs, file_glob = pattern.split("/")
    depth = next(
        (i for i, glob in enumerate(folder_globs) if not _is_literal(glob)),
        len(folder_globs),
    )
    folders = spark.range(0, 1, 1, 1).select(
        lit(_unescape_glob("/".join(folder_globs[:depth]))).alias("path")
    )
    for glob in folder_globs[depth:]:
        subfolders = folders.mapInArrow(
            partial(_list_folders, glob, FileType.Directory), FILE_SCHEMA
        )
        folders = spread(subfolders.select("path"), "path")
    return folders.mapInArrow(
        partial(_list_folders, file_glob, FileType.File), FILE_SCHEMA
    )


class FileLedger:
    """A persistent, append-only log of the files matching a glob, each with a consecutive ``offset``.

    ``poll`` appends new files and ``stream`` reads the log as a stream. Entries are immutable, so a micro-batch replayed
    after a restart gets the same files even if the folders have changed. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, pattern: str, folder: str):
        self.spark = spark
        self.pattern = pattern
        self.folder = str(folder)
        filesystem.make_folder(spark, self.folder)

    def _read(self, reader) -> DataFrame:
        return reader.schema(f"{FILE_SCHEMA}, offset bigint").parquet(
            filesystem.literal_glob(self.folder)
        )

    def entries(self) -> DataFrame:
        return self._read(self.spark.read)

    def stream(self) -> DataFrame:
        """Stream the ledger entries, with one micro-batch per batch written by ``poll``."""
        return self._read(
            self.spark.readStream.options(
                maxFilesPerTrigger=1, maxFileAge=UNLIMITED_FILE_AGE
            )
        )

    def poll(self, files_per_batch: int) -> int:
        """Append new files, oldest first, in batches of at most ``files_per_batch``, and return the number of files.

        A file that was logged while empty is logged again once it has content. In-progress copies are skipped until
        they complete.
        """
        has_content = (col("size") > 0).alias("has_content")
        logged = self.entries()
        listing = list_files(self.spark, self.pattern).filter(
            ~col("file_name").endswith(_IN_PROGRESS_SUFFIX)
        )
        new_files = listing.select("*", has_content).join(
            logged.select("path", has_content), ["path", "has_content"], "anti"
        )
        with temporary_table(self.spark, new_files.drop("has_content")) as new_files:
            if n_new := new_files.count():
                row_index = col("position") - 1
                (
                    with_row_number(new_files, [], ["uploaded_at", "path"])
                    .repartitionById(
                        -(-n_new // files_per_batch),
                        floor(row_index / files_per_batch).cast("int"),
                    )
                    .select(
                        *new_files.columns, (row_index + logged.count()).alias("offset")
                    )
                    .write.parquet(self.folder, mode="append")
                )
            return n_new
