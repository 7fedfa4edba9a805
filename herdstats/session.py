"""Spark session setup for the jobs."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from importlib import resources
from threading import Lock

from pyspark import SparkConf
from pyspark.sql import SparkSession

from herdstats.sources import filesystem
from herdstats.sources.workspace import get_checkpoint_folder

# Joins on skewed unit, herd, run or study keys rely on adaptive query execution to split large partitions.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_shipped_to = weakref.WeakSet()
_ship_lock = Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the library defaults, overridden by ``settings``."""
    conf = (
        SparkConf()
        .setAppName("herdstats")
        .setAll([*DEFAULT_SETTINGS.items(), *(settings or {}).items()])
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def unless_configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def _archive_modules(archive: zipfile.ZipFile, folder, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _archive_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, whether or not the executors have it installed."""
    with _ship_lock:
        if spark.sparkContext in _shipped_to:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            _archive_modules(archive, resources.files(__package__), __package__)
        path = (
            f"{get_checkpoint_folder(spark)}/herdstats/package-{uuid.uuid4().hex}.zip"
        )
        filesystem.write_new_file(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(filesystem.qualified(spark, path))
        _shipped_to.add(spark.sparkContext)
