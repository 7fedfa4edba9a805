"""Record packs with columnar compression, for tables that would otherwise be larger than their corpus.

Within a task, records are stored as *columns*: a 2-D integer array with one row per field.
"""

import gc
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, zeroifnull

from herdstats.llm.arrays import sizes_to_offsets, runs, spans
from herdstats.llm.packs import (
    RECORDS_PER_BUCKET,
    BUCKET_REQUESTS,
    PACK_SCHEMA,
    as_records,
    as_table,
    group_by_bucket,
)
from herdstats.llm.word_keys import SortedKeys, fast_mod, run_offsets


def choose_bucket_count(spark: SparkSession, n_records: float) -> int:
    """Return an odd bucket count large enough to hold ``n_records`` and use every core."""
    return (
        max(
            math.ceil(n_records / RECORDS_PER_BUCKET),
            spark.sparkContext.defaultParallelism,
        )
        | 1
    )


@cache
def freeze_imports() -> None:
    """Exclude loaded modules from garbage collection, once per worker, to avoid scanning them after every task."""
    gc.collect()
    gc.freeze()


def coalesce_records(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate record batches until they reach a task's sort batch size. Larger packs compress better."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.shape[-1]
        if n_buffered >= RECORDS_PER_BUCKET:
            yield np.concatenate(buffer, -1)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer, -1)


def _as_bytes(columns: np.ndarray) -> np.ndarray:
    """Return a byte view indexed by field, record and byte position."""
    return columns.view(np.uint8).reshape(*columns.shape, columns.itemsize)


@dataclass(frozen=True)
class RecordLayout:
    """Encoding for records of dtype ``kind``: fields of one integer type, ending in ``n_hashes`` recurring hashes.

    Hashes are compressed as whole values. Other fields are byte-shuffled, which suits small numbers and sorted keys.
    A pack omits byte positions that are always zero, and starts with a bitmap of the positions it contains.
    """

    kind: np.dtype
    n_hashes: int = 0

    def pack_columns(self, columns: np.ndarray, buckets: np.ndarray) -> pa.Table:
        """Compress records into ``PACK_SCHEMA`` rows, one per non-empty bucket."""
        if (buckets[1:] < buckets[:-1]).any():
            order = np.argsort(
                buckets.astype(np.min_scalar_type(buckets.max())), kind="stable"
            )
            columns = columns.take(order, 1)
            buckets = buckets.take(order)
        numbers, hashes = np.split(
            np.ascontiguousarray(columns, self.kind[0]), [len(columns) - self.n_hashes]
        )
        is_used = _as_bytes(np.bitwise_or.reduce(numbers, axis=1)) > 0
        numbers, header, (fields, byte_pos) = (
            _as_bytes(numbers),
            np.packbits(is_used).tobytes(),
            np.nonzero(is_used),
        )
        # Hash bytes are uniformly distributed, so use a negative level to skip entropy coding them.
        codec = pa.Codec("zstd", -3 if self.n_hashes else 1)
        offsets = run_offsets(buckets)
        compressed = []
        for start, end in pairwise(offsets.tolist()):
            data = b"".join(
                [*hashes[:, start:end], numbers[fields, start:end, byte_pos].ravel()]
            )
            compressed.append(header + codec.compress(data))
        packs = [
            buckets[offsets[:-1]].astype(np.int32),
            np.diff(offsets),
            pa.array(compressed, pa.binary()),
        ]
        return pa.table(packs, ["bucket", "n_records", "records"])

    def columns(self, packs: pa.Table | pa.RecordBatch) -> np.ndarray:
        offsets = sizes_to_offsets(packs["n_records"].to_numpy()).tolist()
        codec = pa.Codec("zstd")
        columns = np.zeros((len(self.kind), offsets[-1]), self.kind[0])
        numbers, hashes = np.split(columns, [len(columns) - self.n_hashes])
        numbers, header_cache, header_size = (
            _as_bytes(numbers),
            {},
            math.ceil(len(numbers) * columns.itemsize / 8),
        )
        for payload, (start, end) in zip(
            packs["records"].to_pylist(), pairwise(offsets)
        ):
            header, size = payload[:header_size], end - start
            if header not in header_cache:
                header_cache[header] = divmod(
                    np.flatnonzero(np.unpackbits(np.frombuffer(header, np.uint8))),
                    columns.itemsize,
                )
            (fields, byte_pos), hash_bytes = (
                header_cache[header],
                size * self.n_hashes * columns.itemsize,
            )
            data = codec.decompress(
                memoryview(payload)[header_size:], hash_bytes + size * len(fields)
            )
            hashes[:, start:end] = np.ndarray(
                (self.n_hashes, size), columns.dtype, data
            )
            numbers[fields, start:end, byte_pos] = np.ndarray(
                (len(fields), size), np.uint8, data, hash_bytes
            )
        return columns

    def pack(self, records: np.ndarray, buckets: np.ndarray) -> pa.Table:
        return self.pack_columns(
            np.array([records[name] for name in self.kind.names]), buckets
        )

    def unpack(self, packs: pa.Table | pa.RecordBatch) -> np.ndarray:
        columns = self.columns(packs)
        return as_records(
            self.kind, columns.shape[1], **dict(zip(self.kind.names, columns))
        )


# Requests carry only a key's upper 32 bits. Responses carry full keys, so occasional false positives are harmless.
_REQUEST_LAYOUT = RecordLayout(np.dtype([("prefix", np.int32), ("asker", np.int32)]))
# Keys per batch, sized so that the working arrays fit in a core's CPU cache.
_CACHED_KEYS = 1 << 14
# A bucket lookup takes little longer than task startup, so each task processes several buckets.
_ANSWERED_PER_TASK = 3


@dataclass(frozen=True)
class CompressedTable:
    """Records whose first field is a 64-bit hash ``key``, stored as one key-sorted pack per ``key % n_buckets``.

    Supports counting and collecting like a DataFrame of those records.
    """

    packs: DataFrame
    layout: RecordLayout
    n_buckets: int

    @property
    def sparkSession(self) -> SparkSession:
        return self.packs.sparkSession

    def count(self) -> int:
        return self.packs.agg(zeroifnull(F.sum("n_records"))).first()[0]

    def toArrow(self) -> pa.Table:
        return as_table(self.layout.unpack(self.packs.toArrow()))

    def copies_for(self, n_requests: float) -> int:
        """Return the number of replicas per bucket needed to serve ``n_requests`` in total."""
        return max(math.ceil(n_requests / self.n_buckets / BUCKET_REQUESTS), 1)

    def look_up(self, requests: DataFrame, n_replicas: int) -> DataFrame:
        """Return all matches for ``build_lookup_requests`` rows, packed by requester. May include false positives."""
        layout = self.layout

        def look_up_bucket(request_data: pa.Table, records: pa.Table) -> pa.Table:
            freeze_imports()
            request_data = _REQUEST_LAYOUT.columns(request_data)
            records = layout.columns(records)
            prefixes = (records[0] >> 32).astype(np.int32)
            starts, sizes = runs(prefixes)
            positions = SortedKeys(prefixes.take(starts)).positions(request_data[0])
            matched = np.flatnonzero(positions < len(starts))
            responses = np.sort(
                request_data[1].take(matched).astype(np.int64) << 32
                | positions.take(matched)
            )
            responses = responses.take(run_offsets(responses)[:-1])
            starts, sizes = (
                values.take(responses & 0xFFFFFFFF) for values in (starts, sizes)
            )
            return layout.pack_columns(
                records.take(spans(starts, sizes), 1), np.repeat(responses >> 32, sizes)
            )

        base_bucket = col("bucket") * n_replicas
        replicas = self.packs.withColumn(
            "bucket", explode(sequence(base_bucket, base_bucket + n_replicas - 1))
        )
        n_tasks = choose_bucket_count(
            self.sparkSession,
            self.n_buckets * n_replicas * RECORDS_PER_BUCKET / _ANSWERED_PER_TASK,
        )
        grouped_requests, grouped_records = (
            group_by_bucket(df, n_tasks) for df in (requests, replicas)
        )
        return grouped_requests.cogroup(grouped_records).applyInArrow(
            look_up_bucket, PACK_SCHEMA
        )


def build_lookup_requests(
    keys: np.ndarray, requester: int, n_buckets: int, n_replicas: int
) -> pa.Table:
    """Pack deduplicated ``CompressedTable`` requests for ``keys``, with responses routed to bucket ``requester``."""
    # Combine bucket and prefix into one integer, so a single sort partitions requests and makes duplicates adjacent.
    sort_keys = np.empty(len(keys), np.int64)
    for start in range(0, len(keys), _CACHED_KEYS):
        batch = keys[start : start + _CACHED_KEYS]
        sort_keys[start : start + _CACHED_KEYS] = (
            fast_mod(batch, n_buckets) << 32 | batch >> 32 & 0xFFFFFFFF
        )
    sort_keys.sort()
    sort_keys = sort_keys.take(run_offsets(sort_keys)[:-1])
    requests = np.empty((2, len(sort_keys)), np.int32)
    requests[0], requests[1] = sort_keys, requester
    sort_keys >>= 32
    return _REQUEST_LAYOUT.pack_columns(
        requests, sort_keys.astype(np.int32) * n_replicas + requester % n_replicas
    )
