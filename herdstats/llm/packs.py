"""Shuffle large numbers of small records as one binary value per bucket to avoid Spark's per-row overhead."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from herdstats.llm.arrays import runs, spans
from herdstats.operators.distribution import broadcast_if_small, get_task_count

PACK_SCHEMA = "bucket int, n_records long, records binary"
# Approximate number of records a task sorts or searches at a time.
RECORDS_PER_BUCKET = 500_000
# Approximate maximum number of lookup requests per bucket. Buckets above this limit are replicated.
BUCKET_REQUESTS = 1_000_000
# A lookup request: ``key`` is the lookup key and ``asker`` is the bucket that receives the matching records.
REQUEST_DTYPE = np.dtype([("key", np.int64), ("asker", np.int32)])


def bucket_count(spark: SparkSession, n_records: float) -> int:
    """Return the number of buckets for ``n_records``. It is odd so that unhashed keys also distribute well."""
    return max(math.ceil(n_records / RECORDS_PER_BUCKET), get_task_count(spark)) | 1


def as_records(
    kind: np.dtype, length: int, /, **fields: np.ndarray | float
) -> np.ndarray:
    """Build a structured array of ``length`` records from the given fields, zero-filling the remaining fields."""
    records = np.zeros(length, kind)
    for name, values in fields.items():
        records[name] = values
    return records


def as_table(records: np.ndarray) -> pa.Table:
    return pa.table(
        {name: np.ascontiguousarray(records[name]) for name in records.dtype.names}
    )


def pack(records: np.ndarray, buckets: np.ndarray) -> pa.Table:
    """Serialize records into one ``PACK_SCHEMA`` row per non-empty bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts, sizes = runs(buckets[order])
    offsets = pa.array(np.append(starts, len(order)) * records.itemsize, pa.int32())
    buffers = [
        None,
        offsets.buffers()[1],
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    payloads = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.table(
        {
            "bucket": buckets[order[starts]].astype(np.int32),
            "n_records": sizes,
            "records": payloads,
        }
    )


def unpack(packs: pa.Table | pa.RecordBatch, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(
        b"".join(payload.as_buffer() for payload in packs["records"]), kind
    )


def group_by_bucket(df: DataFrame, n_buckets: int) -> GroupedData:
    """Group by ``bucket``, with one partition per bucket."""
    return df.repartitionById(n_buckets, "bucket").groupBy("bucket")


def added_up(records: np.ndarray, sum_fields: Sequence[str]) -> np.ndarray:
    """Sum ``sum_fields`` by ``key`` and return one record per key, sorted by key."""
    order = np.argsort(np.ascontiguousarray(records["key"]))
    starts, _ = runs(records["key"][order])
    aggregated = records.take(order[starts])
    for name in sum_fields:
        aggregated[name] = np.add.reduceat(records[name][order], starts)
    return aggregated


@dataclass(frozen=True)
class PackedTable:
    """Packed records of dtype ``kind``, bucketed by their integer ``key`` modulo ``n_buckets``.

    ``count`` and ``toArrow`` behave as they would on a DataFrame of the unpacked records.
    """

    packs: DataFrame
    kind: np.dtype
    n_buckets: int

    @classmethod
    def of(cls, df: DataFrame) -> "PackedTable":
        """Pack a materialized DataFrame of numeric columns."""
        dtype = np.dtype(
            [
                (field.name, field.type.to_pandas_dtype())
                for field in to_arrow_schema(df.schema)
            ]
        )
        n_buckets = bucket_count(df.sparkSession, df.count())

        def pack_bucket(bucket: pa.Table) -> pa.Table:
            records = as_records(
                dtype,
                len(bucket),
                **{name: bucket[name].to_numpy() for name in dtype.names},
            )
            return pack(records, bucket["bucket"].to_numpy())

        bucketed_df = df.withColumn("bucket", pmod("key", lit(n_buckets)).cast("int"))
        return cls(
            group_by_bucket(bucketed_df, n_buckets).applyInArrow(
                pack_bucket, PACK_SCHEMA
            ),
            dtype,
            n_buckets,
        )

    @property
    def sparkSession(self) -> SparkSession:
        return self.packs.sparkSession

    def count(self) -> int:
        return self.packs.agg(zeroifnull(F.sum("n_records"))).first()[0]

    def toArrow(self) -> pa.Table:
        return as_table(unpack(self.packs.toArrow(), self.kind))

    def each_pack(
        self, func: Callable[[np.ndarray], pa.Table], schema: str = PACK_SCHEMA
    ) -> DataFrame:
        """Apply ``func`` to the records of each pack, without a shuffle."""
        dtype = self.kind

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield from func(unpack(batch[i : i + 1], dtype)).to_batches()

        return self.packs.mapInArrow(map_batches, schema)

    def each_bucket(self, func: Callable[[np.ndarray], pa.Table]) -> DataFrame:
        """Group the records by bucket and apply ``func``, which must return new packs, to each group."""
        dtype = self.kind
        return group_by_bucket(self.packs, self.n_buckets).applyInArrow(
            lambda packs: func(unpack(packs, dtype)), PACK_SCHEMA
        )

    def look_up(self, requests: DataFrame, request_counts: DataFrame) -> DataFrame:
        """Look up ``REQUEST_DTYPE`` requests, bucketed like this table, by binary search on each bucket's sorted keys.

        ``request_counts`` is a materialized estimate of ``n_requests`` per bucket, used only for load balancing.
        """
        dtype = self.kind

        def join_bucket(probe: pa.Table, build: pa.Table) -> pa.Table:
            probe, build = unpack(probe, REQUEST_DTYPE), unpack(build, dtype)
            probe, build = (
                records.take(np.argsort(np.ascontiguousarray(records["key"])))
                for records in (probe, build)
            )
            starts, ends = (
                np.searchsorted(build["key"], probe["key"], side)
                for side in ("left", "right")
            )
            return pack(
                build.take(spans(starts, ends - starts)),
                np.repeat(probe["asker"], ends - starts),
            )

        *sides, n_buckets = self.shared_out(requests, request_counts)
        grouped_requests, grouped_packs = (
            group_by_bucket(side, n_buckets) for side in sides
        )
        return grouped_requests.cogroup(grouped_packs).applyInArrow(
            join_bucket, PACK_SCHEMA
        )

    def shared_out(
        self, requests: DataFrame, request_counts: DataFrame
    ) -> tuple[DataFrame, DataFrame, int]:
        """Salt skewed buckets and return the salted requests, the replicated packs and the new bucket count.

        Every requester needs the hot keys, so requests for them grow with the corpus regardless of the bucket count.
        """
        skewed_df = request_counts.select(
            "bucket", (ceil(col("n_requests") / BUCKET_REQUESTS) - 1).alias("n_copies")
        )
        skewed_df = skewed_df.filter("n_copies > 0")
        n_extra = skewed_df.agg(F.sum("n_copies")).first()[0]
        if not n_extra:
            return requests, self.packs, self.n_buckets
        skewed_df, n_copies, salt = (
            broadcast_if_small(skewed_df),
            zeroifnull("n_copies"),
            col("copy"),
        )
        # Replicas of a bucket get consecutive extra bucket IDs, so no request matches more than one replica.
        replica_bucket = self.n_buckets + pmod(F.hash("bucket") + salt, lit(n_extra))
        bucket = (
            when(salt == 0, col("bucket"))
            .otherwise(replica_bucket)
            .cast("int")
            .alias("bucket")
        )

        def apply_salt(packs: DataFrame, salt_expr: Column) -> DataFrame:
            return (
                packs.join(skewed_df, "bucket", "left")
                .withColumn("copy", salt_expr)
                .select(bucket, "n_records", "records")
            )

        salted_df = apply_salt(requests, pmod(xxhash64("records"), n_copies + 1))
        return (
            salted_df,
            apply_salt(self.packs, explode(sequence(lit(0), n_copies))),
            self.n_buckets + n_extra,
        )
