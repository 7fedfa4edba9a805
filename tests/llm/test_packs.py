"""Tests for packed record lookups under skew, where every requester needs the same hot key."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from herdstats.llm import packs
from herdstats.llm.packs import (
    PACK_SCHEMA,
    REQUEST_DTYPE,
    PackedTable,
    as_records,
    pack,
    unpack,
)
from herdstats.session import ship_package

N_ASKERS, N_KEYS = 600, 500


@pytest.fixture
def squares(spark, monkeypatch):
    """Return a table of squares, requests for key 0 plus one other key per requester, and request counts per bucket."""
    monkeypatch.setattr(packs, "BUCKET_REQUESTS", 60)
    ship_package(spark)
    table = PackedTable.of(
        spark.range(N_KEYS).selectExpr("id AS key", "id * id AS square")
    )
    batches = (
        as_records(REQUEST_DTYPE, 2, key=[0, requester + 1], asker=requester)
        for requester in range(N_ASKERS)
    )
    requests = pa.concat_tables(
        pack(records, records["key"] % table.n_buckets) for records in batches
    )
    requests = spark.createDataFrame(requests.combine_chunks(), PACK_SCHEMA)
    return (
        table,
        requests,
        requests.groupBy("bucket").agg(F.sum("n_records").alias("n_requests")),
    )


@pytest.mark.parametrize("known_buckets", ["true", "bucket = 0", "false"])
def test_lookup_returns_each_match_once_regardless_of_load_estimates(
    squares, known_buckets
):
    table, requests, bucket_loads = squares
    responses = table.look_up(requests, bucket_loads.filter(known_buckets)).toArrow()
    requesters = np.repeat(
        responses["bucket"].to_numpy(), responses["n_records"].to_numpy()
    )
    expected = [
        (requester, (key, key**2))
        for requester in range(N_ASKERS)
        for key in (0, requester + 1)
        if key < N_KEYS
    ]
    assert Counter(
        zip(requesters.tolist(), unpack(responses, table.kind).tolist())
    ) == Counter(expected)


def test_hot_key_requests_are_distributed_across_tasks(squares):
    table, requests, bucket_loads = squares
    salted_requests, _, _ = table.shared_out(requests, bucket_loads)
    assert bucket_loads.agg(F.max("n_requests")).first()[0] > N_ASKERS
    assert (
        max(
            row[1]
            for row in salted_requests.groupBy("bucket").sum("n_records").collect()
        )
        < N_ASKERS / 3
    )
