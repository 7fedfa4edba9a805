"""Test the deterministic sample points used in forecasts."""

from statistics import NormalDist

import numpy as np
from pyspark.sql.functions import xxhash64

from herdstats.functions import points
from tests.support import make_dataframe


def test_hashes_match_spark_xxhash64(spark):
    longs = np.array([0, -1, 2**62, 7])
    ints = np.array([5, 0, -3, 2**31 - 1], np.int32)
    expected = (
        make_dataframe(spark, "a bigint, b int", zip(longs, ints))
        .select(xxhash64("a", "b"))
        .collect()
    )
    assert points.hashed(longs, ints).view(np.int64).tolist() == [
        row[0] for row in expected
    ]


def test_truncated_normal_points_match_inverse_cdf():
    seeds = points.hashed(np.arange(50))
    axes = ["a", "b", "c"]
    normal = NormalDist()
    probabilities = normal.cdf(-1.5) + points.uniform(seeds, axes) * (
        1 - 2 * normal.cdf(-1.5)
    )
    actual = points.truncated_normal(seeds, axes, np.full(100, 1.5))
    np.testing.assert_allclose(
        actual, np.vectorize(normal.inv_cdf)(probabilities), atol=1e-11
    )
