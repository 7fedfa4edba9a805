"""Test building sharded lookup structures."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from herdstats.llm.mapped import build_shards
from herdstats.session import ship_package
from herdstats.sources import filesystem


@pytest.mark.parametrize("count", [0, 5])
def test_shards_are_written_by_tasks_and_round_trip_exactly(spark, monkeypatch, count):
    ship_package(spark)
    monkeypatch.setattr(
        filesystem,
        "write_new_file",
        lambda *_: pytest.fail("A shard was saved outside its task"),
    )
    df = spark.range(256 * count).withColumn("shard", col("id") % 5)
    index = build_shards(
        df, 2, lambda table: {"bytes": np.sort(table["id"].to_numpy()).astype(np.uint8)}
    )
    actual = {shard: arrays["bytes"].tolist() for shard, arrays in index.open().items()}
    assert actual == {
        shard: [row_id % 256 for row_id in range(shard, 256 * count, 5)]
        for shard in range(count)
    }
