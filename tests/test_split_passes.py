"""Test per-task partial aggregation in a pass over multi-shard fits."""

from functools import partial

import pyarrow as pa
from pyspark.sql.functions import col

from herdstats.fitting import shards
from herdstats.fitting.rate_model import RateModel
from herdstats.models import KNOWN_FATE
from tests.made_up_shards import rate_row


def test_task_emits_one_partial_sum_array_for_all_its_shards(spark, monkeypatch):
    n_shards = 8 * spark.sparkContext.defaultParallelism
    partial_sum_counts = []
    original_aggregate = shards.added_up
    make_shard = partial(
        rate_row,
        KNOWN_FATE,
        "cSex_cTime_cSpace_nCov",
        1,
        n_shards=n_shards,
        tolerance=1e9,
    )
    shard_table = pa.Table.from_batches(
        make_shard(shard=i, is_lead=i == 0) for i in range(n_shards)
    )

    def aggregate_spy(df, keys, name):
        partial_sum_counts.append(df.filter(col(name).isNotNull()).count())
        return original_aggregate(df, keys, name)

    monkeypatch.setattr(shards, "added_up", aggregate_spy)
    fits = shards.fit(
        spark.createDataFrame(shard_table.combine_chunks()),
        ["study_id"],
        partial(RateModel, KNOWN_FATE),
        {},
    )
    assert fits.filter("converged").count() == n_shards
    assert 0 < max(partial_sum_counts) <= n_shards / 8
