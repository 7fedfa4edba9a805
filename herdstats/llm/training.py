"""Distributed classifier training on a bounded sample of labelled documents, using iterative parameter mixing."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, struct, xxhash64

from herdstats.llm.arrays import from_list_array, to_list_array
from herdstats.llm.frames import shuffle_cleanup, staged
from herdstats.operators.distribution import broadcast_if_small

ROWS_PER_SHARD = 2_500

_SEGMENT_LENGTH = 1 << 14


def logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, *extra_cols: Column
) -> DataFrame:
    """Sample at most ``max_rows`` documents labelled 0 or 1, selected by a hash of ``doc_id``.

    The output columns are ``text``, ``extra_cols``, ``label`` and ``rank`` (the hash). Other label values, including
    null, are ignored, as are ids with conflicting labels. Examples are deduplicated by id.
    """
    labels_by_doc = labels.filter(col("label").cast("double").isin(0, 1)).groupBy(
        "doc_id"
    )
    valid_labels = labels_by_doc.agg(
        avg(col("label").cast("double")).alias("label")
    ).filter("label IN (0, 1)")
    matched_labels = valid_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).withColumn("rank", xxhash64("doc_id"))
    sampled_labels = broadcast_if_small(
        staged(matched_labels.orderBy("rank").limit(max_rows))
    )
    examples = docs.select("doc_id", struct("text", *extra_cols).alias("example")).join(
        sampled_labels, "doc_id"
    )
    return (
        examples.groupBy("rank", "label")
        .agg(F.max("example").alias("example"))
        .select("example.*", "label", "rank")
    )


def _average_updates(piece: pa.Table) -> pa.Table:
    updates = from_list_array(piece.sort_by("shard")["change"])[0].reshape(
        len(piece), -1
    )
    mean = updates.sum(axis=0) / np.maximum(np.count_nonzero(updates, axis=0), 1)
    return pa.table(
        {"piece": piece["piece"][:1], "change": [mean.astype(np.float32).tobytes()]}
    )


def train_in_shards(
    examples: DataFrame,
    state: np.ndarray,
    epochs: int,
    train_fn: Callable[[np.ndarray, pa.Table, int], None],
) -> np.ndarray:
    """Train on staged examples that have a ``rank`` column and return the updated model state.

    In each epoch, every shard calls ``train_fn(state, examples, epoch)`` on its own copy of the state, with its examples
    in a reproducible random order. Each parameter's update is averaged over only the shards that changed it, so that
    rare features learn as fast as common ones. Averaging runs on the executors, so the driver collects only one state.
    """
    sc = examples.sparkSession.sparkContext
    n_shards = math.ceil(examples.count() / ROWS_PER_SHARD)
    if not n_shards:
        return state
    sharded = examples.withColumn("shard", pmod("rank", lit(n_shards))).repartition(
        4 * n_shards, "shard"
    )
    for epoch in range(epochs):
        broadcast_state = sc.broadcast(state)

        def compute_update(table: pa.Table) -> pa.Table:
            order = np.argsort(table["rank"].to_numpy())[
                np.random.default_rng(epoch).permutation(len(table))
            ]
            local_state = broadcast_state.value.copy()
            train_fn(local_state, table.take(order), epoch)
            delta = (local_state - broadcast_state.value).ravel().astype(np.float32)
            segments = to_list_array(
                delta, np.append(np.arange(0, len(delta), _SEGMENT_LENGTH), len(delta))
            )
            shard_ids = pa.repeat(table["shard"][0], len(segments))
            return pa.table(
                {
                    "piece": np.arange(len(segments)),
                    "shard": shard_ids,
                    "change": segments,
                }
            )

        updates = sharded.groupBy("shard").applyInArrow(
            compute_update, "piece long, shard long, change array<float>"
        )
        with shuffle_cleanup(examples.sparkSession):
            means = (
                updates.groupBy("piece")
                .applyInArrow(_average_updates, "piece long, change binary")
                .collect()
            )
        state = state + np.frombuffer(
            b"".join(segment for _, segment in sorted(means)), np.float32
        ).reshape(state.shape)
        broadcast_state.destroy()
    return state
