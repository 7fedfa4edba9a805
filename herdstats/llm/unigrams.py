"""A full-vocabulary unigram model with add-one smoothing, used as a baseline for language model scores."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    size,
    struct,
)

from herdstats.llm.arrays import (
    GOLDEN_RATIO_64,
    KeySet,
    sizes_to_offsets,
    sums,
    to_list_array,
    with_default,
)
from herdstats.llm.frames import (
    arrow_struct_column,
    count_keys,
    staged,
    temp_column_name,
)
from herdstats.llm.text import LOWER_WHITE_SPACE, Chunk, iter_chunks
from herdstats.sources.workspace import checkpointed

# Counts are broadcast for tokens with a relative frequency of at least 1 / FREQUENT_TOKENS, which caps the broadcast at
# that many entries. The remaining tokens include no hot keys and are looked up with a join.
FREQUENT_TOKENS = 2_000_000


def _tokenize(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    words = chunk.words(LOWER_WHITE_SPACE)
    return np.insert(
        words.hashes, words.offsets[1:], GOLDEN_RATIO_64
    ), words.offsets + np.arange(len(words.offsets))


def _score_frequent(frequent: Broadcast, texts: pa.Array) -> Iterator[dict]:
    frequent_keys, log_counts = frequent.value
    for chunk in iter_chunks(texts):
        tokens, offsets = _tokenize(chunk)
        positions = frequent_keys.positions(tokens)
        rare_tokens = to_list_array(
            tokens[positions < 0].view(np.int64),
            sizes_to_offsets(sums(positions < 0, offsets)),
        )
        yield {
            "tokens": np.diff(offsets),
            "log_counts": sums(log_counts[positions], offsets),
            "rare": rare_tokens,
        }


def score_unigrams(docs: DataFrame, train_docs: DataFrame) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and the log10 probability ``base_score``.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. A token seen c times in
    N training tokens with vocabulary size V has probability (c + 1) / (N + V + 1). Null texts are treated as empty.
    """
    counts = staged(count_keys(train_docs, lambda chunk, _: _tokenize(chunk)[0]))
    total_tokens, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    top_counts = counts.filter(col("count") >= total_tokens / FREQUENT_TOKENS).toArrow()
    frequent = KeySet(top_counts["key"].to_numpy()), with_default(
        np.log10(top_counts["count"].to_numpy() + 1.0)
    )
    score_fn = partial(
        _score_frequent, docs.sparkSession.sparkContext.broadcast(frequent)
    )

    row_id_col = temp_column_name()
    partial_col = temp_column_name()
    rare_col = temp_column_name()
    partial_scores = docs.withColumn(
        partial_col,
        arrow_struct_column(
            "tokens long, log_counts double, rare array<long>", score_fn, col("text")
        ),
    )
    partial_scores = checkpointed(
        partial_scores.drop("text").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    rare_by_row = (
        partial_scores.select(row_id_col, explode(col(partial_col).rare).alias("key"))
        .join(counts, "key")
        .groupBy(row_id_col)
    )
    agg_exprs = count("*").alias("known"), F.sum(log10(col("count") + 1)).alias("logs")
    rare_scores = rare_by_row.agg(struct(*agg_exprs).alias(rare_col))
    n_tokens = col(partial_col).tokens
    log_count_sum = col(partial_col).log_counts + coalesce(col(rare_col).logs, lit(0.0))
    score_cols = {
        "n_tokens": n_tokens,
        "n_known": n_tokens
        - col(partial_col).rare
        + coalesce(col(rare_col).known, lit(0)),
        "train_tokens": lit(total_tokens).cast("long"),
        "base_score": log_count_sum
        - n_tokens * float(np.log10(total_tokens + vocab_size + 1)),
    }
    with_rare_count = partial_scores.withColumn(
        partial_col, col(partial_col).withField("rare", size(col(partial_col).rare))
    )
    return (
        with_rare_count.join(rare_scores, row_id_col, "left")
        .withColumns(score_cols)
        .drop(row_id_col, partial_col, rare_col)
    )
