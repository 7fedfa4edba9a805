"""Score quality with a factorisation machine (Rendle, 2010) over hashed words, text statistics and metadata."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, xxhash64

from herdstats.llm.arrays import (
    from_list_array,
    offsets_to_group_ids,
    runs,
    sums,
    to_list_array,
)
from herdstats.llm.frames import staged, with_arrow_columns
from herdstats.llm.text import WHITE_SPACE, Chunk, Words, iter_chunks
from herdstats.llm.training import sample_labelled_docs, logistic, train_in_shards

# Byte classes whose relative frequencies in a text are used as features.
BYTE_KINDS = (
    string.ascii_uppercase,
    string.digits,
    "#$%&*+<=>@\\^_`{}~",
    "|/",
    "!?",
    ".,;:",
    "\n",
)

# Number of feature slots reserved for statistics and metadata, after the hashed word slots.
OTHER_SLOTS = 1 << 12

_BATCH_ROWS = 16
_LEARNING_RATE = 0.5
_FACTOR_RATE = 0.05
_PENALTY = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine with one parameter row per hashed feature: the linear weight, then the latent factors."""

    parameters: np.ndarray
    metadata: Sequence[str | Column]


def _count_slots_per_text(
    hashes: np.ndarray, doc_idx: np.ndarray, slots: int
) -> tuple[np.ndarray, ...]:
    """Count hashes by text and slot. Return the text indices, slots and counts, sorted by text and then slot."""
    keys = np.sort(doc_idx * slots + (hashes.view(np.int64) & (slots - 1)))
    starts, counts = runs(keys)
    return *np.divmod(keys[starts], slots), counts


def _text_statistics(
    chunk: Chunk, words: Words, distinct_words: np.ndarray
) -> np.ndarray:
    """Return one row of dense features per text, at roughly unit scale. The first column is the bias term, 1."""
    n_bytes = np.diff(chunk.offsets)
    n_words = np.maximum(words.counts, 1)
    lengths = words.ends - words.starts
    trigrams, starts = words.windows(range(3))
    doc_idx = words.owners[starts]
    distinct_trigrams = np.bincount(
        _count_slots_per_text(trigrams, doc_idx, 1 << 48)[0], minlength=len(chunk)
    )
    adjacent_repeats = np.bincount(
        doc_idx, words.hashes[starts] == words.hashes[starts + 1], len(chunk)
    )
    return np.column_stack(
        [
            np.ones(len(chunk)),
            words.counts == 0,
            np.log1p(words.counts) / 5 - 1,
            np.log1p(sums(lengths, words.offsets) / n_words) - 2,
            sums(lengths == 1, words.offsets) / n_words,
            sums(lengths > 20, words.offsets) / n_words,
            distinct_words / n_words - 0.5,
            (np.maximum(words.counts - 2, 0) - distinct_trigrams) / n_words,
            adjacent_repeats / n_words,
            *(
                2 * np.sqrt(chunk.count(byte_class.encode()) / n_bytes)
                for byte_class in BYTE_KINDS
            ),
        ]
    )


def _vectorize(
    slots: int, texts: pa.Array, metadata: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each chunk's sparse feature vectors in CSR format: feature indices, values and row offsets."""
    remaining_metadata = from_list_array(metadata)[0].reshape(len(texts), -1)
    for chunk in iter_chunks(texts):
        chunk_metadata, remaining_metadata = np.split(remaining_metadata, [len(chunk)])
        words = chunk.words(WHITE_SPACE)
        doc_idx, features, counts = _count_slots_per_text(
            words.hashes, words.owners, slots
        )
        offsets = np.searchsorted(doc_idx, np.arange(len(chunk) + 1))
        stats = _text_statistics(chunk, words, np.diff(offsets))
        n_stats = stats.shape[1]
        metadata_slots = n_stats + chunk_metadata % (OTHER_SLOTS - n_stats)
        extra_features = slots + np.hstack(
            (np.broadcast_to(np.arange(n_stats), stats.shape), metadata_slots)
        )
        insert_idx = np.repeat(offsets[:-1], extra_features.shape[1])
        values = np.insert(
            np.sqrt(counts / words.counts[doc_idx]),
            insert_idx,
            np.hstack((stats, np.ones(chunk_metadata.shape))).ravel(),
        )
        offsets += extra_features.shape[1] * np.arange(len(offsets))
        yield np.insert(features, insert_idx, extra_features.ravel()), values.astype(
            np.float32
        ), offsets


def margins(terms: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's log-odds and the sum of its ``terms`` (parameter rows multiplied by feature values).

    The pairwise interactions sum to half the difference between the factors' squared sum and their sum of squares.
    """
    totals = sums(terms, offsets).astype(np.float64)
    sum_squares = sums(np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), offsets)
    return totals[:, 0] + 0.5 * ((totals[:, 1:] ** 2).sum(axis=1) - sum_squares), totals


def _train_epoch(state: np.ndarray, examples: pa.Table, _: int) -> None:
    """Run one AdaGrad epoch on the logistic loss. ``state`` holds the parameters and accumulated squared gradients."""
    parameters, grad_sq_sum = state
    learning_rates = np.append(
        _LEARNING_RATE, np.full(parameters.shape[1] - 1, _FACTOR_RATE)
    )
    for batch in examples.to_batches(_BATCH_ROWS):
        (features, offsets), (values, _) = from_list_array(
            batch["features"]
        ), from_list_array(batch["values"])
        doc_idx = offsets_to_group_ids(offsets)
        terms = parameters[features] * values[:, None]
        log_odds, totals = margins(terms, offsets)
        term_grads = totals[doc_idx] - terms
        term_grads[:, 0] = 1
        term_grads *= (
            (logistic(log_odds) - batch["label"].to_numpy())[doc_idx] * values
        )[:, None]
        order = np.argsort(features, kind="stable")
        starts, _ = runs(features[order])
        active_features = features[order[starts]]
        gradient = (
            np.add.reduceat(term_grads[order], starts)
            + _PENALTY * parameters[active_features]
        )
        grad_sq_sum[active_features] += gradient**2
        parameters[active_features] -= (
            learning_rates * gradient / np.sqrt(1 + grad_sq_sum[active_features])
        )


def _hashed(metadata: Sequence[str | Column]) -> Column:
    hashes = (xxhash64(lit(i), column) for i, column in enumerate(metadata))
    return array(*hashes).cast("array<long>")


def _encode(slots: int, texts: pa.Array, metadata: pa.Array) -> Iterator[dict]:
    for features, values, offsets in _vectorize(slots, texts, metadata):
        yield {
            "features": to_list_array(features.astype(np.int32), offsets),
            "values": to_list_array(values, offsets),
        }


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str | Column] = (),
    max_rows: int = 20_000,
    hash_bits: int = 15,
    factors: int = 7,
    epochs: int = 5,
) -> QualityModel:
    """Train on up to ``max_rows`` documents labelled 1 (good) or 0 (bad) in ``labels`` (``doc_id``, ``label``).

    ``metadata`` lists categorical columns or expressions; null is its own category. The model has a fixed size of
    about 2**hash_bits * (1 + factors) parameters. With no training examples, every text scores about 0.5.
    """
    slots = 1 << hash_bits
    sample_df = sample_labelled_docs(
        docs, labels, max_rows, _hashed(metadata).alias("metadata")
    )
    inputs = col("text"), col("metadata")
    train_df = with_arrow_columns(
        sample_df,
        "features array<int>, values array<float>",
        partial(_encode, slots),
        *inputs,
    )
    state = np.zeros((2, slots + OTHER_SLOTS, 1 + factors), np.float32)
    state[0, :, 1:] = np.random.default_rng(0).normal(
        0, 0.03, (slots + OTHER_SLOTS, factors)
    )
    parameters, _ = train_in_shards(
        staged(train_df.drop("text", "metadata")), state, epochs, _train_epoch
    )
    return QualityModel(parameters, metadata)


def _score(
    parameters: Broadcast, texts: pa.Array, metadata: pa.Array
) -> Iterator[dict]:
    for features, values, offsets in _vectorize(
        len(parameters.value) - OTHER_SLOTS, texts, metadata
    ):
        terms = parameters.value.take(features, axis=0) * values[:, None]
        yield {"score": logistic(margins(terms, offsets)[0])}


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is of good quality. Runtime is linear in text length.

    Null text is treated as empty. Rows are scored independently without a shuffle, so identical texts get identical
    scores and empty input gives empty output. An existing ``score`` column is overwritten; all others are preserved.
    """
    score_batch = partial(
        _score, docs.sparkSession.sparkContext.broadcast(model.parameters)
    )
    return with_arrow_columns(
        docs, "score double", score_batch, col("text"), _hashed(model.metadata)
    )
