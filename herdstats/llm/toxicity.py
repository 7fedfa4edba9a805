"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams, trained with FTRL-Proximal.

Features are hashed into a fixed-size vector, and feature selection is left to the L1 penalty. A feature's value is the
square root of its frequency in the text, scaled by its log-count ratio between toxic and clean texts (Wang and Manning,
2012). This lets a few discriminative words stand out from thousands of neutral ones even with few labels.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log, when

from herdstats.llm.arrays import from_list_array, runs, sums, to_list_array
from herdstats.llm.frames import (
    count_keys,
    shuffle_cleanup,
    staging,
    with_arrow_columns,
)
from herdstats.llm.text import LOWER_ALPHANUMERIC, Chunk, Words, iter_chunks
from herdstats.llm.training import sample_labelled_docs, logistic, train_in_shards

# Bigrams, and skip-grams with gaps of one and two words.
PATTERNS = ((0, 1), (0, 2), (0, 3))
# Word prefixes of these byte lengths are also used as unigrams, so that inflected forms share a weight.
STEM_LENGTHS = (5, 7)
# Unigrams get a separate slot range to avoid hash collisions with the far more numerous word pairs.
WORD_SLOTS, PAIR_SLOTS = 1 << 20, 1 << 18
N_SLOTS = WORD_SLOTS + PAIR_SLOTS

# A feature's scale is 1 if it is e**3 times as common in one class as in the other, after smoothing by _PRIOR_TEXTS.
_UNIT_LOG_RATIO, _PRIOR_TEXTS = 3.0, 2.0
_PAIR_SCALE = 0.4
# Frequencies are normalised to a typical text length. Lengths are padded so that one word cannot dominate a short text.
_TYPICAL_WORDS, _PADDING_WORDS = 400, 40


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser (McMahan et al., 2013). The state has rows z and n; its last column is the intercept.

    The L1 and L2 penalties are per epoch and scale with the epoch count to match the loss accumulated in z.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray, epochs: int) -> np.ndarray:
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1 * epochs, 0)
        return -thresholded_z / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2 * epochs
        )

    def learn(self, state: np.ndarray, examples: pa.Table, epoch: int) -> None:
        (features, offsets), (values, _) = from_list_array(
            examples["features"]
        ), from_list_array(examples["values"])
        features = np.insert(features, offsets[1:], -1)
        values = np.insert(values, offsets[1:], 1.0)
        bounds = pairwise((offsets + np.arange(len(offsets))).tolist())
        for label, (start, end) in zip(examples["label"].to_pylist(), bounds):
            indices = features[start:end]
            x = values[start:end]
            z, n = state[:, indices]
            weights = self.weights(z, n, epoch + 1)
            gradient = (logistic(weights @ x) - label) * x
            new_n = n + gradient**2
            state[:, indices] = (
                z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
                new_n,
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of the ``slots`` with non-zero weights after L1: at most ``N_SLOTS``, typically a few hundred."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float


def _extract_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the hash slots and text indices of its occurrences."""
    for hashes, word_indices in (
        (words.hashes, slice(None)),
        *map(words.stems, STEM_LENGTHS),
    ):
        yield hashes.view(np.int64) & WORD_SLOTS - 1, words.owners[word_indices]
    for hashes, word_indices in map(words.windows, PATTERNS):
        yield WORD_SLOTS + (hashes.view(np.int64) & PAIR_SLOTS - 1), words.owners[
            word_indices
        ]


def _build_sparse_features(
    chunk: Chunk, slot_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return features in CSR form as (slots, text offsets, square-root frequencies), filtered by ``slot_mask`` if given."""
    words = chunk.words(LOWER_ALPHANUMERIC)
    key_arrays = []
    for slots, text_indices in _extract_features(words):
        key_arrays.append(
            (text_indices << 32 | slots)[
                slice(None) if slot_mask is None else slot_mask[slots]
            ]
        )
    packed_keys = np.sort(np.concatenate(key_arrays))
    starts, counts = runs(packed_keys)
    text_indices = packed_keys[starts] >> 32
    slots = packed_keys[starts] & 0xFFFFFFFF
    frequencies = (
        counts
        * (_TYPICAL_WORDS + _PADDING_WORDS)
        / (words.counts[text_indices] + _PADDING_WORDS)
    )
    return (
        slots,
        np.searchsorted(text_indices, np.arange(len(chunk) + 1)),
        np.sqrt(frequencies),
    )


def _compute_feature_scales(sample: DataFrame) -> np.ndarray:
    """Compute each slot's scale from its toxic-to-clean log-count ratio. Slots seen in fewer than two texts get 0."""
    doc_count = col("count")
    is_toxic = col("group")
    counts = count_keys(
        sample,
        lambda chunk, _: _build_sparse_features(chunk)[0],
        col("label").cast("int"),
    )
    class_counts = F.sum(doc_count * is_toxic).alias("toxic"), F.sum(
        doc_count * (1 - is_toxic)
    ).alias("clean")
    counts = counts.groupBy("key").agg(*class_counts)
    toxic_rate = sample.agg(
        (count_if(col("label") == 1) + 1) / (count("*") + 2)
    ).first()[0]
    ratio = (col("toxic") / toxic_rate + _PRIOR_TEXTS) / (
        col("clean") / (1 - toxic_rate) + _PRIOR_TEXTS
    )
    scale = (log(ratio) / _UNIT_LOG_RATIO) ** 2 * when(
        col("key") < WORD_SLOTS, 1.0
    ).otherwise(_PAIR_SCALE)
    with shuffle_cleanup(sample.sparkSession):
        scale_table = (
            counts.filter("toxic + clean > 1")
            .select(col("key").cast("int"), scale.cast("float"))
            .toArrow()
        )
    scales = np.zeros(N_SLOTS, np.float32)
    scales[scale_table[0].to_numpy()] = scale_table[1].to_numpy()
    return scales


def _train_epoch(
    optimiser: Ftrl,
    scales: Broadcast,
    state: np.ndarray,
    examples: pa.Table,
    epoch: int,
) -> None:
    remaining_labels = examples["label"].to_numpy()
    for chunk in iter_chunks(examples["text"]):
        labels, remaining_labels = np.split(remaining_labels, [len(chunk)])
        slots, offsets, sqrt_freqs = _build_sparse_features(chunk)
        values = to_list_array(scales.value[slots] * sqrt_freqs, offsets)
        encoded = pa.table(
            {
                "features": to_list_array(slots, offsets),
                "values": values,
                "label": labels,
            }
        )
        optimiser.learn(state, encoded, epoch)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    epochs: int = 5,
    optimiser: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train on at most ``max_rows`` documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Regardless of the training texts, only vectors of length ``N_SLOTS`` are collected or broadcast. With no training
    examples, the model scores every text 0.5.
    """
    with staging(docs.sparkSession) as stage:
        sample = stage(sample_labelled_docs(docs, labels, max_rows))
        scales = docs.sparkSession.sparkContext.broadcast(
            _compute_feature_scales(sample)
        )
        z, n = train_in_shards(
            sample,
            np.zeros((2, N_SLOTS + 1), np.float32),
            epochs,
            partial(_train_epoch, optimiser, scales),
        )
    weights, (intercept,) = np.split(
        optimiser.weights(z, n, epochs).astype(float), [-1]
    )
    weights *= scales.value
    scales.destroy()
    return ToxicityModel(np.flatnonzero(weights), weights[weights != 0], intercept)


def _score_texts(model: Broadcast, texts: pa.Array) -> Iterator[dict]:
    model = model.value
    has_weight = np.zeros(N_SLOTS, bool)
    has_weight[model.slots] = True
    for chunk in iter_chunks(texts):
        slots, offsets, sqrt_freqs = _build_sparse_features(chunk, has_weight)
        contributions = model.weights[np.searchsorted(model.slots, slots)] * sqrt_freqs
        yield {"score": logistic(model.intercept + sums(contributions, offsets))}


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that ``text`` as a whole is toxic.

    Scores use relative frequencies, so length alone does not affect them; to find a toxic passage in a long document,
    score its passages separately. Null and empty texts score the same as a text with no weighted features. Rows are
    scored independently without a shuffle, so identical texts get identical scores and empty input gives empty output.
    An existing ``score`` column is replaced and all other columns are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_arrow_columns(
        docs, "score double", partial(_score_texts, broadcast_model), col("text")
    )
