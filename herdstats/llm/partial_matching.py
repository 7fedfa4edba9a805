"""Score texts with byte-level prediction by partial matching: PPMC (Moffat, 1990), pretrained on a corpus.

Each byte is encoded in the longest context in which it was observed, after an escape from each longer known context.
A context's escape count is its number of distinct successor bytes. After an escape, those bytes are excluded from the
next shorter context.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright

from herdstats.llm.arrays import binary_search, with_default
from herdstats.llm.frames import staged, temp_column_name
from herdstats.llm.ngrams import BOUNDARY, EMPTY, NgramModel, KeyPacking, count_ngrams
from herdstats.llm.text import Chunk

# 256 byte values plus the end-of-text symbol.
ALPHABET = 257

_VALUES = ("count", "total", "escapes", "excluded")


class ContextTrie:
    """A trie of reversed byte strings, with nodes stored in level order.

    ``count`` is a node's n-gram frequency. For the node as a context, ``total`` is the sum of its successor counts,
    ``escapes`` is its escape count, and ``excluded`` is the amount subtracted from its parent's total after an escape.
    Node -1 represents any unseen string.
    """

    def __init__(self, packing: KeyPacking, entries: pa.Table):
        order = np.argsort(entries["key"].to_numpy())
        keys = entries["key"].to_numpy()[order]
        self.packing = packing
        self.root = binary_search(keys, np.array([EMPTY]))
        self.edges = self._edges(binary_search(keys, keys >> packing.bits), keys)
        self.count, self.total, self.escapes, self.excluded = (
            with_default(_downcast_counts(entries[name].to_numpy()[order]))
            for name in _VALUES
        )

    def _edges(self, parents: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return parents << self.packing.bits | keys & (1 << self.packing.bits) - 1

    def _children(self, parents: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return np.where(
            parents >= 0, binary_search(self.edges, self._edges(parents, keys)), -1
        )

    def probabilities(self, keys: np.ndarray, _: Iterable[int]) -> Iterator[np.ndarray]:
        # Visit contexts shortest first. numerator / denominator is the probability in the longest known context so far.
        ngrams = contexts = self.root
        numerator = np.ones(1)
        denominator = np.full(1, float(ALPHABET))
        for depth, (ngram_keys, context_keys, parent_idx) in enumerate(
            self.packing.levels(keys)
        ):
            ngrams = self._children(ngrams[parent_idx], ngram_keys)
            contexts = (
                self._children(contexts[parent_idx], context_keys)
                if depth
                else contexts[parent_idx]
            )
            numerator = numerator[parent_idx]
            denominator = denominator[parent_idx]
            count = self.count[ngrams]
            escapes = self.escapes[contexts].astype(float)
            escaped = (escapes > 0) & (count == 0)
            numerator[escaped] *= escapes[escaped] / (
                denominator[escaped] - self.excluded[contexts[escaped]]
            )
            numerator = np.where(count > 0, count, numerator)
            denominator = np.where(
                escapes > 0, self.total[contexts] + escapes, denominator
            )
        yield numerator / denominator


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _encode_bytes(chunk: Chunk, _: int) -> tuple[np.ndarray, np.ndarray]:
    symbols = np.frombuffer(chunk.data.lower(), np.uint8).astype(np.uint16) + 1
    symbols[chunk.offsets[1:] - 1] = BOUNDARY
    return symbols, chunk.offsets


def train_partial_matching(docs: DataFrame, context_bytes: int = 4) -> NgramModel:
    """Train a PPMC model on all texts, with A-Z lower-cased, using contexts of up to ``context_bytes`` (at most 4)."""
    packing = KeyPacking(context_bytes + 1, ALPHABET)
    counts_df = count_ngrams(docs, packing, _encode_bytes)
    backoff_df = counts_df.select(
        col("key").alias("shorter"), col("count").alias("excluded")
    )
    successors_df = counts_df.join(
        backoff_df, shiftright("key", packing.bits) == col("shorter"), "left"
    ).select(
        col("context").alias("key"),
        col("count").alias("total"),
        lit(1).alias("escapes"),
        coalesce("excluded", lit(1)).alias("excluded"),
    )
    nodes = (
        counts_df.select("key", "count")
        .unionByName(successors_df, allowMissingColumns=True)
        .groupBy("key")
    )
    entries_df = nodes.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in _VALUES)
    )
    return NgramModel(packing, _encode_bytes, staged(entries_df), ContextTrie)


def score_partial_matching(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Add ``score``, the log10 probability of the full ``text`` and its end-of-text symbol, and ``bits_per_byte``.

    Null text is treated as empty, so only the end-of-text symbol is scored. A model trained on an empty corpus gives
    a uniform distribution. Rows are scored independently, so identical texts get identical scores and empty input
    gives empty output. Existing columns with the output names are overwritten.
    """
    temp_col = temp_column_name()
    bits = col(temp_col).bits[0]
    scores = {
        "score": -bits * math.log10(2),
        "bits_per_byte": bits / col(temp_col).symbols,
    }
    return model.with_code_lengths(docs, temp_col).withColumns(scores).drop(temp_col)
