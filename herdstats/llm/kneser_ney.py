"""Interpolated modified Kneser-Ney character models (Chen and Goodman, 1999), stored in sorted hash arrays.

P(symbol | context) = (kept + freed * P(symbol | shorter context)) / total, where ``kept`` is the n-gram's discounted
count, and ``freed`` and ``total`` are the sums of the context's discounts and counts. The base case is the uniform
distribution over all of Unicode. Spark counts n-grams of whole code points, so no two scripts share a symbol.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    element_at,
    least,
    lit,
    try_divide,
    when,
)

from herdstats.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_search,
    sizes_to_offsets,
    runs,
    mix64,
    sums,
    to_list_array,
    with_default,
)
from herdstats.llm.frames import chunks_by_group, staged, staging, with_arrow_columns
from herdstats.llm.ngrams import BOUNDARY, EMPTY, StagedModel
from herdstats.llm.text import Chunk
from herdstats.session import ship_package

# Alphabet size: the boundary symbol plus every Unicode code point.
ALPHABET = 1 + sys.maxunicode + 1

# Defaults for an unseen n-gram or context, which back off to the lower-order probability.
_UNSEEN_DEFAULTS = {"kept": 0, "freed": 1, "total": 1}
_CHUNKS_PER_AGGREGATION = 8


def _keys(ngrams: np.ndarray) -> np.ndarray:
    """Hash each n-gram. Throughout this module, n-grams are array columns with the last symbol in the first row."""
    keys = np.full(ngrams.shape[1], EMPTY, np.uint64)
    for symbols in ngrams:
        keys *= GOLDEN_RATIO_64
        keys ^= keys >> np.uint64(32)
        keys += symbols
    return mix64(keys).view(np.int64)


def _dense_rank(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each value's dense rank. Values must be non-negative; small ones skip the sort."""
    bound = values.max() + 1
    if bound > 8 * len(values):
        return np.unique(values, return_inverse=True)
    seen = np.zeros(bound, bool)
    ranks = np.empty(bound, np.int64)
    seen[values] = True
    distinct = np.flatnonzero(seen)
    ranks[distinct] = np.arange(len(distinct))
    return distinct, ranks[values]


def _extract_ngrams(
    chunk: Chunk, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct lowercased n-grams, the index of the n-gram ending at each symbol, and the text offsets."""
    texts = [text.decode(errors="replace").lower() for text in chunk.texts()]
    offsets = sizes_to_offsets([len(text) + 1 for text in texts])
    symbols = np.frombuffer(
        " ".join([*texts, ""]).encode("utf-32-le"), np.uint32
    ) + np.int64(1)
    symbols[offsets[1:] - 1] = BOUNDARY
    alphabet, symbol_ranks = _dense_rank(symbols)
    ngrams, ngram_ids = alphabet[None], symbol_ranks
    for _ in range(order - 1):
        # The boundary is the lowest symbol, so its rank equals its value.
        symbol_ranks = np.roll(symbol_ranks, 1)
        symbol_ranks[offsets[:-1]] = BOUNDARY
        extended, ngram_ids = _dense_rank(ngram_ids * len(alphabet) + symbol_ranks)
        ngrams = np.vstack(
            [ngrams[:, extended // len(alphabet)], alphabet[extended % len(alphabet)]]
        )
    return ngrams.astype(np.uint32), ngram_ids, offsets


def _lookup_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return the keys of every n-gram suffix and its context, as an array of shape ``(order, 2, n_ngrams)``."""
    return np.array(
        [
            [_keys(ngrams[:size]), _keys(ngrams[1:size])]
            for size in range(1, len(ngrams) + 1)
        ]
    )


class HashArrays:
    """Lookup table of model entries, sorted by group and key for binary search."""

    def __init__(self, entries: pa.Table):
        entries = entries.sort_by([("group", "ascending"), ("key", "ascending")])
        groups, starts, sizes = np.unique(
            entries["group"].to_numpy(), return_index=True, return_counts=True
        )
        self.keys = entries["key"].to_numpy()
        self.ranges = dict(zip(groups.tolist(), zip(starts, starts + sizes)))
        self.kept, self.freed, self.total = (
            with_default(entries[name].to_numpy(), _UNSEEN_DEFAULTS[name])
            for name in _UNSEEN_DEFAULTS
        )

    def probabilities(
        self, ngrams: np.ndarray, groups: Iterable[int]
    ) -> Iterator[np.ndarray]:
        """For each group's model, yield the probability of each n-gram's last symbol given its context."""
        unique_keys, inverse = np.unique(_lookup_keys(ngrams), return_inverse=True)
        for group in groups:
            start, end = self.ranges.get(group, (0, 0))
            indices = binary_search(self.keys[start:end], unique_keys)
            indices[indices >= 0] += start
            probability = 1 / ALPHABET
            for ngram, context in indices[inverse]:
                probability = (
                    self.kept[ngram] + self.freed[context] * np.float64(probability)
                ) / self.total[context]
            yield probability


@dataclass(frozen=True)
class _CharacterCoder:
    """Computes each text's code length under the models of the first ``compared`` groups."""

    order: int
    compared: int

    def code_lengths(
        self, table: HashArrays, texts: pa.Array, groups: pa.Array
    ) -> dict:
        bits = np.zeros((len(texts), self.compared))
        lengths = np.zeros(len(texts), np.int64)
        for _, rows, chunk in chunks_by_group(texts, groups):
            ngrams, ngram_ids, offsets = _extract_ngrams(chunk, self.order)
            lengths[rows] = np.diff(offsets)
            for model_index, probabilities in enumerate(
                table.probabilities(ngrams, range(self.compared))
            ):
                bits[rows, model_index] = -sums(
                    np.log2(probabilities)[ngram_ids], offsets
                )
        return {
            "bits": to_list_array(
                bits.ravel(), self.compared * np.arange(len(texts) + 1)
            ),
            "symbols": lengths,
        }

    def needed_keys(self, block: pa.Table) -> np.ndarray:
        parts = chunks_by_group(block["text"], block["group"])
        return np.concatenate(
            [
                np.unique(_lookup_keys(_extract_ngrams(chunk, self.order)[0]))
                for _, _, chunk in parts
            ]
        )


@dataclass(frozen=True)
class CharacterModels(StagedModel):
    """One character model per group id, stored as staged ``entries`` keyed by ``group`` and ``key``."""

    order: int
    entries: DataFrame

    def _coding(self, compared: int | None) -> tuple[_CharacterCoder, Callable]:
        return (
            _CharacterCoder(self.order, 1 if compared is None else compared),
            HashArrays,
        )


def _count_partition_ngrams(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_chunk(group: int, chunk: Chunk) -> pa.Table:
        ngrams, ngram_ids, _ = _extract_ngrams(chunk, len(names))
        columns = [
            np.full(ngrams.shape[1], group, np.int32),
            *ngrams.astype(np.int32),
            np.bincount(ngram_ids),
        ]
        return pa.table(columns, ["group", *names, "count"])

    tables = (
        count_chunk(group, chunk)
        for batch in batches
        for group, _, chunk in chunks_by_group(*batch.columns)
    )
    for parts in batched(tables, _CHUNKS_PER_AGGREGATION):
        merged = (
            pa.concat_tables(parts)
            .group_by(["group", *names], use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from merged.rename_columns(parts[0].column_names).to_batches()


def count_character_ngrams(docs: DataFrame, order: int, group: Column) -> DataFrame:
    """Count character n-grams per group id. Returns ``group, symbols, count``, with ``symbols`` in reverse order."""
    if order < 1:
        raise ValueError("The order must be positive")
    ship_package(docs.sparkSession)
    names = [f"back_{lag}" for lag in range(order)]
    schema = ", ".join(f"{name} int" for name in ("group", *names)) + ", count long"
    partial_counts = docs.select("text", group).mapInArrow(
        partial(_count_partition_ngrams, names), schema
    )
    counts = partial_counts.groupBy("group", *names).agg(F.sum("count").alias("count"))
    return counts.select("group", array(*names).alias("symbols"), "count")


def estimate_discounts(counts: DataFrame, n_ngrams: Column | int = 1) -> DataFrame:
    """Estimate the discounts for counts of 1, 2 and 3+ per group and n-gram size.

    Invalid estimates fall back to half the count. Each input row represents ``n_ngrams`` n-grams with its ``count``.
    """
    count_of_counts = {
        count: F.sum(when(col("count") == count, n_ngrams).otherwise(0))
        for count in (1, 2, 3, 4)
    }
    scale = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])

    def compute_discount(count: int) -> Column:
        estimate = count - (count + 1) * scale * try_divide(
            count_of_counts[count + 1], count_of_counts[count]
        )
        return when((estimate > 0) & (estimate < count), estimate).otherwise(count / 2)

    return counts.groupBy("group", "size").agg(
        array(*map(compute_discount, (1, 2, 3))).alias("discounts")
    )


def _hash_ngrams(symbols: pa.Array) -> Iterator[dict]:
    for start, count in zip(*runs(symbols.value_lengths().to_numpy())):
        ngrams = (
            symbols[start : start + count]
            .flatten()
            .to_numpy()
            .view(np.uint32)
            .reshape(count, -1)
            .T
        )
        yield {"key": _keys(ngrams), "context": _keys(ngrams[1:])}


def train_kneser_ney(counted: DataFrame, order: int) -> CharacterModels:
    """Train one model per group from the staged output of ``count_character_ngrams``.

    Counts for the same n-gram are summed. Lower orders use continuation counts: the number of distinct symbols that
    precede the n-gram.
    """
    levels = [counted.groupBy("group", "symbols").agg(F.sum("count").alias("count"))]
    for size in range(order - 1, 0, -1):
        levels.append(
            levels[-1]
            .groupBy("group", F.slice("symbols", 1, size).alias("symbols"))
            .count()
        )
    hashed = with_arrow_columns(
        reduce(DataFrame.union, levels),
        "key long, context long",
        _hash_ngrams,
        col("symbols"),
    )
    with staging(counted.sparkSession) as stage:
        counts = stage(hashed.withColumn("size", F.size("symbols")).drop("symbols"))
        discount = element_at("discounts", least("count", lit(3)).cast("int"))
        discounted = counts.join(
            broadcast(estimate_discounts(counts)), ["group", "size"]
        )
        ngrams = discounted.select(
            "group", "key", (col("count") - discount).alias("kept")
        )
        contexts = discounted.select(
            "group",
            col("context").alias("key"),
            discount.alias("freed"),
            col("count").alias("total"),
        )
        agg_exprs = (
            coalesce(F.sum(name), lit(default)).cast("float").alias(name)
            for name, default in _UNSEEN_DEFAULTS.items()
        )
        entries = (
            ngrams.unionByName(contexts, allowMissingColumns=True)
            .groupBy("group", "key")
            .agg(*agg_exprs)
        )
        return CharacterModels(order, staged(entries))
