"""Interpolated modified Kneser-Ney models over 64-bit word hashes, with no vocabulary or n-gram pruning.

A model assigns high probability to its training texts regardless of their content. To avoid this leakage, scoring is
leave-one-out: each word is scored using counts from the other texts and from the preceding words of its own text.
Duplicates must not leak either, so an n-gram is counted once per distinct passage that ends in it: excluding a text's
passages also excludes their duplicates. Only the discounts and the vocabulary size are computed over all texts.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from herdstats.llm import ngrams as scoring
from herdstats.llm.arrays import sums, to_list_array
from herdstats.llm.compressed_packs import (
    CompressedTable,
    freeze_imports,
    build_lookup_requests,
)
from herdstats.llm.frames import staged, staging, temp_column_name
from herdstats.llm.kneser_ney import estimate_discounts
from herdstats.llm.packs import PACK_SCHEMA, group_by_bucket
from herdstats.llm.word_counting import (
    BYTES_PER_ENTRY,
    ENTRY_LAYOUT,
    COUNT_FIELDS,
    count_word_ngrams,
    use_small_batches,
    get_slice_count,
    count_text_bytes,
)
from herdstats.llm.word_keys import (
    LEAD_WORDS,
    Repeats,
    SortedKeys,
    TokenizedTexts,
    argsort_keys,
    prefix_sums,
    iter_texts_by_group,
)

# Scoring a slice shuffles the whole model, so the number of slices is capped.
MAX_SCORED_SLICES = 8
# A slice holds only a fraction of each partition, so coalesce to about this many bytes per file to avoid small files.
_FILE_BYTES = 16 << 20


class _NgramCounts:
    """Lookup table from n-gram key to its ``count`` and the total and count-of-counts of the n-grams ``following`` it."""

    def __init__(self, entries: pa.Table):
        keys, *values = (entries[name].to_numpy() for name in ("key", *COUNT_FIELDS))
        order = argsort_keys(keys)
        self.keys = SortedKeys(keys.take(order))
        dtype = (
            np.int32
            if max(column.max(initial=0) for column in values[:2])
            < np.iinfo(np.int32).max
            else np.int64
        )
        # The last row is an all-zero sentinel for missing keys.
        self.count = np.zeros(len(keys) + 1, dtype)
        self.following = np.zeros((len(keys) + 1, 4), dtype)
        self.count[:-1] = values[0].take(order)
        self.following[:-1] = np.stack(values[1:], axis=1, dtype=dtype).take(order, 0)


@dataclass(frozen=True)
class _CodeLengthScorer:
    """Computes code lengths, given the discounts by group and n-gram size and the vocabulary size of each group.

    With ``own_texts_only``, every queried n-gram was seen in training, so a missing count is treated as 1.
    """

    order: int
    discounts: dict[tuple[int, int], list[float]]
    vocabularies: dict[int, int]
    own_texts_only: bool = False

    def _probabilities(
        self,
        table: _NgramCounts,
        texts: TokenizedTexts,
        keys: list,
        repeats: list[Repeats],
    ) -> Iterator[np.ndarray]:
        """Yield the token probabilities for each n-gram size, starting with unigrams."""
        lengths, levels = np.diff(texts.offsets), []
        in_training = (
            np.ones(len(lengths), bool)
            if self.own_texts_only
            else table.keys.has(texts.fingerprints())
        )

        def correct_by_text(values: np.ndarray, back: int) -> np.ndarray:
            cumulative = prefix_sums(values)
            return cumulative[:-1] - np.repeat(
                cumulative[texts.offsets[:-1] + lengths * in_training], lengths
            )

        # For each size from 0 up: the table row of each token's n-gram, and its leave-one-out correction function.
        start_rows = table.keys.positions(texts.start_keys(self.order))
        ngram_rows = [start_rows[:1], *map(table.keys.positions, keys[: self.order])]
        corrections = [
            correct_by_text,
            *(
                level.correction(np.repeat(in_training, lengths))
                for level in repeats[: self.order]
            ),
        ]
        increments = repeats[-1].is_first()
        for size in range(self.order, 0, -1):
            count = np.maximum(
                table.count.take(ngram_rows[size]), int(self.own_texts_only)
            ) + corrections[size](increments)
            discounts = np.array(
                [0, *self.discounts.get((texts.group, size), (0.5, 1, 1.5))]
            )
            bins = count.clip(0, 3)
            context_rows = ngram_rows[size - 1]
            correct_by_context = partial(corrections[size - 1], back=1)
            if size > 1:
                # The context is the n-gram ending at the previous token, except at the start of a text.
                context_rows = np.append(0, context_rows[:-1])
                context_rows[texts.offsets[:-1]] = start_rows[size - 1]
            total, n1, n2, n3_plus = table.following.take(context_rows, 0).T
            is_singleton = (total == 0) & self.own_texts_only
            backoff_mass = correct_by_context(
                (discounts[[1, 2, 3, 3]] - discounts).take(bins) * increments
            )
            backoff_mass += (
                (n1 + is_singleton) * discounts[1]
                + n2 * discounts[2]
                + n3_plus * discounts[3]
            )
            levels.append(
                (
                    count - discounts.take(bins),
                    backoff_mass,
                    total + is_singleton + correct_by_context(increments),
                )
            )
            # Lower orders use continuation counts (distinct preceding words), so only unseen n-grams increment them.
            increments = increments & (count == 0)

        probability = 1 / (self.vocabularies.get(texts.group, 0) + 1)
        for discounted, backoff_mass, total in reversed(levels):
            probability = np.where(
                total > 0,
                (discounted + backoff_mass * probability) / np.maximum(total, 1),
                probability,
            )
            yield probability

    def code_lengths(
        self, table: _NgramCounts, texts: pa.Array, groups: pa.Array
    ) -> dict:
        bits = np.zeros((len(texts), 2))
        lengths = np.zeros(len(texts), np.int64)
        for rows, tokenized in iter_texts_by_group(texts, groups):
            keys = tokenized.keys(self.order + LEAD_WORDS)
            repeats = list(tokenized.repeats(keys))
            probabilities = list(self._probabilities(table, tokenized, keys, repeats))
            unigram_bits = -np.log2(probabilities[0])
            ngram_bits = -np.log2(probabilities[-1])
            bits[rows, 0] = sums(ngram_bits, tokenized.offsets)
            bits[rows, 1] = sums(
                (unigram_bits - ngram_bits) * repeats[1].is_first(), tokenized.offsets
            )
            lengths[rows] = np.diff(tokenized.offsets)
        return {
            "bits": to_list_array(bits.ravel(), 2 * np.arange(len(texts) + 1)),
            "symbols": lengths,
        }

    def needed_keys(self, block: pa.Table) -> np.ndarray:
        key_arrays = []
        for _, texts in iter_texts_by_group(block["text"], block["group"]):
            key_arrays += [texts.start_keys(self.order), *texts.keys(self.order)]
            if not self.own_texts_only:
                key_arrays.append(texts.fingerprints())
        return np.concatenate(key_arrays)


@dataclass(frozen=True)
class WordNgramModel(scoring.StagedModel):
    """One word n-gram model per group ID. Each text is scored by the model for its group.

    The ``bits`` array has a second element: the bits saved relative to the unigram model by using word order learned
    from other texts.
    """

    entries: CompressedTable
    coder: _CodeLengthScorer
    store: Callable[[DataFrame], DataFrame]

    def _coding(self, compared: int | None) -> tuple[_CodeLengthScorer, Callable]:
        if compared is not None:
            raise ValueError("Word models cannot be compared on one text")
        return self.coder, _NgramCounts

    def with_code_lengths(
        self,
        docs: DataFrame,
        name: str,
        group: Column | None = None,
        compared: int | None = None,
        keep_text: bool = True,
        **extra_cols: Column,
    ) -> DataFrame:
        """Add code lengths as ``StagedModel`` does, but score in slices if the model is large to limit scratch space.

        Scored slices are materialized, so ``keep_text=False`` saves additional space.
        """
        scorer, _ = self._coding(compared)
        group = lit(0) if group is None else group
        drop_cols = [] if keep_text else ["text"]
        if self._broadcast is not None:
            return (
                super()
                .with_code_lengths(docs, name, group, **extra_cols)
                .drop(*drop_cols)
            )

        spark = docs.sparkSession
        id_col = temp_column_name()
        size_col = temp_column_name()
        slices = []
        n_bytes = count_text_bytes(docs)
        n_slices = get_slice_count(n_bytes, MAX_SCORED_SLICES)
        n_files = max(
            math.ceil(n_bytes / n_slices / _FILE_BYTES),
            spark.sparkContext.defaultParallelism,
        )
        new_cols = {
            id_col: monotonically_increasing_id(),
            size_col: zeroifnull(octet_length("text")) + 1,
            **extra_cols,
        }
        for slice_id in range(n_slices):
            with staging(spark) as stage, use_small_batches(spark):
                slice_docs = docs.filter(
                    pmod(xxhash64("text"), lit(n_slices)) == slice_id
                )
                staged_docs = stage(slice_docs.coalesce(n_files).withColumns(new_cols))
                texts = staged_docs.select(id_col, "text", group).toDF(
                    "row", "text", "group"
                )
                scores = _compute_code_lengths(
                    scorer,
                    self.entries,
                    texts,
                    staged_docs.agg(zeroifnull(F.sum(size_col))).first()[0],
                )
                scores = scores.select("row", struct("bits", "symbols")).toDF(
                    id_col, name
                )
                slices.append(
                    self.store(
                        staged_docs.drop(size_col, *drop_cols)
                        .join(scores, id_col)
                        .drop(id_col)
                    )
                )
        return reduce(DataFrame.union, slices)


def _compute_code_lengths(
    scorer: _CodeLengthScorer, entries: CompressedTable, texts: DataFrame, n_bytes: int
) -> DataFrame:
    """Compute code lengths for materialized texts, keyed by ``row``. Each block looks up only the entries it needs."""
    n_blocks = max(
        math.ceil(n_bytes / scoring.BLOCK_BYTES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    n_buckets = entries.n_buckets
    n_replicas = entries.copies_for(n_bytes / BYTES_PER_ENTRY)

    def build_requests(block: pa.Table) -> pa.Table:
        freeze_imports()
        return build_lookup_requests(
            scorer.needed_keys(block), block["bucket"][0].as_py(), n_buckets, n_replicas
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        freeze_imports()
        counts = _NgramCounts(
            pa.table(list(ENTRY_LAYOUT.columns(responses)), ENTRY_LAYOUT.kind.names)
        )
        return pa.table(
            {"row": block["row"]}
            | scorer.code_lengths(counts, block["text"], block["group"])
        )

    blocks = group_by_bucket(
        texts.withColumn("bucket", pmod(xxhash64("row"), lit(n_blocks)).cast("int")),
        n_blocks,
    )
    responses = entries.look_up(
        blocks.applyInArrow(build_requests, PACK_SCHEMA), n_replicas
    )
    return blocks.cogroup(group_by_bucket(responses, n_blocks)).applyInArrow(
        score_block, "row long, bits array<double>, symbols long"
    )


def train_word_ngrams(
    docs: DataFrame,
    order: int,
    group: Column,
    store: Callable = staged,
    own_texts_only: bool = False,
) -> WordNgramModel:
    """Train one model per group ID on all n-grams of the texts, after whitespace tokenization and ASCII lowercasing.

    With ``own_texts_only``, the model gives its training texts the same scores without storing singletons, which make
    up most n-grams. Such a model must not be used on any other text.

    ``docs`` is scanned once per n-gram slice, so materialize it first if it is expensive or nondeterministic.
    """
    if order < 1:
        raise ValueError("The order must be positive")
    entries, histogram = count_word_ngrams(
        docs.select("text", group.alias("group")), order, store, own_texts_only
    )
    discounts = estimate_discounts(histogram, col("n_ngrams")).collect()
    vocab_sizes = dict(
        histogram.filter("size = 1").groupBy("group").sum("n_ngrams").collect()
    )
    discounts = {(group_id, size): values for group_id, size, values in discounts}
    return WordNgramModel(
        entries, _CodeLengthScorer(order, discounts, vocab_sizes, own_texts_only), store
    )
