"""Compute exact Kneser-Ney counts of all word n-grams, using scratch space roughly the size of the corpus.

Shuffling all n-grams at once takes many times the space of the input. They are therefore counted in slices, partitioned
by penultimate word, and each slice's shuffle files are released before the next one starts. An n-gram shares that word
with its passages, its suffixes and their contexts, so all counts except unigram counts are complete within a slice.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, octet_length, zeroifnull

from herdstats.llm.compressed_packs import (
    CompressedTable,
    RecordLayout,
    choose_bucket_count,
    freeze_imports,
    coalesce_records,
)
from herdstats.llm.frames import shuffle_cleanup, staging
from herdstats.llm.packs import PACK_SCHEMA, as_records, as_table, group_by_bucket
from herdstats.llm.word_keys import (
    LEAD_WORDS,
    N_TAGS,
    Repeats,
    SortedKeys,
    TokenizedTexts,
    argsort_keys,
    ngram_keys,
    fast_mod,
    iter_texts_by_group,
)
from herdstats.session import ship_package, unless_configured

# Target bytes of text per slice. Each slice scans the whole corpus, so the number of slices is capped.
SLICE_BYTES = 16 << 20
MAX_SLICES = 9
# Size of each slice relative to the previous one. Slices shrink because the counts stored so far use scratch space.
_SLICE_RATIO = 0.935
# Sample one in this many passages up front to detect skewed contexts and n-grams that need more than one task.
PASSAGES_PER_TRIAL = 1024

# Per key: the n-gram's count, the total count of its extensions, and how many of those have a count of 1, 2 or 3+.
COUNT_FIELDS = ("count", "total", "once", "twice", "more")
ENTRY_LAYOUT = RecordLayout(
    np.dtype([(name, np.int64) for name in ("key", *COUNT_FIELDS)])
)

_HISTOGRAM_LAYOUT = RecordLayout(
    np.dtype([(name, np.int64) for name in ("group", "size", "count", "n_ngrams")])
)
# The last histogram bin, which also holds all higher counts.
_MAX_HISTOGRAM_COUNT = 5
# A key is hot if it occurs in this many distinct sampled passages. Must be at least _MAX_HISTOGRAM_COUNT.
_HOT_KEY_THRESHOLD = 32
_MAX_HOT_KEYS = 500_000
_SLICES_PER_MERGE = 3
# Suffixes take far fewer bytes than passages, so each task processes several suffix buckets sequentially.
_SUFFIX_BUCKETS_PER_TASK = 3
# Approximate bytes of input text per word, per entry, and per entry seen more than once.
_BYTES_PER_WORD = 6
BYTES_PER_ENTRY = 3
_BYTES_PER_REPEATED_ENTRY = 32
# Pending "passages" or "ngrams" packs are shuffled together with finished "entries" and "tallies" (histogram) packs.
_PARTS_SCHEMA = f"{PACK_SCHEMA}, part string"


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes, including one terminator byte per text."""
    return docs.agg(count("*") + zeroifnull(F.sum(octet_length("text")))).first()[0]


def union_slices(slices: list[DataFrame], n_tasks: int) -> DataFrame:
    """Union the stored slices and coalesce them to avoid one task per small file."""
    return reduce(DataFrame.union, slices).coalesce(n_tasks)


def get_slice_count(n_bytes: int, max_slices: int) -> int:
    return min(max(math.ceil(n_bytes / SLICE_BYTES), 1), max_slices)


def _slice_tags(slice_id: int, n_slices: int) -> range:
    """Return the range of penultimate-word tags assigned to a slice."""
    start, stop = (
        (1 - _SLICE_RATIO**i) / (1 - _SLICE_RATIO**n_slices)
        for i in (slice_id, slice_id + 1)
    )
    return range(round(N_TAGS * start), round(N_TAGS * stop))


def use_small_batches(spark: SparkSession) -> AbstractContextManager:
    """Temporarily use small Parquet and Arrow batches, which reduces CPU cost for large values."""
    settings = {
        "spark.sql.parquet.columnarReaderBatchSize": "128",
        "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    }
    return unless_configured(spark, settings)


def _ngram_layout(size: int) -> RecordLayout:
    """Return the n-gram record layout: group, count and words."""
    return RecordLayout(np.dtype([("", np.int64)] * (2 + size)), size)


def _passage_layout(size: int) -> RecordLayout:
    """Return the n-gram record layout with a passage key in place of the count."""
    return replace(_ngram_layout(size), n_hashes=1 + size)


def _count_suffixes(ngrams: np.ndarray, size: int, counts: np.ndarray) -> np.ndarray:
    """Group n-grams by their suffix of ``size`` words and sum ``counts`` for each suffix."""
    totals = Repeats.of(ngram_keys(ngrams[0], ngrams[-size:])).totals(counts)
    indices = np.flatnonzero(totals > 0)
    suffixes = np.empty((2 + size, len(indices)), np.int64)
    for source, target in zip([ngrams[0], totals, *ngrams[-size:]], suffixes):
        source.take(indices, out=target, mode="clip")
    return suffixes


def _unpack_ngrams(packs: pa.Table, size: int) -> np.ndarray:
    """Return a bucket's distinct n-grams and their counts, aggregated from passages or from partial counts."""
    passages, ngrams = (
        packs.filter(pc.equal(packs["part"], name)) for name in ("passages", "ngrams")
    )
    if len(passages):
        passages = _passage_layout(size).columns(passages)
        return _count_suffixes(passages, size, Repeats.of(passages[1]).is_first())
    ngrams = _ngram_layout(size).columns(ngrams)
    return _count_suffixes(ngrams, size, ngrams[1])


def _with_part_name(name: str, packs: pa.Table) -> pa.Table:
    return packs.append_column("part", pa.array([name] * len(packs), pa.string()))


def _iter_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenizedTexts]:
    freeze_imports()
    return (
        texts for batch in batches for _, texts in iter_texts_by_group(*batch.columns)
    )


def _sample_keys(
    order: int, one_in: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sample passages by hash and yield the keys of each one's highest-order n-gram and its contexts."""

    def sample_passages(texts: TokenizedTexts) -> np.ndarray:
        levels = texts.keys(order + LEAD_WORDS)
        idx = np.flatnonzero(fast_mod(levels[-1], one_in) == 0)
        is_start = texts.offsets[np.searchsorted(texts.offsets, idx)] == idx
        start_keys = texts.start_keys(order)[1:]
        contexts = (
            np.where(is_start, start_key, keys[idx - 1])
            for start_key, keys in zip(start_keys, levels)
        )
        return np.array(
            [
                np.tile(levels[-1][idx], order),
                np.concatenate([levels[order - 1][idx], *contexts]),
            ]
        )

    for passages, keys in coalesce_records(map(sample_passages, _iter_texts(batches))):
        yield pa.record_batch({"passage": passages, "key": keys})


def _find_hot_keys(texts: DataFrame, order: int) -> SortedKeys:
    """Find skewed keys whose records should be spread across tasks. They affect load balancing only, not counts."""
    sample = texts.mapInArrow(
        partial(_sample_keys, order, PASSAGES_PER_TRIAL), "passage long, key long"
    ).distinct()
    hot_key_counts = (
        sample.groupBy("key").count().filter(col("count") >= _HOT_KEY_THRESHOLD)
    )
    with shuffle_cleanup(texts.sparkSession), use_small_batches(texts.sparkSession):
        keys = (
            hot_key_counts.orderBy(desc("count"), "key")
            .limit(_MAX_HOT_KEYS)
            .toArrow()["key"]
        )
    return SortedKeys(np.sort(keys.to_numpy()))


@dataclass(frozen=True)
class _NgramCounter:
    """Executor-side steps for counting n-grams of up to ``order`` words.

    An n-gram's primary bucket is determined by its context, so one task finalizes both, or by its own key if the
    context is a hot key (listed in ``common``). Passages of a hot n-gram are spread across all buckets, and only the
    sampled ones are always sent to its primary bucket.
    """

    order: int
    n_buckets: int
    common: SortedKeys
    passages_per_trial: int
    repeated_only: bool

    def _is_common(self, contexts: np.ndarray, size: int) -> np.ndarray:
        return self.common.has(contexts) if size > 1 else np.ones(len(contexts), bool)

    def _sent(self, ngrams: np.ndarray, are_passages: bool = False) -> pa.Table:
        shuffle_keys = ngram_keys(ngrams[0].copy(), ngrams[2:-1])
        size = len(ngrams) - 2
        hot_indices = np.flatnonzero(self._is_common(shuffle_keys, size))
        shuffle_keys[hot_indices] = keys = ngram_keys(
            shuffle_keys[hot_indices], [ngrams[-1].take(hot_indices)]
        )
        if are_passages:
            hot_indices = hot_indices[self.common.has(keys)]
            hot_indices = hot_indices[
                fast_mod(ngrams[1, hot_indices], self.passages_per_trial) != 0
            ]
            shuffle_keys[hot_indices] = ngrams[1, hot_indices]
        # Sort once on a composite key of bucket, word and index. Equal words compress best when adjacent.
        index_bits = len(shuffle_keys).bit_length()
        word = ngrams[2:][-2:][0]
        order = (
            fast_mod(shuffle_keys, self.n_buckets) << 16 | word & 0xFFFF
        ) << index_bits | np.arange(len(shuffle_keys))
        if are_passages:
            order = order.compress(Repeats.of(ngrams[1]).is_first())
        order.sort()
        name, layout = (
            ("passages", _passage_layout(size))
            if are_passages
            else ("ngrams", _ngram_layout(size))
        )
        indices = order & ((1 << index_bits) - 1)
        buckets = order >> (index_bits + 16)
        return _with_part_name(
            name, layout.pack_columns(ngrams.take(indices, 1), buckets)
        )

    def read(
        self, slice_id: int, n_slices: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a slice's highest-order n-grams with their passage keys, hashing only the words they need."""
        tags = _slice_tags(slice_id, n_slices)

        def extract_passages(texts: TokenizedTexts) -> np.ndarray:
            words = texts.words_up_to(texts.places_after(tags), self.order + LEAD_WORDS)
            groups = np.full(words.shape[1], texts.group)
            return np.array([groups, ngram_keys(groups, words), *words[LEAD_WORDS:]])

        for passages in coalesce_records(map(extract_passages, _iter_texts(batches))):
            yield from self._sent(passages, are_passages=True).to_batches()

    def finish(self, size: int, packs: pa.Table) -> pa.Table:
        """Aggregate a bucket's n-grams into model entries, a count histogram and suffix continuation counts."""
        bucket = packs["bucket"][0].as_py()
        ngrams = _unpack_ngrams(packs, size)
        groups = ngrams[0]
        counts = ngrams[1]
        contexts = ngram_keys(ngrams[0], ngrams[2:-1])
        keys = ngram_keys(contexts, ngrams[-1:])
        is_hot = self._is_common(contexts, size)
        # Non-primary buckets only add to counts and totals. In the primary, sampled passages ensure the top count bin.
        is_non_primary = is_hot & (fast_mod(keys, self.n_buckets) != bucket)
        bins = (
            np.minimum(counts, _MAX_HISTOGRAM_COUNT).astype(np.int8) * ~is_non_primary
        )
        min_count = 2 if self.repeated_only else 1

        ngram_idx = np.flatnonzero((counts >= min_count) | is_non_primary)
        by_context = Repeats.of(contexts)
        totals = by_context.totals(counts)
        context_idx = np.flatnonzero((totals >= min_count) | (is_hot & (totals > 0)))
        entries = np.zeros(
            (len(ENTRY_LAYOUT.kind), len(ngram_idx) + len(context_idx)), np.int64
        )
        ngram_entries, context_entries = np.split(entries, [len(ngram_idx)], axis=1)
        ngram_entries[0], ngram_entries[1] = keys.take(ngram_idx), counts.take(
            ngram_idx
        )
        context_entries[0], context_entries[2] = contexts.take(
            context_idx
        ), totals.take(context_idx)
        context_entries[3:] = [
            by_context.totals(mask).take(context_idx)
            for mask in (bins == 1, bins == 2, bins > 2)
        ]

        bin_keys, n_ngrams = np.unique(
            (groups << 3 | bins)[~is_non_primary], return_counts=True
        )
        histogram = as_records(
            _HISTOGRAM_LAYOUT.kind,
            len(bin_keys),
            group=bin_keys >> 3,
            size=size,
            count=bin_keys & 7,
            n_ngrams=n_ngrams,
        )
        parts = [
            _with_part_name(
                "entries",
                ENTRY_LAYOUT.pack_columns(entries, np.full(entries.shape[1], bucket)),
            ),
            _with_part_name(
                "tallies",
                _HISTOGRAM_LAYOUT.pack(histogram, np.full(len(histogram), bucket)),
            ),
        ]
        if size > 1:
            parts.append(self._sent(_count_suffixes(ngrams, size - 1, ~is_non_primary)))
        return _append_finished_packs(packs, *parts)

    def add_up_words(self, n_buckets: int, packs: pa.Table) -> pa.Table:
        """Sum one slice's unigram counts and repartition them into the buckets shared by all slices."""
        return _append_finished_packs(
            packs, replace(self, n_buckets=n_buckets)._sent(_unpack_ngrams(packs, 1))
        )


def _append_finished_packs(packs: pa.Table, *parts: pa.Table) -> pa.Table:
    finished = packs.filter(pc.is_in(packs["part"], pa.array(["entries", "tallies"])))
    return pa.concat_tables([*parts, finished.cast(parts[0].schema)])


def _apply_per_bucket(
    df: DataFrame, n_tasks: int, func: Callable, schema: str = _PARTS_SCHEMA
) -> DataFrame:
    def apply(packs: pa.Table) -> pa.Table:
        freeze_imports()
        return func(packs)

    return group_by_bucket(df, n_tasks).applyInArrow(apply, schema)


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the fingerprint entries that let a model recognize its training texts."""
    for keys in coalesce_records(
        texts.fingerprints() for texts in _iter_texts(batches)
    ):
        fingerprints = as_records(ENTRY_LAYOUT.kind, len(keys), key=keys)
        yield from _with_part_name(
            "entries", ENTRY_LAYOUT.pack(fingerprints, np.zeros(len(keys), int))
        ).to_batches()


def _sum_entries(n_buckets: int, entries: np.ndarray) -> pa.Table:
    repeats = Repeats.of(entries[0])
    indices = np.flatnonzero(repeats.is_first())
    indices = indices.take(argsort_keys(entries[0].take(indices)))
    entries = np.array(
        [
            entries[0].take(indices),
            *(repeats.totals(values).take(indices) for values in entries[1:]),
        ]
    )
    return ENTRY_LAYOUT.pack_columns(entries, fast_mod(entries[0], n_buckets))


def _merge_buckets(parts: DataFrame, buckets: range, n_buckets: int) -> DataFrame:
    """Merge the entries of all slices for a contiguous range of model buckets."""

    def filter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for entries in (
            ENTRY_LAYOUT.columns(batch[i : i + 1])
            for batch in batches
            for i in range(len(batch))
        ):
            bucket_ids = fast_mod(entries[0], n_buckets)
            yield entries.compress(
                (bucket_ids >= buckets.start) & (bucket_ids < buckets.stop), 1
            )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in coalesce_records(filter_entries(batches)):
            yield from _sum_entries(n_buckets, entries).to_batches()

    partial_sums = parts.filter("part = 'entries'").mapInArrow(
        pre_aggregate, PACK_SCHEMA
    )
    return _apply_per_bucket(
        partial_sums,
        len(buckets),
        lambda packs: _sum_entries(n_buckets, ENTRY_LAYOUT.columns(packs)),
        PACK_SCHEMA,
    )


def _build_count_histogram(parts: DataFrame) -> DataFrame:
    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from as_table(_HISTOGRAM_LAYOUT.unpack(batch)).to_batches()

    histogram = parts.filter("part = 'tallies'").mapInArrow(
        unpack_batches, "group long, size long, count long, n_ngrams long"
    )
    histogram = histogram.groupBy("group", "size", "count").agg(
        F.sum("n_ngrams").alias("n_ngrams")
    )
    return parts.sparkSession.createDataFrame(histogram.toArrow())


def count_word_ngrams(
    texts: DataFrame,
    order: int,
    store: Callable[[DataFrame], DataFrame],
    repeated_only: bool,
) -> tuple[CompressedTable, DataFrame]:
    """Count the n-grams in ``text`` by ``group``, returning the stored ``ENTRY_LAYOUT`` records and a count histogram.

    The histogram has the columns ``group, size, count, n_ngrams``, with counts capped at five, and always covers all
    n-grams. With ``repeated_only``, the entries omit text fingerprints, counts of 1, and totals of 1 for contexts that
    are not hot keys.
    """
    spark = texts.sparkSession
    ship_package(spark)
    n_bytes = count_text_bytes(texts)
    n_slices = get_slice_count(n_bytes, MAX_SLICES)
    n_tasks = choose_bucket_count(spark, n_bytes / n_slices / _BYTES_PER_WORD)
    n_suffix_tasks = choose_bucket_count(
        spark, n_bytes / n_slices / _BYTES_PER_WORD / _SUFFIX_BUCKETS_PER_TASK
    )
    n_buckets = choose_bucket_count(
        spark,
        n_bytes / (_BYTES_PER_REPEATED_ENTRY if repeated_only else BYTES_PER_ENTRY),
    )
    counter = _NgramCounter(
        order, n_tasks, _find_hot_keys(texts, order), PASSAGES_PER_TRIAL, repeated_only
    )

    def count_slice(slice_id: int) -> DataFrame:
        parts = texts.mapInArrow(
            partial(counter.read, slice_id, n_slices), _PARTS_SCHEMA
        )
        for size in range(order, 1, -1):
            parts = _apply_per_bucket(
                parts,
                n_tasks if size == order else n_suffix_tasks,
                partial(counter.finish, size),
            )
        return _apply_per_bucket(
            parts, n_suffix_tasks, partial(counter.add_up_words, n_buckets)
        )

    with staging(spark) as stage, use_small_batches(spark):
        parts = [stage(count_slice(slice_id)) for slice_id in range(n_slices)]
        unigrams = union_slices(parts, n_tasks).filter("part = 'ngrams'")
        parts.append(
            stage(
                _apply_per_bucket(
                    unigrams,
                    n_buckets,
                    partial(replace(counter, n_buckets=n_buckets).finish, 1),
                )
            )
        )
        if not repeated_only:
            parts.append(stage(texts.mapInArrow(_marks, _PARTS_SCHEMA)))
        parts, step = union_slices(parts, n_tasks), math.ceil(
            n_buckets / math.ceil(n_slices / _SLICES_PER_MERGE)
        )
        bucket_ranges = (
            range(n_buckets)[start : start + step]
            for start in range(0, n_buckets, step)
        )
        packs = union_slices(
            [
                store(_merge_buckets(parts, buckets, n_buckets))
                for buckets in bucket_ranges
            ],
            n_tasks,
        )
        return CompressedTable(packs, ENTRY_LAYOUT, n_buckets), _build_count_histogram(
            parts
        )
