"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

Most shingles occur in only one document and cannot produce a match, so a vector lists its *shared* shingles and stores
only the total weight of the rest. Occurrences are packed into arrays and shuffled once; only shared ones are returned.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    lit,
    log,
    pmod,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from herdstats.llm.arrays import GOLDEN_RATIO_64, KeySet, runs, mix64, to_list_array
from herdstats.llm.frames import count_keys, staged
from herdstats.llm.text import LOWER_ALPHANUMERIC, Chunk, iter_chunks
from herdstats.operators.distribution import get_task_count

# Bytes of input text whose shingles are counted in one bucket, and the number of buckets per task.
BUCKET_BYTES = 4 << 20
BUCKETS_PER_TASK = 3
# Shingles seen at least HOT_SAMPLE_COUNT times in a document sample are hot keys. To avoid skew, they are partitioned
# by document and counted separately. Which shingles are flagged affects only load balancing, not the results.
HOT_SAMPLE_ONE_IN = 256
HOT_SAMPLE_COUNT = 8
MAX_HOT_SHINGLES = 500_000

_CHUNKS_PER_BATCH = 8

Shingler = Callable[[Chunk], tuple[np.ndarray, np.ndarray]]


def shingles(
    chunk: Chunk, size: int, splitting: bytes = LOWER_ALPHANUMERIC
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each ``size``-word shingle. A shorter, non-empty text yields one shingle."""
    words = chunk.words(splitting)
    hashes, window_starts = words.windows(range(size))
    short_texts = np.flatnonzero((words.counts > 0) & (words.counts < size))
    short_hashes = np.zeros(len(short_texts), np.uint64)
    for step in range(size - 1):
        active = words.counts[short_texts] > step
        short_hashes[active] = (
            short_hashes[active] * GOLDEN_RATIO_64
            + words.hashes[words.offsets[short_texts[active]] + step]
        )
    return np.concatenate((hashes, mix64(short_hashes))).view(np.int64), np.concatenate(
        (words.owners[window_starts], short_texts)
    )


def _find_hot_shingles(docs: DataFrame, shingler: Shingler) -> np.ndarray:
    sample = docs.filter(pmod(xxhash64("doc_id"), lit(HOT_SAMPLE_ONE_IN)) == 0)
    counts = count_keys(sample, lambda chunk, _: shingler(chunk)[0]).filter(
        col("count") >= HOT_SAMPLE_COUNT
    )
    return (
        counts.orderBy(desc("count"), "key")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()["key"]
        .to_numpy()
    )


def _group_by_bucket(
    buckets: np.ndarray, row_buckets: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.ListArray]:
    order = np.argsort(row_buckets, kind="stable")
    offsets = np.append(
        np.searchsorted(row_buckets[order], buckets.astype(row_buckets.dtype)),
        len(row_buckets),
    )
    return {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }


def _pack_shingles(
    shingler: Shingler, buckets: int, hot: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack shingle occurrences and document lengths into one row per bucket for every few megabytes of text."""

    def iter_occurrences() -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            remaining_ids = batch["doc_id"].to_numpy()
            for chunk in iter_chunks(batch["text"]):
                doc_ids, remaining_ids = np.split(remaining_ids, [len(chunk)])
                hashes, text_indices = shingler(chunk)
                doc_buckets = mix64(doc_ids).view(np.int64) % buckets
                shingle_buckets = np.where(
                    hot.value.positions(hashes) >= 0,
                    doc_buckets[text_indices],
                    hashes % buckets,
                )
                lengths = np.bincount(text_indices, minlength=len(doc_ids))
                yield shingle_buckets.astype(
                    np.min_scalar_type(buckets)
                ), hashes, doc_ids[text_indices], doc_buckets, doc_ids, lengths

    for parts in batched(iter_occurrences(), _CHUNKS_PER_BATCH):
        shingle_buckets, hashes, shingle_doc_ids, doc_buckets, doc_ids, lengths = map(
            np.concatenate, zip(*parts)
        )
        used_buckets = np.union1d(np.unique(shingle_buckets), doc_buckets)
        yield pa.record_batch(
            {"bucket": used_buckets.astype(np.int32)}
            | _group_by_bucket(
                used_buckets, shingle_buckets, shingles=hashes, holders=shingle_doc_ids
            )
            | _group_by_bucket(used_buckets, doc_buckets, ids=doc_ids, lengths=lengths)
        )


def _count_bucket_postings(hot: Broadcast, packed: pa.Table) -> pa.Table:
    """Build a bucket's postings, dropping non-hot shingles that occur only once.

    Hot shingles span buckets, so their document frequency (``df``) is left null.
    """
    hashes, shingle_doc_ids, doc_ids, lengths = (
        packed[name].combine_chunks().flatten().to_numpy()
        for name in ("shingles", "holders", "ids", "lengths")
    )
    order = np.argsort(hashes)
    starts, sizes = runs(hashes[order])
    order = order[
        np.repeat(
            (sizes > 1) | (hot.value.positions(hashes[order[starts]]) >= 0), sizes
        )
    ]
    order = order[np.lexsort((shingle_doc_ids[order], hashes[order]))]
    starts, tf = runs(hashes[order], shingle_doc_ids[order])
    hashes = hashes[order[starts]]
    shingle_doc_ids = shingle_doc_ids[order[starts]]
    _, doc_freq = runs(hashes)
    doc_freq = pa.array(
        np.repeat(doc_freq, doc_freq), mask=hot.value.positions(hashes) >= 0
    )
    postings = pa.table(
        {"doc_id": shingle_doc_ids, "shingle": hashes, "tf": tf, "df": doc_freq}
    )
    return pa.concat_tables(
        [postings, pa.table({"doc_id": doc_ids, "length": lengths})],
        promote_options="default",
    )


def get_counting_task_count(spark: SparkSession, total_bytes: int) -> int:
    return max(
        get_task_count(spark), math.ceil(total_bytes / BUCKET_BYTES / BUCKETS_PER_TASK)
    )


def build_postings(
    docs: DataFrame, shingler: Shingler, n_tasks: int, stage: Callable = staged
) -> DataFrame:
    """Return ``doc_id, shingle, tf, df`` postings for shingles that are hot or occur at least twice.

    Each document also gets a row with only its ``length``, the shingle count including duplicates.
    """
    hot = docs.sparkSession.sparkContext.broadcast(
        KeySet(_find_hot_shingles(docs, shingler))
    )
    packed = docs.select("doc_id", "text").mapInArrow(
        partial(_pack_shingles, shingler, n_tasks * BUCKETS_PER_TASK, hot),
        "bucket int, shingles array<long>, holders array<long>, ids array<long>, lengths array<long>",
    )
    postings = stage(
        packed.repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda rows: _count_bucket_postings(hot, rows),
            "doc_id long, shingle long, tf long, df long, length long",
        )
    )
    hot_counts = (
        postings.filter("shingle IS NOT NULL AND df IS NULL").groupBy("shingle").count()
    )
    with_doc_freq = postings.join(broadcast(hot_counts), "shingle", "left").withColumn(
        "df", coalesce("df", "count")
    )
    return with_doc_freq.drop("count")


def _idf(df: Column, n_docs: int) -> Column:
    # Dampen the IDF: plain IDF would downweight shingles shared by thousands of near duplicates, hiding their similarity.
    return sqrt(1 + log((1 + n_docs) / (1 + df)))


def build_tf_idf_vectors(
    docs: DataFrame, count: int, total_bytes: int, size: int, min_shared_fraction: float
) -> DataFrame:
    """Build TF-IDF vectors for documents with at least ``min_shared_fraction`` of their weight in shared shingles.

    A shingle's weight is (1 + ln tf) * sqrt(1 + ln((1 + count) / (1 + df))), where ``count`` is the number of documents.
    The output columns are ``doc_id``, the shared ``shingles`` (rarest first), their ``weights``, ``private`` (the
    combined weight of unshared shingles), ``total`` (the total weight) and ``rarity`` (the mean IDF).
    """
    n_tasks = get_counting_task_count(docs.sparkSession, total_bytes)
    term_struct = when(col("shingle").isNotNull(), struct("df", "shingle", "tf"))
    doc_terms = (
        build_postings(docs, partial(shingles, size=size), n_tasks)
        .repartition(n_tasks, "doc_id")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(term_struct)).alias("terms"),
            (F.sum("length") - F.sum("tf")).alias("singles"),
        )
    )

    def sublinear_tf(term: Column) -> Column:
        return 1 + log(term.tf)

    def tf_idf(term: Column) -> Column:
        return sublinear_tf(term) * _idf(term.df, count)

    def sum_terms(terms: Column, value_fn) -> Column:
        return aggregate(terms, lit(0.0), lambda acc, term: acc + value_fn(term))

    terms = col("terms")
    singleton_weight = col("singles") * _idf(lit(1), count)
    shared_terms = F.filter(terms, lambda term: term.df > 1)
    weighted = doc_terms.withColumns(
        {
            "shared": sum_terms(shared_terms, tf_idf),
            "whole": sum_terms(terms, tf_idf) + singleton_weight,
        }
    )
    return weighted.filter(col("shared") >= min_shared_fraction * col("whole")).select(
        "doc_id",
        shared_terms.shingle.alias("shingles"),
        transform(shared_terms, tf_idf).alias("weights"),
        greatest(col("whole") - col("shared"), lit(0.0)).alias("private"),
        col("whole").alias("total"),
        (col("whole") / (sum_terms(terms, sublinear_tf) + col("singles"))).alias(
            "rarity"
        ),
    )
