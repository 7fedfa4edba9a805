"""Exact self-join of texts on the Jaccard similarity of their word n-grams, using vertical partitioning.

N-grams are sorted in one global order, rarest first. Following Rong et al. (2017), that order is partitioned into
*fragments*, and each set into one *segment* per fragment. Overlaps are counted per fragment and summed per pair.

Only candidate pairs that could reach the threshold are verified. A candidate must pass both the prefix filter (Xiao et
al., 2008) and the bitmap filter (Sandes et al., 2020). When only connected components are needed, already connected
pairs are also skipped, so a cluster of near-duplicates costs about one comparison per member.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from herdstats.llm.arrays import (
    from_list_array,
    sizes_to_offsets,
    offsets_to_group_ids,
    runs,
    spans,
    sums,
    to_list_array,
)
from herdstats.llm.frames import staged, staging, with_arrow_columns
from herdstats.llm.shingles import build_postings, get_counting_task_count, shingles
from herdstats.llm.text import LOWER_WHITE_SPACE
from herdstats.operators.components import connected_components
from herdstats.operators.distribution import (
    broadcast_if_small,
    join_salted,
    get_max_group_size,
    spread,
)

# An n-gram's global sort key (``place``) packs the log2 of its document frequency above this many bits of its hash.
# Keys with the same bits above FRAGMENT_SHIFT form a fragment, giving four fragments per frequency band.
HASH_BITS = 58
FRAGMENT_SHIFT = 56
# Minimum number of bitmap bits per shared n-gram in a set.
BITS_PER_NGRAM = 4
# Approximate number of 64-bit bitmap words on each side of a tile in the bitmap filter.
SLICE_WORDS = 4096
# Initial limit on candidates per set and tile, and the factor by which it grows while any set exceeds it.
FIRST_PARTNERS = 4
PARTNER_GROWTH = 8


def _summarize_sets(places: pa.Array) -> Iterator[dict]:
    """Compute each set's ``segments``, sum of frequency ``bands`` and parity ``bitmap`` from its ordered sort keys."""
    places, offsets = from_list_array(places)
    set_ids = offsets_to_group_ids(offsets)
    segment_offsets = np.append(runs(set_ids, places >> FRAGMENT_SHIFT)[0], len(places))
    widths = 2 ** np.ceil(
        np.log2(np.maximum(np.diff(offsets) * BITS_PER_NGRAM / 64, 1))
    ).astype(np.int64)
    bitmap_offsets = sizes_to_offsets(widths)
    bitmaps = np.zeros(bitmap_offsets[-1], np.int64)
    np.bitwise_xor.at(
        bitmaps,
        bitmap_offsets[set_ids] + (places >> 6) % widths[set_ids],
        1 << (places & 63),
    )
    yield {
        "segments": to_list_array(
            to_list_array(places, segment_offsets),
            np.searchsorted(segment_offsets, offsets),
        ),
        "bands": sums(places >> HASH_BITS, offsets),
        "bitmap": to_list_array(bitmaps, bitmap_offsets),
    }


def _fold_bitmaps(bitmaps: np.ndarray, width: int) -> np.ndarray:
    """XOR-fold each row of ``bitmaps`` to at most ``width`` words."""
    if bitmaps.shape[1] <= width:
        return bitmaps
    return np.bitwise_xor.reduce(bitmaps.reshape(len(bitmaps), -1, width), axis=1)


def _screen_tile(
    threshold: Fraction, most_partners: int | None, tile: pa.Table
) -> pa.Table:
    """Return each probe's closest candidates from other classes that pass the bitmap filter.

    ``more`` is true if the probe's candidates were truncated to ``most_partners``.
    """
    ids, classes, sizes, n_unshared, is_probe, is_outsider = (
        tile[name].to_numpy()
        for name in ("doc_id", "class_id", "size", "private", "is_probe", "is_outsider")
    )
    words, offsets = from_list_array(tile["bitmap"])
    words, widths = words.view(np.uint64), np.diff(offsets)
    rows_by_width = [
        np.flatnonzero(~is_probe & (widths == width))
        for width in np.unique(widths[~is_probe])
    ]
    bitmaps_by_width = [
        words[spans(offsets[rows], widths[rows])].reshape(len(rows), -1)
        for rows in rows_by_width
    ]
    # Two sets reach the threshold only if their symmetric difference is at most this fraction of their summed sizes.
    max_diff = (1 - threshold) / (1 + threshold)

    pairs = [np.zeros((3, 0), np.int64)]
    for probe in np.flatnonzero(is_probe):
        probe_bitmap = words[None, offsets[probe] : offsets[probe + 1]]
        slack = np.full(len(ids), -1)
        for rows, bitmaps in zip(rows_by_width, bitmaps_by_width):
            hamming = np.bitwise_count(
                _fold_bitmaps(probe_bitmap, bitmaps.shape[1])
                ^ _fold_bitmaps(bitmaps, probe_bitmap.shape[1])
            )
            min_distance = (
                hamming.sum(axis=1, dtype=np.int64)
                + n_unshared[rows]
                + n_unshared[probe]
            )
            slack[rows] = (
                max_diff.numerator * (sizes[rows] + sizes[probe])
                - max_diff.denominator * min_distance
            )
        # A pair with both sets outside the largest class is compared twice, so only the higher id emits it.
        candidates = np.flatnonzero(
            (slack >= 0)
            & (classes != classes[probe])
            & (~is_outsider | (ids < ids[probe]))
        )
        closest = candidates[
            np.lexsort((ids[candidates], -slack[candidates]))[:most_partners]
        ]
        pairs.append(
            np.array(
                np.broadcast_arrays(
                    ids[probe], ids[closest], len(closest) < len(candidates)
                )
            )
        )
    a, b, has_more = np.hstack(pairs)
    return pa.table({"a": a, "b": b, "more": has_more.astype(bool)})


def _distinct_texts(
    docs: DataFrame, stage: Callable
) -> tuple[DataFrame, DataFrame, int]:
    """Deduplicate identical texts.

    Returns a mapping from each id to the lowest id with the same text (``first``), the distinct texts, and their
    total size in bytes.
    """
    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    ).dropna()
    if get_max_group_size(texts, ["doc_id"]) > 1:
        texts = stage(texts.groupBy("doc_id").agg(F.max("text").alias("text")))
    digest = unhex(sha2("text", 256)).alias("digest")
    digests = stage(texts.select("doc_id", digest, octet_length("text").alias("bytes")))
    representatives = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    members = stage(
        join_salted(digests, representatives, ["digest"], "doc_id").drop("digest")
    )
    duplicate_ids = broadcast_if_small(
        members.filter("doc_id > first").select("doc_id")
    )
    total_bytes = members.filter("doc_id = first").agg(F.sum("bytes")).first()[0] or 0
    return (
        members.drop("bytes"),
        texts.join(duplicate_ids, "doc_id", "left_anti"),
        total_bytes,
    )


def _build_ordered_sets(
    postings: DataFrame, n_partitions: int, threshold: Fraction
) -> DataFrame:
    """Return each text's set ``size`` and the ordered sort keys (``places``) of the n-grams it shares with others.

    ``places`` is null if the text shares too few n-grams to reach the threshold.
    """
    band = least(floor(log2("df")), lit(2 ** (63 - HASH_BITS) - 1))
    sort_key = shiftleft(band, HASH_BITS) + shiftrightunsigned(
        "shingle", 64 - HASH_BITS
    )
    # A text's length counts every occurrence, so subtract each posting's repeats to get the distinct count.
    size = coalesce("length", 1 - col("tf"))
    sets = (
        postings.select(
            "doc_id", when(col("df") > 1, sort_key).alias("place"), size.alias("size")
        )
        .repartition(n_partitions, "doc_id")
        .groupBy("doc_id")
        .agg(F.sum("size").alias("size"), collect_list("place").alias("places"))
    )
    can_match = (col("size") > 0) & _meets_threshold(
        F.size("places"), col("size"), threshold
    )
    return sets.withColumn("places", when(can_match, sort_array("places")))


def _meets_threshold(overlap: Column, union: Column, threshold: Fraction) -> Column:
    return overlap.cast("long") * threshold.denominator >= union * threshold.numerator


@dataclass(frozen=True)
class _JoinTables:
    """Staged tables for one join: all documents (``members``), their set ``sizes``, and the ``sets`` that can match."""

    members: DataFrame
    sizes: DataFrame
    sets: DataFrame
    threshold: Fraction
    stage: Callable[[DataFrame], DataFrame]

    def buckets(self) -> DataFrame:
        """Bucket sets by their prefix n-grams so that every similar pair shares a ``bucket``.

        A pair's overlap starts at its first common n-gram, so a set stays in a bucket only if its suffix from there is
        long enough to match the bucket's smallest set. The ``pivot`` is the set with the most frequent n-grams, which
        among edited copies is the original.
        """
        size = col("size")
        suffix_size = col("size") - col("private") - col("at")
        exploded_keys = posexplode(flatten("segments")).alias("at", "bucket")
        prefixes = self.stage(
            self.sets.select("doc_id", "size", "private", "bands", exploded_keys)
            .filter(_meets_threshold(suffix_size, size, self.threshold))
            .select(
                "bucket",
                "doc_id",
                "size",
                suffix_size.alias("left"),
                (-col("bands") / size).alias("rarity"),
            )
        )
        bucket_stats = prefixes.groupBy("bucket").agg(
            F.min(struct("rarity", "doc_id")).doc_id.alias("pivot"),
            F.min("size").alias("smallest"),
            count("*").alias("n_sets"),
        )
        shared_prefixes = join_salted(
            prefixes, bucket_stats.filter("n_sets > 1"), ["bucket"], "doc_id"
        )
        can_match = _meets_threshold(
            col("left"), size + col("smallest") - col("left"), self.threshold
        )
        return self.stage(
            shared_prefixes.filter(can_match).select("bucket", "pivot", "doc_id")
        )

    def screen(self, buckets: DataFrame, most_partners: int | None) -> DataFrame:
        """Return candidate pairs ``a, b`` that differ in ``class_id``, share a bucket and pass the bitmap filter.

        Buckets with the same pivot are processed together in a grid of bounded-size tiles. Sets in the pivot's largest
        class are compared only with sets outside that class (``is_outsider``).
        """
        mixed = (
            buckets.groupBy("bucket")
            .agg((F.min("class_id") < F.max("class_id")).alias("mixed"))
            .filter("mixed")
        )
        unresolved = (
            join_salted(buckets, mixed, ["bucket"], "doc_id")
            .select("pivot", "doc_id", "class_id")
            .distinct()
        )
        members = self.stage(
            unresolved.join(
                self.sets.select("doc_id", "size", "private", "bitmap"), "doc_id"
            )
        )
        class_sizes = members.groupBy("pivot", "class_id").agg(
            F.sum(F.size("bitmap")).alias("words")
        )
        grids = class_sizes.groupBy("pivot").agg(
            F.max(struct("words", "class_id")).class_id.alias("commonest"),
            ceil((F.sum("words") - F.max("words")) / SLICE_WORDS).alias("height"),
            ceil(F.sum("words") / SLICE_WORDS).alias("width"),
        )

        is_probe = col("is_probe")
        is_outsider = col("class_id") != col("commonest")
        row, column = (
            pmod(xxhash64("doc_id"), dimension) for dimension in ("height", "width")
        )
        n_tiles = when(is_probe, col("width")).otherwise(col("height"))
        tiled = (
            join_salted(members, grids, ["pivot"], "doc_id")
            .withColumn("is_outsider", is_outsider)
            .withColumn(
                "is_probe", explode(array_distinct(array(lit(False), "is_outsider")))
            )
            .withColumn("along", explode(sequence(lit(0), n_tiles - 1)))
            .withColumn(
                "tile",
                when(is_probe, array(row, "along")).otherwise(array("along", column)),
            )
            .drop("commonest", "height", "width", "along")
        )
        screen_tile = partial(_screen_tile, self.threshold, most_partners)
        tiles = spread(tiled, "pivot", "tile").groupBy("pivot", "tile")
        candidates = tiles.applyInArrow(
            lambda tile: screen_tile(tile), "a long, b long, more boolean"
        )
        pair_key = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        return self.stage(
            candidates.groupBy(*pair_key).agg(bool_or("more").alias("more"))
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the staged pairs ``a, b`` that reach the threshold, with their ``overlap`` and ``union`` sizes."""

        def with_segments(side: str, other_side: str) -> DataFrame:
            sets = self.sets.select(
                col("doc_id").alias(side), col("size").alias(f"size_{side}"), "segments"
            )
            segments = join_salted(pairs.select("a", "b"), sets, [side], other_side)
            segments = segments.withColumn(f"segment_{side}", explode("segments")).drop(
                "segments"
            )
            segments = segments.withColumn(
                "fragment", shiftright(col(f"segment_{side}")[0], FRAGMENT_SHIFT)
            )
            return spread(segments, "fragment", "a", "b")

        return (
            with_segments("a", "b")
            .join(with_segments("b", "a").hint("merge"), ["fragment", "a", "b"])
            .groupBy("a", "b", "size_a", "size_b")
            .agg(
                F.sum(F.size(array_intersect("segment_a", "segment_b"))).alias(
                    "overlap"
                )
            )
            .select(
                "a",
                "b",
                "overlap",
                (col("size_a") + col("size_b") - col("overlap")).alias("union"),
            )
            .filter(_meets_threshold(col("overlap"), col("union"), self.threshold))
        )

    def documents(self, roots: DataFrame, name: str) -> DataFrame:
        """Return every ``doc_id`` with its ``n_shingles`` and, in column ``name``, its text's root from ``roots``."""
        texts = self.sizes.toDF("first", "n_shingles").join(
            roots.toDF("first", "root"), "first", "left"
        )
        root = when(col("n_shingles") > 0, coalesce("root", "first")).otherwise(
            col("doc_id")
        )
        return join_salted(self.members, texts, ["first"], "doc_id").select(
            "doc_id", "n_shingles", root.alias(name)
        )


@contextmanager
def _prepare_join(
    docs: DataFrame, threshold: float, ngram_words: int
) -> Iterator[_JoinTables]:
    if not 0 < threshold <= 1 or ngram_words < 1:
        raise ValueError(
            "The threshold must be in (0, 1], and an n-gram must have a word"
        )
    spark = docs.sparkSession
    exact_threshold = Fraction(threshold).limit_denominator()
    with staging(spark) as stage:
        members, texts, total_bytes = _distinct_texts(docs, stage)
        n_partitions = get_counting_task_count(spark, total_bytes)
        shingle_fn = partial(shingles, size=ngram_words, splitting=LOWER_WHITE_SPACE)
        with staging(spark) as stage_postings:
            ordered_sets = stage(
                _build_ordered_sets(
                    build_postings(texts, shingle_fn, n_partitions, stage_postings),
                    n_partitions,
                    exact_threshold,
                )
            )
        eligible_sets = ordered_sets.dropna(subset="places").withColumn(
            "private", col("size") - F.size("places")
        )
        schema = "segments array<array<long>>, bands long, bitmap array<long>"
        sets = stage(
            with_arrow_columns(
                eligible_sets, schema, _summarize_sets, col("places")
            ).drop("places")
        )
        yield _JoinTables(
            members, ordered_sets.drop("places"), sets, exact_threshold, stage
        )


def similar_pairs(
    docs: DataFrame, threshold: float = 0.8, ngram_words: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from documents to their representatives.

    A text is represented by its lowest ``doc_id``. Each pair has representatives ``a < b`` and their ``overlap`` and
    ``union`` sizes. Each document has its ``doc_id``, ``n_shingles`` and ``representative``. Shingling and edge cases
    are as in ``similarity_components``, which should be preferred when texts have thousands of near-duplicates.
    """
    with _prepare_join(docs, threshold, ngram_words) as join:
        pairs = join.screen(join.buckets().withColumn("class_id", col("doc_id")), None)
        return staged(join.links(pairs)), staged(
            join.documents(pairs.select("a", "b").limit(0), "representative")
        )


def similarity_components(
    docs: DataFrame, threshold: float = 0.8, ngram_words: int = 5
) -> DataFrame:
    """Return each integer ``doc_id`` with its ``n_shingles`` and ``component_id``, the lowest id in its component.

    A document's set contains its distinct n-grams of ``ngram_words`` words, split on whitespace with A-Z lowercased.
    Documents are connected if their Jaccard similarity is at least ``threshold``. There are no false negatives:
    n-grams are compared by hash, and all pruning uses proven bounds.

    A text shorter than ``ngram_words`` is a single n-gram, and long texts are never truncated. A null text or one with
    no words has an empty set and matches nothing, not even other empty texts. Rows with the same id are deduplicated
    to the lexicographically greatest text. Null ids and extra columns are ignored, and empty input gives empty output.
    """
    with _prepare_join(docs, threshold, ngram_words) as join:
        buckets = join.buckets()
        pivot_pairs = buckets.filter("doc_id != pivot").select(
            col("doc_id").alias("a"), col("pivot").alias("b")
        )
        roots = connected_components(
            join.links(join.stage(pivot_pairs.distinct())).select("a", "b")
        )
        max_candidates, has_more = FIRST_PARTNERS, True
        while has_more:
            with_roots = buckets.join(roots.toDF("doc_id", "root"), "doc_id", "left")
            labelled = join.stage(
                with_roots.select(
                    *buckets.columns, coalesce("root", "doc_id").alias("class_id")
                )
            )
            pairs = join.screen(labelled, max_candidates)
            n_pairs, has_more = pairs.agg(count("*"), bool_or("more")).first()
            if (
                n_pairs
                and not (
                    new_edges := join.stage(join.links(pairs).select("a", "b"))
                ).isEmpty()
            ):
                roots = connected_components(roots.union(new_edges))
            max_candidates *= PARTNER_GROWTH
        return staged(join.documents(roots, "component_id"))
