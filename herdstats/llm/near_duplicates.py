"""Near-duplicate detection by weighted MinHash: consistent weighted sampling, LSH banding, and exact verification.

Exact duplicates are handled first. Of the remaining texts, only those that share enough weight with other texts can
reach the threshold. Each LSH bucket of these selects a *pivot*, which is compared with the bucket's members. If the
bucket still spans several classes, its members are compared with each other, skipping pairs ruled out by prefix
filtering on their rarest shingles. No pair within a bucket is missed, while a large cluster of near-duplicates costs
about one comparison per member.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_zip,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    md5,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from herdstats.llm.arrays import (
    GOLDEN_RATIO_64,
    from_list_array,
    sizes_to_offsets,
    offsets_to_group_ids,
    mix64,
    sums,
    to_list_array,
)
from herdstats.llm.frames import (
    arrow_struct_column,
    staged,
    temp_column_name,
    with_arrow_columns,
)
from herdstats.llm.shingles import build_tf_idf_vectors
from herdstats.operators.components import connected_components
from herdstats.operators.distribution import broadcast_if_small, join_splittable, spread
from herdstats.sources.workspace import checkpointed, run_concurrently

# A pivot's members are compared in tiles, with about this many shingles on each side of a tile.
SLICE_SHINGLES = 100_000

# Sampling makes hundreds of passes over the shingles, so batches are kept small enough to fit in the CPU cache.
_SAMPLING_BATCH_SIZE = 1 << 14
_ROUNDING_TOLERANCE = 1e-12
_VECTOR_COLUMNS = ("shingles", "weights", "private")
_METADATA_COLUMNS = ("doc_id", "size", "total", "rarity")


def _hashes_to_uniforms(bits: np.ndarray) -> np.ndarray:
    """Convert an array of 64-bit hashes into two rows of uniform values in (0, 1)."""
    halves = (bits.view(np.uint32) >> np.uint32(9)).astype(np.float32)
    return ((halves + np.float32(0.5)) * np.float32(2.0**-23)).reshape(-1, 2).T


def weighted_samples(
    features: np.ndarray, weights: np.ndarray, offsets: np.ndarray, count: int
) -> np.ndarray:
    """Draw ``count`` hashed samples per non-empty vector using improved consistent weighted sampling (Ioffe, 2010).

    The probability that two vectors collide on a sample equals their weighted Jaccard similarity.
    """
    features, log_weights, row_ids = (
        features.view(np.uint64),
        np.log(weights).astype(np.float32),
        offsets_to_group_ids(offsets),
    )
    seeds = mix64(np.arange(1, 3 * count + 1)).reshape(count, 3)
    samples = np.empty((len(offsets) - 1, count), np.uint64)
    for sample in range(count):
        r_uniforms, c_uniforms, (beta, _) = (
            _hashes_to_uniforms(mix64(features + seed)) for seed in seeds[sample]
        )
        r = -np.log(r_uniforms[0] * r_uniforms[1])
        c = -np.log(c_uniforms[0] * c_uniforms[1])
        t = np.floor(log_weights / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        argmins = np.flatnonzero(
            log_a == np.minimum.reduceat(log_a, offsets[:-1])[row_ids]
        )
        samples[row_ids[argmins], sample] = (
            features[argmins]
            + t[argmins].astype(np.int64).view(np.uint64) * GOLDEN_RATIO_64
        )
    return mix64(samples)


def _band_keys(
    bands: int,
    rows: int,
    ids: pa.Array,
    shingles: pa.Array,
    weights: pa.Array,
    private: pa.Array,
) -> Iterator[dict]:
    (features, offsets), (weights, _) = from_list_array(shingles), from_list_array(
        weights
    )
    # Represent a text's private shingles as a single feature unique to that text.
    features = np.insert(features, offsets[1:], mix64(ids.to_numpy()).view(np.int64))
    weights = np.insert(
        weights, offsets[1:], np.maximum(private.to_numpy(), _ROUNDING_TOLERANCE)
    )
    offsets = offsets + np.arange(len(offsets))
    multipliers = mix64(np.arange(1, bands * rows + 1)) | np.uint64(1)
    start = 0
    while start < len(ids):
        end = min(
            np.searchsorted(offsets, offsets[start] + _SAMPLING_BATCH_SIZE), len(ids)
        )
        batch = slice(offsets[start], offsets[end])
        samples = weighted_samples(
            features[batch],
            weights[batch],
            offsets[start : end + 1] - batch.start,
            bands * rows,
        )
        keys = (samples * multipliers).reshape(-1, rows).sum(axis=1)
        yield {
            "buckets": to_list_array(
                keys.view(np.int64), bands * np.arange(end - start + 1)
            )
        }
        start = end


def _rarest_shingles(
    threshold: float, shingles: pa.Array, weights: pa.Array, private: pa.Array
) -> Iterator[dict]:
    (features, offsets), (weights, _) = from_list_array(shingles), from_list_array(
        weights
    )
    totals = (sums(weights, offsets) + private.to_numpy())[
        offsets_to_group_ids(offsets)
    ]
    suffix_sums = np.concatenate(
        [
            doc_weights[::-1].cumsum()[::-1]
            for doc_weights in np.split(weights, offsets[1:-1])
        ]
    )
    in_prefix = suffix_sums >= threshold * totals
    limits = suffix_sums * (1 + 1 / threshold) - totals
    offsets = sizes_to_offsets(sums(in_prefix, offsets))
    yield {
        "bucket": to_list_array(features[in_prefix], offsets),
        "limit": to_list_array(limits[in_prefix], offsets),
    }


def _rare_shingle_buckets(vectors: DataFrame, threshold: float) -> DataFrame:
    """Bucket texts by prefix shingle so every pair reaching the threshold shares a bucket (after Xiao et al., 2008).

    Two texts can only overlap from their rarest shared shingle onwards. A text's suffix weight at a shingle therefore
    either excludes that shingle or sets an upper ``limit`` on the total weight of a match in its bucket.
    """
    extract_prefix = partial(_rarest_shingles, threshold)
    prefixes = with_arrow_columns(
        vectors,
        "bucket array<long>, limit array<double>",
        extract_prefix,
        *map(col, _VECTOR_COLUMNS),
    )
    prefixes = checkpointed(
        prefixes.select(
            *_METADATA_COLUMNS, arrays_zip("bucket", "limit").alias("buckets")
        )
    )
    return prefixes.select(*_METADATA_COLUMNS, inline("buckets"))


def _pivot_candidates(members: DataFrame) -> DataFrame:
    """Pair each ``pivot`` with every ``doc_id`` in its buckets, skipping those whose ``limit`` all members exceed.

    The pivot is the member whose shingles are most common, which in a cluster of edited copies is the original.
    """
    pivots = members.groupBy("bucket").agg(
        F.min(struct("rarity", "doc_id")).doc_id.alias("pivot"),
        F.min("total").alias("lightest"),
        F.count("*").alias("members"),
    )
    candidates = join_splittable(
        members, pivots.filter("members > 1"), ["bucket"]
    ).filter("lightest <= limit")
    return candidates.select("pivot", "doc_id", "size").distinct()


def _group_into_tiles(members: DataFrame, vectors: DataFrame) -> GroupedData:
    """Group members into bounded-size tiles so each ``probe`` shares a tile with every member of its ``pivot``."""

    def count_slices(size: Column) -> Column:
        return least(ceil(F.sum(size) / SLICE_SHINGLES), F.count(size))

    def build_tile(row: Column, column: Column) -> Column:
        return struct(
            array(row, column).alias("tile"),
            (col("probe") & (row == doc_row)).alias("probe"),
        )

    members = checkpointed(members)
    grids = members.groupBy("pivot").agg(
        count_slices(when(col("probe"), col("size"))).alias("height"),
        count_slices(col("size")).alias("width"),
    )
    doc_row, doc_column = (
        pmod(xxhash64("doc_id"), col(dimension)) for dimension in ("height", "width")
    )
    column_tiles = transform(
        sequence(lit(0), col("height") - 1), lambda row: build_tile(row, doc_column)
    )
    row_tiles = transform(
        sequence(lit(0), col("width") - 1), lambda column: build_tile(doc_row, column)
    )
    tiles = inline(
        when(col("probe"), array_union(column_tiles, row_tiles)).otherwise(column_tiles)
    )
    members_with_grid = join_splittable(members, grids.filter("height > 0"), ["pivot"])
    assignments = members_with_grid.select(
        *members.drop("probe", "size").columns, tiles
    )
    return spread(
        assignments.join(vectors.drop("buckets"), "doc_id"), "pivot", "tile"
    ).groupBy("pivot", "tile")


def _similar_to_probes(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe's index and a mask of members whose exact weighted Jaccard similarity reaches the threshold."""
    (features, offsets), (weights, _) = from_list_array(
        tile["shingles"]
    ), from_list_array(tile["weights"])
    vocabulary, feature_indices = np.unique(features, return_inverse=True)
    dense_probe = np.zeros(len(vocabulary))
    totals = tile["total"].to_numpy()
    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        dense_probe[feature_indices[probe_slice]] = weights[probe_slice]
        overlap = sums(np.minimum(dense_probe[feature_indices], weights), offsets)
        dense_probe[feature_indices[probe_slice]] = 0
        yield probe, overlap >= threshold * (totals + totals[probe] - overlap)


def _compare_with_pivots(vectors: DataFrame, threshold: float) -> DataFrame:
    """Compare each LSH bucket member with its ``pivot``, returning a ``similar`` flag and the pivot's ``rarity``."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        ((pivot, is_similar),) = _similar_to_probes(tile, threshold)
        rarity = pa.repeat(tile["rarity"][pivot], len(tile))
        return pa.table(
            {
                "pivot": tile["pivot"],
                "doc_id": tile["doc_id"],
                "similar": is_similar,
                "rarity": rarity,
            }
        )

    buckets = vectors.select(
        *_METADATA_COLUMNS,
        explode("buckets").alias("bucket"),
        (col("total") / threshold).alias("limit"),
    )
    tiles = _group_into_tiles(
        _pivot_candidates(buckets).withColumn("probe", col("doc_id") == col("pivot")),
        vectors,
    )
    return checkpointed(
        tiles.applyInArrow(
            compare_tile, "pivot long, doc_id long, similar boolean, rarity double"
        )
    )


def _links_between_members(
    compared: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Find the remaining edges where a pivot does not match all its members, at most one per class pair per tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        classes = tile["class_id"].to_numpy().copy()
        edges = []
        for probe, is_similar in _similar_to_probes(tile, threshold):
            matched_classes = np.setdiff1d(classes[is_similar], classes[probe])
            edges += [(classes[probe], other) for other in matched_classes]
            classes[np.isin(classes, matched_classes)] = classes[probe]
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])

    unresolved_pivots = compared.filter("NOT similar").select("pivot").distinct()
    unresolved_docs = join_splittable(compared, unresolved_pivots, ["pivot"])
    members = _pivot_candidates(
        _rare_shingle_buckets(
            vectors.join(unresolved_docs, "doc_id", "left_semi"), threshold
        )
    )

    # Texts with the same lowest-rarity matching pivot are already connected and need not be compared.
    best_pivots = (
        compared.filter("similar")
        .groupBy("doc_id")
        .agg(F.min(struct("rarity", "pivot")).pivot.alias("best"))
    )
    labeled = join_splittable(
        members.join(best_pivots, "doc_id", "left"),
        best_pivots.toDF("pivot", "pivot_best"),
        ["pivot"],
        "left",
    )
    class_id = coalesce("best", "doc_id")
    outside_pivot_class = class_id != coalesce("pivot_best", "pivot")
    flagged = labeled.select(
        *members.columns, class_id.alias("class_id"), outside_pivot_class.alias("probe")
    )
    return _group_into_tiles(flagged, vectors).applyInArrow(
        find_edges, "a long, b long"
    )


def _find_duplicates(
    docs: DataFrame, threshold: float, shingle_words: int, bands: int, rows: int
) -> tuple[DataFrame, bool]:
    """Return each duplicate ID with the minimum ID of its class, and whether any (ID, text) pair is repeated."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be in (0, 1]")
    threshold -= _ROUNDING_TOLERANCE
    texts = docs.select(col("doc_id").cast("long"), "text")
    digest = unhex(md5("text")).alias("digest")
    fingerprints = staged(
        texts.select("doc_id", digest, octet_length("text").alias("bytes"))
    )
    canonical_ids = (
        fingerprints.dropna()
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.max("bytes").alias("size"))
    )
    exact_pairs = (
        join_splittable(fingerprints.dropna(), canonical_ids, ["digest"])
        .filter("doc_id > first")
        .select("doc_id", "first")
    )
    exact_duplicates, (n_distinct, total_bytes), n_repeated = run_concurrently(
        docs.sparkSession,
        partial(checkpointed, exact_pairs),
        canonical_ids.agg(F.count("*"), F.sum("size")).first,
        fingerprints.groupBy("doc_id", "digest").count().filter("count > 1").count,
    )
    unique_texts = texts.dropna().join(
        broadcast_if_small(exact_duplicates), "doc_id", "left_anti"
    )
    unique_texts = unique_texts.distinct() if n_repeated else unique_texts

    keys = arrow_struct_column(
        "buckets array<long>",
        partial(_band_keys, bands, rows),
        *map(col, ("doc_id", *_VECTOR_COLUMNS)),
    )
    vectors = build_tf_idf_vectors(
        unique_texts, n_distinct, total_bytes or 0, shingle_words, threshold
    )
    vectors = staged(
        vectors.withColumns({"size": F.size("shingles"), "buckets": keys.buckets})
    )
    compared = _compare_with_pivots(vectors, threshold)
    pivot_edges = compared.filter("similar").select("doc_id", "pivot")
    edges = exact_duplicates.union(pivot_edges).union(
        _links_between_members(compared, vectors, threshold)
    )
    return broadcast_if_small(connected_components(edges)), n_repeated > 0


def duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 24,
    rows_per_band: int = 4,
) -> DataFrame:
    """Add ``class_id``, the minimum integer ``doc_id`` in each document's connected component of duplicates.

    Texts are connected if they are identical or the weighted Jaccard similarity of their TF-IDF shingle vectors
    reaches ``threshold``. Case and punctuation are ignored, and identical texts count once in the document
    frequencies. The default bands have a false negative rate of three in a million at similarity 0.8.

    A text shorter than a shingle is treated as one shingle. Texts without words match only exact duplicates, and null
    texts match nothing. Rows that share an ID count as one document, and rows with a null ID get a null class. Empty
    input gives empty output. Other columns pass through, but an existing ``class_id`` is overwritten.
    """
    duplicates, _ = _find_duplicates(
        docs, threshold, shingle_words, bands, rows_per_band
    )
    node_col = temp_column_name()
    root_col = temp_column_name()
    joined = docs.join(
        duplicates.toDF(node_col, root_col), col("doc_id") == col(node_col), "left"
    )
    return joined.withColumn("class_id", coalesce(root_col, "doc_id")).drop(
        node_col, root_col
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 24,
    rows_per_band: int = 4,
) -> DataFrame:
    """Keep the document with the minimum ID in each of the ``duplicate_classes``, plus rows with a null ID.

    Rows with the same ID and text are also deduplicated.
    """
    duplicates, has_repeated_rows = _find_duplicates(
        docs, threshold, shingle_words, bands, rows_per_band
    )
    node_col = temp_column_name()
    deduplicated = docs.join(
        duplicates.select(col("node").alias(node_col)),
        col("doc_id") == col(node_col),
        "left_anti",
    )
    return (
        deduplicated.dropDuplicates(["doc_id", "text"])
        if has_repeated_rows
        else deduplicated
    )
