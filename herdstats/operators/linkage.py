"""Fuzzy record linkage for labels within edit distance 1, without pairwise comparisons inside a block.

Each normalized label (``spelling``) generates index keys (``offers``) and lookup keys (``asks``), which match between
two spellings if and only if they are within one edit. Links are then found and counted by aggregating per key. A block
is thus distributed over as many keys as it has spellings, and labels that differ at one position produce a linear
rather than quadratic number of rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    lower,
    overlay,
    sequence,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from herdstats.operators.components import connected_components
from herdstats.operators.distribution import join_splittable
from herdstats.sources.workspace import scratch_table

# Key types: a full spelling, or one with any single character deleted. A positive type is a specific deletion position.
_WHOLE, _SHORTENED = 0, -1
_KEY = ("scope", "text", "offers", "asks")


def _keys(spellings: DataFrame) -> DataFrame:
    """Generate match keys with a ``text``, index type (``offers``), lookup type (``asks``) and weight (``factor``).

    Another spelling within one edit matches exactly one row. A spelling matches itself on its full text and at each
    deletion position, so the weight of the full-text key cancels out the extra self-matches.
    """
    spelling = col("spelling")
    position = col("at")

    def make_key(
        index_type: Column | int, lookup_type: Column | int, weight: Column | int = 1
    ) -> Column:
        return struct(
            lit(index_type).alias("offers"),
            lit(lookup_type).alias("asks"),
            lit(weight).alias("factor"),
        )

    # Deleting any character in a run of repeated characters gives the same text, so only count the first.
    starts_run = (position == 1) | (
        spelling.substr(position, lit(1)) != spelling.substr(position - 1, lit(1))
    )
    key_types = (
        when(
            position == 0,
            array(
                make_key(_WHOLE, _WHOLE, 1 - length(spelling)),
                make_key(_WHOLE, _SHORTENED),
            ),
        )
        .when(
            starts_run,
            array(make_key(position, position), make_key(_SHORTENED, _WHOLE)),
        )
        .otherwise(array(make_key(position, position)))
    )
    return (
        spellings.withColumn("at", explode(sequence(lit(0), length(spelling))))
        .withColumn(
            "text",
            when(position == 0, spelling).otherwise(
                overlay(spelling, lit(""), position, lit(1))
            ),
        )
        .select("scope", "node", "profile", "size", "text", inline(key_types))
    )


def _reverse_join_keys(index_keys: DataFrame) -> DataFrame:
    """Swap ``offers`` and ``asks`` so that index keys join to the matching lookup keys."""
    return index_keys.withColumns({"offers": col("asks"), "asks": col("offers")})


def _count_candidate_labels(keys: DataFrame) -> DataFrame:
    """Count matching labels (``n_labels``) per lookup key and ``profile``, across all of the profile's blocks.

    A label found in several blocks counts once. The largest block contributes a pre-aggregated total, so only profiles
    in the smaller blocks are joined individually, and they are added only if absent from the largest block.
    """
    block_key = [*_KEY, "block"]
    profile_key = [*_KEY, "profile"]
    n_labels = F.sum("n_labels").alias("n_labels")
    index = _reverse_join_keys(
        keys.withColumnsRenamed({"profile": "other", "size": "n_labels"})
    )
    lookups = join_splittable(
        keys.select(*block_key, "profile").distinct(),
        index.groupBy(*block_key).agg(n_labels),
        block_key,
    )
    lookups = scratch_table(lookups)
    index = index.groupBy(*block_key, "other").agg(n_labels)
    largest = lookups.groupBy(*profile_key).agg(
        F.max(struct("n_labels", "block")).alias("fullest")
    )
    smaller = join_splittable(lookups.drop("n_labels"), largest, profile_key).filter(
        "block != fullest.block"
    )
    matches = (
        join_splittable(smaller, index, block_key)
        .select(*profile_key, "fullest.block", "other", "n_labels")
        .distinct()
    )
    extra = join_splittable(
        matches, index.drop("n_labels"), [*block_key, "other"], "anti"
    ).select(*profile_key, "n_labels")
    return (
        largest.select(*profile_key, "fullest.n_labels")
        .union(extra)
        .groupBy(*profile_key)
        .agg(n_labels)
    )


def link_similar_labels(
    df: DataFrame, scope_cols: Sequence[str], label_col: str, block_cols: Sequence[str]
) -> DataFrame:
    """Cluster similar labels, returning ``class_label``, ``class_size`` and ``n_links`` for each scope and label.

    ``scope_cols`` and ``label_col`` must be non-null. Two labels in a scope are linked if any of their records share
    the same non-null values in all ``block_cols``, and the labels are equal or one insertion, deletion or substitution
    apart after trimming and lowercasing. A class is a connected component of links, identified by its minimum label.
    """
    has_block_key = array_min(array(*(col(name).isNotNull() for name in block_cols)))
    label_blocks = scratch_table(
        df.select(
            struct(*scope_cols).alias("scope"),
            col(label_col).alias("label"),
            when(has_block_key, struct(*block_cols)).alias("block"),
        ).distinct()
    )
    # Most blocks contain a single label and cannot produce links.
    shared_blocks = (
        label_blocks.dropna(subset="block")
        .groupBy("scope", "block")
        .count()
        .filter("count > 1")
    )
    label_blocks = join_splittable(
        label_blocks, shared_blocks, ["scope", "block"], "left"
    )
    label_blocks = scratch_table(
        label_blocks.withColumn("block", when(col("count") > 1, col("block"))).drop(
            "count"
        )
    )
    # A profile hashes a set of blocks. Labels with the same profile and spelling have the same links, so share a node.
    hashes = [
        bit_xor(when(col("block").isNotNull(), xxhash64(lit(seed), "block")))
        for seed in range(2)
    ]
    labels = scratch_table(
        label_blocks.groupBy("scope", "label")
        .agg(when(count("block") > 0, struct(*hashes)).alias("profile"))
        .withColumn("spelling", lower(trim("label")))
    )
    node_key = ["scope", "profile", "spelling"]
    grouped_labels = labels.dropna(subset="profile").groupBy(*node_key)
    nodes = scratch_table(
        grouped_labels.agg(F.min("label").alias("node"), count("*").alias("size"))
    )
    node_blocks = label_blocks.dropna(subset="block").withColumnRenamed("label", "node")
    keys = scratch_table(join_splittable(_keys(nodes), node_blocks, ["scope", "node"]))

    min_nodes = _reverse_join_keys(
        keys.groupBy(*_KEY, "block").agg(F.min("node").alias("other"))
    )
    endpoints = (struct("scope", col(name).alias("node")) for name in ("node", "other"))
    roots = connected_components(
        join_splittable(keys, min_nodes, [*_KEY, "block"]).select(*endpoints)
    )

    degrees = (
        join_splittable(
            keys.drop("block").distinct(),
            _count_candidate_labels(keys),
            [*_KEY, "profile"],
        )
        .groupBy("scope", "node")
        .agg((F.sum(col("factor") * col("n_labels")) - 1).alias("n_links"))
    )

    linked_nodes = scratch_table(
        nodes.join(degrees, ["scope", "node"])
        .join(
            roots.select("node.*", col("root.node").alias("root")),
            ["scope", "node"],
            "left",
        )
        .select(
            *node_key, "size", "n_links", coalesce("root", "node").alias("class_label")
        )
    )
    class_sizes = linked_nodes.groupBy("scope", "class_label").agg(
        F.sum("size").alias("class_size")
    )
    node_classes = join_splittable(linked_nodes, class_sizes, ["scope", "class_label"])
    return join_splittable(labels, node_classes, node_key, "left").select(
        "scope.*",
        col("label").alias(label_col),
        coalesce("class_label", "label").alias("class_label"),
        coalesce("class_size", lit(1)).alias("class_size"),
        zeroifnull("n_links").alias("n_links"),
    )
