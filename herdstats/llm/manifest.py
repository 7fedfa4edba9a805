"""A Merkle manifest of a dataset, with an inclusion proof for every row.

Rows are hashed into leaves, each source's leaves into a *subroot*, and the subroots into the root. Proofs are built
by pointer jumping (Wyllie, 1979): every node stores the sibling digests on the path to an ancestor, and a self-join
appends that ancestor's partial proof, doubling the path length. A tree of 30 levels therefore needs five joins.

Texts are read once and never shuffled. Digests are shuffled as binary, but hashed as lowercase hex strings.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
    zeroifnull,
)

from herdstats.llm.frames import staged, staging
from herdstats.operators.distribution import (
    join_splittable,
    with_row_number,
    get_task_count,
)

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Salt the self-join to avoid skew: an ancestor's row is replicated once per this many descendant leaves.
LEAVES_PER_SALT = 64
SALTS_PER_TASK = 8

# A parent's ID is its first child's ID plus one, so the gap between leaf IDs must exceed any tree's height.
_LEAF_SPACING = 128
_PROOF_SCHEMA = "array<struct<before: binary, after: binary>>"


@dataclass(frozen=True)
class Manifest:
    """A dataset's ``root`` digest, the ``fields`` it covers, and a materialized table of ``entries``.

    An entry has a row's ``doc_id``, ``source``, ``position`` in the source, ``leaf``, ``subroot`` and ``proof``. The
    proof lists the concatenated sibling digests ``before`` and ``after`` the node at each level, from the leaf up.
    """

    root: str | None
    entries: DataFrame
    fields: Sequence[str] = FIELDS


def as_text(digests: Column) -> Column:
    return lower(F.hex(digests))


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<byte length>:<text>``, or as ``-`` if null."""
    texts = [col(name).cast("string") for name in fields]
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def _build_parent_level(nodes: DataFrame, fanout: int) -> DataFrame:
    """Build the next tree level, with one parent for each group of up to ``fanout`` consecutive ``children``."""
    position, level_size = (
        expr(f"({name} - 1) div {fanout} + 1").alias(name)
        for name in ("position", "group_size")
    )
    parents = nodes.groupBy("source", position, level_size).agg(
        sort_array(
            collect_list(struct("position", "node", "digest", "n_leaves"))
        ).alias("children"),
        F.sum("n_leaves").alias("n_leaves"),
    )
    child_digests = array_join(transform("children.digest", as_text), "")
    return parents.withColumns(
        {"node": col("children")[0].node + 1, "digest": unhex(sha2(child_digests, 256))}
    )


def _build_parent_pointers(parents: DataFrame, fanout: int) -> DataFrame:
    """Return one row per child, with its parent as ``ancestor`` and its siblings as the first ``proof`` step."""

    def concat_siblings(start: Column | int, count: Column | int) -> Column:
        return aggregate(
            F.slice("children.digest", start, count),
            lit(b""),
            lambda acc, x: concat(acc, x),
        )

    def get_salt_count(leaf_count_col: str) -> Column:
        max_salts = SALTS_PER_TASK * get_task_count(parents.sparkSession)
        return least(ceil(col(leaf_count_col) / LEAVES_PER_SALT), lit(max_salts))

    step = struct(
        concat_siblings(1, col("at")).alias("before"),
        concat_siblings(col("at") + 2, fanout).alias("after"),
    )
    return parents.select("*", posexplode("children").alias("at", "child")).select(
        "child.node",
        "child.digest",
        get_salt_count("child.n_leaves").alias("own_salts"),
        col("node").alias("ancestor"),
        get_salt_count("n_leaves").alias("n_salts"),
        array(step).alias("proof"),
    )


def _build_merkle_trees(
    nodes: DataFrame, fanout: int, stage: Callable
) -> tuple[DataFrame, list[DataFrame]]:
    """Build a Merkle tree over each source's numbered nodes. Return the roots and each level's parent pointers."""
    max_group_size = nodes.agg(F.max("group_size")).first()[0] or 0
    levels = [nodes]
    while fanout ** (len(levels) - 1) < max_group_size:
        levels.append(
            stage(_build_parent_level(levels[-1].filter("group_size > 1"), fanout))
        )
    roots = (
        level.filter("group_size = 1").select("source", "node", "digest", "n_leaves")
        for level in levels
    )
    return reduce(DataFrame.union, roots), [
        _build_parent_pointers(level, fanout) for level in levels[1:]
    ]


def _jump_pointers(pointers: DataFrame, distance: int) -> DataFrame:
    """Extend pointers spanning ``distance`` levels to twice that distance. Pointers to the root are unchanged.

    Within a source, leaves only ever point to heights divisible by the new distance, so other nodes are pruned.
    """
    current, ancestor = col("own"), col("above")
    descendants = pointers.filter(
        zeroifnull(col("height") % (2 * distance)) == 0
    ).select(
        col("ancestor").alias("meeting"),
        pmod(xxhash64("node"), "n_salts").alias("salt"),
        struct("*").alias("own"),
    )
    salted_ancestors = pointers.filter(col("node") % _LEAF_SPACING > 0).select(
        col("node").alias("meeting"),
        explode(sequence(lit(0), col("own_salts") - 1)).alias("salt"),
        struct("ancestor", "n_salts", "proof", "subroot").alias("above"),
    )
    return descendants.join(salted_ancestors, ["meeting", "salt"], "left").select(
        *(current[name].alias(name) for name in ("node", "height", "own_salts")),
        *(
            coalesce(ancestor[name], current[name]).alias(name)
            for name in ("ancestor", "n_salts", "subroot")
        ),
        coalesce(concat(current.proof, ancestor.proof), current.proof).alias("proof"),
    )


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, fanout: int = 3
) -> Manifest:
    """Build a Merkle manifest over the ``fields`` of all rows, with an inclusion proof for each row.

    Leaves are sorted by ``doc_id`` within each ``source``, and subroots by source in byte order, both ascending with
    nulls first. Each group of ``fanout`` nodes, including a partial last group, is hashed into a parent until one
    node remains.

    Every row is a leaf, including duplicates, and rows with the same ID are sorted by digest. Null and empty fields
    hash differently, texts may have any length, and other columns are ignored. Empty input has no entries and no
    root. A single row is its own root, with an empty proof.
    """
    if fanout < 2:
        raise ValueError("A node must be able to have at least two children")
    spark = docs.sparkSession
    with staging(spark) as stage, ExitStack() as iteration_stack:
        hashed = stage(
            docs.select("doc_id", "source", unhex(leaf_digest(fields)).alias("digest"))
        )
        leaf_columns = {
            "node": monotonically_increasing_id() * _LEAF_SPACING,
            "n_leaves": lit(1).cast("long"),
        }
        leaves = stage(
            with_row_number(hashed, ["source"], ["doc_id", "digest"]).withColumns(
                leaf_columns
            )
        )
        subroots, lower_levels = _build_merkle_trees(leaves, fanout, stage)
        ordered_subroots = with_row_number(stage(subroots), [], ["source"]).withColumn(
            "source", lit("")
        )
        roots, upper_levels = _build_merkle_trees(
            stage(ordered_subroots), fanout, stage
        )
        root = roots.agg(F.max(as_text(col("digest")))).first()[0]

        levels = [
            level.withColumn("height", lit(height))
            for height, level in enumerate(lower_levels)
        ]
        levels += [
            level.withColumn("subroot", col("digest")) for level in upper_levels[:1]
        ] + upper_levels[1:]
        empty_pointers = spark.createDataFrame(
            [], f"node long, height int, subroot binary, proof {_PROOF_SCHEMA}"
        )
        pointers = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            levels,
            empty_pointers,
        ).drop("digest")
        distance = 1
        while distance < len(levels):
            with iteration_stack.pop_all():
                pointers = iteration_stack.enter_context(staging(spark))(
                    _jump_pointers(pointers, distance)
                )
            distance *= 2

        entries = leaves.join(pointers, "node", "left").select(
            *("doc_id", "source", "position"),
            as_text(col("digest")).alias("leaf"),
            coalesce(as_text(col("subroot")), lit(root)).alias("subroot"),
            coalesce("proof", array().cast(_PROOF_SCHEMA)).alias("proof"),
        )
        return Manifest(root, staged(entries), tuple(fields))


def fold_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root digest from a leaf and its inclusion proof."""

    def hash_parent(digest: Column, step: Column) -> Column:
        return sha2(concat(as_text(step.before), digest, as_text(step.after)), 256)

    return aggregate(proof, leaf, hash_parent)


def verify_rows(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each row against the manifest, returning its entry's columns, ``folded_root`` and a ``verified`` flag.

    Rows are matched to entries by a null-safe join on ``doc_id``. If several entries match, the first with the same
    digest is used, falling back to the first overall. Unmatched rows get nulls and fail verification.
    """
    join_key = struct("doc_id").alias("key")
    location = struct("source", "position")
    first_by_digest = manifest.entries.groupBy(
        join_key, col("leaf").alias("found")
    ).agg(F.min(location).alias("same"))
    first_by_id = first_by_digest.groupBy("key").agg(F.min("same").alias("first"))
    rows = docs.select("doc_id", join_key, leaf_digest(manifest.fields).alias("found"))
    rows = join_splittable(
        join_splittable(rows, first_by_digest, ["key", "found"], "left"),
        first_by_id,
        ["key"],
        "left",
    )
    row_locations = rows.select(
        "doc_id", "found", coalesce("same", "first").alias("place")
    )
    entries = manifest.entries.withColumn("place", location).drop("doc_id")
    return (
        join_splittable(row_locations, entries, ["place"], "left")
        .withColumn("folded_root", fold_proof(col("found"), col("proof")))
        .withColumn(
            "verified", coalesce(col("folded_root") == lit(manifest.root), lit(False))
        )
        .drop("found", "place")
    )
