"""Repair two data entry errors in collar sheets that distort survival analysis: misspelt tags and unknown units.

A tag spelt differently in a later sheet splits one history into two animals with the same capture date, which
double-counts their overlapping months at risk. An animal whose unit maps to no herd is excluded entirely.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, size, struct, when

from herdstats.models import SEX_LABELS
from herdstats.operators.distribution import join_splittable
from herdstats.operators.linkage import link_similar_labels
from herdstats.operators.nearest import with_nearest_site
from herdstats.operators.sheets import ANIMAL

# Captures are treated as tied if their distances from an animal's capture differ by at most a millimetre.
DISTANCE_TOLERANCE_KM = 1e-6


def cluster_similar_tags(lines: DataFrame) -> DataFrame:
    """Cluster kept animals from ``parse_animal_lines`` by tag, adding ``class_tag``, ``class_size`` and ``n_links``."""
    linked = link_similar_labels(
        lines.filter("kept"),
        ["folder", "layout"],
        "animal_tag",
        ["freq", "capture_date"],
    )
    return linked.withColumnRenamed("class_label", "class_tag")


def tag_merges(lines: DataFrame) -> DataFrame:
    """Return each non-canonical tag in the stored lines with its canonical ``class_tag`` and a ``merge`` flag.

    A cluster with both female and male lines is not merged, because they cannot belong to the same animal.
    """
    members = (
        cluster_similar_tags(lines)
        .filter("class_size > 1")
        .select(*ANIMAL, "class_tag")
    )
    member_sexes = (
        lines.filter("kept")
        .select(*ANIMAL, "sex")
        .distinct()
        .join(members, list(ANIMAL))
    )
    has_consistent_sex = (
        size(collect_set(when(col("sex").isin(*SEX_LABELS), col("sex")))) < 2
    )
    cluster_keys = ["folder", "layout", "class_tag"]
    merge_flags = member_sexes.groupBy(*cluster_keys).agg(
        has_consistent_sex.alias("merge")
    )
    return join_splittable(
        members.filter("animal_tag != class_tag"), merge_flags, cluster_keys
    )


def with_merged_tags(lines: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each tag that ``tag_merges`` flags for merging with its cluster's canonical tag."""
    joined = join_splittable(
        lines, merges.filter("merge").select(*ANIMAL, "class_tag"), ANIMAL, "left"
    )
    return joined.withColumn("animal_tag", coalesce("class_tag", "animal_tag")).drop(
        "class_tag"
    )


def find_nearest_herds(animals: DataFrame) -> DataFrame:
    """Match each stored animal without a herd to the herd of the nearest assigned capture, adding ``distance_km``."""
    assigned = animals.dropna(subset="dau_id").withColumn(
        "herd", struct("dau_id", "study_id")
    )
    unassigned = animals.filter(col("dau_id").isNull()).drop("dau_id", "study_id")
    return (
        with_nearest_site(unassigned, assigned, "herd", DISTANCE_TOLERANCE_KM)
        .select("*", "herd.*")
        .drop("herd")
    )


def with_imputed_herds(animals: DataFrame, herd_matches: DataFrame) -> DataFrame:
    """Return all animals, imputing missing herds from the ``find_nearest_herds`` matches marked as ``accepted``."""
    herd_cols = {
        name: when(col("accepted"), col(name)) for name in ("dau_id", "study_id")
    }
    return animals.dropna(subset="dau_id").unionByName(
        herd_matches.withColumns(herd_cols).select(*animals.columns)
    )
