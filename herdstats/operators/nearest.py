"""Exact nearest-neighbour join on the sphere, using a hierarchical grid index.

Coordinates are converted to unit vectors, so the poles and date line need no special handling. The sphere's bounding
cube is split into cells, and only dense cells are subdivided. Each query descends one tree level per join, pruning
cells whose bounding box is farther away than a site it has already visited. It thus visits only a few cells per level,
regardless of the distance to its neighbour. There is no forced broadcast and no maximum search radius.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    count,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from herdstats.functions.numeric import sum_columns
from herdstats.operators.distribution import join_splittable
from herdstats.sources.workspace import scratch_table, temporary_tables

EARTH_RADIUS_KM = 6371.0

# Subdivisions per axis for each cell. Cells with at most SITES_PER_LEAF sites become leaves instead.
SPLITS_PER_AXIS = 8
SITES_PER_LEAF = 32
# The finest cells are a few hundredths of a micrometre wide, close to the limit of coordinate precision.
MAX_GRID_LEVEL = 16

_AXES = ("x", "y", "z")


def _to_unit_vector() -> Column:
    """Convert ``latitude`` and ``longitude`` to a unit vector, or null unless both are in range."""
    lat = radians("latitude")
    lon = radians("longitude")
    point = zip(_AXES, (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)))
    has_valid_coords = col("latitude").between(-90, 90) & col("longitude").between(
        -180, 180
    )
    return when(has_valid_coords, struct(*(value.alias(axis) for axis, value in point)))


def _vector_norm(components) -> Column:
    return sqrt(sum_columns(component * component for component in components))


def _great_circle_km(a: Column, b: Column) -> Column:
    """Compute great-circle distance with a formula that is numerically stable for nearby and antipodal points."""
    diff_norm = _vector_norm(a[axis] - b[axis] for axis in _AXES)
    sum_norm = _vector_norm(a[axis] + b[axis] for axis in _AXES)
    return 2 * EARTH_RADIUS_KM * atan2(diff_norm, sum_norm)


def _grid_cell(level: int) -> Column:
    """Return the grid cell containing ``site`` at the given level. Level 0 has a single cell."""
    max_index = SPLITS_PER_AXIS**level - 1
    indexes = (
        least(
            floor((col("site")[axis] + 1) / 2 * SPLITS_PER_AXIS**level), lit(max_index)
        )
        for axis in _AXES
    )
    return struct(*(index.alias(axis) for axis, index in zip(_AXES, indexes)))


def _bounding_box_corner(agg_fn) -> Column:
    return struct(*(agg_fn(col("site")[axis]).alias(axis) for axis in _AXES))


def _build_tree_level(sites: DataFrame, level: int) -> DataFrame:
    """Build the branches of each ``cell`` at a level: its sites if ``is_leaf``, otherwise its ``child`` cells.

    Each branch has a bounding box from ``low`` to ``high`` and one representative ``site``.
    """
    is_leaf = col("is_leaf")
    return (
        sites.groupBy(
            _grid_cell(level).alias("cell"),
            when(~is_leaf, _grid_cell(level + 1)).alias("child"),
            when(is_leaf, col("site")),
        )
        .agg(
            _bounding_box_corner(F.min).alias("low"),
            _bounding_box_corner(F.max).alias("high"),
            F.min("site").alias("site"),
            F.min("value").alias("value"),
            count("*").alias("n_sites"),
        )
        .select("cell", "child", "low", "high", "site", "value", "n_sites")
    )


def _expand_frontier(
    frontier: DataFrame, branches: DataFrame, tolerance: float
) -> DataFrame:
    """Expand each ``query``'s cells, pruning branches beyond ``bound`` (shortest chord so far) plus ``tolerance``."""
    query, low, high, site = map(col, ("query", "low", "high", "site"))
    box_dist = _vector_norm(
        greatest(low[axis] - query[axis], query[axis] - high[axis], lit(0.0))
        for axis in _AXES
    )
    site_dist = _vector_norm(site[axis] - query[axis] for axis in _AXES)
    is_within_bound = col("to_box") <= col("bound") + tolerance
    return (
        join_splittable(frontier, branches, ["cell"])
        .select(
            "query",
            "child",
            "site",
            "value",
            box_dist.alias("to_box"),
            least("bound", site_dist).alias("bound"),
        )
        .filter(is_within_bound)
        .withColumn("bound", F.min("bound").over(Window.partitionBy("query")))
        .filter(is_within_bound)
    )


def with_nearest_site(
    df: DataFrame, sites: DataFrame, value_col: str, tolerance_km: float = 0.0
) -> DataFrame:
    """Add each row's ``distance_km`` to the nearest site, along with that site's ``value_col``.

    Both inputs need ``latitude`` and ``longitude`` in degrees. Sites at most ``tolerance_km`` farther than the nearest
    are tied, and the minimum value is used. Sites with invalid coordinates are ignored. Both results are null if the
    row has invalid coordinates or there are no sites. Row and site locations are deduplicated before the search.
    """
    df = df.withColumn("query", _to_unit_vector())
    with temporary_tables(df.sparkSession) as materialize:
        sites = (
            sites.groupBy(_to_unit_vector().alias("site"))
            .agg(F.min(value_col).alias("value"))
            .dropna(subset="site")
        )
        sites = materialize(sites.withColumn("is_leaf", lit(False)))
        queries = (
            df.select("query").dropna().distinct().withColumn("site", col("query"))
        )
        frontier = queries.select(
            "query", _grid_cell(0).alias("cell"), lit(math.inf).alias("bound")
        )
        # A chord grows no faster than its arc, so the arc tolerance is safe for pruning. Add an epsilon for rounding.
        level, candidates, chord_tolerance = (
            0,
            [],
            tolerance_km / EARTH_RADIUS_KM + 1e-15,
        )
        while not candidates or not frontier.isEmpty():
            branches = materialize(_build_tree_level(sites, level))
            expanded = materialize(
                _expand_frontier(frontier, branches, chord_tolerance)
            )
            candidates.append(expanded.filter("child IS NULL"))
            frontier = expanded.select(
                "query", col("child").alias("cell"), "bound"
            ).dropna()
            level += 1
            is_leaf = (col("n_sites") <= SITES_PER_LEAF) | lit(level == MAX_GRID_LEVEL)
            cells = branches.select(
                col("child").alias("cell"), is_leaf.alias("is_leaf")
            )
            cells = cells.join(frontier.select("cell").distinct(), "cell")
            sites = materialize(
                join_splittable(
                    sites.select("site", "value", _grid_cell(level).alias("cell")),
                    cells,
                    ["cell"],
                )
            )

        distance = col("distance_km")
        nearest = scratch_table(
            reduce(DataFrame.union, candidates)
            .withColumn("distance_km", _great_circle_km(col("query"), col("site")))
            .withColumn(
                "is_tied",
                distance
                <= F.min(distance).over(Window.partitionBy("query")) + tolerance_km,
            )
            .groupBy("query")
            .agg(
                F.min(when(col("is_tied"), col("value"))).alias(value_col),
                F.min(distance).alias("distance_km"),
            )
        )
    return join_splittable(df, nearest, ["query"], "left").drop("query")
