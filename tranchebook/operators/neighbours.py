"""Exact k-nearest-neighbour search for low-dimensional data, in near-linear time.

1. Sort the points along a Z-order curve. The distances to adjacent points on the curve give each
   point a search radius (the ``reach`` column) that is guaranteed to contain enough neighbours.
2. Probe the grid cells that overlap each point's radius, using a grid whose cell width is close to
   that radius. Dense regions thus use fine grids and sparse regions coarse ones, and only a few
   points probe any one cell.

The first step affects only the cost. The second finds every point within the radius, so the result
is exact.
"""

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tranchebook.operators.joins import SkewedKeys, lookup
from tranchebook.operators.ordered import SLICE, with_slice_id, build_slice_window
from tranchebook.scratch import stage

# Pads the search radius so that rounding errors cannot exclude a point on its boundary.
_SAFETY_MARGIN = 1 + 1e-9
_CURVE_BITS = 62


def find_nearest_neighbours(
    points: DataFrame,
    id_column: str,
    group_keys: Sequence[str],
    axes: Sequence[str],
    k: int,
    resolution: float = 2**-10,
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours within its group.

    Returns the point id, ``rank``, ``neighbour`` and ``distance``. Distance is Euclidean over one
    to five ``axes`` of finite values, and ties go to the lower id. ``points`` is read twice. The
    search is fastest if ``resolution`` is below the typical distance between neighbours and most
    absolute values are within 100,000 times that.
    """
    location_keys = [*group_keys, *axes]
    # Points at the same location share one search, for k + 1 neighbours since each excludes itself
    # afterwards. Only the first k + 1 such duplicates can be a neighbour of any point.
    wanted = k + 1
    targets = (
        points.select(*location_keys, F.col(id_column).alias("neighbour"))
        .withColumn(
            "copy_no",
            F.row_number().over(Window.partitionBy(location_keys).orderBy("neighbour")),
        )
        .filter(F.col("copy_no") <= wanted)
    )
    targets = stage(_with_search_radius(targets, group_keys, axes, wanted, resolution))
    distance_window = Window.partitionBy(location_keys).orderBy("distance", "neighbour")
    nearest = (
        _find_within_radius(
            targets.filter(F.col("copy_no") == 1), targets, group_keys, axes
        )
        .withColumn("place", F.row_number().over(distance_window))
        .filter(F.col("place") <= wanted)
        .groupBy(location_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias(
                "found"
            )
        )
    )
    neighbours = F.slice(
        F.filter("found", lambda x: x["neighbour"] != F.col(id_column)), 1, k
    )
    return (
        lookup(points.select(id_column, *location_keys), nearest, location_keys)
        .select(id_column, F.posexplode(neighbours))
        .select(
            id_column, (F.col("pos") + 1).alias("rank"), "col.neighbour", "col.distance"
        )
    )


def euclidean_distance(axes: Sequence[str], other: Column) -> Column:
    """Return the distance between a row's ``axes`` and the matching fields of ``other``."""
    deltas = [F.col(axis) - other[axis] for axis in axes]
    return F.sqrt(sum(delta * delta for delta in deltas))


def _with_search_radius(
    points: DataFrame,
    group_keys: Sequence[str],
    axes: Sequence[str],
    wanted: int,
    resolution: float,
) -> DataFrame:
    """Add a radius (``reach``) containing at least ``wanted`` points, and its cell ``width``."""
    order = ["curve", *axes]
    z_ordered = with_slice_id(
        points.withColumn("curve", _compute_z_order(axes, resolution)),
        group_keys,
        order,
    )
    window = build_slice_window(group_keys, order).rowsBetween(-2 * wanted, 2 * wanted)
    distances = F.sort_array(
        F.transform("nearby", lambda other: euclidean_distance(axes, other))
    )
    radius = F.least(
        F.get(distances, wanted - 1) * _SAFETY_MARGIN, F.lit(sys.float_info.max)
    )
    width = F.pow(
        2, F.ceil(F.log2(F.greatest(F.col("reach") * 2, F.lit(resolution**2))))
    )
    return (
        _replicate_boundary_points(z_ordered, group_keys, order, wanted)
        .withColumn("nearby", F.collect_list(F.struct(*axes)).over(window))
        .filter(F.col("guest_no").isNull())
        .withColumn("reach", radius)
        .withColumn("width", width)
        .drop(SLICE, "curve", "nearby", "guest_no")
    )


def _replicate_boundary_points(
    points: DataFrame, group_keys: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Copy the ``count`` points at each end of a slice into the adjacent slice.

    Replicas have a non-null ``guest_no``. If a slice boundary isolates a few points of a group,
    they still get enough candidate neighbours and do not have to search their whole group.
    """
    result = points
    for direction, offset in ((F.asc, -1), (F.desc, 1)):
        window = Window.partitionBy(SLICE).orderBy(
            *map(direction, [*group_keys, *order])
        )
        replicas = (
            points.withColumn("guest_no", F.row_number().over(window))
            .filter(F.col("guest_no") <= count)
            .withColumn(SLICE, F.col(SLICE) + offset)
        )
        result = result.unionByName(replicas, allowMissingColumns=True)
    return result


def _find_within_radius(
    query_points: DataFrame,
    targets: DataFrame,
    group_keys: Sequence[str],
    axes: Sequence[str],
) -> DataFrame:
    """Return ``neighbour`` and ``distance`` for every target within each query point's radius."""
    cells = {f"cell_{axis}": F.col(axis) for axis in axes}
    radius, width = F.col("reach"), F.col("width")
    probes = query_points.select(*group_keys, *axes, "reach", "width")
    for cell_key, value in cells.items():
        cell_range = F.sequence(
            F.floor((value - radius) / width), F.floor((value + radius) / width)
        )
        probes = probes.withColumn(cell_key, F.explode(cell_range))
    # Widths are powers of two, so each group has only a few distinct ones.
    grids = query_points.groupBy(*group_keys).agg(
        F.collect_set("width").alias("widths")
    )
    indexed_targets = (
        lookup(targets.select(*group_keys, *axes, "neighbour"), grids, group_keys)
        .withColumn("width", F.explode("widths"))
        .withColumns(
            {cell_key: F.floor(value / width) for cell_key, value in cells.items()}
        )
        .select(
            *group_keys, "width", *cells, "neighbour", F.struct(*axes).alias("target")
        )
    )
    # The join key can be skewed: an outlier's grid is so coarse that one cell may hold its group.
    cell_key = [*group_keys, "width", *cells]
    return (
        SkewedKeys(indexed_targets, cell_key)
        .join(probes, indexed_targets, cell_key, "inner", _sort_merge_join)
        .withColumn("distance", euclidean_distance(axes, F.col("target")))
        .filter((F.col("distance") <= radius) | (width == math.inf))
        .select(*group_keys, *axes, "neighbour", "distance")
    )


def _sort_merge_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Force a sort-merge join over a broadcast, since size estimates ignore exploded rows."""
    return rows.join(table.hint("merge"), keys, how)


def _compute_z_order(axes: Sequence[str], resolution: float) -> Column:
    """Compute a point's Z-order value by interleaving the bits of its grid coordinates."""
    grid_size = 2 ** min(_CURVE_BITS // len(axes), sys.float_info.mant_dig)
    z_value = F.lit(0)
    for shift, axis in enumerate(axes):
        coord = F.least(
            F.greatest(F.col(axis) / resolution + grid_size / 2, F.lit(0)),
            F.lit(grid_size - 1),
        )
        # Parsing binary digits in base 2^n inserts n - 1 zero bits between them.
        spread_bits = F.conv(F.bin(F.floor(coord)), 2 ** len(axes), 10).cast("long")
        z_value += F.shiftleft(spread_bits, shift)
    return z_value
