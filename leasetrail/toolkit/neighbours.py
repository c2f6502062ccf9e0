"""Exact geospatial k-nearest-neighbour search whose cost does not grow with point density.

Points are indexed in a hierarchical grid of cubes. Any cube that contains an origin and at least k points gives an
upper bound on its search radius, so origins in dense areas search a few metres and those in sparse areas use the
full radius.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from leasetrail.functions.geo import to_cartesian_m, distance_m
from leasetrail.session import materialize
from leasetrail.toolkit.keyed import join_lookup

POINTS_PER_SALT = 256

# A grid cell (the smallest cube) is small enough that all distances within it round to 0 m.
_GRID_CELL_SIZE_M = 0.25
_BITS_PER_LEVEL = 2
_TOLERANCE_M = 0.01
_AXES = ("x", "y", "z")
_CUBE_KEYS = ["level", "cube_x", "cube_y", "cube_z"]


def nearest_points(
    points_df: DataFrame,
    group_col: str,
    id_col: str,
    origin_filter: Column,
    k: int,
    radius_m: int,
    points_per_salt: int = POINTS_PER_SALT,
) -> DataFrame:
    """Find the k nearest points in the same group, within `radius_m`, for each position matching `origin_filter`.

    Returns one row per `group_col`, `lat` and `lon`. Its `nearest` array is sorted by `distance_m`, in whole metres,
    then by the unique `id_col`. Each entry also holds the full input row as `point`. Points at the origin's own
    position are included.
    """
    position_keys = [group_col, "lat", "lon"]
    cell_keys = [group_col, *_AXES]
    levels = list(
        range(0, int(radius_m / _GRID_CELL_SIZE_M).bit_length() + 1, _BITS_PER_LEVEL)
    )
    search_levels = [level + _BITS_PER_LEVEL for level in levels]
    cell_coords = {
        axis: floor(coord / _GRID_CELL_SIZE_M)
        for axis, coord in to_cartesian_m(col("lat"), col("lon")).items()
    }
    gridded_df = points_df.withColumn("point", struct(*points_df.columns)).withColumns(
        cell_coords
    )

    # Points at the same position always tie on distance, so only the first k by ID can be neighbours.
    eligible_df = materialize(
        _first(gridded_df, position_keys, [id_col], k).select(*cell_keys, "point")
    )
    origins_df = (
        gridded_df.filter(origin_filter).select(*position_keys, *_AXES).distinct()
    )
    radii_df = _compute_search_radii(
        eligible_df, group_col, id_col, levels, k, radius_m
    )

    index_df = _explode_containing_cubes(eligible_df, search_levels).withColumnsRenamed(
        {axis: f"to_{axis}" for axis in _AXES}
    )
    min_distance = _euclidean_norm(
        [greatest(F.abs(col(axis) - col(f"to_{axis}")) - 1, lit(0)) for axis in _AXES]
    )
    candidates_df = (
        _salted_cube_join(
            _explode_covering_cubes(radii_df, search_levels),
            index_df,
            [group_col, *_CUBE_KEYS],
            id_col,
            points_per_salt,
        )
        .filter(min_distance <= col("reach"))
        .filter(
            col("last_needed").isNull() | (col("point")[id_col] <= col("last_needed"))
        )
        .select(*cell_keys, "reach", "point")
    )

    exact_distance_m = distance_m(
        col("lat"), col("lon"), col("point.lat"), col("point.lon")
    )
    pairs_df = _repartition_for_join(origins_df, cell_keys).join(
        _repartition_for_join(candidates_df, cell_keys), cell_keys
    )
    pairs_df = pairs_df.withColumn(
        "distance_m", floor(exact_distance_m + 0.5).cast("int")
    )
    order_by = ["distance_m", f"point.{id_col}"]
    nearest_df = _first(
        pairs_df.filter(col("distance_m") <= col("reach") * _GRID_CELL_SIZE_M),
        position_keys,
        order_by,
        k,
    )
    return nearest_df.groupBy(*position_keys).agg(
        sort_array(collect_list(struct(*order_by, "point"))).alias("nearest")
    )


def _compute_search_radii(
    points_df: DataFrame,
    group_col: str,
    id_col: str,
    levels: list[int],
    k: int,
    radius_m: int,
) -> DataFrame:
    """Compute `reach`, an upper bound on the neighbour distance in grid cells, for each non-empty cell.

    If a cell holds k points, all its neighbours are at 0 m, so IDs greater than `last_needed` can be skipped.
    """
    cell_keys = [group_col, *_AXES]
    cells_df = (
        _first(points_df, cell_keys, [f"point.{id_col}"], k)
        .groupBy(*cell_keys)
        .agg(
            count("*").alias("held"),
            when(count("*") == k, F.max(f"point.{id_col}")).alias("last_needed"),
        )
    )
    cell_cubes_df = _explode_containing_cubes(cells_df, levels)
    extents = [
        agg_fn(axis).alias(f"{bound}_{axis}")
        for axis in _AXES
        for bound, agg_fn in (("low", F.min), ("high", F.max))
    ]
    full_cubes_df = (
        cell_cubes_df.groupBy(group_col, *_CUBE_KEYS)
        .agg(F.sum("held").alias("total"), *extents)
        .filter(col("total") >= k)
    )
    max_distance = _euclidean_norm(
        [
            greatest(col(a) - col(f"low_{a}"), col(f"high_{a}") - col(a)) + 1
            for a in _AXES
        ]
    )
    rounded_radius_m = least(
        floor(F.min(max_distance) * _GRID_CELL_SIZE_M + 0.5 + _TOLERANCE_M),
        lit(radius_m),
    )
    return (
        join_lookup(
            cell_cubes_df, full_cubes_df.hint("merge"), [group_col, *_CUBE_KEYS]
        )
        .groupBy(*cell_keys, "last_needed")
        .agg(
            ((rounded_radius_m + 0.5 + _TOLERANCE_M) / _GRID_CELL_SIZE_M).alias("reach")
        )
    )


def _salted_cube_join(
    origins_df: DataFrame,
    index_df: DataFrame,
    cube_keys: list[str],
    id_col: str,
    points_per_salt: int,
) -> DataFrame:
    """Join origins to points by cube. In skewed cubes, salt the points and replicate the origins for each salt."""
    salt_counts_df = index_df.groupBy(*cube_keys).agg(
        ceil(count("*") / points_per_salt).alias("salts")
    )
    skewed_df = materialize(salt_counts_df.filter("salts > 1"))
    num_salts = coalesce("salts", lit(1))
    keys = [*cube_keys, "salt"]
    origins_df = join_lookup(origins_df, skewed_df, cube_keys).withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    index_df = join_lookup(index_df, skewed_df, cube_keys).withColumn(
        "salt", pmod(xxhash64(col("point")[id_col]), num_salts)
    )
    return _repartition_for_join(origins_df, keys).join(
        _repartition_for_join(index_df, keys).hint("merge"), keys
    )


def _repartition_for_join(df: DataFrame, keys: list[str]) -> DataFrame:
    """Fix the partition count for a fan-out join, since AQE would coalesce its small input into too few tasks."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _explode_containing_cubes(cells_df: DataFrame, levels: list[int]) -> DataFrame:
    """Explode each row into one row per level, with the coordinates of its containing cube at that level."""
    cube_coords = {f"cube_{axis}": expr(f"shiftright({axis}, level)") for axis in _AXES}
    return cells_df.withColumn("level", explode(lit(levels))).withColumns(cube_coords)


def _explode_covering_cubes(radii_df: DataFrame, levels: list[int]) -> DataFrame:
    """Explode each row into the cubes covering its search radius, at the first level with cubes about twice as wide."""
    search_level = coalesce(
        *(when(col("reach") <= 0.6 * 2**level, level) for level in levels),
        lit(levels[-1]),
    )
    exploded_df = radii_df.withColumns({"level": search_level, "span": ceil("reach")})
    for axis in _AXES:
        cube_range = expr(
            f"sequence(shiftright({axis} - span, level), shiftright({axis} + span, level))"
        )
        exploded_df = exploded_df.withColumn(f"cube_{axis}", explode(cube_range))
    return exploded_df


def _first(df: DataFrame, keys: list[str], order_by: list[str], k: int) -> DataFrame:
    """Return the first k rows per key. Spark applies the limit in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") <= k).drop("_place")


def _euclidean_norm(components: list[Column]) -> Column:
    return sqrt(reduce(add, (component * component for component in components)))
