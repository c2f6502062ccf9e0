"""A spatial index that matches latitude/longitude boxes to tiles of nearby points, avoiding a cross join.

Points are sorted into latitude strips and split into tiles of equal row count, so tiles cover less area as density
grows and a skewed position spans several tiles. Boxes are matched by traversing a tree of the tiles' bounding boxes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, lit, sequence

from leasetrail.session import materialize
from leasetrail.toolkit.ordered import with_row_numbers

POINTS_PER_TILE = 8192

_AXES = ("lat", "lon")
_STRIPS_PER_DEGREE = 50
_BRANCHING_FACTOR = 16


def with_tiles(
    points_df: DataFrame, id_col: str, points_per_tile: int = POINTS_PER_TILE
) -> DataFrame:
    """Add a zero-based `tile` ID to each point. At most one tile mixes points with and without coordinates."""
    order_by = floor(col("lat") * _STRIPS_PER_DEGREE), col("lon"), col(id_col)
    return with_row_numbers(points_df, "tile", *order_by).withColumn(
        "tile", expr(f"(tile - 1) div {points_per_tile}")
    )


def explode_overlapping_tiles(boxes_df: DataFrame, points_df: DataFrame) -> DataFrame:
    """Explode each box into one row per `tile` of `points_df` that it may overlap.

    A box has the inclusive bounds `lat_min`, `lat_max`, `lon_min` and `lon_max`, where null means unbounded.
    """
    point_bounds = [
        col(axis).alias(f"{axis}_{bound}")
        for axis in _AXES
        for bound in ("low", "high")
    ]
    tiles_df = materialize(
        _bounding_boxes(points_df.select("tile", *point_bounds), col("tile"))
    )
    node_sizes, tile_count = [1], tiles_df.count()
    while node_sizes[-1] * _BRANCHING_FACTOR < tile_count:
        node_sizes.append(node_sizes[-1] * _BRANCHING_FACTOR)
    overlaps = " AND ".join(
        f"({axis}_min IS NULL OR {axis}_min <= {axis}_high) AND ({axis}_max IS NULL OR {axis}_max >= {axis}_low)"
        for axis in _AXES
    )
    matches_df = boxes_df.withColumn("tile", lit(0).cast("bigint"))
    for node_size in reversed(node_sizes):
        child_ids = sequence(
            col("tile") * _BRANCHING_FACTOR, (col("tile") + 1) * _BRANCHING_FACTOR - 1
        )
        nodes_df = _bounding_boxes(tiles_df, expr(f"tile div {node_size}"))
        matches_df = (
            matches_df.withColumn("tile", explode(child_ids))
            .join(nodes_df, "tile")
            .filter(overlaps)
            .select(*matches_df.columns)
        )
    return matches_df


def _bounding_boxes(df: DataFrame, node_id: Column) -> DataFrame:
    bounds = [
        agg_fn(f"{axis}_{bound}").alias(f"{axis}_{bound}")
        for axis in _AXES
        for bound, agg_fn in (("low", F.min), ("high", F.max))
    ]
    return df.groupBy(node_id.alias("tile")).agg(*bounds)
