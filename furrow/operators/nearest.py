"""Exact k-nearest-neighbour search for large, low-dimensional datasets.

Points are partitioned at quantiles into cells of roughly equal size. Searching a point's own cell gives
an upper bound on the distance to its neighbours. The point is then routed only to the other cells whose
bounding box intersects that search radius. No step compares a point with more than one cell at a time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from furrow.functions.numbers import floor_div
from furrow.kernels.numeric import find_nearest_in_cell
from furrow.operators.joins import join_lookup
from furrow.operators.ranking import get_top_n_per_group
from furrow.session import materialize, get_shuffle_partitions

_MAX_FAN_OUT = 16
_SPLIT_QUANTILE_ACCURACY = 200


@dataclass(frozen=True)
class _Grid:
    """A hierarchical grid split `levels` times into `fan_out` parts. A cell id encodes its path in base `fan_out`."""

    dimensions: int
    levels: int
    fan_out: int

    @classmethod
    def with_cells(cls, num_cells: float, dimensions: int) -> _Grid:
        levels = math.ceil(math.log(max(num_cells, 1), _MAX_FAN_OUT))
        return cls(
            dimensions, levels, fan_out=math.ceil(num_cells ** (1 / max(levels, 1)))
        )

    def coordinates(self) -> list[Column]:
        return [F.get("vector", axis) for axis in range(self.dimensions)]

    def ancestor(self, levels_up: int) -> Column:
        return floor_div(F.col("_cell"), self.fan_out**levels_up)


def find_nearest_neighbours(
    points: DataFrame, dimensions: int, count: int, cell_size: int = 1024
) -> DataFrame:
    """Return the `count` nearest neighbours of each point (`id`, `vector`) as `rank_no`, `neighbour_id`, `distance`."""
    points = materialize(
        points.select("id", "vector", F.lit(0).cast("long").alias("_cell"))
    )
    grid = _Grid.with_cells(points.count() / cell_size, dimensions)
    for _ in range(grid.levels):
        points = materialize(_split_cells(points, grid))

    neighbours = _search_cells(points, points, count)
    if grid.levels:
        neighbours = materialize(neighbours)
        radii = neighbours.groupBy("id").agg(
            F.when(F.count("*") == count, F.max("distance")).alias("_radius")
        )
        queries = points.join(radii, "id", "left").fillna({"_radius": math.inf})
        neighbours = neighbours.unionByName(
            _search_cells(_route_queries_to_cells(queries, points, grid), points, count)
        )
    ranked = get_top_n_per_group(
        neighbours, ["id"], ["distance", "neighbour_id"], count
    )
    return ranked.select("id", "rank_no", "neighbour_id", "distance")


def _split_cells(points: DataFrame, grid: _Grid) -> DataFrame:
    """Split each cell at quantiles of its highest-variance dimension.

    A tiny per-point jitter breaks ties so that equal values can be split across cells. Searches use the
    actual bounding boxes, so cell assignment does not affect the result.
    """
    jitter = F.xxhash64("id") * 1e-25
    quantiles = [i / grid.fan_out for i in range(1, grid.fan_out)]
    candidate_splits = (
        F.struct(
            F.var_pop(coordinate).alias("spread"),
            F.lit(axis).alias("axis"),
            F.percentile_approx(
                coordinate + jitter, quantiles, _SPLIT_QUANTILE_ACCURACY
            ).alias("cuts"),
        )
        for axis, coordinate in enumerate(grid.coordinates())
    )
    splits = materialize(
        points.groupBy("_cell").agg(
            F.array_max(F.array(*candidate_splits)).alias("_split")
        )
    )
    position = F.get("vector", "_split.axis") + jitter
    child_cell = F.col("_cell") * grid.fan_out + F.size(
        F.filter("_split.cuts", lambda boundary: boundary < position)
    )
    return join_lookup(points, splits, ["_cell"]).select(
        "id", "vector", child_cell.alias("_cell")
    )


def _route_queries_to_cells(
    queries: DataFrame, points: DataFrame, grid: _Grid
) -> DataFrame:
    """Route each query to other cells top-down, pruning bounding boxes at or beyond its search radius."""
    coordinates = grid.coordinates()
    bounds = F.array(*map(F.min, coordinates)).alias("_low"), F.array(
        *map(F.max, coordinates)
    ).alias("_high")
    axis_distances = (
        F.greatest(
            F.get("_low", axis) - coordinate,
            coordinate - F.get("_high", axis),
            F.lit(0.0),
        )
        for axis, coordinate in enumerate(coordinates)
    )
    is_within_radius = F.sqrt(
        sum(F.pow(distance, 2) for distance in axis_distances)
    ) < F.col("_radius")

    routed = queries.withColumns(
        {"_home": F.col("_cell"), "_cell": grid.ancestor(grid.levels)}
    )
    for levels_up in reversed(range(grid.levels)):
        bounding_boxes = points.groupBy(grid.ancestor(levels_up).alias("_cell")).agg(
            *bounds
        )
        child_cells = materialize(
            bounding_boxes.withColumn("_parent", grid.ancestor(1))
        )
        candidates = join_lookup(
            routed.withColumnRenamed("_cell", "_parent"), child_cells, ["_parent"]
        )
        routed = candidates.where(is_within_radius).drop("_parent", "_low", "_high")
    return routed.where(F.col("_cell") != F.col("_home")).select(*points.columns)


def _search_cells(queries: DataFrame, points: DataFrame, count: int) -> DataFrame:
    def search_cell(
        queries_pdf: pd.DataFrame, points_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        return find_nearest_in_cell(queries_pdf, points_pdf, count)

    id_type = points.schema["id"].dataType.simpleString()
    # `toDF` avoids ambiguous column references when both sides are the same DataFrame.
    cells = _group_by_cell(queries).cogroup(
        _group_by_cell(points.toDF(*points.columns))
    )
    return cells.applyInPandas(
        search_cell, f"id {id_type}, neighbour_id {id_type}, distance double"
    )


def _group_by_cell(points: DataFrame) -> GroupedData:
    # Cells are small but expensive to search, so prevent AQE from coalescing their partitions by size.
    return points.repartition(
        get_shuffle_partitions(points.sparkSession), "_cell"
    ).groupBy("_cell")
