"""Suggest districts for geocoded practitioners by k-nearest-neighbour (k-NN) majority vote within each town.

The search is exact but avoids comparing each query location (``spots``) with every reference point (``sites``) in its
town. Like ``proximity``, it traverses a hierarchical grid. The point counts and bounding boxes of the nearest cells
give a radius guaranteed to contain k neighbours, and only cells that intersect that radius are expanded. Cells with
few points become leaves, and distances to their points are computed directly.

Each level costs a shuffle, and denser towns need more levels, so searches do not start at the root. A single sort
along a Z-order curve places each query location next to mostly nearby points, giving an initial upper bound on its
radius. The search then starts at the level whose cell size roughly matches that bound. Most finish after one level.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careatlas.functions import geo
from careatlas.operators.joins import skew_aware_join, bloom_prefilter
from careatlas.operators.proximity import (
    AXES,
    EARTH_RADIUS_KM,
    chord_to_box,
    grid_cell,
    cell_size_degrees,
    length,
    with_unit_vector,
)
from careatlas.sources.workspace import materialize, materialize_with_metrics
from careatlas.vocabulary import COORDINATES, UNKNOWN_DISTRICT, UNSPECIFIED

NEIGHBOURS = 5

# A cell is a leaf if it has at most this many points or is at the last level, where cells are 9 cm wide.
CELL_POINTS = 32
LAST_LEVEL = 12

# Number of sites on each side of a query location in Z-order used for its initial radius, raised to k if k is larger.
CURVE_SITES = 32

_RADIUS_M = 1000 * EARTH_RADIUS_KM

# Maximum chord length on the unit sphere.
_EVERYWHERE = 2.0

# Distances are rounded to metres, so a point up to 1 m farther can still win the id tie-break. Allow slightly over 1 m.
_ROUNDING = 1.01 / _RADIUS_M

_SPOT = ["ville", *COORDINATES]


def suggest_districts(directory: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Suggest the most common neighbouring district for each in-country row with a known town but no district.

    Neighbours are the nearest rows in the same town that have a district, ordered by distance in whole metres and
    then by ``row_id``. Ties in ``votes`` go to the district with the highest-ranked neighbour. ``distance_m`` is the
    distance to the nearest neighbour in the suggested district.
    """
    if neighbours < 1:
        raise ValueError(f"A vote needs at least one neighbour, not {neighbours}")
    points = directory.filter(
        geo.has_coordinates()
        & ~geo.is_outside_bounding_box()
        & (F.col("ville") != UNSPECIFIED)
    )
    is_unknown = F.col("quartier_clean") == UNKNOWN_DISTRICT
    unlabelled = points.filter(is_unknown).select("row_id", *_SPOT)
    # Among rows with identical coordinates, only the first k by row_id can be nearest neighbours.
    labelled = _top_n_per_location(
        points.filter(~is_unknown).select("row_id", "quartier_clean", *_SPOT),
        ["row_id"],
        neighbours,
    )
    sites = materialize(with_unit_vector(labelled.drop("place")))

    pairs = _near_pairs(unlabelled.select(*_SPOT).distinct(), sites, neighbours)
    within_radius = pairs.filter(F.col("distance_m") <= F.col("reach_m")).drop(
        "reach_m"
    )
    nearest = _top_n_per_location(within_radius, ["distance_m", "row_id"], neighbours)
    district_votes = nearest.groupBy(
        *_SPOT, F.col("quartier_clean").alias("suggested_quartier")
    ).agg(
        F.count("*").cast("int").alias("votes"),
        F.min("distance_m").alias("distance_m"),
        F.min("place").alias("place"),
    )
    winner = F.min_by(
        F.struct("suggested_quartier", "votes", "distance_m"),
        F.struct(-F.col("votes"), "place"),
    )
    vote_results = district_votes.groupBy(*_SPOT).agg(
        F.sum("votes").cast("int").alias("n_neighbours"), winner.alias("winner")
    )
    suggestions = skew_aware_join(
        unlabelled, vote_results, _SPOT, spread_by="row_id"
    ).select(
        "row_id",
        "ville",
        "winner.suggested_quartier",
        "n_neighbours",
        "winner.votes",
        "winner.distance_m",
    )
    return suggestions.fillna(0, ["n_neighbours", "votes"])


def _top_n_per_location(rows: DataFrame, order_by: list[str], n: int) -> DataFrame:
    """Return the top ``n`` rows per location, ranked in ``place``. Spark pre-limits each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*_SPOT).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def _near_pairs(spots: DataFrame, sites: DataFrame, neighbours: int) -> DataFrame:
    """Pair each query location with the sites in leaf cells that may contain a neighbour, and compute distances.

    ``reach_m`` is an upper bound on the distance to any of the location's neighbours.
    """
    with_radius = _with_search_radius(spots, sites, neighbours).withColumn(
        "start", _compute_start_level()
    )
    spots, max_start_level = materialize_with_metrics(
        with_radius, F.coalesce(F.max("start"), F.lit(0))
    )
    location_hash = F.xxhash64(*_SPOT).alias("spot")
    radius_m = F.ceil(_RADIUS_M * _chord_to_angle(F.col("reach"))).alias("reach_m")
    frontier = _get_starting_cells(spots, 0)
    leaf_cells = []
    for level in count(1):
        frontier_sites = bloom_prefilter(
            sites.withColumn("cell", _build_cell_key(level - 1, grid_cell(level - 1))),
            frontier,
            "cell",
        )
        child_cells = frontier_sites.groupBy(
            "cell", grid_cell(level).alias("part")
        ).agg(
            F.count("*").alias("size"),
            *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
        )
        candidate_cells = skew_aware_join(
            frontier.select("*", location_hash),
            child_cells,
            ["cell"],
            spread_by="spot",
            how="inner",
        )
        is_leaf = (F.col("size") <= CELL_POINTS) | F.lit(level == LAST_LEVEL)
        remaining_cells, n_to_expand = materialize_with_metrics(
            _within_reach(candidate_cells, neighbours), F.count_if(~is_leaf)
        )
        cell = _build_cell_key(level, F.col("part")).alias("cell")
        leaf_cells.append(
            remaining_cells.filter(is_leaf).select(
                *_SPOT, location_hash, radius_m, cell
            )
        )
        if not n_to_expand and level > max_start_level:
            break
        frontier = (
            remaining_cells.filter(~is_leaf)
            .select(*_SPOT, "reach", cell)
            .union(_get_starting_cells(spots, level))
        )

    query_cells = reduce(DataFrame.union, leaf_cells)
    cell_keys = F.explode(
        F.array(
            *(
                _build_cell_key(grid_level, grid_cell(grid_level))
                for grid_level in range(1, level + 1)
            )
        )
    ).alias("cell")
    site_cells = sites.select(
        cell_keys, "row_id", "quartier_clean", F.struct(*COORDINATES).alias("site")
    )
    pairs = skew_aware_join(
        query_cells,
        bloom_prefilter(site_cells, query_cells, "cell"),
        ["cell"],
        spread_by="spot",
        how="inner",
    )
    return pairs.select(
        *_SPOT,
        "reach_m",
        "row_id",
        "quartier_clean",
        _haversine_metres(F.col("site")).alias("distance_m"),
    )


def _with_search_radius(
    spots: DataFrame, sites: DataFrame, neighbours: int
) -> DataFrame:
    """Add ``reach``, a chord radius containing at least k sites from the same town, if the town has that many.

    Any sites from the town give a valid upper bound. Z-order discontinuities and batch boundaries only loosen it.
    """
    half_window = max(neighbours, CURVE_SITES)

    def compute_radii(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_site = batch["is_site"].to_numpy(zero_copy_only=False)
            site_indices, query_indices = np.flatnonzero(is_site), np.flatnonzero(
                ~is_site
            )
            window_indices = np.searchsorted(site_indices, query_indices)[
                :, None
            ] + np.arange(2 * half_window)
            candidate_indices = np.pad(site_indices, half_window, constant_values=-1)[
                window_indices
            ]
            town_codes = batch["ville"].dictionary_encode().indices.to_numpy()
            axes = (batch[axis].to_numpy() for axis in AXES)
            chords = np.sqrt(
                sum(
                    (values[candidate_indices] - values[query_indices, None]) ** 2
                    for values in axes
                )
            )
            chords[
                (candidate_indices < 0)
                | (town_codes[candidate_indices] != town_codes[query_indices, None])
            ] = _EVERYWHERE
            radii = np.partition(chords, neighbours - 1)[:, neighbours - 1]
            yield batch.select(_SPOT).take(query_indices).append_column(
                "reach", pa.array(radii)
            )

    points = spots.select(*_SPOT, F.lit(False).alias("is_site")).union(
        sites.select(*_SPOT, F.lit(True))
    )
    ordered = points.withColumn("curve", _compute_z_order()).repartitionByRange(
        "ville", "curve"
    )
    ordered = with_unit_vector(ordered.sortWithinPartitions("ville", "curve"))
    return ordered.mapInArrow(
        compute_radii,
        spots.select(*_SPOT, F.lit(_EVERYWHERE).alias("reach")).schema.toNullable(),
    )


def _compute_z_order() -> Column:
    """Return the Z-order index of a point's finest cell. Parsing binary digits as base 4 spaces them to interleave."""
    lat_bits, lon_bits = (
        F.conv(F.bin(grid_cell(LAST_LEVEL)[axis]), 4, 10).cast("bigint")
        for axis in COORDINATES
    )
    return 2 * lat_bits + lon_bits


def _chord_to_angle(chord: Column) -> Column:
    return 2 * F.asin(F.least(chord / 2, F.lit(1.0)))


def _compute_margin_degrees() -> Column:
    """Return the maximum offset in degrees to a neighbour, valid even where the meridians are closest."""
    min_cos_latitude = min(
        math.cos(math.radians(latitude)) for latitude in geo.BOUNDING_BOX["latitude"]
    )
    return F.degrees(_chord_to_angle((F.col("reach") + _ROUNDING) / min_cos_latitude))


def _compute_start_level() -> Column:
    """Return the finest level before ``LAST_LEVEL`` whose cells are at least twice as wide as the search box."""
    level = F.floor(
        F.log(
            cell_size_degrees(0) / cell_size_degrees(1),
            cell_size_degrees(0) / (4 * _compute_margin_degrees()),
        )
    )
    return F.greatest(F.least(level, F.lit(LAST_LEVEL - 1)), F.lit(0))


def _get_starting_cells(spots: DataFrame, level: int) -> DataFrame:
    """Pair each query location that starts at ``level`` with the one to four cells its search box intersects."""
    start_cells = spots.filter(F.col("start") == level)
    for axis, (low, high) in geo.BOUNDING_BOX.items():
        bounds = F.greatest(
            F.col(axis) - _compute_margin_degrees(), F.lit(low)
        ), F.least(F.col(axis) + _compute_margin_degrees(), F.lit(high))
        cell_indices = F.sequence(
            *(F.floor((bound - low) / cell_size_degrees(level)) for bound in bounds)
        )
        start_cells = start_cells.withColumn(f"cell_{axis}", F.explode(cell_indices))
    cell = F.struct(*(F.col(f"cell_{axis}").alias(axis) for axis in geo.BOUNDING_BOX))
    return start_cells.select(
        *_SPOT, "reach", _build_cell_key(level, cell).alias("cell")
    )


def _build_cell_key(level: int, cell: Column) -> Column:
    return F.struct(
        "ville",
        F.lit(level).alias("level"),
        *(cell[axis].alias(axis) for axis in geo.BOUNDING_BOX),
    )


def _within_reach(met: DataFrame, neighbours: int) -> DataFrame:
    """Tighten each location's ``reach`` to a radius guaranteed to contain k points, and prune child cells outside it.

    Cells outside the current radius cannot tighten it, so they are filtered out before the shuffle.
    """
    max_offsets = [
        F.greatest(
            F.col(axis) - F.col(f"low_{axis}"), F.col(f"high_{axis}") - F.col(axis)
        )
        for axis in AXES
    ]
    distance_bounds = chord_to_box().alias("nearest"), length(max_offsets).alias(
        "farthest"
    )
    is_within_radius = F.col("nearest") <= F.col("reach") + _ROUNDING
    location_window = Window.partitionBy(*_SPOT)
    has_k_points = F.sum("size").over(location_window.orderBy("farthest")) >= neighbours
    return (
        with_unit_vector(met)
        .select(*_SPOT, "reach", "part", "size", *distance_bounds)
        .filter(is_within_radius)
        .withColumn("enough_within", F.when(has_k_points, F.col("farthest")))
        .withColumn(
            "reach", F.least("reach", F.min("enough_within").over(location_window))
        )
        .filter(is_within_radius)
        .select(*_SPOT, "reach", "part", "size")
    )


def _haversine_metres(site: Column) -> Column:
    sin_half_dlat, sin_half_dlon = (
        F.sin(F.radians(site[axis] - F.col(axis)) / 2) for axis in COORDINATES
    )
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians("latitude"))
        * F.cos(F.radians(site["latitude"]))
        * sin_half_dlon
        * sin_half_dlon
    )
    return F.floor(2 * _RADIUS_M * F.asin(F.sqrt(haversine)) + 0.5)
