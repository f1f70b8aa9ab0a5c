"""Compute the distance from each town and district to the nearest practitioner of each specialty.

The search is exact but avoids comparing each place with every practitioner. It uses branch and bound over a
hierarchical grid: one representative practitioner per cell gives an upper bound on the distance, and the cell's
bounding box gives a lower bound, so only cells that may contain a closer practitioner are expanded. Distances are
chord lengths on the unit sphere, which preserve the ordering of great-circle distances.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careatlas.functions import geo
from careatlas.operators.joins import skew_aware_join, tiled_cross_join
from careatlas.operators.ordering import first_per_key
from careatlas.sources.workspace import materialize, materialize_with_metrics
from careatlas.vocabulary import COORDINATES, UNKNOWN_DISTRICT, UNSPECIFIED

EARTH_RADIUS_KM = 6371
SAME_LOCATION_KM = 0.001

# Number of subdivisions per cell side from one grid level to the next.
_SUBDIVISIONS = 4

# Chord lengths that differ by less than this (under a micrometre on the ground) are treated as equal.
_TIE_TOLERANCE = 1e-13

AXES = ("x", "y", "z")
_SEARCH_KEYS = ["place", "specialite_clean"]


def compute_distances_to_care(directory: DataFrame) -> DataFrame:
    """Find the nearest in-country practitioner of each specialty for every town and district centroid."""
    points = directory.filter(geo.has_coordinates() & ~geo.is_outside_bounding_box())
    centroids = materialize(
        _compute_centroids(points).withColumn("place", F.monotonically_increasing_id())
    )
    specialties = materialize(directory.select("specialite_clean").distinct())
    site_keys = ["specialite_clean", *COORDINATES]
    deduplicated = first_per_key(
        points.select(*site_keys, "row_id", "ville"), site_keys, ["row_id"]
    )
    sites = materialize(
        with_unit_vector(deduplicated).withColumnRenamed("ville", "nearest_ville")
    )

    queries = tiled_cross_join(centroids, specialties)
    nearest = _find_nearest_sites(
        with_unit_vector(queries).select(*_SEARCH_KEYS, *AXES), sites
    )
    nearest_with_town = skew_aware_join(
        nearest, sites.select("row_id", "nearest_ville"), ["row_id"], spread_by="place"
    )
    distance_km = 2 * EARTH_RADIUS_KM * F.asin(F.col("chord") / 2)
    return queries.join(nearest_with_town, _SEARCH_KEYS, "left").select(
        "grain",
        "ville",
        "quartier_clean",
        *site_keys,
        F.when(distance_km < SAME_LOCATION_KM, 0.0)
        .otherwise(distance_km)
        .alias("distance_km"),
        F.col("row_id").alias("nearest_row_id"),
        "nearest_ville",
    )


def _compute_centroids(points: DataFrame) -> DataFrame:
    """Return the mean coordinates of each known town and of each known district within it."""
    grain = F.when(F.grouping("quartier_clean") == 1, "town").otherwise("district")
    return (
        points.filter(F.col("ville") != UNSPECIFIED)
        .groupingSets(
            [["ville"], ["ville", "quartier_clean"]], "ville", "quartier_clean"
        )
        .agg(grain.alias("grain"), *(F.avg(axis).alias(axis) for axis in COORDINATES))
        .fillna({"quartier_clean": ""})
        .filter(F.col("quartier_clean") != UNKNOWN_DISTRICT)
    )


def with_unit_vector(df: DataFrame) -> DataFrame:
    """Add each row's Cartesian coordinates on the unit sphere."""
    latitude, longitude = map(F.radians, COORDINATES)
    vector = (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )
    return df.withColumns(dict(zip(AXES, vector)))


def cell_size_degrees(level: int) -> float:
    """Return the cell width in degrees at ``level``. Level 0 is a single cell that just covers the country."""
    return (
        max(high - low for low, high in geo.BOUNDING_BOX.values()) + 1
    ) / _SUBDIVISIONS**level


def grid_cell(level: int) -> Column:
    """Return the grid cell that contains a point at the given ``level``."""
    cell_size = cell_size_degrees(level)
    return F.struct(
        *(
            F.floor((F.col(axis) - low) / cell_size).alias(axis)
            for axis, (low, _) in geo.BOUNDING_BOX.items()
        )
    )


def length(components: list[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))


def chord_to_box() -> Column:
    """Return the minimum distance from a row's point to the bounding box given by ``low_AXIS`` and ``high_AXIS``."""
    return length(
        [
            F.col(axis) - F.greatest(f"low_{axis}", F.least(axis, f"high_{axis}"))
            for axis in AXES
        ]
    )


def _find_nearest_sites(queries: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the ``row_id`` and ``chord`` distance of each query's nearest site, omitting specialties with no sites."""
    root_cell = F.struct(
        *(F.lit(0).cast("bigint").alias(axis) for axis in geo.BOUNDING_BOX)
    )
    frontier = queries.withColumn("cell", root_cell)
    results = []
    for level in count(1):
        cell_keys = grid_cell(level - 1).alias("cell"), grid_cell(level).alias("part")
        child_cells = sites.groupBy("specialite_clean", *cell_keys).agg(
            F.min("row_id").alias("row_id"),
            *(F.min_by(axis, "row_id").alias(f"first_{axis}") for axis in AXES),
            *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
        )
        candidate_cells = skew_aware_join(
            frontier,
            child_cells,
            ["specialite_clean", "cell"],
            spread_by="place",
            how="inner",
        )
        remaining_cells, n_to_expand = materialize_with_metrics(
            _prune_cells(candidate_cells), F.count_if(~F.col("settled"))
        )
        results.append(
            remaining_cells.filter("settled").select(*_SEARCH_KEYS, "row_id", "chord")
        )
        frontier = remaining_cells.filter(~F.col("settled")).select(
            *queries.columns, "cell"
        )
        if not n_to_expand:
            return reduce(DataFrame.union, results)


def _prune_cells(candidate_cells: DataFrame) -> DataFrame:
    """Keep each query's best cell and any that may contain a closer site. A query is ``settled`` once none can."""
    representative_distance = length(
        [F.col(axis) - F.col(f"first_{axis}") for axis in AXES]
    )
    query_window = Window.partitionBy(*_SEARCH_KEYS)
    prune_threshold = F.min("chord").over(query_window) - _TIE_TOLERANCE
    is_best = F.col("row_id") == F.min_by("row_id", "chord").over(query_window)
    return (
        candidate_cells.withColumns(
            {
                "cell": F.col("part"),
                "chord": representative_distance,
                "bound": chord_to_box(),
            }
        )
        .withColumns(
            {
                "kept": is_best | (F.col("bound") < prune_threshold),
                "settled": F.min("bound").over(query_window) >= prune_threshold,
            }
        )
        .filter("kept")
        .select(*_SEARCH_KEYS, *AXES, "cell", "row_id", "chord", "settled")
    )
