"""Test the hierarchical grid search for the nearest practitioner against a brute-force search."""

import random

import numpy as np
import pandas as pd
import pytest

from careatlas.plans.territory import distance_to_care
from careatlas.vocabulary import UNKNOWN_DISTRICT, UNSPECIFIED
from tests.support.tables import load


def haversine_km(origin, latitudes: np.ndarray, longitudes: np.ndarray) -> np.ndarray:
    dlat = np.radians(latitudes - origin.latitude)
    dlon = np.radians(longitudes - origin.longitude)
    cos_product = np.cos(np.radians(latitudes)) * np.cos(np.radians(origin.latitude))
    return (
        2
        * 6371
        * np.arcsin(
            np.sqrt(np.sin(dlat / 2) ** 2 + cos_product * np.sin(dlon / 2) ** 2)
        )
    )


def check_distances(spark, data: str) -> None:
    practitioners = pd.DataFrame(load(data, "practitioners"))
    points = practitioners[
        practitioners.latitude.between(27, 36)
        & practitioners.longitude.between(-14, -1)
    ]
    area_points = pd.concat(
        [
            points.assign(grain="town", quartier_clean=""),
            points.assign(grain="district"),
        ]
    )
    area_points = area_points[
        (area_points.ville != UNSPECIFIED)
        & (area_points.quartier_clean != UNKNOWN_DISTRICT)
    ]
    centroids = (
        area_points.groupby(["grain", "ville", "quartier_clean"])[
            ["latitude", "longitude"]
        ]
        .mean()
        .to_dict("index")
    )
    points_by_specialty = {
        specialty: [
            group[name].to_numpy()
            for name in ("latitude", "longitude", "row_id", "ville")
        ]
        for specialty, group in points.groupby("specialite_clean")
    }

    actual = distance_to_care(spark, data).collect()
    expected_keys = [
        (*area, specialty)
        for specialty in set(practitioners.specialite_clean)
        for area in centroids
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected_keys)
    for row in actual:
        assert all(
            abs(row[axis] - mean) < 1e-9 for axis, mean in centroids[row[:3]].items()
        )
        if row.specialite_clean not in points_by_specialty:
            assert row[-3:] == (None, None, None)
            continue
        latitudes, longitudes, row_ids, towns = points_by_specialty[
            row.specialite_clean
        ]
        distances = haversine_km(row, latitudes, longitudes)
        (nearest_index,) = np.flatnonzero(row_ids == row.nearest_row_id)
        assert (
            distances[nearest_index] - distances.min() < 1e-8
            and towns[nearest_index] == row.nearest_ville
        )
        assert (
            abs(row.distance_km - (distances.min() if distances.min() >= 0.001 else 0))
            < 1e-8
        )


def test_nearest_practitioner_matches_brute_force(spark, data):
    check_distances(spark, data)
