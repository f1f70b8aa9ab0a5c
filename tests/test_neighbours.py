"""Tests that the hierarchical grid search finds the same neighbours as brute force with far fewer comparisons."""

import random

import pytest

from careatlas.operators import neighbours
from careatlas.plans import cleaning, cleaning_sql
from careatlas.vocabulary import UNKNOWN_DISTRICT
from tests.support.tables import assert_same_rows, run_sql, write_tables


def test_matches_brute_force_with_dense_clusters_ties_outliers_and_sparse_towns(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)

    def make_cluster(
        latitude: float,
        longitude: float,
        stddev: float,
        size: int,
        town: str = "Belport",
    ) -> list[tuple]:
        return [
            (town, rng.gauss(latitude, stddev), rng.gauss(longitude, stddev))
            for _ in range(size)
        ]

    points = [
        *make_cluster(33.5, -7.5, 0.03, 2500),
        *make_cluster(34.0, -7.0, 0.00002, 200),
        *make_cluster(33.5, -7.5, 0, 1500),
        *make_cluster(31, -8, 2, 60),
        *make_cluster(27, -14, 0, 3),
        *make_cluster(36, -1, 0, 3),
        *(
            point
            for size in range(1, 12)
            for point in make_cluster(33.5, -7.5, 1, size, f"Town {size}")
        ),
    ]
    rng.shuffle(points)
    districts = [UNKNOWN_DISTRICT, UNKNOWN_DISTRICT, "Nord", "Sud", "Est", "Ouest"]
    columns = ("row_id", "quartier_clean", "ville", "latitude", "longitude")
    rows = [
        dict(zip(columns, (row_id, rng.choice(districts), *point)))
        for row_id, point in enumerate(points)
    ]
    data = write_tables(tmp_path, practitioners=rows)

    near_pairs, pair_dfs = neighbours._near_pairs, []
    monkeypatch.setattr(
        neighbours,
        "_near_pairs",
        lambda *args: pair_dfs.append(near_pairs(*args)) or pair_dfs[0],
    )
    expected = run_sql(data, cleaning_sql.INFER_MISSING_DISTRICTS)
    assert_same_rows(cleaning.infer_missing_districts(spark, data), expected)
    assert pair_dfs[0].count() < 100 * len(expected)


def write_single_town(
    folder, size: int, latitude: float, longitude: float, stddev: float
) -> str:
    rng = random.Random(2)
    districts = [UNKNOWN_DISTRICT, "Nord", "Sud"]
    columns = ("row_id", "quartier_clean", "ville", "latitude", "longitude")
    points = (
        ("Belport", rng.gauss(latitude, stddev), rng.gauss(longitude, stddev))
        for _ in range(size)
    )
    rows = [
        dict(zip(columns, (row_id, rng.choice(districts), *point)))
        for row_id, point in enumerate(points)
    ]
    return write_tables(folder, practitioners=rows)


def test_candidate_cells_across_grid_levels_are_bounded_in_dense_town(
    spark, tmp_path, monkeypatch
):
    data = write_single_town(tmp_path, 3000, 33.5, -7.5, 0.003)
    within_reach = neighbours._within_reach
    candidate_dfs = []
    monkeypatch.setattr(
        neighbours,
        "_within_reach",
        lambda cells, limit: candidate_dfs.append(cells) or within_reach(cells, limit),
    )
    expected = run_sql(data, cleaning_sql.INFER_MISSING_DISTRICTS)
    assert_same_rows(cleaning.infer_missing_districts(spark, data), expected)
    assert sum(cells.count() for cells in candidate_dfs) < 40 * len(expected)
