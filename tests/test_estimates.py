"""Tests that compare sketch-based cardinality estimates with exact counts."""

from careatlas.operators.estimates import estimate_distinct_doctors
from careatlas.plans import estimates
from careatlas.sources.tables import read_table
from tests.support import naive_text
from tests.support.tables import assert_same_rows, load


def test_distinct_doctor_estimates_are_within_tolerance(spark, data):
    ids_by_group = {}
    for row in load(data, "practitioners"):
        town = row["ville"]
        specialty = row["specialite_clean"]
        for group in (
            ("zone", town, specialty),
            ("town", town, ""),
            ("specialty", "", specialty),
            ("all", "", ""),
        ):
            ids_by_group.setdefault(group, []).append(row["doctor_id"])
    estimated = estimates.approx_zone_doctors(spark, data).collect()
    assert sorted(tuple(row[:4]) for row in estimated) == sorted(
        (*group, len(ids)) for group, ids in ids_by_group.items()
    )
    for row in estimated:
        exact = len(set(ids_by_group[tuple(row[:3])]))
        assert abs(row.doctors_estimate - exact) <= max(1, 0.03 * exact)


def test_estimates_ignore_duplicates_and_row_order(spark, sample):
    directory_df = read_table(spark, sample, "practitioners")
    duplicated_df = directory_df.union(directory_df).repartition(7)
    assert_same_rows(
        estimate_distinct_doctors(duplicated_df).drop("n_rows"),
        estimate_distinct_doctors(directory_df).drop("n_rows"),
    )


def test_merged_size_estimates_are_within_tolerance(spark, data):
    rows = naive_text.raw_rows(data)
    estimated = estimates.approx_merged_size(spark, data).collect()
    assert sorted(row.sites for row in estimated) == [
        "a",
        "ab",
        "abc",
        "ac",
        "b",
        "bc",
        "c",
    ]
    for estimate in estimated:
        keys = [
            naive_text.merge_key(row) for row in rows if row["site"] in estimate.sites
        ]
        assert estimate.n_rows == len(keys)
        assert abs(estimate.keys_estimate - len(set(keys))) <= max(
            1, 0.02 * len(set(keys))
        )


def test_merged_size_is_zero_for_empty_listings(spark, empty):
    assert [
        row[1:] for row in estimates.approx_merged_size(spark, empty).collect()
    ] == [(0, 0)] * 7
