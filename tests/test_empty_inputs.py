"""Tests that jobs return empty results for empty input tables, except model training, which raises."""

import pytest

from careatlas.cli import JOBS


@pytest.mark.parametrize(
    "name",
    [
        "profile_links",
        "pagination_gaps",
        "extraction_yield",
        "ingest_site_a",
        "ingest_site_b",
        "enrich_missing_addresses",
        "load_raw_files",
        "link_listings",
        "town_reports",
        "batch_load_ledger",
        "files_to_directory",
        "distance_to_care",
        "search_by_pattern",
        "build_lookup_store",
        "route_lookup_requests",
        "enrichment_ledger",
        "tune_saturation_model",
        "crawl_to_merged",
        "refresh_end_to_end",
        "stream_new_listings",
        "stream_raw_files",
    ],
)
def test_empty_input_returns_empty_result(spark, empty, name):
    assert JOBS[name](spark, empty).collect() == []


def test_training_raises_on_empty_input(spark, empty):
    with pytest.raises(ValueError, match="no training rows"):
        JOBS["train_saturation_model"](spark, empty)
