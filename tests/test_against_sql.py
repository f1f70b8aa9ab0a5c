"""Check that every job with a reference SQL query returns the same result as that query."""

import importlib
import importlib.util
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from careatlas.cli import JOBS
from tests.support.tables import assert_same_rows, run_sql


def _get_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


REFERENCE_SQL = {name: sql for name in JOBS if (sql := _get_reference_sql(name))}

# Jobs that use a different code path when their lookup tables are too large to broadcast.
JOBS_WITH_LARGE_LOOKUPS = (
    "classify_specialties",
    "duplicate_listings",
    "modeling_features",
    "directory_pages",
    "search_directory",
    "requested_district_gaps",
    "staffing_projections",
    "compare_towns",
    "saturation_labels",
    "anonymous_release",
)


def _assert_matches_sql(spark, folder: str, name: str) -> None:
    assert_same_rows(JOBS[name](spark, folder), run_sql(folder, REFERENCE_SQL[name]))


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample, awkward, empty
) -> dict[tuple[str, str], Future]:
    """Run the selected comparisons concurrently, since each job is too small to keep Spark busy."""
    folders = {"sample": sample, "awkward": awkward, "empty": empty}
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            (case["name"], case["tables"]): pool.submit(
                _assert_matches_sql, spark, folders[case["tables"]], case["name"]
            )
            for case in cases
        }


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
