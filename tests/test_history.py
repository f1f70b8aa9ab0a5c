"""Tests that a point-in-time read of the directory history equals a merge of the rows scraped up to that date."""

from datetime import date

import pytest

from careatlas.cli import main
from careatlas.plans import merging, merging_sql
from tests.support.awkward import day
from tests.support.tables import (
    assert_same_rows,
    read_json_lines,
    run_sql,
    write_tables,
)

# Source rows for a single practitioner: (site, row_id, scrape day, address).
ROWS = [
    ("c", 1, None, "Rue C"),
    ("a", 9, 2, ""),
    ("c", 2, 3, "2 Rue C"),
    ("b", 5, 4, "Rue B"),
    ("a", 3, 6, "Rue A"),
]


def write_listings(folder, last_day: int) -> str:
    tables = {f"listings_{site}": [] for site in "abc"}
    for site, row_id, day_number, address in (
        row for row in ROWS if (row[2] or 0) <= last_day
    ):
        row = {
            "row_id": row_id,
            "nom_professionnel": "Dr Mélo",
            "scraped_at": day_number and day(day_number),
        }
        tables[f"listings_{site}"].append(
            {**row, "adresse_complete": address, "adresse_brute": address}
        )
    return write_tables(folder / str(last_day), **tables)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("history")
    merging.directory_history(spark, write_listings(folder, 9), str(folder))
    return str(folder)


def test_writes_versions_and_daily_change_report(spark, stored):
    versions_df = spark.read.parquet(f"{stored}/history.parquet").orderBy("valid_from")
    days = [date(1970, 1, 1), day(2).date(), day(4).date(), day(6).date(), None]
    changes = ["added", "replaced", "revised", "replaced"]
    expected = list(zip(days, days[1:], changes, "ccba"))
    assert (
        versions_df.select("valid_from", "valid_to", "change", "source").collect()
        == expected
    )
    assert read_json_lines(stored, "daily_changes.json") == [
        {"day": str(start), "added": 0, "replaced": 0, "revised": 0, change: 1}
        for start, change in zip(days, changes)
    ]


@pytest.mark.parametrize("number", [1, 2, 5, 6])
def test_directory_as_of_matches_point_in_time_merge(
    spark, stored, output, tmp_path, number
):
    options = ["--day", str(day(number).date()), "--output", output, "--save", "json"]
    assert main(["directory_as_of", stored, *options]) == 0
    expected = run_sql(write_listings(tmp_path, number), merging_sql.MERGE_SOURCES)
    assert_same_rows(read_json_lines(output, "directory_as_of.json"), expected)
