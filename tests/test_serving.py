"""Check that store lookups match filtering the full directory and read only the files listed in the metadata."""

from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from careatlas import MissingInputError
from careatlas.operators.directory import filter_directory
from careatlas.plans.serving import (
    STORES,
    build_lookup_store,
    look_up_specialty,
    look_up_town,
    route_lookup_requests,
)
from careatlas.sources.stored import MARKERS
from careatlas.sources.tables import read_table
from tests.support.stops import SimulatedCrash, crash_before_marker
from tests.support.tables import as_dicts, assert_same_rows, load


def test_store_metadata_matches_files_and_lookups_prune_files(
    spark, sample, output, capsys
):
    towns = {
        row["town_key"]: row
        for row in as_dicts(build_lookup_store(spark, sample, output))
    }
    files = {
        path.name: pq.read_table(path).to_pylist()
        for path in Path(output).glob("lookup_store/*/rows/*.parquet")
    }
    rows_by_town = defaultdict(list)
    files_by_town = defaultdict(set)
    for row in load(sample, "practitioners"):
        rows_by_town[row["ville"].lower()].append(row)
    for name, rows in files.items():
        for row in rows:
            files_by_town[row["ville"].lower()].add(name)
    assert towns == {
        town: {
            "town_key": town,
            "n_rows": len(rows),
            "n_specialties": len({row["specialite_clean"].lower() for row in rows}),
            "first_row_id": min(row["row_id"] for row in rows),
            "last_row_id": max(row["row_id"] for row in rows),
            "files_read": len(files_by_town[town]),
            "rows_read": sum(len(files[name]) for name in files_by_town[town]),
            "files_total": len(files),
        }
        for town, rows in rows_by_town.items()
    }
    assert 16 < len(files) <= 64 and all(
        row["rows_read"] <= row["n_rows"] + 1000 for row in towns.values()
    )

    smallest, *_, largest = sorted(towns, key=lambda town: towns[town]["n_rows"])
    assert towns[largest]["files_read"] > 2
    for town, specialty in [
        (largest.upper(), None),
        (largest, "DENTISTE"),
        (smallest, None),
        ("nowhere", None),
    ]:
        result_df = look_up_town(spark, output, town=town, specialty=specialty)
        assert_same_rows(
            result_df,
            filter_directory(
                read_table(spark, sample, "practitioners"), town, specialty
            ),
        )
        assert {Path(path).name for path in result_df.inputFiles()} <= files_by_town[
            town.lower()
        ]
    look_up_town(spark, output, town=largest.upper()).explain("formatted")
    assert f"EqualTo(town_key,{largest})" in capsys.readouterr().out


def test_store_is_replaced_atomically(spark, awkward, empty, output):
    with pytest.raises(MissingInputError, match="lookup_store"):
        look_up_town(spark, output, town="Belport")
    build_lookup_store(spark, awkward, output)
    with pytest.raises(SimulatedCrash), crash_before_marker(MARKERS):
        build_lookup_store(spark, empty, output)
    assert look_up_town(spark, output, town="BELPORT").count() > 0
    build_lookup_store(spark, empty, output)
    assert look_up_town(spark, output, town="BELPORT").count() == 0


def test_requests_are_routed_to_store_with_fewest_rows_read(spark, data, output):
    routed = as_dicts(route_lookup_requests(spark, data, output))
    row_counts, matches = {}, defaultdict(Counter)
    for store in STORES:
        for path in Path(output).glob(f"{store}/*/rows/*.parquet"):
            rows = pq.read_table(path).to_pylist()
            row_counts[path.name] = len(rows)
            for row in rows:
                for lookup_key in product(
                    {"", row["ville"].lower()}, {"", row["specialite_clean"].lower()}
                ):
                    matches[store, lookup_key][path.name] += 1

    def get_expected_route(request: dict) -> dict:
        lookup_key = tuple(
            (request[name] or "").lower() for name in ("ville", "specialite")
        )
        files = {store: matches[store, lookup_key] for store in STORES}
        rows_read, files_read, store = min(
            (sum(map(row_counts.get, files[name])), len(files[name]), name)
            for name in files
        )
        metrics = {
            "total": files[store].total(),
            "files_read": files_read,
            "rows_read": rows_read,
        }
        return {
            "request_id": request["request_id"],
            "store": store if files_read else None,
            **metrics,
        }

    assert_same_rows(
        routed,
        [
            get_expected_route(row)
            for row in load(data, "user_requests")
            if row["endpoint"] == "list"
        ],
    )
    result_df = look_up_specialty(spark, output, specialty="DENTISTE")
    assert_same_rows(
        result_df,
        filter_directory(
            read_table(spark, data, "practitioners"), specialty="DENTISTE"
        ),
    )
    matches_by_file = matches["specialty_store", ("", "dentiste")]
    assert {
        Path(path).name for path in result_df.inputFiles()
    } == matches_by_file.keys()
    assert sum(map(row_counts.get, matches_by_file)) <= matches_by_file.total() + 1000
