"""Tests for ingesting raw listings from captured pages and CSV files."""

import csv
import io
from collections import defaultdict
from itertools import batched
from pathlib import Path
from unittest.mock import patch

import pytest

from careatlas import AmbiguousTableError, Catalog, MissingInputError
from careatlas.operators import extraction
from careatlas.operators.ingestion import get_latest_captures
from careatlas.operators.ledger import visits_per_batch
from careatlas.plans import enrichment, ingestion, merging
from careatlas.sources.stored import MARKERS
from careatlas.sources.tables import read_table
from careatlas.vocabulary import UNSPECIFIED
from tests.support import naive_pages as naive
from tests.support.awkward import B, CSV_FILES
from tests.support.naive_files import parse_files
from tests.support.stops import SimulatedCrash, crash_before_marker
from tests.support.tables import (
    as_dicts,
    assert_same_rows,
    load,
    read_csv_parts,
    read_report,
    write_tables,
)


def test_site_a_appends_only_new_names(spark, data, output):
    existing_rows = load(data, "listings_a")
    existing_names = {row["nom_professionnel"] for row in existing_rows}
    expected = [
        row
        for row in naive.site_a_listings(data)
        if row["nom_professionnel"] not in existing_names
    ]
    assert_same_rows(ingestion.ingest_site_a(spark, data, output), expected)

    all_rows = sorted(
        as_dicts(read_table(spark, output, "listings_a")), key=lambda row: row["row_id"]
    )
    assert_same_rows(all_rows[: len(existing_rows)], existing_rows)
    assert len({row["row_id"] for row in all_rows}) == len(existing_rows) + len(
        expected
    )
    assert {
        (row["adresse_complete"], row["latitude"])
        for row in all_rows[len(existing_rows) :]
    } == {("", "")}
    progress = read_report(output, "progress.json")
    assert (
        progress["done"]
        and progress["doctors"] == len(all_rows)
        and progress["current"] == progress["total"] > 0
    )


def test_site_a_resumes_after_crash_and_is_idempotent(spark, awkward, output):
    with pytest.raises(SimulatedCrash), crash_before_marker(f"{MARKERS}/0000000001"):
        ingestion.ingest_site_a(spark, awkward, output)
    assert_same_rows(
        read_table(spark, output, "listings_a"), load(awkward, "listings_a")
    )
    assert not read_report(output, "progress.json")["done"]

    assert ingestion.ingest_site_a(spark, awkward, output).count() == 5
    assert ingestion.ingest_site_a(spark, awkward, output).count() == 0
    assert (
        read_table(spark, output, "listings_a").count()
        == len(load(awkward, "listings_a")) + 5
    )


def test_site_a_without_resume_overwrites_with_page_range(spark, awkward, output):
    ingestion.ingest_site_a(spark, awkward, output, last_page=9)
    added = ingestion.ingest_site_a(
        spark, awkward, output, first_page=10, last_page=10, resume=False
    ).collect()
    assert {row.capture_id for row in added} == {1}
    names = [
        row.nom_professionnel
        for row in read_table(spark, output, "listings_a").orderBy("row_id").collect()
    ]
    assert names == [
        "Dr Lina Sol",
        'Dr "New", One',
        "dr lina sol",
        "Dr No Link",
        "Dr Cut Off",
    ]


def ledger(data, batch_pages: int) -> list[dict]:
    existing_names = {
        row["nom_professionnel"] or "" for row in load(data, "listings_a")
    }
    cards = naive.site_a_cards(data)
    batches = defaultdict(list)
    added = [
        row
        for row in naive.site_a_listings(data)
        if row["nom_professionnel"] not in existing_names
    ]
    for capture in load(data, "page_captures"):
        if (capture["site"], capture["kind"]) == ("a", "listing"):
            page_no = naive.number_after(capture["url"], "/page/")
            batches[-1 if page_no is None else -(-page_no // batch_pages)].append(
                capture
            )
    rows, pages_done, doctors = [], 0, len(existing_names)
    for batch_no, captures in sorted(
        batches.items(), key=lambda batch: (batch[0] < 0, batch[0])
    ):
        capture_ids, urls = {row["capture_id"] for row in captures}, {
            row["url"] for row in captures
        }
        failed_urls = urls - {
            row["url"] for row in captures if row["status"] == 200 and row["html"]
        }
        n_cards, n_added = (
            sum(row["capture_id"] in capture_ids for row in records)
            for records in (cards, added)
        )
        pages_done, doctors = pages_done + len(urls), doctors + n_added
        counts = dict(
            n_pages=len(urls),
            failed_pages=len(failed_urls),
            n_cards=n_cards,
            added=n_added,
        )
        rows.append(
            dict(batch_no=batch_no, **counts, pages_done=pages_done, doctors=doctors)
        )
    return [{**row, "pages_total": pages_done, "done": row is rows[-1]} for row in rows]


def test_ledger_records_every_batch(spark, data, output):
    expected = ledger(data, 50)
    assert_same_rows(ingestion.batch_load_ledger(spark, data, output), expected)
    pages = expected[-1]["pages_total"]
    doctors = expected[-1]["doctors"]
    assert read_report(output, "progress.json") == dict(
        current=pages, total=pages, doctors=doctors, done=True
    )


def test_batch_load_resumes_from_checkpoint_after_crash(spark, sample, output):
    with pytest.raises(SimulatedCrash), crash_before_marker(
        f"cards_per_batch/{MARKERS}/0000000002"
    ):
        ingestion.batch_load_ledger(spark, sample, output, batch_pages=5)
    progress = read_report(output, "progress.json")
    assert 0 < progress["current"] < progress["total"] and not progress["done"]
    assert read_table(spark, output, "listings_a").count() > len(
        load(sample, "listings_a")
    )

    with patch.object(
        extraction, "search_cards", wraps=extraction.search_cards
    ) as search_cards_spy:
        assert_same_rows(
            ingestion.batch_load_ledger(spark, sample, output, batch_pages=5),
            ledger(sample, 5),
        )
    assert search_cards_spy.call_count == 2


def test_ingest_enrich_and_merge_in_same_folder_preserve_all_rows(
    spark, awkward, output, tmp_path
):
    captures = load(awkward, "page_captures")
    initial_data = write_tables(
        tmp_path,
        page_captures=[capture for capture in captures if capture["capture_id"] == 1],
    )
    catalog = Catalog(
        output,
        {name: f"{awkward}/{name}.parquet" for name in ("page_captures", "listings_b")},
    )
    initial_count = ingestion.ingest_site_a_deep(spark, initial_data, output).count()
    appended_count = ingestion.ingest_site_a(spark, catalog, output).count()
    filled = (
        ingestion.enrich_missing_addresses(spark, catalog, output)
        .filter("outcome = 'filled'")
        .collect()
    )
    assert initial_count and appended_count and filled
    assert (
        merging.merge_report(spark, catalog).first().rows_a
        == initial_count + appended_count
    )
    addresses = {
        row.adresse_complete
        for row in read_table(spark, catalog, "listings_a").collect()
    }
    assert addresses >= {row.adresse_complete for row in filled}

    ingestion.ingest_site_a_deep(spark, awkward, output)
    with pytest.raises(AmbiguousTableError, match="listings_a.csv"):
        merging.merge_report(spark, catalog)


def test_site_a_full_load_includes_profiles(spark, data, output):
    expected = naive.site_a_deep_listings(data)
    assert_same_rows(ingestion.ingest_site_a_deep(spark, data, output), expected)
    assert_same_rows(read_csv_parts(output, "listings_a.csv"), expected)
    assert read_report(output, "progress.json")["doctors"] == len(expected)


def expected_enriched_rows(data) -> list[dict]:
    profiles = naive.latest_profiles(data)
    rows = load(data, "listings_a")
    for row in rows:
        profile = profiles.get(row["profile_url"])
        if (row["adresse_complete"] or "").strip() not in (
            "",
            UNSPECIFIED,
            (row["ville"] or "").strip(),
        ):
            row["outcome"] = "complete"
        elif profile is None:
            row["outcome"] = "no_page"
        else:
            row.update(
                {
                    name: profile[name]
                    for name in ("adresse_complete", "latitude", "longitude")
                    if profile[name]
                }
            )
            row["outcome"] = "filled" if profile["adresse_complete"] else "not_found"
    return rows


def only(rows: list[dict], columns) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def test_enrichment_updates_rows_without_an_address(spark, data, output):
    expected = expected_enriched_rows(data)
    assert {row["outcome"] for row in expected} == {
        "complete",
        "no_page",
        "filled",
        "not_found",
    }
    outcomes_df = ingestion.enrich_missing_addresses(spark, data, output)
    assert_same_rows(outcomes_df, only(expected, outcomes_df.columns))
    stored_df = read_table(spark, output, "listings_a", as_stored=True)
    assert_same_rows(stored_df, only(expected, load(data, "listings_a")[0]))


def expected_visit_batches(
    data, phase: str, backlog: list[dict], doctors: int, batch_rows: int
) -> list[dict]:
    profiles = naive.latest_profiles(data)
    batches = []
    for batch_no, rows in enumerate(batched(backlog, batch_rows), 1):
        pages = [
            profiles[row["profile_url"]]
            for row in rows
            if row["profile_url"] in profiles
        ]
        filled, located = (
            sum(page[name] is not None for page in pages)
            for name in ("adresse_complete", "latitude")
        )
        rows_done = min(batch_no * batch_rows, len(backlog))
        batches.append(
            {
                "phase": phase,
                "batch_no": batch_no,
                "n_rows": len(rows),
                "no_page": len(rows) - len(pages),
            }
            | {
                "filled": filled,
                "not_found": len(pages) - filled,
                "located": located,
                "rows_done": rows_done,
            }
            | {
                "rows_total": len(backlog),
                "doctors": doctors,
                "done": rows_done == len(backlog),
            }
        )
    return batches


def test_enrichment_resumes_from_checkpoint_after_crash(spark, sample, output):
    existing_rows = load(sample, "listings_a")
    enriched_rows = expected_enriched_rows(sample)
    deep_rows = naive.site_a_deep_listings(sample)
    backlog = sorted(
        (row for row in enriched_rows if row["outcome"] != "complete"),
        key=lambda row: row["row_id"],
    )
    with pytest.raises(SimulatedCrash), crash_before_marker(
        f"enrich/listings_a/{MARKERS}/0000000002"
    ):
        enrichment.enrichment_ledger(spark, sample, output, batch_rows=70, saves=2)
    progress = read_report(output, "progress.json")
    committed = {row["row_id"]: row for row in backlog[: progress.pop("current")]}
    assert progress == {
        "total": len(backlog),
        "doctors": len(existing_rows),
        "done": False,
        "phase": "enrich",
    }
    assert len(committed) % 70 == 0 and len(backlog) / 2 <= len(committed) < len(
        backlog
    )
    partially_enriched = only(
        [committed.get(row["row_id"], row) for row in existing_rows], existing_rows[0]
    )
    assert_same_rows(
        read_table(spark, f"{output}/enrich", "listings_a"), partially_enriched
    )

    visit_counts = []
    with patch("careatlas.operators.ledger.visits_per_batch") as visits_mock:
        visits_mock.side_effect = lambda df: visit_counts.append(
            df.count()
        ) or visits_per_batch(df)
        batches_df = enrichment.enrichment_ledger(spark, sample, output, saves=1)
    assert visit_counts == [len(backlog) - len(committed), len(deep_rows)]
    deep_backlog = sorted(deep_rows, key=lambda row: row["nom_professionnel"])
    deep_batches = expected_visit_batches(
        sample, "deep", deep_backlog, len(deep_rows), batch_rows=100
    )
    assert_same_rows(
        batches_df,
        expected_visit_batches(
            sample, "enrich", backlog, len(existing_rows), batch_rows=70
        )
        + deep_batches,
    )
    assert_same_rows(
        read_table(spark, f"{output}/enrich", "listings_a"),
        only(enriched_rows, existing_rows[0]),
    )
    assert_same_rows(read_csv_parts(output, "listings_a.csv"), deep_rows)
    assert (
        read_report(output, "progress.json").items()
        >= {"current": len(deep_rows), "done": True, "phase": "deep"}.items()
    )


def test_enrichment_raises_on_missing_listings(spark, awkward, output):
    with pytest.raises(MissingInputError, match="listings_a"):
        ingestion.enrich_missing_addresses(
            spark, Catalog(awkward, {"listings_a": f"{output}/none.parquet"}), output
        )


def test_site_b_appends_new_profile_ids_idempotently(spark, data, output):
    existing_rows = load(data, "listings_b")
    existing_ids = {naive.profile_id(row["profile_url"]) for row in existing_rows} - {
        None
    }
    expected = [
        row
        for row in naive.site_b_listings(data)
        if naive.profile_id(row["profile_url"]) not in existing_ids
    ]
    assert_same_rows(ingestion.ingest_site_b(spark, data, output), expected)
    assert ingestion.ingest_site_b(spark, data, output).count() == 0
    all_rows = read_table(spark, output, "listings_b").orderBy("row_id").collect()
    assert [row.source for row in all_rows[len(existing_rows) :]] == ["b"] * len(
        expected
    )


def test_site_b_applies_listing_filters_and_limit(spark, awkward, output):
    added_df = ingestion.ingest_site_b(
        spark,
        awkward,
        output,
        specialties=["dentiste"],
        towns=["belport"],
        resume=False,
    )
    assert [row.profile_url for row in added_df.collect()] == [
        f"{B}/medecin/x/y/dr-oneil-7"
    ]
    listing_urls = {
        row["url"]
        for row in load(awkward, "page_captures")
        if (row["site"], row["kind"]) == ("b", "listing")
    }
    selected_urls = {url for url in listing_urls if "/medecin/dentiste/belport" in url}
    assert (
        read_report(output, "progress.json")["total"]
        == len(selected_urls)
        < len(listing_urls)
    )
    assert ingestion.ingest_site_b(spark, awkward, output, limit=2).count() == 2
    assert read_report(output, "progress.json")["doctors"] == 3


def test_site_c_keeps_first_card_per_name_and_town(spark, data, output):
    expected = naive.site_c_listings(data)
    assert_same_rows(ingestion.ingest_site_c(spark, data, output), expected)
    assert read_csv_parts(output, "listings_c.csv") == [
        {**row, "source": "c"} for row in expected
    ]

    ingestion.ingest_site_c(spark, data, output, limit=2)
    assert read_csv_parts(output, "listings_c.csv") == [
        {**row, "source": "c"} for row in expected[:2]
    ]


def test_raw_files_are_loaded_once_and_bad_records_quarantined(spark, data, output):
    files = parse_files(data)
    with pytest.raises(SimulatedCrash), crash_before_marker(f"raw/{MARKERS}"):
        ingestion.load_raw_files(spark, data, output)
    ingestion.load_raw_files(spark, data, output)
    assert_same_rows(
        ingestion.load_raw_files(spark, data, output),
        [row for file in files for row in file["good"]],
    )
    _, quarantine = ingestion.open_raw_tables(spark, output)
    assert_same_rows(
        quarantine.read().drop("values"), [row for file in files for row in file["bad"]]
    )


def test_landing_folder_load_matches_table_load(spark, awkward, tmp_path):
    for delivery_no, (_, _, file_name, _, content) in enumerate(CSV_FILES):
        path = Path(tmp_path, "landing", str(delivery_no), file_name)
        path.parent.mkdir(parents=True)
        path.write_bytes((content or "").encode())
    loaded_df = ingestion.load_raw_files(
        spark, awkward, landing_folder=f"{tmp_path}/landing"
    ).drop("file_id")
    assert_same_rows(
        loaded_df,
        only(
            [row for file in parse_files(awkward) for row in file["good"]],
            loaded_df.columns,
        ),
    )


def test_every_landing_file_is_loaded_or_quarantined(spark, awkward, output, tmp_path):
    site_by_file = {
        "a_1.csv": "a",
        "a-2.csv": "a",
        "A_3.csv": "a",
        "b_4.CSV": "b",
        "c.csv": "c",
    }
    unrecognized_files = ["addresses.csv", "d_1.csv", "a_5.csv.gz", "notes"]
    (tmp_path / "landing").mkdir()
    for name in [*site_by_file, *unrecognized_files]:
        (tmp_path / "landing" / name).write_text(f"nom_professionnel\n{name}\n")
    loaded_df = ingestion.load_raw_files(
        spark, awkward, output, landing_folder=f"{tmp_path}/landing"
    )
    assert (
        dict(loaded_df.select("nom_professionnel", "source").collect()) == site_by_file
    )
    quarantined_df = (
        ingestion.open_raw_tables(spark, output)[1].read().select("reason", "values")
    )
    assert sorted(quarantined_df.collect()) == [
        ("unknown_site", [name]) for name in sorted(unrecognized_files)
    ]


def test_special_characters_round_trip_through_landing_file(spark, awkward, tmp_path):
    tokens = ["", " ", ",", '"', "\n", "\r\n", "\r", "é", "\\"]
    values = [
        first + second + third
        for first in tokens
        for second in tokens
        for third in tokens
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [("ville", "specialite"), *zip(values, reversed(values))]
    )
    Path(tmp_path, "a_all.csv").write_bytes(buffer.getvalue().encode())
    loaded = (
        ingestion.load_raw_files(spark, awkward, landing_folder=str(tmp_path))
        .orderBy("record_no")
        .collect()
    )
    assert [(row.ville, row.specialite) for row in loaded] == list(
        zip(values, reversed(values))
    )
