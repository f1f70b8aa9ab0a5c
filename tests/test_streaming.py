"""Streaming jobs match the batch results regardless of input order, micro-batch boundaries and restarts."""

import random
import sys
import time
from collections import Counter, OrderedDict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from careatlas import Catalog
from careatlas.plans import merging_sql
from careatlas.plans.ingestion import load_raw_files, open_raw_tables
from careatlas.sources import keyed, workspace
from careatlas.sources.stored import MARKERS, CommitLog
from careatlas.sources.tables import read_table, stream_table
from careatlas.streaming import (
    crawl,
    crawl_sql,
    listings,
    listings_sql,
    recent,
    zones,
    zones_sql,
)
from careatlas.streaming.metrics import read_metrics
from careatlas.streaming.runner import Trigger, run_stream
from tests.support import naive_pages
from tests.support.awkward import A, day
from tests.support.naive_files import parse_files
from tests.support.stops import crash_before_marker
from tests.support.tables import (
    as_dicts,
    assert_same_rows,
    load,
    read_report,
    run_sql,
    write_file,
)


@pytest.fixture
def in_pieces(spark, awkward, output, tmp_path):
    """Run a job on shuffled rows split into three files: the first alone, then the rest with a crash and restart."""

    def run(job, tables: list[str], crash_table: str):
        rows_by_table = {name: load(awkward, name) for name in tables}
        for rows in rows_by_table.values():
            random.Random(5).shuffle(rows)
        data = Catalog(awkward, {name: f"{tmp_path}/{name}" for name in tables})

        def write_chunk(index: int) -> None:
            for name in tables:
                write_file(
                    Path(tmp_path, name, f"{index}.parquet"),
                    name,
                    rows_by_table[name][index::3],
                )

        write_chunk(0)
        job(spark, data, output)
        write_chunk(1)
        write_chunk(2)
        with pytest.raises(
            StreamingQueryException, match="simulated stop"
        ), crash_before_marker(f"{crash_table}/{MARKERS}"):
            job(spark, data, output, trigger=Trigger(files_per_batch=1))
        return job(spark, data, output, trigger=Trigger(files_per_batch=1, expire=True))

    return run


def check_new_listings(appended_rows, data, output):
    existing_rows = load(data, "listings_a")
    cards = naive_pages.site_a_cards(data)
    new_names = {card["nom_professionnel"] for card in cards} - {
        row["nom_professionnel"] for row in existing_rows
    }
    assert sorted(row["nom_professionnel"] for row in appended_rows) == sorted(
        new_names
    )
    assert all(row in cards for row in appended_rows)
    page_count = len(
        {capture["url"] for capture in naive_pages.fetched(data, "a", "listing")}
    )
    progress = read_report(output, "progress.json")
    assert (progress["current"], progress["doctors"], progress["done"]) == (
        page_count,
        len(existing_rows) + len(new_names),
        True,
    )


def test_new_listings(spark, sample, output):
    check_new_listings(
        as_dicts(crawl.stream_new_listings(spark, sample, output)), sample, output
    )


def test_new_listings_with_restart_records_metrics_per_batch(
    spark, in_pieces, awkward, output, tmp_path
):
    check_new_listings(
        as_dicts(in_pieces(crawl.stream_new_listings, ["page_captures"], "pages_read")),
        awkward,
        output,
    )

    metrics = (
        crawl.ingest_metrics(spark, str(tmp_path), output).orderBy("batch_id").collect()
    )
    batches = [load(f"{tmp_path}/page_captures", str(index)) for index in range(3)]
    statuses = [
        [
            row["status"]
            for row in batch
            if (row["site"], row["kind"]) == ("a", "listing")
        ]
        for batch in batches
    ]
    expected = [(len(codes), len(codes) - codes.count(200)) for codes in statuses]
    assert [row.batch_id for row in metrics] == [0, 1, 2] and all(
        row.duration_ms > 0 for row in metrics
    )
    assert sorted((row.pages, row.failed_pages) for row in metrics) == sorted(expected)
    assert sum(row.cards for row in metrics) >= len(naive_pages.site_a_cards(awkward))


def test_micro_batch_prunes_part_files_by_key(spark, output, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "PART_ROWS", 100)
    original_matching = keyed.KeyedTable.matching
    files_read = []

    def spy_matching(table, lookup_keys):
        df = original_matching(table, lookup_keys)
        files_read.extend(
            path for path in df.inputFiles() if f"{output}/listings_a/" in path
        )
        return df

    monkeypatch.setattr(keyed.KeyedTable, "matching", spy_matching)
    cards_html = "".join(
        f'<div class="result-box"><h2><a>Dr {name}</a></h2></div>'
        for name in (7, "New", "Newer")
    )
    write_file(
        tmp_path / "listings_a.parquet",
        "listings_a",
        [(i, f"Dr {i}") for i in range(2000)],
    )
    write_file(
        tmp_path / "page_captures.parquet",
        "page_captures",
        [(1, "a", "listing", A, 200, day(1), cards_html)],
    )
    appended_df = crawl.stream_new_listings(spark, str(tmp_path), output)
    assert sorted(row.nom_professionnel for row in appended_df.collect()) == [
        "Dr New",
        "Dr Newer",
    ]
    assert len(files_read) == 1 and len(appended_df.inputFiles()) > 20


def latest_profiles(data) -> list[dict]:
    profiles = [
        {"profile_url": url, **details}
        for url, details in naive_pages.latest_profiles(data).items()
    ]
    return [
        {name: value for name, value in row.items() if name != "rule_no"}
        for row in profiles
    ]


def test_profile_details(spark, sample):
    assert_same_rows(
        crawl.stream_profile_details(spark, sample), latest_profiles(sample)
    )


def test_profile_details_with_restart(in_pieces, awkward):
    assert_same_rows(
        in_pieces(crawl.stream_profile_details, ["page_captures"], "profiles"),
        latest_profiles(awkward),
    )


def test_crawl_progress_with_restart(in_pieces, awkward):
    progress_df = in_pieces(
        crawl.stream_crawl_progress, ["page_captures"], "crawl_progress"
    )
    assert_same_rows(progress_df, run_sql(awkward, crawl_sql.STREAM_CRAWL_PROGRESS))


def test_late_arriving_fetch_counts_new_page_on_earliest_day(spark, output, tmp_path):
    for capture_id, fetched_at in enumerate([day(5), day(2), day(3)]):
        duplicate = (0, "a", "profile", A, 200, day(5))
        captures = [(capture_id, "a", "profile", A, 200, fetched_at), duplicate]
        write_file(
            tmp_path / "page_captures" / f"{capture_id}.parquet",
            "page_captures",
            captures,
        )
        progress_df = crawl.stream_crawl_progress(spark, str(tmp_path), output)
    daily_rows = progress_df.orderBy("fetched_on").collect()
    assert [(row.fetches, row.new_pages) for row in daily_rows] == [
        (1, 1),
        (1, 0),
        (1, 0),
    ]


def check_raw_files(spark, loads_df, data, output):
    files, daily_counts = parse_files(data), {}
    for file in files:
        counts = daily_counts.setdefault(
            (file["site"], file["landed_at"].date()), Counter()
        )
        counts.update(
            n_files=1, good_records=len(file["good"]), bad_records=len(file["bad"])
        )
    assert_same_rows(
        loads_df,
        [
            {"site": site, "landed_on": date, **counts}
            for (site, date), counts in daily_counts.items()
        ],
    )
    raw, quarantine = open_raw_tables(spark, output)
    assert_same_rows(raw.read(), [row for file in files for row in file["good"]])
    assert_same_rows(
        quarantine.read().drop("values"), [row for file in files for row in file["bad"]]
    )


def test_raw_files(spark, sample, output):
    check_raw_files(
        spark, listings.stream_raw_files(spark, sample, output), sample, output
    )


@pytest.mark.parametrize("stop_at", ["raw", "daily_loads"])
def test_raw_files_with_restart(spark, in_pieces, awkward, output, stop_at):
    check_raw_files(
        spark,
        in_pieces(listings.stream_raw_files, ["csv_files"], stop_at),
        awkward,
        output,
    )


def test_stream_reuses_tables_from_batch_load(spark, awkward, output):
    load_raw_files(spark, awkward, output)
    check_raw_files(
        spark, listings.stream_raw_files(spark, awkward, output), awkward, output
    )


@pytest.mark.parametrize("seconds", [1, 0])
def test_rows_arriving_after_state_expiry_are_deduplicated_against_target(
    spark, output, tmp_path, seconds
):
    batches = [
        [(100 + i, f"Dr {i}") for i in range(50)],
        [(200 + i, f"Dr {50 + i}") for i in range(50)] + [(1, "DR 1"), (999, "DR 2")],
        [(103, "Dr 3")],
    ]
    write_file(tmp_path / "listings_b.parquet", "listings_b", [])
    for i, rows in enumerate(batches):
        write_file(tmp_path / "listings_a" / f"{i}.parquet", "listings_a", rows)
        time.sleep(seconds)
        merged_df = listings.stream_merge_upsert(
            spark, str(tmp_path), output, trigger=Trigger(remember_seconds=seconds)
        )
    assert sorted(row.origin_row_id for row in merged_df.collect()) == [
        1,
        100,
        *range(102, 150),
        *range(200, 250),
    ]
    assert len(CommitLog(spark, f"{output}/merged").commits) == 2
    metrics = read_metrics(spark, f"{output}/merged").orderBy("batch_id").collect()
    assert [row.figures["rows_a"] for row in metrics] == list(map(len, batches))
    first_state_rows, _, last_state_rows = (row.state_rows for row in metrics)
    assert (
        first_state_rows > last_state_rows == 1
        if seconds
        else first_state_rows == last_state_rows == 0
    )


def test_stateful_filter_deduplicates_keys_within_capacity(
    spark, output, tmp_path, monkeypatch
):
    monkeypatch.setattr(recent, "KEYS_PER_BUCKET", 2)
    for i in range(2):
        write_file(
            tmp_path / "listings_a" / f"{i}.parquet",
            "listings_a",
            [(n, f"Dr {n % 2}") for n in range(90)],
        )
    stream_df = stream_table(spark, str(tmp_path), "listings_a", files_per_batch=1)
    emitted_ids = []
    candidates_df = recent.filter_top_rank_candidates(
        stream_df, ["nom_professionnel"], [stream_df.row_id], seconds=3600
    )
    run_stream(
        candidates_df,
        lambda df, _: emitted_ids.append({row.row_id for row in df.collect()}),
        output,
        Trigger(),
        "update",
    )
    assert emitted_ids == [{88, 89}, set()]


def run_stateful_filter(df, base_dir):
    """Stream ``df`` through the stateful filter, keyed by ``id``, and return the emitted rows."""
    spark = df.sparkSession
    input_path = f"{base_dir}/landed"
    output_path = f"{base_dir}/passed"
    df.write.parquet(input_path)
    stream_df = spark.readStream.schema(df.schema).parquet(input_path)
    candidates_df = recent.filter_top_rank_candidates(
        stream_df, ["id"], [stream_df.id], seconds=3600
    )
    run_stream(
        candidates_df,
        lambda batch_df, _: batch_df.write.parquet(output_path),
        f"{base_dir}/stream",
        Trigger(),
        "update",
    )
    return spark.read.parquet(output_path)


def test_worker_does_not_buffer_bucket_rows_in_memory(spark, output, monkeypatch):
    class AllocationCheckingDict(OrderedDict):
        """Fails the task if, after warm-up, the worker retains an object for each emitted row."""

        passed = 0

        def move_to_end(self, key):
            super().move_to_end(key)
            self.passed += 1
            if self.passed == 1_000:
                self.blocks = sys.getallocatedblocks()
            elif self.passed == 9_000:
                assert sys.getallocatedblocks() - self.blocks < 8_000

    monkeypatch.setattr(recent, "OrderedDict", AllocationCheckingDict)
    monkeypatch.setattr(recent, "BUCKETS_PER_CORE", 1)
    monkeypatch.setattr(recent, "KEYS_PER_BUCKET", 2)
    row_count = 10_000 * spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "200")
    try:
        assert run_stateful_filter(spark.range(row_count), output).count() == row_count
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_stateful_filter_preserves_values(spark, output):
    df = spark.sql(r"""SELECT * FROM VALUES
            (9223372036854775807, 9007199254740993, double('NaN'), '', timestamp_ntz'2024-03-31 02:30:00.000001'),
            (2, null, null, null, null),
            (3, -1, 0.1d + 0.2d, ' "é"\n\\\u0000', timestamp_ntz'1500-01-01 00:00:00'),
            (null, 0, double('-Infinity'), 'null', timestamp_ntz'9999-12-30 23:59:59.999999')
        AS rows(id, key, rank, row, seen_at)""").selectExpr(
        "*", "timestamp(seen_at) AS instant"
    )
    assert sorted(map(repr, run_stateful_filter(df, output).collect())) == sorted(
        map(repr, df.collect())
    )


def test_streaming_merge_matches_batch_merge(spark, in_pieces, awkward, output):
    in_pieces(
        listings.stream_merge_upsert,
        ["listings_a", "listings_b", "listings_c"],
        "merged",
    )
    assert_same_rows(
        read_table(spark, output, "merged"), run_sql(awkward, merging_sql.MERGE_SOURCES)
    )


def test_streaming_merge_materializes_only_input_and_uses_cached_commit_stats(
    spark, output, tmp_path, monkeypatch
):
    write_file(
        tmp_path / "listings_a.parquet",
        "listings_a",
        [(1,), (1,), (2, ""), (4, "Dr É"), (3, "dr e")],
    )
    write_file(
        tmp_path / "listings_b.parquet", "listings_b", [(1, "DR E"), (2, "Dr B")]
    )
    original_new_folder = workspace._new_folder
    original_measured = keyed.KeyedTable._measured
    folder_purposes = []
    cache_hits = []

    def spy_new_folder(spark, purpose):
        folder_purposes.append(purpose)
        return original_new_folder(spark, purpose)

    def spy_measured(table, commit):
        cache_hits.append(commit in table._extents)
        return original_measured(table, commit)

    monkeypatch.setattr(workspace, "_new_folder", spy_new_folder)
    monkeypatch.setattr(keyed.KeyedTable, "_measured", spy_measured)
    merged_df = listings.stream_merge_upsert(spark, str(tmp_path), output)
    assert sorted(row[:3] for row in merged_df.collect()) == [
        ("_", "a", 1),
        ("dr b_", "b", 2),
        ("dr e_", "a", 3),
    ]
    assert folder_purposes == ["scratch"] and all(cache_hits)


def test_daily_quality_with_restart(in_pieces, awkward):
    report_df = in_pieces(
        listings.stream_daily_quality, ["listings_a"], "daily_quality"
    )
    assert_same_rows(report_df, run_sql(awkward, listings_sql.STREAM_DAILY_QUALITY))


def test_zone_density_with_restart(in_pieces, awkward):
    density_df = in_pieces(zones.stream_zone_density, ["practitioners"], "zone_density")
    assert_same_rows(density_df, run_sql(awkward, zones_sql.STREAM_ZONE_DENSITY))


def test_running_stream_picks_up_new_files(spark, output, tmp_path):
    def write_and_await_commit(batch_id: int) -> None:
        write_file(tmp_path / "draft.parquet", "listings_a", [(batch_id,)])
        (tmp_path / "draft.parquet").rename(
            tmp_path / "listings_a" / f"{batch_id}.parquet"
        )
        while not (
            future.done() or any(Path(output).glob(f"*/{MARKERS}/*batch{batch_id}"))
        ):
            time.sleep(0.1)

    (tmp_path / "listings_a").mkdir()
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            listings.stream_daily_quality,
            spark,
            tmp_path,
            output,
            trigger=Trigger(every="1 second"),
        )
        write_and_await_commit(0)
        write_and_await_commit(1)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert future.result().first().n_rows == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_stream_rejects_non_parquet_source(spark, tmp_path):
    (tmp_path / "listings_a.csv").write_text("ville\n")
    with pytest.raises(ValueError, match="not plain Parquet"):
        listings.stream_daily_quality(spark, str(tmp_path))
