"""Streaming jobs that process crawled pages as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.operators import extraction, ingestion
from careatlas.operators.extraction import CAPTURE, HTTP_OK, succeeded
from careatlas.operators.ingestion import PROFILE_FIELDS, RECENCY_ORDER
from careatlas.operators.ordering import last_per_key
from careatlas.plans.ingestion import append_crawled, open_listing
from careatlas.session import run_concurrently
from careatlas.sources.keyed import KeyedTable
from careatlas.sources.progress import write_progress
from careatlas.sources.stored import StoredTable
from careatlas.sources.tables import CatalogLike, stream_table
from careatlas.sources.workspace import materialize, resolve_output_folder
from careatlas.streaming.bookkeeping import add_to_totals, insert_unseen_rows
from careatlas.streaming.metrics import observe_metrics, read_metrics
from careatlas.streaming.recent import filter_top_rank_candidates
from careatlas.streaming.runner import Trigger, run_upsert_stream, run_stream

__all__ = [
    "stream_new_listings",
    "ingest_metrics",
    "stream_profile_details",
    "stream_crawl_progress",
]

HTTP_TOO_MANY_REQUESTS = 429

_PAGE = ["site", "kind", "url"]
_DAY = ["site", "kind", "fetched_on"]
_FETCH_SCHEMA = "site string, kind string, url string, fetched_on date"
_PROGRESS_SCHEMA = """site string, kind string, fetched_on date, fetches bigint, succeeded bigint, rate_limited bigint,
    no_answer bigint, failed bigint, new_pages bigint"""


def stream_new_listings(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Append new names to site a's listing as its search pages arrive, and return all appended rows.

    Maintains ``listings_a`` and ``progress.json``, which counts each page once even if it is redelivered. Names are
    deduplicated against the listing table, so the stream is stateless. The table is indexed by name, so a micro-batch
    reads only the parts that may contain its names.
    """
    folder = resolve_output_folder(spark, output)
    open_keyed_table = partial(KeyedTable, expire=trigger.expire)
    listing_table = open_listing(
        spark,
        data,
        folder,
        "a",
        kind=partial(open_keyed_table, keys=["nom_professionnel"]),
    )
    seen_pages_table = open_keyed_table(
        spark, f"{folder}/pages_read", "url string", ["url"]
    )

    def report_progress(done: bool) -> None:
        num_pages = seen_pages_table.extent().rows
        write_progress(
            spark,
            folder,
            current=num_pages,
            total=num_pages,
            doctors=listing_table.extent().rows,
            done=done,
        )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        pages_df = materialize(batch_df)

        def append_new_listings() -> None:
            cards_df = materialize(
                ingestion.deduplicate_cards(
                    extraction.parse_raw_cards(pages_df, F.col("cards"))
                )
            )
            append_crawled(listing_table, listing_table.unseen(cards_df), "a", tag)

        run_concurrently(
            spark,
            append_new_listings,
            lambda: insert_unseen_rows(seen_pages_table, pages_df, tag),
        )
        report_progress(done=False)

    captures_df = extraction.filter_captures(
        stream_table(spark, data, "page_captures", trigger.files_per_batch),
        "a",
        "listing",
    )
    cards = extraction.extract_raw_cards(F.when(succeeded(), F.col("html"))).alias(
        "cards"
    )
    num_cards = F.coalesce(F.array_size("cards"), F.lit(0))
    parsed_df = observe_metrics(
        captures_df.select(*CAPTURE, "status", cards),
        pages=F.count("*"),
        failed_pages=F.count_if(~succeeded()),
        empty_pages=F.count_if(succeeded() & (num_cards == 0)),
        cards=F.sum(num_cards),
    )
    report_progress(done=False)
    run_stream(
        parsed_df.filter(succeeded()), process_batch, listing_table.path, trigger
    )
    report_progress(done=True)
    appended_df = listing_table.read().filter(F.isnotnull("capture_id"))
    return appended_df.select(
        "nom_professionnel", "capture_id", "profile_url", "specialite", "ville"
    )


def ingest_metrics(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Run ``stream_new_listings`` and return the input counts and duration of every micro-batch, including past runs.

    ``pages`` counts search page deliveries, ``failed_pages`` those without status 200, and ``empty_pages`` successful
    ones with no cards, e.g. after a layout change. ``cards`` includes unnamed and previously seen cards. The metrics
    are observed while the batch is loaded, so they need no extra scan.
    """
    folder = resolve_output_folder(spark, output)
    stream_new_listings(spark, data, folder, trigger=trigger)
    metric_cols = (
        F.col("figures")[name].alias(name)
        for name in ("pages", "failed_pages", "empty_pages", "cards")
    )
    return read_metrics(spark, f"{folder}/listings_a").select(
        "batch_id", "started_at", "duration_ms", *metric_cols
    )


def _filter_newer_profiles(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    combined_df = arrived.withColumn("is_stored", F.lit(False)).unionByName(
        stored.withColumn("is_stored", F.lit(True))
    )
    return (
        last_per_key(combined_df, ["profile_url"], [*RECENCY_ORDER, "is_stored"])
        .filter(~F.col("is_stored"))
        .drop("is_stored")
    )


def stream_profile_details(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Upsert the latest address and coordinates of each site a profile into ``profiles``, however late pages arrive.

    The streaming state expires, so any page that passes the stateful filter is compared with its profile's stored row.
    """
    captures_df = stream_table(spark, data, "page_captures", trigger.files_per_batch)
    details_df = extraction.extract_profile_details(captures_df).select(
        F.col("url").alias("profile_url"), *RECENCY_ORDER, *PROFILE_FIELDS
    )
    details_df = observe_metrics(
        details_df,
        pages=F.count("*"),
        addresses=F.count("adresse_complete"),
        located=F.count("latitude"),
    )
    epoch_micros = F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), "fetched_at"
    )
    candidates_df = filter_top_rank_candidates(
        details_df,
        ["profile_url"],
        [epoch_micros, F.col("capture_id")],
        trigger.remember_seconds,
    )
    path = f"{resolve_output_folder(spark, output)}/profiles"
    profiles_table = KeyedTable(
        spark, path, details_df.schema, ["profile_url"], trigger.expire
    )
    return run_upsert_stream(
        candidates_df, _filter_newer_profiles, profiles_table, trigger
    ).drop("fetched_at")


def _fetch_counts(captures_df: DataFrame) -> DataFrame:
    """Return each capture's increments to the daily fetch counters."""
    status = F.col("status")
    outcomes = {
        "fetches": F.lit(True),
        "succeeded": status == HTTP_OK,
        "rate_limited": status == HTTP_TOO_MANY_REQUESTS,
        "no_answer": status.isNull(),
        "failed": ~status.isin(HTTP_OK, HTTP_TOO_MANY_REQUESTS),
    }
    return captures_df.select(
        *_DAY,
        *(condition.cast("int").alias(name) for name, condition in outcomes.items()),
    )


def _find_earlier_first_days(
    captures_df: DataFrame, first_fetched_table: KeyedTable
) -> DataFrame:
    """Return pages whose first successful fetch date is new or predates the stored one, given as ``former_day``."""
    first_success_df = (
        captures_df.filter(succeeded())
        .groupBy(*_PAGE)
        .agg(F.min("fetched_on").alias("fetched_on"))
    )
    previous_df = (
        first_fetched_table.matching(captures_df.filter(succeeded()))
        .groupBy(*_PAGE)
        .agg(F.min("fetched_on").alias("former_day"))
    )
    is_new_or_earlier = F.isnull("former_day") | (
        F.col("fetched_on") < F.col("former_day")
    )
    return first_success_df.join(previous_df, _PAGE, "left").filter(is_new_or_earlier)


def _new_page_deltas(updates_df: DataFrame) -> DataFrame:
    """Return ``new_pages`` deltas: +1 for each page's new first fetch date and -1 for its previous one, if any."""
    increments_df = updates_df.select(*_DAY, F.lit(1).alias("new_pages"))
    return increments_df.union(
        updates_df.dropna(subset="former_day").select(
            "site", "kind", "former_day", F.lit(-1)
        )
    )


def stream_crawl_progress(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Maintain counts of fetches, failures and new pages per site, page kind and day in ``crawl_progress``.

    Each capture is counted once, on its fetch date, even if duplicated or arbitrarily late, which a watermark can't
    guarantee. The indexed tables ``captures`` and ``first_fetched`` track what was counted, so the stream is stateless.
    """
    folder = resolve_output_folder(spark, output)
    open_keyed_table = partial(KeyedTable, spark, expire=trigger.expire)
    progress_table = StoredTable(
        spark, f"{folder}/crawl_progress", _PROGRESS_SCHEMA, expire=trigger.expire
    )
    seen_captures_table = open_keyed_table(
        f"{folder}/captures",
        f"capture_id bigint, status int, {_FETCH_SCHEMA}",
        ["capture_id"],
    )
    first_fetched_table = open_keyed_table(
        f"{folder}/first_fetched", f"{_FETCH_SCHEMA}, former_day date", _PAGE
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        new_captures_df = insert_unseen_rows(
            seen_captures_table, materialize(batch_df), tag
        )
        updates_df = first_fetched_table.append(
            _find_earlier_first_days(new_captures_df, first_fetched_table), tag
        )
        deltas_df = _fetch_counts(new_captures_df).unionByName(
            _new_page_deltas(updates_df), allowMissingColumns=True
        )
        add_to_totals(progress_table, deltas_df, _DAY, tag)

    captures_df = stream_table(spark, data, "page_captures", trigger.files_per_batch)
    fetches_df = captures_df.select(
        "capture_id", "status", *_PAGE, F.to_date("fetched_at").alias("fetched_on")
    )
    observed_df = observe_metrics(
        fetches_df, fetches=F.count("*"), succeeded=F.count_if(succeeded())
    )
    run_stream(observed_df, process_batch, progress_table.path, trigger)
    return progress_table.read()
