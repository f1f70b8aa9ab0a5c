"""Streaming jobs that process raw listing rows and files as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.text import null_to_empty
from careatlas.operators import merging, raw_files
from careatlas.operators.quality import MISSING_LIMIT
from careatlas.plans.ingestion import open_raw_tables
from careatlas.session import run_concurrently
from careatlas.sources.keyed import KeyedTable
from careatlas.sources.stored import StoredTable
from careatlas.sources.tables import CatalogLike, has_table, stream_table
from careatlas.sources.workspace import materialize, resolve_output_folder
from careatlas.streaming.bookkeeping import add_to_totals, insert_unseen_rows
from careatlas.streaming.metrics import observe_metrics
from careatlas.streaming.recent import filter_top_rank_candidates
from careatlas.streaming.runner import (
    Trigger,
    run_upsert_stream,
    run_aggregate_stream,
    run_stream,
)
from careatlas.vocabulary import SITES

__all__ = ["stream_raw_files", "stream_merge_upsert", "stream_daily_quality"]

_LOADS_SCHEMA = "site string, landed_on date, n_files bigint, good_records bigint, bad_records bigint"

# Fields whose missing values can fail the quality gate, keyed by the name of their daily count column.
_WATCHED_FIELDS = {
    "missing_name": "nom_professionnel",
    "missing_url": "profile_url",
    "missing_specialty": "specialite",
    "missing_town": "ville",
}


def stream_raw_files(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Load each incoming CSV file exactly once, and return file and record counts per site and day.

    Maintains ``raw``, ``quarantine`` and ``daily_loads``. The ``files`` table tracks every file, so redeliveries are
    deduplicated however late they arrive. It and the record tables are indexed by ``file_id``, so a micro-batch
    reads only the parts that may contain its files.
    """
    folder = resolve_output_folder(spark, output)
    open_keyed_table = partial(KeyedTable, keys=["file_id"], expire=trigger.expire)
    raw_table, quarantine_table = open_raw_tables(spark, folder, open_keyed_table)
    seen_files_table = open_keyed_table(
        spark, f"{folder}/files", f"file_id bigint, {_LOADS_SCHEMA}"
    )
    loads_table = StoredTable(
        spark, f"{folder}/daily_loads", _LOADS_SCHEMA, expire=trigger.expire
    )

    def write_records(parsed_df: DataFrame) -> None:
        # Write the raw table last, so that any file it contains is known to be fully loaded.
        quarantine_table.append(
            raw_files.bad_records(quarantine_table.unseen(parsed_df))
        )
        raw_table.append(raw_files.good_records(raw_table.unseen(parsed_df)))

    def update_daily_loads(parsed_df: DataFrame, tag: str) -> None:
        counts_df = raw_files.with_record_counts(parsed_df)
        file_stats_df = counts_df.withColumns(
            {"landed_on": F.to_date("landed_at"), "n_files": F.lit(1).cast("bigint")}
        )
        new_files_df = insert_unseen_rows(seen_files_table, file_stats_df, tag)
        add_to_totals(
            loads_table, new_files_df.drop("file_id"), ["site", "landed_on"], tag
        )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        parsed_df = materialize(
            raw_files.parse_files(batch_df.dropDuplicates(["file_id"]))
        )
        run_concurrently(
            spark,
            partial(write_records, parsed_df),
            partial(update_daily_loads, parsed_df, tag),
        )

    files_df = stream_table(spark, data, "csv_files", trigger.files_per_batch)
    run_stream(
        observe_metrics(
            files_df, files=F.count("*"), bytes=F.sum(F.octet_length("content"))
        ),
        process_batch,
        loads_table.path,
        trigger,
    )
    return loads_table.read()


def stream_merge_upsert(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Upsert the sites' rows into ``merged`` as they arrive. The final result matches the batch merge.

    The streaming state expires, but arbitrarily late rows still apply because the table stores each site's first row
    alongside the merged one. A micro-batch reads the stored rows for its keys and writes only those that changed.
    """
    sites = SITES if has_table(spark, data, "listings_c") else ("a", "b")
    listings = {
        site: stream_table(spark, data, f"listings_{site}", trigger.files_per_batch)
        for site in sites
    }
    site_counts = {f"rows_{site}": F.count_if(F.col("site") == site) for site in SITES}
    keyed_df = merging.with_merge_key(
        observe_metrics(merging.union_listings(listings), **site_counts)
    )
    schema = merging.build_merged_rows(
        keyed_df.groupBy("merge_key").agg(*merging.first_row_aggregates()), *SITES
    ).schema.toNullable()
    merged_table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output)}/merged",
        schema,
        ["merge_key"],
        trigger.expire,
    )
    candidates_df = filter_top_rank_candidates(
        keyed_df,
        ["merge_key", "site"],
        [F.bitwise_not("row_id")],
        trigger.remember_seconds,
    )
    merged_df = run_upsert_stream(
        candidates_df, merging.compute_upsert_rows, merged_table, trigger
    )
    return merged_df.select(
        "merge_key", "origin", "origin_row_id", "adresse_complete", "source"
    )


def stream_daily_quality(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Maintain site a's daily missing value counts in ``daily_quality``, flagging days above the quality gate limit."""
    folder = resolve_output_folder(spark, output)
    scrape_date = F.coalesce(F.to_date("scraped_at").cast("string"), F.lit("unknown"))
    missing_counts = (
        F.count_if(null_to_empty(field) == "").alias(name)
        for name, field in _WATCHED_FIELDS.items()
    )
    daily_df = (
        stream_table(spark, data, "listings_a", trigger.files_per_batch)
        .groupBy(scrape_date.alias("scraped_on"))
        .agg(F.count("*").alias("n_rows"), *missing_counts)
        .withColumn(
            "alert", F.greatest(*_WATCHED_FIELDS) / F.col("n_rows") > MISSING_LIMIT
        )
    )
    return run_aggregate_stream(daily_df, f"{folder}/daily_quality", trigger)
