"""Ingestion of each site's raw listings from page captures and landed CSV files."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careatlas.functions.address import is_address_missing
from careatlas.functions.text import null_to_empty
from careatlas.operators import extraction, ingestion, ledger, raw_files
from careatlas.operators.ingestion import CRAWL_ORDER, PROFILE_FIELDS
from careatlas.operators.joins import anti_join, unseen
from careatlas.operators.ordering import with_row_ids
from careatlas.plans.pages import read_captures
from careatlas.sources.landing import read_landed_files
from careatlas.sources.progress import StageTracker, write_progress
from careatlas.sources.schemas import SCHEMAS
from careatlas.sources.sinks import write_csv
from careatlas.sources.stored import StoredTable
from careatlas.sources.tables import (
    CatalogLike,
    empty_table,
    has_table,
    read_table,
    record_origin,
)
from careatlas.sources.workspace import materialize, resolve_output_folder
from careatlas.vocabulary import LISTING_FIELDS

__all__ = [
    "ingest_site_a",
    "batch_load_ledger",
    "ingest_site_a_deep",
    "enrich_missing_addresses",
    "ingest_site_b",
    "ingest_site_c",
    "load_raw_files",
]

RAW_SCHEMA = f"file_id bigint, record_no int, {', '.join(f'{name} string' for name in LISTING_FIELDS)}, source string"
QUARANTINE_SCHEMA = "file_id bigint, record_no int, reason string, values array<string>"

# Opens a stored table from a Spark session, a path and a schema.
TableFactory = Callable[[SparkSession, str, str], StoredTable]


def open_listing(
    spark: SparkSession,
    data: CatalogLike,
    folder: str,
    site: str,
    resume: bool = True,
    kind: TableFactory = StoredTable,
) -> StoredTable:
    """Open the job's working copy of a site's listing, creating it on first use and truncating it unless ``resume``.

    Appended rows record the ``capture_id`` of their source page.
    """
    name = f"listings_{site}"
    listing = kind(spark, f"{folder}/{name}", f"{SCHEMAS[name]}, capture_id bigint")
    if not (resume and listing.exists()):
        initial_rows = empty_table(spark, name)
        if resume and has_table(spark, data, name):
            initial_rows = read_table(spark, data, name)
            record_origin(spark, data, name, f"{folder}/{name}")
        listing.replace(
            initial_rows.withColumn("capture_id", F.lit(None).cast("bigint"))
        )
    return listing


def to_listing_schema(rows: DataFrame, site: str, first_row_id: int = 1) -> DataFrame:
    """Conform crawled rows to the site's listing schema and assign row ids in crawl order."""
    defaults = {name: F.lit("") for name in PROFILE_FIELDS if name not in rows.columns}
    return (
        with_row_ids(rows, CRAWL_ORDER[site], first_row_id)
        .withColumns(
            {**defaults, "source": F.lit(site), "scraped_at": F.col("fetched_at")}
        )
        .withColumn("adresse_brute", F.col("adresse_complete"))
        .select(*StructType.fromDDL(SCHEMAS[f"listings_{site}"]).names, "capture_id")
    )


def append_crawled(
    listing: StoredTable, rows: DataFrame, site: str, tag: str = ""
) -> DataFrame:
    """Append crawled rows with ids continuing from the listing's last row id, and return them as stored."""
    return listing.append(
        to_listing_schema(rows, site, (listing.extent().last_row_id or 0) + 1), tag
    )


def _count_pages(captures: DataFrame, site: str) -> int:
    return (
        extraction.filter_captures(captures, site, "listing")
        .select("url")
        .distinct()
        .count()
    )


def _append_with_progress(
    listing: StoredTable, new_rows: DataFrame, site: str, folder: str, pages: int
) -> DataFrame:
    """Append rows in a single commit, writing progress before and after, and return the appended rows."""
    spark = new_rows.sparkSession
    write_progress(
        spark, folder, current=0, total=pages, doctors=listing.extent().rows, done=False
    )
    appended = append_crawled(listing, new_rows, site)
    write_progress(
        spark,
        folder,
        current=pages,
        total=pages,
        doctors=listing.extent().rows,
        done=True,
    )
    return appended


def ingest_site_a(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    first_page: int | None = None,
    last_page: int | None = None,
    resume: bool = True,
) -> DataFrame:
    """Incrementally load new practitioner names from site a's search pages, and return the appended rows.

    Appends to ``listings_a`` and records progress in ``progress.json``. If ``resume`` is false, the
    listing starts empty.
    """
    folder = resolve_output_folder(spark, output)
    captures = read_captures(spark, data)
    if first_page is not None:
        captures = captures.filter(ingestion.extract_search_page_no() >= first_page)
    if last_page is not None:
        captures = captures.filter(ingestion.extract_search_page_no() <= last_page)
    listing = open_listing(spark, data, folder, "a", resume)
    new_rows = anti_join(
        ingestion.build_site_a_rows(captures), listing.read(), ["nom_professionnel"]
    )
    appended = _append_with_progress(
        listing, new_rows, "a", folder, _count_pages(captures, "a")
    )
    return appended.select(
        "nom_professionnel", "profile_url", "specialite", "ville", "capture_id"
    )


def batch_load_ledger(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    batch_pages: int = 50,
    saves: int = 4,
) -> DataFrame:
    """Load site a's search pages with checkpoints, and return each batch's new row count and cumulative progress.

    A batch spans ``batch_pages`` page numbers. Whole batches are parsed and appended to ``listings_a`` in up to ``saves``
    evenly sized steps, each of which updates ``progress.json``. After an interruption, only uncommitted steps are run.
    """
    folder = resolve_output_folder(spark, output)
    captures = ledger.with_batches(
        extraction.filter_captures(read_captures(spark, data), "a", "listing"),
        batch_pages,
    )
    batches = materialize(ledger.summarize_planned_batches(captures))
    listing = open_listing(spark, data, folder, "a")
    card_counts = StoredTable(
        spark,
        f"{folder}/cards_per_batch",
        "batch_no bigint, n_cards bigint",
        keys=["batch_no"],
    )
    initial_rows = listing.read().filter(F.isnull("capture_id"))
    rows_before, doctors_before = initial_rows.agg(
        F.count("*"), F.count_distinct(null_to_empty("nom_professionnel"))
    ).first()

    def report_progress(current: int, total: int) -> None:
        n_doctors = doctors_before + listing.extent().rows - rows_before
        write_progress(
            spark,
            folder,
            current=current,
            total=total,
            doctors=n_doctors,
            done=current == total,
        )

    def process_step(step: Row) -> None:
        cards = materialize(
            extraction.search_cards(
                captures.filter(F.col("place").between(step.first, step.last))
            )
        )
        append_crawled(
            listing,
            anti_join(
                ingestion.deduplicate_cards(cards),
                listing.read(),
                ["nom_professionnel"],
            ),
            "a",
        )
        cards_by_batch = ledger.with_batches(cards, batch_pages).groupBy("batch_no")
        card_counts.upsert(
            cards_by_batch.agg(
                F.count_distinct("capture_id", "card_no").alias("n_cards")
            )
        )
        report_progress(step.current, step.total)

    steps = (
        batches.groupBy(F.ceil(F.col("pages_done") * saves / F.col("pages_total")))
        .agg(F.min("place"), F.max("place"), F.max("pages_done"), F.max("pages_total"))
        .toDF("save_no", "first", "last", "current", "total")
        .collect()
    )
    tracker = StageTracker(spark, folder, "batch_load_ledger")
    for step in sorted(steps, key=lambda step: step.first):
        tracker.run(
            f"batches_{step.first}_to_{step.last}_of_{batch_pages}_pages",
            partial(process_step, step),
        )
    if not steps:
        report_progress(0, 0)
    tracker.finish()
    batch_lookup = captures.select("capture_id", "batch_no").distinct()
    appended = listing.read().join(batch_lookup, "capture_id")
    return ledger.build_load_ledger(
        batches, card_counts.read(), appended, doctors_before
    )


def ingest_site_a_deep(
    spark: SparkSession, data: CatalogLike, output: str | None = None
) -> DataFrame:
    """Run a full load of site a: one row per name, with the address and coordinates from its profile.

    Overwrites ``listings_a.csv`` and records progress in ``progress.json``.
    """
    folder = resolve_output_folder(spark, output)
    captures = read_captures(spark, data)
    pages = _count_pages(captures, "a")
    write_progress(spark, folder, current=0, total=pages, doctors=0, done=False)
    rows = materialize(ingestion.build_site_a_enriched_rows(captures))
    write_csv(
        rows.orderBy(*CRAWL_ORDER["a"]).select(*LISTING_FIELDS),
        f"{folder}/listings_a.csv",
    )
    write_progress(
        spark, folder, current=pages, total=pages, doctors=rows.count(), done=True
    )
    return rows.select(*LISTING_FIELDS)


def enrich_missing_addresses(
    spark: SparkSession, data: CatalogLike, output: str | None = None
) -> DataFrame:
    """Backfill address and coordinates from profiles for site a's rows with no address, and return each row's outcome.

    The working copy in ``listings_a`` is replaced atomically, so it stays readable if the job is interrupted.
    """
    folder = resolve_output_folder(spark, output)
    target = StoredTable(spark, f"{folder}/listings_a", schema=None)
    listing = (
        target.read()
        if target.exists()
        else read_table(spark, data, "listings_a", as_stored=True)
    )
    n_doctors, n_missing = listing.agg(
        F.count("*"), F.count_if(is_address_missing("adresse_complete", "ville"))
    ).first()
    write_progress(
        spark,
        folder,
        current=0,
        total=n_missing,
        doctors=n_doctors,
        done=False,
        phase="enrich",
    )
    enriched = materialize(
        ingestion.enrich_listing(listing, read_captures(spark, data))
    )
    if not target.exists():
        record_origin(spark, data, "listings_a", f"{folder}/listings_a")
    target.replace(enriched.drop("outcome"))
    write_progress(
        spark,
        folder,
        current=n_missing,
        total=n_missing,
        doctors=n_doctors,
        done=True,
        phase="enrich",
    )
    return enriched.select("row_id", *PROFILE_FIELDS, "outcome")


def ingest_site_b(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    specialties: Sequence[str] = (),
    towns: Sequence[str] = (),
    limit: int | None = None,
    resume: bool = True,
) -> DataFrame:
    """Incrementally load the profiles with new ids linked from site b's listings, and return the appended rows.

    ``specialties`` and ``towns`` are the URL slugs of the listings to include (default: all). Appends to
    ``listings_b`` and records progress in ``progress.json``. If ``resume`` is false, the listing starts empty.
    """
    folder = resolve_output_folder(spark, output)
    captures = read_captures(spark, data)
    listing = open_listing(spark, data, folder, "b", resume)
    existing = listing.read()
    # Links without an id can't be deduplicated by id, so also exclude URLs that earlier runs appended.
    ingested = existing.filter(F.isnotnull("capture_id"))
    new_rows = anti_join(
        ingestion.build_site_b_rows(captures, existing, specialties, towns),
        ingested,
        ["profile_url"],
    )
    if limit is not None:
        new_rows = new_rows.orderBy(*CRAWL_ORDER["b"]).limit(limit)
    pages = _count_pages(
        ingestion.filter_listing_captures(captures, specialties, towns), "b"
    )
    appended = _append_with_progress(listing, new_rows, "b", folder, pages)
    address = F.col("adresse_brute").alias("adresse_complete")
    return appended.select(
        "profile_url", "capture_id", "nom_professionnel", "specialite", "ville", address
    )


def ingest_site_c(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    limit: int | None = None,
) -> DataFrame:
    """Load site c from its planned listings, one row per name and town. Replaces ``listings_c.csv``."""
    rows = ingestion.build_site_c_rows(
        read_captures(spark, data), read_table(spark, data, "crawl_terms")
    )
    loaded = materialize(
        rows if limit is None else rows.orderBy(*CRAWL_ORDER["c"]).limit(limit)
    )
    fields = (name for name in LISTING_FIELDS if name in loaded.columns)
    csv_rows = loaded.orderBy(*CRAWL_ORDER["c"]).select(
        *fields, F.lit("c").alias("source")
    )
    write_csv(csv_rows, f"{resolve_output_folder(spark, output)}/listings_c.csv")
    return loaded.select(
        "nom_professionnel", "ville", "profile_url", "specialite", "adresse_complete"
    )


def open_raw_tables(
    spark: SparkSession, folder: str, kind: TableFactory = StoredTable
) -> tuple[StoredTable, StoredTable]:
    """Open the raw table for valid records and the quarantine table for invalid ones."""
    return kind(spark, f"{folder}/raw", RAW_SCHEMA), kind(
        spark, f"{folder}/quarantine", QUARANTINE_SCHEMA
    )


def store_files(
    files: DataFrame, raw: StoredTable, quarantine: StoredTable
) -> DataFrame:
    """Append records from deduplicated files to each table, skipping files it already has; return the parsed files."""
    parsed = materialize(raw_files.parse_files(files))
    # Write the raw table last, so any file present in it is fully loaded.
    quarantine.append(
        raw_files.bad_records(unseen(parsed, quarantine.read(), ["file_id"]))
    )
    raw.append(raw_files.good_records(unseen(parsed, raw.read(), ["file_id"])))
    return parsed


def store_blocks(blocks: DataFrame, raw: StoredTable, quarantine: StoredTable) -> None:
    """Append records like ``store_files``, but for large files split into blocks of records."""
    parsed = raw_files.parse_blocks(blocks)
    quarantine.append(
        raw_files.bad_records(raw_files.select_new_blocks(parsed, quarantine.read()))
    )
    raw.append(raw_files.good_records(raw_files.select_new_blocks(parsed, raw.read())))


def load_raw_files(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    landing_folder: str | None = None,
) -> DataFrame:
    """Load landed CSV files with varying headers into one string-typed raw table, and return that table.

    Files come from the ``csv_files`` table or from ``landing_folder``. Valid records go to ``raw``. Invalid records, and
    files whose name doesn't identify a site, go to ``quarantine``. Each table skips files it already contains.
    Large files in the landing folder are read and parsed in parallel.
    """
    files, blocks = read_landed_files(spark, data, landing_folder)
    raw, quarantine = open_raw_tables(spark, resolve_output_folder(spark, output))
    store_files(raw_files.deduplicate_new_files(files, raw.read()), raw, quarantine)
    if blocks is not None:
        store_blocks(blocks, raw, quarantine)
    return raw.read()
