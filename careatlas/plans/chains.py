"""Resumable multi-stage jobs. Rerunning an interrupted job with the same ``output`` skips its completed stages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.operators import indices, ingestion, labels
from careatlas.operators.merging import ROWS_PER_SITE, merge_listings
from careatlas.operators.model import ForestSettings
from careatlas.plans import cleaning, saturation
from careatlas.plans.ingestion import to_listing_schema, load_raw_files
from careatlas.plans.merging import write_merged
from careatlas.plans.pages import read_captures
from careatlas.plans.quality import close_gate
from careatlas.session import run_concurrently
from careatlas.sources.progress import StageTracker
from careatlas.sources.sinks import write_csv, write_table
from careatlas.sources.tables import Catalog, CatalogLike, read_merged, read_table
from careatlas.sources.workspace import materialize, resolve_output_folder
from careatlas.vocabulary import LISTING_FIELDS, UNSPECIFIED

__all__ = ["crawl_to_merged", "files_to_directory", "refresh_end_to_end"]


def crawl_to_merged(
    spark: SparkSession, data: CatalogLike, output: str | None = None
) -> DataFrame:
    """Load all three sites from their captured pages, merge them and return each merged row's per-site row counts.

    Overwrites the three ``listings_*.parquet`` tables, ``merged.parquet`` and ``merge_report.json``.
    """
    folder = resolve_output_folder(spark, output)
    captures = read_captures(spark, data)
    site_builders = {
        "a": lambda: ingestion.build_site_a_enriched_rows(captures),
        "b": lambda: ingestion.build_site_b_rows(captures),
        "c": lambda: ingestion.build_site_c_rows(
            captures, read_table(spark, data, "crawl_terms")
        ),
    }

    def load_site(site: str) -> None:
        write_table(
            to_listing_schema(site_builders[site](), site),
            f"{folder}/listings_{site}.parquet",
        )

    stages = StageTracker(spark, folder, "crawl_to_merged")
    run_concurrently(
        spark,
        *(
            partial(stages.run, f"site_{site}", partial(load_site, site))
            for site in site_builders
        ),
    )
    listings_catalog = Catalog(
        folder,
        {
            f"listings_{site}": f"{folder}/listings_{site}.parquet"
            for site in site_builders
        },
    )
    stages.run("merge", lambda: write_merged(spark, listings_catalog, folder))
    stages.finish()
    merged = spark.read.parquet(f"{folder}/merged.parquet")
    return merged.select(
        "merge_key", "origin", *ROWS_PER_SITE, "adresse_complete", "source"
    )


def files_to_directory(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    landing_folder: str | None = None,
    salt: str = "",
    strict: bool = False,
) -> DataFrame:
    """Load the CSV files in the landing folder, merge them into one plain CSV file and clean it to build the directory.

    ``merged.csv`` has the eight listing columns and no ids, so other tools can read or edit it and
    ``clean_directory`` can reprocess it. See ``load_raw_files`` and ``clean_directory`` for the other outputs and
    the options.
    """
    folder = resolve_output_folder(spark, output)

    def merge_raw_files() -> None:
        raw = load_raw_files(spark, data, folder, landing_folder=landing_folder)
        listings = raw.withColumns(
            {"site": F.col("source"), "row_id": F.struct("file_id", "record_no")}
        )
        records = (
            merge_listings(listings)
            .orderBy("origin", "origin_row_id")
            .select(*LISTING_FIELDS, "source")
        )
        write_csv(records, f"{folder}/merged.csv", quote_all=True)

    stages = StageTracker(spark, folder, "files_to_directory")
    stages.run("merge", merge_raw_files)
    merged = read_merged(spark, Catalog(folder, {"merged": f"{folder}/merged.csv"}))
    cleaned, failed_checks = cleaning.clean_and_validate(merged, data, folder, salt)
    if not failed_checks:
        cleaning.write_directory_tables(cleaned, folder)
    stages.finish()
    if failed_checks:
        close_gate(failed_checks, strict)
    return cleaned


def _build_zone_summary(cleaned: DataFrame, population: DataFrame) -> DataFrame:
    zones = indices.count_by_zone(
        cleaned,
        F.count_if(F.col("adresse_complete") != UNSPECIFIED).alias("avec_adresse"),
        F.count("latitude").alias("avec_gps"),
    )
    return indices.with_supply(zones, population).select(
        *zones.columns, "ism", "desert"
    )


def _retrain(directory: DataFrame, folder: str, forest: ForestSettings) -> None:
    if not directory.isEmpty():
        spark = directory.sparkSession
        encoding = cleaning.load_encoding(spark, folder)
        modeling = spark.read.parquet(f"{folder}/modeling.parquet")
        zone_labels = materialize(labels.compute_zone_labels(directory))
        saturation.train(
            directory, encoding, zone_labels, f"{folder}/model", forest, modeling
        )


def refresh_end_to_end(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    salt: str = "",
    strict: bool = False,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Merge, clean and validate the listings, compute the zones and retrain the model; return the zones.

    Overwrites ``merged.parquet`` and the reports. The clean, analytics and modeling tables, ``zones.parquet`` and
    ``model`` are overwritten only if the quality checks pass. See ``clean_directory`` for ``salt`` and
    ``strict``.
    """
    folder = resolve_output_folder(spark, output)
    population = read_table(spark, data, "town_population")
    stages = StageTracker(spark, folder, "refresh_end_to_end")
    stages.run("merge", lambda: write_merged(spark, data, folder))

    if not stages.has_finished("clean"):
        cleaned, failed_checks = cleaning.clean_and_validate(
            spark.read.parquet(f"{folder}/merged.parquet"), data, folder, salt
        )
        if failed_checks:
            # Mark the run as finished so that the next one re-merges the corrected listings instead of resuming.
            stages.finish()
            close_gate(failed_checks, strict)
            return _build_zone_summary(cleaned, population)
        stages.run("clean", lambda: cleaning.write_directory_tables(cleaned, folder))

    directory = spark.read.parquet(f"{folder}/clean.parquet")
    stages.run(
        "zones",
        lambda: write_table(
            _build_zone_summary(directory, population), f"{folder}/zones.parquet"
        ),
    )
    stages.run("model", lambda: _retrain(directory, folder, forest))
    stages.finish()
    return spark.read.parquet(f"{folder}/zones.parquet")
