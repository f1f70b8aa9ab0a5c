"""Cleaning jobs for raw listings: one per step, for inspection, and one that runs the full pipeline."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.text import fold
from careatlas.operators import cleaning, features
from careatlas.operators.features import Encoding
from careatlas.operators.neighbours import NEIGHBOURS, suggest_districts
from careatlas.plans.merging import read_unioned_listings
from careatlas.plans.quality import check_and_report, close_gate, failures
from careatlas.session import run_concurrently
from careatlas.sources.files import Files
from careatlas.sources.sinks import write_report, write_table
from careatlas.sources.sizing import spread
from careatlas.sources.tables import (
    CatalogLike,
    MissingInputError,
    has_table,
    read_merged,
    read_table,
)
from careatlas.sources.workspace import materialize, resolve_output_folder
from careatlas.vocabulary import COORDINATES, DISTRICT_ZONE

__all__ = [
    "standardize_names",
    "standardize_towns",
    "clean_addresses",
    "extract_districts",
    "infer_missing_districts",
    "classify_specialties",
    "duplicate_listings",
    "validate_coordinates",
    "split_specialties",
    "modeling_features",
    "clean_directory",
]


def _read_site_a(spark: SparkSession, data: CatalogLike) -> DataFrame:
    return spread(read_table(spark, data, "listings_a"))


def standardize_names(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Return each site A name in display form, with its pseudonymous id and normalized match key."""
    name_key = F.when(F.col("nom_professionnel") != "", fold("nom_professionnel"))
    standardized = cleaning.with_standard_names(
        _read_site_a(spark, data).withColumn("name_key", name_key)
    )
    return standardized.select("row_id", "nom_professionnel", "doctor_id", "name_key")


def standardize_towns(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Return each distinct town spelling in the three listings, with its standard name and row count."""
    spellings = (
        read_unioned_listings(spark, data)
        .groupBy("ville")
        .agg(F.count("*").alias("n_rows"))
    )
    aliases = read_table(spark, data, "town_aliases")
    standardized = cleaning.with_standard_towns(
        spellings.withColumn("raw_ville", F.col("ville")), aliases
    )
    return standardized.select("raw_ville", "ville", "corrected", "n_rows")


def clean_addresses(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Strip the country, town, post code and trailing specialty words from site A's addresses."""
    listing = cleaning.with_standard_towns(
        _read_site_a(spark, data), read_table(spark, data, "town_aliases")
    )
    return cleaning.with_clean_addresses(listing).select("row_id", "adresse_complete")


def extract_districts(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Extract the district from each of site B's raw addresses, along with the rule that matched."""
    listing = spread(read_table(spark, data, "listings_b"))
    rules = read_table(spark, data, "district_rules")
    return cleaning.with_districts(listing, rules, "adresse_brute").select(
        "row_id", "quartier_clean", "rule_no"
    )


def infer_missing_districts(
    spark: SparkSession, data: CatalogLike, *, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Suggest missing districts for practitioners with coordinates, by a k-nearest-neighbour vote within the town.

    Gap reports exclude these practitioners, so they may wrongly show a district as having no competitors.
    """
    return suggest_districts(read_table(spark, data, "practitioners"), neighbours)


def classify_specialties(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Classify site A's free-text specialties into families by keyword matching."""
    classified = cleaning.with_specialty_families(
        _read_site_a(spark, data), read_table(spark, data, "specialty_families")
    )
    return classified.select("row_id", "specialite", "specialite_clean", "matched")


def duplicate_listings(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Return the site A rows dropped by deduplication, each with the id of the row that was retained."""
    return cleaning.dropped_duplicates(
        _read_site_a(spark, data), read_table(spark, data, "town_aliases")
    )


def _position_metrics() -> tuple[Column, Column]:
    return F.count("*").alias("rows"), F.count_if(
        F.col("verdict") == "out_of_box"
    ).alias("positions_blanked")


def validate_coordinates(
    spark: SparkSession, data: CatalogLike, output: str | None = None
) -> DataFrame:
    """Site a's coordinates as numbers, blanked outside the country. Reports how many in ``coordinates.json``."""
    validated = cleaning.with_valid_coordinates(read_table(spark, data, "listings_a"))
    metrics = validated.agg(*_position_metrics()).first().asDict()
    write_report(
        spark, f"{resolve_output_folder(spark, output)}/coordinates.json", metrics
    )
    return validated.select("row_id", *COORDINATES, "verdict")


def split_specialties(
    spark: SparkSession, data: CatalogLike, output: str | None = None
) -> DataFrame:
    """Explode practitioners into one row per declared activity. Overwrites ``analytics.parquet``, which has all columns."""
    activities = cleaning.split_activities(
        spread(read_table(spark, data, "practitioners"))
    )
    analytics = write_table(
        activities, f"{resolve_output_folder(spark, output)}/analytics.parquet"
    )
    return analytics.select(
        "row_id", "piece_no", "specialite", "doctor_id", "ville", "specialite_clean"
    )


def save_encoding(encoding: Encoding, folder: str) -> None:
    write_table(encoding.codes, f"{folder}/codes.parquet")
    write_report(encoding.codes.sparkSession, f"{folder}/scaling.json", encoding.scales)


def load_encoding(spark: SparkSession, folder: str) -> Encoding:
    scales = Files(spark, folder).read_json(f"{folder}/scaling.json")
    return Encoding(spark.read.parquet(f"{folder}/codes.parquet"), scales)


def _write_modeling_table(
    directory: DataFrame, folder: str, gps_flag: bool = False
) -> DataFrame:
    encoding = features.fit_encoding(directory)
    modeling, _ = run_concurrently(
        directory.sparkSession,
        lambda: write_table(
            features.modeling_table(directory, encoding, gps_flag),
            f"{folder}/modeling.parquet",
        ),
        lambda: save_encoding(encoding, folder),
    )
    return modeling


def modeling_features(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    gps_flag: bool = False,
) -> DataFrame:
    """Build the model features: category codes and standardized coordinates, without names.

    Overwrites ``modeling.parquet``, which also has the unencoded categories, and saves the encoding to ``codes.parquet``
    and ``scaling.json``. ``gps_flag`` adds ``has_gps``, which is false where a missing coordinate was imputed as 0.
    """
    directory = read_table(spark, data, "practitioners")
    return _write_modeling_table(
        directory, resolve_output_folder(spark, output), gps_flag
    ).drop(*DISTRICT_ZONE)


def clean(listing: DataFrame, data: CatalogLike, salt: str = "") -> DataFrame:
    """Clean a raw or merged listing using the rule tables in ``data``."""
    table_names = ("town_aliases", "district_rules", "specialty_families")
    rule_tables = (read_table(listing.sparkSession, data, name) for name in table_names)
    return cleaning.clean_listing(spread(listing), *rule_tables, salt)


def clean_and_validate(
    listing: DataFrame, data: CatalogLike, folder: str, salt: str = ""
) -> tuple[DataFrame, list[str]]:
    """Return the materialized cleaned rows and the failed quality checks. Overwrites the cleaning and quality reports."""
    observation = Observation()
    cleaned = materialize(
        clean(listing, data, salt)
        .observe(observation, *_position_metrics())
        .drop("verdict")
    )
    write_report(
        cleaned.sparkSession, f"{folder}/cleaning_report.json", observation.get
    )
    return cleaned, failures(check_and_report(cleaned, data, folder))


def write_directory_tables(directory: DataFrame, folder: str) -> None:
    """Overwrite the clean, analytics and modeling tables."""
    run_concurrently(
        directory.sparkSession,
        lambda: write_table(directory, f"{folder}/clean.parquet"),
        lambda: write_table(
            cleaning.split_activities(directory), f"{folder}/analytics.parquet"
        ),
        lambda: _write_modeling_table(directory, folder),
    )


def clean_directory(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    salt: str = "",
    strict: bool = False,
) -> DataFrame:
    """Clean and deduplicate the ``merged`` table, falling back to site A's listing, and return the cleaned rows.

    The merged table may be any Parquet or CSV file with a subset of the listing columns; source defaults to site A.
    Quality check results are written to ``quality_report.json``. ``clean.parquet``, ``analytics.parquet``,
    ``modeling.parquet`` and its encoding are overwritten only if no check fails. A secret ``salt`` prevents the
    pseudonymous ids from being recomputed from names. If ``strict``, a failed check fails the job.
    """
    if has_table(spark, data, "merged"):
        listing = read_merged(spark, data)
    elif has_table(spark, data, "listings_a"):
        listing = read_table(spark, data, "listings_a")
    else:
        raise MissingInputError(
            "Nothing to clean: both the table 'merged' and the table 'listings_a' are absent"
        )
    folder = resolve_output_folder(spark, output)
    cleaned, failed_checks = clean_and_validate(listing, data, folder, salt)
    if failed_checks:
        close_gate(failed_checks, strict)
    else:
        write_directory_tables(cleaned, folder)
    return cleaned
