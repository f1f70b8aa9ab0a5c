"""Directory query jobs: summary statistics, filter lists, pagination, search, map points and coverage gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.functions.indicators import decimals
from careatlas.operators import directory, gaps, paging, pattern_search
from careatlas.plans.territory import read_offers, read_zones
from careatlas.session import run_concurrently
from careatlas.sources.sinks import write_csv, write_json, write_lines
from careatlas.sources.sizing import spread
from careatlas.sources.tables import CatalogLike, read_requests, read_table
from careatlas.sources.workspace import materialize, resolve_output_folder

__all__ = [
    "directory_stats",
    "directory_pages",
    "town_counts",
    "specialty_counts",
    "filter_lists",
    "map_points",
    "specialty_opportunities",
    "search_directory",
    "search_by_pattern",
    "district_gaps",
    "requested_district_gaps",
]


def directory_stats(
    spark: SparkSession, data: CatalogLike, output: str | None = None
) -> DataFrame:
    """Return the directory's summary statistics as a single row. Overwrites ``stats.json``."""
    stats = directory.compute_summary_stats(read_table(spark, data, "practitioners"))
    return write_json(stats, f"{resolve_output_folder(spark, output)}/stats.json")


def directory_pages(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    town: str | None = None,
    specialty: str | None = None,
    page: int | None = None,
    limit: int | None = None,
    after_row_id: int | None = None,
) -> DataFrame:
    """Return the total match count and the row ids for each requested directory page, or for the given one.

    Overwrites ``pages.json``, which has the full rows for every valid request. For keyset pagination, pass the last id
    seen as ``after_row_id``: pages and totals then cover only later rows, so paging to any depth neither skips nor
    repeats rows while the directory changes.
    """
    requests = read_requests(
        spark,
        data,
        "list",
        ville=town,
        specialite=specialty,
        page_no=page,
        page_size=limit,
    )
    practitioners = read_table(spark, data, "practitioners")
    if after_row_id is not None:
        practitioners = practitioners.filter(F.col("row_id") > after_row_id)
    responses = paging.build_page_responses(requests, practitioners)
    write_lines(
        responses.filter("valid").select("response"),
        f"{resolve_output_folder(spark, output)}/pages.json",
    )
    return responses.drop("response")


def town_counts(
    spark: SparkSession, data: CatalogLike, output: str | None = None
) -> DataFrame:
    """Rank all towns by practitioner count. Overwrites ``towns.json``."""
    ranked = directory.rank_totals(read_zones(spark, data), "ville")
    return write_json(
        ranked.orderBy("rank_no"), f"{resolve_output_folder(spark, output)}/towns.json"
    )


def specialty_counts(
    spark: SparkSession, data: CatalogLike, output: str | None = None
) -> DataFrame:
    """Rank all specialties by the number of activities their practitioners declare. Overwrites ``specialties.json``."""
    ranked = directory.activity_counts(read_table(spark, data, "practitioners"))
    return write_json(
        ranked.orderBy("rank_no"),
        f"{resolve_output_folder(spark, output)}/specialties.json",
    )


def filter_lists(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Return the sorted town and specialty filter options."""
    return directory.build_filter_options(read_zones(spark, data))


def map_points(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    town: str | None = None,
    specialty: str | None = None,
) -> DataFrame:
    """Return map points for practitioners with coordinates, filtered by any given town or specialty. Overwrites ``points.json``."""
    points = directory.map_points(
        directory.filter_directory(
            read_table(spark, data, "practitioners"), town, specialty
        )
    )
    write_json(points, f"{resolve_output_folder(spark, output)}/points.json")
    return points


def specialty_opportunities(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    smallest_town: int = directory.MIN_RANKED_TOWN_SIZE,
) -> DataFrame:
    """For each specialty, rank the towns with at least ``smallest_town`` practitioners by that specialty's scarcity.

    Overwrites ``opportunities.json``, with scores rounded to 4 decimal places.
    """
    ranked = materialize(
        directory.rank_towns_by_scarcity(
            materialize(read_zones(spark, data)), smallest_town
        )
    )
    rounded = ranked.withColumn("score_opportunite", decimals("score_opportunite", 4))
    write_json(
        rounded.orderBy("specialite", "rank_no"),
        f"{resolve_output_folder(spark, output)}/opportunities.json",
    )
    return ranked


def _export_search_matches(matches: DataFrame, terms: DataFrame, folder: str) -> None:
    match_counts = terms.join(
        matches.groupBy("term").agg(F.count("*").alias("matches")), "term", "left"
    ).fillna(0)
    run_concurrently(
        matches.sparkSession,
        lambda: write_csv(matches, f"{folder}/matches.csv"),
        lambda: write_json(match_counts, f"{folder}/matches_per_term.json"),
    )


def search_directory(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    text: str | None = None,
) -> DataFrame:
    """Find the practitioners whose name, specialty or town contains each requested search term, or the given ``text``.

    Overwrites ``matches.csv`` and ``matches_per_term.json``.
    """
    terms = directory.extract_search_terms(
        read_requests(spark, data, "search", search_text=text)
    )
    matches = materialize(
        directory.search(spread(read_table(spark, data, "practitioners")), terms)
    )
    _export_search_matches(matches, terms, resolve_output_folder(spark, output))
    return matches


def search_by_pattern(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    text: str | None = None,
) -> DataFrame:
    """Like ``search_directory``, but treat each term as a regular expression and flag the fields it matches.

    Terms and fields are lowercased first. ``matches_per_term.json`` also reports the ``literals`` used to prefilter each
    term's search, and whether the term had no matches because it was ``malformed`` or ``too_costly`` (e.g. backtracking).
    """
    terms = materialize(
        directory.extract_search_terms(
            read_requests(spark, data, "search", search_text=text)
        )
    )
    result = pattern_search.search_by_pattern(
        spread(read_table(spark, data, "practitioners")), terms
    )
    _export_search_matches(
        result.matches, result.terms, resolve_output_folder(spark, output)
    )
    return result.matches.select("term", "row_id", *pattern_search.MATCH_FLAGS)


def district_gaps(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Return the missing specialties of every known district that has practitioners."""
    return gaps.find_all_gaps(read_offers(spark, data))


def requested_district_gaps(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    town: str | None = None,
    specialty: str | None = None,
) -> DataFrame:
    """For each requested town and specialty, or the given pair, find the known districts that lack the specialty.

    Overwrites ``gap_charts.json``, which lists the districts per town and specialty by ascending practitioner count.
    """
    requests = read_requests(spark, data, "gaps", ville=town, specialite=specialty)
    responses = materialize(
        gaps.find_requested_gaps(requests, read_offers(spark, data))
    )
    write_json(
        gaps.gap_charts(responses),
        f"{resolve_output_folder(spark, output)}/gap_charts.json",
    )
    return responses.select(
        "request_id",
        "spec_label",
        F.size("districts").alias("n_gaps"),
        F.col("districts.quartier_clean").alias("gaps"),
        F.col("districts.nb_medecins").alias("densities"),
    )
