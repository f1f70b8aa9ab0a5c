"""Jobs that generate chart data, CSV exports and town reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.operators import charts, directory, documents
from careatlas.plans.territory import read_supply, read_zones
from careatlas.session import run_concurrently
from careatlas.sources.sinks import (
    write_csv,
    write_documents,
    write_json,
    write_report,
    write_table,
)
from careatlas.sources.tables import CatalogLike, read_table
from careatlas.sources.workspace import materialize, resolve_output_folder

__all__ = [
    "exploration_report",
    "specialty_town_heatmap",
    "specialty_share",
    "top_districts_by_town",
    "export_dashboard_tables",
    "town_reports",
    "town_narratives",
]


def exploration_report(
    spark: SparkSession, data: CatalogLike, output: str | None = None
) -> DataFrame:
    """Write the data for the eight exploratory charts and return the rows of the five ranking charts.

    Overwrites ``rankings.parquet`` (partitioned by chart), ``heatmap.parquet``, ``top_districts.parquet``,
    ``points.parquet`` and ``summary.json``.
    """
    practitioners = read_table(spark, data, "practitioners")
    output_folder = resolve_output_folder(spark, output)
    cube = materialize(charts.build_directory_cube(practitioners))
    rankings = reduce(
        DataFrame.union,
        (charts.build_chart_ranking(cube, chart) for chart in charts.RANKINGS),
    )
    summary = cube.agg(
        F.coalesce(F.sum("nb_medecins"), F.lit(0)).alias("rows"),
        F.count_distinct("ville").alias("towns"),
        F.count_distinct("specialite_clean").alias("specialties"),
    )
    written_rankings, *_ = run_concurrently(
        spark,
        lambda: write_table(
            rankings, f"{output_folder}/rankings.parquet", partition_by=["chart"]
        ),
        lambda: write_table(charts.heatmap(cube), f"{output_folder}/heatmap.parquet"),
        lambda: write_table(
            charts.top_districts(cube), f"{output_folder}/top_districts.parquet"
        ),
        lambda: write_table(
            directory.map_points(practitioners).filter("in_box"),
            f"{output_folder}/points.parquet",
        ),
        lambda: write_report(
            spark, f"{output_folder}/summary.json", summary.first().asDict()
        ),
    )
    return written_rankings


def specialty_town_heatmap(
    spark: SparkSession, data: CatalogLike, output: str | None = None
) -> DataFrame:
    """The ten largest specialties in the ten largest towns. Replaces ``heatmap_matrix.csv``, one column per town."""
    cells = materialize(charts.heatmap(materialize(read_zones(spark, data))))
    write_csv(
        charts.heatmap_matrix(cells),
        f"{resolve_output_folder(spark, output)}/heatmap_matrix.csv",
    )
    return cells


def specialty_share(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Return the share of practitioners in each of the top ten specialties, with the rest grouped into one row."""
    return charts.compute_specialty_shares(read_zones(spark, data))


def top_districts_by_town(spark: SparkSession, data: CatalogLike) -> DataFrame:
    """Return the top five districts in each of the top five towns, by practitioner count."""
    by_district = read_table(spark, data, "practitioners").groupBy(
        "ville", "quartier_clean"
    )
    return charts.top_districts(
        materialize(by_district.agg(F.count("*").alias("nb_medecins")))
    )


def export_dashboard_tables(
    spark: SparkSession, data: CatalogLike, output: str | None = None
) -> DataFrame:
    """Export the per-specialty and per-town tables as CSV files and return the file manifest.

    Overwrites the ``spreadsheets`` folder, which contains the manifest and, under ``files``, the CSV files.
    """
    population = read_table(spark, data, "town_population")
    families = read_table(spark, data, "specialty_families")
    spreadsheets = documents.build_dashboard_spreadsheets(
        materialize(read_supply(spark, data)), population, families
    )
    manifest = write_documents(
        spreadsheets, f"{resolve_output_folder(spark, output)}/spreadsheets"
    )
    return manifest.select("kind", "subject", "file_name", "row_count")


def town_reports(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    town: str | None = None,
) -> DataFrame:
    """Write a printable HTML report of key metrics and top ten opportunities for each town, or only for ``town``.

    Overwrites the ``town_reports`` folder, which contains the manifest and, under ``files``, the reports.
    """
    reports = documents.town_reports(
        materialize(read_supply(spark, data)),
        read_table(spark, data, "town_population"),
    )
    return write_documents(
        directory.filter_directory(reports, town),
        f"{resolve_output_folder(spark, output)}/town_reports",
    )


def town_narratives(
    spark: SparkSession, data: CatalogLike, output: str | None = None
) -> DataFrame:
    """Generate a three-sentence French summary and recommendation for each town. Overwrites ``narratives.json``."""
    population = read_table(spark, data, "town_population")
    narratives = documents.town_narratives(
        materialize(read_supply(spark, data)), population
    )
    return write_json(
        narratives, f"{resolve_output_folder(spark, output)}/narratives.json"
    )
