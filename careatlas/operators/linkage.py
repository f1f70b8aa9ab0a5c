"""Record linkage: group raw rows into practitioners by transitive matches on name and town or on profile URL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.functions.text import fold, fold_without_whitespace, trim
from careatlas.operators.components import connected_components
from careatlas.operators.joins import skew_aware_join
from careatlas.sources.workspace import materialize


def link_rows(listings: DataFrame) -> DataFrame:
    """Assign each row to a group of linked records, and return the group's first row and size.

    Rows with the same name and town collapse into one vertex up front. Only URLs shared by several vertices create
    edges, as a star around one hub vertex rather than all pairs, so the graph is far smaller than the listings.
    """
    rows = _with_vertices(listings)
    rows_with_link = rows.filter(F.col("link") != "")
    hubs = (
        rows_with_link.groupBy("link")
        .agg(F.min("vertex").alias("hub"), F.max("vertex").alias("last"))
        .filter(F.col("hub") != F.col("last"))
        .select("link", "hub")
    )
    edges = skew_aware_join(
        rows_with_link, hubs, ["link"], spread_by="row_id", how="inner"
    ).select("vertex", "hub")
    components = connected_components(edges.toDF("left", "right"))

    rows_with_component = skew_aware_join(
        rows, components, ["vertex"], spread_by="row_id"
    )
    members = materialize(
        rows_with_component.select(
            "site", "row_id", F.coalesce("component", "vertex").alias("component")
        )
    )
    groups = (
        members.groupBy("component")
        .agg(
            F.min(F.struct("site", "row_id")).alias("first"), F.count("*").alias("size")
        )
        .filter(F.col("size") > 1)
    )
    return skew_aware_join(members, groups, ["component"], spread_by="row_id").select(
        "site",
        "row_id",
        F.coalesce("first.site", "site").alias("group_site"),
        F.coalesce("first.row_id", "row_id").alias("group_row_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def _with_vertices(listings: DataFrame) -> DataFrame:
    """Return each row's ``link`` and ``vertex``, an integer ID shared by rows with the same normalized name and town.

    This is the only step that shuffles names. A row without a name gets its own vertex.
    """
    normalized = listings.withColumns(
        {"name": fold_without_whitespace("nom_professionnel"), "town": fold("ville")}
    )
    surrogate_key = F.monotonically_increasing_id().alias("serial")
    rows = materialize(
        normalized.select(
            "site",
            "row_id",
            "name",
            "town",
            trim("profile_url").alias("link"),
            surrogate_key,
        )
    )
    duplicate_names = (
        rows.filter(F.col("name") != "")
        .groupBy("name", "town")
        .agg(F.min("serial").alias("first"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    joined = skew_aware_join(
        rows, duplicate_names.drop("size"), ["name", "town"], spread_by="serial"
    )
    return materialize(
        joined.select(
            "site", "row_id", "link", F.coalesce("first", "serial").alias("vertex")
        )
    )
