"""Merge the sites' raw listings and measure each site's contribution."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.functions.address import is_usable_address
from careatlas.functions.identity import merge_key
from careatlas.functions.text import fold, empty_to_null, trim
from careatlas.sources.schemas import get_column_aliases
from careatlas.vocabulary import LISTING_FIELDS, SITES

PRIMARY, *DONORS = SITES
MERGED_COLUMNS = ("merge_key", "origin", "origin_row_id", *LISTING_FIELDS, "source")
ROWS_PER_SITE = tuple(f"rows_{site}" for site in SITES)


def union_listings(
    listings_by_site: Mapping[str, DataFrame], *extra_cols: str
) -> DataFrame:
    """Union the listings under a common schema, with ``site`` and any ``extra_cols``. Missing fields become ``''``."""

    def conform_schema(site: str, listing: DataFrame) -> DataFrame:
        def resolve_column(name: str) -> Column | str:
            matches = [
                alias for alias in get_column_aliases(name) if alias in listing.columns
            ]
            return matches[0] if matches else F.lit("")

        return listing.select(
            F.lit(site), "row_id", *map(resolve_column, LISTING_FIELDS), *extra_cols
        )

    unioned = reduce(
        DataFrame.union,
        (conform_schema(site, listing) for site, listing in listings_by_site.items()),
    )
    return unioned.toDF("site", "row_id", *LISTING_FIELDS, *extra_cols).fillna("")


def with_merge_key(listings: DataFrame) -> DataFrame:
    return listings.withColumn("merge_key", merge_key("nom_professionnel", "ville"))


def _is_from_site(site: str) -> Column:
    return F.col("site") == site


def _first_value_for_site(site: str, value: Column | str) -> Column:
    """Return an aggregate that takes ``value`` from the site's first row in the group."""
    return F.min_by(value, F.when(_is_from_site(site), F.col("row_id")))


def _count_rows_per_site() -> list[Column]:
    return [
        F.count_if(_is_from_site(site)).alias(name)
        for site, name in zip(SITES, ROWS_PER_SITE)
    ]


def first_row_aggregates() -> list[Column]:
    """Return aggregates that take each site's first row, as a struct named after the site that sorts by ``row_id``."""
    return [
        _first_value_for_site(site, F.struct("site", "row_id", *LISTING_FIELDS)).alias(
            site
        )
        for site in SITES
    ]


def merge_listings(listings: DataFrame) -> DataFrame:
    """Merge unioned listings into one row per name and town, with row counts per site. See ``build_merged_rows``.

    One aggregation keeps each site's first row per key, so there is a single shuffle and no join.
    """
    keys = (
        with_merge_key(listings)
        .groupBy("merge_key")
        .agg(*first_row_aggregates(), *_count_rows_per_site())
    )
    return build_merged_rows(keys, *ROWS_PER_SITE)


def build_merged_rows(keys: DataFrame, *extra_cols: str) -> DataFrame:
    """Pick the highest-priority site's row from each key's ``first_row_aggregates``, passing ``extra_cols`` through.

    If the primary site's address is unusable, the first other site with a usable one supplies the address and
    profile URL, and becomes the row's ``source``.
    """
    needs_address = F.isnotnull(PRIMARY) & ~is_usable_address(
        f"{PRIMARY}.adresse_complete"
    )
    fallback_rows = (
        F.when(is_usable_address(f"{site}.adresse_complete"), F.col(site))
        for site in DONORS
    )
    resolved = keys.withColumns(
        {
            "best": F.coalesce(*SITES),
            "donor": F.when(needs_address, F.coalesce(*fallback_rows)),
        }
    )
    return (
        resolved.select("merge_key", "best.*", "donor", *extra_cols)
        .withColumns(
            {
                "adresse_complete": F.coalesce(
                    trim("donor.adresse_complete"), "adresse_complete"
                ),
                "profile_url": F.coalesce(
                    empty_to_null(trim("donor.profile_url")), "profile_url"
                ),
                "source": F.coalesce("donor.site", "site"),
            }
        )
        .withColumnsRenamed({"site": "origin", "row_id": "origin_row_id"})
        .select(*MERGED_COLUMNS, *extra_cols)
    )


def compute_upsert_rows(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the merged rows that ``arrived`` inserts or updates. Like ``stored``, they keep each site's first row."""
    existing = stored.select("merge_key", F.struct(*SITES).alias("known"))
    keys = (
        arrived.groupBy("merge_key")
        .agg(*first_row_aggregates())
        .join(existing, "merge_key", "left")
    )
    keys = keys.withColumns({site: F.least(site, f"known.{site}") for site in SITES})
    return build_merged_rows(
        keys.filter(~F.struct(*SITES).eqNullSafe(F.col("known"))), *SITES
    )


def _total(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def merge_total_aggregates() -> tuple[Column, ...]:
    """Return merge metric aggregates: rows read per site, addresses filled, new rows per secondary site, and total."""
    return (
        *(_total(name).alias(name) for name in ROWS_PER_SITE),
        F.count_if(F.col("source") != F.col("origin")).alias("addresses_filled"),
        *(
            F.count_if(F.col("origin") == site).alias(f"new_from_{site}")
            for site in DONORS
        ),
        F.count("*").alias("total"),
    )


def compute_merge_gains(listings: DataFrame) -> DataFrame:
    """Count the rows a merge would add or enrich, shuffling only counts and flags instead of full rows."""
    flagged = with_merge_key(listings).withColumn(
        "usable", is_usable_address("adresse_complete")
    )
    keys = flagged.groupBy("merge_key").agg(
        *_count_rows_per_site(),
        F.count_if(_is_from_site(PRIMARY) & ~F.col("usable")).alias("rows_in_need"),
        *(
            _first_value_for_site(site, "usable").alias(f"usable_{site}")
            for site in SITES
        ),
    )
    has_fallback_address = F.greatest(*(f"usable_{site}" for site in DONORS))
    origin = F.coalesce(
        *(F.when(F.col(name) > 0, site) for site, name in zip(SITES, ROWS_PER_SITE))
    )
    return keys.agg(
        *(_total(name).alias(name) for name in ROWS_PER_SITE),
        _total(F.when(has_fallback_address, F.col("rows_in_need"))).alias(
            "enriched_rows"
        ),
        F.count_if(has_fallback_address & ~F.col(f"usable_{PRIMARY}")).alias(
            "enriched_keys"
        ),
        *(F.count_if(origin == site).alias(f"new_from_{site}") for site in DONORS),
        F.count("*").alias("total"),
    )


def compute_site_overlap(listings: DataFrame) -> DataFrame:
    """Count practitioners by normalized town and the exact combination of sites that list them."""
    normalized = listings.select(
        "site",
        fold("nom_professionnel").alias("name_key"),
        fold("ville").alias("town_key"),
    )
    sites = F.concat_ws(
        "", *(F.when(F.bool_or(_is_from_site(site)), site) for site in SITES)
    )
    practitioners = normalized.groupBy("name_key", "town_key").agg(
        sites.alias("sites"), F.count("*").alias("n_rows")
    )
    return practitioners.groupBy("town_key", "sites").agg(
        F.count("*").alias("n_practitioners"), F.sum("n_rows").alias("n_rows")
    )
