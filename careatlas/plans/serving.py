"""Jobs that build and query practitioner lookup stores optimized for filtering by town or specialty."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.operators.joins import skew_aware_join
from careatlas.operators.paging import FILTER_KEYS, parse_page_requests
from careatlas.session import run_concurrently
from careatlas.sources.lookup_store import (
    BY_SPECIALTY,
    BY_TOWN,
    TARGET_ROWS_PER_FILE,
    KEYS,
    LookupStore,
)
from careatlas.sources.tables import (
    CatalogLike,
    require_table_path,
    read_requests,
    read_table,
)
from careatlas.sources.workspace import resolve_output_folder

__all__ = [
    "build_lookup_store",
    "look_up_town",
    "route_lookup_requests",
    "look_up_specialty",
]

STORES = {"lookup_store": BY_TOWN, "specialty_store": BY_SPECIALTY}


def build_lookup_store(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    file_rows: int = TARGET_ROWS_PER_FILE,
) -> DataFrame:
    """Write the practitioners in a layout that minimizes the data scanned per town, and return each town's read cost.

    Overwrites ``lookup_store``, with at most roughly ``file_rows`` rows per file.
    """
    practitioners = read_table(spark, data, "practitioners", as_stored=True)
    return LookupStore.write(
        practitioners, f"{resolve_output_folder(spark, output)}/lookup_store", file_rows
    ).towns()


def look_up_town(
    spark: SparkSession, data: CatalogLike, *, town: str, specialty: str | None = None
) -> DataFrame:
    """Look up practitioners by town and optional specialty (case-insensitive), reading only ``lookup_store``."""
    return LookupStore.open(
        spark, require_table_path(spark, data, "lookup_store")
    ).request(town, specialty)


def route_lookup_requests(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    file_rows: int = TARGET_ROWS_PER_FILE,
) -> DataFrame:
    """Build the town and specialty stores and route each list request to the one with the lower read cost.

    Returns each request's ``total`` match count, selected ``store``, and number of files and rows read, all computed
    from the store indexes. Requests with no matches have zero cost and a null store. Overwrites ``lookup_store`` and
    ``specialty_store``.
    """
    output_folder = resolve_output_folder(spark, output)
    practitioners = read_table(spark, data, "practitioners", as_stored=True)
    requests = (
        parse_page_requests(read_requests(spark, data, "list"))
        .select("request_id", *FILTER_KEYS)
        .toDF("request_id", *KEYS)
    )

    def write_store_and_get_costs(store_name: str) -> DataFrame:
        store = LookupStore.write(
            practitioners,
            f"{output_folder}/{store_name}",
            file_rows,
            STORES[store_name],
        )
        return store.filters().withColumn("store", F.lit(store_name))

    read_costs = reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(write_store_and_get_costs, name) for name in STORES)
        ),
    )
    min_costs = read_costs.groupBy(*KEYS, "total").agg(
        F.min(F.struct("rows_read", "files_read", "store")).alias("offer")
    )
    routed = skew_aware_join(requests, min_costs, list(KEYS), spread_by="request_id")
    return routed.select(
        "request_id", "total", "offer.store", "offer.files_read", "offer.rows_read"
    ).fillna(0)


def look_up_specialty(
    spark: SparkSession, data: CatalogLike, *, specialty: str, town: str | None = None
) -> DataFrame:
    """Look up practitioners by specialty and optional town (case-insensitive), reading only ``specialty_store``."""
    return LookupStore.open(
        spark, require_table_path(spark, data, "specialty_store")
    ).request(town or None, specialty)
