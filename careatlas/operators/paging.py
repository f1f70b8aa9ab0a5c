"""Batch pagination of the filtered directory.

A page is a range of positions within a filter's matches, ordered by ``row_id``. A filter can match the entire
directory, so its matches cannot be numbered in a single task. Instead, ids are bucketed into ranges of roughly
equal size. Counting each filter's matches per range gives the range's starting offset, and only ranges within
the span of the requested pages are shuffled and numbered, each independently.
"""

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careatlas.functions import geo
from careatlas.functions.text import null_to_empty
from careatlas.operators.joins import skew_aware_join
from careatlas.sources.workspace import materialize

DEFAULT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 50_000

# A filter consists of a lowercase town and specialty. In either, '' is a wildcard.
FILTER_KEYS = ["town_filter", "specialty_filter"]
PAGE_KEYS = [*FILTER_KEYS, "page", "limit"]

_TASKS_PER_CORE = 2
_SAMPLED_IDS_PER_RANGE = 100
_RESPONSE_PREFIX_TEMPLATE = '{"request_id":%s,"total":%s,"page":%s,"limit":%s,"data":['


def parse_page_requests(requests: DataFrame) -> DataFrame:
    """Normalize each request's filters, apply pagination defaults and add a ``valid`` flag."""
    normalized = requests.select(
        "request_id",
        F.lower(null_to_empty("ville")).alias("town_filter"),
        F.lower(null_to_empty("specialite")).alias("specialty_filter"),
        F.coalesce("page_no", F.lit(1)).alias("page"),
        F.coalesce("page_size", F.lit(DEFAULT_PAGE_SIZE)).alias("limit"),
    )
    return normalized.withColumn(
        "valid", (F.col("page") >= 1) & F.col("limit").between(1, MAX_PAGE_SIZE)
    )


def _page_start_position() -> Column:
    return (F.col("page").cast("bigint") - 1) * F.col("limit") + 1


def _page_end_position() -> Column:
    return F.least(F.col("page").cast("bigint") * F.col("limit"), "total")


def _with_id_range(directory: DataFrame) -> DataFrame:
    """Add an ``id_range`` bucket. Boundaries come from a sample of the ids and affect only load balancing."""
    n_ranges = _TASKS_PER_CORE * directory.sparkSession.sparkContext.defaultParallelism
    sampled = directory.sample(
        min(1.0, _SAMPLED_IDS_PER_RANGE * n_ranges / max(directory.count(), 1))
    )
    quantiles = sampled.approxQuantile(
        "row_id", [i / n_ranges for i in range(1, n_ranges)], 0.25 / n_ranges
    )
    splits = [float("-inf"), *sorted(set(quantiles) or {0.0}), float("inf")]
    return Bucketizer(splits=splits, inputCol="row_id", outputCol="id_range").transform(
        directory
    )


def _explode_by_filter(df: DataFrame) -> DataFrame:
    """Explode each row into one row per matching filter."""
    for filter_key, column in zip(FILTER_KEYS, ("ville", "specialite_clean")):
        df = df.withColumn(
            filter_key, F.explode(F.array_distinct(F.array(F.lit(""), F.lower(column))))
        )
    return df


def _compute_range_offsets(bucketed: DataFrame, pages: DataFrame) -> DataFrame:
    """For each requested filter and id range, count the matches in preceding ranges and the filter's ``total``."""
    match_counts = (
        _explode_by_filter(
            bucketed.groupBy("ville", "specialite_clean", "id_range").count()
        )
        .join(pages.select(*FILTER_KEYS).distinct(), FILTER_KEYS, "left_semi")
        .groupBy(*FILTER_KEYS, "id_range")
        .agg(F.sum("count").alias("size"))
    )
    filter_window = Window.partitionBy(*FILTER_KEYS)
    offset = F.sum("size").over(filter_window.orderBy("id_range")) - F.col("size")
    return match_counts.withColumns(
        {"offset": offset, "total": F.sum("size").over(filter_window)}
    )


def compute_page_contents(
    directory: DataFrame, pages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ``total`` for each requested filter with matches, and the ``row_id`` values on each distinct page."""
    bucketed = _with_id_range(directory.select("row_id", "ville", "specialite_clean"))
    offsets = materialize(_compute_range_offsets(bucketed, pages))
    totals = offsets.filter(F.col("offset") == 0).select(*FILTER_KEYS, "total")

    page_bounds = materialize(
        skew_aware_join(
            pages.select(*PAGE_KEYS).distinct(),
            totals,
            FILTER_KEYS,
            spread_by="page",
            how="inner",
        )
        .withColumns({"first": _page_start_position(), "last": _page_end_position()})
        .filter(F.col("first") <= F.col("last"))
    )
    filter_bounds = page_bounds.groupBy(*FILTER_KEYS).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    overlapping_ranges = (
        offsets.join(filter_bounds, FILTER_KEYS)
        .filter(
            (F.col("offset") < F.col("last"))
            & (F.col("offset") + F.col("size") >= F.col("first"))
        )
        .select(*FILTER_KEYS, "id_range", "offset")
    )
    range_window = Window.partitionBy(*FILTER_KEYS, "id_range").orderBy("row_id")
    matches = skew_aware_join(
        _explode_by_filter(bucketed),
        overlapping_ranges,
        [*FILTER_KEYS, "id_range"],
        spread_by="row_id",
        how="inner",
    )
    numbered = matches.select(
        *FILTER_KEYS,
        "row_id",
        (F.col("offset") + F.row_number().over(range_window)).alias("position"),
    )
    requested_positions = page_bounds.select(
        *PAGE_KEYS, F.explode(F.sequence("first", "last")).alias("position")
    )
    # Spark can't estimate the size of the exploded positions, so force a sort-merge join to prevent a broadcast.
    return totals, requested_positions.hint("merge").join(
        numbered, [*FILTER_KEYS, "position"]
    ).select(*PAGE_KEYS, "row_id")


def _row_to_json(directory: DataFrame) -> Column:
    """Serialize a directory row to JSON with ``''`` for missing values. Casting to variant keeps numbers numeric."""

    def to_json_value(name: str, data_type: str) -> Column:
        if data_type == "double":
            return F.coalesce(
                geo.known(name).cast("variant"), F.lit("").cast("variant")
            )
        return null_to_empty(name) if data_type == "string" else F.col(name)

    return F.to_json(
        F.struct(
            *(
                to_json_value(name, data_type).alias(name)
                for name, data_type in directory.dtypes
            )
        )
    )


def build_page_responses(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Return each request's ``total`` match count, ``row_ids`` and JSON ``response`` containing the full rows.

    All three are null unless the request is ``valid``. Each distinct page is built once and reused across requests.
    """
    parsed_requests = parse_page_requests(requests)
    totals, page_row_ids = compute_page_contents(
        directory, parsed_requests.filter("valid")
    )
    pages = (
        skew_aware_join(
            directory, page_row_ids, ["row_id"], spread_by="row_id", how="inner"
        )
        .select(
            *PAGE_KEYS,
            F.struct("row_id", _row_to_json(directory).alias("json")).alias("row"),
        )
        .groupBy(*PAGE_KEYS)
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .select(
            *PAGE_KEYS,
            F.col("rows.row_id").alias("row_ids"),
            F.array_join("rows.json", ",").alias("data"),
        )
    )
    # Responses are much larger than requests, so repartition even a small request table across all cores.
    n_partitions = (
        _TASKS_PER_CORE * directory.sparkSession.sparkContext.defaultParallelism
    )
    with_totals = skew_aware_join(
        parsed_requests.repartition(n_partitions, "request_id"),
        totals,
        FILTER_KEYS,
        spread_by="request_id",
    )
    page_row_count = F.greatest(
        _page_end_position() - _page_start_position() + 1, F.lit(1)
    )
    with_pages = skew_aware_join(
        with_totals.fillna({"total": 0}),
        materialize(pages),
        PAGE_KEYS,
        spread_by="request_id",
        weight=page_row_count,
    )
    response_prefix = F.format_string(
        _RESPONSE_PREFIX_TEMPLATE, "request_id", "total", "page", "limit"
    )
    is_valid = F.col("valid")
    return with_pages.select(
        "request_id",
        is_valid,
        F.when(is_valid, F.col("total")).alias("total"),
        F.when(is_valid, F.coalesce("row_ids", F.array())).alias("row_ids"),
        F.when(
            is_valid, F.concat(response_prefix, null_to_empty("data"), F.lit("]}"))
        ).alias("response"),
    )
