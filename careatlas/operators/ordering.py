"""Deduplication by key, ranking and row numbering that avoid sending all of a hot key's rows to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careatlas.sources.workspace import materialize

SortOrder = Sequence[Column | str]

_RANGE_BUCKET_BITS = 14


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_func, order_by: SortOrder
) -> DataFrame:
    selected_row = agg_func(
        F.struct(*(name for name in df.columns if name not in keys)),
        F.struct(*order_by),
    )
    return (
        df.groupBy(*keys).agg(selected_row.alias("_chosen")).select(*keys, "_chosen.*")
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row per key by ``order_by``. Partial aggregation shuffles only one row per key and task."""
    return _deduplicate_by_key(df, keys, F.min_by, order_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the last row per key by ``order_by``."""
    return _deduplicate_by_key(df, keys, F.max_by, order_by)


def rank(*order_by: Column | str, within: Sequence[str] = ()) -> Column:
    """Return the 1-based row number by ``order_by``.

    Use only on summary tables, where group sizes are bounded by the number of towns and specialties.
    """
    return F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))


def with_row_ids(df: DataFrame, order_by: SortOrder, start: int = 1) -> DataFrame:
    """Add a unique ``row_id`` that increases from ``start`` in sort order, with gaps between partitions.

    ``order_by`` must uniquely identify each row so that task retries produce the same ids.
    """
    return df.orderBy(*order_by).withColumn(
        "row_id", F.monotonically_increasing_id() + start
    )


def with_positions(
    df: DataFrame, order_by: SortOrder, within: Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's 0-based position within its group, for groups of any size.

    A global sort splits each group across range partitions. A row's position is its index within the group
    in its own partition plus the group's row count in all preceding partitions.
    """
    indexed = materialize(
        df.orderBy(*within, *order_by).withColumns(
            {"_run": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy(*within, "_run").agg(
        F.count("*").alias("_size"), F.min("_slot").alias("_first_slot")
    )
    rows_before = F.sum("_size").over(
        Window.partitionBy(*within).orderBy("_run")
    ) - F.col("_size")
    offsets = partition_stats.select(
        *within, "_run", (rows_before - F.col("_first_slot")).alias("_shift")
    )
    if not within:
        # There is only one offset per partition, but Spark estimates their size from the input and would shuffle it.
        offsets = F.broadcast(offsets)
    position = F.col("_slot") + F.col("_shift")
    return indexed.join(offsets, [*within, "_run"]).select(
        *df.columns, position.alias(output_col)
    )


def with_running_sum(
    df: DataFrame, value_col: str, order_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value_col``, ordered by the integer column ``order_col``.

    Rows are split into range buckets, and only the bucket totals are processed in a single task.
    """
    bucketed = df.withColumn("_span", F.shiftright(order_col, _RANGE_BUCKET_BITS))
    bucket_totals = bucketed.groupBy("_span").agg(F.sum(value_col).alias("_total"))
    offsets = bucket_totals.select(
        "_span",
        (F.sum("_total").over(Window.orderBy("_span")) - F.col("_total")).alias(
            "_before"
        ),
    )
    running_sum = F.col("_before") + F.sum(value_col).over(
        Window.partitionBy("_span").orderBy(order_col)
    )
    return bucketed.join(offsets, "_span").select(
        *df.columns, running_sum.alias(output_col)
    )
