"""Exactly-once counting, backed by stored tables to avoid unbounded streaming state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.sources.keyed import KeyedTable
from careatlas.sources.stored import StoredTable


def insert_unseen_rows(table: KeyedTable, batch_df: DataFrame, tag: str) -> DataFrame:
    """Append a materialized batch's distinct rows whose keys aren't in ``table``, and return them, even on replay."""
    return table.append(table.unseen(batch_df).select(*table.columns).distinct(), tag)


def add_to_totals(
    totals_table: StoredTable, deltas_df: DataFrame, keys: Sequence[str], tag: str
) -> None:
    """Add ``deltas_df``, which may have several rows per key, to the table's non-key columns, once per ``tag``."""
    current_df = totals_table.read()
    sums = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in current_df.columns
        if name not in keys
    )
    totals_table.replace(
        current_df.unionByName(deltas_df).groupBy(*keys).agg(*sums), tag
    )
