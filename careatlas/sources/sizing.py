"""Table size statistics, and helpers for broadcast and repartitioning decisions."""

from pyspark.sql import DataFrame

SPREAD_PARTITIONS_KEY = "spark.careatlas.spreadPartitions"


def size_in_bytes(df: DataFrame) -> int:
    """Return the total file size for a table scan, or the optimizer's size estimate for any other plan."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_stored(df: DataFrame) -> bool:
    """Return whether ``df`` is a plain table scan, whose size is measured rather than estimated."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return (plan.child() if plan.nodeName() == "Project" else plan).children().isEmpty()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return size_in_bytes(df) <= threshold


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` before expensive per-row work, if ``spark.careatlas.spreadPartitions`` sets a partition count.

    This helps when a table is a single file that one task would read. It shuffles full rows, so it is off by default.
    """
    num_partitions = df.sparkSession.conf.get(SPREAD_PARTITIONS_KEY, None)
    return df.repartition(int(num_partitions)) if num_partitions else df
