"""Run streaming queries that write to stored tables through ``foreachBatch``."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.sources.keyed import KeyedTable
from careatlas.sources.stored import StoredTable
from careatlas.sources.workspace import (
    is_local,
    materialize_with_metrics,
    scratch_scope,
)
from careatlas.streaming.metrics import MetricsLog

_STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# The number of state partitions is fixed when a stream first starts, and every batch commits each partition.
SMALL_STATE_SETTINGS = {_STATE_PARTITIONS_KEY: "4"}

# Keep per-key state on disk in RocksDB and checkpoint only the changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# State with a TTL would otherwise trigger no-data micro-batches indefinitely, so the stream would never catch up.
_SKIP_EMPTY_BATCHES_SETTINGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}

_POLL_SECONDS = 0.2

_stream_start_lock = Lock()


@dataclass(frozen=True)
class Trigger:
    """Run options for a streaming query.

    ``files_per_batch`` limits the input files per micro-batch. If ``every`` is set to an interval such as
    ``"1 minute"``, the query runs until it is stopped instead of terminating once all available input is processed.
    If ``expire`` is set, directories that the job wrote to its tables are deleted as soon as they are superseded.

    Upsert streams cache updated keys for ``remember_seconds`` to drop duplicates early. 0 disables this state, which
    suits backfills. It must stay either enabled or disabled across all runs for the same output.
    """

    files_per_batch: int | None = None
    every: str | None = None
    expire: bool = False
    remember_seconds: float = 3600


@contextmanager
def _state_settings(spark: SparkSession, mode: str) -> Iterator[None]:
    """Temporarily set state store config while a query starts and clones the session.

    Values already set on the session take precedence over the large-state defaults.
    """
    with _stream_start_lock:
        settings = SMALL_STATE_SETTINGS if mode == "complete" else {}
        if mode == "update":
            local_settings = (
                {_STATE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)}
                if is_local(spark)
                else {}
            )
            defaults = {**LARGE_STATE_SETTINGS, **local_settings}
            settings = {
                key: value
                for key, value in defaults.items()
                if spark.conf.get(key, None) is None
            }
            settings |= _SKIP_EMPTY_BATCHES_SETTINGS
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    path: str,
    trigger: Trigger,
    mode: str = "append",
) -> None:
    """Call ``write_batch`` on each micro-batch, with a tag that stored tables use to detect replays.

    The checkpoint and batch metrics are stored under ``path``, the stream's main table, so they are moved or dropped
    with it. Evaluating a batch updates state and metrics, so ``write_batch`` must evaluate it exactly once.
    """
    spark = stream.sparkSession
    metrics = MetricsLog(spark, path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            write_batch(batch_df, f"batch{batch_id}")
        metrics.note_stored(batch_id)

    trigger_options = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger_options)
    )
    with _state_settings(spark, mode):
        query = writer.start(checkpointLocation=f"{path}/_checkpoint")
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            metrics.catch_up(query)
    finally:
        query.stop()
        metrics.catch_up(query)


def run_aggregate_stream(
    aggregate_df: DataFrame, path: str, trigger: Trigger
) -> DataFrame:
    """Overwrite the table at ``path`` with a small streaming aggregate on each micro-batch, and return the table."""
    table = StoredTable(
        aggregate_df.sparkSession, path, aggregate_df.schema, expire=trigger.expire
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        if table.has_applied(tag):
            batch_df.write.format("noop").mode("append").save()
        else:
            table.replace(batch_df, tag)

    run_stream(aggregate_df, write_batch, path, trigger, "complete")
    return table.read()


def run_upsert_stream(
    stream: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    table: KeyedTable,
    trigger: Trigger,
) -> DataFrame:
    """Upsert each micro-batch into ``table``, keeping one row per key, and return the table.

    ``merge_fn`` takes the micro-batch and the stored rows with matching keys, and returns the rows to upsert.
    """

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        incoming_df, n_incoming = materialize_with_metrics(batch_df, F.count("*"))
        if not table.has_applied(tag):
            table.upsert(
                merge_fn(incoming_df, table.matching(incoming_df)),
                tag,
                most_keys=n_incoming,
            )

    run_stream(stream, write_batch, table.path, trigger, "update")
    return table.read()
