"""Per-micro-batch metrics, collected from streaming query progress events and persisted as JSON."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from careatlas.sources.files import Files

METRICS_SCHEMA = """batch_id bigint, started_at timestamp, duration_ms bigint, input_rows bigint, state_rows bigint,
    figures map<string, bigint>"""

_METRICS_FOLDER = "_metrics/batches"
_OBSERVATION_NAME = "figures"


def observe_metrics(stream: DataFrame, **figures: Column) -> DataFrame:
    """Attach named aggregates that are computed for each micro-batch and reported in its progress event."""
    return stream.observe(
        _OBSERVATION_NAME, *(metric.alias(name) for name, metric in figures.items())
    )


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per micro-batch across all runs of the stream whose main table is at ``path``.

    Observed metrics are in the ``figures`` column. If the application was killed after a batch finished but before its
    progress event was recorded, only ``batch_id`` is populated for that batch.
    """
    if not Files(spark, path).exists(f"{path}/{_METRICS_FOLDER}"):
        return spark.createDataFrame([], METRICS_SCHEMA).limit(0)
    return spark.read.json(f"{path}/{_METRICS_FOLDER}", METRICS_SCHEMA, multiLine=True)


class MetricsLog:
    """Writes one metrics file per micro-batch, named by batch ID so that replays are idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self._files = Files(spark, path)
        self._folder = f"{path}/{_METRICS_FOLDER}"
        self._last_stored = self._last_recorded = -1

    def note_stored(self, batch_id: int) -> None:
        """Write a placeholder row before Spark commits the batch, since committed batches are never replayed."""
        self._write(batch_id)
        self._last_stored = batch_id

    def catch_up(self, query: StreamingQuery) -> None:
        """Record the metrics of the batches that have completed since the last call."""
        if self._last_recorded >= self._last_stored or not (
            last_progress := query.lastProgress
        ):
            return
        for progress in (
            [last_progress]
            if last_progress.batchId <= self._last_recorded + 1
            else query.recentProgress
        ):
            # Skip progress events from an idle stream, which carry the ID of the next batch.
            if (
                progress.batchId > self._last_recorded
                and "addBatch" in progress.durationMs
            ):
                observed = progress.observedMetrics.get(_OBSERVATION_NAME)
                self._write(
                    progress.batchId,
                    started_at=progress.timestamp,
                    duration_ms=progress.batchDuration,
                    input_rows=progress.numInputRows,
                    state_rows=sum(
                        operator.numRowsTotal for operator in progress.stateOperators
                    ),
                    figures={
                        name: value or 0
                        for name, value in (
                            observed.asDict() if observed else {}
                        ).items()
                    },
                )
                self._last_recorded = progress.batchId

    def _write(self, batch_id: int, **record) -> None:
        self._files.write_json(
            f"{self._folder}/{batch_id:010d}.json", {"batch_id": batch_id, **record}
        )
