"""Track job progress for monitoring and for resuming interrupted runs."""

import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from careatlas.sources.files import Files
from careatlas.sources.sinks import write_report

log = logging.getLogger(__name__)


def write_progress(
    spark: SparkSession,
    folder: str,
    *,
    current: int,
    total: int,
    doctors: int,
    done: bool,
    **extra_fields: Any,
) -> None:
    """Keep ``progress.json``: units of work finished and planned, and practitioners stored."""
    record = {
        "current": current,
        "total": total,
        "doctors": doctors,
        "done": done,
        **extra_fields,
    }
    write_report(spark, f"{folder}/progress.json", record)


class StageTracker:
    """Track the completed stages of a job's current run.

    An interrupted run resumes after its last completed stage. If the previous run finished,
    a new run starts from the first stage.
    """

    _FINISHED = "finished"

    def __init__(self, spark: SparkSession, folder: str, job: str):
        self._files = Files(spark, folder)
        root = f"{folder}/_runs/{job}"
        runs = self._files.names(root)
        interrupted = runs and not self._files.exists(
            f"{root}/{runs[-1]}/{self._FINISHED}"
        )
        self._run = f"{root}/{runs[-1]}" if interrupted else f"{root}/{len(runs):010d}"

    def has_finished(self, stage: str) -> bool:
        return self._files.exists(f"{self._run}/{stage}")

    def run(self, stage: str, action: Callable[[], object]) -> None:
        """Run ``action`` unless ``stage`` has already completed in this run."""
        if self.has_finished(stage):
            log.info("Stage '%s' is already finished", stage)
            return
        action()
        self._mark(stage)

    def finish(self) -> None:
        self._mark(self._FINISHED)

    def _mark(self, stage: str) -> None:
        self._files.write_json(f"{self._run}/{stage}", {"stage": stage})
