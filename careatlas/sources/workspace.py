"""Intermediate tables and default output folders, stored in the cluster's shared checkpoint directory."""

import logging
import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from importlib import resources
from importlib.resources.abc import Traversable
from io import BytesIO
from threading import Lock
from typing import Any
from uuid import uuid4
from zipfile import ZipFile

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from careatlas.sources.files import Files

log = logging.getLogger(__name__)

_LIBRARY_ARCHIVE = "careatlas-library.zip"

_ship_library_lock = Lock()
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="careatlas-"))
    return sc.getCheckpointDir()


def _new_folder(spark: SparkSession, purpose: str) -> str:
    return f"{get_shared_folder(spark)}/careatlas/{purpose}-{uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return a job's output folder: ``output`` if given, otherwise a new folder in shared storage."""
    folder = str(output).rstrip("/") if output else _new_folder(spark, "output")
    log.info("Writing under %s", folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table in shared storage and read it back, so they are computed only once.

    The table survives executor loss, truncates the lineage, and has accurate size statistics for join
    planning. It is deleted when the application, or an enclosing ``scratch_scope``, exits.
    """
    spark = rows.sparkSession
    folder = _new_folder(spark, "scratch")
    rows.write.parquet(folder)
    _schedule_cleanup(spark, folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, *figures: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Like ``materialize``, but also return the values of the ``figures`` aggregates, observed during the write."""
    observation = Observation()
    metrics = {f"figure_{index}": metric for index, metric in enumerate(figures)}
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, *map(observation.get.get, metrics)


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Like ``materialize``, but bucketed by ``key``, so that a join on that key doesn't shuffle the table.

    Each task writes one file per bucket it has rows for, so this works best when each partition has few distinct keys.
    """
    spark = rows.sparkSession
    folder = _new_folder(spark, "scratch")
    table_name = f"careatlas_scratch_{uuid4().hex}"
    num_buckets = min(
        shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    rows.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, format="parquet", path=folder
    )
    _schedule_cleanup(spark, folder)
    bucketed_df = spark.table(table_name)
    # The table is external, so dropping it keeps the files, and the plan above has already resolved the bucket spec.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors once per application, so that it doesn't have to be installed there."""
    with _ship_library_lock:
        if any(
            path.endswith(f"/{_LIBRARY_ARCHIVE}")
            for path in spark.sparkContext.listFiles
        ):
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w") as archive:
            for name, source in _iter_module_sources(
                resources.files("careatlas"), "careatlas"
            ):
                archive.writestr(name, source)
        folder = _new_folder(spark, "library")
        files = Files(spark, folder)
        files.write_bytes(f"{folder}/{_LIBRARY_ARCHIVE}", buffer.getvalue())
        files.remove_at_exit(folder)
        spark.sparkContext.addPyFile(files.uri(f"{folder}/{_LIBRARY_ARCHIVE}"))


def _iter_module_sources(
    package: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _schedule_cleanup(spark: SparkSession, folder: str) -> None:
    scope = _scoped_folders.get()
    if scope is None:
        Files(spark, folder).remove_at_exit(folder)
    else:
        scope.append(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this block on exit, so that they don't accumulate in long-running jobs."""
    folders: list[str] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            Files(spark, folder).remove(folder)
