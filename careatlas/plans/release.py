"""Publishing, reading and verifying pseudonymized and anonymized releases of the directory."""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from careatlas.operators import anonymity, release
from careatlas.session import run_concurrently
from careatlas.sources.sinks import write_json, write_table
from careatlas.sources.stored import CommitLog
from careatlas.sources.tables import CatalogLike, MissingInputError, read_table
from careatlas.sources.workspace import resolve_output_folder

__all__ = ["publish_release", "anonymous_release", "reidentification_risk"]

DEFAULT_VERSION = "v1.0-anonymized"


def _open_commit_log(spark: SparkSession, folder: str, version: str) -> CommitLog:
    if not re.fullmatch(r"[A-Za-z0-9][\w.+-]*", version):
        raise ValueError(
            f"A version is named with letters, digits, dots and hyphens, not {version!r}"
        )
    return CommitLog(spark, f"{folder}/{version}")


def publish_release(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Publish the clean, analytics and modeling tables without names or profile URLs, and return their manifest.

    The tables and manifest are committed atomically under ``version``, replacing any earlier release of that
    version. Other versions are unaffected.
    """
    commit_log = _open_commit_log(spark, resolve_output_folder(spark, output), version)
    tables = release.build_release_tables(read_table(spark, data, "practitioners"))
    with commit_log.new() as folder:
        write_tasks = (
            partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
        )
        written = dict(zip(tables, run_concurrently(spark, *write_tasks)))
        return write_table(release.manifest(written, version), f"{folder}/manifest")


def anonymous_release(
    spark: SparkSession,
    data: CatalogLike,
    output: str | None = None,
    *,
    smallest_group: int = anonymity.MIN_GROUP_SIZE,
) -> DataFrame:
    """Publish a k-anonymous table of specialties and locations, and return each row's generalization level.

    Coordinates, district and town are dropped in that order until at least ``smallest_group`` practitioners share the
    same values; otherwise the row is suppressed. Overwrites ``anonymous.parquet``, which contains no ids, and
    ``detail_lost.json``. The returned rows include the directory's ids and must not be published.
    """
    folder = resolve_output_folder(spark, output)
    generalized = anonymity.generalize_rows(
        read_table(spark, data, "practitioners"), smallest_group
    )
    run_concurrently(
        spark,
        lambda: write_table(
            anonymity.select_published_rows(generalized), f"{folder}/anonymous.parquet"
        ),
        lambda: write_json(
            anonymity.detail_lost(generalized), f"{folder}/detail_lost.json"
        ),
    )
    return generalized


def reidentification_risk(
    spark: SparkSession,
    data: CatalogLike,
    *,
    known: Sequence[str] = (),
    smallest_group: int = anonymity.MIN_GROUP_SIZE,
) -> DataFrame:
    """Count the rows of a pseudonymized release that an attacker could re-identify, to help decide what to publish.

    Returns one row per set of quasi-identifiers: specialty and town alone, and combined with the district, the
    address or the coordinates. If ``known`` is given, returns a single row for those columns.
    """
    scenarios = {", ".join(known): known} if known else anonymity.QUASI_IDENTIFIERS
    return anonymity.compute_reidentification_risk(
        read_table(spark, data, "practitioners"), scenarios, smallest_group
    )


def read_release(
    spark: SparkSession, folder: str, table: str, version: str = DEFAULT_VERSION
) -> DataFrame:
    """Read the ``clean``, ``analytics``, ``modeling`` or ``manifest`` table of a published version."""
    commits = _open_commit_log(spark, folder, version).commits
    if not commits:
        raise MissingInputError(f"Version {version} has not been published in {folder}")
    return spark.read.parquet(f"{commits[-1].folder}/{table}")


def verify_release(
    spark: SparkSession, folder: str, version: str = DEFAULT_VERSION
) -> list[str]:
    """Return the names of the version's tables that no longer match its manifest."""
    tables = {
        name: read_release(spark, folder, name, version)
        for name in release.RELEASE_TABLES
    }
    mismatches = release.manifest(tables, version).subtract(
        read_release(spark, folder, "manifest", version)
    )
    return sorted(row.table_name for row in mismatches.collect())
