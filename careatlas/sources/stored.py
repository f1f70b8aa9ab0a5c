"""Parquet tables with atomic commits, so that an interrupted job never leaves a partial write visible.

Each change is written to a new folder and becomes visible once its marker exists under ``_commits``. Files are
immutable, and committed data is deleted only if the writer opts in, so writes don't affect concurrent readers. A table
supports only one writer at a time.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careatlas.sources.files import Files

MARKERS = "_commits"

# Number of live commits at which a table's small commits are compacted.
COMPACT_AFTER = 20


class Commit(NamedTuple):
    """A commit log entry, which supersedes all earlier commits numbered ``since`` or higher."""

    number: int
    kind: str
    since: int
    tag: str
    folder: str


class TableStats(NamedTuple):
    rows: int
    last_row_id: int | None


def _stats_aggregates(rows: DataFrame) -> tuple[Column, Column]:
    row_id = F.col("row_id") if "row_id" in rows.columns else F.lit(None).cast("bigint")
    return F.count("*").alias("rows"), F.max(row_id).alias("last_row_id")


class CommitLog:
    """The ``commits`` under ``path``, oldest first: a snapshot taken on opening, plus this instance's own commits."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self.files = Files(spark, path)
        self.commits = [
            self._parse(name) for name in self.files.names(f"{path}/{MARKERS}")
        ]

    def draft(
        self, kind: str = "full", tag: str = "", since: int | None = None
    ) -> Commit:
        """Return the next commit, without writing its folder or marker."""
        since_suffix = "" if since is None else f".{since}"
        return self._parse(
            f"{len(self.commits):010d}-{kind}{since_suffix}-{uuid4().hex[:8]}-{tag}".rstrip(
                "-"
            )
        )

    def finish(self, commit: Commit) -> None:
        name = commit.folder.rpartition("/")[2]
        self.files.write_json(f"{self._path}/{MARKERS}/{name}", {"folder": name})
        self.commits.append(commit)

    @contextmanager
    def new(self) -> Iterator[str]:
        """Yield a new folder to write to, and commit it as a full overwrite if the block succeeds."""
        commit = self.draft()
        yield commit.folder
        self.finish(commit)

    def live(self) -> list[Commit]:
        """Return the commits that have not been superseded."""
        live_commits: list[Commit] = []
        for commit in self.commits:
            live_commits = [
                *(earlier for earlier in live_commits if earlier.number < commit.since),
                commit,
            ]
        return live_commits

    def _parse(self, name: str) -> Commit:
        number, operation, _, *tag = name.split("-", 3)
        kind, _, since = operation.partition(".")
        start_number = 0 if kind == "full" else int(since or number)
        return Commit(
            int(number), kind, start_number, "".join(tag), f"{self._path}/{name}"
        )


class StoredTable:
    """A table that supports full overwrites and, between them, either appends or upserts by ``keys``.

    Writes with a ``tag`` are idempotent: repeating one, as a replayed micro-batch does, is a no-op. Empty appends and
    upserts to an existing table are not committed. With ``expire``, folders written by this instance are deleted once
    they are superseded; a reader that opened the table before then may fail.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None,
        keys: Sequence[str] = (),
        expire: bool = False,
    ):
        self._spark, self.path = spark, path
        self._log = CommitLog(spark, path)
        self._schema = schema
        self._keys = list(keys)
        self._expire = expire
        self._written: set[Commit] = set()
        self._extents: dict[Commit, TableStats] = {}

    def exists(self) -> bool:
        return bool(self._log.commits)

    def has_applied(self, tag: str) -> bool:
        return any(commit.tag == tag for commit in self._log.commits)

    def read(self) -> DataFrame:
        """Return the snapshot taken when the table was opened, plus the changes made through this instance."""
        return self._combined(self._log.live())

    def extent(self) -> TableStats:
        """Return the row count and maximum ``row_id`` of an append-only table. Statistics are cached per commit."""
        commit_stats = [self._measured(commit) for commit in self._log.live()]
        row_ids = (
            stats.last_row_id for stats in commit_stats if stats.last_row_id is not None
        )
        return TableStats(
            sum(stats.rows for stats in commit_stats), max(row_ids, default=None)
        )

    def count(self) -> int:
        """Return the row count, using the per-commit statistics unless the table has upserts."""
        has_upserts = any(commit.kind == "upsert" for commit in self._log.live())
        return self.read().count() if has_upserts else self.extent().rows

    def replace(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored."""
        return self._change(rows, "full", tag)

    def append(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Append ``rows`` and return them as stored."""
        return self._change(rows, "append" if self.exists() else "full", tag)

    def upsert(
        self, rows: DataFrame, tag: str = "", most_keys: int | None = None
    ) -> None:
        """Upsert ``rows``, which must be unique by key. Only these rows are written.

        ``most_keys`` is an upper bound on their count. It lets a table that sorts on write avoid computing them twice.
        """
        self._change(rows, "upsert" if self.exists() else "full", tag, most_keys)

    def _change(
        self, rows: DataFrame, kind: str, tag: str, most_keys: int | None = None
    ) -> DataFrame:
        if applied_commits := [
            commit for commit in self._log.commits if tag and commit.tag == tag
        ]:
            return self._scan(applied_commits)
        # Compact before writing, so that the latest commit, which may be replayed, always has its own folder.
        if kind != "full" and len(self._log.live()) >= COMPACT_AFTER:
            self._compact()
        commit = self._log.draft(kind, tag)
        self._write(rows, commit, most_keys)
        if kind != "full" and not self._measured(commit).rows:
            self._log.files.remove(commit.folder)
            return self._spark.createDataFrame([], self._schema or rows.schema).limit(0)
        self._finish(commit)
        if self._expire:
            for superseded in self._written - set(self._log.live()):
                self._log.files.remove(superseded.folder)
                self._written.remove(superseded)
        return self._scan([commit])

    def _compact(self) -> None:
        """Merge the latest commits, stopping at a much larger one, so that each row is rewritten O(log n) times."""
        remaining = self._log.live()
        to_merge = remaining[-2:]
        remaining = remaining[:-2]
        while remaining and self._measured(remaining[-1]).rows <= 2 * sum(
            self._measured(commit).rows for commit in to_merge
        ):
            to_merge.insert(0, remaining.pop())
        self._merge(to_merge)

    def _merge(self, latest_commits: Sequence[Commit]) -> None:
        commit = self._log.draft(latest_commits[0].kind, since=latest_commits[0].since)
        self._write(self._combined(latest_commits), commit)
        self._finish(commit)

    def _write(
        self, rows: DataFrame, commit: Commit, most_keys: int | None = None
    ) -> None:
        self._write_measured(rows, commit)

    def _write_measured(self, rows: DataFrame, commit: Commit, **options: int) -> None:
        """Write ``rows`` and collect the commit's statistics in the same pass, to avoid reading them back."""
        observation = Observation()
        rows.observe(observation, *_stats_aggregates(rows)).write.options(
            **options
        ).parquet(commit.folder)
        self._extents[commit] = TableStats(**observation.get)

    def _finish(self, commit: Commit) -> None:
        self._log.finish(commit)
        self._written.add(commit)

    def _measured(self, commit: Commit) -> TableStats:
        if commit not in self._extents:
            df = self._scan([commit])
            self._extents[commit] = TableStats(*df.agg(*_stats_aggregates(df)).first())
        return self._extents[commit]

    def _combined(self, commits: Sequence[Commit]) -> DataFrame:
        base_df = self._scan([commit for commit in commits if commit.kind != "upsert"])
        upsert_commits = [commit for commit in commits if commit.kind == "upsert"]
        if not upsert_commits:
            return base_df
        upsert_dfs = (
            self._scan([commit]).withColumn("_commit", F.lit(commit.number))
            for commit in upsert_commits
        )
        changes_df = reduce(DataFrame.unionByName, upsert_dfs)
        latest_row = F.max_by(F.struct(*base_df.columns), "_commit").alias("newest")
        latest_df = changes_df.groupBy(*self._keys).agg(latest_row).select("newest.*")
        return latest_df.unionByName(
            base_df.join(changes_df.select(*self._keys), self._keys, "left_anti")
        )

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            return self._spark.createDataFrame([], self._schema).limit(0)
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        return reader.parquet(*(commit.folder for commit in commits))
