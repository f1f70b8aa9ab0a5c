"""Stored tables with a Bloom filter index, so key lookup cost scales with batch size rather than table size.

Each commit is sorted by key hash and split into part files of bounded size. A sidecar index holds one Bloom filter per
part file and hash bucket (``cell``), partitioned into shards of adjacent buckets (``shelf``). A lookup reads the shards
its keys hash to, joins the keys to their buckets' filters, and scans only the part files whose filter matches a key.
Per commit, a new key therefore reads at most one shard, and an existing key also reads one part file.
"""

from collections import defaultdict
from functools import cached_property, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.operators.ordering import last_per_key
from careatlas.sources.stored import Commit, StoredTable
from careatlas.sources.workspace import shuffle_partitions

PART_ROWS = 250_000

# Each Bloom filter is a Spark bitmap. These key and probe counts give a false positive rate of about 1 in 2,000.
FILTER_BITS = 32_768
KEYS_PER_FILTER = 2_048
PROBES = 8

# Each index shard holds 2**SHELF_BITS hash buckets, or about 256 KB.
SHELF_BITS = 6

_FILTERS = "_index/filters"
_LAYOUT = "_index/layout.json"


class _BloomIndex(NamedTuple):
    cell_bits: int
    filters: DataFrame


class KeyedTable(StoredTable):
    """A ``StoredTable`` with a schema and an index on ``keys``. It remains readable as a plain stored table.

    Unindexed commits from other writers are rewritten with an index once, before the first lookup.
    """

    @property
    def columns(self) -> list[str]:
        return list(self._types)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose keys occur in ``keys_df``, which must be stored or materialized."""
        paths_by_commit = self._parts_that_may_hold(keys_df)
        if not paths_by_commit:
            return self._scan([])
        reader = self._spark.read.schema(self._schema)
        scans = (
            reader.parquet(*paths).withColumn("_commit", F.lit(commit.number))
            for commit, paths in paths_by_commit.items()
        )
        matched_df = reduce(DataFrame.union, scans).join(
            keys_df.select(*self._keys), self._keys, "left_semi"
        )
        if len(paths_by_commit) > 1 and any(
            commit.kind == "upsert" for commit in paths_by_commit
        ):
            matched_df = last_per_key(matched_df, self._keys, ["_commit"])
        return matched_df.select(*self.columns)

    def unseen(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows of ``batch_df`` whose keys are not in the table. ``batch_df`` must be materialized."""
        return batch_df.join(
            self.matching(batch_df).select(*self._keys).distinct(),
            self._keys,
            "left_anti",
        )

    @cached_property
    def _types(self) -> dict[str, str]:
        return dict(self._scan([]).dtypes)

    @cached_property
    def _indexes(self) -> dict[Commit, _BloomIndex]:
        return {}

    def _hash(self) -> Column:
        return F.xxhash64(*(F.col(key).cast(self._types[key]) for key in self._keys))

    def _by_hash(self, rows: DataFrame, most_keys: int | None) -> DataFrame:
        """Range-partition the rows by key hash and sort each partition."""
        if most_keys is None:
            # The second hash acts as a salt, spreading a hot key across several tasks and part files.
            return rows.orderBy(self._hash(), F.xxhash64(*rows.columns))
        # With one row per key the hashes are uniformly distributed, so equal-width ranges avoid a sampling pass.
        n_partitions = min(
            shuffle_partitions(rows.sparkSession), most_keys // KEYS_PER_FILTER + 1
        )
        partition_id = F.floor((self._hash() / 2.0**64 + 0.5) * n_partitions).cast(
            "int"
        )
        return rows.repartitionById(n_partitions, partition_id).sortWithinPartitions(
            self._hash()
        )

    def _write(
        self, rows: DataFrame, commit: Commit, most_keys: int | None = None
    ) -> None:
        self._write_measured(
            self._by_hash(rows, most_keys), commit, maxRecordsPerFile=PART_ROWS
        )
        cell_bits = max(
            (self._measured(commit).rows // KEYS_PER_FILTER).bit_length(), 1
        )
        hashes_df = self._scan([commit]).select(
            self._hash().alias("hash"), F.col("_metadata.file_name").alias("part")
        )
        bits_df = hashes_df.select(
            _hash_bucket(cell_bits).alias("cell"),
            "part",
            F.explode(F.array(*_bloom_bit_positions())).alias("bit"),
        )
        filters_df = bits_df.groupBy("cell", "part").agg(
            F.bitmap_construct_agg("bit").alias("filter")
        )
        sharded_df = filters_df.withColumn(
            "shelf", F.shiftright("cell", SHELF_BITS)
        ).repartition("shelf")
        sharded_df.write.parquet(f"{commit.folder}/{_FILTERS}", partitionBy="shelf")
        self._log.files.write_json(
            f"{commit.folder}/{_LAYOUT}", {"keys": self._keys, "cell_bits": cell_bits}
        )

    def _index(self, commit: Commit) -> _BloomIndex | None:
        """Return the commit's index, if any. Commits are immutable, so it is cached to list its shards only once."""
        if commit not in self._indexes and self._log.files.exists(
            path := f"{commit.folder}/{_LAYOUT}"
        ):
            if (layout := self._log.files.read_json(path))["keys"] == self._keys:
                reader = self._spark.read.schema(
                    "cell bigint, part string, filter binary, shelf bigint"
                )
                self._indexes[commit] = _BloomIndex(
                    layout["cell_bits"], reader.parquet(f"{commit.folder}/{_FILTERS}")
                )
        return self._indexes.get(commit)

    def _live_indexes(self) -> dict[Commit, _BloomIndex]:
        live_commits = self._log.live()
        if unindexed_positions := [
            i for i, commit in enumerate(live_commits) if not self._index(commit)
        ]:
            self._merge(live_commits[unindexed_positions[0] :])
        self._indexes = {commit: self._index(commit) for commit in self._log.live()}
        return self._indexes

    def _parts_that_may_hold(self, keys_df: DataFrame) -> dict[Commit, list[str]]:
        """Return the candidate part files per commit. Only shard IDs and file names are collected to the driver."""
        indexes = self._live_indexes()
        shards_by_commit = defaultdict(list)
        paths_by_commit = defaultdict(list)
        if not indexes:
            return paths_by_commit
        commits = {commit.number: commit for commit in indexes}
        bucket_by_commit = F.map_from_arrays(
            F.lit(list(commits)),
            F.array(*(_hash_bucket(index.cell_bits) for index in indexes.values())),
        )
        hashes_df = keys_df.select(self._hash().alias("hash")).distinct()
        probes_df = hashes_df.select(
            "hash", F.explode(bucket_by_commit).alias("commit", "cell")
        )
        for commit_no, shard in (
            probes_df.select("commit", F.shiftright("cell", SHELF_BITS))
            .distinct()
            .collect()
        ):
            shards_by_commit[commit_no].append(shard)
        filter_dfs = (
            index.filters.filter(
                F.col("shelf").isin(shards_by_commit[commit.number])
            ).withColumn("commit", F.lit(commit.number))
            for commit, index in indexes.items()
        )
        candidates_df = probes_df.join(
            reduce(DataFrame.union, filter_dfs), ["commit", "cell"]
        ).filter(_may_contain())
        for commit_no, part_file in (
            candidates_df.select("commit", "part").distinct().collect()
        ):
            paths_by_commit[commits[commit_no]].append(
                f"{commits[commit_no].folder}/{part_file}"
            )
        return paths_by_commit


def _hash_bucket(cell_bits: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - cell_bits)


def _bloom_bit_positions() -> list[Column]:
    return [
        F.xxhash64("hash", F.lit(probe)).bitwiseAND(FILTER_BITS - 1)
        for probe in range(PROBES)
    ]


def _may_contain() -> Column:
    def is_set(bit: Column) -> Column:
        byte = F.substring("filter", F.shiftright(bit, 3).cast("int") + 1, 1)
        return (
            F.bit_get(
                F.conv(F.hex(byte), 16, 10).cast("int"), bit.bitwiseAND(7).cast("int")
            )
            == 1
        )

    return reduce(and_, map(is_set, _bloom_bit_positions()))
