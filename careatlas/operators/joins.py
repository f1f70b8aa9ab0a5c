"""Join helpers that keep partitions balanced when join keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.sources.sizing import fits_broadcast, is_stored
from careatlas.sources.workspace import materialize, shuffle_partitions

# A key is hot if it exceeds one slice, i.e. 1 / (SLICES_PER_CORE * cores) of the rows. At most the 1,000
# heaviest keys are salted, so any key beyond that limit holds no more than 0.1% of the rows.
SLICES_PER_CORE = 8
MOST_HOT_KEYS = 1_000

# Number of synthetic join keys per shuffle partition when cross joining with a dimension or a query set.
LANES_PER_PARTITION = 2

# Maximum number of 64-bit words in the Bloom filter bitmap. The words and their indexes take up to 8 MB.
SIEVE_WORDS = 1 << 19


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    weight: Column | int = 1,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``table`` that has few rows per key.

    A table within the broadcast limit is broadcast, so ``rows`` isn't shuffled. One estimated to be larger
    is materialized first, since an aggregate of a huge input is often small. If it still exceeds the limit,
    hot keys are salted by a hash of the ``spread_by`` column and the matching table rows are replicated per
    salt. When some rows cost far more to process than others, ``weight`` sets how many rows each counts as.
    """
    if not fits_broadcast(table) and not is_stored(table):
        table = materialize(table)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)

    key_hash = F.xxhash64(*keys)
    hot_key_salts = _count_hot_key_salts(
        rows.select(key_hash.alias("key_hash"), F.lit(weight).alias("weight"))
    )
    if not hot_key_salts:
        return rows.join(table, list(keys), how)

    salt_count_map = F.map_from_arrays(
        F.lit(list(hot_key_salts)).cast("array<bigint>"),
        F.lit(list(hot_key_salts.values())),
    )
    num_salts = F.when(
        key_hash.isin(list(hot_key_salts)), salt_count_map[key_hash]
    ).otherwise(1)
    salted = rows.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _count_hot_key_salts(rows: DataFrame) -> dict[int, int]:
    """Return the number of salts for each hot key hash. Only key hashes and their partial weights are shuffled."""
    num_slices = SLICES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    weights = rows.rollup("key_hash").agg(F.sum("weight").alias("weight"))
    top_weights = dict(weights.orderBy(F.desc("weight")).take(MOST_HOT_KEYS + 1))
    slice_weight = top_weights.pop(None, 0) / num_slices
    return {
        key: math.ceil(weight / slice_weight)
        for key, weight in top_weights.items()
        if weight > slice_weight
    }


def anti_join(rows: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys aren't in ``stored``. Only the distinct keys of ``stored`` are shuffled."""
    return rows.join(stored.select(*keys).distinct(), list(keys), "left_anti")


def unseen(batch: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``anti_join``, for a materialized batch. If the batch is small, ``stored`` is scanned but not shuffled."""
    existing_keys = (
        stored.select(*keys)
        .distinct()
        .join(batch.select(*keys), list(keys), "left_semi")
    )
    return batch.join(existing_keys, list(keys), "left_anti")


def bloom_prefilter(rows: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Keep all rows whose ``key`` is in ``lookup_keys``, plus a few false positives, without shuffling ``rows``.

    Use this to prune rows before expensive work. The keys are hashed into a bounded-size bitmap that is broadcast,
    so the false positive rate grows with the number of keys.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(SIEVE_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap = lookup_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return rows.join(F.broadcast(bitmap), is_set, "left_semi")


def tiled_cross_join(rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Cross join ``rows`` with a dimension, so that missing combinations get a row too.

    The Cartesian product is split into a square grid of tiles whose count grows with the shuffle partitions. The
    inputs are hashed along different axes of the grid, so neither has to be broadcast or held by one task, and each
    has a replication factor of only about the square root of the tile count.
    """
    grid_size = (
        math.isqrt(LANES_PER_PARTITION * shuffle_partitions(rows.sparkSession)) + 1
    )

    def assign_tiles(table: DataFrame, bucket_col: str, replica_col: str) -> DataFrame:
        # Don't hash floats: a recomputed mean may differ in its last digits, and task retries must be deterministic.
        non_float_cols = (
            table[name]
            for name, data_type in table.dtypes
            if data_type not in ("float", "double")
        )
        bucketed = table.withColumn(
            bucket_col, F.pmod(F.hash(F.lit(0), *non_float_cols), F.lit(grid_size))
        )
        return bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1)))
        )

    tile_keys = ["_band", "_column"]
    return (
        assign_tiles(rows, *tile_keys)
        .join(assign_tiles(dimension, *reversed(tile_keys)), tile_keys)
        .drop(*tile_keys)
    )


def cross_join_queries(
    rows: DataFrame, query_blocks: DataFrame, *, spread_by: str
) -> DataFrame:
    """Cross join a large table with ``query_blocks``, a stored set of queries grouped into bounded-size blocks.

    The query set is broadcast if it fits. Otherwise, the rows are hashed into buckets by their ``spread_by``
    column and the set is replicated to each bucket, so no row is shuffled more than once.
    """
    can_broadcast = fits_broadcast(query_blocks)
    num_buckets = (
        1
        if can_broadcast
        else LANES_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    )
    replicated = query_blocks.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    bucketed = rows.withColumn("_lane", F.pmod(F.hash(spread_by), F.lit(num_buckets)))
    return bucketed.join(
        replicated.hint("broadcast" if can_broadcast else "merge"), "_lane"
    ).drop("_lane")
