"""Near-duplicate detection with SimHash (Charikar, 2002) and covering locality-sensitive hashing (Pagh, 2016).

A covering family is a set of bit masks such that any ``radius`` bits are all excluded by at least one mask. Two
fingerprints within the Hamming radius therefore share a bucket under some mask, so there are no false negatives.
"""

import json
from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.llm.documents import (
    filter_kept_rows,
    map_batches,
    row_key,
    sanitize_text,
)
from careatlas.operators.components import connected_components
from careatlas.operators.joins import skew_aware_join
from careatlas.sources.workspace import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
MAX_BUCKET_SIZE = 512

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``, the smallest id in its component.

    Documents are connected if their fingerprints differ in at most ``radius`` bits. Null, empty or blank text has
    fingerprint 0 and is matched like any other. Duplicate rows are preserved. Rows with a null id can still connect
    other rows; ``component_id`` is null only if every id in the component is null.
    Text is never truncated, other columns are ignored, and empty input returns no rows.
    """
    clustered_df = _with_component_first_key(
        _compute_fingerprints(docs, shingle_words), radius, bucket_size
    )
    return clustered_df.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` component, preserving all columns."""
    clustered_df = _with_component_first_key(
        _compute_fingerprints(docs, shingle_words), radius, bucket_size
    )
    return filter_kept_rows(
        docs, clustered_df.withColumn("kept", F.col("key") == F.col("first"))
    )


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of ``text`` as a signed integer: the bits set in more than half of its shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. Fewer than ``shingle_words`` words form a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def build_covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return the 2^(radius + 1) - 1 signed masks that include ``fixed_bits`` and cover any ``radius`` other bits.

    Each free bit is labelled with a non-zero vector of radius + 1 bits, and a vector's mask includes the bits whose
    label isn't orthogonal to it. For any ``radius`` labels, some non-zero vector is orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    bits = [
        *(1 << position for position in range(_FINGERPRINT_BITS - 1)),
        -(1 << _FINGERPRINT_BITS - 1),
    ]
    free_bits = [bit for bit in bits if not fixed_bits & bit]
    bit_labels = [
        (bit, vectors[index % len(vectors)]) for index, bit in enumerate(free_bits)
    ]
    return [
        fixed_bits
        + sum(bit for bit, label in bit_labels if (label & vector).bit_count() % 2)
        for vector in vectors
    ]


def find_spanning_edges(
    fingerprints_df: DataFrame,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``left``, ``right``) spanning each near-duplicate component of distinct ``fingerprint`` values.

    Buckets larger than ``bucket_size`` are never collected or truncated. Their members agree on the masked bits, so
    a covering family of the remaining bits splits them again without losing a match. At radius 2, three such splits
    leave at most six free bits. Each bucket emits fewer edges than it has members, rather than all pairs.
    """
    if bucket_size < 2**radius:
        raise ValueError(
            f"At radius {radius}, buckets can't be split below {2**radius} members"
        )
    pending_df, masks, bucket_dfs = (
        fingerprints_df.select("fingerprint", F.lit(0).cast("bigint").alias("fixed")),
        [0],
        [],
    )
    while masks:
        families_json = json.dumps(
            {
                fixed_bits: sorted(set(build_covering_masks(radius, fixed_bits)))
                for fixed_bits in masks
            }
        )
        mask_family = F.from_json(F.lit(families_json), "map<string, array<bigint>>")[
            F.col("fixed").cast("string")
        ]
        bucketed_df = pending_df.select(
            "fingerprint", F.explode(mask_family).alias("mask")
        )
        bucketed_df = bucketed_df.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized_df = materialize(
            bucketed_df.groupBy("mask", "bits")
            .count()
            .filter(F.col("count") > bucket_size)
        )
        joined_df = skew_aware_join(
            bucketed_df, oversized_df, ["mask", "bits"], spread_by="fingerprint"
        )
        small_buckets = joined_df.filter(F.col("count").isNull()).groupBy(
            "mask", "bits"
        )
        bucket_dfs.append(
            small_buckets.agg(F.collect_list("fingerprint").alias("members")).filter(
                F.size("members") > 1
            )
        )
        # Safe to collect: the number of masks is bounded by the radius, regardless of data size.
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        if masks:
            remaining_df = joined_df.filter(F.col("count").isNotNull())
            pending_df = materialize(
                remaining_df.select(
                    "fingerprint", F.col("mask").alias("fixed")
                ).distinct()
            )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = np.concatenate(
                [
                    _find_component_roots(bucket.values.to_numpy(), radius)
                    for bucket in batch["members"]
                ]
            )
            members = batch["members"].flatten().to_numpy()
            yield pa.record_batch({"left": roots, "right": members}).filter(
                roots != members
            )

    return map_batches(
        reduce(DataFrame.union, bucket_dfs).select("members"),
        build_edges,
        "left bigint, right bigint",
    )


def _find_component_roots(members: np.ndarray, radius: int) -> np.ndarray:
    """Map each fingerprint to the smallest one in its connected component within the bucket."""
    adjacency = np.bitwise_count((members[:, None] ^ members).view(np.uint64)) <= radius
    roots = members
    while not np.array_equal(
        next_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1), roots
    ):
        roots = next_roots
    return roots


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute and materialize each row's ``key`` and ``fingerprint``. This is the only pass over the text."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                simhash(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": pa.array(fingerprints, pa.int64())}
            )

    keyed_df = docs.select(
        row_key().alias("key"), sanitize_text().cast("binary").alias("text")
    )
    schema = keyed_df.select(
        "key", F.lit(None).cast("bigint").alias("fingerprint")
    ).schema
    return materialize(map_batches(keyed_df, fingerprint_batches, schema))


def _with_component_first_key(
    fingerprints_df: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Add ``first``, the smallest key in each row's component. Most rows are singletons and need no lookup entry."""
    by_fingerprint = fingerprints_df.groupBy("fingerprint")
    distinct_df = materialize(
        by_fingerprint.agg(F.min("key").alias("key"), F.count("*").alias("n_rows"))
    )
    components_df = connected_components(
        find_spanning_edges(distinct_df, radius, bucket_size)
    )
    connected_df = materialize(
        distinct_df.join(
            components_df.withColumnRenamed("vertex", "fingerprint"), "fingerprint"
        )
    )
    min_keys_df = connected_df.groupBy("component").agg(F.min("key").alias("first"))
    clustered_df = skew_aware_join(
        connected_df, min_keys_df, ["component"], spread_by="fingerprint"
    ).select("fingerprint", "first")
    duplicates_df = distinct_df.filter(F.col("n_rows") > 1).join(
        clustered_df, "fingerprint", "full"
    )
    lookup_df = duplicates_df.select(
        "fingerprint", F.coalesce("first", "key").alias("first")
    )
    joined_df = skew_aware_join(
        fingerprints_df, lookup_df, ["fingerprint"], spread_by="key"
    )
    return joined_df.withColumn("first", F.coalesce("first", "key"))
