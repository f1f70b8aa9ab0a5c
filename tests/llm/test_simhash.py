"""Tests that SimHash covering masks find every pair within the Hamming radius, even with skewed buckets."""

import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import xxhash

from careatlas.llm.queries import near_duplicate_components
from careatlas.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
    find_spanning_edges,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sorted_rows, generate_text

BASE_TEXT = generate_text(77, 1500)
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (900 - step, BASE_TEXT + " " + generate_text(78, 6 * step))
        for step in range(25)
    ),
]


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def groups(vertices, edges):
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_by_hamming_distance(fingerprints, radius):
    pairs = combinations(set(fingerprints), 2)
    return groups(
        fingerprints,
        (pair for pair in pairs if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= radius),
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_radius(radius):
    for fixed_bits in (0, build_covering_masks(2)[3]):
        masks = build_covering_masks(radius, fixed_bits)
        free_bits = [
            to_signed_int64(1 << pos) for pos in range(64) if not fixed_bits >> pos & 1
        ]
        assert all(mask & fixed_bits == fixed_bits != mask for mask in masks)
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, radius)
        )


@pytest.mark.parametrize("radius, bucket_size", [(2, 4), (2, 512), (3, 40)])
def test_spanning_edges_preserve_components_in_dense_cluster(
    spark, radius, bucket_size
):
    rng = random.Random(radius)
    centre = rng.getrandbits(64)
    positions = [*range(0, 64, 7), *rng.sample(range(64), 12)]
    flip_masks = (
        sum(1 << pos for pos in set(rng.sample(positions, rng.randint(0, 7))))
        for _ in range(600)
    )
    fingerprints = {to_signed_int64(centre ^ flip_mask) for flip_mask in flip_masks}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    expected = group_by_hamming_distance(fingerprints, radius)
    assert (
        groups(
            fingerprints,
            find_spanning_edges(fingerprints_df, radius, bucket_size).collect(),
        )
        == expected
    )
    assert 1 < len(set(expected.values())) < len(fingerprints)


def test_near_duplicates_match_brute_force(spark):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in ROWS]
    components = group_by_hamming_distance([value for _, value in fingerprints], 2)
    min_doc_ids = {
        component: min(
            (
                doc_id
                for doc_id, value in fingerprints
                if value in component and doc_id is not None
            ),
            default=None,
        )
        for component in components.values()
    }
    assert max(map(len, min_doc_ids)) > 2

    docs_df = documents(spark, ROWS)
    expected = [
        (doc_id, value, min_doc_ids[components[value]])
        for doc_id, value in fingerprints
    ]
    assert sorted_rows(find_near_duplicates(docs_df).collect()) == sorted_rows(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted_rows(deduplicated_df.select("doc_id").collect()) == sorted_rows(
        [doc_id] for doc_id in min_doc_ids.values()
    )


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicates(no_docs).collect() == []


def test_query_formats_fingerprints_as_hex(spark, sample):
    rows = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    expected = {
        row["doc_id"]: f"{fingerprint(row['text']) % 2**64:016x}" for row in rows
    }
    assert (
        dict(
            near_duplicate_components(spark, sample)
            .select("doc_id", "fingerprint")
            .collect()
        )
        == expected
    )
