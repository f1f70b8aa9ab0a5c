"""Tests that the Merkle manifest matches the reference implementation and that its proofs detect modified documents."""

import random
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from careatlas.llm.merkle import LEAF_FIELDS, Manifest, TreeShape, build_manifest
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows
from tests.llm.naive import compute_root_from_proof, hash_leaf, merkle_entries

SCHEMA = pa.schema(
    zip(LEAF_FIELDS, (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()))
)
SOURCES = [None, "", "web", "web", "web", "Web", "é", "￿", "\U0001f600"]


def table(spark, rows: list[tuple]):
    docs = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(LEAF_FIELDS, row)) for row in rows], SCHEMA)
    )
    return docs.repartition(3).withColumns(
        {name: F.lit(name) for name in ("tree", "position", "digest", "a.b")}
    )


def entries(proofs_df) -> list[tuple]:
    return sorted_rows(
        (*row[:6], [tuple(step) for step in row.proof]) for row in proofs_df.collect()
    )


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng = random.Random(3)
    rows = [
        (doc_id, "web" if doc_id in (None, 500) else rng.choice(SOURCES), text)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    rows += [(doc_id, "web", "dense") for doc_id in range(4000, 4244)]
    rows += [
        (rng.getrandbits(64) - 2**63, f"host {rng.randrange(25)}", "hashed")
        for _ in range(150)
    ]
    return [
        (doc_id, source, text and "en", text and len(text) or None, text)
        for doc_id, source, text in rows
    ]


@pytest.fixture(scope="module")
def manifest(spark, odd_rows) -> Manifest:
    return build_manifest(table(spark, odd_rows), TreeShape(arity=3, tile_levels=2))


def test_proofs_match_reference_implementation(manifest, odd_rows):
    expected = merkle_entries(odd_rows, arity=3)
    assert entries(manifest.proofs()) == sorted_rows(expected)
    assert manifest.root == expected[0].root


@pytest.mark.parametrize(
    ("size", "shape"),
    [(0, TreeShape()), (1, TreeShape()), (730, TreeShape()), (9, TreeShape(2))],
)
def test_tree_sizes_at_tile_boundaries(spark, size, shape):
    rows = [(doc_id * 7, "web", "en", 1, "x") for doc_id in range(size)]
    actual = build_manifest(table(spark, rows), shape)
    assert entries(actual.proofs()) == sorted_rows(merkle_entries(rows, shape.arity))
    if size <= 1:
        assert actual.root == (hash_leaf(rows[0]) if rows else None)
        assert [
            row.verified
            for row in actual.verify(table(spark, [(0, "web", "en", 1, "x")])).collect()
        ] == [size == 1]


def test_saved_manifest_detects_modified_and_unknown_rows(
    spark, manifest, odd_rows, tmp_path
):
    manifest.save(str(tmp_path / "manifest"))
    modified = [
        (4001, "web", "en", 5, "dense!"),
        (4002, "Web", "en", 5, "dense"),
        (4003, "web", None, 5, "dense"),
    ]
    unknown = [
        (500, "web", "en", 1, "a fourth text under this id"),
        (123_456, "web", "en", 3, "new"),
    ]
    input_df = table(spark, [*odd_rows, *modified, *unknown])
    results = (
        Manifest.load(spark, str(tmp_path / "manifest")).verify(input_df).collect()
    )

    assert sorted(row.leaf for row in results if row.verified) == sorted(
        map(hash_leaf, odd_rows)
    )
    failed = {row.doc_id: row for row in results if not row.verified}
    assert failed.keys() == {4001, 4002, 4003, 500, 123_456} and len(results) == len(
        odd_rows
    ) + len(failed)
    assert all(
        failed[row[0]].folded_root
        == compute_root_from_proof(hash_leaf(row), failed[row[0]].proof)
        for row in modified
    )
    assert set(failed[123_456][1:-1]) == {None}


def test_update_matches_full_rebuild_and_diff_reports_only_changes(
    spark, manifest, odd_rows
):
    duplicate = next(row for row in odd_rows if odd_rows.count(row) > 1)
    unchanged = (4100, "web", "en", 5, "dense")
    modified = (4001, "web", "en", 6, "dense!")
    upserts = [
        unchanged,
        modified,
        duplicate,
        (4002, "lone", "en", 5, "dense"),
        *[(7777, None, None, None, None)] * 2,
    ]
    deletes_df = spark.createDataFrame(
        [(None,), (4243,), (4243,), (4001,), (123_456,)], "doc_id int"
    )
    updated_manifest = manifest.updated(table(spark, upserts), deletes_df)

    retained = [
        row
        for row in odd_rows
        if row[0] not in {None, 4243, *(row[0] for row in upserts)}
    ]
    assert entries(updated_manifest.proofs()) == sorted_rows(
        merkle_entries(retained + upserts, arity=3)
    )
    assert sorted_rows(manifest.differences(updated_manifest).collect()) == sorted_rows(
        [
            ("web", None, 3, 0, "removed"),
            ("web", 500, 2, 0, "removed"),
            ("web", 4001, 1, 1, "changed"),
            ("web", 4002, 1, 0, "removed"),
            ("lone", 4002, 0, 1, "added"),
            ("web", 4243, 1, 0, "removed"),
            (None, 7777, 0, 2, "added"),
        ]
    )
    assert manifest.differences(manifest).collect() == []


def test_rejects_arity_below_two():
    with pytest.raises(ValueError, match="at least two nodes"):
        TreeShape(arity=1)


def test_tampered_tiles_fail_verification_against_original_root(spark, tmp_path):
    # Simulate tampering: rebuild the tiles from a modified text and save them under the original root.
    original, modified = (
        [(1, "web", "en", 1, "a"), (2, "web", "en", 1, text)] for text in "bc"
    )
    tampered = build_manifest(table(spark, modified))
    manifest_dir = str(tmp_path / "manifest")
    replace(tampered, root=merkle_entries(original, arity=3)[0].root).save(manifest_dir)
    for root, verified in [(None, False), (tampered.root, True)]:
        result_df = Manifest.load(spark, manifest_dir, root).verify(
            table(spark, modified)
        )
        assert [row.verified for row in result_df.collect()] == [verified] * 2
