"""Tests for each pipeline stage and for the full-table queries that summarize operator output."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from careatlas.llm import queries
from careatlas.llm.arrays import ID_DTYPE
from careatlas.sources.workspace import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sorted_rows, generate_text

# A fake credit card number.
CARD = "4111111111111111"
LONG_TEXT = generate_text(5, 5000)
GOOD = [(doc_id, generate_text(doc_id, 150)) for doc_id in range(1000, 1060)]
JUNK = [
    (doc_id, generate_text(doc_id, 150).upper().replace(" ", "!! "))
    for doc_id in range(2000, 2030)
]
PLANTED_ROWS = [
    (3000, LONG_TEXT),
    (3001, LONG_TEXT.replace(" ", "  ")),
    (3002, f"{LONG_TEXT} ber"),
    (3003, f"{generate_text(6, 150)} {CARD}"),
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path, ids_of):
    labels = [
        *((doc_id, 1) for doc_id, _ in GOOD[:40]),
        (3000, 1),
        *((doc_id, 0) for doc_id, _ in JUNK[:20]),
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    input_df = docs_df = documents(spark, EDGE_CASE_ROWS + GOOD + JUNK + PLANTED_ROWS)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert name == "packing" or docs_df.dtypes == input_df.dtypes
        results[name] = [
            row for row in docs_df.collect() if row.doc_id in range(1000, 4000)
        ]

    doc_ids = {name: {row.doc_id for row in rows} for name, rows in results.items()}
    assert doc_ids["quality"] == {doc_id for doc_id, _ in GOOD + PLANTED_ROWS}
    assert doc_ids["quality"] - doc_ids["exact_dedup"] == {3001}
    assert doc_ids["exact_dedup"] - doc_ids["near_dedup"] == {3002}
    assert doc_ids["near_dedup"] == doc_ids["pii"] == doc_ids["packing"]
    texts = {row.doc_id: row.text for row in results["pii"]}
    assert {
        doc_id
        for doc_id, text in GOOD + PLANTED_ROWS
        if texts.get(doc_id, text) != text
    } == {3003}
    for segment in results["packing"]:
        expected_ids = [*ids_of(texts[segment.doc_id]), 0][
            segment.start : segment.start + segment.length
        ]
        assert segment.ids == np.array(
            expected_ids, ID_DTYPE
        ).tobytes() and segment.ids_crc32 == zlib.crc32(segment.ids)


def test_downstream_stages_handle_edge_case_rows(spark, ids_of):
    rows = [
        (1, None, None),
        (2, "", 0),
        (3, " \n", 2),
        (4, "twice", 5),
        (4, "twice", 5),
        (None, "twice", 5),
    ]
    rows += [(None, "born on 1 May 1990", None), (5, LONG_TEXT, 1)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    results = {}
    for name, stage in corpus_pipeline.STAGES[1:]:
        docs_df = materialize(stage(spark, docs_df, "no folder is read"))
        results[name] = docs_df.collect()

    assert sorted_rows(results["exact_dedup"]) == sorted_rows(
        rows[i] for i in (0, 2, 3, 6, 7)
    )
    assert sorted_rows(results["near_dedup"]) == sorted_rows(
        rows[i] for i in (0, 3, 6, 7)
    )
    texts = {row.doc_id: row.text for row in results["pii"]}
    assert texts[None] != rows[6][1] and texts == {
        1: None,
        4: "twice",
        5: LONG_TEXT,
        None: texts[None],
    }
    assert all(row.n_chars == (row.text and len(row.text)) for row in results["pii"])
    token_counts = {
        segment.doc_id: segment.doc_tokens for segment in results["packing"]
    }
    assert token_counts == {
        doc_id: len(ids_of(text)) + 1 for doc_id, text in texts.items()
    }


def test_empty_corpus_returns_no_rows(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.fixture(scope="module")
def encoded(sample, ids_of):
    """Return (doc_id, UTF-8 bytes, token IDs) for each sample document, sorted by doc_id."""
    rows = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pylist()
    return [
        (row["doc_id"], (row["text"] or "").encode(), ids_of(row["text"]))
        for row in rows
    ]


def test_stored_tokens(spark, sample, encoded):
    starts = np.cumsum([0, *(len(ids) + 1 for *_, ids in encoded)]).tolist()
    expected = [
        (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], ID_DTYPE)))
        for (doc_id, _, ids), start in zip(encoded, starts)
    ]
    assert sorted_rows(queries.stored_tokens(spark, sample).collect()) == sorted_rows(
        expected
    )


def test_document_token_counts(spark, sample, encoded):
    expected = [
        (doc_id, len(text), len(ids), len(ids) > 1024) for doc_id, text, ids in encoded
    ]
    assert sorted_rows(
        queries.document_token_counts(spark, sample).collect()
    ) == sorted_rows(expected)


def test_encoded_and_decoded(spark, sample, encoded):
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(np.array(ids, ID_DTYPE)).hexdigest(),
            hashlib.sha256(text).hexdigest(),
        )
        for doc_id, text, ids in encoded
    ]
    assert sorted_rows(
        queries.encoded_and_decoded(spark, sample).collect()
    ) == sorted_rows(expected)
