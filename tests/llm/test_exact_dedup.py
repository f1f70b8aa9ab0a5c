"""Tests for exact deduplication based on content-defined chunking."""

import hashlib
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from careatlas.llm import queries
from careatlas.llm.exact_dedup import (
    chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sorted_rows, generate_text

PASSAGES = generate_text(50, 300), generate_text(51, 300)
ROWS = [
    *EDGE_CASE_ROWS,
    (600, " ".join(PASSAGES)),
    (601, "\n\t ".join(PASSAGES)),
    (602, " ".join(PASSAGES) + " "),
    (603, " ".join(PASSAGES[::-1])),
    (604, " ".join(PASSAGES * 2)),
    *((doc_id, "a hot text") for doc_id in range(700, 760)),
]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), i == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i, doc_id in enumerate(ids)
    ]


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = [(doc_id, f"word{doc_id % 300}") for doc_id in range(400)]
    result_df = find_exact_duplicates(documents(spark, rows), identifier_bytes=1)
    assert sorted_rows(result_df.collect()) == sorted_rows(brute_force_dedup(rows))


def test_chunk_boundaries_are_content_defined(spark):
    text = generate_text(3, 2000)
    docs = documents(spark, [(0, text), (1, f"a few words before {text}")]).orderBy(
        "doc_id"
    )
    (original,), (shifted,) = docs.select(chunks(F.col("text"), 32)).collect()
    assert " ".join(original) == text and len(original) > 30
    assert original[1:] == shifted[1 - len(original) :]


def test_dedup_preserves_schema_and_row_values(spark):
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    rows = deduped_df.collect()
    assert set(rows) <= set(docs.collect())
    assert sorted_rows([row.doc_id] for row in rows) == sorted_rows(
        [row[0]] for row in brute_force_dedup(ROWS) if row[3]
    )


def test_empty_table(no_docs):
    assert (
        find_exact_duplicates(no_docs).collect()
        == drop_exact_duplicates(no_docs).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample}/documents.parquet").create_view("documents")
    expected = conn.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert sorted_rows(
        queries.exact_duplicate_groups(spark, sample).collect()
    ) == sorted_rows(expected)
