"""Tests that index-based benchmark decontamination matches a brute-force phrase scan."""

import random
import re
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from careatlas.llm import queries
from careatlas.llm.decontamination import (
    compute_contamination,
    find_leaked_items,
    remove_contaminated_spans,
)
from careatlas.llm.inverted_index import PositionalIndex
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    generate_text,
)

BENCHMARK_ITEMS = [
    *enumerate(
        text if len(text or "") < 30_000 else text[70_000:70_400]
        for text in EDGE_CASE_TEXTS
    ),
    (100, "ONE, two; words"),
    (101, "a repeated row"),
    (101, "no id at all"),
    (102, "a repeated row"),
    (102, "a repeated row"),
    (None, "the highest id"),
    (103, f"unrelated start {generate_text(5, 150)[200:330]} unrelated end"),
]


def words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_occurrences(
    tokens: list[bytes], phrase: list[bytes], slop: int
) -> list[tuple[int, int]]:
    spans = []
    for start in (pos for pos, word in enumerate(tokens) if [word] == phrase[:1]):
        remaining = list(phrase)
        for stop, word in enumerate(
            tokens[start : start + len(phrase) + slop], start + 1
        ):
            remaining = remaining[word == remaining[0] :]
            if not remaining:
                spans.append((start, stop))
                break
    return spans


def benchmark(spark, items: list[tuple]):
    df = spark.createDataFrame(items, "item_id bigint, text string")
    return df.withColumns(
        {name: F.lit(name) for name in ("phrase", "words", "segment")}
    )


@pytest.fixture(scope="module")
def odd_index(odd_docs) -> PositionalIndex:
    return PositionalIndex.build(odd_docs, segment_bytes=4000)


@pytest.fixture(scope="module")
def windows() -> dict[tuple, set]:
    item_ids_by_ngram = {}
    for item_id, tokens in (
        (item_id, words(text)) for item_id, text in BENCHMARK_ITEMS
    ):
        for start in range(max(len(tokens) - 9, bool(tokens))):
            item_ids_by_ngram.setdefault(tuple(tokens[start : start + 10]), set()).add(
                item_id
            )
    return item_ids_by_ngram


def test_contamination_matches_brute_force_on_edge_cases(spark, odd_index, windows):
    expected = []
    for doc_id, tokens in ((doc_id, words(text)) for doc_id, text in EDGE_CASE_ROWS):
        ngrams = {
            (start, tuple(tokens[start : start + size]))
            for start in range(len(tokens))
            for size in range(1, 11)
        }
        hits = sorted(
            {
                start + offset
                for start, ngram in ngrams
                if ngram in windows
                for offset in range(len(ngram))
            }
        )
        item_ids = sorted(
            {item_id for _, ngram in ngrams for item_id in windows.get(ngram, ())}
            - {None}
        )
        expected.append((doc_id, len(tokens), len(hits), hits, item_ids, bool(hits)))

    actual = compute_contamination(
        odd_index, benchmark(spark, BENCHMARK_ITEMS)
    ).collect()
    expanded = [
        (*row[:3], [pos for span in row.spans for pos in range(*span)], *row[4:])
        for row in actual
    ]
    assert sorted_rows(expanded) == sorted_rows(expected)
    assert all(
        left.stop < right.start
        for row in actual
        for left, right in zip(row.spans, row.spans[1:])
    )


def test_finds_leaked_items_in_incrementally_indexed_corpus(spark, windows, tmp_path):
    index_dirs = [str(tmp_path / name) for name in ("first", "second", "empty")]
    for index_dir, rows in zip(
        index_dirs, (EDGE_CASE_ROWS[::2], EDGE_CASE_ROWS[1::2], [])
    ):
        PositionalIndex.build(documents(spark, rows), index_dir, segment_bytes=4000)

    doc_ngrams, expected = [], []
    for doc_id, tokens in ((doc_id, words(text)) for doc_id, text in EDGE_CASE_ROWS):
        ngrams = {
            tuple(tokens[start : start + size])
            for start in range(len(tokens))
            for size in range(1, 11)
        }
        doc_ngrams.append((doc_id, ngrams & windows.keys()))
    for item_id in set().union(*windows.values()) - {None}:
        item_ngrams = {
            ngram for ngram, item_ids in windows.items() if item_id in item_ids
        }
        matches = sorted(
            (-len(item_ngrams & ngrams), doc_id is None, doc_id)
            for doc_id, ngrams in doc_ngrams
            if item_ngrams & ngrams
        )
        neg_max_overlap, _, doc_id = matches[0] if matches else (0, True, None)
        n_found = sum(
            any(ngram in ngrams for _, ngrams in doc_ngrams) for ngram in item_ngrams
        )
        expected.append(
            (item_id, len(item_ngrams), n_found, len(matches), -neg_max_overlap, doc_id)
        )
    leaked_df = find_leaked_items(
        PositionalIndex.open(spark, *index_dirs), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert sorted_rows(leaked_df.collect()) == sorted_rows(expected)


def test_no_leaks_with_empty_benchmark_or_corpus(spark, odd_index, no_docs):
    assert find_leaked_items(odd_index, benchmark(spark, [])).collect() == []
    result_df = find_leaked_items(
        PositionalIndex.build(no_docs),
        benchmark(spark, [(7, "What is the capital of Peru")]),
    )
    assert result_df.collect() == [(7, 1, 0, 0, 0, None)]


def test_slop_matches_item_with_inserted_words(spark):
    index = PositionalIndex.build(
        documents(spark, [(1, "So, WHAT is (in fact) the capital of Peru?")])
    )
    benchmark_df = benchmark(spark, [(7, "What is the capital of Peru")])
    assert [
        compute_contamination(index, benchmark_df, slop=slop).first().spans
        for slop in (1, 2)
    ] == [[], [(1, 9)]]


def test_empty_tables(spark, odd_index, no_docs):
    assert [
        row.n_hit
        for row in compute_contamination(odd_index, benchmark(spark, [])).collect()
    ] == [0] * len(EDGE_CASE_ROWS)
    assert (
        compute_contamination(
            PositionalIndex.build(no_docs), benchmark(spark, BENCHMARK_ITEMS[:9])
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(str(Path(sample, f"{name}.parquet"))).create_view(name)
        expected = conn.sql(queries.CONTAMINATED_DOCUMENTS_SQL).fetchall()
    assert sorted_rows(
        queries.contaminated_documents(spark, sample).collect()
    ) == sorted_rows(expected)
    assert 0 < sum(row[-1] for row in expected) < len(expected)


def test_removes_only_contaminated_words_and_preserves_rows(
    spark, odd_docs, odd_index, windows
):
    def remove_hits(tokens: list[bytes]) -> list[bytes]:
        ngrams = (
            (start, tuple(tokens[start : start + size]))
            for start in range(len(tokens))
            for size in range(1, 11)
        )
        hits = {
            start + offset
            for start, ngram in ngrams
            if ngram in windows
            for offset in range(len(ngram))
        }
        return (
            remove_hits([word for pos, word in enumerate(tokens) if pos not in hits])
            if hits
            else tokens
        )

    cleaned_df = remove_contaminated_spans(
        odd_docs, odd_index, benchmark(spark, BENCHMARK_ITEMS)
    )
    assert cleaned_df.dtypes == odd_docs.dtypes
    rows = [(row.doc_id, row.text) for row in cleaned_df.collect()]
    expected = [(doc_id, remove_hits(words(text))) for doc_id, text in EDGE_CASE_ROWS]
    assert sorted_rows((doc_id, words(text)) for doc_id, text in rows) == sorted_rows(
        expected
    )
    assert all(
        row in rows
        for row, (_, remaining) in zip(EDGE_CASE_ROWS, expected)
        if remaining == words(row[1])
    )


def test_removes_matches_created_by_span_removal(spark):
    rows = [
        (1, "Keep this. Red, RED fox; fox! And é.\n"),
        (1, "A red hen"),
        (None, "red fox"),
        (None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark_df = benchmark(spark, [(1, "red fox")])
    cleaned = remove_contaminated_spans(
        docs, PositionalIndex.build(docs), benchmark_df
    ).collect()
    assert sorted_rows(cleaned) == sorted_rows(
        [(1, "Keep this! And é.\n"), (1, "A red hen"), (None, ""), (None, None)]
    )
    assert (
        remove_contaminated_spans(
            docs.limit(0), PositionalIndex.build(docs.limit(0)), benchmark_df
        ).collect()
        == []
    )
