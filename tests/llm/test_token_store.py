"""Tests that token IDs round-trip losslessly through Re-Pair compression and the token store."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from careatlas.llm.arrays import ID_DTYPE
from careatlas.llm.grammar import compress
from careatlas.llm.token_store import read_documents, read_range, write_tokens
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows

END_ID = 2

repetitive_ids = st.lists(
    st.tuples(
        st.lists(st.integers(0, 4) | st.just(70_000), max_size=5), st.integers(1, 30)
    )
).map(
    lambda phrases: [token for phrase, repeats in phrases for token in phrase * repeats]
)


@given(repetitive_ids, st.data())
@settings(deadline=None, database=None)
def test_expand_returns_original_ids_for_any_range(ids, data):
    grammar = compress(np.array(ids, ID_DTYPE))
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.expand(0, len(ids)).tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


def test_most_frequent_overlapping_pair_is_replaced_first():
    grammar = compress(
        np.array(
            [
                token
                for filler in range(10, 16)
                for token in (1, 2, 3, filler, 2, 3, filler + 10)
            ],
            ID_DTYPE,
        )
    )
    first_nonterminal = grammar.n_terminals
    assert list(zip(grammar.left, grammar.right, grammar.lengths)) == [
        (2, 3, 2),
        (1, first_nonterminal, 3),
    ]
    assert grammar.symbols[:4].tolist() == [
        first_nonterminal + 1,
        10,
        first_nonterminal,
        20,
    ]


@pytest.mark.parametrize("passage", [[5], list(range(100))])
def test_repeated_passage_compresses_to_few_symbols(passage):
    grammar = compress(np.array(passage * 1000, ID_DTYPE))
    assert len(grammar.symbols) < 20
    assert len(grammar.lengths) < len(passage) + 20


@pytest.fixture(scope="module")
def store(odd_docs, vocabulary, tmp_path_factory):
    store_path = str(tmp_path_factory.mktemp("tokens") / "store")
    odd_docs.sparkSession.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    write_tokens(odd_docs, store_path, vocabulary, END_ID, shard_tokens=1000)
    odd_docs.sparkSession.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return store_path


def test_documents_are_stored_contiguously_in_doc_id_order(spark, store, ids_of):
    rows = read_documents(spark, store).orderBy("start").collect()
    stored = [(row.doc_id, np.frombuffer(row.ids, ID_DTYPE).tolist()) for row in rows]
    assert sorted_rows(stored) == sorted_rows(
        (doc_id, [*ids_of(text), END_ID]) for doc_id, text in EDGE_CASE_ROWS
    )
    assert [row.doc_id for row in rows] == sorted(
        doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None
    ) + [None] * 3
    assert [row.start for row in rows] == np.cumsum(
        [0, *(len(ids) for _, ids in stored[:-1])]
    ).tolist()
    assert (
        spark.read.parquet(f"{store}/shards").count()
        > spark.read.parquet(f"{store}/runs").count()
        > 1
    )


@pytest.mark.parametrize(
    "start, stop",
    [(0, 1), (5, 5), (990, 4321), (60_000, 60_007), (100, 10**9), (10**9, 10**10)],
)
def test_random_access(spark, store, start, stop):
    stream = b"".join(
        row.ids
        for row in sorted(
            read_documents(spark, store).collect(), key=lambda row: row.start
        )
    )
    chunks = sorted(
        read_range(spark, store, start, stop).collect(), key=lambda row: row.start
    )
    assert b"".join(chunk.ids for chunk in chunks) == stream[4 * start : 4 * stop]


def test_write_fails_if_store_exists(odd_docs, store, vocabulary):
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(odd_docs, store, vocabulary, END_ID)


def test_empty_input_writes_empty_store(spark, no_docs, vocabulary, output):
    write_tokens(no_docs, output, vocabulary, END_ID)
    assert (
        read_documents(spark, output).collect()
        == read_range(spark, output, 0, 10).collect()
        == []
    )
