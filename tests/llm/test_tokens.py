"""Tests that token counting, encoding and decoding match the tokenizers library run on full texts."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careatlas.llm import bpe, word_table
from careatlas.llm.arrays import (
    ID_DTYPE,
    iter_balanced_ranges,
    sizes_to_offsets,
    compress_arrays,
    decompress_arrays,
)
from careatlas.llm.token_counts import count_tokens
from careatlas.llm.tokenizer import Vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sorted_rows

FRAGMENTS = [
    *" \n\t  \x85'<.1é日",
    "  ",
    "s",
    "re",
    "the",
    "<|endoftext|>",
    "|>",
    "\U0001e290",
]


@given(
    st.lists(
        st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=20),
        max_size=4,
    )
)
@settings(deadline=None, database=None)
def test_array_compression_round_trips(id_lists):
    assert [
        array.tolist()
        for array in decompress_arrays(
            compress_arrays(*(np.array(values, ID_DTYPE) for values in id_lists))
        )
    ] == id_lists


@given(st.lists(st.integers(0, 50), max_size=30), st.integers(1, 60))
@settings(deadline=None, database=None)
def test_balanced_ranges_cover_all_items_with_bounded_size(sizes, target_size):
    ranges = list(
        iter_balanced_ranges(sizes_to_offsets(np.array(sizes, int)), target_size)
    )
    assert [i for start, stop in ranges for i in range(start, stop)] == list(
        range(len(sizes))
    )
    assert all(
        sum(sizes[start:stop]) <= target_size + max(sizes[start:stop])
        for start, stop in ranges
    )


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=6,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_cached_word_encoding_matches_full_text_encoding(vocabulary, ids_of, texts):
    batches = vocabulary.encode_documents(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})], end_id=7
    )
    encoded = [
        np.frombuffer(ids, ID_DTYPE).tolist()
        for batch in batches
        for ids in batch["ids"].to_pylist()
    ]
    assert encoded == [[*ids_of(text), 7] for text in texts]


def test_full_cache_does_not_change_token_ids(vocabulary, ids_of, monkeypatch):
    monkeypatch.setattr("careatlas.llm.tokenizer._REMEMBERED_BYTES", 500)
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    single_row_batches = (
        pa.record_batch({"doc_id": [0], "text": [text]}) for text in texts
    )
    batches = vocabulary.encode_documents(single_row_batches, end_id=0)
    assert [
        np.frombuffer(batch["ids"][0].as_py(), ID_DTYPE)[:-1].tolist()
        for batch in batches
    ] == list(map(ids_of, texts))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("block_words", [200, 1_000_000])
def test_token_counts_match_reference_tokenizer(
    odd_docs, vocabulary, ids_of, block_words
):
    expected = [
        (doc_id, len((text or "").encode()), len(ids_of(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted_rows(
        count_tokens(odd_docs, vocabulary, block_words).collect()
    ) == sorted_rows(expected)


def test_multilevel_fan_out_bounds_bucket_size_and_preserves_token_ids(
    odd_docs, vocabulary, ids_of, monkeypatch
):
    monkeypatch.setattr(word_table, "FAN_OUT", 3)
    original_lookup = word_table._answered
    lists_per_bucket = []

    def spy_lookup(blocks_df, n_lists, *args):
        lists_per_bucket.append(n_lists)
        assert blocks_df.filter("size(word_lists) > 3").isEmpty()
        return original_lookup(blocks_df, n_lists, *args)

    monkeypatch.setattr(word_table, "_answered", spy_lookup)
    encoded_df = bpe.encode(odd_docs, vocabulary, block_words=200).drop("id_bytes")
    assert sorted_rows(encoded_df.collect()) == sorted_rows(
        (doc_id, ids_of(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert len(lists_per_bucket) > 2 and lists_per_bucket[-1] <= 3


def test_spark_pretokenization_matches_reference_tokenizer(spark, vocabulary, ids_of):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(3000)
    ]
    characters = map(
        chr, [*range(0x3400), *range(0x3400, 0xD800, 23), *range(0xE000, 0x20000, 23)]
    )
    rows = list(
        enumerate(
            [*random_texts, *(f"a{char}'s 1{char}.\n\n{char}" for char in characters)]
        )
    )
    encoded = (
        bpe.encode(documents(spark, rows), vocabulary)
        .select("doc_id", "ids")
        .toArrow()
        .sort_by("doc_id")
    )
    assert encoded["ids"].to_pylist() == [ids_of(text) for _, text in rows]


def test_decode_handles_arbitrary_token_ids(spark, vocabulary, library, small_batches):
    rng = random.Random(1)
    id_lists = [
        [],
        None,
        [None, 64],
        [999_999, 50256],
        *(rng.choices(range(300), k=size) for size in range(30)),
    ]
    rows = [(row_id, ids, "old", "kept") for row_id, ids in enumerate(id_lists)]
    decoded_df = bpe.decode(
        spark.createDataFrame(
            rows, "row int, ids array<int>, text string, `a.b` string"
        ),
        vocabulary,
    )
    texts = (
        library.decode(
            [token for token in ids or () if token is not None],
            skip_special_tokens=False,
        )
        for ids in id_lists
    )
    assert decoded_df.columns == ["row", "a.b", "text"]
    assert sorted_rows(decoded_df.collect()) == sorted_rows(
        (row_id, "kept", text) for row_id, text in enumerate(texts)
    )


def test_empty_input_returns_no_rows(no_docs, vocabulary):
    assert count_tokens(no_docs, vocabulary).collect() == []
    assert bpe.decode(bpe.encode(no_docs, vocabulary), vocabulary).collect() == []
