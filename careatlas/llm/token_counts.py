"""Count tokens without producing ids, by weighting each pre-token's subword count by its frequency in a document."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from careatlas.llm.arrays import ID_DTYPE, to_binary_array, flatten, sizes_to_offsets
from careatlas.llm.documents import map_batches
from careatlas.llm.tokenizer import Vocabulary
from careatlas.llm.word_table import (
    BLOCK_WORDS,
    read_blocks,
    with_word_values,
    build_word_blocks,
)


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` and ``n_tokens``, exactly matching a full encoding of its text.

    Subwords are counted once per distinct pre-token in the corpus, and only those counts are joined back to the
    documents. Null or empty text has 0 bytes and 0 tokens, and a special token's string counts as a single token.
    Duplicate rows and rows with a null id are counted like any other.
    Text is never truncated, other columns are ignored, and empty input returns no rows.
    """

    def count_subwords(words: pa.Array) -> pa.Array:
        return to_binary_array(
            vocabulary.count_pieces(words), np.arange(len(words) + 1)
        )

    blocks_df = with_word_values(
        build_word_blocks(docs, vocabulary, _count_frequencies, block_words),
        count_subwords,
    )
    return map_batches(
        blocks_df, _sum_token_counts, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def _count_frequencies(slots: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return each document's number of distinct pre-tokens, their delta-encoded slots and their frequencies."""
    deltas, frequencies = [], []
    for start, stop in pairwise(offsets):
        unique_slots, counts = np.unique(slots[start:stop], return_counts=True)
        deltas.append(np.diff(unique_slots, prepend=0).astype(ID_DTYPE))
        frequencies.append(counts.astype(ID_DTYPE))
    return [
        np.array([len(doc_deltas) for doc_deltas in deltas]),
        np.concatenate(deltas),
        np.concatenate(frequencies),
    ]


def _sum_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for documents, (sizes, deltas, frequencies), word_values in read_blocks(batches):
        subword_counts = flatten(word_values, ID_DTYPE)[0].astype(np.int64)
        spans = pairwise(sizes_to_offsets(sizes))
        totals = [
            subword_counts[deltas[start:stop].cumsum(dtype=np.int64)]
            @ frequencies[start:stop]
            for start, stop in spans
        ]
        yield pa.RecordBatch.from_struct_array(documents).append_column(
            "n_tokens", pa.array(totals, pa.int64())
        )
