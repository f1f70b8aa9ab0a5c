"""Word vectors from random indexing (Kanerva, Kristoferson and Holst, 2000) and per-document pooling.

Every word has a fixed, sparse, random index vector. Its context vector is the sum of its neighbours' index vectors
across the corpus. Words are hashed into a fixed number of buckets, so the vectors take 16 MB for any corpus and
out-of-vocabulary words still get one. A word is a case-sensitive run of letters, of digits or of punctuation.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from careatlas.llm.arrays import (
    ID_DTYPE,
    iter_balanced_ranges,
    flatten,
    compress_arrays,
    split_runs,
    decompress_arrays,
)
from careatlas.llm.documents import map_batches, sanitize_text

NUM_HASH_BUCKETS = 1 << 15
DIMENSIONS = 128
N_FEATURES = 2 * DIMENSIONS + 1

_NONZEROS_PER_VECTOR = 4
_NUM_CHUNKS = 512
_MAX_TEXT_BYTES_PER_BATCH = 4 << 20


def compute_word_vectors(docs: DataFrame) -> np.ndarray:
    """Compute word vectors from the full texts: each word's L2-normalized context vector plus its index vector.

    Each task computes partial context sums, which Spark aggregates per chunk of the table (``stripe``). The sums are
    integers, so the result doesn't depend on the partitioning.
    """

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(NUM_HASH_BUCKETS * DIMENSIONS // _NUM_CHUNKS, np.int64)
        for batch in batches:
            for payload in batch["sums"]:
                magnitudes, is_negative = decompress_arrays(payload.as_py())
                total += magnitudes * (1 - 2 * is_negative.astype(np.int64))
        yield pa.record_batch(
            {
                "stripe": batch["stripe"][:1],
                "sums": [total.astype(np.float32).tobytes()],
            }
        )

    schema = "stripe bigint, sums binary"
    partial_sums = map_batches(
        docs.select(sanitize_text().alias("text")), _sum_context_vectors, schema
    )
    contexts = np.zeros((NUM_HASH_BUCKETS, DIMENSIONS), np.float32)
    for chunk_id, sums in (
        partial_sums.groupBy("stripe")
        .applyInArrow(merge_partial_sums, schema)
        .collect()
    ):
        contexts.reshape(_NUM_CHUNKS, -1)[chunk_id] = np.frombuffer(sums, np.float32)

    vectors = contexts / np.linalg.norm(contexts, axis=1, keepdims=True).clip(min=1)
    for indices, signs in zip(*_build_index_vectors()):
        vectors[np.arange(NUM_HASH_BUCKETS), indices] += signs / np.sqrt(
            _NONZEROS_PER_VECTOR
        )
    return vectors


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return ``N_FEATURES`` features per text: two pooled word vectors and the log word count.

    The first vector is the mean over all words. The second counts each distinct word once but uses the same
    denominator, so it shrinks for repetitive text. A text without words gets all zeros.
    """
    features = np.zeros((len(texts), N_FEATURES), np.float32)
    buckets_per_text = (
        buckets[start:stop]
        for buckets, offsets in _words(texts)
        for start, stop in pairwise(offsets)
    )
    for feature_row, buckets in zip(features, buckets_per_text):
        if len(buckets):
            distinct_buckets, counts = np.unique(buckets, return_counts=True)
            weights = np.array([counts, np.ones(len(counts))], np.float32) / len(
                buckets
            )
            feature_row[:-1], feature_row[-1] = (
                weights @ vectors[distinct_buckets]
            ).ravel(), np.log1p(len(buckets))
    return features


def _build_index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and signs of each bucket's non-zero entries, one per equal-sized segment of the vector."""
    rng = np.random.RandomState(0)
    segment_size = DIMENSIONS // _NONZEROS_PER_VECTOR
    indices = (
        rng.randint(segment_size, size=(_NONZEROS_PER_VECTOR, NUM_HASH_BUCKETS))
        + segment_size * np.arange(_NONZEROS_PER_VECTOR)[:, None]
    )
    return indices, rng.choice(np.array([-1, 1], np.int32), size=indices.shape)


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each batch of texts, yield the hash bucket of every word and each text's offset into that array."""
    chars = [bytes([byte]) for byte in range(256)]
    char_class_table = [
        (
            0
            if char.isspace()
            else 1 if char.isalpha() or not char.isascii() else 2 + char.isdigit()
        )
        for char in chars
    ]
    for start, stop in iter_balanced_ranges(
        flatten(texts)[1], _MAX_TEXT_BYTES_PER_BATCH
    ):
        content, offsets = flatten(texts[start:stop])
        char_classes = np.frombuffer(
            content.tobytes().translate(bytes(char_class_table)), np.uint8
        )
        words, word_offsets = split_runs(
            content,
            offsets,
            (char_classes != np.roll(char_classes, 1)) & (char_classes > 0),
        )
        stripped_words = [
            word.rstrip() for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        buckets = (
            np.fromiter(
                map(zlib.crc32, stripped_words), ID_DTYPE, len(stripped_words)
            ).astype(np.intp)
            % NUM_HASH_BUCKETS
        )
        # Leading whitespace has no preceding word to attach to, so it leaves an empty word that must be dropped.
        non_empty_indices = np.flatnonzero(
            np.fromiter(map(bool, stripped_words), bool, len(stripped_words))[
                words.indices
            ]
        )
        yield buckets[words.indices.to_numpy()[non_empty_indices]], np.searchsorted(
            non_empty_indices, word_offsets
        )


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a task's partial context sums in chunks. The context window is one word on each side, within a text."""
    sums = np.zeros(NUM_HASH_BUCKETS * DIMENSIONS, np.int32)
    index_vectors = _build_index_vectors()
    for buckets, offsets in (
        words for batch in batches for words in _words(batch["text"])
    ):
        has_previous = np.ones(len(buckets) + 1, bool)
        has_previous[offsets] = False
        left = buckets[has_previous[1:]]
        right = buckets[has_previous[:-1]]
        for row_offsets, neighbours in (
            (left * DIMENSIONS, right),
            (right * DIMENSIONS, left),
        ):
            for indices, signs in zip(*index_vectors):
                np.add.at(sums, row_offsets + indices[neighbours], signs[neighbours])
    chunks = sums.reshape(_NUM_CHUNKS, -1)
    nonzero_chunk_ids = np.flatnonzero(chunks.any(axis=1))
    payloads = [
        compress_arrays(np.abs(chunks[chunk_id]), (chunks[chunk_id] < 0).view(np.uint8))
        for chunk_id in nonzero_chunk_ids
    ]
    yield pa.record_batch(
        {"stripe": nonzero_chunk_ids, "sums": pa.array(payloads, pa.binary())}
    )
