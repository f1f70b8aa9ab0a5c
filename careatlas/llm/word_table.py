"""Compute a value once per distinct word in a corpus and join it back to the documents.

One row per word occurrence would make the shuffle several times larger than the corpus and skew every occurrence of
"the" into one task. Instead, documents are grouped into blocks within their partition, and each block is
dictionary-encoded.

1. ``build_word_blocks`` pre-tokenizes the texts and materializes the blocks. Documents reference words by their index
   in the block's dictionary.
2. ``with_word_values`` shuffles only the dictionaries, hash-bucketed by word. Each bucket holds one shard of the
   corpus-wide word table and serves every block's lookups from it. The responses are joined to the stored blocks.
3. ``read_blocks`` yields each block together with the value of each dictionary entry.

A block splits its dictionary into a fixed number of word lists, one per bucket, so its cost is independent of corpus
size. If a bucket would receive more lists than that number, intermediate relay blocks are added. A relay merges several
lists into a new block, looks up its words in finer-grained buckets and routes the responses back. No task therefore
holds more than about one block's words, and each relay level supports ``FAN_OUT`` times as many blocks.
"""

import math
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.llm.arrays import (
    BYTE_DTYPE,
    ID_DTYPE,
    to_binary_array,
    iter_balanced_ranges,
    flatten,
    sizes_to_offsets,
    compress_arrays,
    decompress_arrays,
)
from careatlas.llm.documents import Batches, map_batches, texts
from careatlas.llm.tokenizer import Vocabulary
from careatlas.sources.workspace import materialize_bucketed

BLOCK_WORDS = 6_000_000

# Number of hash buckets per block, and therefore the number of blocks that one bucket can serve.
FAN_OUT = 256

# Builds the arrays stored with a block from its words' dictionary indices and each document's offset into them.
Layout = Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]]

_BLOCK_SCHEMA = "documents array<struct<{}>>, layout binary, word_lists array<struct<bucket: bigint, words: binary>>"
_ANSWER_SCHEMA = "block bigint, bucket bigint, values binary"


class Block(NamedTuple):
    """A block's documents (``doc_id``, ``n_bytes``), layout arrays and the value of each dictionary entry."""

    documents: pa.StructArray
    layout: list[np.ndarray]
    values: pa.Array


def build_word_blocks(
    docs: DataFrame,
    vocabulary: Vocabulary,
    layout: Layout,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Pre-tokenize the texts and materialize blocks of up to about ``block_words`` words, bucketed by block id."""
    fan_out = FAN_OUT

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in iter_balanced_ranges(
                batch["words"].offsets.to_numpy(), block_words
            ):
                yield _build_block(batch.slice(start, stop - start), layout, fan_out)
                pa.default_memory_pool().release_unused()

    document = F.struct(
        "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes")
    )
    words = texts(docs).select(
        document.alias("document"), vocabulary.pre_tokens(F.col("text")).alias("words")
    )
    return _materialize_blocks(
        map_batches(
            words, build_blocks, _BLOCK_SCHEMA.format("doc_id: bigint, n_bytes: bigint")
        )
    )


def with_word_values(
    blocks: DataFrame, compute: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Join each block to the output of ``compute``: a sequence of little-endian 32-bit integers per word.

    ``compute`` receives each distinct word in the corpus once. A task caches the distinct words of one bucket at a
    time and streams the blocks' word lists through that cache.
    """

    def lookup_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[bytes, bytes] = {}
        for batch in batches:
            responses = []
            for payload in batch["words"]:
                words = _deserialize_list_array(payload.as_py(), BYTE_DTYPE).to_numpy(
                    zero_copy_only=False
                )
                if uncached_words := [word for word in words if word not in cache]:
                    cache.update(
                        zip(
                            uncached_words,
                            compute(pa.array(uncached_words, pa.binary())).to_numpy(
                                zero_copy_only=False
                            ),
                        )
                    )
                responses.append(
                    _serialize_list_array(
                        pa.array([cache[word] for word in words], pa.binary()), ID_DTYPE
                    )
                )
            yield batch.select(["block", "bucket"]).append_column(
                "values", pa.array(responses, pa.binary())
            )

    return _answered(blocks, blocks.count(), FAN_OUT, lookup_values)


def _materialize_blocks(blocks: DataFrame) -> DataFrame:
    return materialize_bucketed(
        blocks.withColumn("block", F.monotonically_increasing_id()), "block"
    )


def _answered(
    blocks: DataFrame,
    n_lists: int,
    n_buckets: int,
    answer: Callable[[Batches], Batches],
) -> DataFrame:
    """Join blocks to their lookup responses, given up to ``n_lists`` word lists in each of ``n_buckets`` buckets."""
    requests = blocks.select("block", F.inline("word_lists"))
    n_relay_buckets = n_buckets * FAN_OUT
    if (n_relays := math.ceil(n_lists / FAN_OUT)) > 1:
        by_relay = requests.groupBy(
            "bucket", F.pmod(F.xxhash64("block"), F.lit(n_relays))
        )
        schema = _BLOCK_SCHEMA.format("block: bigint, bucket: bigint")
        relays = _materialize_blocks(
            by_relay.applyInArrow(
                lambda word_lists: _build_relay_block(word_lists, n_relay_buckets),
                schema,
            )
        )
        responses = map_batches(
            _answered(relays, n_relays, n_relay_buckets, answer),
            _route_relay_responses,
            _ANSWER_SCHEMA,
        )
    else:
        responses = requests.groupBy("bucket").applyInArrow(answer, _ANSWER_SCHEMA)
    by_block = responses.groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("bucket", "values"))).alias("answers")
    )
    return blocks.join(by_block, "block", "left").select(
        "documents", "layout", "answers.values"
    )


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize the output of ``with_word_values``, yielding one ``Block`` per row."""
    for batch in batches:
        for documents, payload, responses in zip(*batch.columns):
            buckets, *layout = decompress_arrays(payload.as_py())
            by_bucket = pa.chunked_array(
                [
                    _deserialize_list_array(response, ID_DTYPE)
                    for response in responses.as_py() or ()
                ],
                pa.binary(),
            )
            inverse_permutation = np.argsort(np.argsort(buckets, kind="stable"))
            yield Block(
                documents.values,
                layout,
                by_bucket.combine_chunks().take(inverse_permutation),
            )
            pa.default_memory_pool().release_unused()


def _build_block(
    rows: pa.RecordBatch, layout: Layout, n_buckets: int
) -> pa.RecordBatch:
    words = rows["words"].flatten().dictionary_encode()
    offsets = sizes_to_offsets(rows["words"].value_lengths().to_numpy())
    distinct_words = words.dictionary.cast(pa.binary())
    buckets = (
        np.fromiter(
            map(zlib.crc32, distinct_words.to_numpy(zero_copy_only=False)), np.int64
        )
        % n_buckets
    )
    by_bucket = distinct_words.take(np.argsort(buckets, kind="stable"))
    bucket_ids, sizes = np.unique(buckets, return_counts=True)
    payloads = [
        _serialize_list_array(by_bucket[start:stop], BYTE_DTYPE)
        for start, stop in pairwise(sizes_to_offsets(sizes))
    ]
    word_lists = pa.record_batch(
        {"bucket": bucket_ids, "words": pa.array(payloads, pa.binary())}
    )
    return pa.record_batch(
        {
            "documents": pa.ListArray.from_arrays([0, len(rows)], rows["document"]),
            "layout": [
                compress_arrays(buckets, *layout(words.indices.to_numpy(), offsets))
            ],
            "word_lists": pa.ListArray.from_arrays(
                [0, len(bucket_ids)], word_lists.to_struct_array()
            ),
        }
    )


def _build_relay_block(word_lists: pa.Table, n_buckets: int) -> pa.Table:
    """Merge other blocks' word lists into a relay block, treating each list as a document."""
    words = [
        _deserialize_list_array(payload, BYTE_DTYPE)
        for payload in word_lists["words"].to_pylist()
    ]
    request_keys = (
        word_lists.select(["block", "bucket"]).to_struct_array().combine_chunks()
    )
    merged = pa.ListArray.from_arrays(
        sizes_to_offsets(np.array(list(map(len, words)))), pa.concat_arrays(words)
    )
    rows = pa.record_batch({"document": request_keys, "words": merged})
    return pa.table(
        _build_block(
            rows, lambda indices, offsets: [np.diff(offsets), indices], n_buckets
        )
    )


def _route_relay_responses(relays: Batches) -> Batches:
    for request_keys, (sizes, indices), values in read_blocks(relays):
        responses = [
            _serialize_list_array(values.take(indices[start:stop]), ID_DTYPE)
            for start, stop in pairwise(sizes_to_offsets(sizes))
        ]
        yield pa.RecordBatch.from_struct_array(request_keys).append_column(
            "values", pa.array(responses, pa.binary())
        )


def _serialize_list_array(array: pa.Array, dtype: np.dtype) -> bytes:
    items, offsets = flatten(array, dtype)
    return compress_arrays(np.diff(offsets), items)


def _deserialize_list_array(payload: bytes, dtype: np.dtype) -> pa.Array:
    sizes, items = decompress_arrays(payload)
    return to_binary_array(items.astype(dtype, copy=False), sizes_to_offsets(sizes))
