"""A positional inverted index, stored as Parquet, for exact phrase and proximity search over a corpus.

The index is split into segments of consecutive documents, each built within its input partition. A segment has one row
per ``term`` with its ``postings``: the term's positions, delta-encoded as varints. This bounds the posting list of even
the most frequent term by the segment size, and building the index requires no shuffle.

A search reads the posting lists of the query terms and groups them by segment. Within a segment, the positions of each
phrase's rarest term give the candidate matches. These are intersected with the other terms' posting lists, shifted by
their offsets in the phrase, in ascending order of term frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from careatlas.llm.arrays import (
    BYTE_DTYPE,
    ID_DTYPE,
    to_binary_array,
    iter_balanced_ranges,
    flatten,
    sizes_to_offsets,
    compress_arrays,
    slice_batches,
    decompress_arrays,
)
from careatlas.llm.documents import Batches, map_batches, texts, sanitize_text
from careatlas.operators.joins import bloom_prefilter, cross_join_queries
from careatlas.sources.workspace import (
    materialize,
    materialize_with_metrics,
    ship_library,
)

SEGMENT_BYTES = 16 << 20
PHRASES_PER_BLOCK = 100_000

# Number of candidate positions, taken from each phrase's rarest term, that a task checks at a time.
CANDIDATES_PER_BATCH = 500_000

# Words consist of ASCII letters, digits and any non-ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD_BYTE_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 0 for code in range(256)
).lower()

# Each segment has one header row with a null term, which lists the segment's documents.
_INDEX_SCHEMA = "segment bigint, term string, postings binary, documents array<struct<doc_id: bigint, n_words: bigint>>"
_MATCH_SCHEMA = "segment bigint, doc_no int, doc_id bigint, phrase string, start bigint, stop bigint"


def words(text: Column) -> Column:
    """Tokenize a text into index terms, lowercasing ASCII letters only."""
    return F.regexp_extract_all(
        F.translate(text, _UPPER_CASE, _UPPER_CASE.lower()), F.lit(_WORD_PATTERN), 0
    )


def split_raw_words(text: Column) -> Column:
    """Split a text losslessly into its ``words`` in original case, each with its leading separators, then the remainder."""
    return F.regexp_extract_all(text, F.lit(f"[{_SEPARATORS}]*+[^{_SEPARATORS}]*+"), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index. ``segment`` and ``doc_no`` uniquely identify a document even if ids are null or duplicated."""

    table: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PositionalIndex":
        """Index every word of every row, writing to a new ``path`` or else materializing for the application's lifetime.

        Null and empty texts have no words. Duplicate rows and rows with a null id are indexed as separate documents. A
        segment holds about ``segment_bytes`` of text, but a document is never split. Other columns are ignored.
        """
        schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

        def build_segments(batches: Batches) -> Batches:
            first_segment_id = TaskContext.get().partitionId() << 32
            for segment_id, batch in enumerate(
                slice_batches(batches, "text", segment_bytes), first_segment_id
            ):
                yield from _build_segment_index(segment_id, batch, schema)
                pa.default_memory_pool().release_unused()

        index_df = map_batches(texts(docs), build_segments, _INDEX_SCHEMA)
        if path is None:
            return cls(materialize(index_df))
        index_df.write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, *extra_paths: str
    ) -> "PositionalIndex":
        """Open one or more stored indexes as a single index, so that a growing corpus can be indexed incrementally."""
        segment_base = F.col("segment") * (1 + len(extra_paths))
        tables = (
            spark.read.schema(_INDEX_SCHEMA).parquet(index_path)
            for index_path in (path, *extra_paths)
        )
        return cls(
            reduce(
                DataFrame.union,
                (
                    df.withColumn("segment", segment_base + i)
                    for i, df in enumerate(tables)
                ),
            )
        )

    def documents(self) -> DataFrame:
        """Return the ``segment``, ``doc_no``, ``doc_id`` and ``n_words`` of every document."""
        exploded = self.table.select(
            "segment", F.posexplode("documents").alias("doc_no", "document")
        )
        return exploded.select("segment", "doc_no", "document.*")

    def search(
        self,
        phrases: DataFrame,
        slop: int = 0,
        phrases_per_block: int = PHRASES_PER_BLOCK,
    ) -> DataFrame:
        """Return every occurrence of each ``phrase``: the document, the phrase and the word range [``start``, ``stop``).

        ``slop`` is the total number of extra words allowed between the phrase's words, which must stay in order. Each
        start is returned once, with its earliest stop. Phrases are deduplicated, and those without words match nothing.
        Segments are cross-joined with blocks of about ``phrases_per_block`` phrases, so any number can be searched.
        """
        if slop < 0:
            raise ValueError(f"The slop is a number of words, not {slop}")
        ship_library(self.table.sparkSession)
        distinct_phrases = phrases.select(
            sanitize_text("phrase").alias("phrase")
        ).distinct()
        queries = distinct_phrases.withColumn("terms", words(F.col("phrase"))).where(
            F.size("terms") > 0
        )
        queries, n_phrases = materialize_with_metrics(queries, F.count("*"))
        by_block = queries.groupBy(
            F.pmod(F.xxhash64("phrase"), F.lit(n_phrases // phrases_per_block + 1))
        )
        blocks = materialize(
            by_block.applyInArrow(
                _build_phrase_block,
                "phrases array<string>, terms array<string>, layout binary",
            )
        )

        query_terms = queries.select(
            F.explode(F.array_append("terms", F.lit(None).cast("string"))).alias("term")
        )
        term_postings = F.when(F.isnotnull("term"), F.struct("term", "postings"))
        segments = (
            bloom_prefilter(self.table, query_terms, "term")
            .groupBy("segment")
            .agg(
                F.collect_list(term_postings).alias("lists"),
                F.first("documents", ignorenulls=True).alias("documents"),
            )
        )

        def find_matches(batches: Batches) -> Batches:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield from _find_segment_matches(row, slop)

        return map_batches(
            cross_join_queries(segments, blocks, spread_by="segment"),
            find_matches,
            _MATCH_SCHEMA,
        )


def _tokenize_documents(documents: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize like ``words``, returning the concatenated terms of all documents and each document's word count."""
    data, offsets = flatten(documents)
    lowercased = np.frombuffer(data.tobytes().translate(_WORD_BYTE_TABLE), BYTE_DTYPE)
    is_word_byte = lowercased != 0
    follows_boundary = np.append(True, ~is_word_byte)
    follows_boundary[offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_offsets = np.flatnonzero(np.append(is_word_start[is_word_byte], True))
    return to_binary_array(
        lowercased[is_word_byte], word_offsets
    ).dictionary_encode(), np.diff(
        np.searchsorted(np.flatnonzero(is_word_start), offsets)
    )


def _build_segment_index(
    segment_id: int, batch: pa.RecordBatch, schema: pa.Schema
) -> Batches:
    terms, word_counts = _tokenize_documents(batch["text"])
    term_ids = terms.indices.to_numpy()
    list_offsets = sizes_to_offsets(np.bincount(term_ids))
    positions = np.sort(
        term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
    ).astype(ID_DTYPE)
    deltas = np.diff(positions, prepend=ID_DTYPE.type(0))
    deltas[list_offsets[:-1]] = positions[list_offsets[:-1]]
    encoded, byte_offsets = _encode_varints(deltas)

    documents = pa.record_batch(
        {"doc_id": batch["doc_id"], "n_words": word_counts}
    ).to_struct_array()
    header = {"documents": pa.ListArray.from_arrays([0, len(batch)], documents)}
    postings = {
        "term": terms.dictionary.cast(pa.string()),
        "postings": to_binary_array(encoded, byte_offsets[list_offsets]),
    }
    for n_rows, columns in ((1, header), (len(terms.dictionary), postings)):
        columns["segment"] = pa.repeat(segment_id, n_rows)
        yield pa.record_batch(
            [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
            schema=schema,
        )


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as unsigned LEB128 varints, returning the bytes and each value's byte offset."""
    offsets = sizes_to_offsets(
        1 + sum((values >= 1 << bits).view(BYTE_DTYPE) for bits in (7, 14, 21, 28))
    )
    encoded = np.empty(offsets[-1], BYTE_DTYPE)
    write_offsets = offsets[:-1]
    while len(values):
        has_more = values > 127
        encoded[write_offsets] = (
            values.astype(BYTE_DTYPE) | has_more.view(BYTE_DTYPE) << 7
        )
        values, write_offsets = values[has_more] >> 7, write_offsets[has_more] + 1
    return encoded, offsets


class _Postings:
    """Decoded posting lists from one segment, numbered from 0 and stored as a sorted array of (list id, position) pairs."""

    def __init__(self, posting_lists: pa.Array):
        data, byte_offsets = flatten(posting_lists)
        varint_offsets = np.append(0, np.flatnonzero(data < 128) + 1)
        shifts = 7 * (
            np.arange(len(data))
            - np.repeat(varint_offsets[:-1], np.diff(varint_offsets))
        )
        prefix_sums = sizes_to_offsets((data & 127) << shifts)[varint_offsets]
        self.offsets = np.searchsorted(varint_offsets, byte_offsets)
        self.sizes = np.diff(self.offsets)
        bases = (np.arange(len(posting_lists)) << 32) - prefix_sums[self.offsets[:-1]]
        self._pairs = np.append(
            prefix_sums[1:] + np.repeat(bases, self.sizes), len(posting_lists) << 32
        )

    def positions(self, list_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated positions of the given posting lists."""
        sizes = self.sizes[list_ids]
        indices = np.arange(sizes.sum()) + np.repeat(
            self.offsets[list_ids] - sizes_to_offsets(sizes)[:-1], sizes
        )
        return self._pairs[indices] & 0xFFFFFFFF

    def next_from(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each list's first position at or after the given one, or a value far past the segment's end if none."""
        return self._pairs[
            np.searchsorted(self._pairs, (list_ids << 32) + positions)
        ] - (list_ids << 32)


def _build_phrase_block(phrases: pa.Table) -> pa.Table:
    """Pack phrases into one row with their distinct terms and a ``layout`` of each phrase's length and term ids."""
    term_lists = phrases["terms"].combine_chunks()
    terms = term_lists.flatten().dictionary_encode()
    return pa.table(
        {
            "phrases": pa.ListArray.from_arrays(
                [0, len(phrases)], phrases["phrase"].combine_chunks()
            ),
            "terms": pa.ListArray.from_arrays(
                [0, len(terms.dictionary)], terms.dictionary
            ),
            "layout": [
                compress_arrays(
                    term_lists.value_lengths().to_numpy(), terms.indices.to_numpy()
                )
            ],
        }
    )


def _find_segment_matches(row: pa.StructScalar, slop: int) -> Batches:
    """Yield the matches for one block of phrases in one segment."""
    lengths, term_ids = (
        array.astype(np.int64) for array in decompress_arrays(row["layout"].as_py())
    )
    posting_lists = row["lists"].values
    documents = row["documents"].values
    list_ids = (
        pc.index_in(row["terms"].values, posting_lists.field("term"))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)[term_ids]
    )
    has_all_terms = np.minimum.reduceat(list_ids, sizes_to_offsets(lengths)[:-1]) >= 0
    if not has_all_terms.any():
        return
    phrases = row["phrases"].values.filter(has_all_terms)
    doc_starts = sizes_to_offsets(documents.field("n_words").to_numpy())
    postings = _Postings(posting_lists.field("postings"))
    for phrase_ids, starts, stops in _intersect_postings(
        postings,
        list_ids[np.repeat(has_all_terms, lengths)],
        lengths[has_all_terms],
        slop,
    ):
        doc_no = np.searchsorted(doc_starts, starts, "right") - 1
        matches = {
            "segment": pa.repeat(row["segment"], len(doc_no)),
            "doc_no": doc_no.astype(np.int32),
            "doc_id": documents.field("doc_id").take(doc_no),
            "phrase": phrases.take(phrase_ids),
            "start": starts - doc_starts[doc_no],
            "stop": stops - doc_starts[doc_no],
        }
        yield pa.record_batch(matches).filter(stops <= doc_starts[doc_no + 1])


def _intersect_postings(
    postings: _Postings, list_ids: np.ndarray, lengths: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the phrase ids, starts and stops of a segment's matches, given the phrases' concatenated posting list ids."""
    phrase_offsets = sizes_to_offsets(lengths)[:-1]
    frequency_order = np.lexsort(
        (postings.sizes[list_ids], np.repeat(phrase_offsets, lengths))
    )
    rarest_idx = frequency_order[phrase_offsets]
    n_candidates = postings.sizes[list_ids[rarest_idx]]
    for low, high in iter_balanced_ranges(
        sizes_to_offsets(n_candidates * (slop + 1)), CANDIDATES_PER_BATCH
    ):
        phrase_ids = np.repeat(np.arange(low, high), n_candidates[low:high])
        candidates = (
            postings.positions(list_ids[rarest_idx[low:high]])
            - rarest_idx[phrase_ids]
            + phrase_offsets[phrase_ids]
        )[:, None]
        candidates = candidates - np.arange(slop + 1)
        phrase_ids, starts = np.divmod(
            np.unique((candidates + (phrase_ids << 32)[:, None])[candidates >= 0]),
            1 << 32,
        )

        rank = 1
        while rank < lengths[phrase_ids].max(initial=0):
            term_idx = frequency_order[
                phrase_offsets[phrase_ids] + np.minimum(rank, lengths[phrase_ids] - 1)
            ]
            expected_positions = starts + term_idx - phrase_offsets[phrase_ids]
            within_slop = (
                postings.next_from(list_ids[term_idx], expected_positions)
                <= expected_positions + slop
            )
            phrase_ids = phrase_ids[within_slop]
            starts = starts[within_slop]
            rank = rank + 1
        if slop:
            yield _filter_ordered_matches(
                postings, list_ids, phrase_offsets, lengths, phrase_ids, starts, slop
            )
        else:
            yield phrase_ids, starts, starts + lengths[phrase_ids]


def _filter_ordered_matches(
    postings: _Postings,
    list_ids: np.ndarray,
    phrase_offsets: np.ndarray,
    lengths: np.ndarray,
    phrase_ids: np.ndarray,
    starts: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Filter candidates that have every term within ``slop`` to those whose terms also occur in phrase order."""
    first_term_idx = phrase_offsets[phrase_ids]
    phrase_lengths = lengths[phrase_ids]
    stops = starts + 1
    max_stops = starts + phrase_lengths + slop
    for offset in range(1, phrase_lengths.max(initial=0)):
        is_active = (offset < phrase_lengths) & (stops <= max_stops)
        stops[is_active] = (
            postings.next_from(
                list_ids[first_term_idx[is_active] + offset], stops[is_active]
            )
            + 1
        )
    is_match = (postings.next_from(list_ids[first_term_idx], starts) == starts) & (
        stops <= max_stops
    )
    return phrase_ids[is_match], starts[is_match], stops[is_match]
