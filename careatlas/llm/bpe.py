"""BPE encoding using the corpus's distinct-word table, and decoding using a broadcast join with the vocabulary."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.llm.arrays import (
    ID_DTYPE,
    to_binary_array,
    iter_balanced_ranges,
    flatten,
    concat_runs,
    sizes_to_offsets,
)
from careatlas.llm.documents import map_batches
from careatlas.llm.tokenizer import Vocabulary
from careatlas.llm.word_table import (
    BLOCK_WORDS,
    read_blocks,
    with_word_values,
    build_word_blocks,
)
from careatlas.sources.workspace import materialize

_WORDS_PER_BATCH = 100_000

# Join several token ids per row, since transferring a row to Python costs far more than joining it.
_IDS_PER_ROW = 8


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, the token ``ids`` and their little-endian 32-bit ``id_bytes``.

    Spark splits the text into words, each distinct word in the corpus is encoded once, and its token ids are joined
    back to every occurrence. Special tokens are not added, but any that appear in the text are encoded as their ids.
    Null or empty text produces no ids. Duplicate rows and rows with a null ``doc_id`` are encoded like any other.
    Text is never truncated, extra columns are ignored, and empty input produces empty output.
    """
    blocks = build_word_blocks(
        docs_df,
        vocabulary,
        lambda slots, offsets: [np.diff(offsets), slots],
        block_words,
    )
    encoded_df = with_word_values(blocks, vocabulary.encode_words)
    return map_batches(
        encoded_df,
        _gather_ids_by_position,
        "doc_id bigint, ids array<int>, id_bytes binary",
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``. Other columns are kept, except an existing ``text``.

    Each token id is joined to its piece. The lookup table is bounded by the vocabulary size, so it is broadcast,
    which avoids a shuffle and keeps each row's pieces contiguous and in order. As in the tokenizer library, unknown
    ids are skipped and invalid UTF-8 becomes U+FFFD. Null ids are also skipped, and a null or empty array decodes
    to an empty string.
    """
    pieces = pa.array(vocabulary.pieces(), pa.binary())
    vocab_table = pa.table(
        {"id": np.arange(len(pieces), dtype=np.int32), "piece": pieces}
    )
    vocab_df = materialize(
        encoded_df.sparkSession.createDataFrame(vocab_table).coalesce(1)
    )
    passthrough_df = encoded_df.drop("ids", "text")
    row_struct = F.struct(
        *(encoded_df[f"`{name.replace('`', '``')}`"] for name in passthrough_df.columns)
    )
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size("ids"), F.lit(1)), F.lit(_IDS_PER_ROW)
    )
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("ids", start, _IDS_PER_ROW)
    )
    chunked_df = encoded_df.select(row_struct.alias("row"), chunks.alias("groups"))
    joined_df = chunked_df.select(
        "row", F.posexplode_outer("groups").alias("position", "ids")
    )
    piece_cols = [f"piece_{index}" for index in range(_IDS_PER_ROW)]
    for index, name in enumerate(piece_cols):
        joined_df = joined_df.withColumn("id", F.get("ids", index)).join(
            F.broadcast(vocab_df.toDF("id", name)), "id", "left"
        )
    piece = F.concat(*(F.coalesce(name, F.lit(b"")) for name in piece_cols))
    pieces_df = joined_df.select(
        F.when(F.col("position") == 0, F.col("row")).alias("row"), piece.alias("piece")
    )
    schema = pieces_df.select(
        "row", F.col("piece").cast("string").alias("text")
    ).schema.toNullable()
    return map_batches(pieces_df, _concat_pieces, schema).select("row.*", "text")


def _gather_ids_by_position(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for documents, (word_counts, slots), word_token_ids in read_blocks(batches):
        doc_offsets = sizes_to_offsets(word_counts)
        for start, stop in iter_balanced_ranges(doc_offsets, _WORDS_PER_BATCH):
            ids, word_offsets = flatten(
                word_token_ids.take(slots[doc_offsets[start] : doc_offsets[stop]]),
                ID_DTYPE,
            )
            token_offsets = word_offsets[
                doc_offsets[start : stop + 1] - doc_offsets[start]
            ]
            id_lists = pa.ListArray.from_arrays(token_offsets, ids.view(np.int32))
            doc_ids = documents.field("doc_id")[start:stop]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "ids": id_lists,
                    "id_bytes": to_binary_array(ids, token_offsets),
                }
            )


def _concat_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each document's pieces into text. A non-null ``row`` starts a document, which may span batches."""

    def build_batch(rows: pa.Array, contents: list[bytes]) -> pa.RecordBatch:
        texts = pa.array(
            [content.decode(errors="replace") for content in contents], pa.string()
        )
        return pa.record_batch({"row": rows, "text": texts})

    pending_row, pending_parts = None, []
    for batch in batches:
        doc_starts = np.flatnonzero(batch["row"].is_valid())
        continuation, *contents = concat_runs(
            batch["piece"], np.r_[0, doc_starts, len(batch)]
        ).to_pylist()
        pending_parts.append(continuation)
        if contents:
            rows = batch["row"].take(doc_starts)
            if pending_row is not None:
                rows, contents = pa.concat_arrays([pending_row, rows]), [
                    b"".join(pending_parts),
                    *contents,
                ]
            yield build_batch(rows[:-1], contents[:-1])
            pending_row = rows[-1:]
            pending_parts = contents[-1:]
    if pending_row is not None:
        yield build_batch(pending_row, [b"".join(pending_parts)])
