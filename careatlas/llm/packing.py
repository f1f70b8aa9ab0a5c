"""Pack examples into fixed-length sequences, subject to limits on tokens, segments and loss tokens.

Uses vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011). Each task packs its
own partition in bounded windows, so memory use doesn't grow with the data.

The output has one row per sequence:

- ``sequence_id``: unique, but not consecutive across partitions
- ``n_tokens`` and ``n_loss_tokens``: token counts, excluding padding
- ``input_ids``: ``PackingLimits.tokens`` little-endian 32-bit ids, right-padded; ``loss_mask``: one 0/1 byte per id
- ``segments``: for each piece of an example, its ``doc_id``, the example's ``doc_tokens``, the piece's ``start`` in the
  example, its ``length``, and its ``offset`` in the sequence
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careatlas.llm.arrays import (
    BYTE_DTYPE,
    ID_DTYPE,
    to_binary_array,
    iter_balanced_ranges,
    flatten,
    sizes_to_offsets,
    slice_batches,
)
from careatlas.llm.documents import map_batches, row_key, texts, sanitize_text
from careatlas.llm.tokenizer import TEXT_BYTES_PER_BATCH, Vocabulary
from careatlas.operators.joins import skew_aware_join
from careatlas.sources.workspace import materialize

# Number of pieces the heuristic considers at a time. Packing time per piece grows with this value.
PIECES_PER_WINDOW = 4096

_SEQUENCE_SCHEMA = """n_tokens bigint, n_loss_tokens bigint, input_ids binary, loss_mask binary,
    segments array<struct<doc_id: bigint, doc_tokens: bigint, start: bigint, length: bigint, offset: bigint>>"""


@dataclass(frozen=True)
class PackingLimits:
    """The maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError(f"Every limit must be at least 1: {self}")


def pack_examples(
    examples: DataFrame, limits: PackingLimits = PackingLimits(), pad_id: int = 0
) -> DataFrame:
    """Pack instruction data: rows of ``doc_id``, ``ids`` and a boolean ``loss_mask`` of the same length.

    An example that exceeds a limit is split into pieces that fit; every token belongs to exactly one piece.
    Empty examples produce no pieces, null token ids become ``pad_id``, and null or missing mask values default to
    true. Duplicate rows and rows with a null ``doc_id`` are packed normally.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids = (
                batch["ids"].flatten().fill_null(pad_id).to_numpy().astype(ID_DTYPE)
            )
            mask = (
                batch["loss_mask"]
                .flatten()
                .fill_null(True)
                .to_numpy(zero_copy_only=False)
            )
            offsets = sizes_to_offsets(batch["ids"].value_lengths().to_numpy())
            yield from _build_sequences(
                batch["doc_id"], token_ids, mask, offsets, limits, pad_id
            )

    token_ids = F.coalesce(F.col("ids").cast("array<int>"), F.array())
    padded_mask = F.concat(
        F.coalesce("loss_mask", F.array()),
        F.array_repeat(F.lit(True), F.size(token_ids)),
    )
    columns = (
        F.col("doc_id").cast("bigint"),
        token_ids.alias("ids"),
        F.slice(padded_mask, 1, F.size(token_ids)).alias("loss_mask"),
    )
    return _with_sequence_id(
        map_batches(examples.select(*columns), pack_batches, _SEQUENCE_SCHEMA)
    )


def pack_conversations(
    conversations: DataFrame,
    vocabulary: Vocabulary,
    limits: PackingLimits = PackingLimits(),
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize and pack the output of ``chat.format_conversations``, using ``conv_id`` as each example's ``doc_id``.

    Each text is tokenized whole, and a token counts toward the loss if any of its bytes overlaps the ``loss_spans``.
    Spans are clipped to the text; null and empty spans are ignored. The parts of a long conversation are tokenized and
    split separately, but ``start`` and ``doc_tokens`` refer to the whole conversation; duplicates of a ``part`` share
    the same offset. Null and empty texts produce no pieces. Otherwise behaves like ``pack_examples``.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", TEXT_BYTES_PER_BATCH):
            token_ids, offsets = flatten(
                vocabulary.encode_texts(batch["text"]), ID_DTYPE
            )
            token_byte_offsets = sizes_to_offsets(vocabulary.piece_sizes()[token_ids])[
                :-1
            ]
            mask = np.logical_or.reduceat(
                _build_span_byte_mask(batch["text"], batch["loss_spans"]),
                token_byte_offsets,
            )
            columns = {
                "ids": to_binary_array(token_ids, offsets),
                "mask": to_binary_array(mask.view(BYTE_DTYPE), offsets),
                "size": np.diff(offsets),
            }
            yield pa.record_batch(
                {"example": batch["example"], "part": batch["part"], **columns}
            )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids", TEXT_BYTES_PER_BATCH):
            (token_ids, offsets), (mask, _) = flatten(batch["ids"], ID_DTYPE), flatten(
                batch["mask"]
            )
            for packed in _build_sequences(
                pa.array(np.arange(len(batch))),
                token_ids,
                mask,
                offsets,
                limits,
                pad_id,
            ):
                yield _remap_segments_to_conversations(packed, batch)

    # Wrap the id in a struct to make the join key null-safe.
    example_key = F.struct(F.col("conv_id").cast("bigint").alias("doc_id")).alias(
        "example"
    )
    part = F.coalesce(
        F.col("part") if "part" in conversations.columns else F.lit(0), F.lit(0)
    ).cast("bigint")
    valid_spans = F.filter(
        "loss_spans", lambda span: span["start"] < span["stop"]
    ).alias("loss_spans")
    input_df = conversations.select(
        example_key, part.alias("part"), sanitize_text().alias("text"), valid_spans
    )
    schema = "example struct<doc_id: bigint>, part bigint, ids binary, mask binary, size bigint"
    parts = materialize(map_batches(input_df, encode_batches, schema))
    parts_with_offsets = skew_aware_join(
        parts, _compute_part_offsets(parts), ["example", "part"], spread_by="ids"
    )
    single_part_defaults = {
        "before": F.coalesce("before", F.lit(0)),
        "total": F.coalesce("total", "size"),
    }
    return _with_sequence_id(
        map_batches(
            parts_with_offsets.withColumns(single_part_defaults),
            pack_batches,
            _SEQUENCE_SCHEMA,
        )
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    limits: PackingLimits = PackingLimits(),
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack the documents with every token counting toward the loss.

    Rows are first shuffled by hash, so each window gets a mix of lengths even if thousands of duplicates are adjacent
    in the input. A null or empty text produces only ``end_id``. Otherwise behaves like ``pack_examples``.
    Texts are never truncated, other columns are ignored, and an empty input returns no rows.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vocabulary.encode_documents(batches, end_id):
            token_ids, offsets = flatten(batch["ids"], ID_DTYPE)
            yield from _build_sequences(
                batch["doc_id"],
                token_ids,
                np.ones(len(token_ids), bool),
                offsets,
                limits,
                pad_id,
            )

    shuffled = (
        texts(docs)
        .withColumn("lot", F.xxhash64(row_key()))
        .hint("rebalance", "lot")
        .sortWithinPartitions("lot")
    )
    return _with_sequence_id(map_batches(shuffled, pack_batches, _SEQUENCE_SCHEMA))


def pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per segment, with its ``sequence_id`` and its slice of token ``ids``."""
    byte_offset, n_bytes = (
        (F.col(name) * ID_DTYPE.itemsize).cast("int") for name in ("offset", "length")
    )
    segments = sequences.select("sequence_id", "input_ids", F.inline("segments"))
    return segments.withColumn(
        "ids", F.substring("input_ids", byte_offset + 1, n_bytes)
    ).drop("input_ids")


def pack_bins_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> list[list[int]]:
    """Pack items (the columns of ``demands``) into bins of ``capacity``. Every item must fit in an empty bin.

    Bins are filled one at a time. Each step adds the item that still fits and whose demand has the largest dot product
    with the remaining capacity, breaking ties by lowest index. Both vectors are normalised by ``capacity``, and each
    dimension is weighted by its mean demand, so the scarcest resource counts most.
    """
    normalised = demands / capacity[:, None]
    weighted = normalised * (normalised.mean(axis=1) / capacity)[:, None]
    needs_own_bin = ((capacity - demands.min(axis=1))[:, None] < demands).any(axis=0)
    bins = [[item] for item in np.flatnonzero(needs_own_bin).tolist()]
    items = np.flatnonzero(~needs_own_bin)
    demands = demands.take(items, axis=1)
    weighted = weighted.take(items, axis=1)
    unassigned = np.ones(len(items), bool)
    while unassigned.any():
        remaining_capacity = capacity.copy()
        fits = unassigned.copy()
        bin_items = []
        while fits.any():
            best_idx = ((remaining_capacity @ weighted + 1) * fits).argmax()
            bin_items.append(int(items[best_idx]))
            remaining_capacity -= demands[:, best_idx]
            unassigned[best_idx] = fits[best_idx] = False
            for demand, available in zip(demands, remaining_capacity):
                fits &= demand <= available
        bins.append(bin_items)
    return bins


def _with_sequence_id(sequences: DataFrame) -> DataFrame:
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def _compute_part_offsets(parts: DataFrame) -> DataFrame:
    """For multi-part conversations, compute each part's token offset (``before``) and the ``total`` token count."""
    part_sizes = parts.groupBy("example", "part").agg(F.max("size").alias("size"))
    example_window = Window.partitionBy("example")
    token_offset = F.sum("size").over(example_window.orderBy("part")) - F.col("size")
    part_offsets = part_sizes.withColumns(
        {"before": token_offset, "total": F.sum("size").over(example_window)}
    )
    return part_offsets.filter(F.col("total") > F.col("size")).drop("size")


def _remap_segments_to_conversations(
    sequences: pa.RecordBatch, parts: pa.RecordBatch
) -> pa.RecordBatch:
    """Remap segments whose ``doc_id`` is a row index into ``parts`` to their conversation's id, length and offsets."""
    segments = sequences["segments"].values
    segment_parts = parts.select(["example", "before", "total"]).take(
        segments.field("doc_id")
    )
    starts = pa.array(
        segments.field("start").to_numpy() + segment_parts["before"].to_numpy()
    )
    columns = [
        segment_parts["example"].field("doc_id"),
        segment_parts["total"],
        starts,
        segments.field("length"),
        segments.field("offset"),
    ]
    remapped = pa.StructArray.from_arrays(columns, type=segments.type)
    segment_lists = pa.ListArray.from_arrays(sequences["segments"].offsets, remapped)
    return sequences.drop_columns("segments").append_column("segments", segment_lists)


def _build_span_byte_mask(texts: pa.Array, spans: pa.Array) -> np.ndarray:
    """Return a mask over the bytes of ``texts`` that is true where the code point is in one of its text's spans."""
    data, offsets = flatten(texts)
    # UTF-8 continuation bytes have the form 10xxxxxx.
    char_offsets = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
    mask = np.zeros(len(data), bool)
    for (text_start, text_stop), text_spans in zip(
        pairwise(np.searchsorted(char_offsets, offsets).tolist()), spans.to_pylist()
    ):
        for span in text_spans or ():
            start, end = (
                char_offsets[min(text_start + max(span[bound], 0), text_stop)]
                for bound in ("start", "stop")
            )
            mask[start:end] = True
    return mask


def _compute_piece_offsets(
    offsets: np.ndarray, loss_prefix_sums: np.ndarray, limits: PackingLimits
) -> np.ndarray:
    """Return the offsets that split each example into as few pieces as the limits allow."""
    piece_offsets = [0]
    for stop in offsets[1:].tolist():
        while (start := piece_offsets[-1]) < stop:
            end = min(stop, start + limits.tokens)
            if loss_prefix_sums[end] - loss_prefix_sums[start] > limits.loss_tokens:
                end = (
                    int(
                        np.searchsorted(
                            loss_prefix_sums,
                            loss_prefix_sums[start] + limits.loss_tokens,
                            "right",
                        )
                    )
                    - 1
                )
            piece_offsets.append(end)
    return np.array(piece_offsets)


def _build_sequences(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    mask: np.ndarray,
    offsets: np.ndarray,
    limits: PackingLimits,
    pad_id: int,
) -> Iterator[pa.RecordBatch]:
    loss_prefix_sums = sizes_to_offsets(mask)
    piece_offsets = _compute_piece_offsets(offsets, loss_prefix_sums, limits)
    demands = np.stack(
        [
            np.diff(piece_offsets),
            np.ones(len(piece_offsets) - 1),
            np.diff(loss_prefix_sums[piece_offsets]),
        ]
    ).astype(np.int32)
    for window_start, window_stop in iter_balanced_ranges(
        np.arange(len(piece_offsets)), PIECES_PER_WINDOW
    ):
        bins = pack_bins_by_dot_product(
            demands[:, window_start:window_stop], np.array(astuple(limits), np.int32)
        )
        piece_order = window_start + np.concatenate(bins)
        bin_offsets = sizes_to_offsets(np.array([len(bin_items) for bin_items in bins]))
        starts, (lengths, _, loss_counts) = piece_offsets[piece_order], demands[
            :, piece_order
        ].astype(np.int64)
        length_prefix_sums = sizes_to_offsets(lengths)
        dest_offsets = length_prefix_sums[:-1] - np.repeat(
            length_prefix_sums[bin_offsets[:-1]], np.diff(bin_offsets)
        )

        input_ids = np.full((len(bins), limits.tokens), pad_id, ID_DTYPE)
        loss_mask = np.zeros(input_ids.shape, BYTE_DTYPE)
        copy_ranges = list(
            zip(starts.tolist(), lengths.tolist(), dest_offsets.tolist())
        )
        for row, bin_range in enumerate(pairwise(bin_offsets)):
            for start, length, dest in copy_ranges[slice(*bin_range)]:
                input_ids[row, dest : dest + length] = token_ids[start : start + length]
                loss_mask[row, dest : dest + length] = mask[start : start + length]

        example_idx = np.searchsorted(offsets, starts, "right") - 1
        segments = {
            "doc_id": doc_ids.take(example_idx),
            "doc_tokens": np.diff(offsets)[example_idx],
            "start": starts - offsets[example_idx],
            "length": lengths,
            "offset": dest_offsets,
        }
        row_offsets = np.arange(len(bins) + 1) * limits.tokens
        yield pa.record_batch(
            {
                "n_tokens": np.add.reduceat(lengths, bin_offsets[:-1]),
                "n_loss_tokens": np.add.reduceat(loss_counts, bin_offsets[:-1]),
                "input_ids": to_binary_array(input_ids.ravel(), row_offsets),
                "loss_mask": to_binary_array(loss_mask.ravel(), row_offsets),
                "segments": pa.ListArray.from_arrays(
                    bin_offsets, pa.record_batch(segments).to_struct_array()
                ),
            }
        )
