"""Tests that packing preserves each token exactly once and respects the token, segment and loss-token limits."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from careatlas.llm import queries
from careatlas.llm.arrays import ID_DTYPE
from careatlas.llm.chat import format_conversations
from careatlas.llm.packing import (
    PackingLimits,
    pack_bins_by_dot_product,
    pack_conversations,
    pack_documents,
    pack_examples,
)
from tests.llm.corpus import EDGE_CASE_ROWS

EXAMPLE_SCHEMA = "doc_id long, ids array<int>, loss_mask array<boolean>"
FORMATTED_SCHEMA = (
    "conv_id long, text string, loss_spans array<struct<start: long, stop: long>>"
)
PAD = 9999


def extract_pieces(sequences, limits):
    """Yield each segment with its token IDs and loss mask, asserting that every sequence is well formed."""
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        ids = np.frombuffer(sequence.input_ids, ID_DTYPE).tolist()
        mask = list(sequence.loss_mask)
        offset = 0
        for segment in sequence.segments:
            assert segment.offset == offset and segment.length > 0
            offset += segment.length
            yield segment, ids[segment.offset : offset], mask[segment.offset : offset]
        assert offset == sequence.n_tokens <= limits.tokens == len(ids) == len(mask)
        assert (
            sum(mask)
            == sum(mask[:offset])
            == sequence.n_loss_tokens
            <= limits.loss_tokens
        )
        assert len(sequence.segments) <= limits.segments
        assert set(ids[offset:]) <= {PAD}


def test_examples_can_be_reconstructed_from_segments(spark):
    rng = random.Random(0)
    limits = PackingLimits(tokens=64, segments=5, loss_tokens=24)
    specs = [
        (rng.randint(1, rng.choice([4, 40, 200])), rng.random()) for _ in range(400)
    ]
    examples = [
        (
            doc_id,
            [rng.randrange(1000) for _ in range(size)],
            [pos >= size * prompt_ratio for pos in range(size)],
        )
        for doc_id, (size, prompt_ratio) in enumerate(specs)
    ]
    sequences = pack_examples(
        spark.createDataFrame(examples, EXAMPLE_SCHEMA).coalesce(2), limits, PAD
    ).collect()
    rebuilt = defaultdict(lambda: ([], []))
    for segment, ids, mask in sorted(
        extract_pieces(sequences, limits), key=lambda entry: entry[0].start
    ):
        assert (segment.start, segment.doc_tokens) == (
            len(rebuilt[segment.doc_id][0]),
            specs[segment.doc_id][0],
        )
        rebuilt[segment.doc_id][0].extend(ids)
        rebuilt[segment.doc_id][1].extend(mask)
    assert rebuilt == {doc_id: (ids, mask) for doc_id, ids, mask in examples}


def test_pack_examples_handles_nulls_and_mismatched_masks(spark):
    rows = [(1, None, None), (2, [], [True]), (None, [5, None], None)]
    rows += [(4, [6, 7, 8], [False, None]), (5, [1], [False] * 3)]
    sequences = pack_examples(
        spark.createDataFrame(rows, EXAMPLE_SCHEMA), pad_id=PAD
    ).collect()
    actual = {
        segment.doc_id: (ids, mask)
        for segment, ids, mask in extract_pieces(sequences, PackingLimits())
    }
    assert actual == {
        None: ([5, PAD], [1, 1]),
        4: ([6, 7, 8], [0, 1, 1]),
        5: ([1], [0]),
    }


def check_conversations(formatted_df, vocabulary, reference_tokenizer, limits):
    """Pack the conversations, verify them against the reference tokenizer and return the sequences.

    Each token must appear exactly once, with its loss mask set if and only if its offsets overlap a loss span.
    """
    sequences = pack_conversations(formatted_df, vocabulary, limits, PAD).collect()
    actual, expected = Counter(), Counter()
    for segment, ids, mask in extract_pieces(sequences, limits):
        actual.update(
            (segment.doc_id, pos, *token)
            for pos, token in enumerate(zip(ids, mask), segment.start)
        )
    for row in formatted_df.collect():
        loss_positions = {
            pos
            for span in row.loss_spans or ()
            if span and None not in tuple(span)
            for pos in range(*span)
        }
        encoding = reference_tokenizer.encode(row.text or "", add_special_tokens=False)
        mask = (
            not loss_positions.isdisjoint(range(*token_span))
            for token_span in encoding.offsets
        )
        expected.update(
            (row.conv_id, pos, *token)
            for pos, token in enumerate(zip(encoding.ids, mask))
        )
    assert actual == expected
    return sequences


def test_packed_conversations_reach_segment_and_loss_limits(
    spark, sample, vocabulary, library
):
    formatted_df = format_conversations(
        spark.read.parquet(f"{sample}/conversations.parquet")
    )
    limits = PackingLimits(tokens=1024, segments=4, loss_tokens=512)
    sequences = check_conversations(formatted_df, vocabulary, library, limits)
    assert max(len(sequence.segments) for sequence in sequences) == limits.segments
    assert max(sequence.n_loss_tokens for sequence in sequences) == limits.loss_tokens


def test_multipart_conversation_can_be_reconstructed_from_segments(
    spark, vocabulary, ids_of
):
    # These turns are synthetic test data.
    rows = [
        (conv_id, n, ("user", "assistant")[n % 2], f"turn {n}")
        for conv_id in (1, None)
        for n in range(600)
    ]
    turns_df = spark.createDataFrame(
        [*rows, (2, 0, "user", "short")],
        "conv_id long, turn long, role string, text string",
    )
    formatted_df = format_conversations(turns_df)
    limits = PackingLimits(loss_tokens=100)
    expected = defaultdict(list)
    actual = defaultdict(dict)
    token_counts = set()
    for row in sorted(formatted_df.collect(), key=lambda row: row.part):
        expected[row.conv_id] += ids_of(row.text)
    for segment, ids, _ in extract_pieces(
        pack_conversations(formatted_df, vocabulary, limits, PAD).collect(), limits
    ):
        actual[segment.doc_id].update(enumerate(ids, segment.start))
        token_counts.add((segment.doc_id, segment.doc_tokens))
    assert actual == {
        conv_id: dict(enumerate(ids)) for conv_id, ids in expected.items()
    }
    assert token_counts == {(conv_id, len(ids)) for conv_id, ids in expected.items()}


def test_query_packs_all_conversations_and_reaches_loss_limit(spark, sample):
    segments = queries.packed_conversations(spark, sample).collect()
    packed_counts = Counter()
    for segment in segments:
        packed_counts[segment.conv_id] += segment.length
    assert (
        packed_counts == {segment.conv_id: segment.conv_tokens for segment in segments}
        and len(packed_counts) == 100
    )
    assert (
        max(segment.n_loss_tokens for segment in segments)
        == queries.INSTRUCTION_LIMITS.loss_tokens
    )


def test_bin_packing_matches_reference_implementation():
    rng, capacity = random.Random(2), [100, 4, 50]
    items = [
        (size, 1, rng.randint(0, min(size, 50)))
        for size in rng.sample(range(1, 100), 80)
    ]
    scarcity = [
        sum(item[axis] for item in items) / len(items) / capacity[axis]
        for axis in range(3)
    ]
    pending, bins = dict(enumerate(items)), []
    while pending:
        residual, members = capacity, []
        while candidates := [
            n
            for n, item in pending.items()
            if all(demand <= free for demand, free in zip(item, residual))
        ]:
            weights = [
                weight * free / size**2
                for weight, free, size in zip(scarcity, residual, capacity)
            ]
            members.append(
                max(
                    candidates,
                    key=lambda n: sum(
                        demand * weight for demand, weight in zip(items[n], weights)
                    ),
                )
            )
            residual = [
                free - demand
                for free, demand in zip(residual, pending.pop(members[-1]))
            ]
        bins.append(members)
    assert sorted(
        pack_bins_by_dot_product(np.array(items).T, np.array(capacity))
    ) == sorted(bins)


def test_pack_conversations_handles_edge_cases(spark, vocabulary, library):
    # These turns are synthetic test data.
    rows = [
        (1, None, [(0, 3)]),
        (2, "", None),
        (None, "no spans", None),
        *[(4, "é 日本 🙂 yes, sure", [(3, 6)])] * 2,
    ]
    rows += [
        (
            5,
            "one two three four",
            [(-2, 1), (9, 5), None, (None, 7), (15, 99), (14, 16)],
        )
    ]
    rows += [(6, "long answer " * 5000, [(7, 50_000)])]
    formatted_df = spark.createDataFrame(rows, FORMATTED_SCHEMA).selectExpr(
        "*", "0 AS doc_id", "0 AS sequence_id"
    )
    check_conversations(
        formatted_df,
        vocabulary,
        library,
        PackingLimits(tokens=32, segments=2, loss_tokens=8),
    )


def test_complementary_items_share_a_bin():
    # Packing by token count alone would put both low-loss items in one bin, leaving each high-loss item its own bin.
    demands = np.array([[5, 5, 5, 5], [1, 1, 1, 1], [1, 1, 5, 5]])
    assert pack_bins_by_dot_product(demands, np.array([10, 4, 6])) == [[2, 0], [3, 1]]


def test_pack_documents_preserves_all_tokens(odd_docs, vocabulary, ids_of):
    limits = PackingLimits(tokens=16, segments=3, loss_tokens=16)
    sequences = pack_documents(
        odd_docs, vocabulary, end_id=0, limits=limits, pad_id=PAD
    ).collect()
    encoded = [(doc_id, [*ids_of(text), 0]) for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(ids), pos, *ids[pos : pos + 16])
        for doc_id, ids in encoded
        for pos in range(0, len(ids), 16)
    ]
    actual = [
        (segment.doc_id, segment.doc_tokens, segment.start, *ids)
        for segment, ids, _ in extract_pieces(sequences, limits)
    ]
    assert Counter(actual) == Counter(expected)


def test_padding_is_under_two_percent(spark, sample, vocabulary):
    sizes_df = pack_documents(
        spark.read.parquet(f"{sample}/documents.parquet"), vocabulary, end_id=0
    ).select("n_tokens")
    assert np.mean(sizes_df.collect()) > 0.98 * 1024


def test_empty_input_returns_no_sequences(spark, no_docs, vocabulary):
    assert pack_documents(no_docs, vocabulary, end_id=0).collect() == []
    assert pack_examples(spark.createDataFrame([], EXAMPLE_SCHEMA)).collect() == []
    assert (
        pack_conversations(
            spark.createDataFrame([], FORMATTED_SCHEMA), vocabulary
        ).collect()
        == []
    )


def test_rejects_zero_loss_token_limit():
    with pytest.raises(ValueError):
        PackingLimits(loss_tokens=0)
