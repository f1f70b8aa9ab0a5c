"""Tests that the sharded trie matches a brute-force enumeration of prefixes. All conversations are synthetic."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from careatlas.llm.prefix_trie import build_prefix_trie
from careatlas.llm.ternary_tree import TernaryTree
from tests.llm.corpus import sorted_rows, generate_text
from tests.llm.naive import sha256, trie_nodes

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
MESSAGES = [("user", "hi"), ("assistant", "hi"), ("user", "two  words\n")]

EDGE_CASE_TURNS = [
    (1, 0, "user", None),
    (2, 7, "user", ""),
    (3, 0, None, "user"),
    (3, None, "system", "without a number, so first"),
    (4, 0, "user", "a tie"),
    (4, 0, "user", "another tie"),
    (4, 0, "assistant", "a third tie"),
    *[(5, 0, "user", "a repeated row")] * 3,
    (2**63 - 1, 0, "user", generate_text(1, 30_000)),
    (-(2**63), 0, "user", generate_text(1, 30_000)),
    (6, 0, "user", generate_text(1, 30_000) + "!"),
    (7, 0, "user", "no\xa0break\x0bbut a tab"),
    (8, 0, "user", "no\xa0break\x0bbut a tab"),
    (None, 0, "user", "part of no conversation"),
]


def table(spark, rows: list[tuple]):
    turns_df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )
    return turns_df.repartition(3).withColumns(
        {name: F.lit(name) for name in ("id", "digest", "words", "depth", "a.b")}
    )


def expected(rows: list[tuple], turnless: tuple[int, ...] = ()) -> list[tuple]:
    conversations = defaultdict(list, {conv_id: [] for conv_id in turnless})
    normalized = [
        (conv_id, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
        if conv_id is not None
    ]
    for conv_id, _, role, text in sorted(
        normalized, key=lambda row: (row[1] is not None, *row[1:3], sha256(row[3]))
    ):
        conversations[conv_id].append((role, text))
    return sorted_rows(trie_nodes(conversations))


def nodes(trie) -> list[tuple]:
    return sorted_rows(trie.with_end_digests().drop("n_ends", "first_end").collect())


def generate_branching_conversations(seed: int) -> list[tuple]:
    """Generate turns for conversations that extend, truncate or duplicate earlier ones. About a third are identical."""
    rng, conversations = random.Random(seed), [[MESSAGES[0]] * 4]
    for _ in range(150):
        parent = rng.choice(conversations)
        conversations.append(
            parent[: rng.randint(1, 14)] + rng.choices(MESSAGES, k=rng.randrange(5))
        )
    conversations += [conversations[0]] * 75 + [
        rng.choices(MESSAGES, k=size) for size in (1, 2, 3, 6, 40)
    ]
    conv_ids = rng.sample(range(-500, 500), len(conversations))
    return [
        (conv_id, n, *turn)
        for conv_id, turns in zip(conv_ids, conversations)
        for n, turn in enumerate(turns)
    ]


def test_handles_edge_case_turns_and_empty_conversations(spark):
    conv_ids_df = spark.createDataFrame(
        [(1,), (90,), (90,), (-90,), (None,)], "conv_id bigint"
    )
    assert nodes(
        build_prefix_trie(table(spark, EDGE_CASE_TURNS), conv_ids_df)
    ) == expected(EDGE_CASE_TURNS, turnless=(90, -90))


@pytest.mark.parametrize(
    ("section_turns", "shard_turns"), [(512, 1), (3, 10), (1, 10_000)]
)
def test_trie_is_independent_of_section_and_shard_size(
    spark, small_batches, section_turns, shard_turns
):
    rows = generate_branching_conversations(seed=section_turns)
    assert nodes(
        build_prefix_trie(table(spark, rows), None, section_turns, shard_turns)
    ) == expected(rows)


def test_empty_input_has_no_root_node(spark):
    assert nodes(build_prefix_trie(table(spark, []))) == []


def test_ternary_tree_is_balanced_and_avoids_recursion():
    comparisons = 0

    class CountingSymbol(int):
        def __lt__(self, other):
            nonlocal comparisons
            comparisons += 1
            return int(self) < int(other)

    TernaryTree([(CountingSymbol(value),) for value in range(1023)])
    assert comparisons <= 9 * 1023
    assert len(list(TernaryTree([range(50_000)]).walk())) == 50_000


def test_prefixes_and_duplicates_are_flagged_as_redundant(spark):
    rows = [
        *EDGE_CASE_TURNS,
        *(
            (conv_id + 1000, *rest)
            for conv_id, *rest in generate_branching_conversations(4)
        ),
    ]
    paths = defaultdict(tuple, {9: ()})
    normalized = [
        (conv_id, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
        if conv_id is not None
    ]
    for conv_id, _, role, text in sorted(
        normalized, key=lambda row: (row[1] is not None, *row[1:3], sha256(row[3]))
    ):
        paths[conv_id] += ((role, text),)
    proper_prefixes = {
        path[:depth] for path in paths.values() for depth in range(len(path))
    }
    min_id_by_path = {
        path: conv_id for conv_id, path in sorted(paths.items(), reverse=True)
    }
    redundant = [
        (conv_id, len(path), "opening" if path in proper_prefixes else "copy")
        for conv_id, path in paths.items()
        if path in proper_prefixes or min_id_by_path[path] != conv_id
    ]
    trie = build_prefix_trie(
        table(spark, rows), spark.createDataFrame([(9,)], "conv_id bigint")
    )
    assert sorted_rows(trie.redundant().collect()) == sorted_rows(redundant)
