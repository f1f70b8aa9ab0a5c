"""Tests that deduplication keeps the same rows whether or not the documents are shuffled."""

import re

import pytest

from careatlas.llm.exact_dedup import drop_exact_duplicates
from careatlas.llm.simhash import drop_near_duplicates
from careatlas.sources.workspace import materialize

SCHEMA = "doc_id bigint, text string, key string, kept boolean"

# Synthetic documents whose column names collide with the operators' internal columns.
RETAINED_ROWS = [
    (1, "one two three four", "a", False),
    (3, None, None, None),
    (5, "quite another text here", "b", True),
]
DROPPED_ROWS = [
    (2, "one two  three four", "c", True),
    (4, "", "d", True),
    (None, "one two three four", "e", True),
]

parametrize_dedup_operators = pytest.mark.parametrize(
    "drop", [drop_exact_duplicates, drop_near_duplicates]
)


def count_shuffles(df, capsys) -> int:
    df.explain()
    return len(re.findall(r"\bExchange hashpartitioning", capsys.readouterr().out))


@parametrize_dedup_operators
def test_avoids_shuffle_when_duplicate_keys_can_be_broadcast(spark, capsys, drop):
    deduped_df = drop(
        materialize(spark.createDataFrame(RETAINED_ROWS + DROPPED_ROWS, SCHEMA))
    )
    assert count_shuffles(deduped_df, capsys) == 0
    assert sorted(map(tuple, deduped_df.collect())) == RETAINED_ROWS
