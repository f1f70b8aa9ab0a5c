"""User regexes follow Python semantics, prefilter rows by their literals, and cannot crash or hang a search."""

import re

import pyarrow as pa
import pytest
from hypothesis import strategies as st
from careatlas.operators import pattern_search
from careatlas.sources.tables import read_table
from tests.support.tables import load

ATOMS = [
    "a",
    "b",
    "ab",
    "é",
    ".",
    r"\w",
    r"\d",
    r"\s",
    r"\W",
    "[ab]",
    "[^a]",
    r"[^\sb-é]",
    "^",
    "$",
    r"\b",
    "\n",
    "",
]
WRAPPERS = "({}) (?:{})* (?:{})+ (?:{})? (?:{})+? (?:{})*+ (?:{}){{2}} (?:{}){{0,2}} (?={}) (?!{}) (?>{}) (?i:{})"

DESCRIPTION_SCHEMA = (
    "term string, literals array<string>, further_literals array<array<string>>"
)

patterns = st.recursive(
    st.sampled_from(ATOMS),
    lambda inner: st.one_of(
        st.builds(str.format, st.sampled_from(WRAPPERS.split()), inner),
        st.builds(
            str.join,
            st.sampled_from(["", "|"]),
            st.lists(inner, min_size=2, max_size=4),
        ),
    ),
    max_leaves=8,
)


# Covers Unicode case-folding edge cases: long s, Kelvin sign, Turkish i variants, final sigma and a Deseret letter.
FLAGGED_ATOMS = [
    *"sSkiİσ𐐀.^$\n",
    "[^s]",
    "[h-k]",
    r"[^\dK]",
    r"\w",
    r"\S",
    r"\D",
    r"[\Wk]",
    r"\Z",
    r"\b",
]
FLAGGED_WRAPPERS = (
    "(?i:{}) (?-i:{}) (?s:{}) (?m:{}) (?a:{}) (?u:{}) (?:{})* (?:{})+ (?>{})"
)

flagged_patterns = st.recursive(
    st.sampled_from(FLAGGED_ATOMS),
    lambda inner: st.one_of(
        st.builds(str.format, st.sampled_from(FLAGGED_WRAPPERS.split()), inner),
        st.builds(
            str.join,
            st.sampled_from(["", "|"]),
            st.lists(inner, min_size=2, max_size=3),
        ),
    ),
    max_leaves=5,
)


def test_candidates_are_prefiltered_by_pattern_literal(spark, sample):
    patterns_df = spark.createDataFrame(
        [("^cardio.*", ["cardio"], []), (".", [], [])], DESCRIPTION_SCHEMA
    )
    candidates_df = pattern_search.candidates(
        read_table(spark, sample, "practitioners"), patterns_df
    )
    template = "{nom_professionnel} {specialite_clean} {ville}"
    expected = [
        row["row_id"]
        for row in load(sample, "practitioners")
        if "cardio" in template.format(**row).lower()
    ]
    assert sorted(row.row_id for row in candidates_df.collect()) == sorted(expected)
