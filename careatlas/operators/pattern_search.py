"""Batch search of the directory with user-supplied regular expressions.

Terms without metacharacters use plain substring search. For all other terms, the literals required by any match are
extracted and used as a prefilter: one pass finds the literals of all terms, and each regex is evaluated only on rows
that contain what it requires. Only patterns with no literals, such as ``^.{9}$``, need a full scan, run in blocks.
"""

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from careatlas.functions.patterns import TooCostlyError, compiled_pattern
from careatlas.operators.directory import (
    SEARCH_COLUMNS,
    DISPLAY_COLUMNS,
    search,
    build_search_text,
)
from careatlas.operators.joins import cross_join_queries
from careatlas.operators.matching import with_matches
from careatlas.sources.workspace import (
    materialize,
    materialize_with_metrics,
    ship_library,
)

MATCH_FLAGS = ("in_name", "in_specialty", "in_town")
PATTERNS_PER_BLOCK = 1_000

Batches = Iterator[pa.RecordBatch]

_STRING_LIST_TYPE = pa.list_(pa.string())
_PATTERN_INFO_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "malformed": pa.bool_(),
        "literals": _STRING_LIST_TYPE,
        "further_literals": pa.list_(_STRING_LIST_TYPE),
    }
)


class PatternSearchResult(NamedTuple):
    """The ``matches``, plus all ``terms`` with their ``literals`` and ``malformed`` and ``too_costly`` flags."""

    matches: DataFrame
    terms: DataFrame


def search_by_pattern(directory: DataFrame, terms: DataFrame) -> PatternSearchResult:
    """Match each ``term`` as a regex, returning one row per term and matching record with per-field match flags.

    A bad term never fails the search. Malformed terms return no matches. Terms that exceed the cost limit on any row
    (possible only with constructs that require backtracking) also return none, so results are never partial.
    """
    ship_library(directory.sparkSession)
    is_regex = F.col("term").rlike(r"[\\^$.|?*+()\[{]")
    has_literals = F.size("literals") > 0
    analyzed = terms.where(is_regex).mapInArrow(
        _analyze_patterns, from_arrow_schema(_PATTERN_INFO_SCHEMA)
    )
    patterns, n_with_literals, n_without_literals = materialize_with_metrics(
        analyzed, F.count_if(has_literals), F.count_if(~has_literals)
    )

    flags = {
        flag: F.lower(column).contains(F.col("term"))
        for flag, column in zip(MATCH_FLAGS, SEARCH_COLUMNS)
    }
    match_dfs = [
        search(directory, terms.where(~is_regex))
        .withColumns(flags)
        .fillna(False, list(MATCH_FLAGS))
    ]
    if n_with_literals:
        match_dfs.append(_match_candidates(candidates(directory, patterns)))
    if n_without_literals:
        match_dfs.append(
            _match_full_scan(
                directory, patterns.where(~has_literals), n_without_literals
            )
        )
    is_aborted = F.isnull(MATCH_FLAGS[0])
    matches, n_aborted = materialize_with_metrics(
        reduce(DataFrame.unionByName, match_dfs), F.count_if(is_aborted)
    )

    costly_terms = patterns.where(F.isnull("literals") & ~F.col("malformed")).select(
        "term"
    )
    if n_aborted:
        costly_terms = materialize(
            costly_terms.union(matches.where(is_aborted).select("term").distinct())
        )
        matches = matches.join(costly_terms, "term", "left_anti")
    report = terms.join(patterns, "term", "left").join(
        costly_terms.withColumn("too_costly", F.lit(True)), "term", "left"
    )
    return PatternSearchResult(matches, report.fillna(False))


def candidates(directory: DataFrame, patterns: DataFrame) -> DataFrame:
    """Pair each ``term`` with the rows containing one of its ``literals`` and one from each ``further_literals`` list."""
    dictionary = patterns.select(
        F.explode("literals").alias("pattern"), "term", "further_literals"
    )
    text = F.col("_searched")
    literal_matches = with_matches(
        directory.withColumn("_searched", build_search_text()),
        text,
        dictionary,
        "_found",
    )

    def has_further_literals(entry: Column) -> Column:
        return F.forall(
            entry["further_literals"],
            lambda alternatives: F.exists(
                alternatives, lambda literal: text.contains(literal)
            ),
        )

    terms = F.array_distinct(F.filter("_found", has_further_literals)["term"])
    return literal_matches.select(F.explode(terms).alias("term"), *DISPLAY_COLUMNS)


def _analyze_patterns(batches: Batches) -> Batches:
    def analyze_term(term: str) -> dict:
        try:
            pattern = compiled_pattern(term, lower_case=True)
        except (re.error, TooCostlyError) as error:
            return {"term": term, "malformed": isinstance(error, re.error)}
        return dict(
            zip(
                _PATTERN_INFO_SCHEMA.names,
                (term, False, pattern.literals, pattern.further_literals),
            )
        )

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [analyze_term(term) for term in batch["term"].to_pylist()],
            _PATTERN_INFO_SCHEMA,
        )


def _with_search_fields(df: DataFrame) -> DataFrame:
    """Add a lowercase copy of each search column, named after the match flag that later replaces it."""
    return df.withColumns(
        {flag: F.lower(column) for flag, column in zip(MATCH_FLAGS, SEARCH_COLUMNS)}
    )


def _build_match_schema(df: DataFrame) -> str:
    display_fields = (
        f"{name} {data_type}" for name, data_type in df.select(*DISPLAY_COLUMNS).dtypes
    )
    return ", ".join(
        ["term string", *display_fields, *(f"{flag} boolean" for flag in MATCH_FLAGS)]
    )


def _match_candidates(pairs: DataFrame) -> DataFrame:
    """Evaluate candidate pairs, sorted by term within partitions so each task compiles a pattern about once."""

    def split_by_term(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            term_runs = pc.run_end_encode(batch["term"])
            for term, (start, stop) in zip(
                term_runs.values.to_pylist(),
                pairwise([0, *term_runs.run_ends.to_pylist()]),
            ):
                yield term, batch.slice(start, stop - start)

    sorted_pairs = _with_search_fields(pairs.sortWithinPartitions("term"))
    return sorted_pairs.mapInArrow(
        lambda batches: _matches(split_by_term(batches)), _build_match_schema(pairs)
    )


def _match_full_scan(
    directory: DataFrame, patterns: DataFrame, n_patterns: int
) -> DataFrame:
    """Cross join row batches with pattern blocks, so that only matching row-pattern pairs are materialized."""

    def pack_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            yield pa.record_batch(
                {
                    "rows": pa.ListArray.from_arrays(
                        [0, len(batch)], batch.to_struct_array()
                    )
                }
            )

    def unpack_term_batches(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            for packed_rows, terms in zip(batch["rows"], batch["terms"].to_pylist()):
                yield from (
                    (term, pa.RecordBatch.from_struct_array(packed_rows.values))
                    for term in terms
                )

    by_block = patterns.groupBy(
        F.pmod(F.xxhash64("term"), F.lit(n_patterns // PATTERNS_PER_BLOCK + 1))
    )
    pattern_blocks = materialize(
        by_block.agg(F.collect_list("term").alias("terms")).select("terms")
    )
    rows = _with_search_fields(directory.select(*DISPLAY_COLUMNS))
    row_batches = rows.mapInArrow(
        pack_batches, f"rows array<{rows.schema.simpleString()}>"
    )
    pairs = cross_join_queries(
        row_batches.withColumn("first_id", F.col("rows")[0]["row_id"]),
        pattern_blocks,
        spread_by="first_id",
    )
    return pairs.mapInArrow(
        lambda batches: _matches(unpack_term_batches(batches)),
        _build_match_schema(rows),
    )


def _matches(term_batches: Iterable[tuple[str, pa.RecordBatch]]) -> Batches:
    """Yield the rows that match each term.

    A term that exceeds the cost limit yields one sentinel row with null flags and is skipped from then on.
    """
    aborted_terms = set()
    for term, rows in term_batches:
        if term in aborted_terms:
            continue
        try:
            texts = pa.concat_arrays([rows[flag] for flag in MATCH_FLAGS])
            flags = (
                compiled_pattern(term, lower_case=True)
                .matches(texts)
                .reshape(len(MATCH_FLAGS), -1)
            )
            match_indices = np.flatnonzero(flags.any(axis=0))
            flags = flags[:, match_indices]
        except TooCostlyError:
            aborted_terms.add(term)
            match_indices, flags = [0], [pa.nulls(1, pa.bool_())] * len(MATCH_FLAGS)
        if len(match_indices):
            display_values = {
                name: rows[name].take(match_indices) for name in DISPLAY_COLUMNS
            }
            yield pa.record_batch(
                {
                    "term": pa.repeat(term, len(match_indices)),
                    **display_values,
                    **dict(zip(MATCH_FLAGS, flags)),
                }
            )
