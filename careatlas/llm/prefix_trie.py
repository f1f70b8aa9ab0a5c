"""Build a trie of shared conversation prefixes and count the words saved by storing each prefix only once.

1. Each distinct (role, text) is dictionary-encoded as an integer id using its SHA-256, so no text is shuffled.
2. Each conversation becomes a path of ids. Identical paths are aggregated, and the distinct paths are range-partitioned
   into shards of bounded size, so even conversations that share a hot first turn are spread across many tasks.
3. Each shard builds a ternary search tree and aggregates member counts, leaf counts and savings in one traversal.
4. Only the nodes on a shard's first and last path can appear in another shard. These boundary nodes are merged.

A long conversation is never collected into a single row. It is split into sections, and each section after the first
belongs to a separate subtrie, keyed by its ``stem``: a 128-bit hash of the preceding turns. Subtrie totals are rolled
up into the preceding sections.
"""

import hashlib
from dataclasses import dataclass, fields
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from careatlas.llm.arrays import iter_balanced_ranges
from careatlas.llm.documents import Batches, map_batches, sanitize_text
from careatlas.llm.ternary_tree import TernaryTree
from careatlas.operators.joins import skew_aware_join
from careatlas.operators.ordering import with_positions
from careatlas.sources.workspace import materialize, materialize_with_metrics

TURNS_PER_SECTION = 512
TURNS_PER_SHARD = 100_000

_TOTAL_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
_PATH_COLUMNS = ("conv_id", "n_convs", *_TOTAL_COLUMNS, "n_ends", "first_end")
_NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *_PATH_COLUMNS[1:])


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation trie with one row in ``nodes`` per distinct prefix, including the empty prefix.

    A node's members are the conversations that start with its prefix. A node is keyed by its ``depth`` in turns and by
    ``conv_id``, its smallest member id; ``parent_conv_id`` is null for the root. ``n_convs`` counts its members,
    ``n_children`` its children and ``n_leaves`` the leaves in its subtree. ``saved_tokens`` is the sum over the subtree
    of each node's last-turn word count times (members - 1). ``n_ends`` counts the members that end at the node, and
    ``first_end`` is the smallest of their ids. If several end there, ``copies`` maps each ``conv_id`` to ``first_end``.
    """

    nodes: DataFrame
    copies: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the hash of the sorted, comma-separated ids that end at each node.

        Hashing is order-dependent, so each duplicate group is streamed through a single task.
        """
        sorted_duplicates = self.copies.repartition("first_end").sortWithinPartitions(
            "first_end", "conv_id"
        )
        digests = map_batches(
            sorted_duplicates,
            _hash_duplicate_groups,
            "first_end bigint, ends_sha256 string",
        )
        single_id_digest = F.sha2(
            F.coalesce(F.col("first_end").cast("string"), F.lit("")), 256
        )
        unique_nodes = self.nodes.where(F.col("n_ends") <= 1).withColumn(
            "ends_sha256", single_id_digest
        )
        return unique_nodes.unionByName(
            self.nodes.where(F.col("n_ends") > 1).join(digests, "first_end")
        )

    def redundant(self) -> DataFrame:
        """Return the ``conv_id`` and ``n_turns`` of conversations that can be dropped without losing any trie node.

        ``reason`` is ``opening`` for a prefix of a longer conversation, and otherwise ``copy`` for a duplicate of a
        conversation with a smaller id. Dropping them leaves one conversation per leaf.
        """
        unique_ends = self.nodes.where(F.col("n_ends") == 1).withColumn(
            "conv_id", F.col("first_end")
        )
        duplicate_groups = self.nodes.where(F.col("n_ends") > 1).select(
            "first_end", "depth", "n_children"
        )
        duplicates = skew_aware_join(
            self.copies,
            duplicate_groups,
            ["first_end"],
            spread_by="conv_id",
            how="inner",
        )
        is_duplicate = F.col("conv_id") != F.col("first_end")
        reason = (
            F.when(F.col("n_children") > 0, "opening")
            .when(is_duplicate, "copy")
            .alias("reason")
        )
        ends = duplicates.union(unique_ends.select(*duplicates.columns))
        return ends.select("conv_id", F.col("depth").alias("n_turns"), reason).dropna()


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    section_turns: int = TURNS_PER_SECTION,
    shard_turns: int = TURNS_PER_SHARD,
) -> PrefixTrie:
    """Build a prefix trie from a DataFrame with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    ``conversations`` may supply additional ``conv_id`` values; those with no turns end at the root. ``section_turns``
    and ``shard_turns`` limit the size of each row and each in-memory tree, and don't affect the result.

    A null role or text is treated as empty, and words are split on ASCII whitespace. Turns are ordered by ``turn``,
    nulls first, with ties broken by role and then by the SHA-256 of the text. Duplicate rows count as repeated turns.
    Rows with a null ``conv_id`` are dropped. Texts are compared in full regardless of length, and other columns are
    ignored. If there are no conversations, the trie is empty and has no root.
    """
    if min(section_turns, shard_turns) < 1:
        raise ValueError("Sections and shards hold at least one turn")
    sections = materialize(
        _build_sections(_encode_turns(turns), conversations, section_turns)
    )
    min_member_ends = F.col("conv_id") < F.col("first_on")
    paths, needs_remap = materialize_with_metrics(
        _aggregate_by_path(sections), F.max(min_member_ends)
    )
    nodes = _build_tries(paths, shard_turns).where(
        F.isnotnull("parent_conv_id") | (F.col("depth") == 0)
    )
    if needs_remap:
        nodes = _remap_parent_ids(nodes, paths.where(min_member_ends))
    duplicate_paths = paths.where(F.col("n_ends") > 1).select(
        "stem", "path", "first_end"
    )
    duplicates = skew_aware_join(
        sections.where("is_last"),
        duplicate_paths,
        ["stem", "path"],
        spread_by="conv_id",
        how="inner",
    )
    return PrefixTrie(nodes, duplicates.select("first_end", "conv_id"))


def _encode_turns(turns: DataFrame) -> DataFrame:
    """Encode each row as ``conv_id`` and a sortable ``turn`` struct with its dictionary ``id`` and ``words`` count."""
    hashed_turns = materialize(
        turns.where(F.isnotnull("conv_id")).select(
            F.col("conv_id").cast("bigint"),
            "turn",
            sanitize_text("role").alias("role"),
            F.unhex(F.sha2(sanitize_text(), 256)).alias("digest"),
            F.regexp_count(sanitize_text(), F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    # A turn's id is the serial number of its first occurrence, so only repeated turns need a dictionary entry.
    dictionary = hashed_turns.groupBy("role", "digest").agg(
        F.min("serial").alias("id"), F.count("*").alias("uses")
    )
    encoded = skew_aware_join(
        hashed_turns,
        dictionary.where(F.col("uses") > 1),
        ["role", "digest"],
        spread_by="serial",
    )
    turn = F.struct(
        "turn",
        "role",
        "digest",
        "serial",
        F.coalesce("id", "serial").alias("id"),
        "words",
    )
    return materialize(encoded.select("conv_id", turn.alias("turn")))


def _build_sections(
    turns: DataFrame, conversations: DataFrame | None, section_turns: int
) -> DataFrame:
    """Return one row per section with its ``stem``, ``path``, ``words``, ``is_last`` flag and descendant totals."""
    turn_counts = turns.groupBy("conv_id").agg(F.count("*").alias("n_turns"))
    turn_counts, n_long = materialize_with_metrics(
        turn_counts.where(F.col("n_turns") > section_turns), F.count("*")
    )
    if conversations is not None:
        conv_ids = (
            conversations.select(F.col("conv_id").cast("bigint")).dropna().distinct()
        )
        turns = turns.unionByName(conv_ids, allowMissingColumns=True)
    if not n_long:
        return _build_unsplit_sections(turns)
    with_counts = skew_aware_join(turns, turn_counts, ["conv_id"], spread_by="turn")
    long_conv_turns = with_counts.dropna(subset=["n_turns", "turn"])
    return _build_unsplit_sections(with_counts.where(F.isnull("n_turns"))).unionByName(
        _split_long_conversations(long_conv_turns, section_turns)
    )


def _collect_paths(turns: DataFrame, *keys: str) -> DataFrame:
    grouped = turns.groupBy(*keys).agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    return grouped.select(
        *keys, F.col("turns.id").alias("path"), F.col("turns.words").alias("words")
    )


def _build_unsplit_sections(turns: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    root_defaults = {
        "stem": F.array(zero, zero, zero),
        "is_last": F.lit(True),
        **dict.fromkeys(_TOTAL_COLUMNS, zero),
    }
    return _collect_paths(turns, "conv_id").withColumns(root_defaults)


def _split_long_conversations(turns: DataFrame, section_turns: int) -> DataFrame:
    """Split long conversations into sections. A stem holds the section's start depth and two prefix hashes.

    Each subtrie is aggregated independently, and its totals are attributed to its smallest member. A path's descendant
    totals are then the sum of everything attributed to its members in deeper sections.
    """
    section_keys = ["conv_id", "depth"]
    numbered = with_positions(turns, ["turn"], ["conv_id"], "position")
    with_depth = numbered.withColumn(
        "depth", F.col("position") - F.col("position") % section_turns
    )
    with_last_flag = with_depth.withColumn(
        "is_last", F.col("depth") + section_turns >= F.col("n_turns")
    )
    sections = materialize(_collect_paths(with_last_flag, *section_keys, "is_last"))

    prefix_window = (
        Window.partitionBy("conv_id")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hashes = (
        F.coalesce(
            F.bit_xor(F.xxhash64(F.lit(salt), "depth", "path")).over(prefix_window),
            F.lit(0),
        )
        for salt in (1, 2)
    )
    sections = materialize(
        sections.join(
            sections.select(*section_keys, F.array("depth", *hashes).alias("stem")),
            section_keys,
        )
    )

    initial_totals = {
        **dict.fromkeys(_TOTAL_COLUMNS, F.lit(0)),
        "n_children": (~F.col("is_last")).cast("int"),
    }
    subtries = _build_tries(
        _aggregate_by_path(
            sections.where(F.col("depth") > 0).withColumns(initial_totals)
        ),
        TURNS_PER_SHARD,
    )
    subtrie_totals = sections.select(*section_keys).join(
        subtries.where(F.isnull("parent_conv_id")), section_keys, "left"
    )
    bottom_up_window = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    descendant_totals = subtrie_totals.select(
        *section_keys,
        F.lag("n_children").over(bottom_up_window).alias("n_children"),
        *(
            F.sum(name)
            .over(bottom_up_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias(name)
            for name in _TOTAL_COLUMNS[1:]
        ),
    )
    return sections.join(descendant_totals.fillna(0), section_keys).drop("depth")


def _aggregate_by_path(sections: DataFrame) -> DataFrame:
    return sections.groupBy("stem", "path", "words").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
        F.count_if("is_last").alias("n_ends"),
        F.min(F.when(F.col("is_last"), F.col("conv_id"))).alias("first_end"),
        F.min(F.when(~F.col("is_last"), F.col("conv_id"))).alias("first_on"),
    )


def _remap_parent_ids(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Remap parent ids to the path's smallest member, since a subtrie only sees members that continue past the path."""
    child_depth = (F.col("stem")[0] + F.size("path") + 1).alias("depth")
    id_mapping = paths.select(
        child_depth,
        F.col("first_on").alias("parent_conv_id"),
        F.col("conv_id").alias("smallest"),
    )
    joined = skew_aware_join(
        nodes, id_mapping, ["depth", "parent_conv_id"], spread_by="conv_id"
    )
    return joined.withColumn(
        "parent_conv_id", F.coalesce("smallest", "parent_conv_id")
    ).select(*nodes.columns)


@dataclass(slots=True)
class _Node:
    """Partial aggregates for a node within one shard. Only boundary nodes have a ``key``, the hash of their prefix."""

    conv_id: int = (1 << 63) - 1
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    n_ends: int = 0
    first_end: int | None = None
    depth: int = 0
    words: int = 0
    parent_conv_id: int | None = None
    shard: int | None = None
    key: bytes | None = None
    parent_key: bytes | None = None


_SHARD_SCHEMA = pa.schema(
    (field.name, pa.binary() if "key" in field.name else pa.int64())
    for field in fields(_Node)
)


def _build_tries(paths: DataFrame, shard_turns: int) -> DataFrame:
    """Build one trie per stem and return the nodes. Each root has a null ``parent_conv_id``."""

    def build_shards(batches: Batches) -> Batches:
        shard_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, stop in iter_balanced_ranges(
                batch["path"].offsets.to_numpy() + np.arange(len(batch) + 1),
                shard_turns,
            ):
                yield _build_shard_nodes(
                    shard_id, batch.slice(start, stop - start).to_pydict()
                )
                shard_id += 1

    nodes = materialize(
        map_batches(
            paths.orderBy("stem", "path"),
            build_shards,
            from_arrow_schema(_SHARD_SCHEMA),
        )
    )
    boundary_nodes = materialize(_merge_boundary_nodes(nodes.where(F.isnotnull("key"))))
    all_nodes = (
        nodes.where(F.isnull("key"))
        .select(*boundary_nodes.columns)
        .union(boundary_nodes)
    )
    parents = boundary_nodes.select(
        F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")
    )
    unresolved_nodes = all_nodes.where(F.isnotnull("parent_key")).drop("parent_conv_id")
    resolved_nodes = skew_aware_join(
        unresolved_nodes, parents, ["parent_key"], spread_by="conv_id"
    )
    return (
        all_nodes.where(F.isnull("parent_key"))
        .unionByName(resolved_nodes)
        .select(*_NODE_COLUMNS)
    )


def _build_shard_nodes(shard_id: int, paths: dict[str, list]) -> pa.RecordBatch:
    """Build the nodes for a range of sorted paths. Each path's stem is its first symbol and represents the trie root."""
    keys = [(tuple(stem), *path) for stem, path in zip(paths["stem"], paths["path"])]
    word_counts = {
        turn_id: count
        for path, counts in zip(paths["path"], paths["words"])
        for turn_id, count in zip(path, counts)
    }
    tree = TernaryTree(keys)
    nodes = [_Node() for _ in tree.symbols]
    for end_index, *stats in zip(tree.ends, *(paths[name] for name in _PATH_COLUMNS)):
        nodes[end_index] = _Node(*stats)
    for key in (keys[0], keys[-1]):
        prefix_hash = hashlib.sha256()
        for node_index, symbol in zip(tree.path(key), key):
            prefix_hash.update(f"{symbol};".encode())
            nodes[node_index].key, nodes[node_index].shard = (
                prefix_hash.digest(),
                shard_id,
            )

    traversal = [
        (nodes[child], nodes[parent] if parent else None, tree.symbols[child])
        for child, parent in tree.walk()
    ]
    for node, parent, symbol in reversed(traversal):
        node.n_leaves += node.n_children == 0
        if parent:
            node.words = word_counts[symbol]
            node.saved_tokens += (node.n_convs - 1) * node.words
            parent.conv_id = min(parent.conv_id, node.conv_id)
            parent.n_convs += node.n_convs
            parent.n_children += 1
            parent.n_leaves += node.n_leaves
            parent.saved_tokens += node.saved_tokens
    for node, parent, symbol in traversal:
        node.depth = parent.depth + 1 if parent else symbol[0]
        if parent:
            node.parent_conv_id, node.parent_key = parent.conv_id, parent.key
    columns = {
        name: [getattr(node, name) for node in nodes[1:]]
        for name in _SHARD_SCHEMA.names
    }
    return pa.record_batch(columns, schema=_SHARD_SCHEMA)


def _merge_boundary_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge the partial aggregates of each boundary node, correcting for shards being processed independently.

    A ``resumed`` node also appears in an earlier shard, which already counted its first member and counted it as a
    child. An ``unfinished`` node has children in a later shard, so it is not a leaf. Within a shard, the nodes of each
    kind lie on a single path.
    """
    shard = F.col("shard")
    node_window = Window.partitionBy("key")
    flags = {
        "resumed": shard > F.min(shard).over(node_window),
        "unfinished": shard < F.max(shard).over(node_window),
    }
    resumed, unfinished = map(F.col, flags)
    bottom_up_window = Window.partitionBy("shard").orderBy(F.desc("depth"))
    has_resumed_child = resumed & (
        F.col("depth") < F.max(F.when(resumed, F.col("depth"))).over(bottom_up_window)
    )
    has_false_leaf = unfinished & F.bool_or(
        unfinished & (F.col("n_children") == 0)
    ).over(bottom_up_window)
    uncounted_savings = F.when(
        resumed, F.sum(F.when(resumed, F.col("words"))).over(bottom_up_window)
    ).otherwise(0)
    corrected_totals = {
        "n_children": F.col("n_children") - has_resumed_child.cast("int"),
        "n_leaves": F.col("n_leaves") - has_false_leaf.cast("int"),
        "saved_tokens": F.col("saved_tokens") + uncounted_savings,
    }
    return (
        partial_nodes.withColumns(flags)
        .withColumns(corrected_totals)
        .groupBy("key", "parent_key", "depth")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("conv_id", "parent_conv_id", "first_end")
            ),
            *(
                F.sum(name).alias(name)
                for name in ("n_convs", "n_ends", *_TOTAL_COLUMNS)
            ),
        )
    )


def _hash_duplicate_groups(batches: Batches) -> Batches:
    """Hash the ``conv_id`` values of each contiguous ``first_end`` group. A group may span any number of batches."""

    def to_record_batch(digests: dict) -> pa.RecordBatch:
        hex_digests = pa.array(
            [digest.hexdigest() for digest in digests.values()], pa.string()
        )
        return pa.record_batch(
            {
                "first_end": pa.array(list(digests), pa.int64()),
                "ends_sha256": hex_digests,
            }
        )

    digests = {}
    for batch in filter(len, batches):
        for first_end, group in groupby(
            zip(batch["first_end"].to_pylist(), batch["conv_id"].to_pylist()),
            itemgetter(0),
        ):
            ids = "".join(
                f"{conv_id}" if conv_id == first_end else f",{conv_id}"
                for _, conv_id in group
            )
            digests.setdefault(first_end, hashlib.sha256()).update(ids.encode())
        pending_group = digests.popitem()
        yield to_record_batch(digests)
        digests = dict([pending_group])
    yield to_record_batch(digests)
