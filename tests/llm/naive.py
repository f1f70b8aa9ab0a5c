"""Pure-Python reference implementations for verifying the distributed operators."""

import hashlib
import re
from collections import defaultdict
from itertools import batched
from typing import NamedTuple


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class MerkleEntry(NamedTuple):
    doc_id: int | None
    source: str | None
    position: int
    leaf: str
    subroot: str
    root: str
    proof: list[tuple[str, str]]


def hash_leaf(row: tuple) -> str:
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def compute_root_from_proof(node: str, proof: list[tuple[str, str]]) -> str:
    for left, right in proof:
        node = sha256(left + node + right)
    return node


def _build_root_and_proofs(nodes: list[str], arity: int) -> tuple[str, list[list]]:
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = list(batched(nodes, arity))
        for leaf_idx, proof in enumerate(proofs):
            group_idx, offset = divmod(leaf_idx // leaves_per_node, arity)
            proof.append(
                (
                    "".join(groups[group_idx][:offset]),
                    "".join(groups[group_idx][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            sha256("".join(group)) for group in groups
        ], leaves_per_node * arity
    return "".join(nodes), proofs


def merkle_entries(rows: list[tuple], arity: int) -> list[MerkleEntry]:
    """Build the Merkle manifest entries for (doc_id, source, lang, n_chars, text) rows."""
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], hash_leaf(row))
    ):
        rows_by_source[row[1]].append(row)
    sources = sorted(
        rows_by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        _build_root_and_proofs(
            [hash_leaf(row) for row in rows_by_source[source]], arity
        )
        for source in sources
    ]
    root, subroot_proofs = _build_root_and_proofs(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        MerkleEntry(
            row[0],
            source,
            position,
            hash_leaf(row),
            subroot,
            root,
            proofs[position] + subroot_proof,
        )
        for source, (subroot, proofs), subroot_proof in zip(
            sources, subtrees, subroot_proofs
        )
        for position, row in enumerate(rows_by_source[source])
    ]


def trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return one trie node per conversation prefix.

    Each node is (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256).
    """
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    for prefix, ids in ids_by_prefix.items():
        n_words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not children[prefix]
            saved_tokens[prefix[:depth]] += (len(ids) - 1) * n_words
    return [
        (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids),
            len(children[prefix]),
            leaf_counts[prefix],
            saved_tokens[prefix],
            sha256(
                ",".join(
                    str(conv_id)
                    for conv_id in ids
                    if len(conversations[conv_id]) == len(prefix)
                )
            ),
        )
        for prefix, ids in ids_by_prefix.items()
    ]
