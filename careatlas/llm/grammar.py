"""Re-Pair grammar compression of one shard of token ids (Larsson and Moffat, 2000)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from careatlas.llm.arrays import ID_DTYPE, sizes_to_offsets

# A rule stores two symbols and a length, so it only saves space when used at least this many times.
MIN_PAIR_FREQUENCY = 4

# Each pass divides the pair frequency threshold by this factor, down to MIN_PAIR_FREQUENCY.
_FREQUENCY_STEP = 6

# Once the threshold reaches MIN_PAIR_FREQUENCY, stop when a pass removes less than this fraction of the symbols.
_MIN_GAIN = 0.03


class Grammar(NamedTuple):
    """A compressed sequence of ``symbols`` and its production rules. Symbols below ``n_terminals`` are token ids.

    Symbol ``n_terminals + k`` expands to ``left[k]`` and ``right[k]``, and ultimately to ``lengths[k]`` token ids.
    """

    n_terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in [``start``, ``stop``), using the stored lengths to skip rules outside that range."""
        symbol_lengths = np.concatenate(
            [np.ones(self.n_terminals, np.int64), self.lengths]
        )
        offsets = sizes_to_offsets(symbol_lengths[self.symbols])
        start_idx = np.searchsorted(offsets, start, "right") - 1
        stop_idx = np.searchsorted(offsets, stop)
        symbols = self.symbols[start_idx:stop_idx]
        positions = offsets[start_idx:stop_idx] - start
        token_ids = np.empty(stop - start, ID_DTYPE)
        while len(symbols):
            in_range = (positions < len(token_ids)) & (
                positions + symbol_lengths[symbols] > 0
            )
            is_rule = symbols >= self.n_terminals
            terminal_idx = np.flatnonzero(in_range & ~is_rule)
            rule_idx = np.flatnonzero(in_range & is_rule)
            token_ids[positions[terminal_idx]] = symbols[terminal_idx]
            rules = symbols[rule_idx] - self.n_terminals
            positions = positions[rule_idx]
            symbols = np.concatenate([self.left[rules], self.right[rules]])
            positions = np.concatenate(
                [positions, positions + symbol_lengths[symbols[: len(rules)]]]
            )
        return token_ids


def compress(token_ids: np.ndarray) -> Grammar:
    """Build a grammar by repeatedly replacing the most frequent pairs of adjacent symbols with new symbols.

    The original algorithm replaces one pair at a time. Here each pass replaces all pairs in a frequency band, so about
    ten vectorized passes are enough. When pairs overlap, the more frequent one takes priority.
    """
    empty_rules = np.empty(0, ID_DTYPE)
    grammar = Grammar(
        int(token_ids.max(initial=0)) + 1,
        empty_rules,
        empty_rules,
        empty_rules,
        token_ids,
    )
    threshold = len(token_ids)
    while (n_symbols := len(grammar.symbols)) > 1:
        pairs = grammar.symbols[:-1].astype(np.uint64) << 32 | grammar.symbols[1:]
        unique_pairs, counts = _find_frequent_pairs(pairs)
        threshold = max(
            min(threshold, counts.max(initial=0)) // _FREQUENCY_STEP, MIN_PAIR_FREQUENCY
        )
        # Break ties randomly: if ranked by value, each pair in an ascending sequence would be outranked by the next.
        frequent_idx = np.random.RandomState(0).permutation(
            np.flatnonzero(counts >= threshold)
        )
        grammar = _replace_pairs(
            grammar,
            pairs,
            unique_pairs[frequent_idx][np.argsort(counts[frequent_idx], kind="stable")],
        )
        if (
            threshold == MIN_PAIR_FREQUENCY
            and n_symbols - len(grammar.symbols) < _MIN_GAIN * n_symbols
        ):
            break
    return grammar


def _find_frequent_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs that occur at least ``MIN_PAIR_FREQUENCY`` times, and their counts."""
    sorted_pairs = np.sort(pairs)
    run_starts = np.flatnonzero(
        np.r_[True, sorted_pairs[1:] != sorted_pairs[:-1], True]
    )
    counts = np.diff(run_starts)
    frequent_idx = np.flatnonzero(counts >= MIN_PAIR_FREQUENCY)
    return sorted_pairs[run_starts[frequent_idx]], counts[frequent_idx]


def _replace_pairs(
    grammar: Grammar, pairs: np.ndarray, candidates: np.ndarray
) -> Grammar:
    """Add and apply a rule for each of ``candidates`` (most frequent last) that replaces more than one occurrence."""
    ranks = pc.index_in(pairs, pa.array(candidates)).fill_null(-1).to_numpy()
    # All pairs in a run of the same symbol have equal rank, so break the tie in favor of even positions.
    priority = ranks * 2
    priority[::2] += 1
    is_selected = ranks >= 0
    is_selected[1:] &= priority[1:] > priority[:-1]
    is_selected[:-1] &= priority[:-1] > priority[1:]
    positions = np.flatnonzero(is_selected)
    is_used = np.bincount(ranks[positions], minlength=len(candidates)) > 1
    positions = positions[is_used[ranks[positions]]]

    symbol_lengths = np.concatenate(
        [np.ones(grammar.n_terminals, ID_DTYPE), grammar.lengths]
    )
    left = (candidates[is_used] >> 32).astype(ID_DTYPE)
    right = candidates[is_used].astype(ID_DTYPE)
    symbols = grammar.symbols.copy()
    keep_mask = np.ones(len(grammar.symbols), bool)
    symbols[positions] = (len(symbol_lengths) - 1 + np.cumsum(is_used))[
        ranks[positions]
    ]
    keep_mask[positions + 1] = False
    return Grammar(
        grammar.n_terminals,
        np.concatenate([grammar.left, left]),
        np.concatenate([grammar.right, right]),
        np.concatenate([grammar.lengths, symbol_lengths[left] + symbol_lengths[right]]),
        symbols.compress(keep_mask),
    )
