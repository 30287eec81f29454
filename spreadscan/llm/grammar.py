"""Re-Pair compression of an id sequence (Larsson and Moffat, "Off-line dictionary-based compression", 2000)."""

from typing import NamedTuple

import numpy as np

from spreadscan.llm.ragged import prefix_sums

# Storing a rule costs about four symbols, and each use saves one.
MIN_PAIR_COUNT = 5
# Each pass replaces all pairs whose count is within this factor of the highest, not just the top pair.
_MAX_COUNT_RATIO = 64
# Stop once a pass over all frequent pairs shrinks the sequence by less than this fraction.
_MIN_SAVINGS_RATIO = 0.02

_SLOTS_PER_PAIR = 8
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Grammar(NamedTuple):
    """A compressed sequence and the rules needed to expand it.

    Symbol ``s`` is either the terminal id ``terminals[s]`` or the symbol pair ``rules[s - len(terminals)]``.
    ``expansions`` holds the number of ids each rule expands to.
    """

    terminals: np.ndarray
    rules: np.ndarray
    expansions: np.ndarray
    sequence: np.ndarray

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only the rules that overlap that range."""
        num_terminals = len(self.terminals)
        lengths = np.concatenate([np.ones(num_terminals, np.int64), self.expansions])
        offsets = prefix_sums(lengths[self.sequence])
        start, stop = np.clip(
            [start, offsets[-1] if stop is None else stop], 0, offsets[-1]
        )
        decoded = np.empty(max(stop - start, 0), self.sequence.dtype)
        is_partial = len(decoded) < offsets[-1]
        symbols = self.sequence
        offsets = offsets[:-1] - start
        while len(symbols):
            if is_partial:
                in_range = (offsets < len(decoded)) & (offsets + lengths[symbols] > 0)
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            terminal_indices = np.flatnonzero(symbols < num_terminals)
            rule_indices = np.flatnonzero(symbols >= num_terminals)
            decoded[offsets[terminal_indices]] = symbols[terminal_indices]
            (left, right), offsets = (
                self.rules.take(symbols[rule_indices] - num_terminals, axis=0).T,
                offsets[rule_indices],
            )
            symbols = np.concatenate([left, right])
            offsets = np.concatenate([offsets, offsets + lengths.take(left)])
        return self.terminals.take(decoded)


def get_symbol_dtype(num_symbols: int) -> np.dtype:
    """Return the narrowest storage dtype (16 or 32 bits) for a grammar with ``num_symbols`` symbols."""
    return np.dtype("<u2" if num_symbols < 1 << 16 else "<u4")


def compress(ids: np.ndarray, min_count: int = MIN_PAIR_COUNT) -> Grammar:
    """Build a grammar by repeatedly replacing frequent adjacent pairs with new symbols, most frequent first."""
    is_present = np.zeros(int(ids.max(initial=0)) + 1, bool)
    is_present[ids] = True
    terminals = np.flatnonzero(is_present).astype(ids.dtype)
    sequence = prefix_sums(is_present).astype(np.uint32).take(ids)
    lengths = np.ones(len(terminals), np.uint32)
    rules = np.empty((0, 2), np.uint32)
    threshold = len(ids)
    while len(sequence) > 1:
        num_symbols = len(lengths)
        prev_length = len(sequence)
        pairs = (
            sequence[:-1].astype(
                np.uint32 if num_symbols < 1 << 16 else np.uint64, copy=False
            )
            * num_symbols
            + sequence[1:]
        )
        frequent_pairs, counts = _find_frequent_pairs(pairs, min_count)
        threshold = max(
            min_count, min(threshold // 4, counts.max(initial=0) // _MAX_COUNT_RATIO)
        )
        frequent_pairs = frequent_pairs[counts >= threshold]
        positions, ranks = _select_replacement_positions(
            _rank_pairs(pairs, frequent_pairs)
        )

        # After resolving overlaps, a pair may have too few occurrences left to justify a rule.
        meets_min_count = np.bincount(ranks, minlength=len(frequent_pairs)) >= min_count
        new_rules = np.stack(
            np.divmod(frequent_pairs[meets_min_count], num_symbols), axis=1
        ).astype(np.uint32)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate([lengths, lengths[new_rules].sum(1, np.uint32)])
        replace_indices = np.flatnonzero(meets_min_count.take(ranks))
        positions = positions[replace_indices]
        sequence[positions] = (num_symbols + prefix_sums(meets_min_count)).take(
            ranks[replace_indices]
        )
        keep_mask = np.ones(prev_length, bool)
        keep_mask[1:][positions] = False
        sequence = sequence.take(np.flatnonzero(keep_mask))
        if threshold == min_count and len(positions) < _MIN_SAVINGS_RATIO * prev_length:
            break
    symbol_dtype = get_symbol_dtype(len(lengths))
    return Grammar(
        terminals,
        rules.astype(symbol_dtype),
        lengths[len(terminals) :],
        sequence.astype(symbol_dtype),
    )


def _find_frequent_pairs(
    pairs: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs that occur at least ``min_count`` times and their counts, by ascending count."""
    sorted_pairs = np.sort(pairs)
    run_ends = np.append(
        np.flatnonzero(sorted_pairs[1:] != sorted_pairs[:-1]), len(sorted_pairs) - 1
    )
    counts = np.diff(run_ends, prepend=-1)
    frequent_indices = np.flatnonzero(counts >= min_count)
    frequent_indices = frequent_indices[
        np.argsort(counts[frequent_indices], kind="stable")
    ]
    return sorted_pairs[run_ends[frequent_indices]], counts[frequent_indices]


def _rank_pairs(pairs: np.ndarray, frequent_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's 1-based index in ``frequent_pairs``, or 0 if it is absent.

    On a hash collision, the less frequent pair also gets 0 and is deferred to a later pass.
    """
    key_bits = 8 * pairs.itemsize
    table_bits = (_SLOTS_PER_PAIR * len(frequent_pairs) + 1).bit_length()
    multiplier = pairs.dtype.type(_HASH_MULTIPLIER >> (64 - key_bits) | 1)
    hash_table = np.zeros(1 << table_bits, get_symbol_dtype(len(frequent_pairs)))
    np.maximum.at(
        hash_table,
        frequent_pairs * multiplier >> (key_bits - table_bits),
        np.arange(1, len(frequent_pairs) + 1, dtype=hash_table.dtype),
    )
    ranks = hash_table.take(
        (pairs * multiplier >> (key_bits - table_bits)).astype(np.intp)
    )
    return ranks * (np.insert(frequent_pairs, 0, 0).take(ranks) == pairs)


def _select_replacement_positions(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return non-overlapping positions to replace and their 0-based ranks.

    Select pairs that outrank both overlapping neighbours, and every second position in a run of identical pairs.
    """
    padded = np.pad(ranks, 1)
    is_selected = (ranks > padded[:-2]) & (ranks >= padded[2:])
    tied_positions = np.flatnonzero((ranks == padded[:-2]) & (ranks > 0))
    run_starts = np.maximum.accumulate(
        np.where(np.diff(tied_positions, prepend=-1) > 1, tied_positions - 1, 0)
    )
    is_selected[tied_positions] = ((tied_positions - run_starts) % 2 == 0) & (
        ranks[tied_positions] >= padded[tied_positions + 2]
    )
    positions = np.flatnonzero(is_selected)
    return positions, ranks[positions] - 1
