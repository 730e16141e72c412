"""Re-Pair compression of one shard of token ids (Larsson and Moffat, "Off-line dictionary-based compression")."""

from typing import NamedTuple

import numpy as np

from spendlens.llm.batches import lengths_to_offsets

# A rule takes as much space as four symbols, so a pair must occur at least five times to save space.
_MIN_PAIR_COUNT = 5
_SLOTS_PER_PAIR = 16


class Grammar(NamedTuple):
    """A compressed sequence of ``symbols`` that expands to token ids.

    A symbol ``s < len(alphabet)`` is a terminal for the id ``alphabet[s]``. Any other is a nonterminal
    for the pair ``rules[s - len(alphabet)]``. ``lengths`` holds the expanded length of each rule.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the token ids in ``[start, stop)``, expanding only the symbols that cover that range."""
        num_terminals = len(self.alphabet)
        lengths = np.concatenate([np.ones(num_terminals, np.int64), self.lengths])
        offsets = lengths_to_offsets(lengths.take(self.symbols))
        first = np.searchsorted(offsets, start, side="right") - 1
        last = np.searchsorted(offsets, stop)
        base_offset = offsets[first]
        symbols = self.symbols[first:last]
        expanded = np.empty(offsets[last] - base_offset, symbols.dtype)
        offsets = offsets[first:last] - base_offset
        while len(symbols):
            expanded[offsets] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= num_terminals)
            left, right = self.rules.take(
                symbols.take(nonterminal_indices) - num_terminals, axis=0
            ).T
            offsets = offsets.take(nonterminal_indices)
            symbols = np.concatenate([left, right])
            offsets = np.concatenate([offsets, offsets + lengths.take(left)])
        return self.alphabet.take(expanded[start - base_offset : stop - base_offset])


def compress(token_ids: np.ndarray) -> Grammar:
    """Repeatedly replace frequent adjacent pairs with new symbols until no further rule would save space.

    Each pass replaces many pairs; where two overlap, the more frequent one wins. Once a pair is too
    rare, so is every later pair across the same symbol boundary. Each pass therefore scans only the
    active boundaries, which quickly become few. Symbols widen from two bytes to four when needed.
    """
    alphabet = np.flatnonzero(np.bincount(token_ids)).astype(np.uint32)
    id_to_symbol = np.zeros(
        int(alphabet.max(initial=0)) + 1, _get_symbol_dtype(len(alphabet))
    )
    id_to_symbol[alphabet] = np.arange(len(alphabet))
    symbols = id_to_symbol.take(token_ids)
    rules = [np.empty((0, 2), id_to_symbol.dtype)]
    lengths = np.ones(len(alphabet), np.uint32)
    keep_mask = np.ones(len(symbols), bool)
    # Positions of the left and right symbols at each active boundary.
    left = np.arange(len(symbols) - 1)
    right = np.arange(1, len(symbols))
    while len(left):
        # Pack each adjacent pair into one integer of twice the width.
        pairs = (
            np.stack([symbols.take(left), symbols.take(right)], axis=1)
            .view(f"u{2 * symbols.itemsize}")
            .ravel()
        )
        overlaps = right[:-1] == left[1:]
        self_overlaps = _find_alternating_overlaps(pairs, overlaps)
        frequent_pairs = _find_frequent_pairs(np.delete(pairs, self_overlaps))
        ranks, is_active = _rank_pairs(pairs, frequent_pairs)
        ranks[self_overlaps] = 0
        selected, is_used = _select_replacements(ranks, overlaps, len(frequent_pairs))

        new_rules = frequent_pairs[is_used].view(symbols.dtype).reshape(-1, 2)
        symbols = symbols.astype(
            _get_symbol_dtype(len(lengths) + len(new_rules)), copy=False
        )
        symbols[left.take(selected)] = (len(lengths) - 1 + np.cumsum(is_used)).take(
            ranks.take(selected) - 1
        )
        keep_mask[right.take(selected)] = is_active[selected] = False
        rules.append(new_rules)
        lengths = np.concatenate(
            [lengths, lengths[new_rules].sum(axis=1, dtype=np.uint32)]
        )
        with_successor = selected.compress(np.append(overlaps, False).take(selected))
        left[with_successor + 1] = left.take(with_successor)
        active_indices = np.flatnonzero(is_active)
        left = left.take(active_indices)
        right = right.take(active_indices)
    all_rules = np.concatenate(rules, dtype=symbols.dtype)
    return Grammar(
        alphabet, all_rules, lengths[len(alphabet) :], symbols.compress(keep_mask)
    )


def _get_symbol_dtype(num_symbols: int) -> type:
    return np.uint16 if num_symbols <= 1 << 16 else np.uint32


def _find_alternating_overlaps(pairs: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
    """Return the index of every second pair in each run of one symbol. These overlap and cannot also be replaced."""
    run_indices = np.flatnonzero(overlaps & (pairs[1:] == pairs[:-1])) + 1
    first_repeat = np.maximum.accumulate(
        np.where(np.diff(run_indices, prepend=-1) > 1, run_indices, 0)
    )
    return run_indices[(run_indices - first_repeat) % 2 == 0]


def _find_frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """Return the pairs that occur at least ``_MIN_PAIR_COUNT`` times, in ascending order of frequency."""
    pairs.sort()
    shifted = pairs[_MIN_PAIR_COUNT - 1 :]
    distinct, counts = np.unique(
        shifted.compress(shifted == pairs[: len(shifted)]), return_counts=True
    )
    return distinct[np.argsort(counts, kind="stable")]


def _rank_pairs(
    pairs: np.ndarray, frequent_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's 1-based rank in ``frequent_pairs`` (0 if absent) and a mask of possibly frequent pairs.

    A pair whose hash collides with a more frequent pair also gets rank 0 and is deferred to the next pass.
    """
    pair_bits = 8 * pairs.itemsize
    slot_bits = (_SLOTS_PER_PAIR * len(frequent_pairs) + 1).bit_length()
    golden_ratio = pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - pair_bits))
    hash_table = np.zeros(1 << slot_bits, _get_symbol_dtype(len(frequent_pairs) + 1))
    hash_table[frequent_pairs * golden_ratio >> (pair_bits - slot_bits)] = np.arange(
        1, len(frequent_pairs) + 1
    )
    ranks = hash_table.take(
        (pairs * golden_ratio >> (pair_bits - slot_bits)).astype(np.intp)
    )
    return ranks * (np.insert(frequent_pairs, 0, 0).take(ranks) == pairs), ranks > 0


def _select_replacements(
    ranks: np.ndarray, overlaps: np.ndarray, num_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the boundaries to replace and a mask of the frequent pairs that they use.

    A boundary must outrank those it overlaps, and its pair must do so at least ``_MIN_PAIR_COUNT`` times.
    """
    is_local_max = ranks > 0
    is_local_max[1:] &= ~overlaps | (ranks[1:] > ranks[:-1])
    is_local_max[:-1] &= ~overlaps | (ranks[:-1] > ranks[1:])
    candidates = np.flatnonzero(is_local_max)
    pair_indices = ranks.take(candidates).astype(np.intp) - 1
    is_used = np.bincount(pair_indices, minlength=num_pairs) >= _MIN_PAIR_COUNT
    return candidates.compress(is_used.take(pair_indices)), is_used
