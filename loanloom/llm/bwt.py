"""Build and merge Burrows-Wheeler transforms (BWTs) of passage shards (Holt and McMillan, 2014).

A shard is a cyclic string of separator-terminated passages followed by one sentinel. Its rows are the
sorted rotations, and its BWT is the symbol preceding each. Merging only computes how the rows of
the shards interleave: it needs neither the texts nor their suffix arrays, and never compares suffixes.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from loanloom.llm.arrays import lengths_to_bounds, run_start_mask, stable_argsort

_SENTINEL, _SEPARATOR, _FIRST_BYTE = 0, 1, 2


class Shard(NamedTuple):
    """A shard's BWT, the ``lengths`` of its passages, and the rows that start at their separators."""

    transform: np.ndarray
    lengths: np.ndarray
    end_rows: np.ndarray


def _compact_alphabet(symbols: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Return dense codes for the symbols, their bit width, and how many fit in an int64 alongside a row index."""
    codes = np.cumsum(np.bincount(symbols) > 0) - 1
    bits = max(int(codes[-1]).bit_length(), 1)
    return codes.take(symbols), bits, (63 - len(symbols).bit_length()) // bits


def _rotation_ranks(text: np.ndarray) -> np.ndarray:
    """Compute the sort rank of each rotation, using prefix doubling on the rows that are still tied."""
    codes, bits, depth = _compact_alphabet(text)
    keys = np.zeros(len(text), np.int64)
    for offset in range(depth):
        keys = (keys << bits) | np.roll(codes, -offset)
    ranks = np.empty(len(text), np.int64)
    rows = np.arange(len(text))
    positions = np.arange(len(text))
    while len(rows):
        order = stable_argsort(keys)
        positions = positions.take(order)
        is_run_start = run_start_mask(keys.take(order))
        ranks[positions] = group_ranks = np.maximum.accumulate(rows * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        rows = rows.take(tied)
        positions = positions.take(tied)
        keys = group_ranks.take(tied) * len(text) + ranks.take(
            positions + depth, mode="wrap"
        )
        depth *= 2
    return ranks


def transform_shard(data: np.ndarray, bounds: np.ndarray) -> Shard:
    """Build the BWT shard for the passages ``data[bounds[i]:bounds[i + 1]]``."""
    text = np.append(
        np.insert(data.astype(np.uint16) + _FIRST_BYTE, bounds[1:], _SEPARATOR),
        np.uint16(_SENTINEL),
    )
    ranks = _rotation_ranks(text)
    transform = np.empty_like(text)
    transform[ranks] = np.roll(text, 1)
    return Shard(
        transform, np.diff(bounds), ranks[bounds[1:] + np.arange(len(bounds) - 1)]
    )


class ShardSet:
    """A collection of shards, with rows and passages numbered consecutively across all of them."""

    def __init__(self, shards: Sequence[Shard]):
        offsets = lengths_to_bounds([len(shard.transform) for shard in shards])
        self.transform = np.concatenate([shard.transform for shard in shards])
        self.lengths = np.concatenate([shard.lengths for shard in shards])
        self._end_rows = np.concatenate(
            [offset + shard.end_rows for offset, shard in zip(offsets, shards)]
        )
        # Last-to-first (LF) mapping: maps each row to the row in the same shard that starts one symbol earlier.
        self._earlier = np.empty(len(self.transform), np.int64)
        for offset, shard in zip(offsets, shards):
            self._earlier[offset + np.argsort(shard.transform, kind="stable")] = (
                offset + np.arange(len(shard.transform))
            )

    def merge(
        self, depth: int, max_symbols_per_pass: int = 64
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows sorted by their first ``depth`` symbols, and their longest common prefix (LCP) array.

        The interleave starts as the concatenated shards. Each radix sort pass reads the symbols preceding each
        row in the current interleave and stably buckets the rows that start with them, extending the sorted
        prefix by that many symbols. Adjacent rows stay in the same block while they come from the same block
        and read the same symbols, which gives each row's LCP with the previous row, rounded down to whole passes.
        """
        codes, bits, symbols_per_key = _compact_alphabet(self.transform)
        stride = min(symbols_per_key, max_symbols_per_pass, depth)
        strides = [stride] * (depth // stride) + [depth % stride] * (depth % stride > 0)
        lf_tables = {}
        preceding = np.zeros(len(codes), np.int64)
        lf_rows = np.arange(len(codes))
        for n_symbols in range(1, stride + 1):
            preceding = preceding | (codes.take(lf_rows) << bits * (n_symbols - 1))
            lf_rows = self._earlier.take(lf_rows)
            if n_symbols in strides:
                lf_tables[n_symbols] = preceding, lf_rows

        interleave = np.arange(len(codes))
        block_ids, lcp = np.zeros((2, len(codes)), np.int32)
        for n_symbols in strides:
            preceding, lf_rows = lf_tables[n_symbols]
            symbols = preceding.take(interleave)
            order = stable_argsort(symbols)
            interleave = lf_rows.take(interleave).take(order)
            is_block_start = run_start_mask(symbols.take(order), block_ids.take(order))
            block_ids = np.cumsum(is_block_start, dtype=np.int32)
            lcp += ~is_block_start * np.int32(n_symbols)
        return interleave, lcp

    def rows_of_bytes(self) -> np.ndarray:
        """Return the row that starts at each passage byte, by traversing all passages backwards in lockstep."""
        longest_first = np.argsort(-self.lengths)
        lengths = self.lengths[longest_first]
        rows = self._end_rows[longest_first]
        ends = np.cumsum(self.lengths)
        byte_rows = np.empty(ends[-1], np.int64)
        ends = ends[longest_first]
        for n_steps, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])).tolist(), 1
        ):
            rows = self._earlier.take(rows[:n_active])
            byte_rows[ends[:n_active] - n_steps] = rows
        return byte_rows
