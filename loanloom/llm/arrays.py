"""NumPy helpers for ragged arrays: many short segments concatenated into one flat array."""

import numpy as np
from xxhash import xxh3_64_intdigest

# The two multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column. The first row is always true."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs that begin wherever ``is_run_start`` is true."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values[bounds[i]:bounds[i + 1]]`` for each ``i``; the bounds must cover all values."""
    sums = np.zeros(
        (len(bounds) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers.

    Key and index are packed into one integer when they fit, which sorts several times faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = (keys.astype(np.int64, copy=False) << index_bits) | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each offset of ``data`` as a big-endian integer, zero-padded at the end."""
    return np.ndarray(
        len(data), ">u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_strings(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte string. Short strings are vectorized, eight bytes at a time."""
    starts = bounds[:-1]
    lengths = np.diff(bounds)
    blocks = sliding_uint64(data)
    hashes = lengths.view(np.uint64) * _MIX_MULTIPLIERS[1]
    pending = slice(None)
    for offset in (0, 8, 16):
        excess_bits = 8 * np.maximum(offset + 8 - lengths[pending], 0).view(np.uint64)
        block = blocks[starts[pending] + offset].astype(np.uint64) >> excess_bits
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = np.flatnonzero(lengths > offset + 8)
    hashes[pending] = [
        xxh3_64_intdigest(data[bounds[index] : bounds[index + 1]]) for index in pending
    ]
    return hashes


def hash_ngrams(hashes: np.ndarray, size: int, step: int = 1) -> np.ndarray:
    """Hash every complete n-gram of ``size`` elements spaced ``step`` apart. The input hashes must be well mixed."""
    ngram_count = max(len(hashes) - (size - 1) * step, 0)
    ngram_hashes = hashes[:ngram_count].copy()
    for offset in range(step, size * step, step):
        ngram_hashes *= _MIX_MULTIPLIERS[0]
        ngram_hashes += hashes[offset : offset + ngram_count]
    return ngram_hashes
