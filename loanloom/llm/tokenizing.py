"""Encode texts as token ids using a ``tokenizers`` definition.

A byte-level BPE never merges a non-whitespace character with the whitespace that follows it. Texts are
therefore split into fragments at those boundaries, and each worker caches the token ids per fragment,
which avoids tokenizing about 90% of words. All other tokenizers receive the full texts.
"""

import json
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from loanloom.llm.arrays import lengths_to_bounds, concat_ranges, hash_strings
from loanloom.llm.batches import to_binary_array, flatten_bytes

# A flat array of token ids and each text's offsets into that array.
Encoded = tuple[np.ndarray, np.ndarray]

# The fragment cache uses 32 MB for its slots and 32 MB for token ids.
_N_SLOTS = 1 << 21
_POOL_IDS = 8 << 20
_FRAGMENTS_PER_CALL = 200


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> Encoded:
    strings = [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_bounds(
        list(map(len, ids))
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and model["type"] == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token[name]
            for token in config["added_tokens"]
            for name in ("lstrip", "rstrip", "single_word")
        )
        and all(
            "!" <= character <= "~"
            for token in config["added_tokens"]
            for character in token["content"]
        )
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Flag the offsets, from 0 to ``len(data)``, where a space or newline follows a known non-whitespace character."""
    is_non_space = (data > 0x20) & (data < 0x7F)
    # The two-byte characters from U+00C0 to U+07FF include no whitespace.
    is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & is_non_space[:-1]
    return split_mask


class _FragmentEncoder:
    """An encoder that caches fragment token ids in a pool, keyed by 64-bit hash. Slot collisions evict old entries."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget(_POOL_IDS)

    def _forget(self, pool_size: int) -> None:
        self._slots = np.zeros(
            _N_SLOTS, [("hash", np.uint64), ("start", np.uint32), ("length", np.uint32)]
        )
        self._pool, self._n_pooled = np.empty(pool_size, np.uint32), 0

    def _learn(self, fragments: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Tokenize and cache new fragments, concatenating them where safe, and return their cache entries."""
        data, bounds = flatten_bytes(fragments)
        is_chunk_boundary = ~_safe_split_mask(data)[bounds]
        is_chunk_boundary[::_FRAGMENTS_PER_CALL] = True
        ids, _ = _encode_full_texts(
            self._tokenizer, to_binary_array(data, bounds[is_chunk_boundary])
        )
        id_bounds = np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), bounds)
        entries = np.empty(len(hashes), self._slots.dtype)
        entries["hash"] = hashes
        entries["start"], entries["length"] = self._n_pooled + id_bounds[:-1], np.diff(
            id_bounds
        )
        self._slots[hashes % _N_SLOTS] = entries
        self._pool[self._n_pooled : self._n_pooled + len(ids)] = ids
        self._n_pooled += len(ids)
        return entries

    def __call__(self, texts: pa.Array) -> Encoded:
        data, text_bounds = flatten_bytes(texts)
        if self._n_pooled + len(data) > len(self._pool):
            self._forget(max(_POOL_IDS, len(data)))
        split_mask = _safe_split_mask(data)
        split_mask[text_bounds] = True
        bounds = np.flatnonzero(split_mask)
        hashes = hash_strings(data, bounds)
        entries = self._slots.take((hashes % _N_SLOTS).view(np.int64))
        cache_misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        entries[cache_misses] = self._learn(
            to_binary_array(data, bounds).take(cache_misses[first_indices]), new_hashes
        ).take(inverse)
        lengths = entries["length"].astype(np.int64)
        ids = self._pool.take(concat_ranges(entries["start"], lengths))
        return ids, lengths_to_bounds(lengths)[np.searchsorted(bounds, text_bounds)]


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Callable[[pa.Array], Encoded]:
    """Return an encoder for non-null texts. It adds no special tokens and is cached across tasks."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _is_plain_byte_level(json.loads(tokenizer_json)):
        return _FragmentEncoder(tokenizer)
    return partial(_encode_full_texts, tokenizer)
