"""Match many glob patterns at once with the Shift-And automaton (Baeza-Yates and Gonnet, 1992).

Each pattern position is one bit, and the bits of all patterns are packed into as many 64-bit
words as needed. Each input byte advances all patterns with one shift and two masks.

``?`` matches one character other than ``/``, ``*`` any number of such characters, and ``**`` any text. A
backslash escapes the next character. A pattern must match the entire text.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BYTES = np.arange(256)
_NO_BYTE = _BYTES < 0
_NOT_SLASH = _BYTES != ord("/")
_UTF8_CONTINUATION = (_BYTES & 0xC0) == 0x80

# State size limit per batch of texts, in 64-bit words, chosen to fit in the CPU cache.
_STATE_WORDS = 1 << 15


def escape(text: str) -> str:
    """Escape glob metacharacters so that the pattern matches ``text`` literally."""
    return re.sub(r"[\\*?]", r"\\\g<0>", text)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack booleans along the last axis into 64-bit words, least significant bit first."""
    padded = np.zeros((*bits.shape[:-1], bits.shape[-1] // 64 * 64 + 64), bool)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


@dataclass(frozen=True)
class GlobAutomaton:
    """A glob matcher with per-byte state masks for forward transitions (``enters``) and self-loops (``keeps``)."""

    enters: np.ndarray
    keeps: np.ndarray
    initial: np.ndarray
    final: np.ndarray
    final_states: np.ndarray

    @classmethod
    def compile(cls, patterns: Sequence[str]) -> "GlobAutomaton":
        transitions = []
        self_loops = []
        initial = []
        final = []
        for pattern in patterns:
            # An initial state has no incoming transition, so bits cannot shift in from the previous pattern.
            initial.append(len(transitions))
            transitions.append(_NO_BYTE)
            self_loops.append(_NO_BYTE)
            for token in re.findall(rb"\\.|\*+|.", pattern.encode(), re.DOTALL):
                if token.startswith(b"*"):
                    self_loops[-1] = _NOT_SLASH if token == b"*" else ~_NO_BYTE
                elif token == b"?":
                    transitions.append(_NOT_SLASH & ~_UTF8_CONTINUATION)
                    self_loops.append(_UTF8_CONTINUATION)
                else:
                    transitions.append(_BYTES == token[-1])
                    self_loops.append(_NO_BYTE)
            final.append(len(transitions) - 1)
        byte_masks = (
            _pack_bits(np.reshape(masks, (-1, 256)).T)
            for masks in (transitions, self_loops)
        )
        state_masks = (
            _pack_bits(np.isin(np.arange(len(transitions)), states))
            for states in (initial, final)
        )
        return cls(*byte_masks, *state_masks, np.array(final, np.int64))

    def first_match(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the index of the first matching pattern, or -1, for each text ``data[bounds[i]:bounds[i + 1]]``."""
        lengths = np.diff(bounds)
        longest_first = np.argsort(-lengths)
        matches = np.empty(len(lengths), np.int64)
        batch_size = max(1, _STATE_WORDS // len(self.initial))
        for batch_start in range(0, len(lengths), batch_size):
            text_indices = longest_first[batch_start : batch_start + batch_size]
            accepted = (
                self._read(data, bounds[text_indices], lengths[text_indices])
                & self.final
            )
            word_index = np.argmax(accepted != 0, axis=1)
            bits = accepted[np.arange(len(text_indices)), word_index]
            state = 64 * word_index + np.bitwise_count(~bits & (bits - np.uint64(1)))
            matches[text_indices] = np.where(
                bits != 0, np.searchsorted(self.final_states, state), -1
            )
        return matches

    def _read(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the active states after each text. Texts must be longest first, so unfinished ones form a prefix."""
        states = np.tile(self.initial, (len(starts), 1))
        for offset, n_unfinished in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            active = states[:n_unfinished]
            byte = data[starts[:n_unfinished] + offset]
            shifted = active << np.uint64(1)
            shifted[:, 1:] |= active[:, :-1] >> np.uint64(63)
            active[:] = (shifted & self.enters.take(byte, axis=0)) | (
                active & self.keeps.take(byte, axis=0)
            )
        return states
