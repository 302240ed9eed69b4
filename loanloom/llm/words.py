"""Word tokenization helpers for column expressions and in-task arrays. Lowercasing is ASCII-only."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.llm.arrays import lengths_to_bounds, hash_strings
from loanloom.llm.batches import to_binary_array, flatten_bytes

# The two sets of word separator bytes.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z in ``text``. Pure ASCII input uses ``lower``, which is equivalent and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def lower_bytes(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().lower(), np.uint8)


@dataclass(frozen=True)
class Words:
    """A flat array of lowercased words from a batch of texts; text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> "Words":
        """Tokenize ``texts`` into maximal runs of non-separator bytes. A null text yields no words."""
        data, text_bounds = flatten_bytes(texts)
        raw = data.tobytes()
        is_word_byte = np.frombuffer(
            raw.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
        word_bytes = np.frombuffer(
            raw.translate(bytes(range(256)).lower(), separators), np.uint8
        )
        return cls(
            to_binary_array(word_bytes, lengths_to_bounds(ends - starts + 1)),
            np.searchsorted(starts, text_bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(*flatten_bytes(self.values))
