"""A smoothed unigram model, used as a baseline for other language models."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.scoring import CountModel, count_events
from loanloom.llm.tables import settled
from loanloom.llm.words import Words

_END_OF_TEXT = 0


def _extract_token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(texts)
    keys = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_OF_TEXT)
    return keys, words.bounds + np.arange(len(words.bounds))


def train_unigram(docs: DataFrame, smoothing: float = 0.5) -> CountModel:
    """Train a unigram model on lowercased words split on ASCII whitespace, plus one end-of-text token per row.

    With ``N`` total tokens and vocabulary size ``V``, a token seen ``c`` times has probability
    (c + smoothing) / (N + smoothing * (V + 1)). Duplicate rows are counted each time, and null texts are
    treated as empty. Words are identified by 64-bit hashes.
    """
    counts = settled(count_events(docs, _extract_token_keys), "word-counts")
    n_tokens, vocab_size = counts.agg(F.sum("count"), F.count("*")).first()
    total = (n_tokens or 0) + smoothing * (vocab_size + 1)
    known_events = counts.withColumn(
        "log_prob", F.log10((F.col("count") + smoothing) / total)
    )
    return CountModel(
        _extract_token_keys,
        known_events,
        lambda df: df.withColumn("log_prob", F.lit(math.log10(smoothing / total))),
    )
