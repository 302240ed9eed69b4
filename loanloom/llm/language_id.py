"""Byte-level and document-level language identification with a recurrent network.

The model is trained on a bounded sample, takes a few kilobytes, and runs inference without a shuffle.
Each text is processed in full as batches of fixed-size windows, so long texts cost no more per
byte than short ones.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.errors import LoanloomError
from loanloom.llm import gru
from loanloom.llm.arrays import (
    lengths_to_bounds,
    run_start_mask,
    lengths_to_segment_ids,
    find_runs,
    segment_sums,
)
from loanloom.llm.batches import Columns, flatten_bytes, map_slices
from loanloom.llm.tables import select_keyed_texts, text_or_empty
from loanloom.runtime.filesystem import StoragePath
from loanloom.runtime.literals import create_local_df
from loanloom.sinks.versions import new_version, get_published_path

UNDETERMINED = "und"
WINDOW_BYTES = 64
MAX_LANGUAGES = 1000

_WINDOWS_PER_BATCH = 512
_MODEL_FILE = "identifier.json"


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded windows of shape (window, position), and return them with the window count per text."""
    data, bounds = flatten_bytes(texts)
    lengths = np.diff(bounds)
    padded = np.insert(
        data.astype(np.int16),
        np.repeat(bounds[1:], -lengths % WINDOW_BYTES),
        gru.PADDING,
    )
    return padded.reshape(-1, WINDOW_BYTES), -(-lengths // WINDOW_BYTES)


def _training_sample(docs: DataFrame, most_examples: int, seed: int) -> pa.Table:
    """Sample up to ``most_examples`` windows, at most one per distinct text, roughly balanced across languages."""
    labelled = docs.filter(F.col("lang").isNotNull() & _has_letter()).select(
        F.col("lang").cast("string").alias("lang"),
        text_or_empty().cast("binary").alias("text"),
    )
    language_counts = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("text").alias("n_texts"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise LoanloomError(
            f"lang has more than {MAX_LANGUAGES} values; it should hold language codes"
        )
    sample_hash = F.xxhash64(F.lit(seed), "text")
    # Approximate rank of the text within its language when ordered by hash.
    approx_rank = (sample_hash / 2.0**64 + 0.5) * F.col("n_texts")
    offset = F.pmod(
        sample_hash, F.greatest(F.length("text") - WINDOW_BYTES + 1, F.lit(1))
    ).cast("int")
    return (
        labelled.join(
            F.broadcast(
                create_local_df(
                    docs.sparkSession, language_counts, "lang string, n_texts bigint"
                )
            ),
            "lang",
        )
        .select(
            approx_rank.alias("place"),
            "lang",
            F.substring("text", offset + 1, WINDOW_BYTES).alias("text"),
        )
        .filter(F.col("place") * len(language_counts) <= most_examples)
        .distinct()
        .orderBy("place", "lang", "text")
        .limit(most_examples)
        .toArrow()
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier over ``languages``. If ``languages`` is empty, it predicts ``und`` for every text."""

    languages: tuple[str, ...]
    network: gru.ByteGru | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        most_examples: int = 20_000,
        n_units: int = 8,
        n_steps: int = 300,
        seed: int = 0,
    ) -> "LanguageIdentifier":
        """Train on the ``text`` and ``lang`` columns of ``docs``, skipping null languages and texts with no letters.

        ``most_examples`` caps the number of 64-byte training windows. Sampling is based on a hash of the
        text, so it is unaffected by duplicates or partitioning. ``n_units`` is the hidden size per
        direction; increase it and ``n_steps`` to distinguish more than a dozen languages.
        """
        sample = _training_sample(docs, most_examples, seed)
        if not sample.num_rows:
            return cls((), None)
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        windows, _ = _split_into_windows(sample["text"].combine_chunks())
        return cls(
            tuple(languages), gru.train(windows.T, labels, n_units, n_steps, seed)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the languages and weights under ``path`` so that later runs make consistent predictions."""
        weights = self.network and {
            name: values.tolist() for name, values in self.network._asdict().items()
        }
        with new_version(spark, path) as version_dir:
            content = json.dumps({"languages": self.languages, "weights": weights})
            StoragePath(spark, f"{version_dir}/{_MODEL_FILE}").write_text(content)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageIdentifier":
        """Load the latest model saved to ``path``."""
        payload = json.loads(
            StoragePath(
                spark, f"{get_published_path(spark, path)}/{_MODEL_FILE}"
            ).read_text()
        )
        weights = {
            name: np.array(values, np.float32)
            for name, values in (payload["weights"] or {}).items()
        }
        return cls(
            tuple(payload["languages"]), gru.ByteGru(**weights) if weights else None
        )

    def _by_position(self, windows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's slice of ``windows`` and its probabilities, of shape (position, language, window)."""
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            window_slice = slice(start, start + _WINDOWS_PER_BATCH)
            yield window_slice, self.network.probabilities(
                np.ascontiguousarray(windows[window_slice].T)
            )

    def _readable(self, docs: DataFrame) -> DataFrame:
        """Select ``doc_id`` and ``text``, replacing text that cannot be classified with an empty string."""
        text = F.when(
            _has_letter() & F.lit(bool(self.languages)), F.col("text")
        ).otherwise("")
        return select_keyed_texts(docs).select("doc_id", text.alias("text"))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, its ``score`` and the per-language ``probabilities`` for each row.

        Probabilities are averaged over all bytes of the text, and ties for the highest are broken alphabetically.
        Null texts and texts with no letters get ``und`` and zero probabilities. Predictions depend only on
        the text, so null ids and duplicate rows are preserved and other columns are ignored.
        """
        n_languages = len(self.languages)

        def predict_batch(batch: pa.RecordBatch) -> Columns:
            windows, n_windows = _split_into_windows(batch["text"])
            window_sums = np.empty((len(windows), n_languages))
            for window_slice, probabilities in self._by_position(windows):
                window_sums[window_slice] = probabilities.sum(axis=0).T
            doc_sums = segment_sums(window_sums, lengths_to_bounds(n_windows))
            mean_probabilities = (
                doc_sums / np.where(n_windows > 0, doc_sums.sum(axis=1), 1)[:, None]
            )
            scores = np.column_stack((np.zeros(len(batch)), mean_probabilities))
            language_codes = pa.array([UNDETERMINED, *self.languages])
            keys = language_codes.take(np.tile(np.arange(n_languages) + 1, len(batch)))
            probability_map = pa.MapArray.from_arrays(
                np.arange(len(batch) + 1) * n_languages,
                keys,
                mean_probabilities.ravel(),
            )
            return (
                batch["doc_id"],
                language_codes.take(scores.argmax(axis=1)),
                scores.max(axis=1),
                probability_map,
            )

        schema = "doc_id bigint, lang_pred string, score double, probabilities map<string, double>"
        return map_slices(self._readable(docs), predict_batch, schema)

    def label_spans(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``start``, ``end`` and ``lang`` for each maximal byte span with the same predicted language.

        Use this to locate language switches within a text. Documents that ``predict`` labels ``und`` have no spans.
        """

        def label_batch(batch: pa.RecordBatch) -> Columns:
            windows, _ = _split_into_windows(batch["text"])
            labels = np.empty(windows.shape, np.int16)
            for window_slice, probabilities in self._by_position(windows):
                labels[window_slice] = probabilities.argmax(axis=1).T
            labels = labels[windows != gru.PADDING]
            bounds = flatten_bytes(batch["text"])[1]
            text_indices = lengths_to_segment_ids(np.diff(bounds))
            run_starts, lengths = find_runs(run_start_mask(text_indices, labels))
            span_starts = run_starts - bounds[text_indices[run_starts]]
            language_codes = pa.array(self.languages, pa.string()).take(
                labels[run_starts]
            )
            return (
                batch["doc_id"].take(text_indices[run_starts]),
                span_starts,
                span_starts + lengths,
                language_codes,
            )

        return map_slices(
            self._readable(docs),
            label_batch,
            "doc_id bigint, start bigint, end bigint, lang string",
        )
