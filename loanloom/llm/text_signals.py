"""Counts that tell prose from junk, as DataFrame expressions over one text at a time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.arrays import bind_once

REPEAT_WORDS = 5

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _repeated_window_starts(windows: Column) -> Column:
    """The ascending positions of the windows that occur more than once: sorted, they have an equal neighbour."""

    def with_equal_neighbour(entries: Column) -> Column:
        def equals(entry: Column, place: Column) -> Column:
            return entry["window"] == F.get(entries, place)["window"]

        return F.filter(
            entries,
            lambda entry, place: equals(entry, place - 1) | equals(entry, place + 1),
        )

    numbered = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    return F.sort_array(
        bind_once(F.sort_array(numbered), with_equal_neighbour)["start"]
    )


def _count_covered_words(starts: Column) -> Column:
    """How many words the windows at these ascending positions cover."""
    own = F.transform(
        starts,
        lambda start, place: F.least(
            F.get(starts, place + 1) - start, F.lit(REPEAT_WORDS)
        ),
    )
    return F.aggregate(own, F.lit(0), lambda total, n_words: total + n_words)


def _count_repeated_words(words: Column) -> Column:
    """Words inside a window that the text has twice. Only the texts that have such a window pay for a sort."""
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WORDS + 1)
    n_words = bind_once(
        F.transform(
            starts, lambda start: F.concat_ws(" ", F.slice(words, start, REPEAT_WORDS))
        ),
        lambda windows: F.when(
            _count_duplicates(windows) > 0,
            bind_once(_repeated_window_starts(windows), _count_covered_words),
        ),
    )
    return F.coalesce(F.when(F.size(words) > REPEAT_WORDS, n_words), F.lit(0))


def _signal_counts(text: Column, words: Column, lines: Column) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": _count_duplicates(lines),
        "n_repeat_words": _count_repeated_words(words),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def count_signals(texts: DataFrame) -> DataFrame:
    """``texts`` with these counts in place of its non-null ``text``. Words are separated by ASCII whitespace.

    - ``n_words``, and ``word_chars``: the code points in them;
    - ``n_symbols``: characters among ``#*$%&|<>``, and ``n_capitals``: upper-case letters;
    - ``n_lines``: lines that have a word, and ``n_dup_lines``: those of them that equal an earlier line;
    - ``n_repeat_words``: words in any occurrence of five words that follow each other more than once.
    """
    text = F.col("text")
    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    counts = bind_once(
        all_words,
        lambda words: bind_once(
            all_lines, lambda lines: _signal_counts(text, words, lines)
        ),
    )
    # Behind a generator, the counts are not computed again for each later use of them.
    return texts.select("*", F.inline(F.array(counts))).drop("text")
