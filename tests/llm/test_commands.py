"""Tests for the CLI commands that publish operator output, using synthetic documents and pages."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanloom.llm.__main__ import main
from loanloom.llm.queries import default_tokenizer_path
from loanloom.sinks.versions import read_published
from tests.support import assert_rows


def write_input_table(path: Path, **columns: list) -> str:
    pq.write_table(pa.table(columns), path)
    return str(path)


@pytest.fixture
def result_of(spark, tmp_path):
    def run_command(*args: str):
        main([*args, "--output", str(tmp_path / "result")])
        return read_published(spark, str(tmp_path / "result"))

    return run_command


def test_filter_quality_applies_cutoffs_only_when_false_rejection_bound_is_met(
    tmp_path, result_of
):
    prose = "one two three four five six seven eight nine ten"
    texts = [prose] * 20 + [prose.replace(" ", " ||| ")]
    ids = [*range(21)]
    docs_path = write_input_table(
        tmp_path / "docs", doc_id=ids, text=texts, source=["web"] * 21
    )
    labels_path = write_input_table(
        tmp_path / "labels", doc_id=ids, quality=[1] * 20 + [0]
    )
    command = (
        "filter-quality",
        "--documents",
        docs_path,
        "--labels",
        labels_path,
        "--stratum",
        "source",
    )
    assert result_of(*command, "--cutoffs").isEmpty()
    cutoffs_df = result_of(*command, "--false-rejection", "0.2", "--cutoffs")
    assert_rows(
        cutoffs_df.select("stratum", "n_good", "bad_rejected", "symbols_per_word"),
        [("web", 20, 1, 1.0)],
    )
    assert_rows(
        result_of(*command, "--false-rejection", "0.2").select("doc_id"), zip(range(20))
    )


def test_remove_common_lines_keeps_line_in_last_document(tmp_path, result_of):
    docs_path = write_input_table(
        tmp_path / "docs", doc_id=[1, 2], text=["a\nMenu", "menu\nb"]
    )
    deduped_df = result_of(
        "remove-common-lines",
        "--documents",
        docs_path,
        "--min-chars",
        "4",
        "--min-documents",
        "2",
    )
    assert_rows(deduped_df, [(1, "a"), (2, "menu\nb")])


def test_near_duplicates_are_dropped_or_counted_at_similarity_threshold(
    tmp_path, result_of
):
    docs_path = write_input_table(
        tmp_path / "docs",
        doc_id=[1, 2, 3, 4],
        text=["a b c", "b c d", "c d e", "x y z"],
    )
    command = (
        "drop-near-duplicates",
        "--documents",
        docs_path,
        "--shingle-words",
        "1",
        "--percent",
        "50",
    )
    assert_rows(result_of(*command), [(1, "a b c"), (4, "x y z")])
    assert_rows(
        result_of(*command, "--links"), [(1, 1, 1), (2, 1, 2), (3, 1, 1), (4, 4, 0)]
    )


def test_decontaminate_drops_documents_or_reports_spans(tmp_path, result_of):
    docs_path = write_input_table(
        tmp_path / "docs",
        doc_id=[1, 2],
        text=["so: What is two plus three?", "what is it"],
    )
    benchmark_path = write_input_table(
        tmp_path / "items", item_id=["sum"], text=["what is two plus two"]
    )
    command = (
        "decontaminate",
        "--documents",
        docs_path,
        "--benchmark",
        benchmark_path,
        "--window-words",
        "3",
    )
    assert_rows(result_of(*command), [(2, "what is it")])
    spans_df = result_of(*command, "--spans").selectExpr(
        "doc_id", "item_ids[0]", "inline(spans)"
    )
    assert_rows(spans_df, [(1, "sum", 1, 5)])


def test_pack_builds_sequences_of_requested_length(tmp_path, result_of):
    docs_path = write_input_table(
        tmp_path / "docs", doc_id=[1, 2], text=["a b c d", None]
    )
    options = (
        "--tokenizer",
        default_tokenizer_path(),
        "--end-id",
        "7",
        "--sequence-tokens",
        "4",
    )
    sequences_df = result_of("pack", "--documents", docs_path, *options).selectExpr(
        "sequence_id", "n_tokens", "length(ids)"
    )
    assert_rows(sequences_df, [(0, 4, 16), (1, 2, 16)])


def test_saved_language_identifier_labels_unseen_documents(tmp_path, result_of):
    train_path = write_input_table(
        tmp_path / "training",
        doc_id=[1, 2],
        text=["abba " * 20, "xyyx " * 20],
        lang=["ab", "xy"],
    )
    docs_path = write_input_table(
        tmp_path / "docs", doc_id=[3, 4, 5], text=["xyyx xyyx", "abba", None]
    )
    model_path = str(tmp_path / "m")
    main(["train-language-id", "--documents", train_path, "--output", model_path])
    command = "label-languages", "--documents", docs_path, "--model", model_path
    assert_rows(
        result_of(*command).select("doc_id", "lang_pred"),
        [(3, "xy"), (4, "ab"), (5, "und")],
    )
    assert_rows(result_of(*command, "--spans"), [(3, 0, 9, "xy"), (4, 0, 4, "ab")])


def test_saved_language_model_gives_gibberish_higher_cross_entropy(tmp_path, result_of):
    train_path = write_input_table(
        tmp_path / "training", doc_id=[*range(20)], text=["the cat sat on the mat"] * 20
    )
    docs_path, model_path = write_input_table(
        tmp_path / "docs", doc_id=[1, 2], text=["the mat", "qzx#jkw"]
    ), str(tmp_path / "m")
    main(
        ["train-ppm", "--documents", train_path, "--order", "2", "--output", model_path]
    )
    cross_entropy = dict(
        result_of("score-texts", "--documents", docs_path, "--model", model_path)
        .drop("log_prob")
        .collect()
    )
    assert 0 < cross_entropy[1] < 1 and cross_entropy[2] > 8


def test_judge_urls_applies_first_matching_rule_and_rejects_invalid_rules(
    tmp_path, result_of
):
    urls = ["http://a.test/ok/1", "http://www.a.test/no", "http://b.test/"]
    rules_path = tmp_path / "rules.txt"
    command = (
        "judge-urls",
        "--pages",
        write_input_table(tmp_path / "pages", page_id=[1, 2, 3], url=urls),
        "--rules",
        str(rules_path),
    )
    rules_path.write_text(
        "# one site\n\nallow *.a.test/ok/**\r\n  block\t*.a.test/** \n"
    )
    assert_rows(
        result_of(*command).select("page_id", "verdict"),
        [(1, "allow"), (2, "block"), (3, "allow")],
    )
    for invalid_rule in ("deny **", "block"):
        rules_path.write_text(f"allow *.a.test/**\n{invalid_rule}")
        with pytest.raises(SystemExit, match="line 2"):
            result_of(*command)


def test_remove_repeats_publishes_deduplicated_text(tmp_path, result_of):
    passage = "a passage that is long enough to count as a repeat when it comes again"
    docs_path = write_input_table(
        tmp_path / "docs", doc_id=[1, 2], text=[passage, f"<{passage}>"]
    )
    deduped_df = result_of("remove-repeats", "--documents", docs_path).select(
        "doc_id", "kept"
    )
    assert_rows(deduped_df, [(1, passage.encode()), (2, b"<>")])


def test_pages_round_trip_through_warc(tmp_path, result_of):
    pages_path = write_input_table(
        tmp_path / "pages", page_id=[1], url=["http://a.test/"], html=["<p>"]
    )
    archive_path = str(tmp_path / "a")
    main(
        [
            "write-warc",
            "--pages",
            pages_path,
            "--date",
            "2024-03-04T08:00:00Z",
            "--output",
            archive_path,
        ]
    )
    records_df = result_of("read-warc", "--archive", archive_path)
    assert_rows(
        records_df.select("page_id", "url", "payload"), [(1, "http://a.test/", b"<p>")]
    )
