"""Tests for the built-in report queries on the sample tables."""

import zlib

import pytest

from loanloom.llm import queries, queries_sql
from loanloom.llm.__main__ import main
from loanloom.sinks.versions import read_published
from loanloom.sources.tables import read_table
from tests.support import assert_matches_sql, run_sql, to_tuples


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.common_line_removal, queries_sql.COMMON_LINE_REMOVAL),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.repeated_substring_removal, queries_sql.REPEATED_SUBSTRING_REMOVAL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_report_matches_reference_sql(spark, small_dir, query, sql):
    assert_matches_sql(query(spark, small_dir), sql, small_dir)


def test_cli_publishes_report(spark, tiny_dir, tmp_path):
    main(["url_verdicts", "--tables", tiny_dir, "--output", str(tmp_path)])
    assert_matches_sql(
        read_published(spark, str(tmp_path)), queries_sql.URL_VERDICTS, tiny_dir
    )


def test_baseline_scores_match_sql_and_ppm_is_comparable_on_holdout(spark, small_dir):
    doc_ids = [
        doc_id
        for (doc_id,) in to_tuples(run_sql("SELECT doc_id FROM documents", small_dir))
    ]
    holdout_ids = [
        doc_id for doc_id in doc_ids if zlib.crc32(str(doc_id).encode()) % 5 == 1
    ]
    scores_df = spark.createDataFrame(
        queries.language_model_scores(spark, small_dir).toArrow()
    )
    sql = queries_sql.WORD_FREQUENCY_SCORES.format(held_out=f"doc_id IN {holdout_ids}")
    assert_matches_sql(scores_df.drop("score"), sql, small_dir)
    ppm_score, baseline_score = (
        scores_df.filter("held_out").selectExpr("sum(score)", "sum(base_score)").first()
    )
    # The word-level baseline does not encode out-of-vocabulary words byte by byte, so it is hard to beat on a small corpus.
    assert 0.9 < ppm_score / baseline_score < 1.1


def test_quality_counts_match_sql_and_verdicts_agree_with_labels(spark, small_dir):
    verdicts_df = queries.quality_verdicts(spark, small_dir)
    assert_matches_sql(verdicts_df.drop("kept"), queries_sql.QUALITY_COUNTS, small_dir)
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        read_table(spark, small_dir, "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        labelled_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rate_by_label[1] > 0.98
    assert pass_rate_by_label[0] < 0.1


def test_language_id_is_accurate_on_holdout(spark, small_dir):
    predictions_df = queries.document_languages(spark, small_dir).join(
        read_table(spark, small_dir, "documents"), "doc_id"
    )
    accuracy = (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
    )
    assert accuracy > 0.95


def test_all_sequences_except_last_are_full(spark, small_dir):
    token_counts = dict(
        queries.packed_pieces(spark, small_dir)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    )
    assert sorted(token_counts) == list(range(len(token_counts)))
    assert {
        token_counts[sequence_id] for sequence_id in range(len(token_counts) - 1)
    } == {2048}
