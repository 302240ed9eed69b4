"""Tests for the corpus pipeline, using synthetic documents with a test case for each stage."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loanloom.llm.tables import RESULT_COLUMN
from loanloom.runtime.scratch import materialize_to_parquet
from loanloom.sinks.versions import get_published_path, read_published
from loanloom.sources.tables import read_table
from tests.llm.corpora import generate_words, with_conflicting_columns
from tests.support import assert_rows

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
BOILERPLATE_LINE = "this notice is long enough to count and stands in many documents"


def write_corpus(
    corpus_dir: Path, texts: dict[int | None, str | None], benchmark_text: str
) -> str:
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in texts.items()
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [benchmark_text]}),
        corpus_dir / "benchmark.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": [*range(80), 100], "quality": [1] * 80 + [0]}),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


def test_each_stage_drops_or_rewrites_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    *clean_texts, benchmark_text = (
        " ".join(generate_words(rng, 60)).lower() for _ in range(81)
    )
    texts = {
        doc_id: f"{text}\n{BOILERPLATE_LINE}" if doc_id < 10 else text
        for doc_id, text in enumerate(clean_texts)
    }
    texts |= {
        100: clean_texts[20].replace(" ", " | "),
        101: None,
        102: "",
        200: clean_texts[0],
        201: f"{clean_texts[30]} more",
    }
    texts |= {300: f"{clean_texts[40][:80]} {benchmark_text[:150]}"}
    corpus_dir = write_corpus(tmp_path, texts, benchmark_text)

    docs_df = read_table(spark, corpus_dir, "documents")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    expected_changes = [
        ({100, 101, 102}, {}),
        (set(), dict(enumerate(clean_texts[:9]))),
        ({200, 201}, {}),
        ({300}, {}),
    ]
    for (name, stage), (dropped_ids, rewritten_texts) in zip(
        filter_stages, expected_changes, strict=True
    ):
        docs_df = materialize_to_parquet(stage(spark, docs_df, corpus_dir), name)
        texts = {
            doc_id: text
            for doc_id, text in (texts | rewritten_texts).items()
            if doc_id not in dropped_ids
        }
        assert docs_df.columns == DOCUMENT_SCHEMA.names
        assert_rows(
            docs_df,
            [(doc_id, text, None, None, len(text)) for doc_id, text in texts.items()],
        )
    assert_rows(
        pack(spark, docs_df, corpus_dir).filter("start = 0").select("doc_id"),
        zip(range(80)),
    )


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    rng = random.Random(1)
    long_text, short_text = (
        " ".join(generate_words(rng, n_words)) for n_words in (50_000, 20)
    )
    corpus_dir = write_corpus(
        tmp_path, {1: long_text, 2: long_text, None: short_text}, "an item"
    )
    source_df = read_table(spark, corpus_dir, "documents")
    docs_df = input_df = with_conflicting_columns(source_df.union(source_df)).drop(
        RESULT_COLUMN
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = materialize_to_parquet(stage(spark, docs_df, corpus_dir), name)
    assert_rows(docs_df.filter("start = 0").select("doc_id"), [(1,), (None,), (None,)])


def test_cli_publishes_fixed_length_sequences_and_stage_row_counts(spark, tmp_path):
    rng = random.Random(2)
    text, benchmark_text = (
        " ".join(generate_words(rng, n_words)) for n_words in (1000, 30)
    )
    corpus_dir = write_corpus(
        tmp_path, {1: text, 2: text, 3: "short", 4: benchmark_text}, benchmark_text
    )
    output_dir = str(tmp_path / "out")
    corpus_pipeline.main(
        [
            "--tables",
            corpus_dir,
            "--output",
            output_dir,
            "--work",
            str(tmp_path / "work"),
        ]
    )
    sequences = read_published(spark, output_dir).collect()
    assert len(sequences) > 1 and {len(sequence.ids) for sequence in sequences} == {
        4 * 2048
    }
    assert json.loads(
        Path(
            get_published_path(spark, output_dir), corpus_pipeline.ROW_COUNTS_FILE
        ).read_text()
    ) == {
        "documents": 4,
        "quality_rules": 3,
        "line_dedup": 3,
        "near_duplicates": 2,
        "decontamination": 1,
        "packing": len(sequences),
        "sequences": len(sequences),
    }


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    corpus_dir = write_corpus(tmp_path, {1: "a", 2: "b", 3: "c"}, "an item")
    work_dir = str(tmp_path / "work")
    started_stages = []

    def make_filter_stage(name: str, condition: str):
        def stage(spark, docs_df, sf_dir):
            started_stages.append(name)
            return docs_df.filter(condition)

        return name, stage

    first_stage = make_filter_stage("first", "doc_id > 1")
    failing_stage = make_filter_stage(
        "second", "assert_true(doc_id < 3, 'stopped') IS NULL"
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, failing_stage])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_stages(spark, corpus_dir, work_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_filter_stage("second", "doc_id < 3")],
    )
    assert_rows(
        corpus_pipeline.run_stages(spark, corpus_dir, work_dir)["second"].select(
            "doc_id", "text"
        ),
        [(2, "b")],
    )
    assert started_stages == ["first", "second", "second"]

    write_corpus(tmp_path, {1: "another corpus in the same place"}, "an item")
    with pytest.raises(SystemExit, match="other input tables"):
        corpus_pipeline.main(
            [
                "--tables",
                corpus_dir,
                "--output",
                str(tmp_path / "out"),
                "--work",
                work_dir,
            ]
        )


def test_empty_corpus_runs_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {}, "an item")).isEmpty()
