"""Tests for line deduplication against a pure-Python reference implementation."""

import random
import re
from collections import defaultdict

from loanloom.llm.line_dedup import deduplicate_lines, without_common_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Document,
    documents,
    lower,
    assign_random_ids,
)
from tests.support import assert_rows, get_executed_plan


def compute_expected_dedup(rows: list[Document]) -> list[tuple]:
    def normalize(line: str) -> str:
        return lower(line.strip(" \t\n\v\f\r"))

    ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 40:
                ids_by_line[normalize(line)].add(doc_id)
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(ids_by_line[normalize(line)]) < 5
            or doc_id == max(ids_by_line[normalize(line)])
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(kept_lines),
                text and "\n".join(kept_lines),
            )
        )
    return results


def test_keeps_common_lines_only_in_document_with_highest_id(spark, as_if_large):
    rng = random.Random(0)
    boilerplate = "A notice that stands in nearly every single document"
    lines = [
        "",
        "short",
        "x" * 39,
        "😀" * 39,
        "😀" * 40,
        "Ä" * 40,
        "ä" * 40,
        "É" + "Ab" * 20,
        "É" + "aB" * 20,
    ]
    lines += [
        f" \v{boilerplate.upper()}\r",
        f"\u00a0{boilerplate}",
        *(f"{i:040}" for i in range(25)),
    ]
    texts = ["\n".join([*rng.choices(lines, k=4), boilerplate]) for _ in range(40)]
    texts += [
        *EDGE_CASE_TEXTS,
        boilerplate,
        "\n".join(rng.choices(lines, k=20_000)) + "\n",
    ]
    rows = assign_random_ids(rng, texts)
    rows += [
        *[(7, "y" * 50)] * 6,
        (None, boilerplate),
        (None, texts[0]),
        (rows[1][0], f"{boilerplate}\nunder a used id"),
    ]
    deduped_df = deduplicate_lines(documents(spark, rows))
    assert_rows(deduped_df, compute_expected_dedup(rows))
    assert not re.search("Python|Pandas|Arrow|Broadcast", get_executed_plan(deduped_df))


def test_other_columns_pass_through(spark):
    docs_df = documents(spark, [(1, "one\nboth"), (2, "both\ntwo"), (3, None)])
    deduped_df = without_common_lines(docs_df, min_chars=1, min_documents=2).select(
        "doc_id", "text", "n_lines"
    )
    assert_rows(
        deduped_df, [(1, "one", "clash"), (2, "both\ntwo", "clash"), (3, None, "clash")]
    )


def test_empty_input_produces_empty_output(spark):
    assert deduplicate_lines(documents(spark, [])).isEmpty()
