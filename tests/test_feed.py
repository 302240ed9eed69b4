"""Tests for reading, validating, sampling and splitting the JSON feed.

All lines are synthetic, and the malformed ones are intentional.
"""

import json
import math
import os
import random
from pathlib import Path

from pyspark.sql import functions as F

from loanloom.functions.json_members import parse_members
from loanloom.jobs.collections import load_feed
from loanloom.jobs.feed_batches import split_feed
from loanloom.plans.feed_sql import FEED_INFER_SCHEMA
from loanloom.runtime.session import temporary_settings
from loanloom.schemas import APPLICATION
from loanloom.sinks.store import Database
from loanloom.sinks.versions import get_published_path
from loanloom.sources import feed
from loanloom.sources.feed_schema import (
    SAMPLE_RATES,
    infer_fields,
    infer_fields_from_sample,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_feed_line,
    make_feed_df,
    make_payment_line,
    to_tuples,
)

VALID_LINE = make_feed_line("application", sk_id_curr=1)


def application_with(fields: str) -> str:
    return f'{{"type": "application", "data": {{{fields}, "SK_ID_CURR": 1}}}}'


LONG_NUMBER = "7" * 1001
DEEP_LIST = "[" * 1001 + "]" * 1001
LONG_NAME = "N" * 60_000

EXPECTED_PARSE_RESULTS = {
    application_with(f'"X": {LONG_NUMBER}'): "1",
    application_with(f'"X": {DEEP_LIST}'): "1",
    application_with(f'"{LONG_NAME}": {{"{LONG_NAME}": 1}}'): "1",
    application_with(f'"CODE_GENDER": {"[" * 100_000}{"]" * 100_000}'): "1",
    application_with(f'"CODE_GENDER": {"[" * 2900}'): "malformed",
    application_with(f'"{LONG_NAME}\\q": 1'): "malformed",
    make_feed_line("application", sk_id_curr=2**63): str(2**63),
    make_payment_line(-(10**50), 2): f"-{10**50}-1-2",
    make_feed_line("application", sk_id_curr=str(2**63), other=2**63): "missing_key",
    make_feed_line("installment", sk_id_prev=2**63): "missing_key",
    VALID_LINE: "1",
    f"  {VALID_LINE}\t": "1",
    VALID_LINE.replace("application", "\\u0061pplication"): "1",
    make_feed_line(
        "application", sk_id_curr=-(2**40), amt_credit="n/a", origin={"type": "x"}
    ): str(-(2**40)),
    make_payment_line(5, 2): "5-1-2",
    "": "malformed",
    "7": "malformed",
    VALID_LINE[:-1]: "malformed",
    VALID_LINE + VALID_LINE: "malformed",
    f"{VALID_LINE},{VALID_LINE}": "malformed",
    f"[{VALID_LINE}]": "malformed",
    VALID_LINE.replace('"', "'"): "malformed",
    "{}": "unknown_type",
    make_feed_line("Application", sk_id_curr=1): "unknown_type",
    '{"type": "application"}': "missing_key",
    '{"type": "application", "data": [1]}': "missing_key",
    make_feed_line("application", sk_id_curr="1"): "missing_key",
    make_feed_line("application", sk_id_curr=1.0): "missing_key",
    make_feed_line("installment", sk_id_prev=5, num_instalment_number=2): "missing_key",
}


def test_parse_lines_assigns_key_or_rejection_reason(spark):
    parsed_df = feed.parse_lines(
        make_feed_df(spark, EXPECTED_PARSE_RESULTS), ["amt_credit", "code_gender"]
    )
    assert (
        dict(to_tuples(parsed_df.selectExpr("line_text", "coalesce(doc_id, reason)")))
        == EXPECTED_PARSE_RESULTS
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    lines = [
        make_feed_line(
            "application",
            amt_credit="NaN",
            cnt_children=1.5,
            code_gender=7,
            sk_id_curr=1,
        ),
        make_feed_line(
            "application",
            amt_credit=12,
            cnt_children=2**31,
            code_gender='é "x"',
            sk_id_curr=2,
        ),
    ]
    records_df = feed.parse_records(
        make_feed_df(spark, lines),
        APPLICATION,
        ["amt_credit", "cnt_children", "code_gender"],
    )
    assert_rows(records_df, [("1", 1, None, None, None), ("2", 2, 12.0, None, 'é "x"')])


def test_parse_members_matches_stdlib_json_parser(spark):
    rng = random.Random(0)
    scalars = [None, True, 0, -1.5e300, "", ",", '"', "\\", ": ", "[{", "}]", "é\n😀"]

    def generate_object(depth: int) -> dict:
        def generate_value() -> object:
            kind = rng.randrange(4 if depth else 2)
            if kind < 2:
                return rng.choice(scalars)
            return generate_object(depth - 1) if kind == 2 else [generate_object(0), []]

        return {
            str(rng.choice(scalars)): generate_value() for _ in range(rng.randrange(5))
        }

    texts = [
        json.dumps(generate_object(3), indent=[None, 1][n % 2], ensure_ascii=n % 3 == 0)
        for n in range(300)
    ]
    for text, members in to_tuples(
        make_feed_df(spark, texts).select(
            "line_text", parse_members(F.col("line_text"))
        )
    ):
        assert [
            (member["name"], json.loads(member["json"])) for member in members
        ] == list(json.loads(text).items())


def test_schema_inference_counts_each_valid_line_exactly_once(spark):
    fields = [
        '"ORIGIN": {"a": 1, "a": 2}',
        '"DUP": "x", "DUP": 2',
        f'"BIG": {2**64}',
        f'"BIG": {LONG_NUMBER}',
    ]
    fields += [
        f'"DEEP": {DEEP_LIST}',
        f'"{LONG_NAME}": null',
        '"RATE": 1e2',
        '"R\\u0041TE": 1',
    ]
    expected = [
        ("SK_ID_CURR", "bigint", 8, 8, 1),
        ("ORIGIN", "struct", 1, 1, 1),
        ("DUP", "bigint", 1, 1, 2),
    ]
    expected += [
        ("BIG", "bigint", 2, 2, 3),
        ("DEEP", "array", 1, 1, 5),
        (LONG_NAME, "string", 1, 0, 6),
    ]
    inferred_df = infer_fields(make_feed_df(spark, map(application_with, fields))).drop(
        "collection"
    )
    assert_rows(inferred_df, [*expected, ("RATE", "double", 2, 2, 7)])


def test_extra_fields_of_latest_record_are_stored_verbatim(spark, tmp_path):
    extra_fields = {
        "REMARK": ("string", ' a "b"\n', '" a \\"b\\"\\n"'),
        "amt_credit": ("string", "12", '"12"'),
        "AMT_PAYMENT": ("number", None, "1e999"),
        "type": ("boolean", "false", "false"),
        "data": ("object", None, '{"a": 1, "a": [0.10]}'),
        "": ("array", None, DEEP_LIST),
    }
    fields = [
        f'"{name}": {value_json}' for name, (*_, value_json) in extra_fields.items()
    ]
    ignored = [
        '"GONE": 1',
        '"GONE": null',
        '"\\u0041MT_CREDIT": 5',
        '"CODE_GENDER": [1]',
    ]
    lines = [
        application_with('"REPLACED": 1'),
        application_with(", ".join(ignored + fields)),
        make_payment_line(1, 1),
    ]
    database = Database(spark, str(tmp_path))
    load_feed(
        make_feed_df(
            spark, [*lines, make_payment_line(1, 2).replace("}}", ', "type": 3}}')]
        ),
        database,
    )
    expected = [
        ("application", "1", name, 2, *value) for name, value in extra_fields.items()
    ]
    assert_rows(
        database.extra_fields(),
        [*expected, ("installment", "1-1-2", "type", 4, "number", None, "3")],
    )


def test_raw_lines_are_numbered_across_file_splits_oldest_file_first(
    spark, tmp_path: Path
):
    older_lines = [f"older {n}" for n in range(500)]
    newer_lines = ["newer", "", "last"]
    for mtime, (name, lines) in enumerate(
        {"b.ndjson": older_lines, "a.ndjson": newer_lines}.items(), 1
    ):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        os.utime(tmp_path / name, (mtime, mtime))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        feed_df = feed.read_feed(spark, str(tmp_path))
    assert_rows(
        feed_df.select("line_id", "line_text"), enumerate(older_lines + newer_lines)
    )


def test_full_sample_rate_infers_complete_schema(spark, odd_dir):
    inferred_df = infer_fields_from_sample(
        feed.read_feed_table(spark, odd_dir), dict.fromkeys(SAMPLE_RATES, 1.0)
    )
    sql = f"SELECT collection, field_name, inferred_type, n_values::double AS est_values FROM ({FEED_INFER_SCHEMA})"
    assert_matches_sql(inferred_df, sql, odd_dir)


def test_batches_round_trip_regardless_of_input_partitioning(spark, odd_dir, tmp_path):
    feed_df = feed.read_feed_table(spark, odd_dir)
    batched_df = split_feed(feed_df, f"{tmp_path}/first", n_batches=3)
    split_feed(feed_df.repartition(5), f"{tmp_path}/second", n_batches=3)
    published_path = get_published_path(spark, f"{tmp_path}/second")
    for batch_no in range(3):
        expected = to_tuples(
            batched_df.filter(f"batch_no = {batch_no}").drop("batch_no")
        )
        assert_rows(
            feed.read_feed(spark, f"{published_path}/batch_no={batch_no}", "json"),
            expected,
        )
    assert_rows(feed.read_feed(spark, published_path, "text"), to_tuples(feed_df))
