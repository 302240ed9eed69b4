"""Test reading CSV files from disk. All files are synthetic, and malformed lines are intentional."""

from pathlib import Path

import pytest

from loanloom.jobs.delivery import load_table
from loanloom.runtime.literals import create_local_df
from loanloom.schemas import APPLICATION, INSTALLMENT, to_ddl
from loanloom.sources.csv_delivery import (
    LINE_COLUMNS,
    build_delivery_report,
    parse_lines,
    read_delivery,
)
from loanloom.sources.tables import read_csv_table
from tests.support import assert_rows


def test_uses_header_for_columns_and_record_schema_for_types(spark, tmp_path: Path):
    (tmp_path / "a.csv").write_text(
        'AMT_CREDIT,SK_ID_CURR,ORGANIZATION_TYPE\n5,1,"a, ""b"""\n,2, c\\d \n'
    )
    df = read_csv_table(spark, f"{tmp_path}/a.csv", APPLICATION)
    assert df.dtypes == [
        ("amt_credit", "double"),
        ("sk_id_curr", "bigint"),
        ("organization_type", "string"),
    ]
    assert_rows(df, [(5.0, 1, 'a, "b"'), (None, 2, " c\\d ")])


def test_infers_only_unknown_column_types_unless_infer_schema_is_set(
    spark, tmp_path: Path
):
    (tmp_path / "a.csv").write_text("SK_ID_CURR,AMT_CREDIT,NEW_RATE\n1,5,0.5\n")
    df = read_csv_table(spark, f"{tmp_path}/a.csv", APPLICATION)
    assert df.dtypes == [
        ("sk_id_curr", "bigint"),
        ("amt_credit", "double"),
        ("new_rate", "double"),
    ]
    (tmp_path / "b.csv").write_text("SK_ID_CURR,DAYS_BIRTH,NEW_RATE\n1,-9000.0,0.5\n")
    df = read_csv_table(
        spark, f"{tmp_path}/b.csv", APPLICATION, {"inferSchema": "true"}
    )
    assert df.columns == ["sk_id_curr", "days_birth", "new_rate"]
    assert_rows(df, [(1, -9000.0, 0.5)])


@pytest.mark.parametrize(
    "content",
    ["SK_ID_CURR,AMT_CREDIT\n1,n/a\n", "SK_ID_CURR,AMT_CREDIT,NEW_RATE\n1,n/a,0.5\n"],
)
def test_strict_read_fails_on_type_mismatch(spark, tmp_path: Path, content):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(Exception, match="a.csv"):
        read_csv_table(spark, f"{tmp_path}/a.csv", APPLICATION).collect()


def test_delivery_quarantines_invalid_lines_with_file_name_and_line_number(
    spark, tmp_path: Path
):
    header = ",".join(INSTALLMENT.columns).upper()
    valid_line = '1,2,1,1,-5,"",10.5,1e1'
    files = {
        "installments_payments_1.csv": [header, valid_line, "", "1,2,1", valid_line],
        "installments_payments_2.csv": [
            header.lower(),
            "1,2,1,1,-5,-5, 3,3",
            ",2,1,1,-5,-5,3,3",
        ],
        "readme.csv": ["NOTE", "of no known kind"],
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("\n".join(lines) + "\n")

    lines_df = read_delivery(spark, f"{tmp_path}/in")
    load_result = load_table(lines_df, INSTALLMENT, f"{tmp_path}/out")
    assert_rows(
        load_result.accepted.drop("line_id"), [(1, 2, 1, 1, -5, None, 10.5, 10.0)] * 2
    )
    assert_rows(
        load_result.rejected.select("file_name", "line_no", "reason"),
        [
            ("installments_payments_1.csv", 3, "empty"),
            ("installments_payments_1.csv", 4, "wrong_width"),
            ("installments_payments_2.csv", 2, "bad_number"),
            ("installments_payments_2.csv", 3, "missing_id"),
        ],
    )
    assert_rows(
        build_delivery_report(lines_df).select(
            "file_name", "header_ok", "n_lines", "n_accepted"
        ),
        [
            ("installments_payments_1.csv", True, 4, 2),
            ("installments_payments_2.csv", False, 2, 0),
        ],
    )


def test_parse_lines_handles_malformed_input_without_failure_or_truncation(spark):
    expected_reasons = {
        '1,2,1,1,-5,-5,3,"3"': None,
        '1,2,1,1,-5,-5,"3,3': "wrong_width",
        "1," * 25_000: "wrong_width",
        "1,2,1,1,-5,-5,3,3\uffff4": "bad_number",
    }
    rows = [
        (line_no, INSTALLMENT.table, "a.csv", line_no, text)
        for line_no, text in enumerate(expected_reasons, 2)
    ]
    parsed_df = parse_lines(
        create_local_df(spark, rows, to_ddl(LINE_COLUMNS)), INSTALLMENT
    )
    assert_rows(parsed_df.select("line_text", "reason"), expected_reasons.items())
