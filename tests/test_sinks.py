"""Tests for versioned outputs, keyed tables and the document store."""

import re
from collections import defaultdict

import pytest

from loanloom.errors import LoanloomError, MissingColumnsError
from loanloom.jobs.collections import backfill, read_null_key_rows, load_feed
from loanloom.plans.collections import collections_backfill
from loanloom.runtime.literals import create_local_df
from loanloom.schemas import INSTALLMENT, RECORD_TYPES, RecordType
from loanloom.sinks import keyed_table
from loanloom.sinks.keyed_table import KeyedTable
from loanloom.sinks.store import Database, list_databases
from loanloom.sinks.versions import (
    new_version,
    publish,
    read_published,
    list_superseded_versions,
)
from loanloom.sources.tables import read_loan_tables
from tests.made_up_tables import HOT_LOAN
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_executed_plan,
    make_feed_line,
    make_feed_df,
    make_payment_line,
    run_sql,
    to_tuples,
)


def make_names_table(spark, path) -> KeyedTable:
    return KeyedTable(
        spark,
        str(path),
        {"id": "int", "name": "string"},
        ["id"],
        deleted="name <=> 'deleted'",
    )


def names(spark, *rows: tuple):
    return create_local_df(spark, rows, "id int, name string")


def test_failed_write_preserves_last_published_version(spark, tmp_path):
    publish(names(spark, (1, "first")), str(tmp_path))
    with pytest.raises(RuntimeError), new_version(spark, str(tmp_path)) as version_dir:
        names(spark, (2, "unfinished")).write.parquet(version_dir)
        raise RuntimeError
    assert_rows(read_published(spark, str(tmp_path)), [(1, "first")])
    publish(names(spark, (3, "third")), str(tmp_path))
    assert_rows(read_published(spark, str(tmp_path)), [(3, "third")])


def test_reading_unpublished_output_raises(spark, tmp_path):
    with pytest.raises(LoanloomError, match="nothing has been published"):
        read_published(spark, str(tmp_path))


def test_upsert_replaces_loaded_rows_and_is_idempotent(spark, tmp_path):
    table = make_names_table(spark, tmp_path)
    assert_rows(table.read(), [])
    table.load(names(spark, (1, "a"), (2, "b")), batch_id=0)
    assert "Exchange" not in get_executed_plan(table.read())
    for _ in range(2):
        table.upsert(names(spark, (2, None), (3, "c")), batch_id=1)
        assert_rows(
            make_names_table(spark, tmp_path).read(), [(1, "a"), (2, None), (3, "c")]
        )


def test_compaction_drops_replaced_and_deleted_rows_and_removes_only_own_directories(
    spark, tmp_path
):
    make_names_table(spark, tmp_path).load(
        names(spark, (0, "from an earlier run"), (2, "b")), batch_id=0
    )
    table = make_names_table(spark, tmp_path)
    for batch_id in range(1, 4):
        table.upsert(names(spark, (1, f"batch {batch_id}"), (2, "deleted")), batch_id)
        assert_rows(
            table.read(), [(0, "from an earlier run"), (1, f"batch {batch_id}")]
        )
        table.compact()
    assert_rows(table.history(), [(0, "from an earlier run", 0), (1, "batch 3", 3)])
    assert sorted(version_dir.name for version_dir in tmp_path.iterdir()) == [
        "v000001",
        "v000003",
        "v000004",
    ]
    assert list_superseded_versions(spark, str(tmp_path)) == [f"{tmp_path}/v000001"]


def test_second_compaction_removes_initial_directory(spark, tmp_path):
    table = make_names_table(spark, tmp_path)
    table.upsert(names(spark, (1, "a")), 0)
    table.compact()
    assert (tmp_path / "initial").exists()
    table.compact()
    assert sorted(version_dir.name for version_dir in tmp_path.iterdir()) == [
        "v000001",
        "v000002",
    ]


def test_many_small_upserts_trigger_compaction_regardless_of_batch_ids(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "BATCHES_PER_CHECK", 2)
    monkeypatch.setattr(keyed_table, "MOST_UPSERT_FILES", 3)
    table = make_names_table(spark, tmp_path)
    table.load(spark.range(1000).selectExpr("id", "md5(string(id)) AS name"), 0)
    for batch_id in (10, 20, 30):
        table.upsert(names(spark, (1, "a")), batch_id)
    assert table.history().count() == 1001


def test_auto_compaction_waits_until_upserts_exceed_base_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "BATCHES_PER_CHECK", 1)
    table = make_names_table(spark, tmp_path)
    stored_row_counts = []
    for batch_id, n_rows in enumerate([1000, 1, 2000, 1]):
        table.load(
            spark.range(n_rows, numPartitions=1).selectExpr(
                "id", "md5(string(id)) AS name"
            ),
            batch_id,
        )
        stored_row_counts.append(table.history().count())
    assert stored_row_counts == [1000, 1001, 3001, 2001]


def rows_by_doc_id(
    record_type: RecordType, columns: str, data_dir: str
) -> dict[str, list[str]]:
    """Group a batch table's rows by non-null document ID, as strings so that NaN values compare equal."""
    doc_id_expr = " || '-' || ".join(f"{name}::varchar" for name in record_type.key)
    rows = defaultdict(list)
    for doc_id, *values in to_tuples(
        run_sql(f"SELECT {doc_id_expr}, {columns} FROM {record_type.table}", data_dir)
    ):
        if doc_id is not None:
            rows[doc_id].append(repr(values))
    return rows


@pytest.mark.parametrize("tables", ["tiny_dir", "odd_dir", "empty_dir"])
def test_backfill_deduplicates_to_one_source_row_per_key(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    source_rows = {
        (record_type.collection, doc_id): rows
        for record_type in RECORD_TYPES
        for doc_id, rows in rows_by_doc_id(
            record_type, f"sk_id_curr, {record_type.amount}", data_dir
        ).items()
    }
    documents = to_tuples(collections_backfill(spark, data_dir))
    assert sorted(document[:2] for document in documents) == sorted(source_rows)
    for collection, doc_id, n_source_rows, *values in documents:
        assert n_source_rows == len(source_rows[collection, doc_id])
        assert repr(values) in source_rows[collection, doc_id]


def test_backfill_is_idempotent_and_preserves_feed_documents(spark, odd_dir, tmp_path):
    tables = read_loan_tables(spark, odd_dir)
    database = Database(spark, str(tmp_path))
    backfill(tables, database)
    load_feed(
        make_feed_df(spark, [make_payment_line(HOT_LOAN, 1, amt_payment=42.5)]),
        database,
        [INSTALLMENT],
    )
    backfill(tables, database)

    payments = database[INSTALLMENT.collection]
    assert payments.count() == len(rows_by_doc_id(INSTALLMENT, "1", odd_dir))
    assert payments.find_one({"doc_id": f"{HOT_LOAN}-1-1"}).amt_payment == 42.5
    null_key_sql = "FROM installments_payments WHERE num_instalment_version IS NULL OR num_instalment_number IS NULL"
    assert_matches_sql(read_null_key_rows(database, INSTALLMENT), null_key_sql, odd_dir)


def test_store_lists_collections_and_queries_latest_documents(spark, tmp_path):
    versions = [(10, "M"), (9, "F"), (10, "F"), (11, None)]
    lines = [
        make_feed_line("application", sk_id_curr=borrower, code_gender=gender)
        for borrower, gender in versions
    ]
    database = Database(spark, str(tmp_path), "lending")
    load_feed(make_feed_df(spark, lines), database)

    assert list_databases(spark, str(tmp_path)) == ["lending"]
    assert database.collection_names() == [
        "application",
        "installment",
        "prev_application",
    ]
    applications = database.existing("application")
    assert [
        applications.count({"CODE_GENDER": gender}) for gender in ("M", "F", None)
    ] == [0, 2, 1]
    assert applications.find_one({"code_gender": "F"}).sk_id_curr == 9
    assert applications.find_one({"code_gender": "f"}) is None
    assert_rows(applications.distinct("CODE_GENDER"), [("F",)])
    plan = get_executed_plan(applications.find({"SK_ID_CURR": 10, "CODE_GENDER": "F"}))
    pushed_filters = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    assert pushed_filters and all(
        "(sk_id_curr,10)" in filters for filters in pushed_filters
    )


def test_unknown_collection_or_column_raises(spark, tmp_path):
    database = Database(spark, str(tmp_path))
    with pytest.raises(LoanloomError, match="no collection"):
        database.existing("application")
    with pytest.raises(LoanloomError, match="unknown collection"):
        database["applications"]
    with pytest.raises(MissingColumnsError, match="gender"):
        database["application"].find({"gender": "F"})
