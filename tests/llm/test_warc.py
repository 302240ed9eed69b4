"""Round-trip tests for WARC archives. All pages are synthetic."""

import gzip
import hashlib
import random
import re
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from loanloom.errors import LoanloomError
from loanloom.llm import warc
from loanloom.llm.batches import SLICE_BYTES
from loanloom.llm.warc import WarcSettings, read_warc, write_warc
from loanloom.llm.warc_format import PageRecord
from loanloom.runtime.literals import create_local_df
from loanloom.sinks.versions import read_published
from tests.llm.corpora import generate_words, with_conflicting_columns
from tests.support import assert_rows

SMALL_FILE_SETTINGS = WarcSettings(file_bytes=6000, shard_bytes=40_000)
RNG = random.Random(0)
COPIED, SHORT = "é" * 50, "é" * 49 + "."
# Each page is (page_id, url, html, original_id); original_id is set only for expected revisit records.
PAGES = [
    (page_id, f"http://{RNG.random()}.test/", " ".join(generate_words(RNG, 60)), None)
    for page_id in range(100, 200)
]
PAGES += [(page_id, "http://same.test/", COPIED, 7) for page_id in range(8, 70)]
PAGES += [
    (7, "http://z.test/", COPIED, None),
    (7, "http://z.test/", COPIED, 7),
    (None, "http://a.test/", COPIED, 7),
]
PAGES += [
    (1, None, SHORT, None),
    (2, "", SHORT, None),
    (3, "a b\r\nWARC-Type: ü", None, None),
    (4, "b", "", None),
]
PAGES += [
    (5, "c" * 5000, "\r\n\r\nWARC/1.1\r\n\0😀", None),
    (-(2**63), "d", " ".join(generate_words(RNG, 200_000)), None),
]


def make_pages_df(spark, pages: list[tuple]):
    df = create_local_df(
        spark, [page[:3] for page in pages], "page_id bigint, url string, html string"
    )
    return with_conflicting_columns(df)


def read_files(directory: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in directory.iterdir() if path.is_file()
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory: pytest.TempPathFactory) -> Path:
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    write_warc(make_pages_df(spark, PAGES), str(archive_dir), SMALL_FILE_SETTINGS)
    return archive_dir


def test_pages_round_trip_as_response_or_revisit_records(spark, archive):
    expected = []
    for page_id, _, html, original_id in PAGES:
        payload = (html or "").encode()
        metadata = len(payload), hashlib.sha256(payload).hexdigest(), original_id
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        expected.append((page_id, record_type, *metadata, stored_payload))
    records_df = read_warc(spark, str(archive))
    assert_rows(records_df.drop("url"), expected)
    sanitized_urls_df = records_df.filter("page_id IN (1, 3)").select("url")
    assert_rows(
        sanitized_urls_df, [("about:blank",), ("a%20b%0D%0AWARC-Type:%20%C3%BC",)]
    )


def test_output_files_match_manifest_and_are_sorted_and_size_bounded(spark, archive):
    manifest = sorted(read_published(spark, f"{archive}/manifest").collect())
    files = read_files(archive)
    assert {entry.file: (entry.n_bytes, entry.sha256) for entry in manifest} == {
        name: (len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    }
    assert all(
        entry.n_bytes <= SMALL_FILE_SETTINGS.file_bytes or entry.n_records == 1
        for entry in manifest
    )
    assert all(
        previous.last_url <= current.first_url
        for previous, current in pairwise(manifest)
    )
    assert len(files) > len({name.split("-")[1] for name in files}) > 2


def test_record_ids_are_unique_and_revisits_reference_original_response(archive):
    content = b"".join(map(gzip.decompress, read_files(archive).values()))
    type_id_pairs = re.findall(rb"WARC-Type: (\w+)\r\nWARC-Record-ID: (\S+)", content)
    (referenced_id,) = set(re.findall(rb"WARC-Refers-To: (\S+)", content))
    assert len({record_id for _, record_id in type_id_pairs}) == len(PAGES) + len(
        read_files(archive)
    )
    assert (b"response", referenced_id) in type_id_pairs


def test_output_is_independent_of_input_order_and_partitioning(
    spark, as_if_large, archive, tmp_path
):
    write_warc(
        make_pages_df(spark, PAGES[::-1]).repartition(5),
        str(tmp_path),
        SMALL_FILE_SETTINGS,
    )
    assert read_files(tmp_path) == read_files(archive)


def test_rejects_overwrite_and_read_before_commit(spark, archive, tmp_path):
    with pytest.raises(LoanloomError, match="already holds"):
        write_warc(make_pages_df(spark, []), str(archive))
    with pytest.raises(LoanloomError, match="no committed archive"):
        read_warc(spark, str(tmp_path))
    assert (
        write_warc(make_pages_df(spark, []), str(tmp_path)).isEmpty()
        and read_warc(spark, str(tmp_path)).isEmpty()
    )


def test_retry_after_failure_before_commit_writes_identical_files(
    spark, archive, tmp_path, monkeypatch
):
    def fail_before_commit(manifest_df, path):
        manifest_df.write.parquet(f"{path}/v000001")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warc, "publish", fail_before_commit)
        write_warc(make_pages_df(spark, PAGES), str(tmp_path), SMALL_FILE_SETTINGS)
    with pytest.raises(LoanloomError, match="no committed archive"):
        read_warc(spark, str(tmp_path))
    write_warc(make_pages_df(spark, PAGES), str(tmp_path), SMALL_FILE_SETTINGS)
    assert read_files(tmp_path) == read_files(archive) and read_warc(
        spark, str(tmp_path)
    ).count() == len(PAGES)


def test_reader_batches_records_by_payload_size():
    sizes = [0, 0, SLICE_BYTES, SLICE_BYTES // 2, SLICE_BYTES // 2, 0]
    records = [
        PageRecord(1, "a", "response", size, "", None, bytes(size)) for size in sizes
    ]
    assert list(warc._batch_records(records)) == [
        records[:3],
        records[3:5],
        records[5:],
    ]


def test_read_fails_on_corrupt_payload(spark, tmp_path):
    (entry,) = write_warc(
        make_pages_df(spark, [(1, "a", "as written")]), str(tmp_path)
    ).collect()
    # Deliberately corrupt the payload.
    warc_path = tmp_path / entry.file
    warc_path.write_bytes(
        gzip.compress(
            gzip.decompress(warc_path.read_bytes()).replace(
                b"as written", b"as altered"
            )
        )
    )
    with pytest.raises(PythonException, match="is damaged"):
        read_warc(spark, str(tmp_path)).collect()
