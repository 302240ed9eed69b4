"""Write pages as deterministic WARC archives whose bytes depend only on the input pages and settings.

Records are range-partitioned and sorted by URL. Each range is a shard, which one task streams into files of bounded
compressed size. Each file is written to a temporary path and renamed on completion, and a retried task
writes identical bytes. The archive is committed by publishing its manifest, which readers use to list its files.

The directory must be on a file system accessible to both Spark and ``pyarrow.fs`` from every executor.
"""

import gzip
import hashlib
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.errors import LoanloomError
from loanloom.llm.arrays import lengths_to_bounds, run_start_mask
from loanloom.llm.batches import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_partitions,
    map_slices,
    slice_batches,
)
from loanloom.llm.tables import join_lookup, settled
from loanloom.llm.warc_format import (
    CaptureKey,
    PageRecord,
    build_info_record,
    build_page_record,
    read_page_records,
)
from loanloom.runtime.filesystem import StoragePath
from loanloom.sinks.versions import find_current_version, publish

_MANIFEST_SCHEMA = "file string, n_records bigint, n_bytes bigint, sha256 string, first_url string, last_url string"
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, "
    "payload binary"
)
_HEADER_BYTES = 600
_SORT_KEY_URL_CHARS = 200
_SAMPLED_KEYS_PER_SHARD = 16


@dataclass(frozen=True)
class WarcSettings:
    """Archive layout. Shards hold about ``shard_bytes`` uncompressed, or more if needed to respect ``most_shards``."""

    date: str = "1970-01-01T00:00:00Z"
    min_revisit_bytes: int = 100
    file_bytes: int = 1_000_000_000
    shard_bytes: int = 16 << 20
    most_shards: int = 20_000
    compression_level: int = 3


def _build_captures(pages: DataFrame) -> DataFrame:
    """Return each page's ``payload``, size and digest, plus a ``sort_key`` shared only by exact duplicates."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    row_hash = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    url_prefix = F.left(F.coalesce("url", F.lit("")), F.lit(_SORT_KEY_URL_CHARS))
    return (
        pages.select(
            F.col("page_id").cast("bigint"), F.col("url").cast("string"), payload
        )
        .toDF("page_id", "url", "payload")
        .withColumns({"size": F.length("payload"), "digest": F.sha2("payload", 256)})
        .withColumn("sort_key", F.concat_ws("\0", url_prefix, row_hash).cast("binary"))
    )


def _with_originals(
    captures_df: DataFrame, index: DataFrame, settings: WarcSettings
) -> DataFrame:
    """Add the original's ID and URL to duplicate payloads, and null out revisit payloads to shrink the shuffle."""
    first_capture = F.min(
        F.struct(F.col("page_id").isNull().alias("lacks_id"), "page_id", "url")
    )
    originals_df = (
        index.filter(F.col("size") >= settings.min_revisit_bytes)
        .groupBy("digest")
        .agg(first_capture.alias("first"), F.count("*").alias("n_copies"))
        .filter("n_copies > 1")
        .selectExpr(
            "digest",
            "true AS has_copies",
            "first.page_id AS original_id",
            "first.url AS original_url",
        )
    )
    needs_payload = F.expr(
        "has_copies IS NULL OR page_id <=> original_id AND url <=> original_url"
    )
    joined_df = join_lookup(
        captures_df, settled(originals_df, "warc-originals"), ["digest"], "left"
    )
    return joined_df.withColumn("payload", F.when(needs_payload, F.col("payload")))


def _shard_boundaries(index: DataFrame, settings: WarcSettings) -> list[bytes]:
    """Return the lower-bound sort key of every shard except the first.

    Spark's range partitioning samples randomly. This samples deterministically by key hash, weighted by
    record size, which yields about 16 keys for each of at most ``most_shards`` shards.
    """
    weight = F.col("size").cast("bigint") + _HEADER_BYTES
    shard_bytes = max(
        settings.shard_bytes,
        (index.agg(F.sum(weight)).first()[0] or 0) // settings.most_shards,
    )
    step = max(shard_bytes // _SAMPLED_KEYS_PER_SHARD, 1)
    sampled_df = index.filter(F.pmod(F.xxhash64("sort_key"), F.lit(step)) < weight)
    sample = (
        sampled_df.select("sort_key", F.greatest(weight, F.lit(step)).alias("weight"))
        .distinct()
        .toArrow()
    )
    sample = sample.sort_by("sort_key")
    is_shard_start = run_start_mask(
        lengths_to_bounds(sample["weight"].to_numpy())[:-1] // shard_bytes
    )
    return sample["sort_key"].filter(is_shard_start).to_pylist()[1:]


def _range_partition_and_sort(
    captures_df: DataFrame, boundaries: list[bytes]
) -> DataFrame:
    boundaries_bc = captures_df.sparkSession.sparkContext.broadcast(boundaries)

    def with_shard(batch: pa.RecordBatch) -> Columns:
        return *batch.columns, [
            bisect_right(boundaries_bc.value, key)
            for key in batch["sort_key"].to_pylist()
        ]

    sharded_df = map_slices(
        captures_df,
        with_shard,
        f"{captures_df.schema.toNullable().toDDL()}, shard int",
        "payload",
    )
    return sharded_df.repartitionById(
        len(boundaries) + 1, "shard"
    ).sortWithinPartitions("sort_key")


def _encode_gzip_members(
    batches: Batches, settings: WarcSettings
) -> Iterator[tuple[int, str, bytes]]:
    """Yield the shard, URL and gzip member for each row of the sorted input."""
    capture = None
    for row in (
        row for batch in slice_batches(batches, "payload") for row in batch.to_pylist()
    ):
        row_key = row["page_id"], row["url"], row["digest"]
        capture = CaptureKey(
            *row_key, capture.repeat + 1 if capture and capture[:3] == row_key else 0
        )
        original = CaptureKey(row["original_id"], row["original_url"], row["digest"])
        content = (
            original if row["has_copies"] and capture != original else row["payload"]
        )
        record = build_page_record(capture, settings.date, row["size"], content)
        yield row["shard"], row["url"], gzip.compress(
            record, settings.compression_level, mtime=0
        )


def _warcinfo_member(name: str, settings: WarcSettings) -> bytes:
    return gzip.compress(
        build_info_record(name, settings.date), settings.compression_level, mtime=0
    )


def _assign_rolling_files(
    members: Iterable[tuple[int, str, bytes]], settings: WarcSettings
) -> Iterator[tuple[str, str, bytes]]:
    """Replace each member's shard with its file name. Only a single-record file can exceed ``file_bytes``."""
    for shard, shard_members in groupby(members, itemgetter(0)):
        name, n_files, file_size = None, 0, 0
        for _, url, member in shard_members:
            if name is None or file_size + len(member) > settings.file_bytes:
                name = f"pages-{shard:05d}-{n_files:05d}.warc.gz"
                n_files = n_files + 1
                file_size = len(_warcinfo_member(name, settings))
            file_size += len(member)
            yield name, url, member


def _write_file(
    uri: str,
    name: str,
    members: Iterable[tuple[str, str, bytes]],
    settings: WarcSettings,
) -> tuple:
    """Write a hidden temporary file unique to this attempt, rename it, and return its manifest row."""
    file_system, directory = FileSystem.from_uri(uri)
    file_system.create_dir(directory)
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}.tmp"
    warcinfo = _warcinfo_member(name, settings)
    digest = hashlib.sha256(warcinfo)
    n_records = 0
    first_url = None
    url = None
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        stream.write(warcinfo)
        for n_records, (_, url, member) in enumerate(members, 1):
            first_url = url if n_records == 1 else first_url
            stream.write(member)
            digest.update(member)
        n_bytes = stream.tell()
    file_system.move(temp_path, f"{directory}/{name}")
    return name, n_records, n_bytes, digest.hexdigest(), first_url, url


def write_warc(
    pages: DataFrame, path: str, settings: WarcSettings = WarcSettings()
) -> DataFrame:
    """Write one WARC record per row of ``pages`` to the directory ``path`` and return the file manifest.

    The payload is ``html`` encoded as UTF-8. Payloads of at least ``min_revisit_bytes`` are deduplicated: the row
    with the smallest ``page_id`` becomes a response record and the others become revisit records that refer to it.

    A null ``html`` is treated as empty. A null or empty ``url`` becomes ``about:blank``, and invalid URI characters
    are percent-encoded. Null IDs sort last, duplicate rows each get a record, and other columns are ignored.
    Empty input produces an archive with no files. A directory with a committed manifest is rejected, but an
    interrupted write can be rerun.
    """
    spark = pages.sparkSession
    if find_current_version(spark, f"{path}/manifest"):
        raise LoanloomError(f"{path} already holds an archive")
    uri = StoragePath(spark, path).uri()
    captures_df = _build_captures(pages)
    index = settled(captures_df.drop("payload"), "warc-index")

    def write_shards(batches: Batches) -> Iterator[Columns]:
        for name, members in groupby(
            _assign_rolling_files(_encode_gzip_members(batches, settings), settings),
            itemgetter(0),
        ):
            yield [[value] for value in _write_file(uri, name, members, settings)]

    records_df = _range_partition_and_sort(
        _with_originals(captures_df, index, settings),
        _shard_boundaries(index, settings),
    )
    return publish(
        map_partitions(records_df.drop("sort_key"), write_shards, _MANIFEST_SCHEMA),
        f"{path}/manifest",
    )


def _batch_records(records: Iterable[PageRecord]) -> Iterator[list[PageRecord]]:
    """Group records into batches of about ``SLICE_BYTES``. The last record may push a batch over the limit."""
    batch, n_bytes = [], 0
    for record in records:
        batch.append(record)
        n_bytes += _HEADER_BYTES + len(record.payload or b"")
        if n_bytes >= SLICE_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def read_warc(spark: SparkSession, path: str, with_payloads: bool = True) -> DataFrame:
    """Read the files listed in the manifest under ``path`` into a DataFrame with the fields of ``PageRecord``.

    Each file is streamed by one task. The job fails on a corrupt record or a record count mismatch with the manifest.
    """
    manifest_path = find_current_version(spark, f"{path}/manifest")
    if not manifest_path:
        raise LoanloomError(f"{path} holds no committed archive")
    uri = StoragePath(spark, path).uri()
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_path)

    def read_files(batches: Batches) -> Iterator[Columns]:
        file_system, directory = FileSystem.from_uri(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            n_records = 0
            with file_system.open_input_stream(
                f"{directory}/{entry['file']}", compression=None
            ) as stream:
                for records in _batch_records(read_page_records(stream)):
                    *columns, payloads = zip(*records)
                    n_records += len(records)
                    yield *columns, (
                        payloads if with_payloads else pa.nulls(len(records))
                    )
            if n_records != entry["n_records"]:
                raise LoanloomError(
                    f"{entry['file']} has {n_records} records instead of {entry['n_records']}"
                )

    records_df = map_partitions(
        manifest_df.repartition(max(manifest_df.count(), 1)), read_files, _RECORD_SCHEMA
    )
    return records_df if with_payloads else records_df.drop("payload")
