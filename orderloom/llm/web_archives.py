"""Convert legacy ARC archives to WARC with payload deduplication, and read WARC files.

The first pass builds a metadata-only index, from which Spark selects the original capture of each payload.
The second pass streams each ARC file into its WARC file. Payloads are therefore never shuffled, and a task
holds one record at a time. Tasks open the files through Arrow's file systems: local, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import gzip
import io
import uuid
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.llm.archive_records import (
    ArcRecord,
    CorruptArchiveError,
    format_warc,
    header_fields,
    read_arc,
    read_warc,
    sha1_base32,
    split_http,
)
from orderloom.llm.arrays import SLICE_BYTES, SLICE_ROWS
from orderloom.llm.runtime import Batches, map_batches, checkpoint_and_release
from orderloom.operators.joins import materialized_lookup_join
from orderloom.session import get_shuffle_partitions
from orderloom.sources.files import Location

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CORRUPTION_ERRORS = (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error)
_CAPTURE_SCHEMA = (
    "record_id string, url string, date string, http_headers map<string, string>"
)
_PAYLOAD_SCHEMA = "payload_bytes long, payload_digest string"
_RECORD_SCHEMA = f"file string, record_type string, {_CAPTURE_SCHEMA}, refers_to string, {_PAYLOAD_SCHEMA}, intact boolean, payload binary"


def index_arc_files(files: DataFrame) -> DataFrame:
    """Return one row per capture, with its ``file``, ``offset``, ``record_id``, headers, payload size and digest."""
    return _map_files(
        files,
        _index_file,
        f"file string, offset long, {_CAPTURE_SCHEMA}, {_PAYLOAD_SCHEMA}",
    )


def convert_archives(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    precedence: Column | str = "date",
    min_revisit_bytes: int = 0,
    level: int = 1,
) -> DataFrame:
    """Convert each ``.arc`` or ``.arc.gz`` file to ``<name>.warc.gz`` and return one report row per file.

    A version block becomes ``warcinfo``, an HTTP(S) capture ``response``, and any other capture ``resource``.
    Among HTTP(S) captures with identical payloads of at least ``min_revisit_bytes``, the first by ``precedence``
    (an expression over the index; nulls last, ties broken by file and offset) is stored in full and the rest
    become ``revisit`` records. This also applies to empty payloads and duplicate records. A folder without
    archives produces an empty report.

    Each record is written as one gzip member. Payloads of any size are copied byte for byte, as crawled.

    A corrupt file is converted up to the first error, which is reported in ``fault``. Writes are atomic and
    deterministic, so tasks are safe to retry.
    """
    files = list_archives(spark, arc_folder, "arc")
    revisits = _plan_revisits(index_arc_files(files), precedence, min_revisit_bytes)
    convert = partial(_convert_file, Location(spark, warc_folder).uri(), level)
    schema = "file string, warc_path string, responses long, revisits long, resources long, fault string"
    return checkpoint_and_release(
        _map_files(files.join(revisits, "file", "left"), convert, schema), "converted"
    )


def _plan_revisits(
    index: DataFrame, precedence: Column | str, min_bytes: int
) -> DataFrame:
    """Return ``revisits`` for each ``file`` with duplicate payloads: each duplicate's offset and original capture."""
    rank = F.col(precedence) if isinstance(precedence, str) else precedence
    captures = index.where(
        F.col("url").rlike("(?i)^https?:") & (F.col("payload_bytes") >= min_bytes)
    ).select(
        "payload_digest",
        F.struct(
            rank.isNull().alias("unranked"), rank.alias("rank"), "file", "offset"
        ).alias("place"),
        F.struct("record_id", "url", "date").alias("capture"),
    )
    captures = checkpoint_and_release(captures, "captures")
    payloads = captures.groupBy("payload_digest").agg(
        F.expr("min_by(capture, place) AS original"), F.count("*").alias("n")
    )
    duplicates = materialized_lookup_join(
        captures, payloads.where("n > 1"), "payload_digest"
    ).where("capture != original")
    return duplicates.groupBy("place.file").agg(
        F.collect_list(F.struct("place.offset", "original")).alias("revisits")
    )


def read_archives(
    spark: SparkSession, warc_folder: str, payloads: bool = True
) -> DataFrame:
    """Read ``.warc`` and ``.warc.gz`` files into one row per record, optionally including its ``payload``.

    ``payload_bytes`` and ``payload_digest`` are computed from the data read, and ``intact`` indicates whether
    the block matches the record's declared SHA-1 digest, if any. Revisit records have their declared payload
    digest and a null size. A corrupt file fails the job.
    """
    records = _map_files(
        list_archives(spark, warc_folder, "warc"),
        partial(_read_file, payloads),
        _RECORD_SCHEMA,
    )
    return records if payloads else records.drop("payload")


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the record a revisit refers to, or null for other records."""
    referenced_ids = (
        records.select(F.col("refers_to").alias("record_id")).dropna().distinct()
    )
    originals = records.join(referenced_ids, "record_id", "left_semi")
    originals = originals.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    revisits = materialized_lookup_join(
        records.where("refers_to IS NOT NULL").drop("original"),
        originals,
        "refers_to",
        "left",
    )
    return (
        records.where("refers_to IS NULL")
        .drop("original")
        .unionByName(revisits, allowMissingColumns=True)
    )


def list_archives(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """List archives recursively, with the full ``path`` and the path relative to ``folder`` as ``file``.

    Names starting with an underscore or a dot mark incomplete files and are skipped.
    """
    root = Location(spark, folder).uri()
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    paths = reader.option("pathGlobFilter", f"*.{{{extension},{extension}.gz}}").load(
        root
    )
    return paths.select(
        "path", F.expr(f"substring(path, {len(root) + 2})").alias("file")
    )


@contextmanager
def create_file(uri: str) -> Iterator[BinaryIO]:
    """Write a file atomically from a task, using a temporary file that is renamed on success."""
    fs, path = _resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    fs.create_dir(folder)
    stream = fs.open_output_stream(temp_path, compression=None, buffer_size=SLICE_BYTES)
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)


@contextmanager
def _open_file(uri: str) -> Iterator[BinaryIO]:
    fs, path = _resolve_filesystem(uri)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), SLICE_BYTES
    ) as stream:
        yield gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else stream


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI, which is not percent-encoded and uses s3a for S3."""
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


def _map_files(
    files: DataFrame, process_file: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Distribute ``files`` across tasks, apply ``process_file`` to each, and emit its rows in bounded batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for file in (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(batch.num_rows)
        ):
            for row in process_file(file):
                rows.append(row)
                buffered_bytes += len(row.get("payload") or b"")
                if len(rows) == SLICE_ROWS or buffered_bytes > SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # An explicit partition count stops AQE from coalescing partitions whose rows are small but whose files are large.
    return map_batches(
        files.repartition(get_shuffle_partitions(files.sparkSession), "path"),
        process_partition,
        schema,
    )


def _index_file(file: dict) -> Iterator[dict]:
    for record in _read_valid_records(file["path"], faults=[]):
        if not record.describes_file:
            yield {
                "file": file["file"],
                "offset": record.offset,
                "record_id": record.record_id(file["file"]),
                "url": record.url,
                "date": record.date,
                "http_headers": header_fields(record.head),
                "payload_bytes": len(record.payload),
                "payload_digest": sha1_base32(record.payload),
            }


def _convert_file(folder: str, level: int, file: dict) -> Iterator[dict]:
    originals = {
        revisit["offset"]: revisit["original"] for revisit in file["revisits"] or ()
    }
    path = f"{folder}/{file['file']}.warc.gz"
    counts = Counter()
    faults = []
    with create_file(path) as target:
        for record in _read_valid_records(file["path"], faults):
            fields, block = _arc_to_warc_record(
                record, file["file"], originals.get(record.offset)
            )
            target.write(gzip.compress(format_warc(fields, block), level, mtime=0))
            counts[fields["WARC-Type"]] += 1
    totals = {
        f"{record_type}s": counts[record_type]
        for record_type in ("response", "revisit", "resource")
    }
    yield {
        "file": file["file"],
        "warc_path": path,
        **totals,
        "fault": faults[0] if faults else None,
    }


def _read_valid_records(uri: str, faults: list[str]) -> Iterator[ArcRecord]:
    with _open_file(uri) as stream:
        try:
            yield from read_arc(stream)
        except _CORRUPTION_ERRORS as error:
            faults.append(str(error))


def _arc_to_warc_record(
    record: ArcRecord, file_name: str, original: Mapping[str, str] | None
) -> tuple[dict, bytes]:
    """Convert an ARC record to the equivalent WARC header fields and content block."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{record.record_id(file_name)}>",
        "WARC-Date": record.date,
    }
    if record.describes_file:
        description = f"format: WARC File Format 1.1\r\ndescription: converted from {quote(file_name)}\r\n"
        return {
            **fields,
            "Content-Type": "application/warc-fields",
        }, description.encode()
    fields |= {
        "WARC-Type": (
            "response"
            if record.url.lower().startswith(("http:", "https:"))
            else "resource"
        ),
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": (
            None if record.address in ("-", "0.0.0.0") else record.address
        ),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(record.payload)}",
        "Content-Type": (
            "application/http; msgtype=response" if record.head else record.content_type
        ),
    }
    if original is None:
        return fields, record.head + record.payload
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": f"<{original['record_id']}>",
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return fields, record.head


def _read_file(payloads: bool, file: dict) -> Iterator[dict]:
    with _open_file(file["path"]) as stream:
        for fields, block in read_warc(stream):
            is_http = fields.get("content-type", "").startswith("application/http")
            head, payload = split_http(block) if is_http else (b"", block)
            is_revisit, block_digest = fields.get("warc-type") == "revisit", fields.get(
                "warc-block-digest", ""
            )
            digest = (
                fields.get("warc-payload-digest", "").removeprefix("sha1:")
                if is_revisit
                else sha1_base32(payload)
            )
            yield {
                "file": file["file"],
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id", "").strip("<>"),
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "http_headers": header_fields(head),
                "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
                "payload_bytes": None if is_revisit else len(payload),
                "payload_digest": digest or None,
                "intact": (
                    block_digest == f"sha1:{sha1_base32(block)}"
                    if block_digest.startswith("sha1:")
                    else None
                ),
                "payload": payload if payloads and not is_revisit else None,
            }
