"""Read and write web pages as Zstandard-compressed WARC archives.

Reads and writes use Spark's built-in file sources, so they work on any file system Spark supports,
and a task retried after executor loss does not leave duplicate output.
"""

import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lossbook.llm.warc_format import (
    DICTIONARY_FRAME_MAGIC,
    SKIPPABLE_MAGICS,
    Record,
    WarcError,
    read_records,
    serialise_record,
    format_sha1_digest,
    build_skippable_frame,
)
from lossbook.llm.workers import BATCH_BYTES, prepare_workers
from lossbook.operators.joins import lookup
from lossbook.runtime.scratch import materialize
from lossbook.runtime.storage import change_part_suffix

SUFFIX = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Each archive has its own compression dictionary, trained on its first records.
DICTIONARY_BYTES = 32 * 1024
TRAINING_BYTES = 1024 * 1024

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "refers_to_page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BYTES_PER_ROW = 512


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per page and one archive per partition. ``output_dir`` must not exist.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response and the others as revisits that refer to it. Rows that share that id
    are all responses. Null ids sort lowest. Null HTML becomes an empty payload and a null URL
    becomes ``about:blank``. Other columns are ignored, and empty input produces no records.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col(html_col).cast("string"), lit("")).cast("binary")
    hashed_pages = pages.select(
        col(id_col).cast("long").alias("id"),
        col(url_col).cast("string").alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    # Shuffle only the digests to find duplicate payloads, and join back only the duplicates.
    duplicates = (
        hashed_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("id").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    joined_pages = lookup(
        hashed_pages, materialize(duplicates.drop("copies")), ["content"], few_keys=True
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compress_records(
            [_build_record(date, **page) for page in batch.to_pylist()]
            for batch in batches
        )

    # The text sink writes bytes unchanged but requires a line separator, so use an empty
    # extension frame, which every reader skips.
    separator = build_skippable_frame(SKIPPABLE_MAGICS[0]).decode("ascii")
    frames = joined_pages.mapInArrow(encode_partition, "frame binary").select(
        col("frame").cast("string")
    )
    frames.write.option("maxRecordsPerFile", 0).text(
        output_dir, compression="none", lineSep=separator
    )
    change_part_suffix(spark, output_dir, ".txt", SUFFIX)


def read_archives(spark: SparkSession, path: str, *, strict: bool = True) -> DataFrame:
    """Read all ``.warc.zst`` files at a path as ``RECORD_SCHEMA`` rows, with archive and offset.

    Validates versions, mandatory fields, lengths, checksums and digests. Corrupt data fails the job
    in ``strict`` mode, and otherwise produces a row with only its location and an ``error``.
    A revisit has an empty ``payload`` but the size and digest of the original. Empty archives
    produce no rows.

    Each task holds one compressed archive in memory at a time, which Spark limits to 2 GB.
    """
    prepare_workers(spark)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                yield from _read_record_batches(
                    archive_path, memoryview(content.as_buffer()), strict
                )

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    return files.select("path", "content").mapInArrow(
        decode_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def extract_pages(records: DataFrame) -> DataFrame:
    """Extract ``page_id``, ``url`` and ``html`` from ``RECORD_SCHEMA`` response and revisit rows.

    A revisit takes its payload from a response with the same digest in any archive; if none
    matches, its HTML is null. Payloads are decoded as UTF-8 with invalid bytes replaced. A missing
    page id defaults to the hash of the record id. Duplicate records are kept, corrupt records and
    other record types are dropped, and extra columns are ignored.

    The input is scanned three times, so pass a persisted table. Only payloads referenced by a
    revisit are shuffled, unless there are too many such digests to broadcast.
    """
    page_id = coalesce("page_id", xxhash64("record_id")).alias("page_id")
    join_keys = ["payload_digest"]
    page_records = records.select(page_id, "url", "record_type", "payload", *join_keys)
    responses = page_records.where(col("record_type") == "response")
    revisits = materialize(
        page_records.where(col("record_type") == "revisit").drop("payload")
    )
    revisit_digests = materialize(revisits.select(join_keys).distinct())
    matched_responses = lookup(
        responses, revisit_digests, join_keys, "left_semi", few_keys=True
    )
    original_payloads = materialize(
        matched_responses.select("payload", *join_keys).dropDuplicates(join_keys)
    )
    pages = responses.unionByName(lookup(revisits, original_payloads, join_keys))
    html = make_valid_utf8(col("payload").cast("string"))
    return pages.select("page_id", "url", html.alias("html"))


def _build_record(
    date: str,
    id: int | None,
    url: str | None,
    payload: bytes,
    content: bytes,
    original: int | None,
) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {content.hex()}').urn}>"

    is_revisit = original is not None and original != id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": id,
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = build_record_id(original)
        fields["Refers-To-Page-ID"] = original
    return serialise_record(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _compress_records(batches: Iterator[list[bytes]]) -> Iterator[pa.RecordBatch]:
    """Yield the frames of one archive: the dictionary frame, if any, then one frame per record."""
    first_batch = next(batches, [])
    if dictionary := _train_dictionary(first_batch):
        frame = build_skippable_frame(
            DICTIONARY_FRAME_MAGIC, zstandard.compress(dictionary.as_bytes())
        )
        yield pa.record_batch({"frame": [frame]})
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress
    for records in chain([first_batch], batches):
        yield pa.record_batch({"frame": pa.array(map(compress, records), pa.binary())})


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary, or return ``None`` if there is too little sample data."""
    samples, remaining_bytes = [], TRAINING_BYTES
    for record in records:
        samples.append(record[:DICTIONARY_BYTES])
        if (remaining_bytes := remaining_bytes - len(samples[-1])) <= 0:
            break
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=200, d=8, split_point=1.0
        )
    except zstandard.ZstdError:
        return None


def _read_record_batches(
    archive_path: str, content: memoryview, strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for offset, record in read_records(content):
        if strict and isinstance(record, WarcError):
            raise WarcError(f"{archive_path}, byte {offset}: {record}")
        row = (
            {"error": str(record)}
            if isinstance(record, WarcError)
            else _record_to_row(record)
        )
        rows.append(row | {"archive": archive_path, "offset": offset})
        buffered_bytes += _BYTES_PER_ROW + len(row.get("payload", b""))
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _record_to_row(record: Record) -> dict[str, object]:
    get_field = record.fields.get
    http_headers, payload = record.http()
    is_revisit = get_field("warc-type") == "revisit"
    return {
        "record_type": get_field("warc-type"),
        "record_id": get_field("warc-record-id"),
        "refers_to": get_field("warc-refers-to"),
        "url": get_field("warc-target-uri"),
        "date": get_field("warc-date"),
        "page_id": _parse_int64(get_field("page-id")),
        "refers_to_page_id": _parse_int64(get_field("refers-to-page-id")),
        "payload_bytes": (
            _parse_int64(http_headers.get("content-length"))
            if is_revisit
            else len(payload)
        ),
        "payload_digest": get_field("warc-payload-digest"),
        "payload": payload,
    }


def _parse_int64(text: str | None) -> int | None:
    try:
        number = int(text)
    except (TypeError, ValueError):
        return None
    return number if -(2**63) <= number < 2**63 else None
