"""Test WARC archive round trips. The corrupt archives here are synthetic."""

import io

import pytest
import zstandard
from pyspark.errors import PythonException

from lossbook.llm.queries import archived_pages
from lossbook.llm.warc import extract_pages, read_archives, write_archives
from lossbook.llm.warc_format import (
    DICTIONARY_FRAME_MAGIC,
    Record,
    read_records,
    serialise_record,
    format_sha1_digest,
    build_skippable_frame,
)
from lossbook.sql_definitions import get_sql_definition
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    run_duckdb_query,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
HEADER_FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2020-01-01T00:00:00Z",
}
RECORD = serialise_record(
    HEADER_FIELDS | {"WARC-Block-Digest": format_sha1_digest(b"hello")}, b"hello"
)
ZSTD_DICTIONARY = zstandard.train_dictionary(
    2048, [RECORD + prose(n).encode() for n in range(50)]
)
DICTIONARY_FRAME = build_skippable_frame(
    DICTIONARY_FRAME_MAGIC, ZSTD_DICTIONARY.as_bytes()
)


def frame(record=RECORD):
    return zstandard.ZstdCompressor(
        dict_data=ZSTD_DICTIONARY, write_checksum=True
    ).compress(record)


def outcomes(archive):
    records = [record for _, record in read_records(memoryview(archive))]
    return [
        record.block if isinstance(record, Record) else str(record)
        for record in records
    ]


def test_reads_archives_with_raw_compressed_or_no_dictionary():
    compressed_dict = build_skippable_frame(
        DICTIONARY_FRAME_MAGIC, zstandard.compress(ZSTD_DICTIONARY.as_bytes())
    )
    assert (
        outcomes(DICTIONARY_FRAME + frame() * 2)
        == outcomes(compressed_dict + frame() * 2)
        == [b"hello"] * 2
    )
    compressor = zstandard.ZstdCompressor(write_content_size=False)
    assert outcomes(
        compressor.compress(serialise_record(HEADER_FIELDS, bytes(10**6)))
    ) == [bytes(10**6)]
    assert outcomes(b"") == outcomes(DICTIONARY_FRAME) == []


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (frame(RECORD.replace(b"WARC/1.1", b"WARC/9.9")), "version"),
        (frame(RECORD.replace(b"WARC-Date", b"Other")), "lacks WARC-Date"),
        (frame(RECORD.replace(b"WARC-Type:", b"WARC-Type")), "named field"),
        (frame(RECORD.replace(b"Length: 5", b"Length: 4")), "Content-Length"),
        (frame(RECORD[:-2]), "Content-Length"),
        (frame(RECORD * 2), "Content-Length"),
        (frame(RECORD.replace(b"hello", b"jello")), "Digest"),
        (frame()[:-4] + bytes(4), "checksum"),
    ],
    ids=range(8),
)
def test_reports_corrupt_record_and_continues_reading(damaged, complaint):
    error, next_block = outcomes(DICTIONARY_FRAME + damaged + frame())
    assert complaint in error and next_block == b"hello"


def test_stops_reading_on_corrupt_framing():
    for length in range(1, len(frame())):
        assert outcomes(DICTIONARY_FRAME + frame() + frame()[:length]) == [
            b"hello",
            "the archive ends inside a frame",
        ]
    assert (
        "only allowed at the start"
        in outcomes(DICTIONARY_FRAME + frame() + DICTIONARY_FRAME + frame())[-1]
    )
    assert "cannot be decoded" in outcomes(frame())[0]
    assert outcomes(b"not an archive") == ["no Zstandard frame starts here"]


def test_single_byte_corruption_never_crashes_reader_or_yields_wrong_record():
    archive = DICTIONARY_FRAME + frame() * 2
    results = set()
    for offset in range(len(archive)):
        corrupted = bytearray(archive)
        corrupted[offset] ^= 255
        results.update(outcomes(bytes(corrupted)))
    assert "the dictionary is damaged" in results
    assert {result for result in results if isinstance(result, bytes)} == {b"hello"}


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(DICTIONARY_FRAME + frame() + frame()[:-1])
    lenient_rows = (
        read_archives(spark, str(tmp_path), strict=False)
        .select("offset", "payload")
        .collect()
    )
    assert list(map(tuple, lenient_rows)) == [
        (len(DICTIONARY_FRAME), b"hello"),
        (len(DICTIONARY_FRAME + frame()), None),
    ]
    with pytest.raises(PythonException, match="cut.warc.zst, byte"):
        read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_edge_case_pages_round_trip(spark, tmp_path, min_bytes, as_if_large):
    texts = [*EDGE_CASE_TEXTS, "a\r\n\r\nWARC/1.1\r\n\r\n", *["a hot page"] * 40]
    rows = [
        (n, f"http://a.example/{n} é\r\nX: y" if n % 2 else None, t)
        for n, t in enumerate(texts)
    ]
    rows += [
        (None, None, "a hot page"),
        (None, None, "alone"),
        *[(-5, None, "twice")] * 2,
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    write_archives(pages_df, str(tmp_path / "out"), min_revisit_bytes=min_bytes)

    def build_expected_record(page_id, _, text):
        payload = (text or "").encode()
        matching_ids = [
            n for n, _, other in rows if (other or "") == (text or "") and n is not None
        ]
        metadata = page_id, len(payload), format_sha1_digest(payload)
        if len(payload) >= min_bytes and max(matching_ids, default=None) != page_id:
            return *metadata, "revisit", max(matching_ids), b""
        return *metadata, "response", None, payload

    records = read_archives(spark, str(tmp_path / "out")).collect()
    columns = "page_id payload_bytes payload_digest record_type refers_to_page_id payload".split()
    assert_same_rows(
        [[r[name] for name in columns] for r in records],
        [build_expected_record(*row) for row in rows],
    )
    response_ids = {r.record_id for r in records if r.record_type == "response"}
    assert {r.refers_to for r in records} - {None} <= response_ids


def test_archive_decompresses_with_standard_zstd_and_embedded_dictionary(
    spark, tmp_path
):
    pages_df = spark.createDataFrame(
        [(n, None, prose(n)) for n in range(100)], PAGES_SCHEMA
    ).coalesce(1)
    write_archives(pages_df, str(tmp_path / "out"))
    (archive,) = [file.read_bytes() for file in (tmp_path / "out").glob("*.warc.zst")]
    assert archive[:4] == bytes.fromhex("5d2a4d18")
    compressed_dict = archive[8 : 8 + int.from_bytes(archive[4:8], "little")]
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(zstandard.decompress(compressed_dict))
    )
    decompressed = decompressor.stream_reader(
        io.BytesIO(archive), read_across_frames=True
    ).read()
    assert (
        decompressed.startswith(b"WARC/1.1\r\n")
        and decompressed.count(b"\r\n\r\nWARC/1.1\r\n") == 99
    )


def test_resolves_revisit_records_to_original_payloads(spark, tmp_path, as_if_large):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1], *["a hot page"] * 40]
    rows = [(n, f"http://a.example/{n}", text) for n, text in enumerate(texts)]
    rows += rows[-2:]
    write_archives(spark.createDataFrame(rows, PAGES_SCHEMA), str(tmp_path / "out"))
    pages_df = extract_pages(
        read_archives(spark, str(tmp_path / "out")).selectExpr("*", "0 AS html")
    )
    assert_same_rows(
        pages_df.collect(), [(n, url, text or "") for n, url, text in rows]
    )


def test_extracts_pages_from_third_party_archive(spark, tmp_path):
    def build_record(number, record_type, block, payload):
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<urn:x:{number}>",
            "WARC-Target-URI": number,
        }
        return frame(
            serialise_record(
                HEADER_FIELDS
                | headers
                | {"WARC-Payload-Digest": format_sha1_digest(payload)},
                block,
            )
        )

    records = [
        build_record(1, "response", b"caf\xe9", b"caf\xe9"),
        build_record(2, "revisit", b"", b"caf\xe9"),
        build_record(3, "revisit", b"", b"in an earlier crawl"),
        build_record(4, "request", b"", b""),
        frame()[:-1],
    ]
    (tmp_path / "crawl.warc.zst").write_bytes(DICTIONARY_FRAME + b"".join(records))
    pages = extract_pages(read_archives(spark, str(tmp_path), strict=False)).collect()
    expected_html = "caf\N{REPLACEMENT CHARACTER}"
    assert {page.url: page.html for page in pages} == {
        "1": expected_html,
        "2": expected_html,
        "3": None,
    }
    assert len({page.page_id for page in pages} - {None}) == len(pages)


def test_empty_input(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "out"))
    records_df = read_archives(spark, str(tmp_path / "out"))
    assert records_df.collect() == extract_pages(records_df).collect() == []


def test_sample_pages_match_sql(spark, sample_dir):
    expected = run_duckdb_query(
        sample_dir, "pages", get_sql_definition("archived_pages")
    )
    assert_same_rows(archived_pages(spark, sample_dir).collect(), expected)
