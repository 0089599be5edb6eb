"""WARC read and write tests. All pages and archives, including the corrupt ones, are synthetic."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard
from pyspark.sql.functions import coalesce, col, lit

from marketloom.llm import jobs, sql, warc
from marketloom.llm.warc_format import (
    DICTIONARY_MAGIC,
    build_dictionary_frame,
    format_record,
    read_records,
)
from marketloom.runtime import store
from marketloom.sources.schemas import get_table_schema
from tests.llm.support import generate_text
from tests.support import assert_matches_sql, assert_rows, write_input_tables, table

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2024-05-01T10:00:00Z",
    "WARC-Target-URI": "https://example.org/",
}
PAGES = [
    *[
        (
            page_id,
            f"https://example.org/{page_id}",
            f"<html><p>{generate_text(page_id, 90)}</p></html>",
        )
        for page_id in range(60)
    ],
    *[
        (page_id, "https://example.org/é x\r\nWARC-Type: forged", "é" * 50)
        for page_id in range(130, 100, -1)
    ],
    *[(page_id, "https://example.org/short", "x" * 99) for page_id in (70, 71)],
    *[(80, "https://example.org/twice", "twice " * 30)] * 2,
    (None, None, "twice " * 30),
    (81, "", None),
    (82, None, ""),
    (
        83,
        "https://example.org/long",
        "\r\n\r\nWARC/1.1\r\n\x00" + generate_text(1, 300_000),
    ),
]


def compress_frame(content: bytes, dictionary: bytes = b"") -> bytes:
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        dict_data=compression_dict, write_checksum=True
    ).compress(content)


def read(archive: bytes, **limits: int) -> list:
    return list(read_records(io.BytesIO(archive), **limits))


VALID_FRAME = compress_frame(format_record(HEADERS, b"good"))


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_round_trip_report_matches_sql(spark, tmp_path, pages):
    data_dir = write_input_tables(tmp_path, pages=pages)
    assert_matches_sql(
        jobs.warc_round_trip(spark, data_dir), sql.ARCHIVED_PAGES_SQL, data_dir
    )


@pytest.mark.parametrize(
    "whole_file_bytes", [0, warc.WHOLE_FILE_BYTES], ids=["streamed", "fetched"]
)
def test_payloads_round_trip_across_multiple_archives(
    spark, tmp_path, large_tables, whole_file_bytes
):
    pages_df = table(spark, get_table_schema("pages"), PAGES)
    archive_dir = tmp_path / "my archives"
    colliding_df = pages_df.withColumns(
        dict.fromkeys(["payload", "digest", "size", "revisits"], lit(1))
    )
    manifest_pdf = warc.write_archives(
        colliding_df, str(archive_dir), archive_bytes=1, dictionary_bytes=2000
    ).toPandas()
    assert sorted(manifest_pdf.archive) == sorted(
        path.name for path in archive_dir.iterdir()
    ) and len(manifest_pdf) == len(PAGES)
    assert all(
        path.read_bytes()[:4] == struct.pack("<I", DICTIONARY_MAGIC)
        for path in archive_dir.iterdir()
    )
    (archive_dir / "_left-by-a-lost-task.warc.zst").write_bytes(VALID_FRAME[:9])

    records_df = warc.resolve_revisits(
        store(
            warc.read_archives(
                spark, str(archive_dir), whole_file_bytes=whole_file_bytes
            )
        )
    )
    actual_df = records_df.select(
        col("headers")["warc-page-id"].cast("long"),
        coalesce("original.payload", "payload"),
    )
    assert_rows(
        actual_df, [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    )
    assert (
        records_df.where("record_type = 'revisit' AND length(payload) = 0").count()
        == 30
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(archive_dir))


@pytest.mark.parametrize("compressed", [True, False])
def test_decodes_records_with_leading_dictionary_and_reports_offsets(compressed):
    dictionary = format_record(HEADERS, generate_text(1, 50).encode())
    uncompressed_frame = (
        struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
    )
    dictionary_frame = (
        build_dictionary_frame(dictionary) if compressed else uncompressed_frame
    )
    extension_frame = b"\x50\x2a\x4d\x18\x02\0\0\0hi"
    first, second = (
        compress_frame(format_record(HEADERS, block), dictionary)
        for block in (b"one", b"two")
    )
    records = read(dictionary_frame + first + extension_frame + second)
    assert [
        (record.offset, record.compressed_bytes, record.payload) for record in records
    ] == [
        (len(dictionary_frame), len(first), b"one"),
        (len(dictionary_frame + first + extension_frame), len(second), b"two"),
    ]
    assert all(record.error for record in read(first + second))


def test_parses_warc_1_0_record_with_folded_headers_and_base32_digest():
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    extra_headers = {
        "content-TYPE": "application/http;\r\n\tmsgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    content = format_record(
        HEADERS | extra_headers, b"HTTP/1.0 200 OK\n\nbody"
    ).replace(b"WARC/1.1", b"WARC/1.0")
    (record,) = read(compress_frame(content))
    assert (record.payload, record.headers["content-type"]) == (
        b"body",
        "application/http; msgtype=response",
    )


CORRUPT_FRAMES = {
    "unknown version": compress_frame(
        format_record(HEADERS, b"x").replace(b"WARC/1.1", b"WARC/9.9")
    ),
    "missing warc-date": compress_frame(
        format_record(HEADERS | {"WARC-Date": None}, b"x")
    ),
    "missing warc-profile": compress_frame(
        format_record(HEADERS | {"WARC-Type": "revisit"}, b"")
    ),
    "malformed warc-date": compress_frame(
        format_record(HEADERS | {"WARC-Date": "yesterday"}, b"x")
    ),
    "malformed header": compress_frame(
        format_record(HEADERS | {"Note": "a\r\nno colon"}, b"x")
    ),
    "malformed content-length": compress_frame(
        format_record(HEADERS | {"Content-Length": 7}, b"x")
    ),
    "content-length is 2": compress_frame(
        format_record(HEADERS, b"x").replace(b"Length: 1", b"Length: 2")
    ),
    "content-length is 1": compress_frame(format_record(HEADERS, b"x") * 2),
    "warc-block-digest does not": compress_frame(
        format_record(HEADERS, b"right").replace(b"right", b"wrong")
    ),
    "warc-payload-digest does not": compress_frame(
        format_record(HEADERS | {"WARC-Payload-Digest": "sha1:AAAA"}, b"x")
    ),
    "more than 5000 bytes": compress_frame(format_record(HEADERS, b"x" * 10**6)),
    "checksum": VALID_FRAME[:-1] + bytes([VALID_FRAME[-1] ^ 1]),
    "frame descriptor": b"no frame at all",
    "zstd": VALID_FRAME[:-30],
}


@pytest.mark.parametrize("complaint", CORRUPT_FRAMES)
def test_corrupt_frame_reports_error_without_affecting_adjacent_records(complaint):
    before, corrupt, after = read(
        VALID_FRAME + CORRUPT_FRAMES[complaint] + VALID_FRAME, largest_record=5000
    )
    assert complaint in corrupt.error and (
        before.payload,
        corrupt.payload,
        after.payload,
    ) == (b"good", None, b"good")


def test_truncated_archive_reports_error_except_at_frame_boundaries():
    dictionary_frame = build_dictionary_frame(b"some dictionary")
    archive = dictionary_frame + VALID_FRAME
    assert [
        end
        for end in range(len(archive))
        if not any(record.error for record in read(archive[:end]))
    ] == [
        0,
        len(dictionary_frame),
    ]


def test_corrupt_archive_raises_in_strict_mode_and_yields_error_row_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.zst").write_bytes(VALID_FRAME + VALID_FRAME[:-5])
    with pytest.raises(Exception, match=f"cut.warc.zst at byte {len(VALID_FRAME)}"):
        warc.read_archives(spark, str(tmp_path)).collect()
    permissive_df = warc.read_archives(spark, str(tmp_path), strict=False).select(
        "payload", "error"
    )
    assert_rows(
        permissive_df, [(b"good", None), (None, "the archive ends inside a frame")]
    )
