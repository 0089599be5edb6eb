"""Read and write directories of Zstandard-compressed WARC archives, one task per archive."""

import io
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.llm.arrays import SLICE_BYTES, slice_batches
from marketloom.llm.warc_format import (
    MAX_RECORD_BYTES,
    CorruptRecordError,
    build_dictionary_frame,
    format_record,
    read_records,
)
from marketloom.operators.common.joins import lookup_join
from marketloom.operators.common.sampling import draw_rows
from marketloom.runtime import store
from marketloom.sources.paths import list_dir, resolve_hadoop_path

ARCHIVE_BYTES = 32 * 2**20
WHOLE_FILE_BYTES = 64 * 2**20
DICTIONARY_BYTES = 110 * 2**10
MIN_REVISIT_BYTES = 100

PAGE_ID_HEADER = "warc-page-id"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Sample size and per-page prefix length for dictionary training. These affect archive size, never content.
_DICTIONARY_PAGES = 256
_DICTIONARY_PAGE_BYTES = 4096
_RECORDS_SCHEMA = """
    archive string, offset long, compressed_bytes long, headers map<string, string>, payload binary, error string"""
_WRITE_SUMMARY_SCHEMA = "archive string, records long, compressed_bytes long"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(unquote(uri), safe="/:@").replace("s3a://", "s3://", 1)
    )


def _open_archive(path: str, content: pa.Scalar) -> BinaryIO:
    if content.is_valid:
        return io.BytesIO(content.as_py())
    file_system, location = _resolve_file_system(path)
    return file_system.open_input_stream(location, compression=None)


def read_archives(
    spark: SparkSession,
    folder: str,
    strict: bool = True,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the ``*.warc.zst`` files under ``folder`` into a DataFrame with one row per record.

    The columns are ``archive``, the frame's ``offset`` and ``compressed_bytes``, ``headers`` (keyed by lowercase
    name), ``payload``, ``error``, and the extracted headers ``record_id``, ``record_type``, ``url`` and
    ``refers_to``. Checksums, required headers, lengths and digests are validated. A corrupt record fails the job
    if ``strict`` is set; otherwise it yields a row with an ``error`` and a null payload, and reading continues.
    The result is empty if there are no archives or all of them are empty.

    Archives of up to ``whole_file_bytes`` are loaded by Spark from any storage it supports. Larger ones are
    streamed through PyArrow file systems, so a task only holds a few of their records in memory at a time.
    """
    schema = StructType.fromDDL(_RECORDS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def decode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path, content in chain.from_iterable(
            zip(batch["path"].to_pylist(), batch["content"]) for batch in batches
        ):
            with _open_archive(path, content) as stream:
                for record in read_records(stream, max_record_bytes):
                    if strict and record.error:
                        raise CorruptRecordError(
                            f"{path} at byte {record.offset}: {record.error}"
                        )
                    rows.append({"archive": path, **vars(record)})
                    buffered_bytes += record.compressed_bytes + len(
                        record.payload or b""
                    )
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    small_files = files.where(col("length") <= whole_file_bytes).select(
        "path", "content"
    )
    large_files = files.where(col("length") > whole_file_bytes).select(
        "path", lit(None).cast("binary")
    )
    header_columns = {
        "record_id": "record-id",
        "record_type": "type",
        "url": "target-uri",
        "refers_to": "refers-to",
    }
    records = small_files.union(large_files).mapInArrow(decode_archives, schema)
    return records.withColumns(
        {
            column: col("headers")[f"warc-{header}"]
            for column, header in header_columns.items()
        }
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add an ``original`` struct with the ``columns`` of the response that each revisit refers to.

    ``records`` should be materialized. ``original`` is null for other record types and when the response is
    missing. Only referenced responses are shuffled or broadcast, and the revisits of a hot key are spread across
    tasks to avoid skew.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("original")
    responses = records.where(col("record_type") == "response")
    originals = (
        responses.select(
            col("record_id").alias("refers_to"), struct(*columns).alias("original")
        )
        .join(revisits.select("refers_to").distinct(), "refers_to", "left_semi")
        .dropDuplicates(["refers_to"])
    )
    resolved = lookup_join(revisits, store(originals), "refers_to", "left")
    return (
        records.where(~is_revisit)
        .drop("original")
        .unionByName(resolved, allowMissingColumns=True)
    )


def _record_id(page_id: int | None, digest: str, kind: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind}/{page_id}/{digest}').urn}>"


def _format_page_record(page: dict, date: str) -> bytes:
    kind = "response" if page["revisits"] is None else "revisit"
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"], kind),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URI_SAFE_CHARS),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if kind == "revisit":
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(
            page["revisits"], page["digest"], "response"
        )
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    return format_record(headers, http_header.encode() + (page["payload"] or b""))


def _train_dictionary(payloads: DataFrame, date: str, dictionary_bytes: int) -> bytes:
    """Train a compression dictionary on sampled pages. Return empty bytes if there are too few samples."""
    prefixes = payloads.withColumn(
        "payload", substring("payload", 1, _DICTIONARY_PAGE_BYTES)
    )
    sampled_pages = draw_rows(prefixes, ["page_id", "url"], _DICTIONARY_PAGES).collect()
    samples = [
        _format_page_record({**page.asDict(), "revisits": None}, date)
        for page in sampled_pages
    ]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=1024, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _mark_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Deduplicate payloads: set ``revisits`` to the original page id on each duplicate and null its payload."""
    duplicate_digests = (
        payloads.where(col("size") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_page"), count("*").alias("pages"))
        .where(col("pages") > 1)
    )
    original_id = when(~col("page_id").eqNullSafe(col("first_page")), col("first_page"))
    return (
        lookup_join(payloads, store(duplicate_digests.drop("pages")), "digest", "left")
        .withColumns(
            {
                "revisits": original_id,
                "payload": when(original_id.isNull(), col("payload")),
            }
        )
        .drop("first_page")
    )


def _create_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder and return its fully qualified URI. Raise ``FileExistsError`` if it is not empty."""
    if list_dir(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    file_system, location = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(location)
    return file_system.makeQualified(location).toUri().toString()


def _write_staged_archives(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    dictionary: bytes,
    archive_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to underscore-prefixed staging files, which Spark's readers ignore."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        dict_data=compression_dict, write_checksum=True
    )
    pages = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "payload")
    )
    frames = (compressor.compress(_format_page_record(page, date)) for page in pages)
    file_system, location = _resolve_file_system(folder)
    for first_frame in frames:
        name = f"part-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}.warc.zst"
        with file_system.open_output_stream(
            f"{location}/_{name}", compression=None, buffer_size=2**20
        ) as stream:
            record_count, bytes_written = 0, stream.write(
                build_dictionary_frame(dictionary)
            )
            for frame in chain([first_frame], frames):
                record_count, bytes_written = (
                    record_count + 1,
                    bytes_written + stream.write(frame),
                )
                if bytes_written >= archive_bytes:
                    break
        yield pa.record_batch(
            {
                "archive": [name],
                "records": [record_count],
                "compressed_bytes": [bytes_written],
            }
        )


def _commit_archives(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, location = _resolve_file_system(folder)
    for batch in batches:
        for name in batch["archive"].to_pylist():
            if not file_system.get_file_info(f"{location}/{name}").is_file:
                file_system.move(f"{location}/_{name}", f"{location}/{name}")
        yield batch


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> DataFrame:
    """Write one WARC record per ``page_id``, ``url``, ``html`` row to an empty folder shared by all executors.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written
    as a response and the others as revisits of it. Rows tied for that id are all responses with the same record
    id, and null ids sort last. A null ``html`` is written as empty, a null ``url`` as ``about:blank``, and invalid
    URI characters are percent-encoded. Returns the name, ``records`` and ``compressed_bytes`` of each archive.
    Empty input produces no archives.
    """
    folder = _create_empty_folder(pages.sparkSession, folder)
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    payloads = payloads.withColumns(
        {"size": length("payload"), "digest": sha2("payload", 256)}
    )
    dictionary = (
        _train_dictionary(payloads, date, dictionary_bytes) if dictionary_bytes else b""
    )
    write = partial(
        _write_staged_archives,
        folder=folder,
        date=date,
        dictionary=dictionary,
        archive_bytes=archive_bytes,
    )
    # Only files from task attempts that Spark accepted are committed, so output from other attempts stays hidden.
    staged = store(
        _mark_revisits(payloads, min_revisit_bytes).mapInArrow(
            write, _WRITE_SUMMARY_SCHEMA
        )
    )
    return store(
        staged.mapInArrow(
            partial(_commit_archives, folder=folder), _WRITE_SUMMARY_SCHEMA
        )
    )
