"""WARC archives: write pages, make whole-file gzip archives splittable, and read records through an index.

An archive compressed as one gzip stream can only be read sequentially, by one task. `normalise_archives` decompresses
it once and writes each record as a separate gzip member, with a sidecar index of their offsets. This gives every task
random access to any record.

Tasks stream files through Arrow's file systems (local, HDFS, S3 and others) and hold one record at a time. A file gets
its final name, derived from its content or source, only once it is complete, so task retries are idempotent.
"""

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, concat, lit, regexp_extract, xxhash64

from plantbook.llm import warc_records as layout
from plantbook.llm.arrays import lengths_to_offsets, run_lengths, run_starts
from plantbook.llm.tasks import (
    Result,
    map_batches,
    prepare_workers,
    to_utf8_bytes,
    sanitise_text,
)
from plantbook.operators.relational import lookup, skew_join, summarize
from plantbook.sources.files import Folder, escape_glob_path
from plantbook.sources.scratch import materialize_as_parquet

MIN_REVISIT_BYTES = 1_000

_INDEX_SUFFIX = ".idx"
_INDEX_SCHEMA = "filename string, offset bigint, length bigint, size bigint, record_type string, record_id string, url string"
_REPORT_SCHEMA = "source string, path string, records bigint, problem string"
_RECORDS_SCHEMA = (
    "record_id string, record_type string, url string, date string, refers_to string, payload_digest string, "
    "payload_bytes bigint, is_intact boolean, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_GZIP_WBITS = 16 + zlib.MAX_WBITS

# Broadcast up to this many revisit rows (three integers each) to avoid shuffling the pages.
_MAX_BROADCAST_REVISITS = 500_000


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row of `pages` (page_id, url, html) to whole-file gzip archives and return each `path`.

    The payload is the html in UTF-8, with null treated as empty. Identical payloads of at least `min_revisit_bytes`
    are deduplicated: the largest page_id becomes the response record and the others become revisits of it. A row with
    a null page_id is always a response. Record ids are `<urn:page:ID>`, a missing url becomes about:blank, and a naive
    `captured_at` is treated as UTC. Archives roll over after `archive_bytes` of records. Use only the returned paths,
    as a failed task may leave orphaned files.
    """
    spark = pages.sparkSession
    location = Folder(spark, folder).location
    date = f"{captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_chunks = (
            batch.slice(start, 64).to_pylist()
            for batch in batches
            for start in range(0, len(batch), 64)
        )
        records = (
            _format_page_record(date=date, **page)
            for page in chain.from_iterable(row_chunks)
        )
        for file_number, first_record in enumerate(records):
            stem = f"pages-{TaskContext.get().partitionId():05d}-{file_number:03d}"
            yield pa.record_batch(
                {
                    "path": [
                        _write_archive(
                            location,
                            stem,
                            chain([first_record], records),
                            archive_bytes,
                        )
                    ]
                }
            )

    prepare_workers(spark)
    payloads = pages.select(
        col("page_id").cast("long"), sanitise_text("url"), to_utf8_bytes("html")
    )
    return materialize_as_parquet(
        _with_revisit_targets(payloads, min_revisit_bytes).mapInArrow(
            write_partition, "path string"
        ),
        "archives",
    )


def normalise_archives(
    archives: DataFrame, folder: str, compression_level: int = 4
) -> DataFrame:
    """Rewrite each archive in the `path` column to `folder`, with one gzip member per record and a sidecar index.

    Inputs may be single-stream gzip, multi-member gzip or uncompressed; records are copied byte for byte. Returns one
    row per distinct non-null path: source, the new path, the record count, and the error in `problem` if the archive
    is corrupt, in which case the records before the corruption are kept. File system errors are raised.
    """
    location = Folder(archives.sparkSession, folder).location
    paths = archives.select("path").dropna().distinct()

    def normalise_batch(batch: pa.RecordBatch) -> Result:
        return [
            _normalise_archive(source, location, compression_level)
            for source in batch["path"].to_pylist()
        ]

    partitioned_paths = paths.repartitionByRange(max(paths.count(), 1), "path")
    return materialize_as_parquet(
        map_batches(partitioned_paths, normalise_batch, _REPORT_SCHEMA, "path"),
        "archives",
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's indexes: path, offset, length, uncompressed size, record_type, record_id and url."""
    reader = spark.read.schema(_INDEX_SCHEMA).options(
        pathGlobFilter=f"*{_INDEX_SUFFIX}", mode="FAILFAST"
    )
    archive_folder = Folder(spark, folder)
    entries = reader.json(
        [escape_glob_path(folder)] if archive_folder.exists(".") else []
    )
    return entries.select(
        concat(lit(f"{archive_folder.location}/"), "filename").alias("path"),
        *entries.columns[1:],
    )


def read_archives(index: DataFrame) -> DataFrame:
    """Read the records referenced by `index`. Filter the index first to read a subset.

    Returns record_id, record_type, url, date, refers_to, payload_digest (SHA-1 in hex), payload_bytes, is_intact and
    payload. A revisit has no payload, but carries the digest and length of the original. `is_intact` indicates whether
    a stored payload matches its digest field, and is null if there is nothing to compare.
    """

    def fetch_records(entries: pa.RecordBatch) -> Result:
        offsets = entries["offset"].to_numpy()
        bounds = lengths_to_offsets(entries["length"].to_numpy())
        # Coalesce contiguous gzip members of a file into a single read.
        range_starts = run_starts(
            np.array(entries["path"].to_pylist()), offsets - bounds[:-1]
        )
        rows = []
        for first_row, count in zip(
            range_starts, run_lengths(range_starts, len(entries))
        ):
            fs, path = _resolve_filesystem(entries["path"][first_row].as_py())
            with fs.open_input_file(path) as archive:
                members = archive.read_at(
                    bounds[first_row + count] - bounds[first_row], offsets[first_row]
                )
            member_offsets = (
                bounds[first_row : first_row + count + 1] - bounds[first_row]
            ).tolist()
            decompressed = b"".join(
                zlib.decompress(members[start:end], _GZIP_WBITS)
                for start, end in pairwise(member_offsets)
            )
            rows += map(_record_to_row, layout.read_records(io.BytesIO(decompressed)))
        return rows

    return map_batches(
        index.select("path", "offset", "length", "size"),
        fetch_records,
        _RECORDS_SCHEMA,
        "size",
    )


def extract_page_id(record_id_column: str) -> Column:
    """Extract the page_id from record ids written by `write_archives`. Returns null for any other id."""
    return regexp_extract(record_id_column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `original`, the page_id that a revisit refers to. Only digests are grouped, never payloads."""
    pages = pages.withColumn("checksum", xxhash64("html"))
    large_pages = pages.filter(f"length(html) >= {min_revisit_bytes}")
    digests = materialize_as_parquet(
        large_pages.selectExpr(
            "page_id", "checksum", "unhex(sha2(html, 256)) AS digest"
        ),
        "digests",
    )
    originals = summarize(
        digests, ["digest"], original="max(page_id)", first="min(page_id)"
    ).filter("first < original")
    revisits = skew_join(digests, originals, "digest", salt_from=digests).filter(
        "page_id < original"
    )
    revisits = materialize_as_parquet(
        revisits.select("page_id", "checksum", "original").distinct(), "revisits"
    )
    if revisits.count() <= _MAX_BROADCAST_REVISITS:
        revisits = broadcast(revisits)
    return lookup(pages, revisits, ["page_id", "checksum"]).drop("checksum")


def _format_page_record(
    page_id: int | None, url: str, html: bytes, original: int | None, date: str
) -> bytes:
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(html),
    }
    http_header = layout.format_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'unknown' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URL_PUNCTUATION) or "about:blank",
        "WARC-Payload-Digest": layout.labelled_digest(html),
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        return layout.format_record(warc_fields, http_header + html)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<urn:page:{original}>",
    }
    return layout.format_record(warc_fields | revisit_fields, http_header)


def _record_to_row(record: layout.Record) -> dict:
    warc_fields, (http_fields, payload) = record.fields, record.http_parts()
    declared_digest = layout.digest_as_hex(warc_fields.get("warc-payload-digest", ""))
    row = {
        **_extract_record_metadata(record),
        "date": warc_fields.get("warc-date"),
        "refers_to": warc_fields.get("warc-refers-to"),
    }
    if row["record_type"] == "revisit":
        length = http_fields.get("content-length", "")
        return {
            **row,
            "payload_digest": declared_digest,
            "payload_bytes": int(length) if length.isdecimal() else None,
        }
    digest = hashlib.sha1(payload).hexdigest()
    is_intact = None if declared_digest is None else declared_digest == digest
    return {
        **row,
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "is_intact": is_intact,
        "payload": payload,
    }


def _extract_record_metadata(record: layout.Record) -> dict:
    column_to_field = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
    }
    return {
        column: record.fields.get(field) for column, field in column_to_field.items()
    }


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path.replace("s3a://", "s3://"), "/:@")
    )


class _StagedFile:
    """A file written under a unique hidden name until `publish` renames it to its final name."""

    def __init__(self, folder: str):
        self._files, self._folder = _resolve_filesystem(folder)
        self._files.create_dir(self._folder)
        self._path = f"{self._folder}/.{uuid.uuid4().hex}"
        self.stream = self._files.open_output_stream(
            self._path, compression=None, buffer_size=1 << 20
        )

    def publish(self, name: str) -> None:
        self.stream.close()
        self._files.move(self._path, f"{self._folder}/{name}")


def _write_archive(
    folder: str, stem: str, records: Iterable[bytes], byte_budget: int
) -> str:
    """Write records as one gzip stream until they run out or reach `byte_budget`, and return the file's path."""
    staged_file = _StagedFile(folder)
    compressor = zlib.compressobj(1, wbits=_GZIP_WBITS)
    content_hash = hashlib.sha256()
    for record in records:
        staged_file.stream.write(compressor.compress(record))
        content_hash.update(record)
        if (byte_budget := byte_budget - len(record)) <= 0:
            break
    staged_file.stream.write(compressor.flush())
    staged_file.publish(name := f"{stem}-{content_hash.hexdigest()[:16]}.warc.gz")
    return f"{folder}/{name}"


def _normalise_archive(source: str, folder: str, compression_level: int) -> dict:
    fs, path = _resolve_filesystem(source)
    # Include a hash of the source path, as archives from different folders may share a name.
    stem = (
        source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc").lstrip("._")
    )
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:12]}.warc.gz"
    archive = _StagedFile(folder)
    sidecar = _StagedFile(folder)
    num_records = 0
    error_message = None
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), 1 << 20
    ) as stream:
        try:
            for record in layout.read_records(
                gzip.open(stream) if stream.peek(2).startswith(b"\x1f\x8b") else stream
            ):
                content = record.to_bytes()
                member = zlib.compress(content, compression_level, _GZIP_WBITS)
                index_entry = {
                    "filename": name,
                    "offset": archive.stream.tell(),
                    "length": len(member),
                }
                sidecar.stream.write(
                    f"{json.dumps(index_entry | {'size': len(content)} | _extract_record_metadata(record))}\n".encode()
                )
                archive.stream.write(member)
                num_records += 1
        except (
            layout.CorruptArchiveError,
            gzip.BadGzipFile,
            zlib.error,
            EOFError,
        ) as error:
            error_message = str(error)
    # Publish the sidecar last, so that readers never see an index without its archive.
    archive.publish(name)
    sidecar.publish(name + _INDEX_SUFFIX)
    return {
        "source": source,
        "path": f"{folder}/{name}",
        "records": num_records,
        "problem": error_message,
    }
