"""Write web pages to WARC archives and recover records from potentially corrupt archives.

Tasks stream files through PyArrow file systems, so a folder can be local, on HDFS or in an object
store. It must be accessible from every executor.
"""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plumeline.llm.corpus import deduplicate_by_id
from plumeline.llm.warc_format import (
    MAX_RECORD_BYTES,
    Gap,
    Record,
    encode_record,
    recover_records,
    sha1_base32,
)
from plumeline.operators.lineage import broadcast_if_small, materialize, temporary_steps
from plumeline.sources.files import Folder

# Standard WARC profile for a revisit record with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 1 << 23

_ENTRY_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("damage", pa.string()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("refers_to", pa.string()),
        ("url", pa.string()),
        ("fields", pa.map_(pa.string(), pa.string())),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
    ]
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    file_bytes: int = 1 << 28,
) -> DataFrame:
    """Write one record per page to a new folder; return ``records`` and ``bytes`` per ``file``.

    ``pages`` needs ``page_id``, ``url`` and ``html``, which is UTF-8 encoded as the payload.
    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as the response and the rest as revisit records. Files roll over at ``file_bytes`` and
    are renamed from a temporary path once complete; a retried task overwrites its own files.
    ``captured_at`` defaults to now.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and pages are never
    truncated. Rows with a null id are dropped, duplicate ids keep the row with the greatest html,
    and extra columns are ignored. Empty input produces an empty folder.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names("*.warc*"):
        raise FileExistsError(f"{folder} already holds archives")
    target.create()
    uri = target.uri
    suffix = ".warc.gz" if compress else ".warc"
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(uri)
        records = (
            encode_record(*_build_page_record(warc_date, **page), compress)
            for batch in batches
            for page in batch.to_pylist()
        )
        for file_index, first_record in enumerate(records):
            name = f"pages-{TaskContext.get().partitionId():06}-{file_index:04}{suffix}"
            temp_path = f"{root}/_{uuid.uuid4().hex}"
            record_count = 0
            size = 0
            with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
                for record in chain([first_record], records):
                    record_count, size = record_count + 1, size + stream.write(record)
                    if size >= file_bytes:
                        break
            fs.move(temp_path, f"{root}/{name}")
            yield pa.record_batch(
                {"file": [name], "records": [record_count], "bytes": [size]}
            )

    normalized = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit("about:blank")).cast("binary").alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    with temporary_steps() as store:
        candidates = normalized.where(F.length("payload") >= min_revisit_bytes)
        digests = store(
            candidates.select(
                "page_id", F.unhex(F.sha2("payload", 256)).alias("digest")
            )
        )
        digest_groups = digests.groupBy("digest").agg(
            F.max("page_id").alias("original"), F.count("*").alias("pages")
        )
        duplicates = digests.join(store(digest_groups.where("pages > 1")), "digest")
        revisits = store(
            duplicates.where("page_id != original").select("page_id", "original")
        )
        output_df = normalized.join(broadcast_if_small(revisits), "page_id", "left")
        # Sort for deterministic output, so task retries write identical files.
        output_df = output_df.sortWithinPartitions("page_id")
        return materialize(
            output_df.mapInArrow(
                write_partition, "file string, records long, bytes long"
            )
        )


def read_archives(
    spark: SparkSession, folder: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into one row per valid record or gap.

    Every row has its source ``file`` and its ``start`` and ``end`` byte offsets. Gaps (corrupt byte
    ranges) report the error in ``damage``. Records have ``record_type``, ``record_id``,
    ``refers_to``, ``url``, all header ``fields``, ``payload``, ``payload_bytes`` and the base32
    SHA-1 ``payload_digest``, which for revisits is the declared digest. Records larger than
    ``max_record_bytes`` omit only the ``payload``. Empty files and folders produce no rows.
    See ``warc_format.recover_records``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            fs, path = _resolve_filesystem(uri)
            rows, buffered_bytes = [], 0
            with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as file:
                for entry in recover_records(file, max_record_bytes):
                    rows.append({"file": uri, **_entry_to_row(entry)})
                    buffered_bytes += len(rows[-1].get("payload") or b"") + 1024
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)

    listing = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    paths = listing.select(F.col("_metadata.file_path").alias("path"))
    return paths.mapInArrow(read_partition, from_arrow_schema(_ENTRY_SCHEMA))


def get_quarantined_ranges(entries: DataFrame) -> DataFrame:
    """Return the corrupt byte ranges reported by ``read_archives``."""
    return entries.where(F.col("damage").isNotNull()).select(
        "file", "start", "end", "damage"
    )


def resolve_revisits(entries: DataFrame, *columns: str) -> DataFrame:
    """Return valid records, filling each revisit's ``columns`` from the record it references.

    The columns are null if the referenced record is missing. Only revisits and the records they
    reference are joined. ``entries`` is scanned more than once, so callers should persist it.
    """
    records = entries.where(F.col("damage").isNull())
    is_revisit = F.col("record_type") == "revisit"
    revisits = records.where(is_revisit).drop(*columns)
    non_revisits = records.where(~is_revisit)
    referenced = non_revisits.select(
        F.col("record_id").alias("refers_to"), *columns
    ).join(revisits.select("refers_to").distinct(), "refers_to", "semi")
    originals = materialize(referenced.dropDuplicates(["refers_to"]))
    return non_revisits.unionByName(revisits.join(originals, "refers_to", "left"))


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a ``write_archives`` record id, or null if it does not match."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _build_page_record(
    warc_date: str, page_id: int, url: bytes, payload: bytes, original: int | None
) -> tuple[dict[str, str], bytes]:
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url, _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original is None:
        return fields, http_headers + payload
    revisit_fields = {
        "WARC-Refers-To": f"<urn:page:{original}>",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
    }
    return fields | revisit_fields, http_headers


def _entry_to_row(entry: Record | Gap) -> dict:
    byte_range = {"start": entry.start, "end": entry.end}
    if isinstance(entry, Gap):
        return byte_range | {"damage": entry.reason}
    fields = entry.fields
    declared_digest = (
        fields.get("warc-payload-digest", "").rpartition(":")[2].upper() or None
    )
    is_revisit = fields["warc-type"] == "revisit"
    return byte_range | {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "fields": fields,
        "payload_digest": declared_digest if is_revisit else entry.payload_sha1,
        "payload": entry.payload,
        "payload_bytes": entry.payload_bytes,
    }
