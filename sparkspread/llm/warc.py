"""Write pages to WARC 1.1 archives and read individual records back by byte range.

Each record is a separate gzip member, so it can be read without the rest of its archive. Payloads
are deduplicated: later pages with the same bytes get a short revisit record. Each write returns
a table of *captures*, which holds the record locations and which `capture_index` makes
searchable by URL.

Null HTML becomes an empty payload, and a null URL becomes 'about:invalid'. A page without an id is never
the target of a revisit. Duplicate rows are written as identical records. Other columns are ignored.
"""

import gzip
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sparkspread.llm.joins import (
    broadcast_if_small,
    salted_join,
    get_shuffle_partitions,
)
from sparkspread.llm.shared_files import (
    PartFile,
    RangeReader,
    iter_rows,
    to_record_batches,
    qualify_path,
)
from sparkspread.llm.text import encode_utf8
from sparkspread.llm.urls import target_uri
from sparkspread.operators.hot_keys import skew_join
from sparkspread.sinks.scratch import Checkpoint

_BYTE_RANGE_TYPE = "struct<archive: string, offset: long, length: long>"
# `record` is the capture's byte range; for a revisit, `response` is the byte range of the original record.
CAPTURE_SCHEMA = f"uri string, captured_at string, digest string, record {_BYTE_RANGE_TYPE}, response {_BYTE_RANGE_TYPE}"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 4
_BYTES_PER_READ_GROUP = 4 << 20

_WRITE_RESULT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "uri": pa.string(),
        "digest": pa.string(),
        "refers_to": pa.int64(),
    }
    | {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "uri": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
    }
    | {"payload": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 256 << 20,
) -> DataFrame:
    """Write one record per page to `folder` and return the captures (see CAPTURE_SCHEMA).

    Among pages sharing a payload of at least `min_revisit_bytes`, the one with the smallest page_id
    is the response and the others are revisits. Each task rolls over to a new archive after `archive_bytes`.
    """
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        target_uri("url").alias("uri"),
        encode_utf8("html").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    revisits = Checkpoint(
        _find_revisits(hashed_pages.where(F.length("payload") >= min_revisit_bytes))
    ).rows
    pages_with_refs = skew_join(
        hashed_pages,
        broadcast_if_small(revisits, F.octet_length("refers_to_uri") + 128),
        ["page_id", "digest"],
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write,
        folder=qualify_path(pages.sparkSession, folder),
        date=date,
        archive_bytes=archive_bytes,
    )
    write_results = Checkpoint(
        pages_with_refs.mapInArrow(
            write_partition, from_arrow_schema(_WRITE_RESULT_SCHEMA)
        )
    ).rows
    return _with_response_locations(write_results).select(
        "uri", F.lit(date).alias("captured_at"), "digest", "record", "response"
    )


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read each capture's page_id, uri, record_type, refers_to and full `payload` from the archives."""
    spark = captures.sparkSession
    partition_keys = F.col("record.archive"), F.floor(
        F.col("record.offset") / _BYTES_PER_READ_GROUP
    )
    return (
        captures.select("record", "response")
        .repartition(get_shuffle_partitions(spark), *partition_keys)
        .sortWithinPartitions("record")
        .mapInArrow(
            partial(_read_record_batches, folder=qualify_path(spark, folder)),
            from_arrow_schema(_RECORD_SCHEMA),
        )
    )


def encode_record(page: Mapping, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record if `refers_to` is set."""
    is_revisit = page["refers_to"] is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    block = (
        http_header.encode() + _BLANK_LINE + (b"" if is_revisit else page["payload"])
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(
            page["page_id"], page["uri"], page["digest"], date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": page["uri"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                page["refers_to"], page["refers_to_uri"], page["digest"], date
            ),
            "WARC-Refers-To-Target-URI": page["refers_to_uri"],
            "WARC-Refers-To-Date": date,
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def decode_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC header fields and the payload after its HTTP header."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if not version.startswith("WARC/") or len(body) != int(
        fields["Content-Length"]
    ) + len(_BLANK_LINE):
        raise ValueError("The bytes are not one whole WARC record.")
    return fields, body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2]


def _find_revisits(hashed_pages: DataFrame) -> DataFrame:
    """Return the page_id and digest of each page that duplicates an earlier payload, with the original's id and URI."""
    metadata = Checkpoint(hashed_pages.drop("payload")).rows
    first_page = F.min(
        F.when(F.isnotnull("page_id"), F.struct("page_id", "uri"))
    ).alias("first")
    duplicates = Checkpoint(
        metadata.groupBy("digest")
        .agg(F.count("*").alias("n_rows"), first_page)
        .where("n_rows > 1")
    ).rows
    return (
        salted_join(metadata.drop("uri"), duplicates, "digest", ["page_id"])
        .where("first IS NOT NULL AND NOT page_id <=> first.page_id")
        .selectExpr(
            "page_id",
            "digest",
            "first.page_id AS refers_to",
            "first.uri AS refers_to_uri",
        )
        .distinct()
    )


def _with_response_locations(write_results: DataFrame) -> DataFrame:
    captures = write_results.withColumn(
        "record", F.struct("archive", "offset", "length")
    )
    is_response = F.isnull("refers_to")
    response = F.min(F.when(is_response, F.struct("uri", "record")))["record"].alias(
        "response"
    )
    revisit_targets = (
        captures.groupBy("digest")
        .agg(F.count("refers_to").alias("n_rows"), response)
        .where("n_rows > 0")
    )
    revisits = salted_join(
        captures.where(~is_response),
        Checkpoint(revisit_targets).rows,
        "digest",
        ["archive", "offset"],
    )
    return revisits.unionByName(captures.where(is_response), allowMissingColumns=True)


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = iter_rows(batches)
    for first_page in pages:
        archive, captures = PartFile(folder), []
        for page in chain([first_page], pages):
            offset, length = archive.append(
                gzip.compress(encode_record(page, date), _COMPRESSION_LEVEL, mtime=0)
            )
            captures.append(
                (
                    page["page_id"],
                    page["uri"],
                    page["digest"],
                    page["refers_to"],
                    offset,
                    length,
                )
            )
            if archive.size >= archive_bytes:
                break
        filename = archive.publish(".warc.gz")
        rows = (
            dict(zip(_WRITE_RESULT_SCHEMA.names, (*page, filename, offset, length)))
            for *page, offset, length in captures
        )
        yield from to_record_batches(rows, _WRITE_RESULT_SCHEMA, "uri")


def _read_record_batches(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    def fetch_record(location: Mapping) -> tuple[dict[str, str], bytes]:
        return decode_record(
            gzip.decompress(
                reader.read(location["archive"], location["offset"], location["length"])
            )
        )

    def resolve_capture(capture: Mapping) -> dict:
        (fields, payload), original_fields = fetch_record(capture["record"]), {}
        if fields["WARC-Type"] == "revisit":
            original_fields, payload = fetch_record(capture["response"])
            if original_fields["WARC-Record-ID"] != fields["WARC-Refers-To"]:
                raise ValueError(
                    f"Revisit {fields['WARC-Record-ID']} was resolved to another record than it names."
                )
        page_id, refers_to = (
            int(header["Page-ID"]) if "Page-ID" in header else None
            for header in (fields, original_fields)
        )
        return dict(
            zip(
                _RECORD_SCHEMA.names,
                (
                    page_id,
                    fields["WARC-Target-URI"],
                    fields["WARC-Type"],
                    refers_to,
                    payload,
                ),
            )
        )

    with RangeReader(folder) as reader:
        yield from to_record_batches(
            map(resolve_capture, iter_rows(batches)), _RECORD_SCHEMA, "payload"
        )


def _record_id(page_id: int | None, uri: str, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {date} {page_id} {digest}').urn}>"
