"""Derive metadata records and plain-text conversion records from WARC response records."""

import functools
import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, inline, length, substring

from wardlens.llm.markup import Page, parse_page, normalize_whitespace
from wardlens.llm.tasks import map_texts
from wardlens.llm.warc_records import (
    RECORD_END,
    MalformedRecordError,
    Message,
    decode_text,
    digest,
    digest_matches,
    dechunk_body,
    format_record,
    parse_record,
    parse_response,
    split_records,
)
from wardlens.operators.frames import compact_partitions
from wardlens.sources.scratch import materialize, scratch_scope

MAX_RECORD_BYTES = 256 << 20

_BATCH_BYTES = 8 << 20
_LINK_ATTRIBUTES_BY_TAG = {
    "a": "href",
    "area": "href",
    "form": "action",
    "img": "src",
    "link": "href",
}
_COLUMNS = {
    "warc_type": "string",
    "record_id": "string",
    "refers_to": "string",
    "target_uri": "string",
    "warc_date": "string",
    "source_payload_digest": "string",
    "source_intact": "boolean",
    "block_digest": "string",
    "content_length": "bigint",
    "record": "binary",
    "error": "string",
}


def read_archives(
    spark: SparkSession, path: str, *, max_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read plain or gzipped WARC files as rows of ``path``, ``position`` (0-based), ``record`` and ``read_error``.

    Each task holds one file (at most 2 GB) in memory and decompresses one record at a time. If a file is corrupt or
    declares a record larger than ``max_bytes``, its last row has a null ``record`` and the reason in ``read_error``.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = "path string, position bigint, record binary, read_error string"
    return files_df.mapInArrow(
        functools.partial(_split_files, max_bytes=max_bytes), schema
    )


def derive_records(
    records_df: DataFrame, *, max_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Derive a metadata record for each HTTP response in ``record``, plus a conversion record for HTML or text.

    The metadata is JSON containing the source's WARC and HTTP headers, its digests, and the page's title, meta tags
    and links. The conversion contains the full page text, one block per line. Both reference the source record ID and
    keep its URI and date, and the metadata record also references its conversion record. Record IDs are deterministic,
    so task retries and duplicate rows produce identical bytes. ``source_intact`` indicates whether the source's
    digests match, and is null if there are none to verify. No shuffle is required.

    Other record types are skipped. A record that is null, empty, malformed or larger than ``max_bytes`` once
    decompressed produces one row with an ``error`` and a null ``record``. The rest are converted without truncation.
    Other input columns are passed through unless their names collide with an output column. Empty input produces
    no rows.
    """
    fields = ", ".join(f"{name}: {data_type}" for name, data_type in _COLUMNS.items())
    derived_records = map_texts(
        lambda batch: [_derive_from_record(record, max_bytes) for record in batch],
        f"array<struct<{fields}>>",
        "record",
    )
    passthrough_cols = [
        f"`{name.replace('`', '``')}`" for name in records_df.drop(*_COLUMNS).columns
    ]
    return records_df.select(*passthrough_cols, inline(derived_records))


def write_archives(derived_df: DataFrame, folder: str) -> None:
    """Write derived records to a new ``folder`` as gzipped WARC files, partitioned by ``warc_type``."""
    # Derived records are valid UTF-8, so Spark's text sink can write them and commit each file exactly once.
    record = substring("record", 1, length("record") - len(RECORD_END)).cast("string")
    output_df = derived_df.filter(col("record").isNotNull()).select("warc_type", record)
    output_df.write.partitionBy("warc_type").text(
        folder, compression="gzip", lineSep=RECORD_END
    )


def convert_archives(spark: SparkSession, path: str, folder: str) -> None:
    """Convert WARC files, writing derived records to ``records`` and failures to ``errors`` under a new ``folder``."""
    with scratch_scope():
        derived_df = materialize(derive_records(read_archives(spark, path)))
        write_archives(derived_df, f"{folder}/records")
        errors_df = derived_df.select(
            "path", "position", coalesce("read_error", "error").alias("error")
        )
        compact_partitions(errors_df.filter(col("error").isNotNull())).write.parquet(
            f"{folder}/errors"
        )


def _split_files(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    row_type = pa.struct(
        dict(
            path=pa.string(),
            position=pa.int64(),
            record=pa.binary(),
            read_error=pa.string(),
        )
    )
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for position, (record, error) in enumerate(
                _split_file(content.as_py(), max_bytes)
            ):
                rows.append((path, position, record, error))
                if (
                    buffered_bytes := buffered_bytes + len(record or b"")
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _split_file(
    content: bytes, max_bytes: int
) -> Iterator[tuple[bytes | None, str | None]]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    try:
        yield from ((record, None) for record in split_records(stream, max_bytes))
    except (MalformedRecordError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield None, str(error)


def _derive_from_record(data: bytes, max_bytes: int) -> list[dict]:
    provenance = {}
    try:
        source = parse_record(data)
        if (
            source.get("WARC-Type") != "response"
            or "http" not in (source.get("Content-Type") or "http").lower()
        ):
            return []
        provenance = {
            "refers_to": source.get("WARC-Record-ID"),
            "target_uri": source.get("WARC-Target-URI"),
            "warc_date": source.get("WARC-Date"),
        }
        if not provenance["refers_to"]:
            raise MalformedRecordError("no WARC-Record-ID")
        return _build_derived_records(
            source, parse_response(source.body), provenance, max_bytes
        )
    except MalformedRecordError as error:
        return [provenance | {"error": str(error)}]


def _build_derived_records(
    source: Message, response: Message, provenance: dict, max_bytes: int
) -> list[dict]:
    payload_digest = source.get("WARC-Payload-Digest") or digest(dechunk_body(response))
    provenance = provenance | {
        "source_payload_digest": payload_digest,
        "source_intact": _verify_digests(source, response),
    }
    metadata = {
        "warc": {"version": source.first_line, "headers": source.fields},
        "http": {"status_line": response.first_line, "headers": response.fields},
        "payload": {
            "length": len(response.body),
            "digest": payload_digest,
            "intact": provenance["source_intact"],
        },
    }
    media_type = (response.get("Content-Type") or "text/html").lower()
    text = None
    if "html" in media_type.partition(";")[0]:
        page = parse_page(decode_text(response, max_bytes))
        metadata["html"] = _extract_page_metadata(page)
        text = "\n".join(
            filter(
                None,
                [
                    normalize_whitespace("".join([part for _, part in block]))
                    for block in page.blocks
                ],
            )
        )
    elif media_type.startswith("text/plain"):
        text = decode_text(response, max_bytes)

    conversions = (
        []
        if text is None
        else [
            _build_derived_record(
                "conversion", "text/plain; charset=utf-8", text, provenance, None
            )
        ]
    )
    conversion_id = conversions[0]["record_id"] if conversions else None
    return [
        _build_derived_record(
            "metadata",
            "application/json",
            json.dumps(metadata),
            provenance,
            conversion_id,
        ),
        *conversions,
    ]


def _verify_digests(source: Message, response: Message) -> bool | None:
    # WARC writers differ on whether the payload digest is computed before or after dechunking, so accept either.
    expected_digest = source.get("WARC-Payload-Digest")
    payload_matches = digest_matches(expected_digest, response.body) or digest_matches(
        expected_digest, dechunk_body(response)
    )
    checks = {
        digest_matches(source.get("WARC-Block-Digest"), source.body),
        payload_matches,
    } - {None}
    return all(checks) if checks else None


def _extract_page_metadata(page: Page) -> dict:
    links = [
        {"tag": element.tag, "url": element.attributes[attribute]}
        for element in page.elements
        if (attribute := _LINK_ATTRIBUTES_BY_TAG.get(element.tag)) in element.attributes
    ]
    meta_tags = [
        element.attributes for element in page.elements if element.tag == "meta"
    ]
    return {"title": page.title, "metas": meta_tags, "links": links}


def _build_derived_record(
    warc_type: str,
    content_type: str,
    content: str,
    provenance: dict,
    concurrent_to: str | None,
) -> dict:
    block = content.encode()
    uuid_name = (
        f"{provenance['refers_to']} {provenance['source_payload_digest']} {warc_type}"
    )
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
    block_digest = digest(block)
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": provenance["warc_date"],
        "WARC-Target-URI": provenance["target_uri"],
        "WARC-Refers-To": provenance["refers_to"],
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Source-Payload-Digest": provenance["source_payload_digest"],
        "WARC-Block-Digest": block_digest,
        "Content-Type": content_type,
        "Content-Length": len(block),
    }
    return provenance | {
        "warc_type": warc_type,
        "record_id": record_id,
        "block_digest": block_digest,
        "content_length": len(block),
        "record": format_record(fields, block),
    }
