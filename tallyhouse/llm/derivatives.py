"""Build web archive derivatives: a metadata record (WAT) and a plain-text conversion (WET) for each response.

Both reference the response in WARC-Refers-To and copy its target URI and date. The metadata record preserves all
WARC headers, HTTP headers and digests. Record ids are deterministic, so task retries write identical bytes.
"""

import json
import posixpath
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm import warc
from tallyhouse.llm.batches import apply_kernel
from tallyhouse.llm.rows import with_struct_fields
from tallyhouse.llm.web_pages import Page, decode_body, parse_html, split_response
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.sinks import create

HTML_TYPES = ("text/html", "application/xhtml+xml")
RECORD_FOLDERS = {"metadata_record": "wat", "conversion_record": "wet"}

_DERIVED_TYPE = pa.struct(
    {
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "payload_digest": pa.string(),
        "digests_match": pa.bool_(),
        "problem": pa.string(),
        "metadata_id": pa.string(),
        "metadata_record": pa.binary(),
        "conversion_id": pa.string(),
        "conversion_record": pa.binary(),
    }
)


def _record_id(*parts: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts)).urn}>"


def _parse_page(payload: bytes, headers: dict[str, str]) -> Page:
    """Parse an HTML or plain-text payload. Raise ValueError if the payload is not text."""
    media_type = headers.get("content-type", "").partition(";")[0].strip().lower()
    if media_type in HTML_TYPES or not media_type and payload.lstrip().startswith(b"<"):
        return parse_html(decode_body(payload, headers))
    if media_type == "text/plain":
        return Page(decode_body(payload, headers))
    raise ValueError("not text")


def _headers_to_dict(head: warc.Head) -> dict[str, str | list[str]]:
    """Map header names to values. Repeated headers map to a list of values."""
    headers: dict[str, list[str]] = {}
    for name, value in head.fields:
        headers.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in headers.items()
    }


def _build_envelope(
    warc_head: warc.Head,
    http_head: warc.Head | None,
    page: Page | None,
    entity: dict[str, object],
) -> bytes:
    response = dict(entity)
    if http_head:
        response["Response-Message"] = dict(
            zip(("Version", "Status", "Reason"), http_head.first_line.split(maxsplit=2))
        )
        response["Headers"] = _headers_to_dict(http_head)
    if page:
        response["HTML-Metadata"] = {
            "Head": {"Title": page.title, "Metas": page.metas},
            "Links": page.links,
        }
    envelope = {
        "Format": warc_head.first_line,
        "WARC-Header-Metadata": _headers_to_dict(warc_head),
        "Payload-Metadata": {"HTTP-Response-Metadata": response},
    }
    return json.dumps({"Envelope": envelope}).encode()


def _derive_records(record: bytes | None) -> dict[str, object]:
    try:
        warc_head, block = warc.parse_record(record or b"")
    except ValueError as error:
        return {"problem": str(error)}
    warc_headers = warc_head.by_name()
    if warc_headers.get("warc-type") != "response":
        return {"problem": "not a response"}

    http_head, payload = split_response(block)
    digest_checks = [
        (warc_headers.get("warc-block-digest"), block),
        (warc_headers.get("warc-payload-digest"), payload),
    ]
    digest_results = {warc.digest_matches(*check) for check in digest_checks} - {None}
    row = {
        "refers_to": warc_headers.get("warc-record-id")
        or _record_id("response", warc.digest(record)),
        "target_uri": warc_headers.get("warc-target-uri"),
        "payload_digest": warc_headers.get("warc-payload-digest")
        or warc.digest(payload),
        "digests_match": all(digest_results) if digest_results else None,
    }

    def add_record(record_type: str, content_type: str, content: bytes) -> None:
        record_id = _record_id(record_type, row["refers_to"], row["payload_digest"])
        fields = [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", record_id),
            ("WARC-Refers-To", row["refers_to"]),
            ("WARC-Concurrent-To", row.get("conversion_id")),
            ("WARC-Target-URI", row["target_uri"]),
            ("WARC-Date", warc_headers.get("warc-date")),
            ("WARC-Refers-To-Payload-Digest", row["payload_digest"]),
            ("Content-Type", content_type),
        ]
        row[f"{record_type}_id"], row[f"{record_type}_record"] = (
            record_id,
            warc.build_record(fields, content),
        )

    try:
        page = _parse_page(payload, http_head.by_name() if http_head else warc_headers)
    except ValueError as error:
        page, row["problem"] = None, str(error)
    else:
        add_record(
            "conversion",
            "text/plain; charset=utf-8",
            page.text.encode(errors="replace"),
        )
    entity = {"Entity-Length": len(payload), "Entity-Digest": row["payload_digest"]}
    add_record(
        "metadata",
        "application/json",
        _build_envelope(warc_head, http_head, page, entity),
    )
    return row


def build_derivatives(records: DataFrame) -> DataFrame:
    """Add `metadata_record`, `conversion_record` and their ids to each row whose `record` is a WARC response.

    Also adds the response's id as `refers_to`, its `target_uri` and `payload_digest`, and the digest validation
    result as `digests_match` (null if none is declared). A missing id or digest is computed from the record.

    Rows are never dropped. Null, malformed and non-response records get only a `problem`. A response without
    readable text gets a `problem` and a metadata record, and an empty page gets an empty conversion record.
    Duplicate rows produce identical results. Other columns are unconstrained, and empty input produces empty
    output. No shuffle is required.
    """

    def kernel(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_derive_records(record) for record in batch.to_pylist()], _DERIVED_TYPE
        )

    return_type = from_arrow_type(_DERIVED_TYPE).simpleString()
    return with_struct_fields(
        records,
        apply_kernel(lambda: kernel, return_type, F.col("record").cast("binary")),
    )


def convert_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Convert the WARC files at `source`, writing new `wat`, `wet` and `index` folders under `target`.

    Returns the Parquet index, with one row per source record or corrupt file. Each row has its `path`, `record_no`
    and derivative ids or `problem`. Pages are read once, and no shuffle is required.
    """
    with scratch_scope(spark):
        derived = materialize(
            build_derivatives(warc.read_warc(spark, source)).drop("record")
        )
        for column, folder in RECORD_FOLDERS.items():
            warc.write_warc(derived, posixpath.join(target, folder), column)
        return create(derived.drop(*RECORD_FOLDERS), posixpath.join(target, "index"))
