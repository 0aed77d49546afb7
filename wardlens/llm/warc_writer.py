"""Write web pages to WARC archives, deduplicating identical payloads."""

import base64
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.arrays import rebatch
from wardlens.llm.execution import BATCH_BYTES, map_batches, store, utf8_bytes
from wardlens.llm.files import create_empty_dir, publish_file
from wardlens.llm.places import (
    NULL_ROW_ADDRESS,
    lookup_decision,
    has_unique_row_addresses,
    row_address,
)
from wardlens.llm.warc_format import encode_record, encode_header
from wardlens.operators.joins import salted_join

# WARC 1.1 profile URI for revisit records that refer to an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
ARCHIVES_SCHEMA = "file string, n_records bigint, n_bytes bigint"


def _make_record_id(page_id: int | None, digest: bytes) -> str:
    """Build a deterministic record ID, so a revisit can reference its response record without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest.hex()}').urn}>"


def _encode_page_record(page: dict, date: str, gzip_level: int | None) -> bytes:
    fields = {
        "WARC-Type": "response" if page["refers_to"] is None else "revisit",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], URI_SAFE_CHARS) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if page["refers_to"] is not None:
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(page["refers_to"], page["digest"])
        fields["Refers-To-Page-ID"] = page["refers_to"]
    http_header = encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": page["size"]},
    )
    return encode_record(fields, http_header + page["payload"], gzip_level)


def _with_refers_to(page_digests: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``, pointing each duplicate page to the largest page ID with the same digest."""
    digest_groups = (
        page_digests.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response"), F.count("*").alias("record_count"))
    )
    duplicate_digests = store(
        digest_groups.where("record_count > 1"), "repeated-payloads"
    )
    return salted_join(page_digests, duplicate_digests, ["digest"], "left").withColumn(
        "refers_to", F.nullif("response", "page_id")
    )


def _with_revisits(
    pages: DataFrame, min_revisit_bytes: int, in_place: bool
) -> DataFrame:
    """Return the pages with ``digest``, ``size`` and ``refers_to``, in an order that is stable across task retries."""
    address_col = (row_address(pages) if in_place else F.expr(NULL_ROW_ADDRESS)).alias(
        "place"
    )
    columns = (
        F.col("page_id").cast("long"),
        utf8_bytes("url").alias("url"),
        utf8_bytes("html").alias("payload"),
        address_col,
    )
    content_df = pages.select(*columns).withColumns(
        {"digest": F.unhex(F.sha1("payload")), "size": F.length("payload")}
    )
    if in_place:
        page_digests = store(content_df.drop("url", "payload"), "payload-digests")
        if has_unique_row_addresses(page_digests):
            revisits = _with_refers_to(page_digests, min_revisit_bytes).where(
                "refers_to IS NOT NULL"
            )
            decisions = revisits.selectExpr("place", "refers_to AS decision")
            return content_df.withColumn(
                "refers_to", lookup_decision(F.col("place"), page_digests, decisions)
            )
    return _with_refers_to(content_df, min_revisit_bytes).sortWithinPartitions(
        "digest", "page_id", "url"
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 6,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder and return one row per archive.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest ID is written as a
    response and the rest as revisits of it. Each record is a gzip member unless ``gzip_level`` is None. A task rolls
    over to a new archive after ``file_bytes``. Task retries are idempotent.

    Pages are shuffled once if there are too many duplicate digests to broadcast. If the input is a Parquet table with
    at most filters and projections applied, set ``in_place`` to write pages as they are read and shuffle only digests.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Null IDs rank lowest.
    Duplicate rows produce duplicate records. Other columns are ignored, and empty input produces no archives.
    """
    folder = create_empty_dir(pages.sparkSession, folder)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    suffix = "warc" if gzip_level is None else "warc.gz"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            row
            for batch in rebatch(batches, "payload", BATCH_BYTES)
            for row in batch.to_pylist()
        )
        records = (_encode_page_record(row, date, gzip_level) for row in rows)
        for file_index, first_record in enumerate(records):
            name = (
                f"part-{TaskContext.get().partitionId():08d}-{file_index:06d}.{suffix}"
            )
            n_records = n_bytes = 0
            with publish_file(f"{folder}/{name}") as stream:
                for record in chain([first_record], records):
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(record)
                    if n_bytes >= file_bytes:
                        break
            yield {"file": [name], "n_records": [n_records], "n_bytes": [n_bytes]}

    ordered_df = _with_revisits(pages, min_revisit_bytes, in_place).selectExpr(
        "page_id",
        "url",
        "digest",
        "size",
        "refers_to",
        "if(refers_to IS NULL, payload, X'') AS payload",
    )
    return store(map_batches(ordered_df, write_partition, ARCHIVES_SCHEMA), "archives")
