"""Read WARC archives in parallel splits, verifying record boundaries by following the record chain from offset 0.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so it reports every
candidate along with the offset of its successor. Real records are those reachable from offset 0. Pointer jumping
finds them in O(log n) iterations, where n is the number of splits in a file.
"""

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.llm.execution import iter_rows, map_batches, store
from wardlens.llm.files import open_file
from wardlens.llm.warc_format import Split, decode_chunked_body, parse_http_message
from wardlens.operators.joins import salted_join
from wardlens.records import union_all
from wardlens.runtime import get_shuffle_partitions

SPLIT_SCHEMA = "file string, start bigint, end bigint, candidates array<struct<offset: bigint, successor: bigint, exit: bigint>>"
RECORD_SCHEMA = (
    "file string, offset bigint, record_id string, record_type string, url string, page_id bigint, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)
DAMAGED = "damaged"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """List each split's candidate records. ``exit`` is the offset where a record's chain leaves the split or breaks."""
    for row in iter_rows(batches):
        with open_file(row["file"]) as file:
            links = list(Split(file, row["start"], row["end"]).candidates())
        exit_offsets = {}
        for offset, next_offset in reversed(links):
            exit_offsets[offset] = exit_offsets.get(next_offset, next_offset)
        candidates = [
            (offset, next_offset, exit_offsets[offset]) for offset, next_offset in links
        ]
        yield {
            name: [value] for name, value in {**row, "candidates": candidates}.items()
        }


def _find_reachable_offsets(
    files: DataFrame, splits: DataFrame, max_chain_length: int
) -> DataFrame:
    """Return the offsets where each file's record chain enters a split, plus the offset where it ends.

    Each iteration follows the pointers from all offsets reached so far, then doubles the distance each pointer spans.
    """
    join_keys = ["file", "offset"]
    reachable_df = files.selectExpr("file", "0L AS offset")
    exit_offsets = splits.selectExpr("file", "inline(candidates)").selectExpr(
        *join_keys, "exit AS target"
    )
    entry_offsets = (
        exit_offsets.selectExpr("file", "target AS offset")
        .union(reachable_df)
        .distinct()
    )
    pointers = exit_offsets.join(entry_offsets, join_keys, "left_semi")
    for _ in range(max_chain_length.bit_length()):
        pointers = store(pointers, "warc-pointers")
        new_offsets = pointers.join(reachable_df, join_keys, "left_semi").selectExpr(
            "file", "target AS offset"
        )
        reachable_df = store(reachable_df.union(new_offsets), "warc-boundaries")
        next_hops = pointers.selectExpr("file", "offset AS target", "target AS beyond")
        pointers = pointers.join(next_hops, ["file", "target"]).selectExpr(
            *join_keys, "beyond AS target"
        )
    return reachable_df


def _find_broken_chains(files: DataFrame, reachable_df: DataFrame) -> DataFrame:
    """Return the ``file`` and last ``offset`` of each record chain that stops before the end of its file."""
    last_offsets = reachable_df.groupBy("file").agg(F.max("offset").alias("offset"))
    return (
        last_offsets.join(files, "file")
        .where("offset != length")
        .select("file", "offset")
    )


def _parse_bigint(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def _sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _parse_declared_sha1(fields: dict[str, str]) -> str | None:
    """Return the declared payload digest in Base32, or None if it is not a Base32 or hex SHA-1."""
    match = re.fullmatch(
        r"SHA-?1:(?:([A-Z2-7]{32})|([0-9A-F]{40}))",
        fields.get("warc-payload-digest", "").upper(),
    )
    return match and (match[1] or base64.b32encode(bytes.fromhex(match[2])).decode())


def _parse_record(fields: dict[str, str], block: bytes, keep_payloads: bool) -> dict:
    """Parse a record into column values. A revisit has no payload and reports the original's size and digest."""
    http_fields, body = (
        parse_http_message(block)
        if fields.get("content-type", "").startswith("application/http")
        else ({}, block)
    )
    declared_digest = _parse_declared_sha1(fields)
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _parse_bigint(http_fields.get("content-length", ""))
        digest = declared_digest
    else:
        payload = (
            decode_chunked_body(body)
            if "chunked" in http_fields.get("transfer-encoding", "").lower()
            else body
        )
        size, digest = len(payload), _sha1_base32(payload)
        is_complete = (
            "warc-truncated" not in fields and "warc-segment-number" not in fields
        )
        # Some crawlers include the chunk framing in the digest, so accept either form.
        if (
            is_complete
            and declared_digest not in (None, digest)
            and declared_digest != _sha1_base32(body)
        ):
            raise ValueError(
                f"the payload of {fields.get('warc-record-id')} does not match its digest"
            )
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_bigint(fields.get("page-id", "")),
        "refers_to": _parse_bigint(fields.get("refers-to-page-id", "")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if keep_payloads else None,
    }


def _iter_split_records(row: dict, keep_payloads: bool, strict: bool) -> Iterator[dict]:
    """Yield a split's records by following the record chain from its verified ``entry`` offset."""
    next_offsets = {
        candidate["offset"]: candidate["successor"] for candidate in row["candidates"]
    }
    with open_file(row["file"]) as file:
        split, offset = Split(file, row["start"], row["end"]), row["entry"]
        while offset in next_offsets:
            try:
                record = _parse_record(
                    *split.record(offset, next_offsets[offset]), keep_payloads
                )
            except ValueError as error:
                if strict:
                    raise ValueError(f"{row['file']} is damaged: {error}") from error
                record = {"record_type": DAMAGED}
            yield {"file": row["file"], "offset": offset, **record}
            offset = next_offsets[offset]


def _parse_splits(
    verified_splits: DataFrame, keep_payloads: bool, strict: bool
) -> DataFrame:
    column_names = StructType.fromDDL(RECORD_SCHEMA).names

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in iter_rows(batches):
            records = list(_iter_split_records(row, keep_payloads, strict))
            yield {
                name: [record.get(name) for record in records] for name in column_names
            }

    return map_batches(verified_splits, parse_partition, RECORD_SCHEMA)


def read_warc(
    spark: SparkSession,
    path: str,
    keep_payloads: bool = True,
    split_bytes: int = 8 << 20,
    strict: bool = True,
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path``, from any WARC writer, into one row per record.

    The columns are ``file``, ``offset``, ``record_id``, ``record_type``, ``url``, ``page_id``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` (Base32 SHA-1) and ``payload`` (null unless ``keep_payloads`` is set).
    Chunked bodies are decoded, and missing or unparseable fields are null. A file's splits are read in parallel.
    Empty files and an empty folder produce no rows.

    A record chain that stops before the end of its file raises an error, as does a payload digest mismatch. With
    ``strict=False``, each produces a row of type ``damaged`` instead. Record boundaries cannot be verified after a
    break in the chain, so that row represents the rest of the file.
    """
    file_listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    files = store(
        file_listing.selectExpr("path AS file", "length").where("length > 0"),
        "warc-files",
    )
    byte_ranges = files.select(
        "*",
        F.explode(F.expr(f"sequence(0L, length - 1, {split_bytes}L)")).alias("start"),
    )
    byte_ranges = byte_ranges.selectExpr(
        "file", "start", f"least(start + {split_bytes}, length) AS end"
    )
    splits = store(
        map_batches(
            byte_ranges.repartition(get_shuffle_partitions(spark)), _scan, SPLIT_SCHEMA
        ),
        "warc-candidates",
    )

    max_file_bytes = files.agg(F.max("length")).first()[0] or 0
    reachable_df = _find_reachable_offsets(
        files, splits, -(-max_file_bytes // split_bytes)
    )
    broken_chains = _find_broken_chains(files, reachable_df)
    if strict and (broken_chain := broken_chains.first()):
        raise ValueError(
            f"{broken_chain['file']} is damaged: no record starts at byte {broken_chain['offset']}"
        )
    entry_offsets = reachable_df.selectExpr(
        "file", f"offset - offset % {split_bytes} AS start", "offset AS entry"
    )
    verified_splits = splits.join(entry_offsets, ["file", "start"]).where("entry < end")
    records = _parse_splits(
        verified_splits.repartition(get_shuffle_partitions(spark)),
        keep_payloads,
        strict,
    )
    return (
        records
        if strict
        else union_all(
            [records, broken_chains.withColumn("record_type", F.lit(DAMAGED))]
        )
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in the ``payload`` of each revisit in :func:`read_warc` output from a record with the same digest.

    The payload stays null if there is no match. The join is salted to avoid skew from very common payloads.
    """
    records = store(records, "warc-records")
    is_revisit = F.expr("record_type <=> 'revisit'")
    payloads = (
        records.where("payload IS NOT NULL")
        .groupBy("payload_digest")
        .agg(F.first("payload").alias("payload"))
    )
    resolved_df = salted_join(
        records.where(is_revisit).drop("payload"), payloads, ["payload_digest"], "left"
    )
    return records.where(~is_revisit).unionByName(resolved_df)
