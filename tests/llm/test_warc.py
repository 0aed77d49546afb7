import base64
import gzip
import hashlib
from unittest.mock import patch

import pyarrow as pa
import pytest

from tests.llm.plain import row_multiset, random_text, read_table_rows
from wardlens.llm import queries
from wardlens.llm.execution import store
from wardlens.llm.warc_format import Split, encode_record
from wardlens.llm.warc_reader import read_warc, resolve_revisits
from wardlens.llm.warc_writer import write_warc
from wardlens.runtime import create_small_dataframe

COLUMNS = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
# A synthetic record to embed in payloads. Without its last four bytes, it ends at the same offset as the outer record.
EMBEDDED_WARC_RECORD = "WARC/1.1\r\nWARC-Type: response\r\nPage-ID: 666\r\nContent-Length: 5\r\n\r\nquote\r\n\r\n"
PAGES = [
    (1, "http://example.org/a b\r\nWARC-Type: revisit", "<p>é</p>"),
    (7, "http://example.org/é", "<p>é</p>"),
    (None, None, "<p>é</p>"),
    (2, "", None),
    (3, None, ""),
    (4, "http://example.org/4", EMBEDDED_WARC_RECORD * 60),
    (
        5,
        "http://example.org/5",
        random_text(5, 300) + "\r\n\r\n" + (EMBEDDED_WARC_RECORD * 30)[:-4],
    ),
    (
        6,
        "http://example.org/6",
        "WARC/1.1\r\nContent-Length: 99999999999\r\n\r\nWARC/1.",
    ),
    (8, "http://example.org/8", random_text(8, 5000)),
    (9, "http://example.org/9", "twice"),
    (9, "http://example.org/9", "twice"),
]


def expected_records(pages, min_bytes=0):
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, text in pages
            if (text or "") == (html or "") and other_id is not None
        ]
        response_id = (
            max(matching_ids) if matching_ids and len(payload) >= min_bytes else page_id
        )
        type_and_reference = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        rows.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    return rows


def make_pages_df(spark, pages):
    df = create_small_dataframe(spark, pages, "page_id bigint, url string, html string")
    return df.selectExpr("*", "1 AS digest", "2 AS size")


def test_round_trip_query_returns_all_pages(spark, sample_dir):
    pages = read_table_rows(sample_dir, "pages", "page_id", "url", "html")
    assert row_multiset(queries.warc_round_trip(spark, sample_dir)) == row_multiset(
        expected_records(pages)
    )


@pytest.mark.parametrize(
    "gzip_level, min_bytes, split_bytes", [(None, 0, 700), (6, 6, 1500)]
)
def test_small_splits_read_all_records_and_ignore_embedded_records(
    spark, tmp_path, gzip_level, min_bytes, split_bytes
):
    output_dir = str(tmp_path / "with space")
    archives = write_warc(
        make_pages_df(spark, PAGES), output_dir, min_bytes, gzip_level, file_bytes=9000
    ).collect()
    assert sum(archive.n_records for archive in archives) == len(PAGES)
    records = read_warc(spark, output_dir, split_bytes=split_bytes).collect()
    assert row_multiset(
        [record[column] for column in COLUMNS] for record in records
    ) == row_multiset(expected_records(PAGES, min_bytes))
    payload_by_id = {page_id: (text or "").encode() for page_id, _, text in PAGES}
    assert all(
        record.payload
        == (payload_by_id[record.page_id] if record.refers_to is None else None)
        for record in records
    )


@pytest.mark.parametrize("min_bytes", [0, 6, 10**9])
def test_parquet_input_is_archived_in_place(cluster_like, tmp_path, min_bytes):
    pages_df = store(
        make_pages_df(cluster_like, PAGES).selectExpr("*", "3 AS place").coalesce(1),
        "pages",
    )
    assert write_warc(pages_df, str(tmp_path), min_bytes, in_place=True).count() == 1
    assert row_multiset(
        read_warc(cluster_like, str(tmp_path)).select(*COLUMNS)
    ) == row_multiset(expected_records(PAGES, min_bytes))


def test_skewed_payload_is_distributed_across_write_tasks(cluster_like, tmp_path):
    html_expr = "IF(id % 10 = 0, string(id), 'the same page') AS html"
    pages_df = cluster_like.range(20_000, numPartitions=16).selectExpr(
        "id AS page_id", "'about:blank' AS url", html_expr
    )
    assert (
        max(
            archive.n_records
            for archive in write_warc(pages_df, str(tmp_path)).collect()
        )
        < 20_000 / 3
    )
    type_counts_df = (
        read_warc(cluster_like, str(tmp_path))
        .groupBy("record_type", "refers_to")
        .count()
    )
    assert row_multiset(type_counts_df) == row_multiset(
        [("response", None, 2001), ("revisit", 19_999, 17_999)]
    )


def test_nested_archive_is_read_as_single_record(spark, tmp_path):
    inner = encode_record({"WARC-Type": "resource"}, b"inner", 6) * 40
    outer = [
        encode_record({"WARC-Type": "resource"}, block, 0)
        for block in (b"first", inner, b"last")
    ]
    (tmp_path / "nested.warc.gz").write_bytes(b"".join(outer))
    (tmp_path / "empty.warc").write_bytes(b"")
    records = sorted(
        read_warc(spark, str(tmp_path), split_bytes=1024)
        .select("offset", "payload")
        .collect()
    )
    assert [payload for _, payload in records] == [b"first", inner, b"last"]


def test_archives_conform_to_warc_spec_and_are_not_overwritten(spark, tmp_path):
    write_warc(make_pages_df(spark, PAGES[:2]).coalesce(1), str(tmp_path))
    remaining = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    headers_by_type = {}
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        assert (version, remaining[size : size + 4]) == ("WARC/1.1", b"\r\n\r\n")
        headers_by_type[fields["WARC-Type"]], remaining = fields, remaining[size + 4 :]
    assert (
        headers_by_type["revisit"]["WARC-Refers-To"]
        == headers_by_type["response"]["WARC-Record-ID"]
    )
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, PAGES), str(tmp_path))


# Deliberately corrupted archives: one is truncated, and one has a payload digest mismatch.
@pytest.mark.parametrize(
    "content, message",
    [
        (
            (EMBEDDED_WARC_RECORD * 3).encode()[:-6],
            f"no record starts at byte {2 * len(EMBEDDED_WARC_RECORD)}",
        ),
        (
            encode_record(
                {"WARC-Payload-Digest": "sha1:" + "A" * 32}, b"changed", None
            ),
            "does not match its digest",
        ),
    ],
    ids=["truncated", "altered"],
)
def test_corrupt_archive_raises(spark, tmp_path, content, message):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(Exception, match=message):
        read_warc(spark, str(tmp_path)).collect()


def test_non_strict_mode_reports_corruption_and_reads_valid_records(spark, tmp_path):
    # Deliberate corruption: a digest mismatch in the middle, a truncated last record, and a non-WARC file.
    bad_digest_record = encode_record(
        {"WARC-Payload-Digest": "sha1:" + "A" * 32}, b"changed", None
    )
    valid_record = EMBEDDED_WARC_RECORD.encode()
    size = len(EMBEDDED_WARC_RECORD)
    (tmp_path / "cut.warc").write_bytes(
        valid_record + bad_digest_record + valid_record + valid_record[:-6]
    )
    (tmp_path / "junk.warc").write_bytes(b"no archive")
    records_df = read_warc(spark, str(tmp_path), split_bytes=150, strict=False).select(
        "offset", "record_type"
    )
    valid_offsets = (0, size + len(bad_digest_record))
    corrupt_offsets = (0, size, 2 * size + len(bad_digest_record))
    assert row_multiset(records_df) == row_multiset(
        [
            *((offset, "response") for offset in valid_offsets),
            *((offset, "damaged") for offset in corrupt_offsets),
        ]
    )


def test_reads_third_party_warc_and_http_variants(spark, tmp_path):
    def make_http_record(record_type, digest, message, **fields):
        headers = {
            "WARC-Type": record_type,
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http",
            **fields,
        }
        return encode_record(headers, b"HTTP/1.1 200 OK" + message, 6)

    # Synthetic responses, all with the payload "hello".
    digest = base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    chunked_header = b"\r\nTransfer-Encoding: Chunked\r\n\r\n"
    chunked_body = b"2;note\r\nhe\r\n3\r\nllo\r\n0\r\n\r\n"
    records = [
        make_http_record("response", f"sha1:{digest}", b"\nServer: old\n\nhello"),
        make_http_record("response", f"sha1:{digest}", chunked_header + chunked_body),
        make_http_record(
            "response",
            f"sha1:{hashlib.sha1(chunked_body).hexdigest()}",
            chunked_header + chunked_body,
        ),
        make_http_record("response", f"sha1:{digest}", chunked_header + b"hello"),
        make_http_record(
            "response",
            "sha1:" + "A" * 32,
            b"\r\n\r\nhello",
            **{"WARC-Truncated": "length", "Page-ID": "x"},
        ),
        make_http_record(
            "revisit",
            f"sha1:{hashlib.sha1(b'hello').hexdigest()}",
            b"\r\nContent-Length: 5, 5\r\n\r\n",
        ),
        make_http_record(
            "revisit",
            f"sha256:{hashlib.sha256(b'hello').hexdigest()}",
            b"\r\nContent-Length: 5\r\n\r\n",
        ),
    ]
    (tmp_path / "foreign.warc.gz").write_bytes(b"".join(records))
    resolved_df = resolve_revisits(read_warc(spark, str(tmp_path)))
    assert row_multiset(
        resolved_df.select("record_type", "payload_bytes", "payload_digest", "payload")
    ) == row_multiset(
        [
            *[("response", 5, digest, b"hello")] * 5,
            ("revisit", None, digest, b"hello"),
            ("revisit", 5, None, None),
        ]
    )


def test_resolve_revisits_restores_all_payloads(spark, tmp_path):
    write_warc(make_pages_df(spark, PAGES), str(tmp_path))
    pages_df = resolve_revisits(read_warc(spark, str(tmp_path))).select(
        "page_id", "payload"
    )
    assert row_multiset(pages_df) == row_multiset(
        (page_id, (html or "").encode()) for page_id, _, html in PAGES
    )


def test_payload_of_repeated_magic_bytes_is_scanned_in_linear_time():
    def count_scanned_bytes(n_repeats):
        record = encode_record({}, b"WARC/1." * n_repeats, None)
        split = Split(pa.BufferReader(record), 0, len(record))
        with patch.object(split, "_read", wraps=split._read) as read_spy:
            assert list(split.candidates()) == [(0, len(record))]
        return sum(call.args[1] for call in read_spy.call_args_list)

    assert count_scanned_bytes(4 * 2000) < 5 * count_scanned_bytes(2000)


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), str(tmp_path)).collect() == []
    assert read_warc(spark, str(tmp_path)).collect() == []
