"""All pages in these tests are synthetic, and some archives are intentionally corrupted."""

from __future__ import annotations

import gzip
import hashlib
import io
from random import Random

import pytest

from clerkwork.llm.queries import archived_pages
from clerkwork.llm.warc import read_archives, write_archives
from clerkwork.llm.warc_records import serialize_record, scan_records
from clerkwork.operators import skew
from tests.llm.corpus import create_df, prose, with_clashing_columns
from tests.support.compare import assert_rows

SCHEMA = "page_id BIGINT, url STRING, html STRING"
BLOCKS = [Random(15).randbytes(size) for size in (0, 40_000, 300, 10)]
GZIP_MEMBERS = [
    serialize_record({"WARC-Type": "resource"}, block, level=6) for block in BLOCKS
]


def scan(data: bytes, max_record_bytes: int = 1 << 20) -> list[dict]:
    return list(scan_records(io.BytesIO(data), max_record_bytes))


def payloads(data: bytes, **options) -> list[bytes | None]:
    return [
        None if record["error"] else record["payload"]
        for record in scan(data, **options)
    ]


def replace_in_gzip_member(member: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member).replace(old, new))


def test_record_offsets_match_gzip_member_offsets():
    data = b"".join(GZIP_MEMBERS)
    assert [(record["offset"], record["payload"]) for record in scan(data)] == [
        *zip(map(data.index, GZIP_MEMBERS), BLOCKS)
    ]
    assert payloads(gzip.compress(gzip.decompress(data))) == BLOCKS
    assert scan(b"") == []


@pytest.mark.parametrize(
    "damaged",
    [
        GZIP_MEMBERS[1][:20_000],
        GZIP_MEMBERS[1][:-8] + bytes(8),
        b"no gzip \x1f\x8b\x08 at all" * 3000,
        gzip.compress(b"no record"),
        replace_in_gzip_member(GZIP_MEMBERS[1], b"Length: 40000", b"Length: 39999"),
        replace_in_gzip_member(GZIP_MEMBERS[1], b"Length: 40000", b"Length: 50000"),
        replace_in_gzip_member(GZIP_MEMBERS[1], b"Length: 40000", b"Length: -1"),
        replace_in_gzip_member(GZIP_MEMBERS[1], BLOCKS[1][:9], bytes(9)),
    ],
    ids=["cut", "crc", "noise", "no_record", "short", "long", "negative", "digest"],
)
def test_corruption_is_reported_once_without_losing_other_records(damaged):
    assert payloads(GZIP_MEMBERS[0] + damaged + GZIP_MEMBERS[2] + GZIP_MEMBERS[3]) == [
        BLOCKS[0],
        None,
        *BLOCKS[2:],
    ]
    assert payloads(GZIP_MEMBERS[0] + damaged) == [BLOCKS[0], None]


def test_oversized_record_is_reported_as_error():
    assert payloads(b"".join(GZIP_MEMBERS), max_record_bytes=1000) == [
        BLOCKS[0],
        None,
        *BLOCKS[2:],
    ]


def test_parses_and_validates_third_party_record():
    def build_and_parse_record(body: bytes) -> dict:
        digest = hashlib.sha256(b"body").hexdigest()
        headers = "WARC/1.0\r\nwarc-type: response\r\nNote: one\r\n\ttwo\r\nContent-Type: application/http\r\n"
        headers += f"WARC-Payload-Digest: SHA-256:{digest}\r\nContent-Length: 23\r\n\r\nHTTP/1.0 200 OK\r\n\r\n"
        return scan(gzip.compress(headers.encode() + body + b"\r\n\r\n"))[0]

    valid_record = build_and_parse_record(b"body")
    assert (
        valid_record["payload"],
        valid_record["headers"]["note"],
        valid_record["error"],
    ) == (b"body", "one two", None)
    assert build_and_parse_record(b"bodx")["error"] == "wrong warc-payload-digest"


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize("broadcast_bytes", [0, skew.BROADCAST_MAX_BYTES])
def test_pages_round_trip_with_duplicate_payloads_as_revisits(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_MAX_BYTES", broadcast_bytes)
    large = "é" * 500
    small = "x" * 999
    framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    responses = [
        (90, large),
        (90, large),
        (20, small),
        (21, small),
        (22, None),
        (23, ""),
        (24, framing),
    ]
    responses += [
        (25, prose(Random(16), 400_000)),
        (None, "y" * 1000),
        (None, "y" * 1000),
    ]
    revisits = [(page_id, large) for page_id in [*range(12), 0, None]]
    urls = [None, "", "https://example.org/é\r\nWARC-Type: request"]
    pages = create_df(
        spark,
        SCHEMA,
        [
            (page_id, urls[(page_id or 0) % 3], html)
            for page_id, html in responses + revisits
        ],
    )
    with_clashing_columns(pages, "payload", "original").write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    def build_expected_row(
        page_id: int | None, html: str | None, *warc_fields
    ) -> tuple:
        payload = (html or "").encode()
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *warc_fields,
            None,
        )

    expected = [build_expected_row(*row, "response", None) for row in responses] + [
        build_expected_row(*row, "revisit", 90) for row in revisits
    ]
    assert_rows(archived_pages(spark, str(tmp_path)), expected)


def test_archives_are_standard_gzip_and_never_overwritten(spark, tmp_path):
    assert_rows(write_archives(create_df(spark, SCHEMA, []), str(tmp_path)), [])
    assert_rows(read_archives(spark, str(tmp_path)), [])

    pages = create_df(spark, SCHEMA, [(1, "https://example.org/", "<p>é</p>")])
    ((filename, count),) = write_archives(pages, str(tmp_path)).collect()
    content = gzip.decompress((tmp_path / filename).read_bytes()).decode()
    assert (
        count == 1
        and content.startswith("WARC/1.1\r\nWARC-Type: response")
        and content.endswith("</p>\r\n\r\n")
    )
    assert_rows(
        read_archives(spark, str(tmp_path)).selectExpr("url", "STRING(payload)"),
        [pages.first()[1:]],
    )
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path))
