"""Tests for WARC parsing and revisit resolution. All records are synthetic, and some are deliberately malformed."""

import gzip
import random

from meterhouse.llm.as_of import as_of_join
from meterhouse.llm.revisits import MISMATCH, NO_ORIGINAL, RESOLVED, resolve_revisits
from meterhouse.llm.warc import parse_records, read_warc
from meterhouse.sources.tables import literal_table
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows

NOT_MODIFIED = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def record(
    record_type: str,
    name: str | None,
    url: str | None,
    day: int | None,
    block: bytes,
    **extra_fields: str,
) -> bytes:
    fields = {
        "Type": record_type,
        "Record-ID": name and f"<{name}>",
        "Target-URI": url and f"http://{url}",
        **extra_fields,
    }
    fields["Date"] = day and f"2026-01-{day:02d}T00:00:00Z"
    lines = [f"WARC-{field}: {value}\r\n" for field, value in fields.items() if value]
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def make_http_head(status: int, headers: tuple[str, ...]) -> bytes:
    return "\r\n".join([f"HTTP/1.1 {status} X", *headers, "\r\n"]).encode()


def make_response_record(
    name,
    url,
    day,
    *headers: str,
    body: bytes = b"",
    status: int = 200,
    **extra_fields: str,
) -> bytes:
    return record(
        "response",
        name,
        url,
        day,
        make_http_head(status, headers) + body,
        **extra_fields,
    )


def make_revisit_record(
    name, url, day, *headers: str, profile: str = NOT_MODIFIED
) -> bytes:
    return record(
        "revisit", name, url, day, make_http_head(304, headers), Profile=profile
    )


def resolve(spark, records: list):
    parsed_df = parse_records(
        with_clashing_columns(literal_table(spark, zip(records), {"record": "binary"}))
    )
    return resolve_revisits(with_clashing_columns(parsed_df))


def test_as_of_join_matches_brute_force_with_skewed_key(spark, many_small_tasks):
    rng = random.Random(1)

    def make_events(count: int) -> list[tuple]:
        keys = rng.choices(["hot", "a", "b", None], [20, 2, 1, 1], k=count)
        return [
            (key, rng.choice([None, *range(30)]), event_id)
            for event_id, key in enumerate(keys)
        ]

    left_rows = make_events(400)
    right_rows = [*make_events(6), ("hot", 3, 50), ("hot", 3, 51), ("a", 9, 52)]
    expected = []
    for key, time, event_id in left_rows:
        candidates = [
            row[1:] for row in right_rows if row[0] == key and None not in (time, *row)
        ]
        if earlier_rows := [row for row in candidates if row[0] < time]:
            expected.append((event_id, max(earlier_rows)[1]))
    schema = {"url": "string", "at": "int", "number": "int"}
    assert_rows(
        as_of_join(
            *(literal_table(spark, rows, schema) for rows in (left_rows, right_rows))
        ),
        expected,
    )


def test_resolution_matches_originals_checks_validators_and_handles_edge_cases(spark):
    large_body = bytes(range(256)) * 20_000 + b"\r\n\r\n"
    responses = [
        make_response_record("old", "a.test/", 2, 'ETag: "1"', body=b"old"),
        *[
            make_response_record(
                "new",
                "A.test:80/?utm_source=x",
                5,
                'ETag: "2"',
                "Last-Modified: Monday",
                body=large_body,
            )
        ]
        * 2,
        make_response_record("error", "a.test/", 6, status=500),
        make_response_record("cut", "a.test/", 7, Truncated="length"),
        make_response_record("short", "a.test/", 8, body=b"partly lost")[:-9],
        *(
            make_response_record(name, "tie.test/", 1, 'ETag: W/"1"')
            for name in ("tie2", "tie1", None)
        ),
        make_response_record("undated", "b.test/", None),
        make_response_record("nowhere", None, 1),
    ]
    revisit_without_http = record(
        "revisit", "bare", "a.test/", 3, b"", Profile=NOT_MODIFIED, Etag='"1"'
    )
    revisits = {
        make_revisit_record("early", "a.test/", 2, 'ETag: "1"'): (
            "early",
            NO_ORIGINAL,
            None,
            None,
        ),
        make_revisit_record("between", "a.test#top", 5, 'ETag: "1"'): (
            "between",
            RESOLVED,
            "old",
            b"old",
        ),
        make_revisit_record("weak", "a.test/", 3, 'etag: W/"1"'): (
            "weak",
            RESOLVED,
            "old",
            b"old",
        ),
        make_revisit_record("stale", "a.test/", 9, 'ETag: "1"'): (
            "stale",
            MISMATCH,
            "new",
            None,
        ),
        make_revisit_record("by time", "a.test/", 9, "Last-Modified: Monday"): (
            "by time",
            RESOLVED,
            "new",
            large_body,
        ),
        make_revisit_record("later", "a.test/", 9, "Last-Modified: Friday"): (
            "later",
            MISMATCH,
            "new",
            None,
        ),
        make_revisit_record("strong", "tie.test/", 9, 'ETag: "1"'): (
            "strong",
            MISMATCH,
            "tie2",
            None,
        ),
        make_revisit_record(None, "tie.test/", 9): (None, RESOLVED, "tie2", b""),
        revisit_without_http: ("bare", RESOLVED, "old", b"old"),
        make_revisit_record("other host", "b.test/", 9): (
            "other host",
            NO_ORIGINAL,
            None,
            None,
        ),
        make_revisit_record("no url", None, 9): ("no url", NO_ORIGINAL, None, None),
        make_revisit_record("no time", "a.test/", None): (
            "no time",
            NO_ORIGINAL,
            None,
            None,
        ),
    }
    ignored_records = [
        None,
        b"",
        b"\xff junk",
        make_revisit_record("digest", "a.test/", 9, profile="identical-payload-digest"),
    ]
    result_df = resolve(spark, [*responses, *revisits, *revisits, *ignored_records])
    assert_rows(
        result_df.select("record_id", "outcome", "original_id", "payload"),
        [*revisits.values()] * 2,
    )


def test_reads_warc_files_and_merges_only_allowed_headers(spark, tmp_path):
    original_headers = [
        "Content-Length: 11",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "X-Hop: kept",
        "Server: one",
        " more",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "SET-COOKIE: c: d",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Age:\t5 ",
    ]
    (tmp_path / "first.warc").write_bytes(
        b"junk\n"
        + make_response_record(
            "full", "a.test/", 1, *original_headers, body=b"\nWARC/1.1\n\xff"
        )
    )
    later_records = [
        make_revisit_record("again", "a.test/", 2, *revisit_headers),
        make_response_record("other", "b.test/", 2),
    ]
    (tmp_path / "second.warc.gz").write_bytes(
        b"".join(map(gzip.compress, later_records))
    )
    (resolved,) = resolve_revisits(
        parse_records(read_warc(spark, str(tmp_path)))
    ).collect()
    assert resolved.payload == b"\nWARC/1.1\n\xff"
    expected_headers = [
        ("content-length", "11"),
        ("x-hop", "kept"),
        ("server", "one more"),
        ("set-cookie", "c: d"),
        ("age", "5"),
    ]
    assert resolved.headers == expected_headers


def test_empty_input_returns_no_rows(spark):
    assert resolve(spark, []).collect() == []
