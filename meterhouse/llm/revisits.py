"""Resolve the "not modified" revisit records of a web archive into full responses.

A crawler stores no payload when it receives a 304. The payload is taken from the latest earlier full response for the
URL, provided their validators match. The headers are then updated as in an HTTP cache (RFC 9111, 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    split,
    struct,
    transform,
    when,
)

from meterhouse.llm.as_of import as_of_join
from meterhouse.llm.urls import canonical_url
from meterhouse.llm.warc import get_header
from meterhouse.sources.scratch import materialize

RESOLVED = "resolved"
NO_ORIGINAL = "no_earlier_response"
MISMATCH = "validator_mismatch"

_NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# A 304 must not update headers that describe the stored payload, or hop-by-hop headers.
_CONTENT_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)
_HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the output of `parse_records`, with its resolution `outcome`.

    Each row has the revisit's `record_id`, `url`, `canonical_url` and `captured_at`, plus the `original_id` and
    `original_at` of the latest strictly earlier, untruncated 200 response; ties go to the greatest record id. Rows
    with outcome `resolved` also have the original's full (possibly empty) `payload` and the merged `headers`.

    Revisits and responses with a null URL or timestamp never match. Duplicate revisits are all returned, while
    duplicate responses do not fan out the join. Empty input gives empty output.
    """
    is_original = expr("record_type = 'response' AND status = 200 AND NOT is_truncated")
    is_revisit = (col("record_type") == "revisit") & col("profile").endswith(
        _NOT_MODIFIED_PROFILE
    )
    headers = coalesce("headers", array())
    captures = records.select(
        monotonically_increasing_id().alias("capture"),
        is_original.alias("is_original"),
        is_revisit.alias("is_revisit"),
        "record_id",
        "url",
        canonical_url("url").alias("canonical_url"),
        "captured_at",
        coalesce(get_header(headers, "etag"), "warc_etag").alias("etag"),
        get_header(headers, "last-modified").alias("last_modified"),
        headers.alias("headers"),
        "payload",
    )
    # Materialize the generated ids before use so that task retries can't change them.
    captures = materialize(captures.where("is_original OR is_revisit"))
    revisits = captures.where("is_revisit").drop("payload")
    originals = captures.where("is_original")

    # The as-of join carries only keys and ids. Each payload is shuffled once, when it is joined back.
    matches = as_of_join(
        revisits.select("canonical_url", "captured_at", "capture"),
        originals.select(
            "canonical_url", "captured_at", struct("record_id", "capture")
        ),
    ).selectExpr("question AS capture", "fact.capture AS wanted")
    # An unmatched revisit uses its own id as the join key, which matches nothing and avoids skew on null keys.
    keyed_revisits = revisits.join(matches, "capture", "left").withColumn(
        "wanted", coalesce("wanted", "capture")
    )
    keyed_originals = originals.selectExpr(
        "capture AS wanted",
        "struct(record_id, captured_at, etag, last_modified, headers, payload) AS original",
    )
    original = col("original")
    outcome = (
        when(original.isNull(), NO_ORIGINAL)
        .when(_validators_match(original), RESOLVED)
        .otherwise(MISMATCH)
    )
    with_outcome = keyed_revisits.join(keyed_originals, "wanted", "left").withColumn(
        "outcome", outcome
    )
    is_resolved = col("outcome") == RESOLVED
    return with_outcome.select(
        "record_id",
        "url",
        "canonical_url",
        "captured_at",
        "outcome",
        original["record_id"].alias("original_id"),
        original["captured_at"].alias("original_at"),
        when(is_resolved, _merge_headers(original["headers"], col("headers"))).alias(
            "headers"
        ),
        when(is_resolved, original["payload"]).alias("payload"),
    )


def _validators_match(original: Column) -> Column:
    """Compare ETags if both records have one, then Last-Modified; failing both, the revisit must have no validators.

    A strong ETag on the revisit matches only the same strong ETag. A weak one also matches its strong equivalent.
    """
    etag = col("etag")
    last_modified = col("last_modified")
    etag_matches = (etag == original["etag"]) | (
        etag == concat(lit("W/"), original["etag"])
    )
    return coalesce(
        etag_matches,
        last_modified == original["last_modified"],
        etag.isNull() & last_modified.isNull(),
    )


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Merge the allowed revisit headers into the stored headers, replacing all stored headers of the same name."""
    connection_options = concat_ws(
        ",",
        F.filter(revisit_headers, lambda header: header["name"] == "connection")[
            "value"
        ],
    )
    excluded_names = concat(
        lit([*_CONTENT_HEADERS, *_HOP_BY_HOP_HEADERS]),
        split(lower(connection_options), r"\s*,\s*"),
    )
    updated_names = array_except(revisit_headers["name"], excluded_names)
    # Bind the names to a lambda variable once; inlined in the filters, they would be recomputed for every header.
    merged = transform(
        array(updated_names),
        lambda names: concat(
            F.filter(
                stored_headers, lambda header: ~array_contains(names, header["name"])
            ),
            F.filter(
                revisit_headers, lambda header: array_contains(names, header["name"])
            ),
        ),
    )
    return merged[0]
