"""Extract the main text of web pages by removing the lines each page shares with its nearest neighbour by URL.

Adjacent pages of a site use the same template. Their lines are aligned by longest common subsequence. Lines that
the markup identifies as boilerplate are aligned by their position in the markup rather than by their text, since
adverts and teasers change from page to page.
"""

import itertools
import os.path
from bisect import bisect_left
from collections import namedtuple
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    make_valid_utf8,
    posexplode_outer,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from meterhouse.llm.alignment import longest_common_subsequence
from meterhouse.llm.batches import iter_chunk_slices
from meterhouse.llm.documents import sanitize_text
from meterhouse.llm.html_lines import ROOT_CONTAINER_ID, Line, parse_html_lines
from meterhouse.llm.urls import url_host, url_path
from meterhouse.session import get_shuffle_partitions

_EXTRACTED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "neighbour_id": pa.int64(),
        "shared_lines": pa.int64(),
        "stray_lines": pa.int64(),
    }
)
_Extracted = namedtuple("_Extracted", _EXTRACTED_SCHEMA.names)

# If one neighbour's diff retains less than this fraction of the other's, it is a near duplicate (e.g. only an advert differs).
_MIN_RETAINED_RATIO = 0.25


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    host: str
    path: str
    is_margin: bool
    lines: list[Line]


def extract_main_text(pages: DataFrame, separator: str = "\n") -> DataFrame:
    """Return each page's `page_id`, `url` and main `text`, with text blocks joined by `separator`.

    `shared_lines` counts lines removed because they align with the page `neighbour_id`; `stray_lines` counts the
    unaligned boilerplate lines removed. A page with no host, or alone on its host, has no neighbour and loses only
    markup-identified boilerplate. Duplicates of a page are not used as its neighbour, and ties go to the earlier path.
    Null or empty HTML gives empty text, and pages are never truncated. Every row is returned, including duplicates
    and rows with null ids. Empty input gives empty output.
    """
    normalized = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        sanitize_text("html").alias("html"),
    )
    sort_key = concat_ws("\0", "host", "path", "page_id").cast("binary")
    ordered = _range_partition_pages(
        normalized.withColumn("place", sort_key)
    ).sortWithinPartitions("place", xxhash64("html"))

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[_Page | None] = [None]
        for chunk in itertools.chain(_parse_pages(batches), [[None]]):
            buffer = [*buffer[-2:], *chunk]
            windows = zip(buffer, buffer[1:], buffer[2:], strict=False)
            rows = [
                _extract_page_text(page, (before, after), separator)
                for before, page, after in windows
                if not page.is_margin
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_EXTRACTED_SCHEMA))
            )

    return ordered.select(*_Page._fields[:-1], "html").mapInArrow(
        extract_partition, from_arrow_schema(_EXTRACTED_SCHEMA)
    )


def find_template_lines(
    lines: Sequence[Line], neighbour_lines: Sequence[Line]
) -> set[int] | None:
    """Return the indices of template lines shared with the neighbour, or None if the page has no unique content.

    Two articles may quote the same sentence, so a shared content line is preserved if it is directly inside an
    article or in the same container as content unique to the page.
    """
    keys, neighbour_keys = (
        [line.slot if line.is_furniture else line.text for line in page]
        for page in (lines, neighbour_lines)
    )
    shared = set(longest_common_subsequence(keys, neighbour_keys))
    content_containers = {
        line.container
        for i, line in enumerate(lines)
        if i not in shared and not line.is_furniture
    }
    if not content_containers:
        return None
    protected_containers = (content_containers - {ROOT_CONTAINER_ID}) | {
        line.container for line in lines if line.directly_in_article
    }
    return {
        i
        for i in shared
        if lines[i].is_furniture or lines[i].container not in protected_containers
    }


def _range_partition_pages(pages: DataFrame) -> DataFrame:
    """Range-partition pages by the sort key `place`, replicating boundary pages to adjacent partitions as `is_margin`.

    Large hosts can span partitions. Bounds are computed from the sort keys alone, and only two keys per partition
    are collected and broadcast.
    """
    spark = pages.sparkSession
    sort_keys = pages.select("place").repartitionByRange(
        get_shuffle_partitions(spark), "place"
    )
    key_ranges = (
        sort_keys.groupBy(spark_partition_id())
        .agg(F.min("place"), F.max("place"))
        .collect()
    )
    lower_bounds, upper_bounds = (
        sorted(bytes(row[i]) for row in key_ranges) for i in (1, 2)
    )
    bounds = spark.sparkContext.broadcast((lower_bounds, upper_bounds))

    def find_partitions(sort_keys: pa.Array) -> pa.Array:
        return pa.array(
            [
                _find_range_partitions(key, *bounds.value)
                for key in sort_keys.to_pylist()
            ],
            pa.list_(pa.int32()),
        )

    partition_ids = arrow_udf(find_partitions, "array<int>")("place")
    replicated = pages.select(
        "*", posexplode_outer(partition_ids).alias("turn", "range")
    )
    return replicated.withColumn("is_margin", col("turn") > 0).repartitionById(
        max(len(key_ranges), 1), "range"
    )


def _find_range_partitions(
    sort_key: bytes, lower_bounds: list[bytes], upper_bounds: list[bytes]
) -> list[int]:
    """Return the partition that contains the key, followed by any adjacent partitions the key borders."""
    primary = bisect_left(upper_bounds, sort_key)
    boundaries = (
        (primary - 1, lower_bounds[primary]),
        (primary + 1, upper_bounds[primary]),
    )
    return [
        primary,
        *(
            adjacent
            for adjacent, bound in boundaries
            if sort_key == bound and 0 <= adjacent < len(upper_bounds)
        ),
    ]


def _parse_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[list[_Page]]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["html"]):
            rows = zip(*batch[chunk].to_pydict().values(), strict=True)
            yield [_Page(*fields, parse_html_lines(html)) for *fields, html in rows]


def _extract_page_text(
    page: _Page, adjacent: Iterable[_Page | None], separator: str
) -> _Extracted:
    same_host_pages = [
        other for other in adjacent if other and page.host and other.host == page.host
    ]
    nearest_first = sorted(
        same_host_pages,
        key=lambda other: -len(os.path.commonprefix([page.path, other.path])),
    )
    candidates = [
        _remove_boilerplate_lines(page, other.page_id, template_indices, separator)
        for other in nearest_first
        if (template_indices := find_template_lines(page.lines, other.lines))
        is not None
    ]
    if not candidates:
        return _remove_boilerplate_lines(page, None, set(), separator)
    max_length = max(len(candidate.text) for candidate in candidates)
    return next(
        candidate
        for candidate in candidates
        if len(candidate.text) >= max_length * _MIN_RETAINED_RATIO
    )


def _remove_boilerplate_lines(
    page: _Page, neighbour_id: int | None, template_indices: set[int], separator: str
) -> _Extracted:
    remaining = [line for i, line in enumerate(page.lines) if i not in template_indices]
    content = [line.text for line in remaining if not line.is_furniture]
    return _Extracted(
        page.page_id,
        page.url,
        separator.join(content),
        neighbour_id,
        len(template_indices),
        len(remaining) - len(content),
    )
