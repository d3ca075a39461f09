"""Find each page's partner: the nearest page on the same host, in URL order, that is not a near-duplicate."""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, islice
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from candlewatch.llm import frames
from candlewatch.llm.html_lines import FURNITURE, Line

# A near-duplicate has exact line matches for this fraction of the non-boilerplate text, and fuzzy matches for the rest.
_DUPLICATE_THRESHOLD = 0.9
# Total letters allowed in a near-duplicate's missing lines, such as a label or timestamp shown at only one URL.
_NOISE_LINE_LETTERS = 20
# Two lines are a fuzzy match if this many leading or trailing words are equal after normalizing numbers.
_END_WORDS = 5
# Approximate memory per page during pairing. Only used to choose the number of ranges.
_BYTES_PER_PAGE = 4 << 10

_NUMBER = re.compile(r"\d+")
_LINE_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        ("size", "<u4"),
        ("letters", "u1"),
        ("start", "<u4"),
        ("end", "<u4"),
    ]
)

SKETCH_SCHEMA = pa.schema(
    {
        "range": pa.int32(),
        "place": pa.string(),
        "digest": pa.int64(),
        "page_id": pa.int64(),
        "sketch": pa.binary(),
    }
)
_RANKED_SCHEMA = SKETCH_SCHEMA.append(pa.field("rank", pa.int64()))
_SEARCH_SCHEMA = _RANKED_SCHEMA.append(pa.field("origin", pa.int32()))
_PAIRED_SCHEMA = pa.schema(
    {
        "place": pa.string(),
        "digest": pa.int64(),
        "partner_id": pa.int64(),
        "shared": pa.list_(pa.int32()),
    }
)

_Step = Callable[[list[dict], list[dict]], Iterable[dict]]


class UrlRange(NamedTuple):
    """The first and last sort keys and the row count of a contiguous range of pages."""

    first: str
    last: str
    size: int


def compute_url_ranges(pages: DataFrame) -> list[UrlRange]:
    """Return sorted ranges of roughly equal size that cover every row's ``place`` sort key."""
    n_ranges = frames.partition_count(
        pages.sparkSession, pages.count() * _BYTES_PER_PAGE
    )
    sort_keys = (
        pages.select("place")
        .repartitionByRange(n_ranges, "place")
        .withColumn("range", spark_partition_id())
    )
    range_stats = sort_keys.groupBy("range").agg(
        F.min("place"), F.max("place"), count("*")
    )
    return sorted(UrlRange(*row[1:]) for row in range_stats.collect())


def sketch(lines: Sequence[Line]) -> bytes:
    """Serialize the per-line hashes and sizes needed to pair a page."""
    return np.array([_sketch_line(line) for line in lines], _LINE_DTYPE).tobytes()


def pair_pages(
    sketches: DataFrame,
    ranges: list[UrlRange],
    align: Callable[[list[int], list[int]], list[int]],
) -> DataFrame:
    """Return the ``partner_id`` and the ``shared`` lines from ``align`` for each matched ``place`` and ``digest``.

    A row's ``range`` is an index into ``ranges``. A search that reaches a range boundary queries the adjacent range,
    then all remaining ranges for the host if that one has only near-duplicates. Each range responds with its nearest
    non-duplicate page, so the result is independent of the range boundaries.
    """
    offsets = list(accumulate((url_range.size for url_range in ranges), initial=0))
    range_hosts = [
        {key.partition("\t")[0] for key in (url_range.first, url_range.last)}
        for url_range in ranges
    ]
    n_ranges = max(len(ranges), 1)

    def map_ranges(step: _Step, messages: DataFrame, schema: pa.Schema) -> DataFrame:
        def apply_step(local_pages: pa.Table, incoming: pa.Table) -> pa.Table:
            rows = enumerate(
                local_pages.sort_by(
                    [("place", "ascending"), ("digest", "ascending")]
                ).to_pylist()
            )
            distinct = {
                (row["place"], row["digest"]): row | {"rank": offsets[row["range"]] + i}
                for i, row in rows
            }
            pages = [page for page in distinct.values() if page["sketch"]]
            return pa.Table.from_pylist(
                list(step(pages, incoming.to_pylist())) if pages else [], schema
            )

        left, right = (
            df.toDF(*df.columns).repartitionById(n_ranges, "range").groupBy("range")
            for df in (sketches, messages)
        )
        return left.cogroup(right).applyInArrow(apply_step, from_arrow_schema(schema))

    def make_query_step(hops: slice) -> _Step:
        def emit_queries(pages: list[dict], responses: list[dict]) -> Iterator[dict]:
            index = _PageIndex(pages + responses)
            origin = pages[0]["range"]
            for direction, host in ((-1, _host(pages[0])), (1, _host(pages[-1]))):
                candidates = [
                    i
                    for i, hosts in enumerate(range_hosts)
                    if direction * (i - origin) > 0 and host in hosts
                ][::direction]
                if targets := candidates[hops]:
                    unmatched = (
                        page
                        for page in pages
                        if _host(page) == host and not index.nearest(page, direction)
                    )
                    for page in {
                        _content_lines(page).tobytes(): page for page in unmatched
                    }.values():
                        yield from (
                            page | {"range": target, "origin": origin}
                            for target in targets
                        )

        return emit_queries

    def answer_queries(pages: list[dict], queries: list[dict]) -> Iterator[dict]:
        index, matches = _PageIndex(pages), {}
        for query in queries:
            if neighbor := index.nearest(
                query, 1 if query["origin"] < query["range"] else -1
            ):
                matches[query["origin"], neighbor["rank"]] = neighbor
        return (
            neighbor | {"range": origin} for (origin, _), neighbor in matches.items()
        )

    def assign_partners(pages: list[dict], responses: list[dict]) -> Iterator[dict]:
        index = _PageIndex(pages + responses)
        for page in pages:
            if partner := index.partner(page):
                shared_indices = align(
                    _lines(page)["hash"].tolist(), _lines(partner)["hash"].tolist()
                )
                yield page | {
                    "partner_id": partner["page_id"],
                    "shared": shared_indices,
                }

    responses = sketches.limit(0).withColumn("rank", lit(0).cast("long"))
    for hops in (slice(1), slice(1, None)):
        responses = responses.unionByName(
            map_ranges(
                answer_queries,
                map_ranges(make_query_step(hops), responses, _SEARCH_SCHEMA),
                _RANKED_SCHEMA,
            )
        )
    return map_ranges(assign_partners, responses, _PAIRED_SCHEMA)


class _PageIndex:
    """URL-ordered page index. Searches skip a whole block when its common hashes already imply a near-duplicate."""

    def __init__(self, pages: list[dict]) -> None:
        self._pages = sorted(pages, key=lambda page: page["rank"])
        self._ranks = [page["rank"] for page in self._pages]
        self._blocks: dict[tuple[int, int], np.ndarray] = {}

    def partner(self, page: dict) -> dict | None:
        """Choose between the nearest neighbors on each side by longest common URL prefix, then by closest rank."""
        url_key = page["place"].rpartition("\t")[0]
        return min(
            filter(None, (self.nearest(page, -1), self.nearest(page, 1))),
            key=lambda other: (
                -len(commonprefix([url_key, other["place"]])),
                abs(other["rank"] - page["rank"]),
            ),
            default=None,
        )

    def nearest(self, page: dict, direction: int) -> dict | None:
        """Return the nearest non-duplicate on the same host, searching forward (``direction`` 1) or backward (-1)."""
        pos = (
            bisect_right(self._ranks, page["rank"])
            if direction > 0
            else bisect_left(self._ranks, page["rank"]) - 1
        )
        host = _host(page)
        content = _content_lines(page).tolist()
        level = 0
        while 0 <= pos < len(self._pages) and _host(self._pages[pos]) == host:
            block = pos >> level
            if _is_near_duplicate(
                content, set(self._held_by_all(level, block).tolist())
            ):
                pos = (block + 1) << level if direction > 0 else (block << level) - 1
                level += 1
            elif level:
                level -= 1
            else:
                return self._pages[pos]
        return None

    def _held_by_all(self, level: int, block: int) -> np.ndarray:
        """Return the hashes common to all pages in a block of ``2 ** level`` pages."""
        if not level:
            lines = _lines(self._pages[block])
            return np.concatenate((lines["hash"], lines["start"], lines["end"]))
        if (level, block) not in self._blocks:
            last_block = (len(self._pages) - 1) >> (level - 1)
            children = (
                self._held_by_all(level - 1, child)
                for child in (2 * block, min(2 * block + 1, last_block))
            )
            self._blocks[level, block] = np.intersect1d(*children)
        return self._blocks[level, block]


def _sketch_line(line: Line) -> tuple[int, ...]:
    """Compute a line's ``_LINE_DTYPE`` fields. The letter count is capped at ``_NOISE_LINE_LETTERS + 1``."""
    line_hash = xxh3_64_intdigest(line.text.encode())
    if line.verdict == FURNITURE:
        return line_hash, 0, 0, 0, 0
    n_letters = len(
        list(islice(filter(str.isalpha, line.text), _NOISE_LINE_LETTERS + 1))
    )
    edge_words = (
        line.text.split(" ", _END_WORDS)[:_END_WORDS],
        line.text.rsplit(" ", _END_WORDS)[-_END_WORDS:],
    )
    prefix_hash, suffix_hash = (
        xxh32_intdigest(_NUMBER.sub("0", " ".join(words)).encode())
        for words in edge_words
    )
    return line_hash, len(line.text), n_letters, prefix_hash, suffix_hash


def _is_near_duplicate(content: list[tuple[int, ...]], hashes: set[int]) -> bool:
    """Return whether a page with ``hashes`` is a near-duplicate of ``content``.

    Must be monotonic: adding hashes must never change the result from true to false.
    """
    matched_chars = sum(size for line_hash, size, *_ in content if line_hash in hashes)
    unmatched_letters = sum(
        n
        for line_hash, _, n, start, end in content
        if hashes.isdisjoint((line_hash, start, end))
    )
    return (
        unmatched_letters <= _NOISE_LINE_LETTERS
        and matched_chars >= _DUPLICATE_THRESHOLD * sum(size for _, size, *_ in content)
    )


def _host(page: dict) -> str:
    return page["place"].partition("\t")[0]


def _lines(page: dict) -> np.ndarray:
    return np.frombuffer(page["sketch"], _LINE_DTYPE)


def _content_lines(page: dict) -> np.ndarray:
    """Return the non-boilerplate lines used for near-duplicate detection."""
    lines = _lines(page)
    return lines[lines["size"] > 0]
