"""Extract the main text of web pages by diffing each against the page with the nearest URL."""

import json
from bisect import bisect_right
from collections.abc import Hashable, Iterator, Sequence
from itertools import batched, chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    nvl,
    regexp_extract,
    trim,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from candlewatch.llm import frames
from candlewatch.llm.batches import slice_text_batches
from candlewatch.llm.html_lines import (
    FURNITURE,
    PROSE,
    Line,
    select_main_content,
    extract_lines,
)
from candlewatch.llm.page_partners import (
    SKETCH_SCHEMA,
    pair_pages,
    sketch,
    compute_url_ranges,
)

_PAGE_BATCH_SIZE = 256

_URL_PATTERN = r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?([^/?#:]*+)[^/?#]*+([^?#]*+)([^#]*+)"
_PACKED_SCHEMA = pa.schema(
    [*SKETCH_SCHEMA, ("url", pa.string()), ("lines", pa.binary())]
)
_EXTRACTED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "n_chars": pa.int64(),
    }
    | {"partner_id": pa.int64(), "n_shared_lines": pa.int32()}
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return the article ``text`` and its ``n_chars`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Pages with adjacent URLs on a host share a template. Each page is paired with its nearest neighbor
    (``partner_id``), their lines are aligned by longest common subsequence, and the ``n_shared_lines`` are
    removed. Markup handles two cases that a diff cannot: menus, ads and comments that vary between pages
    are also removed, and the paragraphs of a marked-up article are kept even if the partner quotes them.
    Without article markup, the container with most of the remaining text is treated as the article.
    Its lines are joined by single spaces.

    Pages are read once and shuffled once, as compressed lines. Their line hashes are then range-partitioned
    by URL, which spreads a large host over many tasks. Each page is matched to the nearest page that is not a
    near-duplicate, however many near-duplicates lie between them.

    Null or empty HTML yields empty text, and such a page is never used as a partner. A page with no URL, or with
    only near-duplicates on its host, has no partner and is extracted using markup alone. URL ties are broken
    by id, and duplicate rows are preserved. Other columns are ignored.
    """
    frames.limit_arrow_batch_size(pages.sparkSession)
    keyed = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        frames.text("html").alias("text"),
    )
    keyed = keyed.withColumn("url", make_valid_utf8("url")).withColumn(
        "place", _place()
    )
    keyed = keyed.withColumn("digest", xxhash64("text"))
    has_host = ~col("place").startswith("\t")
    ranges = compute_url_ranges(keyed.filter(has_host))
    boundaries = [url_range.first for url_range in ranges[1:]]

    def parse_and_compress(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in slice_text_batches(batches, 2 << 20):
            rows = []
            for page in batch.to_pylist():
                lines = extract_lines(page.pop("text"))
                content = [
                    (i, *line)
                    for i, line in enumerate(lines)
                    if line.verdict != FURNITURE
                ]
                page["lines"] = compress(
                    json.dumps(content, ensure_ascii=False).encode()
                )
                rows.append(
                    page
                    | {
                        "range": bisect_right(boundaries, page["place"]),
                        "sketch": sketch(lines),
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, _PACKED_SCHEMA)

    packed = keyed.mapInArrow(parse_and_compress, from_arrow_schema(_PACKED_SCHEMA))
    packed = packed.repartition(
        max(len(ranges), frames.partition_count(pages.sparkSession)), "place", "digest"
    )
    sketches = packed.mapInArrow(
        _select_sketches, from_arrow_schema(SKETCH_SCHEMA)
    ).filter(has_host)
    paired = packed.join(
        pair_pages(sketches, ranges, find_common_lines), ["place", "digest"], "left"
    )
    return paired.mapInArrow(_extract, from_arrow_schema(_EXTRACTED_SCHEMA))


def find_common_lines(
    lines: Sequence[Hashable], others: Sequence[Hashable]
) -> list[int]:
    """Return the indices in ``lines`` of a longest common subsequence (LCS) with ``others``."""
    line_ids = {line: line_id for line_id, line in enumerate(set(lines) & set(others))}
    positions = [i for i, line in enumerate(lines) if line in line_ids]
    left = [line_ids[lines[i]] for i in positions]
    right = [line_ids[line] for line in others if line in line_ids]
    return [positions[i] for i in _lcs_indices(left, right)]


def _lcs_indices(left: list[int], right: list[int]) -> list[int]:
    """Find LCS indices in ``left``: match the common prefix and suffix, then run linear-space Hirschberg."""
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    xs = left[prefix_len : len(left) - suffix_len]
    ys = right[prefix_len : len(right) - suffix_len]
    if len(xs) < 2 or not ys:
        inner_indices = [0] if xs and xs[0] in ys else []
    else:
        mid = len(xs) // 2
        forward = _lcs_lengths(xs[:mid], ys)
        backward = _lcs_lengths(xs[mid:][::-1], ys[::-1])
        split = int(np.argmax(forward + backward[::-1]))
        inner_indices = _lcs_indices(xs[:mid], ys[:split]) + [
            mid + i for i in _lcs_indices(xs[mid:], ys[split:])
        ]
    return [
        *range(prefix_len),
        *(prefix_len + i for i in inner_indices),
        *range(len(left) - suffix_len, len(left)),
    ]


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    symbols = np.array(right, np.int32)
    lengths = np.zeros(len(right) + 1, np.int32)
    for symbol in left:
        np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (symbols == symbol)), out=lengths[1:]
        )
    return lengths


def _place() -> Column:
    """Build a sort key from the host, path, query and page id, ignoring the scheme, port and fragment."""
    host, path, query = (
        regexp_extract(trim(nvl("url", lit(""))), _URL_PATTERN, group)
        for group in (1, 2, 3)
    )
    return concat_ws("\t", lower(host), path, query, lpad(F.hex("page_id"), 16, "0"))


def _select_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Project the sketch columns. Spark would push a plain ``select`` below the shuffle and parse the pages twice."""
    return (batch.select(SKETCH_SCHEMA.names) for batch in batches)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for pages in batched(
        chain.from_iterable(batch.to_pylist() for batch in batches), _PAGE_BATCH_SIZE
    ):
        rows = []
        for page in pages:
            lines = {
                i: Line(*fields) for i, *fields in json.loads(decompress(page["lines"]))
            }
            shared_indices = set(page["shared"] or ())
            retained_lines = [
                line
                for i, line in lines.items()
                if line.verdict == PROSE or i not in shared_indices
            ]
            text = " ".join(line.text for line in select_main_content(retained_lines))
            rows.append(
                page
                | {
                    "text": text,
                    "n_chars": len(text),
                    "n_shared_lines": len(shared_indices),
                }
            )
        yield pa.RecordBatch.from_pylist(rows, _EXTRACTED_SCHEMA)
