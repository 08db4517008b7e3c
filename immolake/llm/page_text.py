"""Extract the main text of web pages by diffing each page against its nearest neighbour by URL.

Pages that are adjacent in a host's URL order tend to share a template. Their text lines are aligned
by longest common subsequence, and the shared lines are removed. Diffing alone fails in two cases:
ads and comments vary between pages, and two articles may share a paragraph. Markup corrects both.
Lines marked as boilerplate are removed even if they differ, and prose inside an element marked as
an article is kept even if it is shared.

Sorting and pairing use only line hashes and are range-partitioned, so even a host with a third of
all pages is spread over many tasks without skew.
"""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immolake.llm.alignment import find_lcs_positions
from immolake.llm.frames import (
    compute_struct_column,
    map_text_batches,
    null_to_empty,
    restore_columns,
    stash_columns,
)
from immolake.llm.page_lines import FURNITURE, PROSE, read_lines
from immolake.operators.joins import lookup
from immolake.operators.ordering import add_row_number
from immolake.sources.scratch import materialize

# Group 1 captures the host; group 2 captures the path and query string.
_URL_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)"

_LINE_DTYPE = np.dtype([("hash", "<i8"), ("size", "<i4"), ("role", "i1")])
_PAGE_KEYS = ["host", "digest"]
_BLOCK_PAGES = 1024


def extract_main_text(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Add each page's main ``text``, its length ``n_chars`` and the number of ``shared_lines`` removed.

    The text has one line per block or line break, in document order, with character references
    decoded and Unicode whitespace collapsed. Text is never truncated, and malformed HTML is parsed
    on a best-effort basis. Null or empty HTML produces an empty string.

    Each page is compared with the adjacent page that shares the longer path prefix, preferring the
    previous page on a tie. Neighbours with the same article are skipped, and identical pages within
    a host count once. Pages without a host or a neighbour are classified by markup alone.
    """
    df = stash_columns(
        pages,
        host=F.lower(F.regexp_extract(url, _URL_PATTERN, 1)),
        path=F.regexp_extract(url, _URL_PATTERN, 2),
        digest=F.unhex(F.sha2(null_to_empty(html), 256)),
        html=null_to_empty(html),
    )
    neighbours = _with_neighbours(
        _build_page_outlines(df.filter("host != '' AND html != ''"))
    )
    schema = "host string, digest binary, shared array<int>"
    shared_df = map_text_batches(
        neighbours, _find_shared_lines_batch, schema, text="lines"
    ).filter("size(shared) > 0")

    df = lookup(df, materialize(shared_df), _PAGE_KEYS, spread_by="path")
    df = df.withColumn("shared", F.coalesce("shared", F.array()))
    df = df.withColumn(
        "main",
        compute_struct_column(_remove_shared_lines, "text string", "html", "shared"),
    )
    n_chars = F.length("main.text").cast("long")
    return restore_columns(
        df, pages, text="main.text", n_chars=n_chars, shared_lines=F.size("shared")
    )


def _build_page_outlines(rows: DataFrame) -> DataFrame:
    """Return the title hash and packed line metadata for each distinct page within a host."""

    def build_outline_batch(batch: pa.RecordBatch) -> list:
        title_hashes, packed_lines = [], []
        for title, lines in map(read_lines, batch["html"].to_pylist()):
            title_hashes.append(_hash_text(title) if title else None)
            entries = [(_hash_text(text), len(text), role) for text, role in lines]
            packed_lines.append(np.array(entries, _LINE_DTYPE).tobytes())
        return [
            batch["host"],
            batch["digest"],
            batch["path"],
            title_hashes,
            packed_lines,
        ]

    schema = "host string, digest binary, path string, title long, lines binary"
    outlines = map_text_batches(
        rows.select(*_PAGE_KEYS, "path", "html"),
        build_outline_batch,
        schema,
        text="html",
    )
    return outlines.groupBy(*_PAGE_KEYS, "title", "lines").agg(
        F.min("path").alias("path")
    )


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _with_neighbours(outlines: DataFrame) -> DataFrame:
    """Add adjacent pages in URL order as ``before`` and ``after``. Window partitions overlap by one page."""
    numbered = add_row_number(outlines, ["host", "path", "digest"], "number")
    block_ids_sql = (
        f"transform(array(-1, 0, 1), step -> (number + step) div {_BLOCK_PAGES})"
    )
    block_window = Window.partitionBy("block").orderBy("number")
    page = F.struct("host", "path", "title", "lines")
    return (
        numbered.withColumn("block", F.explode(F.array_distinct(F.expr(block_ids_sql))))
        .withColumns(
            {
                "before": F.lag(page).over(block_window),
                "after": F.lead(page).over(block_window),
            }
        )
        .filter(f"block = number div {_BLOCK_PAGES}")
    )


def _find_shared_lines_batch(batch: pa.RecordBatch) -> list:
    return [
        batch["host"],
        batch["digest"],
        list(map(_find_shared_lines, batch.to_pylist())),
    ]


def _find_shared_lines(page: dict) -> list[int]:
    """Return indices of non-prose lines shared with the nearest neighbour that has a different article."""
    neighbours = [
        n for n in (page["before"], page["after"]) if n and n["host"] == page["host"]
    ]
    neighbours.sort(
        key=lambda neighbour: -len(commonprefix([neighbour["path"], page["path"]]))
    )
    lines = np.frombuffer(page["lines"], _LINE_DTYPE)
    content_sizes = lines["size"] * (lines["role"] != FURNITURE)
    for neighbour in neighbours:
        neighbour_lines = np.frombuffer(neighbour["lines"], _LINE_DTYPE)
        shared_indices = find_lcs_positions(
            lines["hash"].tolist(), neighbour_lines["hash"].tolist()
        )
        overlap_ratio = content_sizes[shared_indices].sum() / max(
            content_sizes.sum(), 1
        )
        same_title = page["title"] is not None and page["title"] == neighbour["title"]
        if overlap_ratio < (0.5 if same_title else 1):
            return [i for i in shared_indices if lines["role"][i] != PROSE]
    return []


def _remove_shared_lines(pages: pa.Array, indices_per_page: pa.Array) -> list:
    texts = []
    for html, shared_indices in zip(
        pages.to_pylist(), map(set, indices_per_page.to_pylist())
    ):
        _, lines = read_lines(html, shared_indices)
        texts.append("\n".join(text for text, role in lines if role != FURNITURE))
    return [texts]
