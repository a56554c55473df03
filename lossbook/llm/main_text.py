"""Extract the main text from web pages using wrappers (page templates) inferred per host.

Pages are read twice. The first pass aligns each task's pages into partial wrappers, usually one per
host. Only the wrappers are shuffled and merged, so even a host with a third of all pages does not
cause skew. The second pass extracts each page's text with the best-matching wrapper for its host.
"""

import json
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    sort_array,
    xxhash64,
)

from lossbook.llm.article import ArticleReader
from lossbook.llm.workers import prepare_workers
from lossbook.llm.wrappers import Term, convert_to_wrapper, generalise, parse_page
from lossbook.operators.joins import lookup
from lossbook.runtime.scratch import materialize

# Alignment slows down as a wrapper grows. Once it reaches this many terms, it only accepts layouts
# it already covers, and other layouts go into a new wrapper.
MAX_WRAPPER_TERMS = 2000
# Number of salt groups per host in the first stage of merging partial wrappers.
MERGE_GROUPS = 64

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_WRAPPERS_SCHEMA = "host string, wrapper binary"
_WRAPPERS_PER_BATCH = 512


def infer_wrappers(
    pages: DataFrame, *, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Infer wrappers for each ``host`` and return one row per serialized ``wrapper``.

    A host can have several wrappers if one reaches the size limit. Pages with a null host or HTML
    are skipped. Every other page contributes to exactly one wrapper.
    """
    prepare_workers(pages.sparkSession)
    host_pages = pages.select(extract_host(url_col), col(html_col).cast("string")).toDF(
        "host", "html"
    )
    wrappers = host_pages.dropna().mapInArrow(_infer_wrapper_batches, _WRAPPERS_SCHEMA)
    for num_groups in (MERGE_GROUPS, 1):
        salt = pmod(xxhash64("wrapper"), lit(num_groups))
        partitioned_df = wrappers.withColumn("group", salt).repartition("host", "group")
        sorted_df = partitioned_df.sortWithinPartitions("host", "group", "wrapper")
        wrappers = sorted_df.mapInArrow(_merge_wrapper_batches, _WRAPPERS_SCHEMA)
    return materialize(wrappers)


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's ID, URL and article ``text``, with one block per line in document order.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed.

    ``wrappers`` are inferred from ``pages`` unless provided, for example from an earlier crawl.
    Null or empty pages produce empty text. Extraction falls back to a wrapper built from the page
    itself if its host has none, or if the best match leaves more text unmatched than it finds in
    the article. Duplicate rows are preserved; other columns are ignored.
    """
    prepare_workers(pages.sparkSession)
    if wrappers is None:
        wrappers = infer_wrappers(pages, url_col=url_col, html_col=html_col)
    host_pages = pages.select(
        col(id_col).alias("id"),
        col(url_col).alias("url"),
        col(html_col).cast("string").alias("html"),
        extract_host(url_col).alias("host"),
    )
    schema = host_pages.select("id", "url", col("html").alias("text")).schema
    host_wrappers = wrappers.groupBy("host").agg(
        sort_array(collect_list("wrapper")).alias("wrappers")
    )
    extracted = lookup(host_pages, host_wrappers, ["host"], few_keys=True).mapInArrow(
        _extract_batches, schema
    )
    return extracted.toDF(id_col, url_col, "text")


def extract_host(url_col: str) -> Column:
    """Return the URL's host in lowercase, or null if it has none."""
    return nullif(
        lower(regexp_extract(col(url_col).cast("string"), _HOST_PATTERN, 1)), lit("")
    )


def dump_wrapper(wrapper: Term) -> bytes:
    """Serialize a wrapper to compressed JSON.

    Equal wrappers produce identical bytes. The bytes determine the wrapper's merge group, so they
    must be deterministic when a task is retried after executor loss.
    """
    return zlib.compress(json.dumps(wrapper.to_lists()).encode())


def load_wrapper(stored: bytes) -> Term:
    """Deserialize a wrapper from compressed JSON."""
    return Term.from_lists(json.loads(zlib.decompress(stored)))


def _infer_wrapper_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages_by_host = groupby(
            _rows([batch.sort_by("host")], "host", "html"), itemgetter(0)
        )
        yield from _serialize_wrappers(
            (host, wrapper)
            for host, pages in pages_by_host
            for wrapper in _merged(
                convert_to_wrapper(parse_page(html)) for _, html in pages
            )
        )


def _merge_wrapper_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    groups = groupby(_rows(batches, "host", "group", "wrapper"), itemgetter(0, 1))
    return _serialize_wrappers(
        (host, wrapper)
        for (host, _), rows in groups
        for wrapper in _merged(load_wrapper(row[2]) for row in rows)
    )


def _merged(wrappers: Iterable[Term]) -> list[Term]:
    """Merge each wrapper into one covering its layout, or else the latest if below the size limit."""
    paths_by_wrapper: dict[Term, set[str]] = {}
    latest = None
    for wrapper in wrappers:
        paths = {path for path, _ in _iter_term_paths(wrapper)}
        candidates = (
            merged
            for merged, known_paths in paths_by_wrapper.items()
            if paths <= known_paths
        )
        if (target := next(candidates, None)) is None:
            if latest is None or sum(1 for _ in latest.walk()) >= MAX_WRAPPER_TERMS:
                paths_by_wrapper[latest := wrapper] = paths
                continue
            target = latest
        generalise(target, wrapper)
        paths_by_wrapper[target] |= paths
    return list(paths_by_wrapper)


def _iter_term_paths(root: Term) -> Iterator[tuple[str, Term]]:
    """Yield a (label path, term) pair for every term in a page or wrapper."""
    stack = [("", root)]
    while stack:
        path, term = stack.pop()
        yield path, term
        stack += [(f"{path} {child.label}", child) for child in term.terms]


def _serialize_wrappers(
    wrappers: Iterable[tuple[str, Term]],
) -> Iterator[pa.RecordBatch]:
    rows = []
    for host, wrapper in wrappers:
        rows.append({"host": host, "wrapper": dump_wrapper(wrapper)})
        if len(rows) == _WRAPPERS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows)
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(batch["html"].to_pylist(), batch["wrappers"])
        texts = [_extract_article(html or "", stored.as_py()) for html, stored in pages]
        yield batch.select(["id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _extract_article(html: str, stored: Sequence[bytes] | None) -> str:
    text = (
        _load_site_extractor(tuple(stored)).read(parse_page(html)) if stored else None
    )
    if text is None:
        text = ArticleReader(convert_to_wrapper(parse_page(html))).read(
            parse_page(html)
        )
    return text or ""


class _SiteExtractor:
    """Extract a page's article using the wrapper whose slots match the most text.

    Ties go to the wrapper in which those slots were observed on the most pages.
    """

    def __init__(self, wrappers: Iterable[Term]) -> None:
        self._readers = list(map(ArticleReader, wrappers))
        self._seen: dict[str, dict[ArticleReader, int]] = defaultdict(dict)
        for reader in self._readers if self._readers[1:] else ():
            for path, term in _iter_term_paths(reader.wrapper):
                if term.is_text:
                    self._seen[path][reader] = max(
                        term.pages, self._seen[path].get(reader, 0)
                    )

    def read(self, page: Term) -> str | None:
        matched_chars = Counter()
        rarity_penalty = Counter()
        for path, term in _iter_term_paths(page) if self._seen else ():
            for reader, page_count in self._seen.get(path, {}).items():
                matched_chars[reader] += term.chars
                rarity_penalty[reader] += term.chars / page_count
        return max(
            self._readers,
            key=lambda reader: (matched_chars[reader], -rarity_penalty[reader]),
        ).read(page)


@lru_cache(maxsize=128)
def _load_site_extractor(stored: tuple[bytes, ...]) -> _SiteExtractor:
    return _SiteExtractor(map(load_wrapper, stored))


def _rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[column].to_pylist() for column in columns))
