"""Main text extraction from web pages using per-host template voting.

A site renders its articles with a few templates. Each page therefore votes for the path of tags and classes
to its best-scoring container, and a second pass extracts text from the winning paths of its host. This finds a
short article next to a long comment thread, where single-page scoring would fail. The same aggregation
detects the host's boilerplate: elements whose text is repeated across different pages.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lower,
    regexp_extract,
    when,
    xxhash64,
)

from kerbflow.llm.batches import map_rows
from kerbflow.llm.frames import sanitize_text
from kerbflow.llm.page_boxes import Page
from kerbflow.llm.page_scores import ScoredPage
from kerbflow.operators.skew import broadcast_if_small
from kerbflow.workspace import materialize

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_TAG_CACHE_SIZE = 20_000
# A path must score best on at least this fraction of the pages that contain it.
_MIN_SUPPORT = 1 / 3
# A path is boilerplate if it averages at least this many distinct pages per distinct text.
_PAGES_PER_TEXT = 4
_VOTE_SCHEMA = (
    "host long, page long, path long, is_best boolean, text long, page_text long"
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and container ``path`` for each (``page_id``, ``url``, ``html``) row.

    ``text`` holds the article's blocks in page order, one per line, excluding menus, headers, footers,
    sidebars, notices, adverts, forms, scripts, styles and reader comments. All pages vote, and a host may have
    any number of templates. A page with no winning path falls back to its own best-scoring container.

    Null, empty and textless pages produce empty text. There is no limit on page length or depth, and malformed
    markup is parsed on a best-effort basis. A page whose url is null or has no host is scored independently.
    Duplicate rows each vote and are each returned, and ties between paths are broken by path hash. Other
    columns are ignored, and empty input gives empty output.
    """
    keyed_pages = _with_host(pages).withColumn("page", xxhash64("html"))
    votes = materialize(
        map_rows(
            keyed_pages.filter("host IS NOT NULL").select("host", "page", "html"),
            _emit_path_votes,
            _VOTE_SCHEMA,
        )
    )
    with_hints = keyed_pages.join(
        _build_extraction_hints(votes), ["host", "page"], "left"
    )
    with_hints = with_hints.select("page_id", "url", "winners", "furniture", "html")
    return map_rows(
        with_hints, _extract, "page_id long, url binary, text string, path string"
    ).withColumn("url", col("url").cast("string"))


def _aggregate_host_paths(votes: DataFrame) -> DataFrame:
    """Count ``votes`` and ``pages`` by ``host`` and ``path``, keeping winning and boilerplate (``repeats``) paths."""
    stats = (
        votes.filter("is_best IS NOT NULL")
        .groupBy("host", "path")
        .agg(
            count("*").alias("pages"),
            count_if("is_best").alias("votes"),
            count_distinct("text").alias("texts"),
            count_distinct(when(isnotnull("text"), col("page_text"))).alias(
                "page_texts"
            ),
        )
    )
    is_boilerplate = col("texts").between(1, col("page_texts") / _PAGES_PER_TEXT)
    is_winner = col("votes") >= _MIN_SUPPORT * col("pages")
    return stats.filter(is_boilerplate | is_winner).select(
        "host", "path", "votes", "pages", is_boilerplate.alias("repeats")
    )


def _build_extraction_hints(votes: DataFrame) -> DataFrame:
    """Collect content paths (``winners``, by descending votes) and boilerplate paths (``furniture``) for each page.

    Rows are keyed by ``host`` and ``page`` and list only that page's paths, so row size does not grow with
    the number of templates on the host.
    """
    matched = votes.select("host", "page", "path").join(
        broadcast_if_small(_aggregate_host_paths(votes)), ["host", "path"]
    )
    ranked_sql = "sort_array(collect_set(if(repeats, NULL, struct(-votes AS votes, -pages AS pages, path))))"
    aggs = expr(f"{ranked_sql}.path AS winners"), expr(
        "collect_set(if(repeats, path, NULL)) AS furniture"
    )
    hints = materialize(matched.groupBy("host", "page").agg(*aggs))
    (mean_paths,) = hints.selectExpr(
        "nvl(ceil(avg(size(winners) + size(furniture))), 0)"
    ).first()
    return broadcast_if_small(hints, row_bytes=96 + 8 * mean_paths)


def _with_host(pages: DataFrame) -> DataFrame:
    hostname = lower(regexp_extract("url", _HOST, 1))
    host = when(hostname != "", xxhash64(hostname)).alias("host")
    return pages.select(
        col("page_id").cast("long"),
        col("url").cast("binary"),
        sanitize_text("html"),
        host,
    )


def _parse_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each row with its last field parsed from HTML into a ``Page``."""
    traits_cache = {}
    for *fields, html in rows:
        if len(traits_cache) > _TAG_CACHE_SIZE:
            traits_cache.clear()
        yield *fields, Page(html, traits_cache)


def _emit_path_votes(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each page's path votes, plus null votes that keep its other containers eligible for extraction."""
    for host, page_hash, page in _parse_pages(rows):
        scored = ScoredPage(page)
        votes_by_path = {path: (None, None, None) for path in scored.container_paths()}
        votes_by_path.update((path, vote) for path, *vote in scored.ballot())
        for path, vote in votes_by_path.items():
            yield host, page_hash, path, *vote


def _extract(rows: Iterator[tuple]) -> Iterator[tuple]:
    for page_id, url, content_paths, boilerplate_paths, page in _parse_pages(rows):
        yield page_id, url, *ScoredPage(page, set(boilerplate_paths or ())).article(
            content_paths or ()
        )
