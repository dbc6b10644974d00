"""Main text extraction from web pages, using a per-host vote on the location of the article.

Scoring a page in isolation fails when a short article sits next to long boilerplate. Instead, each page votes for
the path of tags and classes to its best container, and a second pass extracts the text at the selected paths.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    length,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from tillhouse.llm.markup import Page, normalize_path
from tillhouse.llm.tasks import map_batches
from tillhouse.llm.texts import clean_text
from tillhouse.llm.urls import extract_host
from tillhouse.operators.joins import skew_join
from tillhouse.storage.scratch import materialize


def select_content_paths(
    pages: DataFrame, *, min_share: float = 0.1, min_votes: int = 2
) -> DataFrame:
    """Return the ``paths`` that meet the vote thresholds for each ``host``, sorted by votes descending, then by path.

    Paths that differ only in numbers are counted together. A selected path keeps its numbers if a majority of its votes
    agree on them, and uses ``*`` otherwise. A host can have several templates, but at most ``1 / min_share`` paths.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")

    def find_best_paths(batch: pa.RecordBatch):
        containers = (Page(html).best() for html in batch["html"].to_pylist())
        paths = [container and container.path for container in containers]
        return batch["host"], [path and normalize_path(path) for path in paths], paths

    with_host = pages.select(
        extract_host(col("url")).alias("host"), clean_text("html")
    ).where(col("host") != "")
    votes = map_batches(
        with_host,
        find_best_paths,
        "host string, general string, exact string",
        sized_by="html",
    ).dropna()
    variants = votes.groupBy("host", "general", "exact").count()
    path = when(
        2 * F.max("count") > F.sum("count"), max_by("exact", "count")
    ).otherwise(col("general"))
    counts = materialize(
        variants.groupBy("host", "general").agg(
            F.sum("count").alias("votes"), path.alias("path")
        )
    )
    host_totals = counts.groupBy("host").agg(F.sum("votes").alias("turnout"))
    qualifies = col("votes") >= greatest(lit(min_votes), min_share * col("turnout"))
    ranking = sort_array(collect_list(struct(-col("votes"), "path")))
    return (
        skew_join(counts, host_totals, "host")
        .where(qualifies)
        .groupBy("host")
        .agg(ranking["path"].alias("paths"))
    )


def extract_main_text(
    pages: DataFrame, host_paths: DataFrame | None = None
) -> DataFrame:
    """Extract each page's article, returning ``page_id``, ``url``, ``text``, ``n_chars`` and ``content_path``.

    The text has one line per block and excludes menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments. It comes from the host's first matching path in ``host_paths``, which defaults to the result of
    :func:`select_content_paths` on ``pages``. A page with no match or no host falls back to its own best container.

    ``html`` is parsed in full, even if long or malformed. Null or empty HTML gives an empty text and a null path.
    Duplicate rows each vote and are each returned, and null ids and URLs are passed through.
    """

    def extract_batch(batch: pa.RecordBatch):
        articles = map(
            _extract_article, batch["html"].to_pylist(), batch["paths"].to_pylist()
        )
        return batch["page_id"], batch["url"], *map(list, zip(*articles))

    host_paths = (
        materialize(select_content_paths(pages))
        if host_paths is None
        else host_paths.select("host", "paths")
    )
    url = col("url").cast("string")
    with_host = pages.select(
        col("page_id").cast("long"),
        url,
        extract_host(url).alias("host"),
        clean_text("html"),
    )
    schema = "page_id long, url string, text string, content_path string"
    texts = map_batches(
        skew_join(with_host, host_paths, "host", "left"),
        extract_batch,
        schema,
        sized_by="html",
    )
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "content_path",
    )


def _extract_article(html: str, paths: list[str] | None) -> tuple[str, str | None]:
    page = Page(html)
    for path in paths or []:
        if containers := page.at(path):
            return page.text(page.with_headline(containers)), path
    best = page.best()
    return (page.text(page.with_headline([best])), best.path) if best else ("", None)
