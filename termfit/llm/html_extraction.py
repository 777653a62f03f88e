"""Extract the main text of web pages using container paths selected by per-host voting.

A site renders its articles with a few templates. A single page can be misleading, for example when
a sidebar has more text than a short article. Each page therefore votes for the path of its best
container, and is then extracted again using its host's top-voted paths.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    desc,
    expr,
    inline,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    sort_array,
    struct,
    trim,
)
from pyspark.sql.pandas.types import from_arrow_type

from termfit.llm.html_page import Page
from termfit.llm.stages import checkpoint_and_measure
from termfit.plans.joins import balanced_join
from termfit.plans.ordering import top_k

_HOST_PATTERN = r"^(?:[a-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"

_CONTAINER_FIELDS = {"path": pa.string(), "digest": pa.binary()}
_PAGE_VOTE_TYPE = pa.struct(
    _CONTAINER_FIELDS | {"boxes": pa.list_(pa.struct(_CONTAINER_FIELDS))}
)

_MIN_BOILERPLATE_ARTICLES = 4
_MAX_BOILERPLATE_PATHS = 32


def select_content_paths(
    pages: DataFrame, max_paths: int = 4, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Select each host's content paths and return ``(host, winners, stock_boxes)``.

    Each element of ``winners`` has a generalized ``path`` and its ``votes``. Votes are deduplicated
    by main text, so neither duplicate pages nor a site-wide notice can inflate a path's count.
    Pages without a host or without text do not vote. ``stock_boxes`` holds the boilerplate paths:
    small containers within articles whose texts mostly recur across different articles, such as
    ads and disclaimers.

    Args:
        pages: Rows with ``url`` and ``html``.
        max_paths: Maximum number of content paths to keep per host.
        min_votes: Minimum number of votes a path needs.
        min_share: Minimum fraction of its host's votes a path needs.
    """

    @arrow_udf(from_arrow_type(_PAGE_VOTE_TYPE))
    def build_votes(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_build_page_vote(Page(html.as_py() or "")) for html in htmls],
            _PAGE_VOTE_TYPE,
        )

    votes = pages.select(
        _extract_host(), build_votes(make_valid_utf8("html")).alias("ballot")
    )
    votes = checkpoint_and_measure(
        votes.where("host <> ''").select("host", "ballot.*")
    ).rows
    path_votes = votes.groupBy("host", "path").agg(
        count_distinct("digest").alias("votes")
    )
    host_totals = path_votes.groupBy("host").agg(F.sum("votes").alias("turnout"))
    return (
        top_k(path_votes, [desc("votes"), "path"], max_paths, by=["host"])
        .join(host_totals, "host")
        .where(
            (col("votes") >= min_votes) & (col("votes") >= min_share * col("turnout"))
        )
        .groupBy("host")
        .agg(sort_array(collect_list(struct("path", "votes"))).alias("winners"))
        .join(_find_boilerplate_paths(votes), "host", "left")
    )


def extract_main_text(
    pages: DataFrame, host_paths: DataFrame | None = None
) -> DataFrame:
    """Extract the main text from each row's full markup and return ``(page_id, url, text, path)``.

    The text is the article without menus, headers, footers, sidebars, notices, ads, forms,
    scripts, styles and reader comments. Character references are decoded, and blocks and the words
    in them are joined by single spaces.

    A page uses its host's content path with the highest product of votes and container score, with
    ties broken by binary order. If it has none of those paths, or no host, it falls back to its own
    best container. Null or empty markup yields an empty text. Duplicate rows are preserved, and
    other columns are ignored.

    Args:
        pages: Rows with ``page_id``, ``url`` and ``html``. May be empty.
        host_paths: Output of :func:`select_content_paths`. Computed from ``pages`` by default.
    """

    @arrow_udf("struct<text: string, path: string>")
    def extract(htmls: pa.Array, content: pa.Array, boilerplate: pa.Array) -> pa.Array:
        texts, paths = [], []
        for html, candidates, excluded in zip(
            htmls, content.to_pylist(), boilerplate.to_pylist()
        ):
            page = Page(html.as_py() or "")
            paths.append(_select_best_path(page, candidates or []))
            texts.append(page.text(paths[-1], without=excluded or []))
        return pa.StructArray.from_arrays(
            [pa.array(texts), pa.array(paths)], ["text", "path"]
        )

    pages_with_host = pages.select("page_id", "url", "html", _extract_host())
    host_paths = checkpoint_and_measure(
        select_content_paths(pages) if host_paths is None else host_paths
    )
    return (
        balanced_join(pages_with_host, host_paths, "host", keep_unmatched=True)
        .withColumn("main", extract(make_valid_utf8("html"), "winners", "stock_boxes"))
        .select("page_id", "url", "main.*")
    )


def _build_page_vote(page: Page) -> tuple:
    def hash_text(text: str) -> bytes | None:
        return xxhash.xxh3_64_digest(text.encode()) if text else None

    path = _select_best_path(page, [])
    box_digests = [
        (box_path, hash_text(text)) for box_path, text in page.box_texts(path).items()
    ]
    return path, hash_text(page.text(path)), box_digests


def _find_boilerplate_paths(votes: DataFrame) -> DataFrame:
    repeated = (
        votes.select("host", col("digest").alias("article"), inline("boxes"))
        .groupBy("host", "path", "digest")
        .agg(count_distinct("article").alias("n"))
        .groupBy("host", "path")
        .agg(
            F.sum("n").alias("n_articles"),
            expr("2 * count_if(n > 1) >= count(*) AS recurs"),
        )
        .where(col("recurs") & (col("n_articles") >= _MIN_BOILERPLATE_ARTICLES))
    )
    top_paths = top_k(
        repeated, [desc("n_articles"), "path"], _MAX_BOILERPLATE_PATHS, by=["host"]
    )
    return top_paths.groupBy("host").agg(collect_set("path").alias("stock_boxes"))


def _select_best_path(page: Page, candidates: list[dict]) -> str:
    votes = {
        item["path"]: item["votes"]
        for item in candidates
        if item["path"] in page.containers
    }
    votes = votes or dict.fromkeys(page.containers, 1)
    return max(votes, key=lambda path: votes[path] * page.containers[path].score)


def _extract_host() -> Column:
    host = regexp_extract(lower(trim("url")), _HOST_PATTERN, 1)
    return coalesce(host, lit("")).alias("host")
