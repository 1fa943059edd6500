"""Extract the main text of web pages using content paths learned per host.

Each page scores its containers and votes for the generalised tag-and-class path of the best one. Spark counts the
votes per host, and the pages are parsed again using the top paths. This finds a short article even when it is not
the longest text on its page.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnloom.llm.columns import nest_columns, map_texts, own, unnest_columns
from churnloom.llm.markup import Page
from churnloom.operators.joins import join_group_stats
from churnloom.sources.scratch import materialize

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*+:)?//)?+(?:[^/?#@]*+@)?+(?:www\.)?+([^/?#:\s]{1,255})"
)


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without ``www.``, or null if it has none."""
    return F.nullif(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit(""))


def learn_content_paths(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    max_templates: int = 3,
    min_share: float = 0.2,
) -> DataFrame:
    """Return one row per ``host`` with its top ``paths`` as hashes, ordered by descending votes, then by hash.

    Each host keeps up to ``max_templates`` paths, each with at least ``min_share`` of the top path's votes.
    Every page with a host and some prose votes. Votes are pre-aggregated before the shuffle.
    """
    best_path = map_texts(lambda: lambda markup: Page(markup).best_path(), "long", html)
    votes_df = (
        pages.select(extract_host(url).alias("host"), best_path.alias("path"))
        .dropna()
        .groupBy("host", "path")
        .count()
    )
    rank_window = Window.partitionBy("host").orderBy(F.desc("count"), "path")
    top_paths_df = votes_df.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= max_templates)
    shares_df = top_paths_df.withColumn(
        "share", F.col("count") / F.first("count").over(rank_window)
    )
    sorted_paths = F.sort_array(F.collect_list(F.struct("place", "path")))["path"]
    return materialize(
        shares_df.filter(F.col("share") >= min_share)
        .groupBy("host")
        .agg(sorted_paths.alias("paths")),
        "paths",
    )


def extract_main_text(
    pages: DataFrame,
    paths: DataFrame | None = None,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks, decoding HTML entities and collapsing whitespace.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are excluded.
    ``paths`` is the output of :func:`learn_content_paths`, computed from ``pages`` by default. A page with no host,
    or no prose under any of its host's paths, falls back to its own best container. Pages that are null, empty or
    have no prose yield an empty string. Duplicate rows are preserved. Pages are not shuffled unless there are too
    many hosts to broadcast their paths, in which case skewed hosts are salted.
    """
    paths = learn_content_paths(pages, url, html) if paths is None else paths
    keyed_df = nest_columns(pages, host=extract_host(url), spread=F.xxhash64(url))
    joined_df = join_group_stats(
        keyed_df, paths, "host", how="left", spread_by=["spread"]
    )
    text = map_texts(
        lambda: lambda markup, top_paths: Page(markup).text_at(top_paths),
        "string",
        own(html),
        "paths",
    )
    return unnest_columns(joined_df.withColumn("text", text), "text")
