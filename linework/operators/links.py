"""Splitting fetched pages into lines and counting their first links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.functions.html import first_link, page_lines, page_links
from linework.operators.counting import count_by
from linework.operators.ordering import rank_rows
from linework.operators.text import prepare_lines


def split_page_lines(pages: DataFrame, html: str = "html", keep: Sequence[str] = ("page_id",),
                     with_line_no: bool = True) -> DataFrame:
    """One row per line of each non-NULL page: ``keep..., [line_no,] line``."""
    lines = page_lines(F.col(html))
    if with_line_no:
        exploded = pages.select(*keep, F.posexplode(lines).alias("pos", "line"))
        return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("line_no"), "line")
    return pages.select(*keep, F.explode(lines).alias("line"))


def with_first_link(lines: DataFrame, line: str = "line", case_sensitive: bool = True,
                    patterns: Sequence[str] = ()) -> DataFrame:
    """Add ``link``, the first ``href="`` value of the (folded, scrubbed) line or NULL."""
    prepared = prepare_lines(lines, line, case_sensitive, patterns)
    return prepared.withColumn("link", first_link(F.col(line)))


def link_counts(lines: DataFrame, line: str = "line", case_sensitive: bool = True,
                patterns: Sequence[str] = (), by: Sequence[str] = ()) -> DataFrame:
    """``(by..., link, cnt)``: lines per first link."""
    links = with_first_link(lines.select(*by, line), line, case_sensitive, patterns)
    return count_by(links, [*by, "link"], "link")


def fetched_links(pages: DataFrame) -> DataFrame:
    """``(url, page_id, fetched_at, links)`` for the pages whose fetch succeeded.

    Pages are reduced to the first links of their lines where they are read, so no
    exchange carries their markup.
    """
    return pages.where(F.col("html").isNotNull()).select(
        "url", "page_id", "fetched_at", page_links(F.col("html")).alias("links"))


def latest_links(pages: DataFrame) -> DataFrame:
    """``(url, links)``: the links of each url's fetch with the greatest ``(fetched_at, page_id)``.

    The newest fetch is chosen with a combinable ``max_by`` aggregate, so a url
    fetched very many times costs one row per map task in the shuffle.
    """
    newest = pages.where(F.col("html").isNotNull()).groupBy("url").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    return fetched_links(pages).join(newest, ["url", "page_id"]).select("url", "links")


def link_changes(pages: DataFrame) -> DataFrame:
    """``(url, page_id, previous_page_id, link, change)``: links that only one of two fetches has.

    Each successful fetch of a url is compared with the one before it, by
    ``(fetched_at, page_id)``.  All fetches are sorted together and meet their
    predecessor by position, so a url with very many fetches spreads over many tasks.
    """
    fetches = fetched_links(pages).withColumn("links", F.array_distinct("links"))
    ranked = rank_rows(fetches, ["url", "fetched_at", "page_id"])
    before = ranked.select((F.col("pos") + 1).alias("pos"), F.col("url").alias("previous_url"),
                           F.col("page_id").alias("previous_page_id"), F.col("links").alias("previous"))
    both = ranked.join(before, "pos").where(F.col("url") == F.col("previous_url"))

    def only(links: str, others: str, change: str) -> F.Column:
        return F.transform(F.array_except(links, others), lambda link: F.struct(
            link.alias("link"), F.lit(change).alias("change")))

    changes = F.concat(only("links", "previous", "added"), only("previous", "links", "removed"))
    return both.select("url", "page_id", "previous_page_id", F.inline(changes))


def site_of(url: F.Column) -> F.Column:
    """Text between the url's first ``://`` and the next ``/`` (or its end)."""
    after = F.substr(url, F.instr(url, "://") + 3)
    return F.when(F.instr(url, "://") > 0, F.substring_index(after, "/", 1)).otherwise(F.lit(""))
