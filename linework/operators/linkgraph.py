"""A link graph of fetched pages and PageRank over it.

Edges come from the first link of every line of a page (the unit the link
counts use), resolved against the page's url as RFC 3986 section 5.2 says and
cut at ``#``.  PageRank (Page, Brin, Motwani and Winograd, 1999) then propagates
scores along the edges, with the rank of pages without outgoing links spread
evenly over all pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parts of a url reference, each with its delimiter: scheme, authority, path, query.
URL_PARTS = r"(?s)\A([^:/?#]+:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?"


def _parts(url: Column) -> list[Column]:
    return [F.regexp_extract(url, URL_PARTS, i) for i in range(1, 5)]


def resolve_link(page_url: Column, link: Column) -> Column:
    """The url that ``link`` on ``page_url`` leads to, without its fragment."""
    own_scheme, own_authority, own_path, own_query = _parts(page_url)
    scheme, authority, path, query = _parts(link)
    beside = F.when((own_authority != "") & (own_path == ""), F.lit("/")).otherwise(
        F.regexp_extract(own_path, r"(?s)\A.*/", 0))
    same_site = F.when(path == "", F.concat(own_path, F.when(query == "", own_query).otherwise(query))).otherwise(
        F.concat(_without_dots(F.when(path.startswith("/"), path).otherwise(F.concat(beside, path))), query))
    other_site = F.concat(authority, _without_dots(path), query)
    return (F.when(scheme != "", F.concat(scheme, other_site))
            .when(authority != "", F.concat(own_scheme, other_site))
            .otherwise(F.concat(own_scheme, own_authority, same_site)))


def _without_dots(path: Column) -> Column:
    """The path after following its ``.`` and ``..`` segments, however many there are."""
    inner = F.regexp_replace(path, r"\A(\.\.?/)*(\.\.?\z)?", "")
    segments = F.regexp_extract_all(F.regexp_replace(inner, r"/(\.\.?)\z", "/$1/"), F.lit(r"(?s)/[^/]*|\A[^/]+"), 0)

    def follow(done: Column, segment: Column) -> Column:
        return (F.when(segment == "/.", done)
                .when(segment == "/..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
                .otherwise(F.concat(done, F.array(segment))))

    return F.array_join(F.aggregate(segments, F.array().cast("array<string>"), follow), "")


def link_graph(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes ``(url)`` and edges ``(src, dst)`` of pages ``(url, links)``.

    Pages and all that they link to are nodes.  Edges are distinct, and a page's
    links to itself are none.
    """
    page = F.substring_index("url", "#", 1)
    links = pages.select("url", F.explode(F.array_distinct("links")).alias("link")).select(
        page.alias("src"), resolve_link(F.col("url"), F.col("link")).alias("dst")).distinct().checkpoint()
    nodes = pages.select(page.alias("url")).unionByName(links.select(F.col("dst").alias("url"))).distinct()
    return nodes, links.where(F.col("src") != F.col("dst"))


def pagerank(urls: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """``(url, rank, in_links, out_links)`` for every url.

    Ranks sum to 1.  ``urls`` holds each node once and ``edges`` distinct pairs
    ``(src, dst)`` of them.  Each round is one join of the ranks with the edges and one
    grouped sum, checkpointed to keep the plan short.  Rounds go on until ranks
    change by no more than ``tolerance`` in total; as every round shrinks the change by
    ``damping`` at least, that always comes.
    """
    out = edges.groupBy(F.col("src").alias("url")).agg(F.count(F.lit(1)).alias("out_links"))
    into = edges.groupBy(F.col("dst").alias("url")).agg(F.count(F.lit(1)).alias("in_links"))
    nodes = urls.join(into, "url", "left").join(out, "url", "left").select(
        "url", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("in_links", "out_links")]).checkpoint()
    n = nodes.count()
    ranks = nodes.withColumn("rank", F.lit(1.0) / F.lit(float(max(n, 1))))
    change = 1.0 if n else 0.0
    # Rank held by pages without outgoing links, spread evenly in the next round.
    dangling = nodes.where(F.col("out_links") == 0).count() / max(n, 1)
    while change > tolerance:
        base = (1.0 - damping) / n + damping * dangling / n
        # Each node's own row and the shares it receives meet in one grouped
        # sum (a union, not a join), so a round costs two exchanges.
        sent = ranks.select(F.col("url").alias("src"), (F.col("rank") / F.col("out_links")).alias("part")).where(
            F.col("out_links") > 0).join(edges, "src").select(F.col("dst").alias("url"), "part")
        own = ranks.withColumnRenamed("rank", "old")
        ranks = (own.unionByName(sent, allowMissingColumns=True).groupBy("url")
                 .agg(F.max("in_links").alias("in_links"), F.max("out_links").alias("out_links"),
                      F.max("old").alias("old"), F.coalesce(F.sum("part"), F.lit(0.0)).alias("part"))
                 .select("url", "in_links", "out_links", "old", (F.lit(base) + damping * F.col("part")).alias("rank"))
                 .checkpoint())
        dangling, change = ranks.agg(
            F.coalesce(F.sum(F.when(F.col("out_links") == 0, F.col("rank"))), F.lit(0.0)),
            F.sum(F.abs(F.col("rank") - F.col("old")))).first()
        ranks = ranks.drop("old")
    return ranks.select("url", "rank", "in_links", "out_links")
