"""Link jobs over fetched HTML pages.

The input table ``web_pages`` holds one row per fetch
(``page_id, url, fetched_at, html``); ``html`` is NULL when the fetch
failed and a url may be fetched more than once.  Pages are split into lines
at CRLF, LF or CR, and a line's link is the value of its first ``href="``
(see :func:`linework.functions.html.first_link`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linework.functions.html import first_link
from linework.operators.links import (
    latest_links,
    link_changes,
    link_counts,
    site_of,
    split_page_lines as split_lines,
    with_first_link,
)
from linework.operators.counting import count_by
from linework.operators.linkgraph import link_graph, pagerank
from linework.operators.ordering import ranked_counts
from linework.plans.reports import JobReport
from linework.session import output_path
from linework.sources.outputs import replace_outputs
from linework.sources.patterns import load_pattern_sets
from linework.sources.tables import read_table
from linework.sources.textfiles import read_key_counts, write_key_values, write_text

# Skip-pattern set of the case-folded link ranking.
FOLDED_LINK_SETS = ["links"]


def _pages(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "web_pages", list(columns) or ["html"])


SPLIT_PAGE_LINES_SQL = r"""
SELECT page_id, CAST(generate_subscripts(l, 1) AS INTEGER) AS line_no, unnest(l) AS line
FROM (SELECT page_id, regexp_split_to_array(regexp_replace(html, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS l
      FROM web_pages WHERE html IS NOT NULL)
"""


def split_page_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(page_id, line_no, line)`` for every line of every fetched page."""
    return split_lines(_pages(spark, folder, "page_id", "html"))


_PAGE_LINES = r"""
SELECT url, page_id, unnest(regexp_split_to_array(regexp_replace(html, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS line
FROM web_pages WHERE html IS NOT NULL
"""

_LINKS = r"""
SELECT url, page_id, regexp_extract(rest, '(?s)^(.*?)("|href="|$)', 1) AS link
FROM (SELECT url, page_id,
             CASE WHEN position('href="' IN line) > 0 THEN substr(line, position('href="' IN line) + 6) END AS rest
      FROM (""" + _PAGE_LINES + r"""))
WHERE rest IS NOT NULL AND replace(rest, 'href="', '') <> ''
"""

LINK_COUNTS_SQL = r"""
SELECT link, CAST(count(*) AS BIGINT) AS cnt FROM (""" + _LINKS + r""") GROUP BY link
"""

RANKED_LINKS_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY cnt, link) AS BIGINT) AS pos, link, cnt FROM (""" + LINK_COUNTS_SQL + ")"

LINK_PAGE_COUNTS_SQL = r"""
SELECT link, CAST(count(DISTINCT url) AS BIGINT) AS pages, CAST(count(*) AS BIGINT) AS cnt
FROM (""" + _LINKS + r""") GROUP BY link
"""

LINK_COUNTS_PER_SITE_SQL = r"""
SELECT CASE WHEN position('://' IN url) > 0 THEN split_part(substr(url, position('://' IN url) + 3), '/', 1) ELSE '' END AS site,
       link, CAST(count(*) AS BIGINT) AS cnt
FROM (""" + _LINKS + r""") GROUP BY 1, 2
"""

LATEST_PAGE_LINK_COUNTS_SQL = r"""
SELECT link, CAST(count(*) AS BIGINT) AS cnt
FROM (""" + _LINKS + r""")
WHERE page_id IN (SELECT arg_max(page_id, (fetched_at, page_id)) FROM web_pages WHERE html IS NOT NULL GROUP BY url)
GROUP BY link
"""


def run_ranked_links(pages: DataFrame, counts_out: str, report_out: str,
                     case_sensitive: bool = True, patterns: Sequence[str] = ()) -> JobReport:
    """Two-stage link ranking, as a pipeline of two file-to-file jobs.

    Stage one counts lines per first link, counting every input line with
    or without a link, and writes ``link TAB cnt`` lines ordered by link.
    Stage two reads them back, ranks by count ascending (ties by link) and
    writes the ``cnt TAB link`` report in that order.
    """
    lines = split_lines(pages.select("html"), keep=(), with_line_no=False)
    observed = Observation("ranked_links_input")
    links = with_first_link(lines, "line", case_sensitive, patterns).select("link").observe(
        observed, F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("link").isNotNull()).alias("lines_with_link"))
    counts = count_by(links, ["link"], "link")
    write_key_values(counts, counts_out, "link", "cnt", order_by=["link"])
    counters = {k: int(v) for k, v in observed.get.items()}
    spark = pages.sparkSession
    ranked = ranked_counts(read_key_counts(spark, counts_out, key="link"), "link")
    write_text(ranked, report_out, F.concat_ws("\t", F.col("cnt").cast("string"), "link"),
               order_by=["pos"], presorted=True)
    return JobReport(ranked, counters, {"counts": counts_out, "report": report_out})


def _ranked(spark: SparkSession, folder: str, name: str, case_sensitive: bool,
            sets: Sequence[str]) -> DataFrame:
    patterns = load_pattern_sets(read_table(spark, folder, "skip_patterns"), sets) if sets else []
    out = output_path(spark, name)
    report = replace_outputs(spark, [f"{out}/counts", f"{out}/report"], lambda counts, ranked: run_ranked_links(
        _pages(spark, folder), counts, ranked, case_sensitive, patterns))
    return report.save_counters(name).result


def ranked_links_job(spark: SparkSession, folder: str) -> DataFrame:
    """``(pos, link, cnt)``: lines per first link ranked by count ascending, ties by link."""
    return _ranked(spark, folder, "ranked_links", True, [])


def ranked_links_folded_job(spark: SparkSession, folder: str) -> DataFrame:
    """Link ranking with lines lower-cased and the link skip patterns deleted."""
    return _ranked(spark, folder, "ranked_links_folded", False, FOLDED_LINK_SETS)


def link_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(link, cnt)`` computed without writing anything."""
    return link_counts(split_lines(_pages(spark, folder), keep=(), with_line_no=False))


def latest_page_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(link, cnt)`` over the latest successful fetch of each url only."""
    pages = latest_links(_pages(spark, folder, "page_id", "url", "fetched_at", "html"))
    return pages.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("cnt"))


PAGE_LINK_CHANGES_SQL = r"""
WITH f AS (SELECT url, page_id, lag(page_id) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS previous
           FROM web_pages WHERE html IS NOT NULL),
l AS (SELECT DISTINCT page_id, link FROM (""" + _LINKS + r"""))
SELECT f.url, f.page_id, f.previous AS previous_page_id, l.link, 'added' AS change
FROM f JOIN l ON l.page_id = f.page_id ANTI JOIN l o ON o.page_id = f.previous AND o.link = l.link
WHERE f.previous IS NOT NULL
UNION ALL
SELECT f.url, f.page_id, f.previous, l.link, 'removed'
FROM f JOIN l ON l.page_id = f.previous ANTI JOIN l o ON o.page_id = f.page_id AND o.link = l.link
"""


def page_link_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """``(url, page_id, previous_page_id, link, change)``: links added or removed between fetches."""
    return link_changes(_pages(spark, folder, "page_id", "url", "fetched_at", "html"))


def link_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(link, pages, cnt)``: distinct urls and lines carrying each first link."""
    lines = split_lines(_pages(spark, folder, "url", "html"), keep=("url",), with_line_no=False)
    links = lines.select("url", first_link(F.col("line")).alias("link"))
    per_url = count_by(links, ["link", "url"], "link", cnt="n")
    return per_url.groupBy("link").agg(F.count(F.lit(1)).alias("pages"), F.sum("n").alias("cnt"))


def link_counts_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """``(site, link, cnt)``: lines per first link within each fetched site."""
    pages = _pages(spark, folder, "url", "html").select(site_of(F.col("url")).alias("site"), "html")
    return link_counts(split_lines(pages, keep=("site",), with_line_no=False), by=["site"])


def link_graph_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """``(url, rank, in_links, out_links)``: PageRank over the first-link graph.

    Uses the latest successful fetch of every url; links are resolved
    against the page url, and every linked url is a node, fetched or not.
    """
    pages = latest_links(_pages(spark, folder, "page_id", "url", "fetched_at", "html")).checkpoint()
    return pagerank(*link_graph(pages))
