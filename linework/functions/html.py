"""Lines of fetched HTML pages and the first link of a line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_BREAK = r"\r\n|\r|\n"
_FINAL_BREAK = r"(?:\r\n|\r|\n)\z"
HREF = 'href="'


def page_lines(html: Column) -> Column:
    """Array of the lines of ``html``; NULL html gives NULL (no lines).

    Lines end at CRLF, LF or CR; a terminator at the very end of the page
    does not start an extra empty line.
    """
    return F.split(F.regexp_replace(html, F.lit(_FINAL_BREAK), F.lit("")), LINE_BREAK)


def page_links(html: Column) -> Column:
    """First links of the page's lines, in line order; lines without a link give none."""
    return F.filter(F.transform(page_lines(html), first_link), lambda link: link.isNotNull())


def first_link(line: Column) -> Column:
    """The value of the first ``href="`` of a line, or NULL when there is none.

    The value runs to the next ``"``, the next ``href="`` or the end of the
    line.  A line whose first marker is followed only by further markers (or
    by nothing) has no link; ``href=""`` gives the empty link.  Single quotes
    and upper-case ``HREF`` do not match.
    """
    at = F.instr(line, HREF)
    rest = F.substr(line, at + len(HREF))
    has_link = (at > 0) & (F.replace(rest, F.lit(HREF), F.lit("")) != "")
    value = F.regexp_extract(rest, r'(?s)\A(.*?)(?:"|href="|\z)', 1)
    return F.when(has_link, value)
