"""Input counters of every job: rows read and rows its parser sets aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.adjacency import has_list
from linework.functions.html import first_link, page_lines
from linework.functions.numbers import strict_int
from linework.functions.tally import tally_count
from linework.functions.text import token_count
from linework.functions.weblog import is_well_formed, request_head, request_path
from linework.plans import friends, links, primes, tallies, weblogs
from linework.sources.tables import read_table


def _counters_sql() -> str:
    """DuckDB SQL stating the counters, built from the other jobs' result SQL."""
    path = weblogs._PATH_EXPR
    strict = (r"regexp_full_match(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '"
              + weblogs._STRICT + "')")
    return r"""
SELECT 'access_log' AS input, 'request path' AS rule, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE """ + path + r""" IS NULL) AS BIGINT) AS set_aside FROM access_log
UNION ALL
SELECT 'access_log', 'strict format', count(*), count(*) FILTER (WHERE NOT """ + strict + r""") FROM access_log
UNION ALL
SELECT 'web_pages', 'first link', (SELECT count(*) FROM (""" + links._PAGE_LINES + r""")),
       (SELECT count(*) FROM (""" + links._PAGE_LINES + r""")) - (SELECT count(*) FROM (""" + links._LINKS + r"""))
UNION ALL
SELECT 'corpus_lines', 'tokens', count(*), count(*) FILTER (WHERE len(regexp_extract_all(line, '[^ \t\n\r\f]+')) = 0)
FROM corpus_lines
UNION ALL
SELECT 'friend_lists', 'list part', count(*), count(*) - (SELECT count(*) FROM (""" + friends.PARSE_FRIEND_LISTS_SQL + r"""))
FROM friend_lists
UNION ALL
SELECT 'integer_lines', 'strict integer', count(*), (SELECT count(*) FROM (""" + primes.QUARANTINE_INTEGER_LINES_SQL + r"""))
FROM integer_lines
UNION ALL
SELECT 'tally_lines', 'count field', count(*), (SELECT count(*) FROM (""" + tallies.QUARANTINE_TALLY_LINES_SQL + r"""))
FROM tally_lines
"""


def _counters(df: DataFrame, name: str, unit: str, bad) -> DataFrame:
    return df.agg(
        F.lit(name).alias("input"), F.lit(unit).alias("rule"),
        F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("set_aside"))


INPUT_LINE_COUNTERS_SQL = _counters_sql()


def input_line_counters(spark: SparkSession, folder: str) -> DataFrame:
    """``(input, rule, rows, set_aside)``: per input and parsing rule, rows read and rows left out.

    One row each for: access-log lines without a request path, access-log
    lines that are not strictly well-formed, page lines without a link,
    blank text lines, friend lines without a list, integer lines that are
    not strict integers, and tally lines without a valid count.  Each is a
    single aggregate over one table, so the report costs one scan per table.
    """
    log = read_table(spark, folder, "access_log", ["line"])
    pages = read_table(spark, folder, "web_pages", ["html"])
    lines = pages.select(F.explode(page_lines(F.col("html"))).alias("line"))
    parts = [
        _counters(log, "access_log", "request path", request_path(F.col("line")).isNull()),
        _counters(log, "access_log", "strict format", ~is_well_formed(request_head(F.col("line")))),
        _counters(lines, "web_pages", "first link", first_link(F.col("line")).isNull()),
        _counters(read_table(spark, folder, "corpus_lines", ["line"]), "corpus_lines", "tokens",
                  token_count(F.col("line")) == 0),
        _counters(read_table(spark, folder, "friend_lists", ["line"]), "friend_lists", "list part",
                  ~has_list(F.col("line"))),
        _counters(read_table(spark, folder, "integer_lines", ["line"]), "integer_lines", "strict integer",
                  strict_int(F.col("line")).isNull()),
        _counters(read_table(spark, folder, "tally_lines", ["line"]), "tally_lines", "count field",
                  tally_count(F.col("line")).isNull()),
    ]
    return reduce(DataFrame.unionByName, parts)
