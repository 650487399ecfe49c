"""Jobs over ``key TAB count`` lines left by earlier counting runs.

The input table ``tally_lines`` holds one row per line
(``line_id, source, line``).  The key is the text before the first tab,
kept exactly; the count is the second tab field as a strict signed 32-bit
integer; further fields are ignored.  Other lines are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.tally import tally_count, tally_key
from linework.operators.ordering import rank_rows
from linework.plans.reports import JobReport
from linework.session import output_path, scratch_path
from linework.sources.outputs import replace_outputs
from linework.sources.tables import read_table, set_aside
from linework.sources.textfiles import write_text


def _tallies(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "tally_lines", list(columns) or ["line_id", "line"])


def parse_tallies(df: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``(keep..., key, cnt)`` for every valid line."""
    parsed = df.select(*keep, tally_key(F.col("line")).alias("key"),
                       tally_count(F.col("line")).alias("cnt"))
    return parsed.where(F.col("cnt").isNotNull())


_COUNT_FIELD = r"(string_split(line, chr(9)))[2]"

PARSE_TALLY_LINES_SQL = r"""
SELECT line_id, split_part(line, chr(9), 1) AS key, TRY_CAST(""" + _COUNT_FIELD + r""" AS BIGINT) AS cnt
FROM tally_lines
WHERE regexp_full_match(coalesce(""" + _COUNT_FIELD + r""", ''), '[+-]?[0-9]+')
  AND TRY_CAST(""" + _COUNT_FIELD + r""" AS BIGINT) BETWEEN -2147483648 AND 2147483647
"""


def parse_tally_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, key, cnt)`` for every valid line."""
    return parse_tallies(_tallies(spark, folder))


QUARANTINE_TALLY_LINES_SQL = r"""
SELECT line_id, source, line FROM tally_lines
WHERE line_id NOT IN (SELECT line_id FROM (""" + PARSE_TALLY_LINES_SQL + r"""))
"""


def quarantine_tally_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, source, line)`` for lines whose count cannot be read."""
    rows = _tallies(spark, folder, "line_id", "source", "line")
    return set_aside(rows.where(tally_count(F.col("line")).isNull()), "quarantine_tally_lines")


def run_sort_by_count(tallies: DataFrame, output: str,
                      row_id: str | None = "line_id") -> JobReport:
    """Write every valid line as ``cnt TAB key``, ordered by count, ties by key.

    Nothing is merged.  The order is total, so the part files in name order
    hold the report.  Identical ``(cnt, key)`` lines are finally ordered by
    ``row_id``: the range exchange can then cut even a run of identical
    lines holding a large share of the input into several partitions
    instead of sorting it in one task.  The input-line counter comes from a column-free scan
    and the malformed count from the difference to the ranked rows, since
    the range exchange of the sort reads its input twice (once to sample).
    """
    tie = F.col(row_id) if row_id and row_id in tallies.columns else F.monotonically_increasing_id()
    parsed = tallies.select(tally_key(F.col("line")).alias("key"),
                            tally_count(F.col("line")).alias("cnt"), tie.alias("_tie"))
    valid = parsed.where(F.col("cnt").isNotNull())
    order = [F.col("cnt").asc(), F.col("key").asc(), F.col("_tie").asc()]
    ranked = rank_rows(valid, order).select("pos", "cnt", "key")
    write_text(ranked, output, F.concat_ws("\t", F.col("cnt").cast("string"), "key"),
               order_by=["pos"], presorted=True)
    lines = tallies.count()
    counters = {"lines": lines, "malformed": lines - ranked.count()}
    return JobReport(ranked, counters, {"sorted": output})


SORT_BY_COUNT_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY cnt, key) AS BIGINT) AS pos, cnt, key
FROM (""" + PARSE_TALLY_LINES_SQL + ")"


def sort_by_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """``(pos, cnt, key)``: every valid line ordered by count ascending, ties by key."""
    report = replace_outputs(spark, [output_path(spark, "sort_by_count")],
                             lambda out: run_sort_by_count(_tallies(spark, folder), out))
    return report.save_counters("sort_by_count_job").result


def run_merge_tallies(tallies: DataFrame, output: str) -> JobReport:
    """One total per key over all runs, written as ``key TAB cnt`` lines in key order."""
    parsed = parse_tallies(tallies, keep=("source",))
    per_source = parsed.groupBy("key", "source").agg(F.sum("cnt").alias("cnt"))
    merged = per_source.groupBy("key").agg(
        F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("sources"))
    ranked = rank_rows(merged, [F.col("key").asc()]).select("pos", "key", "cnt", "sources")
    write_text(ranked, output, F.concat_ws("\t", "key", F.col("cnt").cast("string")),
               order_by=["pos"], presorted=True)
    counters = tallies.agg(F.count(F.lit(1)).alias("lines"),
                           F.count_if(tally_count(F.col("line")).isNull()).alias("malformed")).first()
    return JobReport(ranked, counters.asDict(), {"merged": output})


MERGE_TALLY_COUNTS_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY key) AS BIGINT) AS pos, key, CAST(sum(cnt) AS BIGINT) AS cnt,
       CAST(count(DISTINCT source) AS BIGINT) AS sources
FROM (SELECT t.source, p.key, p.cnt FROM (""" + PARSE_TALLY_LINES_SQL + r""") p JOIN tally_lines t USING (line_id))
GROUP BY key
"""


def merge_tally_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(pos, key, cnt, sources)``: merged totals per key, in key order."""
    rows = _tallies(spark, folder, "source", "line")
    report = run_merge_tallies(rows, scratch_path(spark, "merged_tallies"))
    return report.save_counters("merge_tally_counts").result
