"""Access-log jobs: path hit counts, their ranked report and log-quality checks.

The input table ``access_log`` holds one row per collected line
(``entry_id, log_file, received_at, line``); a row may be an exact copy of
another (same ``entry_id``) or a replay of an earlier line under a new id.

Two readings of a line are used:

* the *field* reading of the counting jobs -- trailing whitespace dropped,
  split at every single whitespace character, the request path being the
  seventh field cut before its first ``?``; fewer than seven fields make
  the line malformed;
* the *strict* reading of :func:`linework.functions.weblog.parse_request`
  for jobs that need the time, method or status.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linework.functions.weblog import hour_start, request_path
from linework.operators.counting import count_by
from linework.operators.ordering import rank_rows, ranked_counts
from linework.operators.sketches import approx_distinct, frequent_items
from linework.operators.text import prepare_lines
from linework.operators.weblogs import (
    daily_traffic,
    distinct_hosts_per_path as hosts_per_path,
    hits_per_host as host_hits,
    host_visits,
    malformed_log_lines,
    not_well_formed,
    parse_access_log as parse_log,
    path_hits,
    unique_requests,
)
from linework.plans.reports import JobReport
from linework.session import output_path
from linework.sources.outputs import replace_outputs
from linework.sources.patterns import load_pattern_sets
from linework.sources.tables import read_table, set_aside
from linework.sources.textfiles import read_key_counts, write_key_values, write_text

# Skip-pattern sets of the case-folded ranking and of the bot-free ranking.
FOLDED_SETS = ["static-assets", "tracking"]
BOT_SETS = ["bots"]


def _log(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "access_log", list(columns) or ["line"])


def run_ranked_paths(log: DataFrame, counts_out: str, report_out: str,
                     case_sensitive: bool = True, patterns: Sequence[str] = ()) -> JobReport:
    """Two-stage path ranking, as a pipeline of two file-to-file jobs.

    Stage one counts hits per path and writes ``path TAB cnt`` lines ordered
    by path, counting all input lines and the malformed ones on the way
    (one pass, through an observation).  Stage two reads those counts back,
    ranks them by count ascending (ties by path) and writes the
    ``cnt TAB path`` report in that order.  An exception in stage one stops
    the pipeline before stage two starts.  Both outputs must be new folders.
    """
    prepared = prepare_lines(log.select("line"), "line", case_sensitive, patterns)
    observed = Observation("ranked_paths_input")
    paths = prepared.select(request_path(F.col("line")).alias("path")).observe(
        observed, F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("path").isNull()).alias("malformed"))
    counts = count_by(paths, ["path"], "path")
    write_key_values(counts, counts_out, "path", "cnt", order_by=["path"])
    counters = {k: int(v) for k, v in observed.get.items()}
    spark = log.sparkSession
    ranked = ranked_counts(read_key_counts(spark, counts_out, key="path"), "path")
    write_text(ranked, report_out, F.concat_ws("\t", F.col("cnt").cast("string"), "path"),
               order_by=["pos"], presorted=True)
    return JobReport(ranked, counters, {"counts": counts_out, "report": report_out})


_PATH_EXPR = r"""split_part(regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')[7], '?', 1)"""

PATH_HITS_SQL = r"""
SELECT path, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT """ + _PATH_EXPR + r""" AS path FROM access_log)
WHERE path IS NOT NULL GROUP BY path
"""

RANKED_PATHS_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY cnt, path) AS BIGINT) AS pos, path, cnt
FROM (""" + PATH_HITS_SQL + ")"


def _ranked(spark: SparkSession, folder: str, name: str, case_sensitive: bool,
            sets: Sequence[str]) -> DataFrame:
    patterns = load_pattern_sets(read_table(spark, folder, "skip_patterns"), sets) if sets else []
    out = output_path(spark, name)
    report = replace_outputs(spark, [f"{out}/counts", f"{out}/report"], lambda counts, ranked: run_ranked_paths(
        _log(spark, folder), counts, ranked, case_sensitive, patterns))
    return report.save_counters(name).result


def ranked_paths_job(spark: SparkSession, folder: str) -> DataFrame:
    """``(pos, path, cnt)``: hits per path ranked by count ascending, ties by path."""
    return _ranked(spark, folder, "ranked_paths", True, [])


def ranked_paths_folded_job(spark: SparkSession, folder: str) -> DataFrame:
    """Path ranking with case folding and the static-asset and tracking patterns deleted."""
    return _ranked(spark, folder, "ranked_paths_folded", False, FOLDED_SETS)


def ranked_paths_without_bots(spark: SparkSession, folder: str) -> DataFrame:
    """Path ranking after the crawler patterns have deleted bot traffic."""
    return _ranked(spark, folder, "ranked_paths_without_bots", True, BOT_SETS)


def path_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, cnt)`` computed without writing anything."""
    return path_hits(_log(spark, folder))


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed request records of every well-formed line, logged time in UTC; other lines go to a quarantine table."""
    set_aside(quarantine_access_log(spark, folder), "access_log_quarantine")
    return parse_log(_log(spark, folder, "entry_id", "line"))


def quarantine_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the strict reading rejects: ``(entry_id, log_file, line)``."""
    return not_well_formed(_log(spark, folder, "entry_id", "log_file", "line"))


QUARANTINE_LOG_LINES_SQL = r"""
SELECT entry_id, log_file, line FROM access_log
WHERE """ + _PATH_EXPR + r""" IS NULL
"""


def quarantine_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose request path cannot be taken: ``(entry_id, log_file, line)``."""
    return set_aside(malformed_log_lines(_log(spark, folder, "entry_id", "log_file", "line")), "quarantine_log_lines")


PATH_HITS_PER_LOG_FILE_SQL = r"""
SELECT log_file, path, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT log_file, """ + _PATH_EXPR + r""" AS path FROM access_log)
WHERE path IS NOT NULL GROUP BY log_file, path
"""


def path_hits_per_log_file(spark: SparkSession, folder: str) -> DataFrame:
    """``(log_file, path, cnt)``: hits per path within each log file."""
    return path_hits(_log(spark, folder, "log_file", "line"), by=["log_file"])


PATH_HITS_UNIQUE_ENTRIES_SQL = r"""
SELECT path, CAST(count(DISTINCT entry_id) AS BIGINT) AS cnt
FROM (SELECT entry_id, """ + _PATH_EXPR + r""" AS path FROM access_log)
WHERE path IS NOT NULL GROUP BY path
"""


def path_hits_unique_entries(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, cnt)`` with repeated deliveries of one entry counted once."""
    log = _log(spark, folder, "entry_id", "line")
    paths = log.select("entry_id", request_path(F.col("line")).alias("path")).dropDuplicates(["entry_id"])
    return count_by(paths.select("path"), ["path"], "path")


HITS_PER_HOST_SQL = r"""
SELECT host, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT f[1] AS host, f[7] AS seventh
      FROM (SELECT regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') AS f
            FROM access_log))
WHERE seventh IS NOT NULL GROUP BY host
"""


def hits_per_host(spark: SparkSession, folder: str) -> DataFrame:
    """``(host, cnt)``: requests per client host."""
    return host_hits(_log(spark, folder))


DISTINCT_HOSTS_PER_PATH_SQL = r"""
SELECT split_part(seventh, '?', 1) AS path, CAST(count(DISTINCT host) AS BIGINT) AS hosts,
       CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT f[1] AS host, f[7] AS seventh
      FROM (SELECT regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') AS f
            FROM access_log))
WHERE seventh IS NOT NULL GROUP BY 1
"""


def distinct_hosts_per_path(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, hosts, cnt)``: distinct client hosts and hits per path."""
    return hosts_per_path(_log(spark, folder))


def approx_hosts_per_path(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, hosts)``: HyperLogLog++ estimate of distinct hosts per path."""
    return hosts_per_path(_log(spark, folder), approximate=True)


def approx_distinct_paths(spark: SparkSession, folder: str) -> DataFrame:
    """One row ``paths``: HyperLogLog++ estimate of the number of distinct paths."""
    paths = _log(spark, folder).select(request_path(F.col("line")).alias("path"))
    # HyperLogLog++ skips NULL paths (malformed lines) by itself.
    return approx_distinct(paths, "path", "paths")


def approx_heavy_paths(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, cnt)`` for every path taking at least 1 % of all hits."""
    paths = _log(spark, folder).select(request_path(F.col("line")).alias("path"))
    return frequent_items(paths, "path", min_fraction=0.01)


_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_STRICT = (r"(?s)^([^ \t\n\x0B\f\r]+) ([^ \t\n\x0B\f\r]+) ([^ \t\n\x0B\f\r]+) "
           r"\[([0-9]{2})/(" + _MONTHS + r")/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-])([0-9]{2})([0-9]{2})\] "
           r"\"([^ ]+) ([^ ]+) ([^ ]+)\" ([0-9]{3}) ([0-9]+|-)( .*)?$")

def strict_sql(keep: str) -> str:
    """DuckDB SELECT of the typed records of well-formed lines, plus ``keep`` columns."""
    return r"""
WITH t AS (SELECT """ + keep + r""", regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS s FROM access_log),
g AS (SELECT """ + keep + r""", regexp_extract(s, '""" + _STRICT + r"""',
        ['host','ident','usr','dd','mon','yyyy','hh','mi','ss','sign','oh','om','method','target','protocol','status','bytes']) AS m
      FROM t WHERE regexp_full_match(s, '""" + _STRICT + r"""'))
SELECT """ + keep + r""", m.host AS host,
       CAST(try_strptime(concat_ws(' ', m.dd, m.mon, m.yyyy, m.hh, m.mi, m.ss), '%d %b %Y %H %M %S')
        - (CASE WHEN m.sign = '-' THEN -1 ELSE 1 END) * (CAST(m.oh AS INTEGER) * INTERVAL 1 HOUR + CAST(m.om AS INTEGER) * INTERVAL 1 MINUTE)
        AS TIMESTAMP) AS logged_at,
       m.method AS method, m.target AS target, split_part(m.target, '?', 1) AS path, m.protocol AS protocol,
       CAST(m.status AS INTEGER) AS status, TRY_CAST(CASE WHEN m.bytes <> '-' THEN m.bytes END AS BIGINT) AS bytes
FROM g WHERE logged_at IS NOT NULL
"""


PARSE_ACCESS_LOG_SQL = strict_sql("entry_id")

HOURLY_PATH_HITS_SQL = r"""
SELECT date_trunc('hour', logged_at) AS hour, path, CAST(count(*) AS BIGINT) AS cnt
FROM (""" + PARSE_ACCESS_LOG_SQL + r""") GROUP BY 1, 2
"""

PATH_HITS_BY_STATUS_SQL = r"""
SELECT path, status, CAST(count(*) AS BIGINT) AS cnt
FROM (""" + PARSE_ACCESS_LOG_SQL + r""") GROUP BY 1, 2
"""

LATE_LOG_LINES_SQL = r"""
SELECT entry_id, logged_at, received_at,
       CAST(floor(datediff('microsecond', logged_at, received_at) / 1000000) AS BIGINT) AS delay_seconds
FROM (""" + strict_sql("entry_id, received_at") + r""")
WHERE datediff('microsecond', logged_at, received_at) > 3600000000
"""


def hourly_path_hits(spark: SparkSession, folder: str) -> DataFrame:
    """``(hour, path, cnt)``: hits per path and UTC hour of the logged request time."""
    records = parse_log(_log(spark, folder, "line"), keep=())
    return (records.groupBy(hour_start(F.col("logged_at")).alias("hour"), "path")
            .agg(F.count(F.lit(1)).alias("cnt")))


def path_hits_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, status, cnt)`` over well-formed lines."""
    records = parse_log(_log(spark, folder, "line"), keep=())
    return records.groupBy("path", "status").agg(F.count(F.lit(1)).alias("cnt"))


DUPLICATE_LOG_LINES_SQL = r"""
SELECT line, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT entry_id) AS BIGINT) AS entries
FROM access_log GROUP BY line HAVING count(*) >= 2
"""


def duplicate_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(line, rows, entries)`` for line texts held by two or more rows.

    Counts per (line, entry_id) first, so the distinct-entry count is a plain
    count over an already combined table and a hot line costs one row per
    entry id rather than one per delivery.
    """
    log = _log(spark, folder, "entry_id", "line")
    per_entry = log.groupBy("line", "entry_id").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_entry.groupBy("line").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("entries"))
    return grouped.where(F.col("rows") >= 2)


def late_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(entry_id, logged_at, received_at, delay_seconds)`` for rows over an hour late."""
    log = _log(spark, folder, "entry_id", "received_at", "line")
    records = parse_log(log, keep=("entry_id", "received_at"))
    # A plain comparison selects the late rows; the exact delay is only
    # computed for the rows that pass.
    late = records.where(F.col("received_at") > F.col("logged_at") + F.expr("INTERVAL 1 HOUR"))
    delay_us = F.timestamp_diff("MICROSECOND", F.col("logged_at"), F.col("received_at"))
    return late.select("entry_id", "logged_at", "received_at",
                       F.floor(delay_us / 1_000_000).cast("bigint").alias("delay_seconds"))


UNIQUE_REQUESTS_SQL = "SELECT DISTINCT ON (entry_id) * FROM (" + PARSE_ACCESS_LOG_SQL + ")"

HOST_VISITS_SQL = r"""
WITH r AS (""" + UNIQUE_REQUESTS_SQL + r"""),
s AS (SELECT *, logged_at - lag(logged_at) OVER (PARTITION BY host ORDER BY logged_at, entry_id) AS gap FROM r),
v AS (SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > INTERVAL 30 MINUTE)
                OVER (PARTITION BY host ORDER BY logged_at, entry_id) AS visit FROM s)
SELECT host, min(logged_at) AS started_at, max(logged_at) AS ended_at, CAST(count(*) AS BIGINT) AS requests,
       arg_min(path, (logged_at, entry_id)) AS first_path, arg_max(path, (logged_at, entry_id)) AS last_path
FROM v GROUP BY host, visit
"""


def host_visits_job(spark: SparkSession, folder: str) -> DataFrame:
    """``(host, started_at, ended_at, requests, first_path, last_path)``: visits split by 30 silent minutes.

    Lines that are not well-formed go to a quarantine table.
    """
    set_aside(quarantine_access_log(spark, folder), "host_visits_quarantine")
    return host_visits(unique_requests(_log(spark, folder, "entry_id", "line")))


DAILY_TRAFFIC_SQL = r"""
WITH r AS (SELECT CAST(logged_at AS DATE) AS day, * FROM (""" + UNIQUE_REQUESTS_SQL + r""")),
p AS (SELECT day, path, count(*) AS n FROM r GROUP BY day, path QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, path) = 1)
SELECT day, CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT host) AS BIGINT) AS hosts,
       CAST(count(*) FILTER (WHERE status >= 400) AS BIGINT) AS errors, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
       any_value(p.path) AS top_path, CAST(any_value(p.n) AS BIGINT) AS top_path_requests
FROM r JOIN p USING (day) GROUP BY day
"""


def daily_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """``(day, requests, hosts, errors, bytes, top_path, top_path_requests)`` per UTC day."""
    return daily_traffic(unique_requests(_log(spark, folder, "entry_id", "line")))


PATH_HITS_REPORT_PER_FILE_SQL = r"""
SELECT log_file, CAST(row_number() OVER (PARTITION BY log_file ORDER BY cnt, path) AS BIGINT) AS pos, path, cnt
FROM (""" + PATH_HITS_PER_LOG_FILE_SQL + ")"


def run_path_hits_per_file(log: DataFrame, output: str) -> JobReport:
    """Rank paths by hits within every log file and write one ``cnt TAB path`` report for each.

    Reports lie in a folder per file, ``log_file=...``, below the new folder ``output``.  All
    files are ranked in one total order, so a file with very many paths spreads over
    many tasks; a file's places count from its first row in that order.
    """
    observed = Observation("path_hits_per_file_input")
    paths = log.select("log_file", request_path(F.col("line")).alias("path")).observe(
        observed, F.count(F.lit(1)).alias("lines"), F.count_if(F.col("path").isNull()).alias("malformed"))
    ranked = rank_rows(count_by(paths, ["log_file", "path"], "path"), ["log_file", "cnt", "path"])
    text = F.concat_ws("\t", F.col("cnt").cast("string"), "path").alias("value")
    ranked.sortWithinPartitions("log_file", "pos").select("log_file", text).write.partitionBy("log_file").text(output)
    first = ranked.groupBy("log_file").agg(F.min("pos").alias("first"))
    result = ranked.join(first, "log_file").select("log_file", (F.col("pos") - F.col("first") + 1).alias("pos"), "path", "cnt")
    return JobReport(result, {k: int(v) for k, v in observed.get.items()}, {"reports": output})


def path_hits_report_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """``(log_file, pos, path, cnt)``: paths by hits ascending within each log file, ties by path."""
    log = _log(spark, folder, "log_file", "line")
    report = replace_outputs(spark, [output_path(spark, "path_hits_per_file")], lambda out: run_path_hits_per_file(log, out))
    return report.save_counters("path_hits_report_per_file").result
