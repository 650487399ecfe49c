"""Request-path counting over access-log lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.functions.weblog import (
    client_host,
    epoch_ntz,
    is_well_formed,
    referring_site,
    log_fields,
    request_fields,
    request_head,
    request_path,
)
from linework.operators.counting import count_by
from linework.operators.text import prepare_lines


def with_request_path(df: DataFrame, line: str = "line", case_sensitive: bool = True,
                      patterns: Sequence[str] = ()) -> DataFrame:
    """Add ``path`` (NULL when the line has fewer than seven fields).

    The line is first lower-cased (when ``case_sensitive`` is false) and then
    scrubbed of every skip-pattern match, in the given order.
    """
    prepared = prepare_lines(df, line, case_sensitive, patterns)
    return prepared.withColumn("path", request_path(F.col(line)))


def path_hits(df: DataFrame, line: str = "line", case_sensitive: bool = True,
              patterns: Sequence[str] = (), by: Sequence[str] = ()) -> DataFrame:
    """``(by..., path, cnt)``: hits per request path over well-formed lines."""
    paths = with_request_path(df.select(*by, line), line, case_sensitive, patterns)
    return count_by(paths, [*by, "path"], "path")


def malformed_log_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Rows whose request path cannot be taken (fewer than seven fields)."""
    return df.where(request_path(F.col(line)).isNull())


def hits_per_host(df: DataFrame, line: str = "line") -> DataFrame:
    """``(host, cnt)`` over lines with at least seven fields."""
    hosts = df.select(client_host(F.col(line)).alias("host"))
    return count_by(hosts, ["host"], "host")


def distinct_hosts_per_path(df: DataFrame, line: str = "line", approximate: bool = False,
                            lg_size: int = 14) -> DataFrame:
    """``(path, hosts[, cnt])``: distinct client hosts (exact or HyperLogLog++) per path."""
    fields = df.select(log_fields(F.col(line)).alias("f"))
    rows = fields.select(
        F.substring_index(F.get("f", 6), "?", 1).alias("path"),
        F.when(F.size("f") >= 7, F.get("f", 0)).alias("host"))
    if approximate:
        est = count_by(rows, ["path"], "path", cnt="_hits",
                       extra=[F.hll_sketch_estimate(F.hll_sketch_agg("host", lg_size)).alias("hosts")])
        return est.select("path", "hosts")
    # Distinct (path, host) pairs first, with their hits: a hot path is
    # reduced to one row per host inside each map task before the shuffle.
    pairs = count_by(rows, ["path", "host"], "path", cnt="hits")
    return pairs.groupBy("path").agg(
        F.count(F.lit(1)).alias("hosts"), F.sum("hits").alias("cnt"))


def parse_access_log(df: DataFrame, line: str = "line", keep: Sequence[str] = ("entry_id",)) -> DataFrame:
    """Typed request records of the well-formed lines.

    The format is tested once per row, on the first ten fields only, in a
    filter; the fields of the rows that pass are then cut by their position.
    A line whose stamp names no existing time (31/Feb, hour 25) is not
    well-formed, so ``logged_at`` is never NULL.
    """
    text = df.select(*keep, request_head(F.col(line)).alias("_text"))
    matching = text.where(is_well_formed(F.col("_text")))
    return matching.select(*keep, *request_fields(F.col("_text")))


def not_well_formed(df: DataFrame, line: str = "line") -> DataFrame:
    """Rows that the strict log-format reading rejects."""
    return df.where(~is_well_formed(request_head(F.col(line))))


def unique_requests(df: DataFrame) -> DataFrame:
    """Typed records of the well-formed lines, with repeated deliveries of an entry counted once."""
    return parse_access_log(df).select("entry_id", "host", "logged_at", "path", "status", "bytes").dropDuplicates(
        ["entry_id"])


def unique_requests_with_site(df: DataFrame) -> DataFrame:
    """``(entry_id, host, logged_at, site)``: as :func:`unique_requests`, with the site that a request came from."""
    sites = df.select("entry_id", "line", referring_site(F.col("line")).alias("site"))
    return parse_access_log(sites, keep=("entry_id", "site")).select("entry_id", "host", "logged_at", "site").dropDuplicates(
        ["entry_id"])


def visit_slots(requests: DataFrame, *kept: str, silence_minutes: int = 30) -> DataFrame:
    """``(host, slot, first, last, requests, previous, visit)``: half-hour slots of each host, numbered by visit.

    A visit ends when the host stays silent for more than ``silence_minutes``.
    Requests in one slot of that length belong together, so slots are summed up
    first, in a combinable aggregate, and only slots are put in order: a busy host
    costs one row per slot, however many requests it sent.  ``first`` and ``last`` are
    requests with the ``kept`` columns; ``previous`` is the request before ``first`` if it is of the same visit.
    """
    silence_us = silence_minutes * 60_000_000
    request = F.struct("logged_at", "entry_id", *kept)
    slots = requests.groupBy("host", slot_of(F.col("logged_at"), silence_minutes).alias("slot")).agg(
        F.min(request).alias("first"), F.max(request).alias("last"), F.count(F.lit(1)).alias("requests"))
    in_order = Window.partitionBy("host").orderBy("slot")
    before = slots.withColumn("before", F.lag("last").over(in_order))
    gap_us = F.timestamp_diff("MICROSECOND", F.col("before.logged_at"), F.col("first.logged_at"))
    numbered = before.withColumn("previous", F.when(gap_us <= silence_us, F.col("before")))
    return numbered.withColumn("visit", F.sum(F.col("previous").isNull().cast("int")).over(in_order)).drop("before")


def slot_of(logged_at: F.Column, minutes: int = 30) -> F.Column:
    """The number of a time's slot, slots being ``minutes`` long."""
    return F.floor(F.timestamp_diff("MICROSECOND", epoch_ntz(), logged_at) / (minutes * 60_000_000))


def host_visits(requests: DataFrame, silence_minutes: int = 30) -> DataFrame:
    """``(host, started_at, ended_at, requests, first_path, last_path)`` for every visit of a host; see :func:`visit_slots`."""
    return (visit_slots(requests, "path", silence_minutes=silence_minutes).groupBy("host", "visit")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"))
            .select("host", F.col("first.logged_at").alias("started_at"), F.col("last.logged_at").alias("ended_at"),
                    "requests", F.col("first.path").alias("first_path"), F.col("last.path").alias("last_path")))


def visit_steps(requests: DataFrame) -> DataFrame:
    """``(from_path, to_path, visits)``: visits with a request for one path right after one for another.

    Steps within a slot come from a window over that slot alone, and steps between slots
    from the ordered slots, so no task sorts all requests of a busy host.
    """
    slots = visit_slots(requests, "path").checkpoint()
    within = requests.withColumn("slot", slot_of(F.col("logged_at")))
    in_order = Window.partitionBy("host", "slot").orderBy("logged_at", "entry_id")
    steps = (within.select("host", "slot", F.lag("path").over(in_order).alias("from_path"), F.col("path").alias("to_path"))
             .where(F.col("from_path").isNotNull()).distinct())
    between = slots.where(F.col("previous").isNotNull()).select(
        "host", "visit", F.col("previous.path").alias("from_path"), F.col("first.path").alias("to_path"))
    of_visits = steps.join(slots.select("host", "slot", "visit"), ["host", "slot"]).drop("slot").unionByName(between)
    return of_visits.distinct().groupBy("from_path", "to_path").agg(F.count(F.lit(1)).alias("visits"))


def visit_sources(requests: DataFrame) -> DataFrame:
    """``(site, visits, requests)``: visits by the ``site`` that their first request came from."""
    visits = visit_slots(requests, "site").groupBy("host", "visit").agg(
        F.min("first").alias("first"), F.sum("requests").alias("requests"))
    return visits.groupBy(F.col("first.site").alias("site")).agg(
        F.count(F.lit(1)).alias("visits"), F.sum("requests").alias("requests"))


def host_peaks(requests: DataFrame, seconds: int = 60, block: int = 3600) -> DataFrame:
    """``(host, requests, peak, peak_at)``: the most requests that a host sent within ``seconds``, and when first.

    Requests are counted by second first.  Seconds are put in order within blocks of time,
    and those that windows of the block before reach into are looked at there too, so
    a host that never stops is spread over many tasks.
    """
    second = F.floor(F.timestamp_diff("MICROSECOND", epoch_ntz(), F.col("logged_at")) / 1_000_000)
    counts = requests.groupBy("host", second.alias("second")).agg(F.count(F.lit(1)).alias("n"))
    own = F.floor(F.col("second") / block)
    early = F.floor((F.col("second") - (seconds - 1)) / block)
    placed = counts.select("*", own.alias("own"), F.explode(F.array_distinct(F.array(own, early))).alias("block"))
    ahead = Window.partitionBy("host", "block").orderBy("second").rangeBetween(0, seconds - 1)
    sums = placed.withColumn("held", F.sum("n").over(ahead)).where(F.col("block") == F.col("own"))
    best = F.max(F.struct("held", (-F.col("second")).alias("earliest"))).alias("best")
    return sums.groupBy("host").agg(F.sum("n").alias("requests"), best).select(
        "host", "requests", F.col("best.held").alias("peak"),
        F.timestamp_add("SECOND", -F.col("best.earliest"), epoch_ntz()).alias("peak_at"))


def path_templates(paths: DataFrame, least_share: float = 0.01) -> DataFrame:
    """``(template, requests, paths)`` for ``(path, n)``: paths with their rare parts replaced by ``*``.

    A part stays if at least ``least_share`` of all requests have the same template up to
    there and then this part.  At most 1 / ``least_share`` parts can stay at a depth, so
    these few are kept in the plan; the search ends at the depth that too few requests reach.
    """
    paths = paths.select("path", "n", F.split("path", "/").alias("parts")).checkpoint()
    least = (paths.agg(F.sum("n")).first()[0] or 0) * least_share * (1 - 1e-12)
    kept: list[str] = []

    def template(parts: F.Column) -> F.Column:
        known = F.array(*[F.lit(t) for t in kept]).cast("array<string>")

        def add(done: F.Column, part: F.Column) -> F.Column:
            longer = F.concat(done, F.lit("/"), part)
            return F.when(F.array_contains(known, longer), longer).otherwise(F.concat(done, F.lit("/*")))

        return F.aggregate(parts, F.lit(""), add)

    depth = 1
    while least:
        deep = paths.where(F.size("parts") >= depth)
        if (deep.agg(F.sum("n")).first()[0] or 0) < least:
            break
        longer = F.concat(template(F.slice("parts", 1, depth - 1)) if depth > 1 else F.lit(""), F.lit("/"), F.get("parts", F.lit(depth - 1)))
        frequent = deep.groupBy(longer.alias("longer")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        kept += [row["longer"] for row in frequent.collect()]
        depth += 1
    return paths.groupBy(F.substring(template(F.col("parts")), 2, 1 << 30).alias("template")).agg(
        F.sum("n").alias("requests"), F.count(F.lit(1)).alias("paths"))


def size_summaries(requests: DataFrame, accuracy: int = 2000) -> DataFrame:
    """``(day, path, sizes)``: a mergeable quantile sketch of response sizes for every UTC day and path."""
    return requests.where(F.col("bytes").isNotNull()).groupBy(F.col("logged_at").cast("date").alias("day"), "path").agg(
        F.kll_sketch_agg_bigint("bytes", accuracy).alias("sizes"))


def size_quantiles(summaries: DataFrame, accuracy: int = 2000) -> DataFrame:
    """``(path, responses, p50, p90, p99)`` over all days of the summaries given."""
    merged = summaries.groupBy("path").agg(F.kll_merge_agg_bigint("sizes", accuracy).alias("sizes"))
    return merged.select("path", F.kll_sketch_get_n_bigint("sizes").alias("responses"), *[
        F.kll_sketch_get_quantile_bigint("sizes", F.lit(q)).alias(f"p{round(100 * q)}") for q in (0.5, 0.9, 0.99)])


def daily_traffic(requests: DataFrame) -> DataFrame:
    """``(day, requests, hosts, errors, bytes, top_path, top_path_requests)`` for every UTC day.

    Requests are counted by host and by path in one pass (grouping sets), both
    combined inside the map tasks; the days are summed up from those counts.
    """
    rows = requests.select(F.col("logged_at").cast("date").alias("day"), "host", "path",
                           (F.col("status") >= 400).alias("failed"), F.coalesce("bytes", F.lit(0)).alias("sent"))
    counts = rows.groupingSets([["day", "host"], ["day", "path"]], "day", "host", "path").agg(
        F.grouping("path").alias("of_host"), F.count(F.lit(1)).alias("n"),
        F.count_if("failed").alias("errors"), F.sum("sent").alias("bytes"))
    of_host = F.col("of_host") == 1

    def total(column: str) -> F.Column:
        return F.sum(F.when(of_host, F.col(column)))

    busiest = F.min(F.when(~of_host, F.struct((-F.col("n")).alias("n"), "path")))
    return counts.groupBy("day").agg(
        total("n").alias("requests"), F.count_if(of_host).alias("hosts"), total("errors").alias("errors"),
        total("bytes").alias("bytes"), busiest.alias("top")).select(
        "day", "requests", "hosts", "errors", "bytes", F.col("top.path").alias("top_path"),
        (-F.col("top.n")).alias("top_path_requests"))
