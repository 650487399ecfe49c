"""Logged times and hours do not depend on the session time zone."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from linework.plans import weblogs


@pytest.fixture()
def los_angeles(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("query,sql", [
    (weblogs.hourly_path_hits, weblogs.HOURLY_PATH_HITS_SQL),
    (weblogs.late_log_lines, weblogs.LATE_LOG_LINES_SQL),
    (weblogs.parse_access_log, weblogs.PARSE_ACCESS_LOG_SQL),
])
def test_same_result_in_another_session_zone(los_angeles, sf001, query, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW access_log AS SELECT * FROM '{os.path.join(sf001, 'access_log.parquet')}'")
    got = Counter(tuple(r) for r in query(los_angeles, sf001).collect())
    assert got == Counter(tuple(r) for r in con.execute(sql).fetchall())
