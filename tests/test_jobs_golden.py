"""Small worked examples of every job, including the exact text written."""

from __future__ import annotations

import glob
import os

import pytest

from conftest import rows
from linework.plans.links import run_ranked_links
from linework.plans.tallies import run_sort_by_count
from linework.plans.weblogs import run_ranked_paths
from linework.plans.words import run_word_count


def lines_df(spark, lines, id_name="line_id"):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines)], f"{id_name} bigint, line string")


def read_text(path):
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_word_count(spark, tmp_dir):
    out = os.path.join(tmp_dir, "wc")
    report = run_word_count(lines_df(spark, ["the cat  the", "", "The\tcat,"]), out)
    assert read_text(out) == ["The\t1", "cat\t1", "cat,\t1", "the\t2"]
    assert rows(report.result) == [("The", 1), ("cat", 1), ("cat,", 1), ("the", 2)]
    assert report.counters == {"lines": 3}
    with pytest.raises(Exception):
        run_word_count(lines_df(spark, ["again"]), out)
    assert read_text(out) == ["The\t1", "cat\t1", "cat,\t1", "the\t2"]


def test_sort_by_count(spark, tmp_dir):
    out = os.path.join(tmp_dir, "sorted")
    tallies = lines_df(spark, ["a\t10", "c\t9", "b\t9\textra", "\t-1", "bad 3", "a\t10"])
    report = run_sort_by_count(tallies, out)
    assert read_text(out) == ["-1\t", "9\tb", "9\tc", "10\ta", "10\ta"]
    assert report.counters == {"lines": 6, "malformed": 1}
    assert rows(report.result) == [(1, -1, ""), (2, 9, "b"), (3, 9, "c"), (4, 10, "a"), (5, 10, "a")]
    # an earlier run's output is refused and stays
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run_sort_by_count(lines_df(spark, ["z\t1"]), out)
    assert read_text(out)[0] == "-1\t"


def log_line(target, method="GET"):
    return f'h - - [01/Oct/2026:00:00:00 +0000] "{method} {target} HTTP/1.1" 200 5'


def test_ranked_paths(spark, tmp_dir):
    log = lines_df(spark, [log_line("/a?x=1"), log_line("/a", "POST"), log_line("/A.html"), "short line"])
    report = run_ranked_paths(log, f"{tmp_dir}/counts", f"{tmp_dir}/report")
    assert read_text(f"{tmp_dir}/counts") == ["/A.html\t1", "/a\t2"]
    assert read_text(f"{tmp_dir}/report") == ["1\t/A.html", "2\t/a"]
    assert report.counters == {"lines": 4, "malformed": 1}
    assert rows(report.result) == [(1, "/A.html", 1), (2, "/a", 2)]


def test_ranked_paths_folded_with_patterns(spark, tmp_dir):
    log = lines_df(spark, [log_line("/a?x=1"), log_line("/A.HTML")])
    report = run_ranked_paths(log, f"{tmp_dir}/c", f"{tmp_dir}/r", case_sensitive=False,
                              patterns=[r"\.html"])
    assert read_text(f"{tmp_dir}/r") == ["2\t/a"]
    assert rows(report.result) == [(1, "/a", 2)]


def test_ranked_links(spark, tmp_dir):
    html = '<a href="/a"><a href="/b">\n<link href="/a">\r\n<a href="/c">\r<a href=\'/d\'>\nplain\n'
    pages = spark.createDataFrame([(1, html), (2, None)], "page_id bigint, html string")
    report = run_ranked_links(pages, f"{tmp_dir}/c", f"{tmp_dir}/r")
    assert read_text(f"{tmp_dir}/r") == ["1\t/c", "2\t/a"]
    assert report.counters == {"lines": 5, "lines_with_link": 3}


def test_sort_by_count_spreads_a_hot_line(spark, tmp_dir):
    lines = ["hot\t1"] * 3000 + ["a\t2", "b\t0"]
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # keep the range partitions of this small input apart
    try:
        report = run_sort_by_count(lines_df(spark, lines).repartition(4), f"{tmp_dir}/s")
    finally:
        spark.conf.set(key, before)
    assert read_text(f"{tmp_dir}/s") == ["0\tb"] + ["1\thot"] * 3000 + ["2\ta"]
    parts = [p for p in glob.glob(f"{tmp_dir}/s/part-*") if "1\thot" in open(p, encoding="utf-8").read()]
    assert len(parts) > 1
    assert report.counters == {"lines": 3002, "malformed": 0}
