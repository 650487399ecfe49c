"""Edge cases of the line parsers, evaluated as Spark column expressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from linework.functions.html import first_link, page_lines
from linework.functions.tally import tally_count, tally_key
from linework.functions.text import tokens
from linework.functions.weblog import parse_request, request_path


def evaluate(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("x"))).collect()]


def test_tokens(spark):
    cases = [("a  b\tc", ["a", "b", "c"]), ("", []), (" A a, ", ["A", "a,"]),
             ("a\u000bb", ["a\u000bb"]), ("a\fb", ["a", "b"]), ("x y z\r", ["x y", "z"])]
    assert evaluate(spark, tokens, [c[0] for c in cases]) == [c[1] for c in cases]


def test_request_path(spark):
    cases = [("1 2 3 4 5 6 /a?x=1?y", "/a"), ("1 2 3 4 5 6 /a#top", "/a#top"),
             ("1  2 3 4 5 6 /a", "6"), ("1 2 3 4 5 6  8", ""), ("1 2 3 4 5 6 ?q", ""),
             ("1 2 3 4 5 6 ?", ""), ("1 2 3 4 5 6 ", None), ("", None),
             ("1\t2 3 4 5 6 /t\r", "/t"), ("1 2 3 4 5 6 /v \u000b ", "/v")]
    assert evaluate(spark, request_path, [c[0] for c in cases]) == [c[1] for c in cases]


def test_first_link(spark):
    cases = [('<a href="/a"><a href="/b">', "/a"), ('<p data-href="/d">', "/d"),
             ('<a href="">', ""), ('<a href="/open', "/open"), ('<a href="/x?href=">', "/x?"),
             ('<a href="a\tb">', "a\tb"), ('<A HREF="/a">', None), ('<a href="', None),
             ('<a href=""', ""), ('<a href="href="', None), ('x href="href="y"', ""),
             ("<a href='/q'>", None)]
    assert evaluate(spark, first_link, [c[0] for c in cases]) == [c[1] for c in cases]


def test_page_lines(spark):
    cases = [("a\r\nb\nc\rd", ["a", "b", "c", "d"]), ("a\n", ["a"]), ("a\n\n", ["a", ""]),
             ("", [""]), ("one", ["one"]), (None, None)]
    assert evaluate(spark, page_lines, [c[0] for c in cases]) == [c[1] for c in cases]


def _brute_prime(n: int) -> bool:
    if n < 2:
        return False
    d = 2
    while d * d <= n:
        if n % d == 0:
            return False
        d += 1
    return True


def test_tally_fields(spark):
    lines = ["a\t10", "b\t9\textra", "\t-1", "c 5", "d\t5\r", "e\t 3", "f\t", "g\t\t4", "h\t2147483648"]
    assert evaluate(spark, tally_count, lines) == [10, 9, -1, None, None, None, None, None, None]
    assert evaluate(spark, tally_key, lines)[:3] == ["a", "b", ""]


@pytest.mark.parametrize("line,ok", [
    ('1.2.3.4 - - [01/Oct/2026:00:00:01 +0000] "GET /a?q=1 HTTP/1.1" 200 5', True),
    ('1.2.3.4 - u [30/Sep/2026:19:05:03 -0500] "GET / HTTP/1.1" 200 - "-" "agent x"', True),
    ('1.2.3.4 - u [01/Oct/2026:01:10:27 +0530] "GET / HTTP/1.1" 200 7 \r', True),
    ('1.2.3.4  - u [01/Oct/2026:01:10:27 +0000] "GET / HTTP/1.1" 200 7', False),
    ('1.2.3.4 - u [01/Oct/2026:01:10:27 +0000] "GET / HTTP/1.1 "200 7', False),
    ('1.2.3.4 - u [01/Oct/2026:01:10:27 +0000] "-" 408 0', False),
    ('1.2.3.4 - u [01/Okt/2026:01:10:27 +0000] "GET / HTTP/1.1" 200 7', False),
    ("", False),
])
def test_parse_request_accepts_only_the_format(spark, line, ok):
    assert (evaluate(spark, parse_request, [line])[0] is not None) == ok


def test_parse_request_fields(spark):
    r = evaluate(spark, parse_request,
                 ['10.0.0.1 - bob [30/Sep/2026:19:05:03 -0530] "POST /x/y?z=1 HTTP/2.0" 404 - "ref" "ua"'])[0]
    assert r["host"] == "10.0.0.1" and r["method"] == "POST" and r["target"] == "/x/y?z=1"
    assert r["path"] == "/x/y" and r["protocol"] == "HTTP/2.0" and r["status"] == 404 and r["bytes"] is None
    assert str(r["logged_at"]) == "2026-10-01 00:35:03"


def test_case_folds_character_by_character(spark):
    from linework.functions.text import fold_case
    df = spark.createDataFrame([("ΟΔΟΣ İX",)], "line string")
    assert df.select(fold_case("line", case_sensitive=False)).first()[0] == "οδοσ ix"


def test_bytes_end_at_a_space_or_the_line(spark):
    from linework.operators.weblogs import parse_access_log
    head = 'h - - [01/Oct/2026:00:00:00 +0000] "GET /a HTTP/1.1" 200 12'
    df = spark.createDataFrame([(1, head), (2, head + ' "ref"'), (3, head + " \t"), (4, head + '\t "ref"')], "entry_id long, line string")
    assert sorted(r.entry_id for r in parse_access_log(df).collect()) == [1, 2, 3]


def test_dates_of_well_formed_lines_are_those_that_exist(spark):
    """The format's pattern accepts exactly the stamps that Spark's date parser reads."""
    from linework.functions.weblog import MONTHS, is_well_formed

    days = [f"{d:02}/{m}/{y:04}:00:00:00 +0000" for d in range(33) for m in [*MONTHS, "Foo"]
            for y in (0, 4, 100, 400, 1900, 1996, 2000, 2023, 2024, 2100)]
    times = [f"01/Oct/2026:{h:02}:{m:02}:{s:02} +0000" for h in range(26) for m in (0, 9, 59, 60) for s in (0, 59, 60)]
    zones = [f"01/Oct/2026:00:00:00 {sign}{h:02}{m:02}" for sign in "+-" for h in range(20) for m in (0, 30, 59, 60)]
    df = spark.createDataFrame([(s,) for s in [*days, *times, *zones]], "stamp string")
    head = F.concat(F.lit("h - - ["), "stamp", F.lit('] "GET / HTTP/1.1" 200 5'))
    parsed = F.try_to_timestamp("stamp", F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    wrong = df.where(is_well_formed(head) != parsed.isNotNull())
    assert [r.stamp for r in wrong.limit(20).collect()] == []
