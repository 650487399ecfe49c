"""Line parsers against plain-Python versions on generated lines with awkward characters."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from linework.functions.html import first_link
from linework.functions.text import tokens
from linework.functions.weblog import request_path

# Pieces that exercise every rule: all separators, characters that are not
# separators (vertical tab, no-break space), markers and quotes.
PIECES = [" ", "  ", "\t", "\n", "\r", "\f", "\x0b", " ", "a", "B", "é", "Ж", "?", "#", "/",
          '"', "'", "href=\"", "HREF=\"", "->", "+", "-", "7", "0", "2147483648", "x"]
lines = st.lists(st.lists(st.sampled_from(PIECES), max_size=14).map("".join), min_size=1, max_size=60)

WS = "[ \t\n\x0b\f\r]"


def py_tokens(s):
    return re.findall(r"[^ \t\n\r\f]+", s)


def py_path(s):
    fields = re.split(WS, re.sub(WS + r"+\Z", "", s))
    return fields[6].split("?", 1)[0] if len(fields) >= 7 else None


def py_link(s):
    at = s.find('href="')
    if at < 0:
        return None
    rest = s[at + 6:]
    if rest.replace('href="', "") == "":
        return None
    return re.match(r'(?s)(.*?)(?:"|href="|\Z)', rest).group(1)


def py_friends(s):
    at = s.find("->")
    if at < 0 or s[at + 2:].replace("->", "") == "":
        return None
    text = re.sub(WS + r"+\Z", "", s[at + 2:].split("->", 1)[0])
    return (s[:at], re.split(WS, text) if text else [])


def py_tally(s):
    parts = s.split("\t")
    while parts and parts[-1] == "":
        parts.pop()
    if len(parts) < 2 or not re.fullmatch(r"[+-]?[0-9]+", parts[1]):
        return None
    v = int(parts[1])
    return (parts[0], v) if -2**31 <= v < 2**31 else None


def evaluate(spark, values, *exprs):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    return [tuple(r)[1:] for r in df.select("i", *[e(F.col("x")) for e in exprs]).orderBy("i").collect()]


@settings(max_examples=8, deadline=None)
@given(lines)
def test_parsers_agree_with_python(spark, values):
    got = evaluate(spark, values, tokens, request_path, first_link)
    assert got == [(py_tokens(v), py_path(v), py_link(v)) for v in values]
