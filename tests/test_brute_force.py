"""Queries without result SQL, checked against plain-Python versions over the same rows."""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow.parquet as pq

from linework.plans import links, patterns, weblogs, words


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def pattern_list(folder, sets):
    rows = [r for r in table(folder, "skip_patterns") if r["set_name"] in sets]
    first = {}
    for r in sorted(rows, key=lambda r: r["pattern_id"]):
        first.setdefault(r["pattern"], r["pattern_id"])
    return [p for p, _ in sorted(first.items(), key=lambda kv: kv[1])]


def scrub(line, pats):
    for p in pats:
        line = re.sub(p, "", line)
    return line


WS = "[ \t\n\x0b\f\r]"


def path_of(line):
    fields = re.split(WS, re.sub(WS + r"+\Z", "", line))
    if len(fields) < 7:
        return None
    return fields[6].split("?", 1)[0]


def ranked(counts):
    order = sorted(counts.items(), key=lambda kv: (kv[1], kv[0].encode("utf-8")))
    return [(i + 1, k, v) for i, (k, v) in enumerate(order)]


def test_ranked_paths_folded(spark, sf001):
    pats = pattern_list(sf001, ["static-assets", "tracking"])
    counts = Counter()
    for r in table(sf001, "access_log"):
        p = path_of(scrub(r["line"].lower(), pats))
        if p is not None:
            counts[p] += 1
    got = [tuple(r) for r in weblogs.ranked_paths_folded_job(spark, sf001).orderBy("pos").collect()]
    assert got == ranked(counts)


def test_ranked_paths_without_bots(spark, sf001):
    pats = pattern_list(sf001, ["bots"])
    counts = Counter()
    for r in table(sf001, "access_log"):
        p = path_of(scrub(r["line"], pats))
        if p is not None:
            counts[p] += 1
    got = [tuple(r) for r in weblogs.ranked_paths_without_bots(spark, sf001).orderBy("pos").collect()]
    assert got == ranked(counts)


def first_link(line):
    at = line.find('href="')
    if at < 0:
        return None
    rest = line[at + 6:]
    if rest.replace('href="', "") == "":
        return None
    return re.match(r'(?s)(.*?)(?:"|href="|\Z)', rest).group(1)


def page_lines(html):
    return re.split(r"\r\n|\r|\n", re.sub(r"(?:\r\n|\r|\n)\Z", "", html))


def test_ranked_links_folded(spark, sf001):
    pats = pattern_list(sf001, ["links"])
    counts = Counter()
    for r in table(sf001, "web_pages"):
        if r["html"] is None:
            continue
        for line in page_lines(r["html"]):
            link = first_link(scrub(line.lower(), pats))
            if link is not None:
                counts[link] += 1
    got = [tuple(r) for r in links.ranked_links_folded_job(spark, sf001).orderBy("pos").collect()]
    assert got == ranked(counts)


def test_word_count_scrubbed(spark, sf001):
    pats = pattern_list(sf001, ["punctuation", "stop-words"])
    counts = Counter()
    for r in table(sf001, "corpus_lines"):
        counts.update(re.findall(r"[^ \t\n\r\f]+", scrub(r["line"].lower(), pats)))
    got = {r.word: r.cnt for r in words.word_count_scrubbed(spark, sf001).collect()}
    assert got == dict(counts)
    assert not any(c in w for w in got for c in ",.;:!?\"')")


def test_resolve_skip_patterns(spark, sf001):
    got = {r.pattern: (r.first_id, tuple(r.sets), r.valid)
           for r in patterns.resolve_skip_patterns(spark, sf001).collect()}
    rows = table(sf001, "skip_patterns")
    assert set(got) == {r["pattern"] for r in rows}
    for p, (first_id, sets, _) in got.items():
        assert first_id == min(r["pattern_id"] for r in rows if r["pattern"] == p)
        assert list(sets) == sorted({r["set_name"] for r in rows if r["pattern"] == p})
    assert got["[unclosed"][2] is False
    assert got[""][2] is True
    assert got[r"\Qhref=\"\E"][2] is True
