"""Links resolved against their page, and PageRank against a plain power iteration."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linework.operators.linkgraph import link_graph, pagerank, resolve_link


def power_iteration(nodes, edges, damping=0.85, rounds=200):
    n = len(nodes)
    out = {v: [d for s, d in edges if s == v] for v in nodes}
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(rounds):
        dangling = sum(rank[v] for v in nodes if not out[v])
        new = {v: (1 - damping) / n + damping * dangling / n for v in nodes}
        for s, targets in out.items():
            for d in targets:
                new[d] += damping * rank[s] / len(targets)
        rank = new
    return rank


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c"), ("c", "e")]
    nodes = ["a", "b", "c", "d", "e", "alone"]
    urls = spark.createDataFrame([(v,) for v in nodes], "url string")
    ranked = pagerank(urls, spark.createDataFrame(edges, "src string, dst string"))
    got = {r.url: r for r in ranked.collect()}
    assert {v: r.rank for v, r in got.items()} == pytest.approx(power_iteration(nodes, edges), abs=1e-9)
    assert (got["c"].in_links, got["c"].out_links) == (3, 2) and (got["alone"].in_links, got["e"].out_links) == (0, 0)


def test_pagerank_of_nothing(spark):
    assert pagerank(spark.createDataFrame([], "url string"),
                    spark.createDataFrame([], "src string, dst string")).collect() == []


def resolved(spark, page, links):
    df = spark.createDataFrame([(page, link) for link in links], "url string, link string")
    return {r.link: r.to for r in df.select("link", resolve_link(F.col("url"), F.col("link")).alias("to")).collect()}


def test_examples_of_rfc_3986(spark):
    """The examples of section 5.4, without their fragments."""
    site = "http://a/b/c/"
    cases = {
        "g:h": "g:h", "g": site + "g", "./g": site + "g", "g/": site + "g/", "/g": "http://a/g", "//g": "http://g",
        "?y": site + "d;p?y", "g?y": site + "g?y", "#s": site + "d;p?q", "g#s": site + "g", "g?y#s": site + "g?y",
        ";x": site + ";x", "g;x": site + "g;x", "": site + "d;p?q", ".": site, "./": site, "..": "http://a/b/",
        "../": "http://a/b/", "../g": "http://a/b/g", "../..": "http://a/", "../../g": "http://a/g",
        "../../../g": "http://a/g", "/./g": "http://a/g", "/../g": "http://a/g", "g.": site + "g.", ".g": site + ".g",
        "..g": site + "..g", "./../g": "http://a/b/g", "./g/.": site + "g/", "g/./h": site + "g/h",
        "g/../h": site + "h", "g;x=1/../y": site + "y", "g?y/../x": site + "g?y/../x", "http:g": "http:g",
    }
    assert resolved(spark, site + "d;p?q", cases) == cases


def test_links_resolve_at_any_depth(spark):
    page = "https://s.example/a/b/c/d/e.html?x=1"
    cases = {"../../../../../../x.html": "https://s.example/x.html", "../../../x.html": "https://s.example/a/x.html",
             "/c/../x": "https://s.example/x", "..": "https://s.example/a/b/c/", "/a//b": "https://s.example/a//b",
             "mailto:me@s.example": "mailto:me@s.example"}
    assert resolved(spark, page, cases) == cases
    assert resolved(spark, "https://s.example", ["about"]) == {"about": "https://s.example/about"}


def test_graph_of_pages(spark):
    pages = spark.createDataFrame([("http://s/a#x", ["b", "b#y", "a", ""]), ("http://s/lone", [])],
                                  "url string, links array<string>")
    nodes, edges = link_graph(pages)
    assert sorted(r.url for r in nodes.collect()) == ["http://s/a", "http://s/b", "http://s/lone"]
    assert [tuple(r) for r in edges.collect()] == [("http://s/a", "http://s/b")]
