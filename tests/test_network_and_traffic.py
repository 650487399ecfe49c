"""Friend cores and reach, path templates, size quantiles and phrases against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from linework.operators import circles, text
from linework.plans import words


@pytest.fixture(scope="module")
def edges(spark):
    """Made-up listings with a dense group, a chain, hubs and links in both directions."""
    rng = random.Random(3)
    pairs = {(f"d{a}", f"d{b}") for a in range(12) for b in range(a)} | {(f"c{i}", f"c{i + 1}") for i in range(8)}
    for i in range(150):
        pairs |= {(f"p{i}", rng.choice([f"p{rng.randrange(150)}", f"d{rng.randrange(12)}", "hub"])) for _ in range(rng.randint(0, 9))}
    pairs |= {(b, a) for a, b in list(pairs)[::5]}
    return sorted((a, b) for a, b in pairs if a != b)


def test_cores_equal_repeated_peeling(spark, edges):
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    left, core, k = {n: set(x) for n, x in near.items()}, {"alone": 0}, 0
    while left:
        k = max(k, min(map(len, left.values())))
        for name in [n for n, x in left.items() if len(x) <= k]:
            core[name] = k
            for other in left.pop(name):
                if other in left:
                    left[other].discard(name)
    names = spark.createDataFrame([(n,) for n in core], "name string")
    found = circles.cores(names, spark.createDataFrame(edges, "src string, dst string")).collect()
    assert {r.name: (r.links, r.core) for r in found} == {n: (len(near[n]), c) for n, c in core.items()}
    assert max(core.values()) >= 11


def test_kept_neighbour_values_take_in_changes():
    """One of three neighbours with at least 3 falls from 5 to 1, so a core of 3 becomes 2."""
    near = [[(5, 3), (2, 1), (5, -1), (1, 1)], []]
    batch = pa.RecordBatch.from_arrays(
        [pa.array([7, 8]), pa.array([3, 0], pa.int32()),
         pa.array([[{"value": v, "n": n} for v, n in x] for x in near], pa.list_(pa.struct([("value", pa.int32()), ("n", pa.int32())])))],
        ["src", "before", "near"])
    found, = circles._supported(iter([batch]))
    assert found["core"].to_pylist() == [2, 0]
    assert [[(c["value"], c["n"]) for c in x] for x in found["near"].to_pylist()] == [[(3, 2), (2, 1), (1, 1)], []]


def reach_by_hand(edges: list[tuple], people: set, steps: int = 3) -> dict:
    listed, out = defaultdict(set), {}
    for a, b in edges:
        listed[a].add(b)
    for person in people:
        seen = {person}
        for _ in range(steps):
            seen |= {b for a in seen for b in listed.get(a, ())}
        out[person] = len(seen) - 1
    return out


def check_reach(found: dict, expected: dict) -> None:
    assert found.keys() == expected.keys()
    assert all(abs(found[p] - r) <= 0.5 * r + 1 for p, r in expected.items())
    assert sum(abs(found[p] - r) <= 0.1 * r for p, r in expected.items()) >= 0.99 * len(expected)


def templates_by_hand(paths: dict[str, int]) -> dict:
    total, done = sum(paths.values()), {p: [] for p in paths}
    for depth in range(max(p.count("/") + 1 for p in paths)):
        sizes = Counter()
        for path, n in paths.items():
            parts = path.split("/")
            if depth < len(parts):
                sizes["/".join([*done[path], parts[depth]])] += n
        for path in paths:
            parts = path.split("/")
            if depth < len(parts):
                frequent = 100 * sizes["/".join([*done[path], parts[depth]])] >= total
                done[path].append(parts[depth] if frequent else "*")
    out = defaultdict(lambda: [0, 0])
    for path, n in paths.items():
        out["/".join(done[path])][0] += n
        out["/".join(done[path])][1] += 1
    return {t: tuple(x) for t, x in out.items()}


def test_phrases_equal_a_plain_count(spark, sf001):
    rng = random.Random(2)
    lines = [" ".join(rng.choice(["New York", "of the", "a", "b", "york", "New", "the"]) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame([(line,) for line in [*lines, "", "one"]], "line string")
    found = {(r.first_word, r.second_word): (r.cnt, r.score) for r in text.common_phrases(df).collect()}
    pairs = Counter(p for line in lines for p in zip(line.lower().split(), line.lower().split()[1:]))
    n, first, second = sum(pairs.values()), Counter(), Counter()
    for (a, b), k in pairs.items():
        first[a] += k
        second[b] += k
    expected = {}
    for (a, b), k in pairs.items():
        cells = [(k, first[a], second[b]), (first[a] - k, first[a], n - second[b]), (second[b] - k, n - first[a], second[b]),
                 (n - first[a] - second[b] + k, n - first[a], n - second[b])]
        score = 2 * sum(o * math.log(o * n / (row * column)) for o, row, column in cells if o)
        if k >= 5 and k * n > first[a] * second[b] and score >= 10.83:
            expected[a, b] = (k, pytest.approx(score))
    assert found == expected and ("new", "york") in found and ("of", "the") in found
    assert text.common_phrases(df.limit(0)).count() == 0
    assert words.common_phrases_job(spark, sf001).where("cnt < 5 OR score < 10.83").count() == 0
