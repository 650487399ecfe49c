"""Periodic runs, licences and whitening against plain versions.  All texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from linework.llm import licenses, periods, queries, whitening
from linework.llm.words import VISIBLE, portions, split_words


def test_words_of_many_texts_equal_a_split_of_each():
    rng = random.Random(3)
    texts = [None if rng.random() < 0.1 else "".join(rng.choices(["ab", "é", " ", "\n\t", "\x85", "\v"], k=rng.randint(0, 9)))
             for _ in range(300)]
    column = pa.array([t and t.encode() for t in texts], pa.binary())[7:]
    for part in [column, column[:0], *portions(column, 40)]:
        words, expected = split_words(part), [(t.as_py() or b"").split() for t in part]
        assert words.gather().to_pylist() == [w for own in expected for w in own]
        assert words.counts().tolist() == [len(own) for own in expected]
    words = split_words(column)
    assert words.without(np.zeros(len(words.begins), dtype=bool)).to_pylist() == [t or "" for t in texts[7:]]
    left = words.without(np.ones(len(words.begins), dtype=bool)).to_pylist()
    assert left == [(t or "")[:len(t or "") - len((t or "").lstrip(" \n\t\v"))] for t in texts[7:]]
    assert VISIBLE.sum() == 250


def runs_by_hand(words: list) -> list[tuple]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                own = words[start:i + period]
                smaller = any(own[d:] == own[:-d] for d in range(1, period))
                if i > start and len(own) >= max(6, 4 * period) and not smaller:
                    found.append((start, len(own), period))
                start = i + 1
    return sorted(found)


def repetitive_texts(rng: random.Random, count: int) -> list[str]:
    texts = []
    for _ in range(count):
        words = []
        for _ in range(rng.randint(0, 5)):
            block = [f"w{rng.randint(0, rng.choice([1, 2, 5, 30]))}" for _ in range(rng.randint(1, 12))]
            words += (block * rng.randint(1, 7))[:rng.randint(1, 90)]
        texts.append(" ".join(words))
    return texts


def test_runs_equal_a_test_of_every_period(monkeypatch):
    monkeypatch.setattr(periods, "SEARCHED_BYTES", 700)
    texts = repetitive_texts(random.Random(1), 400)
    for part in portions(pa.array([t.encode() for t in texts]), 700):
        words = split_words(part)
        own = [t.as_py().split() for t in part]
        expected = [(int(first) + s, n, q) for first, w in zip(words.first, own) for s, n, q in runs_by_hand(w)]
        assert [tuple(r) for r in periods.find_runs(words.codes(), words.first).tolist()] == expected


def test_repetitions_are_cut_and_white_space_stays(spark):
    rows = [(1, "a\n b  c " + "x y\n" * 4 + "end\n", "r"), (2, None, "r"), (3, "", "r"), (None, "q " * 7, "r"), (1, "a", "r"),
            (4, "same " * 5, "r")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.text) for r in periods.find_repeats(df).collect()]
    assert found == [(1, [(3, 8, 2)], "a\n b  c x y\nend\n"), (2, [], ""), (3, [], ""), (None, [(0, 7, 1)], "q "),
                     (1, [], "a"), (4, [], "same " * 5)]
    report = queries.run_report(df).collect()
    assert [r.n_runs for r in report] == [1, 0, 0, 1, 0, 0]
    assert tuple(report[0])[2:6] == (3, 8, 2, 4000) and tuple(report[1])[2:6] == (None,) * 4
    assert periods.find_repeats(df.limit(0)).count() == 0


def test_licenses_equal_a_search_over_all_blocks(spark):
    rng = random.Random(4)
    notices, filler = list(licenses.NOTICES), [f"word{i}" for i in range(60)] + ["the", "of", "License", "software", "to"]
    rows = [(1, None), (2, ""), (3, "Released under the MIT-License."), (None, "CC BY-NC 4.0, cc by nc"), (4, "under the mit\x85license"),
            (5, "under the MIT"), (6, "license")]
    for i in range(150):
        words = rng.choices(filler, k=rng.randint(0, 120))
        notice = [w for w in rng.choice(notices).split() if rng.random() > rng.choice([0, 0.1, 0.3])]
        words[len(words) // 2:0] = notice
        rows.append((10 + i, rng.choice([" ", "\n", ", "]).join(words)))
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, notices string").repartition(3)
    found = {r.doc_id: r for r in licenses.find_licenses(df).collect()}
    assert len(found) == len(rows)
    matches = 0
    for doc, text in rows:
        words, expected = licenses.license_words(text or ""), []
        for notice, label in licenses.NOTICES.items():
            wanted, step = set(licenses.license_words(notice)), len(licenses.license_words(notice))
            for start in range(0, len(words), step):
                block = words[start:start + 2 * step]
                share = len(wanted & set(block)) / len(wanted)
                if share >= 0.8:
                    expected.append((label, start, len(block), share))
        places = sorted((i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                        if words[i:i + len(phrase.split())] == phrase.split())
        assert found[doc].n_words == len(words)
        assert [(p.first_word, p.label) for p in found[doc].phrases] == places
        assert sorted(tuple(n) for n in found[doc].notices) == sorted(expected)
        matches += len(expected)
    assert matches > 80
    assert len(found[None].phrases) == 2 and len(found[3].phrases) == 1 and not found[4].phrases
    assert licenses.find_licenses(df.limit(0)).count() == 0


@pytest.mark.parametrize("case", range(12))
def test_singular_values_equal_a_full_decomposition(case):
    rng = np.random.default_rng(case)
    rows, size = rng.integers(2, 60), rng.integers(1, 12)
    x = rng.normal(size=(rows, size)) * rng.integers(0, 3, size)
    if case % 3 == 0:  # all directions alike
        x = np.vstack([np.eye(size), -np.eye(size)])
    x -= x.mean(axis=0)
    wanted = int(rng.integers(1, size + 1))
    if x.any():
        values, directions = whitening.bidiagonalise(lambda v: x.T @ (x @ v), size, (x ** 2).sum(), wanted)
        expected = np.linalg.svd(x, compute_uv=False)[:wanted]
        shared = min(len(values), len(expected))
        assert np.allclose(values[:shared], expected[:shared], atol=1e-7) and (expected[shared:] < 1e-7).all()
        assert np.allclose(np.linalg.norm(x @ directions.T, axis=0), values, atol=1e-7)


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(5)
    x = 1000 + rng.normal(size=(300, 8)) @ rng.normal(size=(8, 8))
    x[:, 7] = 2 * x[:, 6]  # varies with another one only
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] * 8]
    rows = [(i, v.tolist()) for i, v in enumerate([*x, *x[:40]])] + [(1000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(df, 8)
    assert model.count == 300 and len(model.deviations) == 7 and model.explained.sum() == pytest.approx(1)
    found = df.select("vec_id", whitening.whiten(df.embedding, model).alias("w")).toPandas().set_index("vec_id").w
    own = np.array(found[:300].tolist())
    assert np.allclose(own.mean(axis=0), 0, atol=1e-9) and np.allclose(own.T @ own / 300, np.eye(7), atol=1e-9)
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(model.deviations ** 2, values[:7])
    assert found[300:340].tolist() == found[:40].tolist() and found[340:].isna().all()
    assert whitening.identity_error(df, model) < 1e-9
    assert whitening.fit_whitening(df.limit(0)) is None


def test_whitening_report_of_whole_numbers(spark):
    rows = [(1, [10, 0, 7]), (2, [12, 0, 7]), (3, [12, 0, 7]), (None, [17, 0, 7]), (5, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    found = queries.whitening_report(df).collect()
    assert [(r.vec_id, r.component, r.n, r.deviation) for r in found] == [(1, 1, 3, 81), (2, 1, 3, 9), (3, 1, 3, 9), (None, 1, 3, 144)]
    assert all(r.explained == pytest.approx(1) for r in found)
    assert queries.whitening_report(df.limit(0)).count() == 0
    assert queries.whitening_report(df.limit(1)).count() == 0  # nothing varies
