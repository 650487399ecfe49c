"""The queries and the pipeline over a small folder of tables.  All texts are made up for the tests."""

import hashlib
import random
import zlib

import pytest

import corpus_pipeline
from linework.llm import queries


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Tables with odd rows and with columns named like those that operators add."""
    rng, path = random.Random(7), str(tmp_path_factory.mktemp("tables"))
    words = [f"word{i}" for i in range(3000)]
    passage, item = rng.choices(words, k=40), rng.choices(words, k=30)
    docs = [(i, " ".join(rng.choices(words, k=80)) + ("\nawful" * 3 if i % 4 == 0 else "")) for i in range(160)]
    docs += [(200, docs[1][1]), (201, " ".join([*passage, *rng.choices(words, k=50)])),
             (202, " ".join([*rng.choices(words, k=50), *passage])), (203, " ".join([*rng.choices(words, k=20), *item])),
             (204, None), (205, ""), (206, " \n ")]
    rows = [(i, text, "en", "web", len(text or ""), "q", 1, "o") for i, text in docs]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long, quality string, cut int, others string"),
        "labels": ([(i, 0 if i % 4 == 0 else 1, 0) for i in range(160)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, " ".join(item)), (2, None)], "item_id long, text string"),
        "pages": ([(1, "http://example.org/en/1", "<p>a"), (2, None, None)], "page_id long, url string, html string"),
        "embeddings": ([(1, [1.0, 0.0], 3), (2, [1.0, 0.01], 3), (3, None, 3)], "vec_id long, embedding array<float>, label int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{path}/empty/{name}.parquet")
    return path


def documents(spark, folder: str) -> dict:
    return {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_digest_of_what_is_left_of_documents(spark, folder):
    found = {r.doc_id: r for r in queries.repeated_passages(spark, folder).collect()}
    docs = documents(spark, folder)
    assert found.keys() == docs.keys()
    changed = {i: r.n_removed for i, r in found.items() if r.n_removed}
    assert changed == {200: 80, 202: 40}
    for i, r in found.items():
        words = (docs[i].text or "").split()
        assert r.n_words == len(words)
        if i not in changed:
            assert r.kept_sha256 == hashlib.sha256(" ".join(words).encode()).hexdigest()
    assert found[202].kept_sha256 == hashlib.sha256(" ".join(docs[202].text.split()[:50]).encode()).hexdigest()


def test_every_document_has_one_shard(spark, folder):
    docs, found = documents(spark, folder), queries.document_shards(spark, folder).collect()
    assert {r.doc_id for r in found} == docs.keys() and len(found) == len(docs)
    for r in found:
        text = (docs[r.doc_id].text or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        assert r.law == "bytes" and 0 <= r.shard < 40 and r.grown_shard is None


@pytest.mark.parametrize("query", [
    queries.extracted_pages, queries.benchmark_passages, queries.repeated_passages, queries.document_shards,
    queries.document_tokens, queries.similar_documents, queries.selected_documents, queries.packed_sequences,
    queries.similar_embeddings, queries.judged_urls, queries.licensed_documents])
def test_queries_give_the_same_columns_for_empty_tables(spark, folder, query):
    full, empty = query(spark, folder), query(spark, f"{folder}/empty")
    assert full.count() > 0 and empty.count() == 0
    assert full.dtypes == empty.dtypes


def test_pipeline_drops_and_cuts_what_its_stages_find(spark, folder):
    docs = documents(spark, folder)
    left = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, folder)
        assert left.columns == list(docs[1].asDict()), name
    left = {r.doc_id: r for r in left.collect()}
    assert not any(i % 4 == 0 for i in left if i < 160)  # of low quality
    assert {i for i in docs if i < 160 and i % 4} <= left.keys()
    assert 200 not in left and 203 not in left  # a copy, and one that holds a benchmark item
    assert left[202].text.split() == docs[202].text.split()[:50] and left[202].n_chars == len(left[202].text)
    assert all((r.quality, r.cut, r.others) == ("q", 1, "o") for r in left.values())
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == {i for i, r in left.items() if (r.text or "").strip()}
    assert corpus_pipeline.run(spark, f"{folder}/empty").count() == 0
