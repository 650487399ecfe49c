"""The operators applied to a folder of tables.

Every function takes the session and the folder and reads whole tables from it:
``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm import (decontamination, embeddings, html, licenses, packing, periods, quality, sharding, simhash,
                          substrings, tokens, urls, whitening)
from linework.sources.tables import read_table

URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ratings(labels: DataFrame) -> DataFrame:
    """``(doc_id, grade)``: one point for good quality and one for a text that isn't toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).cast("int").alias("grade"))


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every web page."""
    return html.extract_pages(read_table(spark, folder, "pages"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the place and the similarity."""
    return decontamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words an earlier document already holds, and a digest of the others, joined by single spaces."""
    cut = substrings.remove_repeated_passages(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return cut.select("doc_id", "cut.n_words", "cut.n_removed",
                      F.sha2(_single_spaces(F.col("cut.text")), 256).alias("kept_sha256"))


def _single_spaces(text: Column) -> Column:
    """The words of a text, joined by one space each."""
    return F.trim(F.regexp_replace(text, r"[ \t\n\r\f\x0B]+", " "))


def run_report(documents: DataFrame) -> DataFrame:
    """Per document, its periodic runs of words, the longest of them, and digests of all and of the text without repetitions.

    The longest run has the most words; of several, the first one, with the smallest period.
    """
    found = periods.find_repeats(documents).withColumn("longest", F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period")))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", *[
        run[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(_single_spaces(F.col("text")), 256).alias("collapsed_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard of 40 and a slot in it for every document, with nearly equal bytes in each shard."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    return tokens.token_counts(read_table(spark, folder, "documents"), tokenizer_path(), limit=512)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, distance=3)


def selected_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are probably of good quality and not toxic, with their expected grade."""
    chosen = quality.select_documents(read_table(spark, folder, "documents", ["doc_id", "text"]),
                                      ratings(read_table(spark, folder, "labels")))
    return chosen.select("doc_id", "quality.*")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of several lengths."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path())


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embeddings.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict for the address of every web page."""
    return urls.filter_urls(read_table(spark, folder, "pages"), URL_RULES)


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document mentions, and a score of how surely it does.

    ``base_labels`` come from phrases alone, and ``labels`` from notices too; the score is 1
    if a phrase was found, else the greatest share of a notice.
    """
    found = licenses.find_licenses(read_table(spark, folder, "documents", ["doc_id", "text"]))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    some = F.size("phrases") > 0
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"), F.array_max("phrases.first_word").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(some, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))


def whitening_report(vectors: DataFrame, components: int = 16) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` for vectors of whole numbers.

    One row for each usable vector and component.  ``n`` counts the different vectors, with
    sums S, and ``deviation`` is the exact sum over the dimensions of (n * x - S)^2.
    """
    vectors = vectors.where(whitening.usable(F.col("embedding")))
    model = whitening.fit_whitening(vectors, components)
    if model is None:
        model = whitening.Whitening(0, (np.zeros(1), np.zeros(1)), np.zeros((0, 1)), np.zeros(0), np.zeros(0))
    size = len(model.centre[0])
    total = vectors.select("embedding").distinct().agg(
        *[F.sum(F.col("embedding")[i]).cast("long").alias(f"s{i}") for i in range(size)]).first()
    sums = F.array(*[F.lit(x).cast("long") for x in total])
    squares = F.zip_with("embedding", sums, lambda x, s: (model.count * x - s) * (model.count * x - s))
    explained = F.array(*[F.lit(float(x)) for x in model.explained]).cast("array<double>")
    return vectors.select(
        "vec_id", F.aggregate(squares, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation"),
        F.posexplode(whitening.whiten(F.col("embedding"), model)).alias("i", "whitened"),
    ).select("vec_id", (F.col("i") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
             F.get(explained, F.col("i")).alias("explained"),
             F.lit(whitening.identity_error(vectors, model)).alias("identity_error"))
