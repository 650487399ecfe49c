"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all that the one before kept.
``run`` writes every stage's result below ``spark.checkpoint.dir`` and reads it again,
so a lost executor costs at most one stage.  All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm import decontamination, packing, quality, simhash, substrings
from linework.llm.queries import ratings, tokenizer_path
from linework.session import scratch_path
from linework.sources.tables import read_table


def _read_in_portions(spark: SparkSession) -> None:
    """Texts can be long, so Python workers get 8 MB of them at once, not Spark's usual 64."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def _apart(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, others)``, so that no other column can clash with those that an operator adds."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others"))


def _together(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that ``_apart`` put away, in their order."""
    return docs.select(*[F.col(c) if c in ("doc_id", "text") else F.col("others").getField(c).alias(c) for c in columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are probably of low quality or toxic."""
    _read_in_portions(spark)
    good = quality.select_documents(_apart(docs), ratings(read_table(spark, folder, "labels")))
    return _together(good, docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    _read_in_portions(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=3).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents with nothing else go."""
    _read_in_portions(spark)
    cut = substrings.remove_repeated_passages(_apart(docs))
    changed = F.col("cut.n_removed") > 0
    kept = cut.where(~changed | (F.col("cut.n_removed") < F.col("cut.n_words")))
    text = F.when(changed, F.col("cut.text")).otherwise(F.col("text"))
    length = F.when(changed, F.length("text").cast("long")).otherwise(F.col("others.n_chars"))
    return _together(kept.withColumn("text", text).withColumn("others", F.col("others").withField("n_chars", length)),
                     docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    _read_in_portions(spark)
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    _read_in_portions(spark)
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("simhash near-dedup", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
