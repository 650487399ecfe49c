"""Tokenising and counting plain text lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.functions.text import fold_case, scrub, token_count, tokens


def prepare_lines(df: DataFrame, line: str = "line", case_sensitive: bool = True,
                  patterns: Sequence[str] = ()) -> DataFrame:
    """Fold case (optional) and then delete skip-pattern matches from ``line``."""
    if case_sensitive and not patterns:
        return df
    return df.withColumn(line, scrub(fold_case(F.col(line), case_sensitive), patterns))


def tokenize(df: DataFrame, line: str = "line", keep: Sequence[str] = (),
             with_pos: bool = False) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, optional 1-based ``pos``, ``word``.

    Empty and blank lines give no rows.  The split is a generator inside the
    scan's stage; no shuffle.
    """
    cols = [F.col(c) for c in keep]
    if with_pos:
        exploded = df.select(*cols, F.posexplode(tokens(F.col(line))).alias("pos", "word"))
        return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("pos"), "word")
    return df.select(*cols, F.explode(tokens(F.col(line))).alias("word"))


def word_count(df: DataFrame, line: str = "line", case_sensitive: bool = True,
               patterns: Sequence[str] = (), by: Sequence[str] = ()) -> DataFrame:
    """``(by..., word, cnt)``: occurrences of each token.

    Partial counts are combined inside each map task before the shuffle, so
    a skewed word ("the") costs one row per task, not one per occurrence.
    """
    prepared = prepare_lines(df.select(*by, line), line, case_sensitive, patterns)
    words = tokenize(prepared, line, keep=by)
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def word_file_counts(df: DataFrame, line: str = "line", file: str = "file_name") -> DataFrame:
    """``(word, files, cnt)``: distinct files holding each word and its occurrences.

    Counts per (file, word) first, so the distinct-file count is a plain
    count over an already combined table.
    """
    per_file = word_count(df, line, by=[file])
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("cnt").alias("cnt"))


def line_token_totals(df: DataFrame, line: str = "line", by: str = "file_name") -> DataFrame:
    """``(by, lines, blank_lines, tokens)``: the input counters of a counting job."""
    n = token_count(F.col(line))
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(n == 0).alias("blank_lines"),
        F.sum(n).cast("bigint").alias("tokens"),
    )


def common_phrases(df: DataFrame, patterns: Sequence[str] = (), least_count: int = 5, least_score: float = 10.83) -> DataFrame:
    """``(first_word, second_word, cnt, score)``: neighbouring words that stand together more often than by chance.

    ``score`` is the log-likelihood ratio of the four cells into which all pairs of
    neighbours fall: with and without the first word, with and without the second.
    """
    lines = prepare_lines(df.select("line"), "line", False, patterns).select(tokens(F.col("line")).alias("words"))
    size = F.size("words")
    pairs = lines.where(size > 1).select(F.explode(F.arrays_zip(
        F.slice("words", F.lit(1), size - 1).alias("first_word"), F.slice("words", F.lit(2), size - 1).alias("second_word"))).alias("pair"))
    counts = pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("cnt")).select("pair.*", "cnt").checkpoint()
    total = counts.agg(F.sum("cnt")).first()[0] or 0
    firsts = counts.groupBy("first_word").agg(F.sum("cnt").alias("of_first"))
    seconds = counts.groupBy("second_word").agg(F.sum("cnt").alias("of_second"))
    rows = counts.where(F.col("cnt") >= least_count).join(firsts, "first_word").join(seconds, "second_word")
    both, first, second = (F.col(c).cast("double") for c in ("cnt", "of_first", "of_second"))
    n = F.lit(float(total))

    def part(observed: F.Column, row: F.Column, column: F.Column) -> F.Column:
        return F.when(observed > 0, observed * F.ln(observed * n / (row * column))).otherwise(0.0)

    score = 2 * (part(both, first, second) + part(first - both, first, n - second) + part(second - both, n - first, second)
                 + part(n - first - second + both, n - first, n - second))
    return (rows.where(both * n > first * second).select("first_word", "second_word", "cnt", score.alias("score"))
            .where(F.col("score") >= least_score))


def text_index(df: DataFrame, patterns: Sequence[str] = ()) -> DataFrame:
    """``(word, file_name, line_nos)``: the lines of each file that hold each case-folded word."""
    lines = prepare_lines(df.select("file_name", "line_no", "line"), "line", False, patterns)
    words = lines.select("file_name", "line_no", F.explode(F.array_distinct(tokens(F.col("line")))).alias("word"))
    return words.groupBy("word", "file_name").agg(F.sort_array(F.collect_set("line_no")).alias("line_nos"))


def file_keywords(df: DataFrame, patterns: Sequence[str] = (), count: int = 10) -> DataFrame:
    """``(file_name, pos, word, cnt, files, score)``: the words that best set each file apart.

    ``score`` is the word's count in the file times ln(all files / files with the
    word), rounded to six decimals; ties are in binary order of the words.
    """
    all_files = df.select("file_name").distinct().count()
    per_file = word_count(df, case_sensitive=False, patterns=patterns, by=["file_name"]).checkpoint()
    spread = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files")).where(F.col("files") < all_files)
    score = F.round(F.col("cnt") * F.ln(F.lit(float(all_files)) / F.col("files")), 6)
    best_first = Window.partitionBy("file_name").orderBy(F.col("score").desc(), "word")
    return (per_file.join(spread, "word").withColumn("score", score)
            .withColumn("pos", F.row_number().over(best_first)).where(F.col("pos") <= count)
            .select("file_name", "pos", "word", "cnt", "files", "score"))
