"""Word-count jobs over lines of plain-text files.

The input table ``corpus_lines`` holds one row per line of a text file
(``line_id, file_name, line_no, line``).  A token is a maximal run of
characters other than space, tab, LF, CR and form feed, so vertical tab and
no-break space stay inside tokens; case, punctuation and Unicode form are
kept unless a job folds case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linework.operators.ordering import ranked_counts
from linework.operators.sketches import approx_distinct, frequent_items
from linework.operators.text import (common_phrases, file_keywords, line_token_totals, text_index, tokenize, word_count,
                                     word_file_counts)
from linework.plans.reports import JobReport
from linework.session import scratch_path
from linework.sources.patterns import load_pattern_sets
from linework.sources.tables import read_table
from linework.sources.textfiles import read_key_counts, write_key_values, write_text

# Skip-pattern sets deleted from lines by the scrubbed word count.
SCRUB_SETS = ["punctuation", "stop-words"]
# Skip-pattern sets deleted before words are indexed or compared between files.
INDEX_SETS = ["punctuation"]


def _lines(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines", list(columns) or ["line"])


def run_word_count(lines: DataFrame, output: str, line: str = "line") -> JobReport:
    """Count tokens and write ``word TAB cnt`` lines, ordered by word, to a new folder.

    Fails without writing when ``output`` already exists.  The input lines
    are counted on the way (an observation, no extra pass).  The result is
    the written folder read back.
    """
    observed = Observation("word_count_input")
    checked = lines.select(line).observe(observed, F.count(F.lit(1)).alias("lines"))
    counts = word_count(checked, line)
    write_key_values(counts, output, "word", "cnt", order_by=["word"])
    counters = {k: int(v) for k, v in observed.get.items()}
    spark = lines.sparkSession
    result = read_key_counts(spark, output, key="word", cnt="cnt")
    return JobReport(result, counters, outputs={"counts": output})


WORD_COUNT_SQL = r"""
SELECT word, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
GROUP BY word
"""


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts written as text to a fresh folder and read back: ``(word, cnt)``."""
    lines = _lines(spark, folder)
    return run_word_count(lines, scratch_path(spark, "word_count")).save_counters("word_count_job").result


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, cnt)`` computed without writing anything."""
    return word_count(_lines(spark, folder))


TOKENIZE_LINES_SQL = r"""
SELECT line_id, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS word
FROM (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM corpus_lines)
"""


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, pos, word)``: every token occurrence with its 1-based place in the line."""
    return tokenize(_lines(spark, folder, "line_id", "line"), keep=["line_id"], with_pos=True)


WORD_COUNT_FOLDED_SQL = r"""
SELECT word, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT unnest(regexp_extract_all(lower(line), '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
GROUP BY word
"""


def word_count_folded(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, cnt)`` with every line lower-cased first."""
    return word_count(_lines(spark, folder), case_sensitive=False)


def word_count_scrubbed(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, cnt)`` after folding case and deleting the punctuation and stop-word patterns."""
    patterns = load_pattern_sets(read_table(spark, folder, "skip_patterns"), SCRUB_SETS)
    return word_count(_lines(spark, folder), case_sensitive=False, patterns=patterns)


RANKED_WORDS_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY cnt, word) AS BIGINT) AS pos, word, cnt
FROM (SELECT word, CAST(count(*) AS BIGINT) AS cnt
      FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
      GROUP BY word)
"""


def run_ranked_words(lines: DataFrame, report: str) -> JobReport:
    """Rank word counts by frequency and write ``cnt TAB word`` lines in that order."""
    ranked = ranked_counts(word_count(lines), "word")
    write_text(ranked, report, F.concat_ws("\t", F.col("cnt").cast("string"), "word"),
               order_by=["pos"], presorted=True)
    return JobReport(ranked, outputs={"report": report})


def ranked_words(spark: SparkSession, folder: str) -> DataFrame:
    """``(pos, word, cnt)``: word counts ordered by cnt ascending, ties by word."""
    return run_ranked_words(_lines(spark, folder), scratch_path(spark, "ranked_words")).result


WORD_COUNT_PER_FILE_SQL = r"""
SELECT file_name, word, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT file_name, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
GROUP BY file_name, word
"""


def word_count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, word, cnt)``: occurrences of each word within each file."""
    return word_count(_lines(spark, folder, "file_name", "line"), by=["file_name"])


WORD_FILE_COUNTS_SQL = r"""
SELECT word, CAST(count(DISTINCT file_name) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT file_name, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
GROUP BY word
"""


def word_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, files, cnt)``: files holding each word and its total occurrences."""
    return word_file_counts(_lines(spark, folder, "file_name", "line"))


FILE_LINE_TOKEN_TOTALS_SQL = r"""
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE len(regexp_extract_all(line, '[^ \t\n\r\f]+')) = 0) AS BIGINT) AS blank_lines,
       CAST(sum(len(regexp_extract_all(line, '[^ \t\n\r\f]+'))) AS BIGINT) AS tokens
FROM corpus_lines GROUP BY file_name
"""


def file_line_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, lines, blank_lines, tokens)`` per text file."""
    return line_token_totals(_lines(spark, folder, "file_name", "line"))


EXPORT_WORD_COUNTS_SQL = r"""
SELECT word || chr(9) || CAST(count(*) AS VARCHAR) AS line
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
GROUP BY word
"""


def export_word_counts_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``word TAB cnt`` lines to a new folder and return the lines read back."""
    out = scratch_path(spark, "word_counts_text")
    counts = word_count(_lines(spark, folder))
    write_key_values(counts, out, "word", "cnt")
    return spark.read.text(out).withColumnRenamed("value", "line")


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row ``words``: HyperLogLog++ estimate of the vocabulary size (about 1 % error)."""
    return approx_distinct(tokenize(_lines(spark, folder)), "word", "words")


def approx_word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, cnt)`` for every word holding at least 0.1 % of all tokens."""
    return frequent_items(tokenize(_lines(spark, folder)), "word", min_fraction=0.001)


def text_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, file_name, line_nos)``: a search index, written as a table to a new folder and read back."""
    patterns = load_pattern_sets(read_table(spark, folder, "skip_patterns"), INDEX_SETS)
    path = scratch_path(spark, "text_index")
    text_index(_lines(spark, folder, "file_name", "line_no", "line"), patterns).write.parquet(path)
    return spark.read.parquet(path)


def file_keywords_job(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, pos, word, cnt, files, score)``: ten words that set each file apart from the others."""
    patterns = load_pattern_sets(read_table(spark, folder, "skip_patterns"), INDEX_SETS)
    return file_keywords(_lines(spark, folder, "file_name", "line"), patterns)


def common_phrases_job(spark: SparkSession, folder: str) -> DataFrame:
    """``(first_word, second_word, cnt, score)``: neighbouring words that belong together as a phrase."""
    patterns = load_pattern_sets(read_table(spark, folder, "skip_patterns"), INDEX_SETS)
    return common_phrases(_lines(spark, folder), patterns)
