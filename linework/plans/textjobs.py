"""Path-to-path versions of the six text jobs, for inputs that are plain text files.

Each reads text files (a file, a folder or a glob) line by line and writes
text outputs, so existing text-file pipelines can switch over unchanged.
Skip patterns come from text files with one Java regex per line.

Outputs are new folders.  With ``replace`` a job can run again and again for the same outputs;
the last result is then in the folder that :func:`linework.sources.outputs.current_output` gives.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.plans.friends import run_common_friends
from linework.plans.links import run_ranked_links
from linework.plans.primes import run_prime_filter, run_prime_products
from linework.plans.reports import JobReport
from linework.plans.tallies import run_sort_by_count
from linework.plans.weblogs import run_ranked_paths
from linework.plans.words import run_word_count
from linework.sources.outputs import replace_outputs
from linework.sources.patterns import MAX_PATTERNS, InvalidPatternError, compiles
from linework.sources.textfiles import read_lines


def check_paths(inputs: Sequence[str], outputs: Sequence[str]) -> None:
    """Refuse an output that equals or lies inside an input, or another output.

    A job creates its outputs, so such a path would mix them with the data
    it is about to read.
    """
    def norm(p: str) -> str:
        return p.rstrip("/") + "/"

    for out in outputs:
        for src in list(inputs) + [o for o in outputs if o is not out]:
            if norm(out) == norm(src) or norm(src).startswith(norm(out)) or norm(out).startswith(norm(src)):
                raise ValueError(f"output {out!r} overlaps {src!r}")


def _numbered(spark: SparkSession, path: str, id_column: str) -> DataFrame:
    return read_lines(spark, path).select(F.monotonically_increasing_id().alias(id_column), "line")


def patterns_from_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Distinct patterns of the given files, in file then line order, checked to compile."""
    if not paths:
        return []
    rows = spark.read.text(list(paths)).select(
        F.col("value").alias("pattern"), compiles(F.col("value")).alias("valid"))
    found = rows.limit(MAX_PATTERNS + 1).collect()
    if len(found) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} skip patterns in {list(paths)}")
    invalid = [r.pattern for r in found if not r.valid]
    if invalid:
        raise InvalidPatternError(f"skip patterns that do not compile: {invalid}")
    return list(dict.fromkeys(r.pattern for r in found))


def _write(spark: SparkSession, paths: Sequence[str], replace: bool, job: Callable[..., JobReport]) -> JobReport:
    """Run a job into new folders, or with ``replace`` into runs of which the last one counts."""
    return replace_outputs(spark, paths, job) if replace else job(*paths)


def word_count(spark: SparkSession, input_path: str, output: str) -> JobReport:
    """``word TAB cnt`` lines for every token of the input; fails if ``output`` exists."""
    check_paths([input_path], [output])
    return run_word_count(read_lines(spark, input_path), output)


def ranked_paths(spark: SparkSession, input_path: str, counts: str, report: str,
                 case_sensitive: bool = True, skip_files: Sequence[str] = (), replace: bool = False) -> JobReport:
    """Access-log lines to ``path TAB cnt`` counts, then the ``cnt TAB path`` report."""
    check_paths([input_path, *skip_files], [counts, report])
    patterns = patterns_from_files(spark, skip_files)
    return _write(spark, [counts, report], replace, lambda a, b: run_ranked_paths(
        read_lines(spark, input_path), a, b, case_sensitive, patterns))


def ranked_links(spark: SparkSession, input_path: str, counts: str, report: str,
                 case_sensitive: bool = True, skip_files: Sequence[str] = (), replace: bool = False) -> JobReport:
    """HTML lines to ``link TAB cnt`` counts, then the ``cnt TAB link`` report.

    Text files are already split into lines, so each line is one page here.
    """
    check_paths([input_path, *skip_files], [counts, report])
    pages = read_lines(spark, input_path).withColumnRenamed("line", "html")
    patterns = patterns_from_files(spark, skip_files)
    return _write(spark, [counts, report], replace, lambda a, b: run_ranked_links(pages, a, b, case_sensitive, patterns))


def common_friends(spark: SparkSession, input_path: str, output: str) -> JobReport:
    """``person->friends`` lines to ``a+b TAB names  | cnt`` lines; fails if ``output`` exists."""
    check_paths([input_path], [output])
    return run_common_friends(_numbered(spark, input_path, "list_id"), output)


def prime_products(spark: SparkSession, input_path: str, primes: str, products: str, compat: bool = False,
                   replace: bool = False) -> JobReport:
    """Integer lines to ``prime TAB n`` lines, then ``product TAB a | b`` lines.

    ``compat`` gives the results of a trial-division filter that lets negative numbers
    through and multiplies in 32 bits.
    """
    check_paths([input_path], [primes, products])
    return _write(spark, [primes, products], replace, lambda a, b: run_prime_products(
        _numbered(spark, input_path, "line_id"), a, b, compat=compat, negatives=compat))


def prime_filter(spark: SparkSession, input_path: str, primes: str, compat: bool = False, replace: bool = False) -> JobReport:
    """Integer lines to ``prime TAB n`` lines in one file; with ``compat`` negative numbers count as primes."""
    check_paths([input_path], [primes])
    return _write(spark, [primes], replace, lambda a: run_prime_filter(_numbered(spark, input_path, "line_id"), a, compat))


def sort_by_count(spark: SparkSession, input_path: str, output: str, replace: bool = False) -> JobReport:
    """``key TAB count`` lines to ``count TAB key`` lines, ascending by count."""
    check_paths([input_path], [output])
    return _write(spark, [output], replace, lambda a: run_sort_by_count(read_lines(spark, input_path), a))
