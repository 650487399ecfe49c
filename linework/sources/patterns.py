"""Named skip-pattern sets: regular expressions deleted from lines before parsing.

The pattern table is configuration, not data: one row per pattern of a named
set, a few dozen rows that do not grow with the inputs.  Jobs resolve the sets
they use into a short ordered list that becomes literals of the query plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on the patterns a job may pull into its plan.
MAX_PATTERNS = 10_000


def compiles(pattern: F.Column) -> F.Column:
    """True when ``pattern`` compiles as a Java regular expression (checked in the JVM)."""
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern).isNotNull()


def resolve_skip_patterns(patterns: DataFrame) -> DataFrame:
    """``(pattern, first_id, sets, valid)``: one row per distinct pattern text."""
    grouped = patterns.groupBy("pattern").agg(
        F.min("pattern_id").alias("first_id"),
        F.array_sort(F.collect_set("set_name")).alias("sets"),
    )
    return grouped.select("pattern", "first_id", "sets", compiles(F.col("pattern")).alias("valid"))


class InvalidPatternError(ValueError):
    """A chosen pattern set holds an expression that does not compile."""


def load_pattern_sets(patterns: DataFrame, sets: Sequence[str]) -> list[str]:
    """The distinct patterns of ``sets`` in ascending pattern-id order.

    Raises :class:`InvalidPatternError` before any job starts when one of
    them does not compile, and ``ValueError`` for an unknown set name.
    """
    chosen = patterns.where(F.col("set_name").isin(list(sets)))
    resolved = chosen.groupBy("pattern").agg(
        F.min("pattern_id").alias("first_id"),
        F.collect_set("set_name").alias("sets"))
    rows = (resolved.select("pattern", "first_id", "sets", compiles(F.col("pattern")).alias("valid"))
            .orderBy("first_id").limit(MAX_PATTERNS + 1).collect())
    if len(rows) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} skip patterns in sets {list(sets)}")
    present = {s for r in rows for s in r["sets"]}
    missing = [s for s in sets if s not in present]
    if missing:
        raise ValueError(f"unknown skip-pattern sets: {missing}")
    invalid = [r["pattern"] for r in rows if not r["valid"]]
    if invalid:
        raise InvalidPatternError(f"skip patterns that do not compile in {list(sets)}: {invalid}")
    return [r["pattern"] for r in rows]
