"""``key TAB count`` lines written by earlier counting runs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linework.functions.numbers import strict_int


def tally_key(line: Column) -> Column:
    """The text before the first tab, exactly as written (may be empty)."""
    return F.substring_index(line, "\t", 1)


def tally_count(line: Column) -> Column:
    """The second tab field as a strict 32-bit integer, widened to BIGINT; NULL if invalid."""
    field = F.get(F.split(line, "\t", 3), 1)
    return strict_int(field).cast("bigint")
