"""The skip-pattern table, resolved into distinct, validated patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linework.sources.patterns import resolve_skip_patterns as resolve
from linework.sources.tables import read_table


def resolve_skip_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """``(pattern, first_id, sets, valid)``: one row per distinct pattern text."""
    return resolve(read_table(spark, folder, "skip_patterns"))
