"""Read the input tables of the jobs from a folder of parquet files.

Each table is one ``<name>.parquet`` file or folder below the given root.
Readers select only the columns a job needs, so the scan's ``ReadSchema``
holds just those and filters on them reach the parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linework.session import scratch_path

# The columns each input table carries, in their stored order.
TABLE_COLUMNS = {
    "access_log": ["entry_id", "log_file", "received_at", "line"],
    "web_pages": ["page_id", "url", "fetched_at", "html"],
    "corpus_lines": ["line_id", "file_name", "line_no", "line"],
    "friend_lists": ["list_id", "source_file", "line"],
    "integer_lines": ["line_id", "batch", "line"],
    "tally_lines": ["line_id", "source", "line"],
    "skip_patterns": ["pattern_id", "set_name", "pattern"],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``folder``, keeping only ``columns``."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def set_aside(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new quarantine table below the checkpoint folder and read it back."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
