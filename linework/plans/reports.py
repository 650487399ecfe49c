"""What a job run leaves behind: output paths and its input counters."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.session import scratch_path

log = logging.getLogger("linework")


@dataclass
class JobReport:
    """Result of a job run: the final rows, counters and the folders written."""

    result: DataFrame
    counters: dict[str, int] = field(default_factory=dict)
    outputs: dict[str, str] = field(default_factory=dict)

    def save_counters(self, name: str) -> "JobReport":
        """Write the counters as one JSON row, to a new folder beside the first output."""
        spark = self.result.sparkSession
        beside = next(iter(self.outputs.values()), None) or scratch_path(spark, name)
        path = f"{beside}-counters"
        spark.range(1).select(*[F.lit(n).alias(k) for k, n in self.counters.items()]).coalesce(1).write.json(path)
        self.outputs["counters"] = path
        log.info("%s: counters %s, outputs %s", name, self.counters, self.outputs)
        return self
