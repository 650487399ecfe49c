"""Session helpers: a tuned SparkSession and a shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for: ANSI mode (overflow and bad casts raise
# instead of producing silent nulls), adaptive execution (coalesces small
# shuffle partitions and splits skewed join partitions at run time) and UTC
# for every timestamp that is rendered or truncated.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "linework",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables, streaming checkpoints and exported files
    below it, so it must be a path every executor can reach (HDFS, S3, ...).
    """
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            try:
                spark.sparkContext.setCheckpointDir(root)
            except Exception:  # the server side applies the setting itself
                pass
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs "
            "that checkpoint or export")
    return root.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """The folder for the outputs of a job, the same in every run: below ``spark.checkpoint.dir`` as it is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/outputs/{name}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
