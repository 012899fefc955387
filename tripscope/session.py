"""Session helpers: shared storage locations and a tuned session builder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.tripscope.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for lineage cuts and job outputs.

    It is the session's ``spark.checkpoint.dir``.  Jobs refuse to run without
    it rather than fall back to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where published tables go: ``spark.tripscope.output.dir``, else a folder
    inside the shared checkpoint folder."""
    path = spark.conf.get(OUTPUT_DIR_CONF, None)
    if path:
        return path.rstrip("/")
    return shared_dir(spark) + "/tripscope-output"


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def build_session(master: str | None = None, app_name: str = "tripscope",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions (one traveller can hold a large share of all trips) and turns a
    sort-merge join into a broadcast join only when the measured side is below
    ``spark.sql.autoBroadcastJoinThreshold``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
