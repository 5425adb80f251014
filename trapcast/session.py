"""Where jobs write: run folders under the cluster's shared checkpoint folder.

Tables and files that a job writes go to ``<root>/<name>/run-<id>``, a new folder for every run,
so a rerun after a stop never appends to or mixes with an earlier partial result: the returned
DataFrame always reads the folder the run completed. ``<root>`` is the session setting
``trapcast.output.dir`` when present, else ``<spark.checkpoint.dir>/trapcast``. Earlier runs are
left in place for the operator's retention policy; the library never deletes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "trapcast.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names, or an error when there is none."""
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise ValueError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def ensure_checkpointing(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared checkpoint folder."""
    folder = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_root(spark: SparkSession) -> str:
    value = spark.conf.get(OUTPUT_DIR_KEY, None)
    if value:
        return value.rstrip("/")
    return checkpoint_dir(spark) + "/trapcast"


def new_run_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:10]


def run_folder(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A fresh folder for one output of one run."""
    return f"{output_root(spark)}/{name}/run-{run_id or new_run_id()}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new path and return the DataFrame that reads it back.

    Reading the written table back cuts the lineage, so later actions and retries start from
    durable files instead of recomputing the whole plan after an executor loss.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Persist an intermediate result as a written table in a new run folder."""
    return write_table(df, run_folder(spark, name))
