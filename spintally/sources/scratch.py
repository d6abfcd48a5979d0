"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from spintally.sources.folders import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks share the driver's process and disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new, empty folder under `spark.checkpoint.dir` that lasts until the application ends."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spintally-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir).make_temporary(prefix)


def write_and_read(rows: DataFrame, location: str) -> DataFrame:
    """Write rows to a new Parquet folder and read them back."""
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize rows in a scratch folder to avoid recomputation and truncate their lineage."""
    return write_and_read(
        rows, f"{create_scratch_folder(rows.sparkSession, prefix)}/rows"
    )


class IterationCheckpointer:
    """Checkpoints the state of an iterative computation, keeping only the latest checkpoint on disk."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._folder = Folder(spark, create_scratch_folder(spark, prefix))
        self._latest = ""

    def store(self, state_df: DataFrame) -> DataFrame:
        """Checkpoint the next state and read it back."""
        name = self._folder.reserve("state")
        checkpointed_df = write_and_read(state_df, self._folder.path(name))
        self._folder.discard(self._latest)
        self._latest = name
        return checkpointed_df

    def advance(
        self, state_df: DataFrame, *metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint the next state and return it with the metrics observed during the write."""
        observation = Observation()
        return self.store(state_df.observe(observation, *metrics)), observation.get
