"""Session helpers: the shared checkpoint folder and per-run output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the folder the session names in ``spark.checkpoint.dir`` (or one set
    on the SparkContext). Only a local-mode session without one gets a fresh
    temporary folder; a cluster session without one is an error, because a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir() or named
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardline-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by all executors; "
        "wardline cuts lineage there and stores intermediate tables there"
    )


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for one run's outputs."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/wardline-runs/{name}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once and store it in the shared checkpoint folder (a reliable checkpoint).

    Cuts lineage: later reads, and any task rerun after a lost executor,
    start from the stored rows, never from the raw input. ``name`` labels
    the step for readers of the code; Spark names the checkpoint files.
    (Writing Parquet tables instead was measured slower for these
    intermediate results because of per-write commit and footer costs.)
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
