"""Where jobs store their tables, and how to find the newest one by name.

Every run writes a folder of its own and then enters it in the ``runs``
table, so readers see the whole of the last finished run: a failed run
replaces nothing, and a running query never loses the files it reads. Old
runs stay until their owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_SETTING = "spark.wardline.output.dir"


def output_root(spark: SparkSession) -> str:
    """The folder for job outputs: ``spark.wardline.output.dir``, else ``wardline`` in the warehouse."""
    named = spark.conf.get(OUTPUT_SETTING, None)
    return (named or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/wardline").rstrip("/")


def new_target(spark: SparkSession, name: str) -> str:
    """An unused path for the next run's table ``name``."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def publish(spark: SparkSession, name: str, target: str) -> None:
    """Make the table at ``target`` the one that :func:`stored_table` finds under ``name``."""
    entry = spark.range(1).select(
        F.lit(name).alias("name"), F.lit(target).alias("target"), F.current_timestamp().alias("finished_at")
    )
    entry.coalesce(1).write.mode("append").parquet(f"{output_root(spark)}/runs")


def stored_table(spark: SparkSession, name: str) -> DataFrame:
    """The table ``name`` of the last finished run; fails when no run has stored one."""
    runs = spark.read.parquet(f"{output_root(spark)}/runs").filter(F.col("name") == name)
    target = runs.agg(F.max_by("target", "finished_at")).first()[0]
    if target is None:
        raise LookupError(f"no finished run has stored {name}")
    return spark.read.parquet(target)


def name_table(spark: SparkSession, name: str, target: str) -> None:
    """Let SQL in every session of this catalogue read the files at ``target`` as ``name``.

    The name is a view that is replaced in one step: a reader sees the earlier files or the new ones, never some of each.
    """
    quoted = target.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{quoted}`")
