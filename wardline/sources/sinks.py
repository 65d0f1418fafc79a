"""Table writers. Every write replaces earlier contents; nothing is appended."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``target``, replacing what was there, and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.parquet(target)


def write_kpi_results(df: DataFrame, target: str) -> DataFrame:
    """Store the KPI results table, replacing earlier rows, and read back the stored table."""
    return write_table(df.coalesce(1), target)
