"""Store silver partitioned by encounter year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.sources.sinks import write_table


def silver_yearly_export(silver: DataFrame, target: str) -> DataFrame:
    """Write silver partitioned by the year of ``encounter_date`` (null dates in their own partition).

    Replaces earlier contents. Returns the rows written per partition, read
    back from the stored table so the figures describe what is on disk; the
    partition column makes that count a metadata-light scan.
    """
    with_year = silver.withColumn("encounter_year", F.year("encounter_date").cast("int"))
    stored = write_table(with_year, target, partition_by=["encounter_year"])
    return stored.groupBy(F.col("encounter_year").cast("int").alias("encounter_year")).agg(
        F.count(F.lit(1)).alias("rows")
    )
