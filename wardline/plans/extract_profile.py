"""Profile a growing raw extract batch by batch, with exact distinct counts that never scan old batches.

The identifiers seen so far are stored once each, in buckets by their hash. A new batch only reads the buckets that its own
identifiers fall into, to tell which of them are new; the distinct count so far is the sum of the new ones.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.operators.profile import missing_columns
from wardline.session import materialise
from wardline.sources.encounters import raw_with_arrival

ID_COLUMNS = ("encounter_id", "patient_id")
_SEEN = "id_column string, value string, batch bigint, since bigint, bucket int"


class ExtractProfile:
    """Missing values and new identifiers of every batch of raw rows, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 256):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def add(self, raw: DataFrame, batch: Column) -> None:
        """Profile more raw rows; ``batch`` numbers their batches, all above those added before.

        Adding the same rows again after a failure overwrites what the failed attempt left. Null identifiers are no identifiers;
        case, spaces and blanks count as written.
        """
        rows = raw_with_arrival(raw).withColumn("batch", batch)
        counts = materialise(rows.groupBy("batch").agg(F.count(F.lit(1)).alias("total_rows"), *missing_columns()), "batch-counts")
        since = counts.agg(F.min("batch")).first()[0]
        if since is None:
            return
        ids = F.explode(F.array(*(F.struct(F.lit(c).alias("id_column"), F.col(c).cast("string").alias("value")) for c in ID_COLUMNS)))
        values = rows.select("batch", ids.alias("id")).select("batch", "id.*").filter(F.col("value").isNotNull())
        first = values.groupBy("id_column", "value").agg(F.min("batch").alias("batch"))
        first = materialise(first.withColumn("bucket", F.pmod(F.xxhash64("value"), F.lit(self.buckets)).cast("int")), "batch-ids")
        touched = [row[0] for row in first.select("bucket").distinct().collect()]
        known = self._read("seen", _SEEN).filter((F.col("since") < since) & F.col("bucket").isin(touched))
        new = first.join(known, ["id_column", "value", "bucket"], "left_anti")
        new.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/seen/since={since}")
        brought = new.groupBy("batch").agg(*(F.count_if(F.col("id_column") == c).alias(f"new_{c}s") for c in ID_COLUMNS))
        profile = counts.join(brought, "batch", "left").fillna(0, [f"new_{c}s" for c in ID_COLUMNS])
        profile.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/profile/since={since}")

    def _read(self, table: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{table}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def batches(self) -> DataFrame:
        """One row per batch: its rows and missing values, the identifiers it brought first and all known by then."""
        profile = self.spark.read.parquet(f"{self.root}/profile").drop("since")
        so_far = Window.orderBy("batch")  # one row per batch
        known = [F.sum(f"new_{c}s").over(so_far).alias(f"known_{c}s") for c in ID_COLUMNS]
        return profile.select("*", *known)
