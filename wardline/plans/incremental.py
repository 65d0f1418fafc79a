"""Maintain silver incrementally as new raw rows arrive.

Every silver rule acts within one encounter date: a duplicate group agrees
on the encounter date, and synthetic ID sequences number the ID-less rows
of one patient and date. So silver over all rows is the union of silver
over the rows of each encounter month, and a batch of new rows can only
change the months it touches.

Raw rows are kept in a bronze table partitioned by the month of the parsed
encounter date (rows without one share a null partition); silver is stored
the same way. Applying a batch appends it to bronze (keyed by batch id, so
a replayed batch overwrites itself instead of doubling), then recomputes
silver for the touched months only and replaces just those partitions.
Rows arrive roughly in time order, so a batch touches recent months plus
the months of its late rows, not the whole table. Recomputing a month is
itself a distributed Spark job, so a month holding many rows is still
spread over the cluster.
"""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.dates import parse_dmy
from wardline.functions.text import standard_text
from wardline.operators import publish
from wardline.plans.cleaning import CleaningRun
from wardline.schema import PERIOD_END, PERIOD_START, SILVER_COLUMNS
from wardline.sources.encounters import raw_with_arrival
from wardline.sources.vocabulary import Vocabulary

BUCKET = "encounter_month"
#: False on the one row that each rebuilt month holds besides its own, so that a month left empty is overwritten too.
LIVE = "is_live"


def raw_bucket() -> Column:
    """Partition of a raw row: the month of its parsed encounter date (null when unreadable)."""
    return F.trunc(parse_dmy(standard_text(F.col("encounter_date"), lower=False)), "month")


def silver_bucket() -> Column:
    """The same partition computed from a silver row."""
    return F.trunc(F.col("encounter_date"), "month")


def _in_partitions(days: list) -> Column:
    present = [d for d in days if d is not None]
    cond = F.col(BUCKET).isin(*present) if present else F.lit(False)
    if len(present) < len(days):
        cond = cond | F.col(BUCKET).isNull()
    return cond


def _by_bucket(df: DataFrame) -> DataFrame:
    """Group rows by date before a partitioned write, so each month gets few files.

    A rebalance, not a plain repartition: adaptive execution merges small
    months into one task and splits an oversized month across several.
    """
    return df.hint("rebalance", BUCKET)


class IncrementalSilver:
    """Silver (and daily activity partials) kept current under ``root`` batch by batch.

    All batches must share one schema (use an all-text extract to mix feeds).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        vocab: Vocabulary,
        start: datetime.date = PERIOD_START,
        end: datetime.date = PERIOD_END,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.vocab = vocab
        self.start = start
        self.end = end

    @property
    def bronze_path(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver_path(self) -> str:
        return f"{self.root}/silver"

    @property
    def daily_path(self) -> str:
        return f"{self.root}/daily_activity_partials"

    def apply(self, batch: DataFrame, batch_id: str) -> list[datetime.date | None]:
        """Add a batch of raw rows and bring silver up to date; returns the touched months.

        Applying a batch id again replaces that batch's bronze rows, so a
        restart after a failure never loses or doubles rows. The months it
        touched before are rebuilt too. Ids must be unique among all
        sources that feed the store.
        """
        path = f"{self.bronze_path}/batch={batch_id}"
        before = self._months(path)
        rows = raw_with_arrival(batch).withColumn(BUCKET, raw_bucket())
        _by_bucket(rows).write.mode("overwrite").partitionBy(BUCKET).parquet(path)
        touched = list(before | self._months(path))
        if touched:
            self.recompute(touched)
        return touched

    def _months(self, path: str) -> set[datetime.date | None]:
        """The months of a stored batch; none if it isn't there or holds no rows."""
        try:
            return {r[BUCKET] for r in self.spark.read.parquet(path).select(BUCKET).distinct().collect()}
        except AnalysisException:
            return set()

    def _marks(self, days: list) -> DataFrame:
        return self.spark.createDataFrame([(d,) for d in days], f"{BUCKET} date").withColumn(LIVE, F.lit(False))

    def recompute(self, days: list) -> None:
        """Rebuild silver and daily partials of the given months from all their bronze rows."""
        bronze = self.spark.read.parquet(self.bronze_path).filter(_in_partitions(days))
        run = CleaningRun(bronze.drop("batch", BUCKET), self.vocab, self.start, self.end)
        silver = run.silver.withColumn(BUCKET, silver_bucket()).withColumn(LIVE, F.lit(True))
        silver = silver.unionByName(self._marks(days), allowMissingColumns=True)
        _by_bucket(silver).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            BUCKET
        ).parquet(self.silver_path)
        stored = self.spark.read.parquet(self.silver_path).filter(_in_partitions(days)).filter(LIVE)
        gold = publish.publish_gold(stored.select(*SILVER_COLUMNS, BUCKET), self.start, self.end)
        per_bucket = (
            gold.groupBy(BUCKET, "encounter_date", "encounter_type")
            .agg(
                F.count(F.lit(1)).alias("encounters"),
                F.sum("is_admitted").cast("bigint").alias("admitted"),
                F.sum("is_high_acuity").cast("bigint").alias("high_acuity"),
            )
        )
        per_bucket = per_bucket.withColumn(LIVE, F.lit(True)).unionByName(self._marks(days), allowMissingColumns=True)
        _by_bucket(per_bucket).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            BUCKET
        ).parquet(self.daily_path)

    def silver(self) -> DataFrame:
        """The maintained silver table."""
        return self.spark.read.parquet(self.silver_path).filter(LIVE).select(*SILVER_COLUMNS)

    def daily_activity(self) -> DataFrame:
        """Daily encounters by type over the maintained gold: the per-bucket partials summed."""
        return (
            self.spark.read.parquet(self.daily_path)
            .filter(LIVE)
            .groupBy("encounter_date", "encounter_type")
            .agg(
                F.sum("encounters").cast("bigint").alias("encounters"),
                F.sum("admitted").cast("bigint").alias("admitted"),
                F.sum("high_acuity").cast("bigint").alias("high_acuity"),
            )
        )
