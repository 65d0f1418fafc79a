"""The KPIs as they stood after every batch of arriving rows, kept current from small stored results.

Silver rows are only ever added, and no measure but readmissions looks at more than one row. So each batch leaves counts per
combination of categories and length of stay, and the KPIs of any date are the sum of the counts so far; a count for each
length of stay keeps the median exact. How many counts there are depends on the vocabulary, not on the rows.

Readmissions depend on a patient's other stays. Only the histories of patients with new or renamed stays are flagged again, and only
flags that changed are stored.
"""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.operators import kpis, readmission
from wardline.operators.publish import publish_gold
from wardline.plans.merged_silver import MergedSilver
from wardline.schema import EMERGENCY_TYPE, HIGH_ACUITY_LEVELS, KPI_SCHEMA, PERIOD_END, PERIOD_START, SILVER_COLUMNS, SILVER_SCHEMA
from wardline.session import materialise

_CELL = ("encounter_type", "department", "primary_diagnosis", "severity_level", "is_admitted", "los_eligible_flag", "length_of_stay_days")
_COUNTS = (
    "encounter_type string, department string, primary_diagnosis string, severity_level string, is_admitted int, "
    "los_eligible_flag int, length_of_stay_days bigint, batch bigint, encounters bigint"
)
_FLAGS = (
    f"{SILVER_SCHEMA}, source_encounter_id string, previous_discharge_date date, is_30d_readmission int, "
    "batch bigint, flag_before int"
)
#: What tells stays apart: the business keys, with the source's encounter ID.
_STAY = ("source_encounter_id", *SILVER_COLUMNS[1:])


class PublishedFigures:
    """KPI results and readmission flags after each batch of a merged silver table, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, start: datetime.date = PERIOD_START, end: datetime.date = PERIOD_END):
        self.spark = spark
        self.root = root.rstrip("/")
        self.start = start
        self.end = end

    def update(self, silver: MergedSilver) -> None:
        """Add the KPIs of every batch merged since the last update; earlier rows stay as they are.

        An update repeated after a failure overwrites what the failed one left.
        """
        done = self.kpi_history().agg(F.max("batch")).first()[0] or 0
        batches = sorted(row[0] for row in silver.merges().filter(F.col("batch") > done).select("batch").distinct().collect())
        if not batches:
            return
        added = publish_gold(silver.additions().filter(F.col("batch") > done), self.start, self.end)
        counts = added.groupBy(*_CELL, "batch").agg(F.count(F.lit(1)).alias("encounters"))
        self._write(counts, "counts", batches[0])
        self._write(self._changed_flags(silver.history(), done, batches), "flags", batches[0])
        self._write(self._kpis(batches), "kpis", batches[0])

    def kpi_history(self) -> DataFrame:
        """The KPI results after each batch, as (batch, kpi_name, kpi_value, kpi_key)."""
        return self._read("kpis", f"batch bigint, {KPI_SCHEMA}")

    def kpi_results(self) -> DataFrame:
        """The KPI results after the last batch."""
        history = self.kpi_history()
        last = history.agg(F.max("batch")).first()[0]
        return history.filter(F.col("batch") == F.lit(last)).drop("batch")

    def flag_revisions(self) -> DataFrame:
        """Stays whose readmission flag a later batch changed, as they stood after that ``batch``."""
        return self._read("flags", _FLAGS).filter("flag_before <> is_30d_readmission")

    def _write(self, rows: DataFrame, table: str, since: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{table}/since={since}")

    def _read(self, table: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(f"{schema}, since bigint").parquet(f"{self.root}/{table}").drop("since")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _changed_flags(self, history: DataFrame, done: int, batches: list[int]) -> DataFrame:
        """New and changed flags after each of ``batches``, with the flag before (null for a new stay)."""
        stays = readmission.eligible_stays(publish_gold(history, self.start, self.end))
        stays = stays.withColumn("length_of_stay_days", F.col("length_of_stay_days").cast("int"))
        stays = stays.select(*SILVER_COLUMNS, "source_encounter_id", "valid_from", "valid_to")
        if done:
            # A patient's flags can change only with a batch that brings or renames one of the patient's stays.
            touched = stays.filter(F.col("valid_from") > done).select(F.col("patient_id").alias("_patient")).distinct()
            stays = stays.join(touched, F.col("patient_id").eqNullSafe(F.col("_patient")), "left_semi")
        changes = readmission.readmission_flag_changes(stays, [done, *batches]).drop("valid_from", "valid_to")
        identified = changes.filter("source_encounter_id IS NOT NULL")
        # Only stays without an ID of their own are renamed. Each name's first flag follows on the last flag of the name before.
        # One row for each batch at most, so these groups stay small.
        before = F.lag("is_30d_readmission").over(Window.partitionBy(*_STAY).orderBy("batch"))
        named = changes.filter("source_encounter_id IS NULL").withColumn("flag_before", before)
        changed = ~F.col("flag_before").eqNullSafe(F.col("is_30d_readmission"))
        return identified.unionByName(named).filter((F.col("batch") > done) & changed)

    def _kpis(self, batches: list[int]) -> DataFrame:
        """KPI rows as of each of ``batches``, from the stored counts and flags."""
        later = F.explode(F.filter(F.array(*(F.lit(b).cast("bigint") for b in batches)), lambda as_of: as_of >= F.col("batch")))
        # Every batch has a row of its own, so that a batch before the first encounter still has its KPIs.
        none = self.spark.createDataFrame([(b,) for b in batches], "batch bigint").withColumn("encounters", F.lit(0).cast("bigint"))
        counts = self._read("counts", _COUNTS).withColumn("batch", later).groupBy(*_CELL, "batch").agg(F.sum("encounters").alias("encounters"))
        counts = materialise(counts.unionByName(none, allowMissingColumns=True), "kpi-counts")
        by = ["batch"]

        n = F.col("encounters")
        stay = F.when((F.col("is_admitted") == 1) & (F.col("los_eligible_flag") == 1), F.col("length_of_stay_days"))
        days, stays = F.sum(stay * n).cast("double"), F.sum(F.when(stay.isNotNull(), n)).cast("double")
        measures = counts.groupBy(*by).agg(
            F.sum(n).alias("encounters"),
            F.sum(F.when(F.col("is_admitted") == 1, n).otherwise(0)).alias("admitted"),
            F.try_divide(days, stays).alias("mean_los"),
            F.percentile(stay, 0.5, n).alias("median_los"),
            F.sum(F.when(F.col("severity_level").isin(*HIGH_ACUITY_LEVELS), n).otherwise(0)).alias("high_acuity"),
            F.sum(F.when(F.col("encounter_type") == EMERGENCY_TYPE, n).otherwise(0)).alias("emergency"),
        )
        seen = counts.filter(n > 0)
        means = seen.filter(stay.isNotNull()).groupBy(*by, "department").agg(F.try_divide(days, stays).alias("mean_los"))
        departments = seen.groupBy(*by, "department").agg(F.sum(n).alias("encounters"))
        diagnoses = seen.groupBy(*by, "primary_diagnosis").agg(F.sum(n).alias("encounters"))

        changes = self._read("flags", _FLAGS).groupBy(*by).agg(
            F.count_if(F.col("flag_before").isNull()).alias("stays"),
            F.sum(F.col("is_30d_readmission") - F.coalesce("flag_before", F.lit(0))).alias("readmissions"),
        )
        totals = changes.withColumn("batch", later).unionByName(none.select("batch"), allowMissingColumns=True)
        rate = F.try_divide(F.sum("readmissions").cast("double"), F.sum("stays").cast("double"))
        parts = [
            kpis.headline_rows(measures, by),
            kpis.longest_stay_row(means, by),
            kpis.busiest_row(kpis.with_shares(departments, by), by),
            kpis.top_diagnosis_rows(diagnoses, by),
            kpis.readmission_row(totals.groupBy(*by).agg(rate.alias("rate")), by),
        ]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out.select("batch", "kpi_name", "kpi_value", "kpi_key")
