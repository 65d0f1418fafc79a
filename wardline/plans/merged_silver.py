"""A silver table that grows row by row as raw rows arrive, and remembers every earlier state.

Raw rows are never read again once merged. A row with an encounter ID only matters when it is the first of its
group of copies, so new groups are appended and nothing else changes. Rows without an ID are numbered per patient
and day, so a new one renumbers its own patient-day at most: the rows that changed are appended, and readers take each
row's newest version. Only the months of the arriving rows are read for this.

A merge writes files of its own and is entered in ``merges`` last, so readers see all of it or nothing, and a merge
repeated after a failure overwrites what the failed one left.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.operators import identity
from wardline.operators.publish import in_period, publish_silver
from wardline.operators.sequencing import sequence_within
from wardline.operators.standardise import RAW_ORDER
from wardline.plans.cleaning import CleaningRun
from wardline.schema import BUSINESS_KEYS, HIGH_ACUITY_LEVELS, LOADED_AT, PERIOD_END, PERIOD_START, SILVER_COLUMNS, SILVER_SCHEMA
from wardline.session import materialise
from wardline.sources.encounters import raw_with_arrival
from wardline.sources.vocabulary import Vocabulary

MONTH = "encounter_month"
_DAY = ("patient_id", "encounter_date")
_DAILY = "encounter_date date, encounter_type string, encounters bigint, admitted bigint, high_acuity bigint, merge bigint"
_MERGES = "merge bigint, generation bigint, merge_id string, batch bigint, raw_rows bigint"


def arrival_month(loaded_at: Column) -> Column:
    """The calendar month (UTC) in which a row arrived, as a number such as 202503."""
    utc = F.to_utc_timestamp(loaded_at, F.current_timezone())
    return (F.year(utc) * 100 + F.month(utc)).cast("bigint")


def month_date(batch: Column | str) -> Column:
    """The first day of the month that :func:`arrival_month` numbers."""
    number = F.col(batch) if isinstance(batch, str) else batch
    return F.make_date(F.floor(number / 100).cast("int"), (number % 100).cast("int"), F.lit(1))


def _matches(row: DataFrame, columns: tuple[str, ...]) -> tuple[DataFrame, Column]:
    """``row`` with its key columns renamed, and the condition that joins it on them, null equal to null."""
    renamed = row.select(*(F.col(c).alias(f"_{c}" if c in columns else c) for c in row.columns))
    match = F.lit(True)
    for c in columns:
        match &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return renamed, match


def _fingerprint() -> list[Column]:
    """The business keys as 128 bits. Hashing skips nulls, so which keys are null is hashed as well."""
    keys = [part for c in BUSINESS_KEYS for part in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(F.lit(seed), *keys).alias(f"_fingerprint{seed}") for seed in (0, 1)]


def _months(rows: DataFrame) -> list[datetime.date | None]:
    return [row[0] for row in rows.select(F.trunc("encounter_date", "month")).distinct().collect()]


class MergedSilver:
    """Silver under ``root``, merged from batches of raw rows that all share one schema."""

    def __init__(self, spark: SparkSession, root: str, vocab: Vocabulary):
        self.spark = spark
        self.root = root.rstrip("/")
        self.vocab = vocab

    # -- write -----------------------------------------------------------------------
    def apply(self, raw: DataFrame, merge_id: str, batch_of: Callable[[Column], Column] | None = None) -> None:
        """Merge raw rows; a ``merge_id`` that was merged before changes nothing.

        The rows are one batch, unless ``batch_of`` numbers batches by a row's arrival time. Many batches merged at once
        leave the same table and the same history as one by one, in order; their numbers must exceed all earlier ones.
        """
        merges = self.merges().collect()
        if any(row.merge_id == merge_id for row in merges):
            return
        number = max((row.merge for row in merges), default=0) + 1
        generation = max((row.generation for row in merges), default=0)
        following = max((row.batch for row in merges), default=0) + 1
        batch_of = batch_of or (lambda loaded_at: F.lit(following).cast("bigint"))
        raw = raw_with_arrival(raw)

        business = CleaningRun(raw, self.vocab).business.withColumn("batch", batch_of(F.col(f"{RAW_ORDER}.{LOADED_AT}")))
        # Only rows without an ID are numbered in raw order; the others, by far the most, travel without that wide key.
        identified = business.filter("encounter_id IS NOT NULL").groupBy(*BUSINESS_KEYS).agg(F.min("batch").alias("batch"))
        self._write(self._new_identified(identified) if merges else identified, "identified", generation, number)
        unidentified = business.filter("encounter_id IS NULL").groupBy(*BUSINESS_KEYS, "batch").agg(F.min(RAW_ORDER).alias(RAW_ORDER))
        self._write(self._changed_unidentified(materialise(unidentified, "arrivals")), "unidentified", generation, number)
        self._write_daily(generation, number)

        counts = raw.groupBy(batch_of(F.col(LOADED_AT)).alias("batch")).agg(F.count(F.lit(1)).alias("raw_rows"))
        labels = F.lit(number).alias("merge"), F.lit(generation).alias("generation"), F.lit(merge_id).alias("merge_id")
        self._log(counts.select(*labels, "batch", "raw_rows"))

    def _new_identified(self, arriving: DataFrame) -> DataFrame:
        """The arriving rows with an ID that silver doesn't hold yet, with the batch that brought them.

        Stored rows are only looked up, so just their fingerprints are moved to the arriving rows.
        """
        arriving = materialise(arriving, "arrivals")
        known = self._read("identified", "batch bigint", _months(arriving)).select(*_fingerprint())
        return arriving.select("*", *_fingerprint()).join(known, known.columns, "left_anti").drop(*known.columns)

    def _changed_unidentified(self, arriving: DataFrame) -> DataFrame:
        """New versions of rows without an ID, on the patient-days that the batches touch."""
        touched, match = _matches(arriving.groupBy(*_DAY).agg(F.collect_set("batch").alias("_batches")), _DAY)
        known = self._newest(_months(arriving), arriving.schema[RAW_ORDER].dataType.simpleString())
        if known is None:
            known = arriving.limit(0).withColumn("encounter_id_clean", F.lit(None).cast("string"))
        known = materialise(known.withColumn("batch", F.lit(0).cast("bigint")).join(touched, match, "left_semi"), "known-days")

        # Each touched patient-day as it stood after each batch that touched it.
        so_far = arriving.unionByName(known.drop("encounter_id_clean")).join(touched, match)
        later = F.explode(F.filter("_batches", lambda batch: batch >= F.col("batch")))
        states = so_far.select(*BUSINESS_KEYS, RAW_ORDER, later.alias("batch"))
        states = states.groupBy(*BUSINESS_KEYS, "batch").agg(F.min(RAW_ORDER).alias(RAW_ORDER))
        numbered = sequence_within(
            states, [*_DAY, "batch"], [F.col(RAW_ORDER).asc()], seq="seq_for_patient_day", size="cnt_for_patient_day"
        )
        named = identity.synthesise_ids(numbered.withColumn("needs_synth_id_flag", F.lit(1)))

        versions = named.select(*BUSINESS_KEYS, "batch", RAW_ORDER, "encounter_id_clean").unionByName(known)
        # One row for each batch at most, so these groups stay small.
        before = Window.partitionBy(*BUSINESS_KEYS).orderBy("batch")
        current = F.struct(RAW_ORDER, "encounter_id_clean")
        versions = versions.withColumn("_before", F.lag(current).over(before))
        renamed = ~F.col("_before.encounter_id_clean").eqNullSafe(F.col("encounter_id_clean"))
        change = (
            F.when(F.col("_before").isNull(), "added")
            .when(renamed, "replaced")
            .when(F.col(f"_before.{RAW_ORDER}") != F.col(RAW_ORDER), "reordered")
        )
        return versions.withColumn("change", change).filter("batch > 0 AND change IS NOT NULL").drop("_before")

    def compact(self) -> None:
        """Write all merges so far as one, so that readers open fewer files; the history stays whole.

        The files of earlier merges are no longer read. They stay, for readers that have opened them, until their owner removes them.
        """
        last = self.merges().orderBy(F.col("merge").desc(), F.col("generation").desc()).first()
        order = self._stored_schema("unidentified")[RAW_ORDER].dataType.simpleString()
        unidentified = f"batch bigint, encounter_id_clean string, change string, {RAW_ORDER} {order}"
        for table, columns in (("identified", "batch bigint"), ("unidentified", unidentified)):
            # Gathered by month, which moves every row once more, but leaves few files.
            rows = self._read(table, columns).hint("rebalance", MONTH).drop(MONTH)
            self._write(rows, table, last.generation + 1, last.merge)
        row = (last.merge, last.generation + 1, f"compaction-{last.generation + 1}", last.batch, 0)
        self._log(self.spark.createDataFrame([row], _MERGES))

    def _write(self, rows: DataFrame, table: str, generation: int, merge: int) -> None:
        rows = rows.withColumn(MONTH, F.trunc("encounter_date", "month"))
        rows.write.mode("overwrite").partitionBy(MONTH).parquet(f"{self.root}/{table}/generation={generation}/merge={merge}")

    def _write_daily(self, generation: int, merge: int) -> None:
        """Count the rows that a merge added per day and type, from its own files."""
        folder = f"generation={generation}/merge={merge}"
        columns = "encounter_date date, encounter_type string, severity_level string, is_admitted int, change string"
        parts = [
            self.spark.read.schema(columns).parquet(f"{self.root}/{table}/{folder}").drop(MONTH) for table in ("identified", "unidentified")
        ]
        # Rows with an ID are stored only when they are new, and so have no ``change``.
        added = parts[0].unionByName(parts[1].filter("change = 'added'"))
        counts = added.groupBy("encounter_date", "encounter_type").agg(
            F.count(F.lit(1)).alias("encounters"),
            F.count_if(F.col("is_admitted") == 1).alias("admitted"),
            F.count_if(F.col("severity_level").isin(*HIGH_ACUITY_LEVELS)).alias("high_acuity"),
        )
        counts.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/daily/merge={merge}")

    def _log(self, rows: DataFrame) -> None:
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/merges")

    # -- read ------------------------------------------------------------------------
    def merges(self) -> DataFrame:
        """The finished merges: one row for each batch, with its number of raw rows."""
        try:
            return self.spark.read.schema(_MERGES).parquet(f"{self.root}/merges")
        except AnalysisException:
            return self.spark.createDataFrame([], _MERGES)

    def _stored_schema(self, table: str):
        return self.spark.read.parquet(f"{self.root}/{table}").schema

    def _read(self, table: str, columns: str, months: list | None = None) -> DataFrame | None:
        """A stored table as of the last finished merge; None before the first."""
        last = self.merges().agg(F.max("generation"), F.max("merge")).first()
        if last[1] is None:
            return None
        schema = f"{SILVER_SCHEMA}, {columns}, generation bigint, merge bigint, {MONTH} date"
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{table}")
        rows = rows.filter((F.col("generation") == last[0]) & (F.col("merge") <= last[1])).drop("generation", "merge")
        if months is None:
            return rows
        touched = F.col(MONTH).isin([month for month in months if month])
        return rows.filter(touched | F.col(MONTH).isNull() if None in months else touched).drop(MONTH)

    def _newest(self, months: list | None = None, order: str | None = None) -> DataFrame | None:
        """The newest version of each row without an ID; with its raw-order key when given that key's type."""
        columns = "batch bigint, encounter_id_clean string" + (f", {RAW_ORDER} {order}" if order else "")
        versions = self._read("unidentified", columns, months)
        if versions is None:
            return None
        kept = ["encounter_id_clean", *([RAW_ORDER] if order else [])]
        newest = versions.groupBy(*BUSINESS_KEYS).agg(F.max_by(F.struct(*kept), "batch").alias("_newest"))
        return newest.select(*BUSINESS_KEYS, *(f"_newest.{c}" for c in kept))

    def silver(self) -> DataFrame:
        """The silver table as of the last merge."""
        identified = self._read("identified", "batch bigint").select(*BUSINESS_KEYS, F.col("encounter_id").alias("encounter_id_clean"))
        return publish_silver(identified.unionByName(self._newest()))

    def daily_activity(self, start: datetime.date = PERIOD_START, end: datetime.date = PERIOD_END) -> DataFrame:
        """Encounters, admissions and high-acuity encounters per day and type, summed over the merges' own counts."""
        last = self.merges().agg(F.max("merge")).first()[0]
        counts = self.spark.read.schema(_DAILY).parquet(f"{self.root}/daily").filter((F.col("merge") <= F.lit(last)) & in_period(start, end))
        return counts.groupBy("encounter_date", "encounter_type").agg(*(F.sum(c).alias(c) for c in ("encounters", "admitted", "high_acuity")))

    def additions(self) -> DataFrame:
        """Each silver row once, with the ``batch`` that brought it; ``encounter_id`` is that of the source."""
        identified = self._read("identified", "batch bigint").select(*BUSINESS_KEYS, "batch")
        unidentified = self._read("unidentified", "batch bigint, change string").filter("change = 'added'")
        return identified.unionByName(unidentified.select(*BUSINESS_KEYS, "batch"))

    def history(self) -> DataFrame:
        """Every version of each silver row: silver's columns, the business keys' own ``source_encounter_id``, and the batches
        from which on (``valid_from``) and before which (``valid_to``, null while current) it stood."""
        identified = self._read("identified", "batch bigint").select(
            *SILVER_COLUMNS,
            F.col("encounter_id").alias("source_encounter_id"),
            F.col("batch").alias("valid_from"),
            F.lit(None).cast("bigint").alias("valid_to"),
        )
        versions = self._read("unidentified", "batch bigint, encounter_id_clean string, change string").filter("change <> 'reordered'")
        following = F.lead("batch").over(Window.partitionBy(*BUSINESS_KEYS).orderBy("batch"))
        named = versions.withColumn("valid_to", following).select(
            F.col("encounter_id_clean").alias("encounter_id"),
            *SILVER_COLUMNS[1:],
            F.col("encounter_id").alias("source_encounter_id"),
            F.col("batch").alias("valid_from"),
            "valid_to",
        )
        return identified.unionByName(named)

    def audit(self) -> DataFrame:
        """Per batch: its raw rows, silver rows added and given another ID, and the encounter months among these (no date counts as one)."""
        identified = self._read("identified", "batch bigint").select("batch", MONTH, F.lit("added").alias("change"))
        changes = identified.unionByName(
            self._read("unidentified", "batch bigint, change string").filter("change <> 'reordered'").select("batch", MONTH, "change")
        )
        # Counted per month first: what is left has one row for each batch and month.
        monthly = changes.groupBy("batch", MONTH).agg(
            F.count_if(F.col("change") == "added").alias("added"), F.count_if(F.col("change") == "replaced").alias("replaced")
        )
        counts = monthly.groupBy("batch").agg(
            F.sum("added").alias("rows_added"), F.sum("replaced").alias("rows_replaced"), F.count(F.lit(1)).alias("months_rebuilt")
        )
        batches = self.merges().groupBy("batch").agg(F.sum("raw_rows").alias("raw_rows"))
        zero = F.lit(0).cast("bigint")
        return batches.join(counts, "batch", "left").select(
            "batch", "raw_rows", *(F.coalesce(c, zero).alias(c) for c in ("rows_added", "rows_replaced", "months_rebuilt"))
        )
