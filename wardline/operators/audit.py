"""Audit outputs: row tracer, cleaning funnel and KPI checks against benchmark values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.text import strip_spaces
from wardline.operators.publish import in_period
from wardline.operators.sequencing import sequence_within
from wardline.schema import RAW_ORDER_COLUMNS


def bronze_row_ids(raw: DataFrame) -> DataFrame:
    """Number every raw row 1..N in raw order (raw values ascending, nulls last).

    A distributed global row number: range partitions plus partition
    offsets, so no single task sees all rows.
    """
    order = [F.col(c).asc_nulls_last() for c in RAW_ORDER_COLUMNS if c in raw.columns]
    return sequence_within(raw, [], order, seq="bronze_row_id", materialise_input=False)


FUNNEL = ("raw", "valid_dates", "deduplicated", "gold")


def raw_funnel_counts() -> list[Column]:
    """The funnel's first two counts, as aggregates over the flagged raw rows."""
    passes = (F.col("has_discharge_date") == 1) & (F.col("is_discharge_on_or_after_admission") == 1)
    return [F.count(F.lit(1)).alias("raw"), F.count_if(passes).alias("valid_dates")]


def silver_funnel_counts(start, end) -> list[Column]:
    """The funnel's last two counts, as aggregates over the deduplicated or the silver rows."""
    return [F.count(F.lit(1)).alias("deduplicated"), F.count_if(in_period(start, end)).alias("gold")]


def cleaning_funnel(spell_flags: DataFrame, deduplicated: DataFrame, start, end) -> DataFrame:
    """Row counts through cleaning: raw, valid dates, deduplicated, gold; with the change per step.

    Two aggregations (one over the flagged raw rows, one over the
    deduplicated rows) give all four counts; ID repair changes no count.
    """
    raw_counts = spell_flags.agg(*raw_funnel_counts())
    dedup_counts = deduplicated.agg(*silver_funnel_counts(start, end))
    both = raw_counts.unionByName(dedup_counts, allowMissingColumns=True).agg(*[F.max(s).alias(s) for s in FUNNEL])
    return funnel_rows(both)


def funnel_rows(counts: DataFrame) -> DataFrame:
    """One row per step from one row of its counts, with the change from the step before."""
    entries = [
        F.struct(F.lit(i + 1).alias("step"), F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("rows"))
        for i, s in enumerate(FUNNEL)
    ]
    rows = counts.select(F.explode(F.array(*entries)).alias("r")).select("r.*")
    change = F.col("rows") - F.lag("rows").over(Window.orderBy("step"))
    return rows.withColumn("change", change)


def kpi_benchmark_check(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Pair computed KPI rows with benchmark rows on name and key (null equal to null).

    Reports both values, their numeric difference and a status: missing (no
    computed row), extra (no benchmark row), match (within the benchmark's
    absolute tolerance, or equal non-numeric texts) or mismatch.
    """
    a = actual.select(
        F.col("kpi_name").alias("a_name"), F.col("kpi_key").alias("a_key"), F.col("kpi_value").alias("actual_value")
    )
    e = expected.select(
        F.col("kpi_name").alias("e_name"),
        F.col("kpi_key").alias("e_key"),
        strip_spaces(F.col("kpi_value")).alias("expected_value"),
        F.col("abs_tolerance"),
    )
    joined = a.join(e, (F.col("a_name") == F.col("e_name")) & F.col("a_key").eqNullSafe(F.col("e_key")), "full")
    actual_num = F.col("actual_value").try_cast("double")
    expected_num = F.col("expected_value").try_cast("double")
    difference = actual_num - expected_num
    status = (
        F.when(F.col("a_name").isNull(), F.lit("missing"))
        .when(F.col("e_name").isNull(), F.lit("extra"))
        .when(F.abs(difference) <= F.col("abs_tolerance"), F.lit("match"))
        .when(
            actual_num.isNull()
            & expected_num.isNull()
            & F.col("actual_value").eqNullSafe(F.col("expected_value")),
            F.lit("match"),
        )
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        F.coalesce("a_name", "e_name").alias("kpi_name"),
        F.when(F.col("a_name").isNotNull(), F.col("a_key")).otherwise(F.col("e_key")).alias("kpi_key"),
        "actual_value",
        "expected_value",
        difference.alias("difference"),
        status.alias("status"),
    )
