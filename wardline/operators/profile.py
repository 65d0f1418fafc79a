"""Profiling and data-quality diagnostics of the raw extract, before or during cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.dates import utc_date
from wardline.functions.text import standard_text, strip_spaces
from wardline.schema import CATEGORY_COLUMNS, DATE_COLUMNS, LOADED_AT
from wardline.sources.vocabulary import Vocabulary

# Raw columns also counted as missing when blank after removing outer
# spaces; the others in MISSING_ORDER count only nulls.
NULL_OR_BLANK = (
    "encounter_date",
    "admission_date",
    "discharge_date",
    "department",
    "severity_level",
    "primary_diagnosis",
)
MISSING_ORDER = (
    "encounter_id",
    "encounter_date",
    "admission_date",
    "discharge_date",
    "department",
    "severity_level",
    "primary_diagnosis",
    "length_of_stay_days",
    "is_admitted",
)


def _with_distinct_ids(counts: DataFrame, raw: DataFrame) -> DataFrame:
    """``counts`` (one row, ``total_rows`` first) with the exact distinct raw identifiers, case and spaces as written.

    Each identifier is counted by itself. Counted together, every task would hold a row of all counts for each
    identifier it meets.
    """
    others = [c for c in counts.columns if c != "total_rows"]
    for name in ("encounter_id", "patient_id"):
        counts = counts.crossJoin(raw.agg(F.count_distinct(name).alias(f"distinct_{name}s")))
    return counts.select("total_rows", "distinct_encounter_ids", "distinct_patient_ids", *others)


def missing_columns():
    """Missing-value counts per raw column; null on empty input."""
    cols = []
    for name in MISSING_ORDER:
        value = F.col(name)
        missing = value.isNull()
        if name in NULL_OR_BLANK:
            missing = missing | (strip_spaces(value.cast("string")) == F.lit(""))
        cols.append(F.sum(F.when(missing, 1).otherwise(0)).cast("bigint").alias(f"null_{name}"))
    return cols


def profile_counts(raw: DataFrame) -> DataFrame:
    """One row: total rows, distinct raw encounter IDs, distinct raw patient IDs."""
    return _with_distinct_ids(raw.agg(F.count(F.lit(1)).alias("total_rows")), raw)


def profile_missing(raw: DataFrame) -> DataFrame:
    """One row of nine missing-value counts."""
    return raw.agg(*missing_columns())


def raw_profile(raw: DataFrame) -> DataFrame:
    """Counts and missing values in one row."""
    return _with_distinct_ids(raw.agg(F.count(F.lit(1)).alias("total_rows"), *missing_columns()), raw)


def date_parse_failures(parsed: DataFrame) -> DataFrame:
    """Per date column: unreadable non-empty texts, their distinct values, and empty rows.

    One aggregation produces all three columns' counts; it always yields a
    row, so every column is reported, with zeros when nothing failed.
    """
    aggs = []
    for name in DATE_COLUMNS:
        text, date = F.col(name), F.col(f"{name}_parsed")
        failed = text.isNotNull() & date.isNull()
        aggs += [
            F.count_if(failed).alias(f"{name}__failed"),
            F.count_distinct(F.when(failed, text)).alias(f"{name}__distinct"),
            F.count_if(text.isNull()).alias(f"{name}__empty"),
        ]
    one = parsed.agg(*aggs)
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"{name}__failed").cast("bigint").alias("failed_rows"),
            F.col(f"{name}__distinct").cast("bigint").alias("distinct_failed_values"),
            F.col(f"{name}__empty").cast("bigint").alias("empty_rows"),
        )
        for name in DATE_COLUMNS
    ]
    return one.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def category_spellings(std: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Every standardised spelling of the four categories, its row count and standard value.

    Spellings are counted with a partial aggregate before the shuffle, then
    the (small) spelling table is looked up in the vocabulary.
    """
    stacked = std.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("domain"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS])
        ).alias("s")
    ).select("s.*")
    counts = (
        stacked.filter(F.col("value").isNotNull())
        .groupBy("domain", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    vocabulary = vocab.table.select(
        F.col("domain").alias("_domain"), F.col("raw_value").alias("_raw"), "canonical_value"
    )
    joined = counts.join(
        vocabulary,
        (counts["domain"] == vocabulary["_domain"]) & (counts["value"] == vocabulary["_raw"]),
        "left",
    )
    return joined.select("domain", "value", "canonical_value", "rows")


def late_arrivals(parsed: DataFrame, days: int = 30) -> DataFrame:
    """Raw rows loaded more than ``days`` after the encounter ended.

    The reference date is the discharge date, else the encounter date; the
    delay is the UTC calendar date of ``loaded_at`` minus it.
    """
    reference = F.coalesce(F.col("discharge_date_parsed"), F.col("encounter_date_parsed"))
    return (
        parsed.select(
            "encounter_id",
            "patient_id",
            reference.alias("reference_date"),
            F.col(LOADED_AT),
        )
        .filter(F.col("reference_date").isNotNull())
        .withColumn("delay_days", F.datediff(utc_date(F.col(LOADED_AT)), F.col("reference_date")))
        .filter(F.col("delay_days") > days)
    )


def patient_id_variants(raw: DataFrame) -> DataFrame:
    """Standardised patient IDs written in two or more distinct raw spellings.

    Distinct spellings are counted per group with Spark's two-phase distinct
    aggregation, so a patient with very many rows is pre-aggregated.
    """
    std = standard_text(F.col("patient_id"), lower=True)
    return (
        raw.select(std.alias("std_id"), F.col("patient_id").alias("raw_id"))
        .filter(F.col("std_id").isNotNull())
        .groupBy(F.col("std_id").alias("patient_id"))
        .agg(F.count_distinct("raw_id").alias("raw_spellings"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("raw_spellings") >= 2)
    )


def data_quality_by_department(audited: DataFrame) -> DataFrame:
    """Per standard department, how often valid spells carry source defects.

    ``audited`` is the valid-spell rows with LOS, admission and category
    audit flags. Reports rows, rows whose recorded stay disagrees with the
    dates, rows whose admitted flag contradicts the type, rows with any
    unmatched category, and each as a share of the department's rows.
    """
    missing_any = (
        (F.col("flag_missing_encounter_type") == 1)
        | (F.col("flag_missing_department") == 1)
        | (F.col("flag_missing_diagnosis") == 1)
        | (F.col("flag_missing_severity") == 1)
    )
    counts = audited.groupBy(F.col("department_final").alias("department")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("los_mismatch_flag") == 1).alias("los_mismatches"),
        F.count_if(F.col("is_admitted_inconsistent_flag") == 1).alias("admission_conflicts"),
        F.count_if(missing_any).alias("unmatched_categories"),
    )
    share = {
        f"{c}_share": F.try_divide(F.col(c).cast("double"), F.col("rows").cast("double"))
        for c in ("los_mismatches", "admission_conflicts", "unmatched_categories")
    }
    return counts.withColumns(share)
