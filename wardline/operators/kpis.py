"""The ten KPI measures over gold, rendered as the long text table ``(kpi_name, kpi_value, kpi_key)``.

Every measure accepts ``by`` grouping columns (for example a period year)
so the same code serves the reporting-year table and per-year tables.
Measures stay numeric until :func:`wardline.functions.kpi_text` renders them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.numbers import kpi_text
from wardline.operators.readmission import readmission_flags
from wardline.schema import EMERGENCY_TYPE, HIGH_ACUITY_LEVELS, READMISSION_DAYS


def _null_text() -> Column:
    return F.lit(None).cast("string")


def _cohort() -> Column:
    return (F.col("is_admitted") == 1) & (F.col("los_eligible_flag") == 1)


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def headline_measures(gold: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """KPIs 1-6 in one pass: volume, admissions, mean and median stay, acuity, emergencies.

    On empty gold (and no ``by``) there is still one row: a count of 0 and
    null measures.
    """
    los = F.when(_cohort(), F.col("length_of_stay_days"))
    return gold.groupBy(*by).agg(
        F.count(F.lit(1)).alias("encounters"),
        _count_if(F.col("is_admitted") == 1).alias("admitted"),
        F.avg(los).alias("mean_los"),
        F.median(los).alias("median_los"),
        _count_if(F.col("severity_level").isin(*HIGH_ACUITY_LEVELS)).alias("high_acuity"),
        _count_if(F.col("encounter_type") == F.lit(EMERGENCY_TYPE)).alias("emergency"),
    )


def _rows(df: DataFrame, by: Sequence[str], entries: list[tuple[str, Column, Column]]) -> DataFrame:
    structs = [
        F.struct(F.lit(name).alias("kpi_name"), value.alias("kpi_value"), key.cast("string").alias("kpi_key"))
        for name, value, key in entries
    ]
    return df.select(*by, F.explode(F.array(*structs)).alias("k")).select(*by, "k.*")


def _share(part: str, whole: str) -> Column:
    return F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))


def headline_kpis(gold: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows kpi_1 to kpi_6."""
    return headline_rows(headline_measures(gold, by), by)


def headline_rows(measures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows kpi_1 to kpi_6 from the columns of :func:`headline_measures`."""
    return _rows(
        measures,
        by,
        [
            ("kpi_1", F.col("encounters").cast("string"), _null_text()),
            ("kpi_2", kpi_text(_share("admitted", "encounters"), 6), _null_text()),
            ("kpi_3", kpi_text(F.col("mean_los"), 3), _null_text()),
            ("kpi_4", kpi_text(F.col("median_los"), 3), _null_text()),
            ("kpi_5", kpi_text(_share("high_acuity", "encounters"), 6), _null_text()),
            ("kpi_6", kpi_text(_share("emergency", "encounters"), 6), _null_text()),
        ],
    )


def _top(df: DataFrame, by: Sequence[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows per ``by`` group. Inputs are per-category aggregates, so each
    group holds at most one row per vocabulary value."""
    if not by:
        return df.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= n).drop("_rank")


def longest_stay_department(gold: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """kpi_7: the department with the highest unrounded mean stay in the cohort; ties by name."""
    means = gold.filter(_cohort()).groupBy(*by, "department").agg(F.avg("length_of_stay_days").alias("mean_los"))
    return longest_stay_row(means, by)


def longest_stay_row(means: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """kpi_7 from each department's ``mean_los``."""
    best = _top(means, by, [F.col("mean_los").desc(), F.col("department").asc()], 1)
    return _rows(best, by, [("kpi_7", kpi_text(F.col("mean_los"), 3), F.col("department"))])


def department_counts(gold: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per department with the share of all rows (of the same ``by`` group)."""
    return with_shares(gold.groupBy(*by, "department").agg(F.count(F.lit(1)).alias("encounters")), by)


def with_shares(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``counts`` with each row's share of all ``encounters`` of its ``by`` group."""
    total = F.sum("encounters").over(Window.partitionBy(*by))
    return counts.withColumn("share", F.try_divide(F.col("encounters").cast("double"), total.cast("double")))


def busiest_department(gold: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """kpi_8: the department with the most rows (ties by name) and its share of all rows."""
    return busiest_row(department_counts(gold, by), by)


def busiest_row(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """kpi_8 from each department's ``encounters`` and ``share``."""
    best = _top(counts, by, [F.col("encounters").desc(), F.col("department").asc()], 1)
    return _rows(best, by, [("kpi_8", kpi_text(F.col("share"), 6), F.col("department"))])


def top_diagnoses(gold: DataFrame, by: Sequence[str] = (), n: int = 3) -> DataFrame:
    """kpi_9: the ``n`` most frequent diagnoses, ties at the cut settled by name."""
    return top_diagnosis_rows(gold.groupBy(*by, "primary_diagnosis").agg(F.count(F.lit(1)).alias("encounters")), by, n)


def top_diagnosis_rows(counts: DataFrame, by: Sequence[str] = (), n: int = 3) -> DataFrame:
    """kpi_9 from each diagnosis's ``encounters``."""
    best = _top(counts, by, [F.col("encounters").desc(), F.col("primary_diagnosis").asc()], n)
    return _rows(best, by, [("kpi_9", F.col("encounters").cast("string"), F.col("primary_diagnosis"))])


def readmission_rate(
    gold: DataFrame, by: Sequence[str] = (), flags: DataFrame | None = None, days: int = READMISSION_DAYS
) -> DataFrame:
    """kpi_10: mean readmission flag over all eligible stays (first stays included).

    With ``by``, gold rows join the aggregation with a null flag, so a group
    without eligible stays still gets its (null) row; a total always has one.
    """
    if flags is None:
        flags = readmission_flags(gold, days, by)
    stays = flags.select(*by, F.col("is_30d_readmission").cast("double").alias("flag"))
    if by:
        stays = gold.select(*by, F.lit(None).cast("double").alias("flag")).unionByName(stays)
    return readmission_row(stays.groupBy(*by).agg(F.avg("flag").alias("rate")), by)


def readmission_row(rate: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """kpi_10 from the ``rate``."""
    return _rows(rate, by, [("kpi_10", kpi_text(F.col("rate"), 6), _null_text())])


def kpi_results(gold: DataFrame, by: Sequence[str] = (), flags: DataFrame | None = None) -> DataFrame:
    """All ten KPIs: normally 12 rows per group (kpi_9 three times), 7 on empty gold."""
    parts = [
        headline_kpis(gold, by),
        longest_stay_department(gold, by),
        busiest_department(gold, by),
        top_diagnoses(gold, by),
        readmission_rate(gold, by, flags),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def single_kpi(results: DataFrame, name: str) -> DataFrame:
    return results.filter(F.col("kpi_name") == F.lit(name))
