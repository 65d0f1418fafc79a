"""Operational reports over gold: departments, diagnoses, time, patients and stays.

Every report is an aggregation with partial aggregates before its shuffle,
so a department, day or patient holding a large share of rows is
pre-aggregated on every input partition. Windows appear only over
already-aggregated rows whose count is bounded by the vocabulary or the
calendar, never over encounter rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.publish import stay_cohort
from wardline.schema import EMERGENCY_TYPE, HIGH_ACUITY_LEVELS


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _ratio(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


def _month() -> Column:
    return F.trunc(F.col("encounter_date"), "month").alias("month")


def department_share(gold: DataFrame) -> DataFrame:
    """Rows per department and their unrounded share of all gold rows."""
    counts = gold.groupBy("department").agg(F.count(F.lit(1)).alias("encounters"))
    total = F.sum("encounters").over(Window.partitionBy())
    return counts.select("department", "encounters", _ratio(F.col("encounters"), total).alias("share"))


def acuity_by_department(gold: DataFrame) -> DataFrame:
    """High-acuity and critical rows per department, with the high-acuity share."""
    sev = F.col("severity_level")
    return gold.groupBy("department").agg(
        F.count(F.lit(1)).alias("encounters"),
        _count_if(sev.isin(*HIGH_ACUITY_LEVELS)).alias("high_acuity"),
        _count_if(sev == F.lit("Critical")).alias("critical"),
        _ratio(_count_if(sev.isin(*HIGH_ACUITY_LEVELS)), F.count(F.lit(1))).alias("high_acuity_share"),
        _count_if(sev == F.lit("Unknown_Severity")).alias("unknown_severity"),
    )


def admission_conversion_by_department(gold: DataFrame) -> DataFrame:
    """Share of each department's rows that were admissions, and its cohort mean stay."""
    cohort = (F.col("is_admitted") == 1) & (F.col("los_eligible_flag") == 1)
    admitted = _count_if(F.col("is_admitted") == 1)
    return gold.groupBy("department").agg(
        F.count(F.lit(1)).alias("encounters"),
        admitted.alias("admitted"),
        _ratio(admitted, F.count(F.lit(1))).alias("admission_rate"),
        F.avg(F.when(cohort, F.col("length_of_stay_days"))).alias("mean_los"),
    )


def emergency_weekday_profile(gold: DataFrame) -> DataFrame:
    """Emergency rows by ISO weekday (1 Monday .. 7 Sunday) with their share."""
    weekday = (F.weekday(F.col("encounter_date")) + 1).cast("int").alias("weekday")
    counts = (
        gold.filter(F.col("encounter_type") == F.lit(EMERGENCY_TYPE))
        .groupBy(weekday)
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            _count_if(F.col("is_admitted") == 1).alias("admitted"),
            _count_if(F.col("is_high_acuity") == 1).alias("high_acuity"),
        )
    )
    total = F.sum("encounters").over(Window.partitionBy())
    return counts.withColumn("share", _ratio(F.col("encounters"), total))


def daily_activity(gold: DataFrame) -> DataFrame:
    """Rows per encounter date and type, with admissions and high-acuity counts."""
    return gold.groupBy("encounter_date", "encounter_type").agg(
        F.count(F.lit(1)).alias("encounters"),
        _count_if(F.col("is_admitted") == 1).alias("admitted"),
        _count_if(F.col("is_high_acuity") == 1).alias("high_acuity"),
    )


def los_distribution(gold: DataFrame) -> DataFrame:
    """Stays per length of stay in the cohort, with the cumulative share up to each value."""
    counts = stay_cohort(gold).groupBy("length_of_stay_days").agg(F.count(F.lit(1)).alias("stays"))
    running = F.sum("stays").over(
        Window.orderBy("length_of_stay_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum("stays").over(Window.partitionBy())
    return counts.withColumn("cumulative_share", _ratio(running, total))


def los_by_department_diagnosis(gold: DataFrame) -> DataFrame:
    """Cohort stays, mean, exact median and longest stay per department and diagnosis."""
    los = F.col("length_of_stay_days")
    return stay_cohort(gold).groupBy("department", "primary_diagnosis").agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg(los).alias("mean_los"),
        F.median(los).alias("median_los"),
        F.max(los).alias("max_los"),
    )


def long_stay_tail(gold: DataFrame, min_days: int = 21) -> DataFrame:
    """Cohort stays of at least ``min_days`` days."""
    return stay_cohort(gold).filter(F.col("length_of_stay_days") >= min_days).select(
        "encounter_id",
        "patient_id",
        "department",
        "primary_diagnosis",
        "severity_level",
        "admission_date",
        "discharge_date",
        "length_of_stay_days",
    )


def readmissions_by(flags: DataFrame, column: str) -> DataFrame:
    """Eligible stays, readmissions and their rate per value of ``column`` of the readmitting stay."""
    flag = F.col("is_30d_readmission")
    return flags.groupBy(column).agg(
        F.count(F.lit(1)).alias("eligible_stays"),
        F.sum(flag).cast("bigint").alias("readmissions"),
        _ratio(F.sum(flag), F.count(F.lit(1))).alias("readmission_rate"),
    )


def monthly_kpi_trend(gold: DataFrame, flags: DataFrame) -> DataFrame:
    """Volume, admission rate, mean stay and readmissions per month of encounter date.

    Gold rows and readmission-history rows are stacked and aggregated once,
    so no join is needed.
    """
    cohort = (F.col("is_admitted") == 1) & (F.col("los_eligible_flag") == 1)
    rows = gold.select(
        _month(),
        F.lit(1).alias("enc"),
        F.col("is_admitted").alias("adm"),
        F.when(cohort, F.col("length_of_stay_days")).alias("los"),
        F.lit(0).alias("stay"),
        F.lit(0).alias("readm"),
    )
    stays = flags.select(
        _month(),
        F.lit(0).alias("enc"),
        F.lit(0).alias("adm"),
        F.lit(None).cast("bigint").alias("los"),
        F.lit(1).alias("stay"),
        F.col("is_30d_readmission").alias("readm"),
    )
    return (
        rows.unionByName(stays)
        .groupBy("month")
        .agg(
            F.sum("enc").cast("bigint").alias("encounters"),
            _ratio(F.sum("adm"), F.sum("enc")).alias("admission_rate"),
            F.avg("los").alias("mean_los"),
            F.sum("stay").cast("bigint").alias("eligible_stays"),
            F.sum("readm").cast("bigint").alias("readmissions"),
            _ratio(F.sum("readm"), F.sum("stay")).alias("readmission_rate"),
        )
    )


def department_monthly_kpis(gold: DataFrame) -> DataFrame:
    """Per department and month: volume, admissions, cohort mean stay, high-acuity share."""
    cohort = (F.col("is_admitted") == 1) & (F.col("los_eligible_flag") == 1)
    return gold.groupBy("department", _month()).agg(
        F.count(F.lit(1)).alias("encounters"),
        _count_if(F.col("is_admitted") == 1).alias("admitted"),
        F.avg(F.when(cohort, F.col("length_of_stay_days"))).alias("mean_los"),
        _ratio(_count_if(F.col("is_high_acuity") == 1), F.count(F.lit(1))).alias("high_acuity_share"),
    )


def daily_bed_census(gold: DataFrame) -> DataFrame:
    """Beds occupied at midnight per day and department by cohort stays.

    A stay occupies a bed on night D when admission <= D < discharge. Each
    stay contributes +1 on its admission day and -1 on its discharge day;
    the deltas are pre-aggregated per (department, day), a running sum per
    department gives the occupancy from each event day to the next, and
    only those spans are expanded to days. Work per department is bounded
    by the calendar span, not by the number of stays.
    """
    cohort = stay_cohort(gold)
    deltas = cohort.select("department", F.col("admission_date").alias("day"), F.lit(1).alias("delta")).unionByName(
        cohort.select("department", F.col("discharge_date").alias("day"), F.lit(-1).alias("delta"))
    )
    events = deltas.groupBy("department", "day").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("department").orderBy("day")
    spans = events.select(
        "department",
        "day",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("occupied"),
        F.lead("day").over(w).alias("next_day"),
    ).filter((F.col("occupied") > 0) & F.col("next_day").isNotNull())
    days = F.explode(F.sequence(F.col("day"), F.date_sub(F.col("next_day"), 1))).alias("day")
    return spans.select(days, "department", F.col("occupied").cast("bigint").alias("occupied_beds"))


def patient_encounter_history(gold: DataFrame, flags: DataFrame) -> DataFrame:
    """One row per patient (null patients together): encounters, admissions, bed days, readmissions.

    Gold rows and readmission-history rows are stacked and aggregated once,
    so the hot placeholder patient is pre-aggregated and no join is needed.
    """
    cohort = (F.col("is_admitted") == 1) & (F.col("los_eligible_flag") == 1)
    rows = gold.select(
        "patient_id",
        F.lit(1).alias("enc"),
        F.col("is_admitted").alias("adm"),
        F.when(cohort, F.col("length_of_stay_days")).otherwise(0).alias("bed"),
        F.lit(0).alias("readm"),
        "encounter_date",
    )
    stays = flags.select(
        "patient_id",
        F.lit(0).alias("enc"),
        F.lit(0).alias("adm"),
        F.lit(0).cast("bigint").alias("bed"),
        F.col("is_30d_readmission").alias("readm"),
        F.lit(None).cast("date").alias("encounter_date"),
    )
    return (
        rows.unionByName(stays)
        .groupBy("patient_id")
        .agg(
            F.sum("enc").cast("bigint").alias("encounters"),
            F.sum("adm").cast("bigint").alias("admitted"),
            F.sum("bed").cast("bigint").alias("bed_days"),
            F.sum("readm").cast("bigint").alias("readmissions"),
            F.min("encounter_date").alias("first_encounter_date"),
            F.max("encounter_date").alias("last_encounter_date"),
        )
    )


def frequent_attenders(gold: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` patients with the most gold rows (ties by ID), ranked 1..k."""
    counts = (
        gold.filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("encounters"), _count_if(F.col("is_admitted") == 1).alias("admitted"))
    )
    order = [F.col("encounters").desc(), F.col("patient_id").asc()]
    top = counts.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("attender_rank"), "patient_id", "encounters", "admitted")


def approx_distinct_patients(gold: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct non-null patients, and the exact row count."""
    return gold.agg(
        F.approx_count_distinct("patient_id", rsd).cast("double").alias("distinct_patients_estimate"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def approx_los_percentiles(
    gold: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.95, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate cohort LOS percentiles (rank error about 1/accuracy); no rows on an empty cohort."""
    approx = stay_cohort(gold).agg(
        F.percentile_approx("length_of_stay_days", list(quantiles), accuracy).alias("values")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (
        approx.filter(F.col("values").isNotNull())
        .select(F.explode(F.arrays_zip(qs.alias("quantile"), F.col("values").alias("los_days"))).alias("p"))
        .select(F.col("p.quantile").alias("quantile"), F.col("p.los_days").cast("bigint").alias("los_days"))
    )


def approx_median_los_by_department(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Cohort stays and approximate median LOS per department."""
    return stay_cohort(gold).groupBy("department").agg(
        F.count(F.lit(1)).alias("stays"),
        F.percentile_approx("length_of_stay_days", 0.5, accuracy).cast("bigint").alias("median_los"),
    )


def length_of_stay_outliers(gold: DataFrame, percent: int = 99) -> DataFrame:
    """Admitted valid spells longer than their department's exact ``percent``-th percentile of stay.

    The percentile is the shortest stay that at least ``percent`` in a
    hundred of the department's spells do not exceed. It is read off the
    counts per stay length, so no department is gathered into one task.
    """
    cohort = stay_cohort(gold)
    lengths = cohort.groupBy("department", "length_of_stay_days").agg(F.count(F.lit(1)).alias("_n"))
    department = Window.partitionBy("department")
    counted = lengths.withColumns(
        {
            "_upto": F.sum("_n").over(department.orderBy("length_of_stay_days")),
            "_all": F.sum("_n").over(department),
        }
    )
    limits = (
        counted.filter(F.col("_upto") * 100 >= F.col("_all") * percent)
        .groupBy(F.col("department").alias("_department"))
        .agg(F.min("length_of_stay_days").alias(f"p{percent}_days"))
    )
    longer = F.col("department").eqNullSafe(F.col("_department")) & (
        F.col("length_of_stay_days") > F.col(f"p{percent}_days")
    )
    return cohort.join(limits, longer).select(
        "encounter_id",
        "patient_id",
        "department",
        "primary_diagnosis",
        "severity_level",
        "admission_date",
        "discharge_date",
        "length_of_stay_days",
        f"p{percent}_days",
    )


def reporting_completeness(encounters: DataFrame) -> DataFrame:
    """How much of each month's encounters was known after how many months.

    ``encounters`` has one row per encounter with ``encounter_date`` and
    ``known_at``, when its first record arrived. Months of arrival are those
    of UTC; the delay is negative for records that came ahead of their month.
    """
    known = F.to_utc_timestamp("known_at", F.current_timezone())
    delay = (F.year(known) - F.year("encounter_date")) * 12 + F.month(known) - F.month("encounter_date")
    counts = (
        encounters.filter(F.col("encounter_date").isNotNull())
        .groupBy(F.trunc("encounter_date", "month").alias("encounter_month"), delay.cast("int").alias("delay_months"))
        .agg(F.count(F.lit(1)).alias("new_encounters"))
    )
    month = Window.partitionBy("encounter_month")
    upto = F.sum("new_encounters").over(month.orderBy("delay_months"))
    return counts.withColumn("known_encounters", upto).withColumn(
        "known_share", _ratio(F.col("known_encounters"), F.sum("new_encounters").over(month))
    )
