"""Publish the silver (all years) and gold (reporting period) encounter tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.rules import valid_spell
from wardline.schema import EMERGENCY_TYPE, HIGH_ACUITY_LEVELS, PERIOD_END, PERIOD_START, SILVER_COLUMNS

_SILVER_TYPES = {
    "encounter_date": "date",
    "admission_date": "date",
    "discharge_date": "date",
    "is_admitted": "int",
    "length_of_stay_days": "int",
}


def publish_silver(synthetic: DataFrame) -> DataFrame:
    """The eleven published silver columns; ``encounter_id`` is the cleaned (possibly synthetic) ID."""
    cols = []
    for name in SILVER_COLUMNS:
        src = "encounter_id_clean" if name == "encounter_id" else name
        cols.append(F.col(src).cast(_SILVER_TYPES.get(name, "string")).alias(name))
    return synthetic.select(*cols)


def gold_flags(df: DataFrame) -> DataFrame:
    """The KPI helper flags, all derived from silver columns (0/1, never null)."""
    spell = valid_spell(F.col("admission_date"), F.col("discharge_date"))
    return df.withColumns(
        {
            "los_eligible_flag": spell.cast("int"),
            "readmission_eligible_flag": (spell & (F.col("is_admitted") == 1)).cast("int"),
            "is_high_acuity": F.col("severity_level").isin(*HIGH_ACUITY_LEVELS).cast("int"),
            "is_emergency": (F.col("encounter_type") == F.lit(EMERGENCY_TYPE)).cast("int"),
        }
    )


def in_period(start: datetime.date, end: datetime.date):
    date = F.col("encounter_date")
    return date.isNotNull() & (date >= F.lit(start)) & (date < F.lit(end))


def publish_gold(
    silver: DataFrame, start: datetime.date = PERIOD_START, end: datetime.date = PERIOD_END
) -> DataFrame:
    """Silver rows with start <= encounter_date < end, LOS as bigint, plus the helper flags."""
    gold = silver.filter(in_period(start, end)).withColumn(
        "length_of_stay_days", F.col("length_of_stay_days").cast("bigint")
    )
    return gold_flags(gold)


def stay_cohort(gold: DataFrame) -> DataFrame:
    """Admitted gold rows with a valid spell: the population of the length-of-stay measures."""
    return gold.filter((F.col("is_admitted") == 1) & (F.col("los_eligible_flag") == 1))
