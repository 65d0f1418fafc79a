"""Business rules: length of stay, admission status and KPI eligibility."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.numbers import safe_int
from wardline.schema import ADMITTED_TYPES, NOT_ADMITTED_TYPES


def valid_spell(admission: Column, discharge: Column) -> Column:
    """Both dates present and discharge on or after admission."""
    return admission.isNotNull() & discharge.isNotNull() & (discharge >= admission)


def recompute_los(df: DataFrame) -> DataFrame:
    """Add ``length_of_stay_days_final``: days from admission to discharge for a valid spell, else null.

    The source length of stay is never used, not even as a fallback.
    """
    adm, dis = F.col("admission_date_parsed"), F.col("discharge_date_parsed")
    return df.withColumn(
        "length_of_stay_days_final", F.when(valid_spell(adm, dis), F.datediff(dis, adm)).cast("int")
    )


def flag_los_mismatch(df: DataFrame) -> DataFrame:
    """Add ``length_of_stay_days_int`` (source value as an integer) and ``los_mismatch_flag``.

    The flag is 1 when the source value is missing, or when both values exist
    and differ; a source value with no computed value gives 0.
    """
    source = safe_int(F.col("length_of_stay_days"))
    computed = F.col("length_of_stay_days_final")
    flag = (
        F.when(F.col("length_of_stay_days_int").isNull(), 1)
        .when(computed.isNotNull() & (F.col("length_of_stay_days_int") != computed), 1)
        .otherwise(0)
    )
    return df.withColumn("length_of_stay_days_int", source).withColumn("los_mismatch_flag", flag)


def derive_admission(df: DataFrame, admitted_types: Sequence[str] = ADMITTED_TYPES) -> DataFrame:
    """Add ``is_admitted_final``: 1 when the standard type is an admitting type, else 0."""
    return df.withColumn(
        "is_admitted_final", F.col("encounter_type_final").isin(*admitted_types).cast("int")
    )


def flag_admission_conflict(
    df: DataFrame,
    admitted_types: Sequence[str] = ADMITTED_TYPES,
    not_admitted_types: Sequence[str] = NOT_ADMITTED_TYPES,
) -> DataFrame:
    """Add ``is_admitted_inconsistent_flag``: the source flag contradicts the standard type.

    A null source flag or an unknown type gives 0.
    """
    source = F.col("is_admitted_clean")
    kind = F.col("encounter_type_final")
    flag = (
        F.when((source == 1) & kind.isin(*not_admitted_types), 1)
        .when((source == 0) & kind.isin(*admitted_types), 1)
        .otherwise(0)
    )
    return df.withColumn("is_admitted_inconsistent_flag", flag)


def flag_eligibility(df: DataFrame) -> DataFrame:
    """Add ``los_eligible_flag`` (valid spell) and ``readmission_eligible_flag`` (valid and admitted)."""
    spell = valid_spell(F.col("admission_date_parsed"), F.col("discharge_date_parsed"))
    return df.withColumns(
        {
            "los_eligible_flag": spell.cast("int"),
            "readmission_eligible_flag": (spell & (F.col("is_admitted_final") == 1)).cast("int"),
        }
    )
