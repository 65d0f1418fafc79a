"""Standardise raw text, parse dates and check spells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.dates import parse_dmy
from wardline.functions.text import standard_text
from wardline.schema import DATE_COLUMNS, LOADED_AT, LOWERCASE_COLUMNS, RAW_COLUMNS, RAW_ORDER_COLUMNS

RAW_ORDER = "raw_order"


def raw_order_key(df: DataFrame) -> Column:
    """A struct that sorts rows in raw order: raw values ascending, nulls last.

    Each column contributes a (missing, value) pair, so comparing the struct
    puts present values before nulls, compares text by code point and puts
    false before true. Rows equal on it are identical in every raw column.
    """
    fields = []
    for name in RAW_ORDER_COLUMNS:
        value = df[name] if name in df.columns else F.lit(None).cast("timestamp")
        fields.append(value.isNull().alias(f"{name}_missing"))
        fields.append(value.alias(name))
    return F.struct(*fields)


def standardise(raw: DataFrame, order: Column | None = None) -> DataFrame:
    """Trimmed text for the eleven raw columns, empty text as null.

    Identifiers, categories and the admitted flag are lower-cased; dates and
    length of stay keep their case. ``loaded_at`` and the raw-order key are
    carried along for later tie-breaks; ``order`` may name a column that numbers the
    rows in raw order instead.
    """
    types = {f.name: f.dataType for f in raw.schema.fields}
    cols = [
        standard_text(F.col(c), lower=c in LOWERCASE_COLUMNS, dtype=types[c]).alias(c) for c in RAW_COLUMNS
    ]
    loaded = F.col(LOADED_AT) if LOADED_AT in raw.columns else F.lit(None).cast("timestamp")
    return raw.select(*cols, loaded.alias(LOADED_AT), (raw_order_key(raw) if order is None else order).alias(RAW_ORDER))


def parse_dates(std: DataFrame) -> DataFrame:
    """Add ``<date>_parsed`` for the three day-month-year texts (null when unreadable).

    The dates come as the one row of an inlined array. As plain columns, Spark would move every later filter on
    them in front of this step and trim and parse the texts again for each mention of a date.
    """
    dates = F.struct(*(parse_dmy(F.col(c)).alias(f"{c}_parsed") for c in DATE_COLUMNS))
    return std.select("*", F.inline(F.array(dates)))


def flag_spell_dates(parsed: DataFrame) -> DataFrame:
    """Add ``has_discharge_date`` and ``is_discharge_on_or_after_admission`` (0/1, never null).

    The second flag takes the first rule that matches: no admission date
    gives 1, no discharge date gives 0, else discharge on or after admission.
    """
    admission = F.col("admission_date_parsed")
    discharge = F.col("discharge_date_parsed")
    return parsed.withColumns(
        {
            "has_discharge_date": discharge.isNotNull().cast("int"),
            "is_discharge_on_or_after_admission": F.when(admission.isNull(), 1)
            .when(discharge.isNull(), 0)
            .when(discharge >= admission, 1)
            .otherwise(0),
        }
    )


def _passes(flagged: DataFrame) -> Column:
    return (F.col("has_discharge_date") == 1) & (F.col("is_discharge_on_or_after_admission") == 1)


def valid_spells(flagged: DataFrame) -> DataFrame:
    """Rows with a discharge date on or after admission (a missing admission passes), any type."""
    return flagged.filter(_passes(flagged))


def rejected_spells(flagged: DataFrame) -> DataFrame:
    """Rows the spell checks drop, with ``reason``: missing_discharge or discharge_before_admission."""
    reason = F.when(F.col("discharge_date_parsed").isNull(), F.lit("missing_discharge")).otherwise(
        F.lit("discharge_before_admission")
    )
    return flagged.filter(~_passes(flagged)).withColumn("reason", reason)
