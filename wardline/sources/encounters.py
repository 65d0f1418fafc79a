"""Readers for raw encounter extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.text import as_text
from wardline.schema import LOADED_AT, RAW_COLUMNS


class MissingColumnError(ValueError):
    """A raw extract lacks a required column."""


def require_columns(df: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Check that every required column exists (exact names) and keep only those."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnError(f"raw extract lacks required column(s): {', '.join(missing)}")
    return df.select(*columns)


def raw_with_arrival(df: DataFrame) -> DataFrame:
    """The eleven required columns plus ``loaded_at`` (null when the extract has none)."""
    base = require_columns(df)
    if LOADED_AT in df.columns:
        return df.select(*RAW_COLUMNS, LOADED_AT)
    return base.withColumn(LOADED_AT, F.lit(None).cast("timestamp"))


def read_encounters(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw extract by path (or table name when ``fmt`` is ``"table"``).

    Returns the eleven required columns unchanged; any other column is
    dropped. Fails naming a missing column.
    """
    df = spark.table(source) if fmt == "table" else spark.read.format(fmt).load(source)
    return require_columns(df)


def read_raw(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw extract keeping ``loaded_at`` for tie order (see :func:`raw_with_arrival`)."""
    df = spark.table(source) if fmt == "table" else spark.read.format(fmt).load(source)
    return raw_with_arrival(df)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """Up to ``n`` rows of the extract, all columns, for a first look.

    Which rows is open unless ``order_by`` names columns to take the first
    rows by (useful when comparing two systems).
    """
    if order_by:
        return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)
    return df.limit(n)


def as_text_extract(df: DataFrame) -> DataFrame:
    """An extract with every required value as text (booleans true/false, numbers in decimal).

    Columns are matched by name; extras other than ``loaded_at`` are dropped.
    Used to merge extracts whose column types differ.
    """
    typed = raw_with_arrival(df)
    fields = {f.name: f.dataType for f in typed.schema.fields}
    cols = [as_text(F.col(c), fields[c]).alias(c) for c in RAW_COLUMNS]
    return typed.select(*cols, F.col(LOADED_AT))


def union_extracts(*extracts: DataFrame) -> DataFrame:
    """One all-text raw input from several extracts, aligned by column name."""
    texts = [as_text_extract(df) for df in extracts]
    out = texts[0]
    for other in texts[1:]:
        out = out.unionByName(other)
    return out
