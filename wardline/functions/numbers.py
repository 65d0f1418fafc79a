"""Number expressions: safe integer casts and the KPI text format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_int(text: Column) -> Column:
    """Read text as an integer, or null.

    Plain integers are read directly; decimal or exponent forms (``5.0``,
    ``5.5``, ``1e1``) are rounded half away from zero. Anything else is null.
    """
    as_decimal = F.round(text.try_cast("decimal(38,10)"), 0)
    return F.coalesce(text.try_cast("int"), as_decimal.try_cast("int"))


def rounded(value: Column, decimals: int) -> Column:
    """Round a double to ``decimals`` places as round(x * 10^n) / 10^n, halves away from zero."""
    scale = float(10**decimals)
    return F.round(value.cast("double") * F.lit(scale), 0) / F.lit(scale)


def kpi_text(value: Column, decimals: int) -> Column:
    """Render a rounded double as plain decimal text.

    Trailing zeros are dropped but one decimal digit is kept, and exponent
    form is never used: 0.5, 5.0, 0.214286, 0.0005.
    """
    fixed = rounded(value, decimals).cast(f"decimal(38,{decimals})").cast("string")
    trimmed = F.regexp_replace(fixed, "0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
