"""Text standardising expressions."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType

# Every character of Unicode category Zs (space, no-break space, the
# typographic spaces and the like), derived from the category itself. Tabs
# and newlines are not in Zs.
SPACE_SEPARATORS = "".join(chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) == "Zs")


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing Unicode space separators (category Zs).

    ASCII text, which has as many bytes as characters, can only hold plain
    spaces. Trimming just these takes a fraction of the time that looking up
    every character in a set does.
    """
    ascii_only = F.octet_length(col) == F.char_length(col)
    return F.when(ascii_only, F.trim(col)).otherwise(F.trim(col, F.lit(SPACE_SEPARATORS)))


def as_text(col: Column, dtype: DataType | None = None) -> Column:
    """Cast any atomic value to text: booleans as true/false, numbers in decimal."""
    if isinstance(dtype, BooleanType):
        return F.when(col, F.lit("true")).when(~col, F.lit("false"))
    return col.cast("string")


def standard_text(col: Column, lower: bool, dtype: DataType | None = None) -> Column:
    """Text, outer spaces removed, optionally lower-cased, empty text as null."""
    text = strip_spaces(as_text(col, dtype))
    if lower:
        text = F.lower(text)
    return F.nullif(text, F.lit(""))
