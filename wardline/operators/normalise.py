"""Map category spellings to standard values and fill placeholders."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.schema import CATEGORY_COLUMNS, PLACEHOLDERS
from wardline.sources.vocabulary import Vocabulary


def normalise(df: DataFrame, vocab: Vocabulary, column: str, domain: str | None = None) -> DataFrame:
    """Add ``<column>_clean``: the canonical value of the standardised text, or null.

    A left lookup on exact equality, so the row count is unchanged.
    """
    return vocab.lookup(df, column, domain or column, f"{column}_clean")


def normalise_admitted(df: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Add ``is_admitted_clean`` int: 1 for true, 0 for false, null for anything else."""
    out = vocab.lookup(df, "is_admitted", "is_admitted", "is_admitted_clean")
    return out.withColumn("is_admitted_clean", F.col("is_admitted_clean").try_cast("int"))


def normalise_categories(
    df: DataFrame, vocab: Vocabulary, columns: Sequence[str] = CATEGORY_COLUMNS, admitted: bool = True
) -> DataFrame:
    """Look up every category column (and the admitted flag) in the vocabulary."""
    for column in columns:
        df = normalise(df, vocab, column)
    if admitted:
        df = normalise_admitted(df, vocab)
    return df


def flag_missing_categories(df: DataFrame) -> DataFrame:
    """Add ``flag_missing_<x>`` = 1 when a category found no standard value, else 0."""
    names = {
        "encounter_type": "flag_missing_encounter_type",
        "department": "flag_missing_department",
        "primary_diagnosis": "flag_missing_diagnosis",
        "severity_level": "flag_missing_severity",
    }
    return df.withColumns({flag: F.col(f"{c}_clean").isNull().cast("int") for c, flag in names.items()})


def impute_categories(df: DataFrame, placeholders: Mapping[str, str] = PLACEHOLDERS) -> DataFrame:
    """Add ``<x>_final``: the standard value, or the column's placeholder when unmatched."""
    return df.withColumns(
        {f"{c}_final": F.coalesce(F.col(f"{c}_clean"), F.lit(p)) for c, p in placeholders.items()}
    )
