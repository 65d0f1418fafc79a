"""The category vocabulary (``code_map``) and lookups through it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.text import strip_spaces


class VocabularyError(ValueError):
    """A vocabulary that cannot serve as a lookup."""


class Vocabulary:
    """A validated ``(domain, raw_value, canonical_value)`` lookup relation."""

    def __init__(self, table: DataFrame):
        self.table = table

    def domain(self, name: str) -> DataFrame:
        """The ``(raw_value, canonical_value)`` pairs of one domain; Spark broadcasts them while they are small."""
        return self.table.filter(F.col("domain") == F.lit(name)).select("raw_value", "canonical_value")

    def lookup(self, df: DataFrame, column: str, domain: str, output: str) -> DataFrame:
        """Left-join ``df[column]`` to the domain's raw values; ``output`` is the canonical value or null."""
        pairs = self.domain(domain).toDF("_spelling", output)
        return df.join(pairs, F.col(column) == F.col("_spelling"), "left").drop("_spelling")


def validate(code_map: DataFrame) -> Vocabulary:
    """Check every domain can serve as a lookup and wrap it.

    Within a domain every raw_value must be non-null, already trimmed and
    lower-case, and occur once; otherwise a :class:`VocabularyError` names the
    domain. The check is one aggregation returning one row per domain.
    """
    table = code_map.select("domain", "raw_value", "canonical_value")
    normalised = F.lower(strip_spaces(F.col("raw_value")))
    stats = (
        table.groupBy("domain")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("raw_value").alias("distinct_values"),
            F.count_if(F.col("raw_value").isNull()).alias("null_values"),
            F.count_if(F.col("raw_value") != normalised).alias("unnormalised_values"),
        )
        .collect()
    )
    problems = []
    for s in stats:
        if s["null_values"]:
            problems.append(f"{s['domain']}: null raw_value")
        if s["unnormalised_values"]:
            problems.append(f"{s['domain']}: raw_value not trimmed and lower-case")
        if s["rows"] - s["null_values"] != s["distinct_values"]:
            problems.append(f"{s['domain']}: repeated raw_value")
    if problems:
        raise VocabularyError("unusable vocabulary: " + "; ".join(problems))
    return Vocabulary(table)


def load_code_map(spark: SparkSession, source: str, fmt: str = "parquet") -> Vocabulary:
    """Read and validate a ``code_map`` table."""
    df = spark.table(source) if fmt == "table" else spark.read.format(fmt).load(source)
    return validate(df)
