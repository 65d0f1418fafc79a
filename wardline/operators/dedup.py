"""Deduplicate on the eleven cleaned business keys, keeping the first row in raw order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardline.functions.numbers import safe_int
from wardline.operators.sequencing import sequence_within
from wardline.operators.standardise import RAW_ORDER
from wardline.schema import BUSINESS_KEYS

# How the enriched valid-spell columns map to the published business keys.
_KEY_SOURCES = {
    "encounter_id": "encounter_id",
    "patient_id": "patient_id",
    "encounter_date": "encounter_date_parsed",
    "encounter_type": "encounter_type_final",
    "admission_date": "admission_date_parsed",
    "discharge_date": "discharge_date_parsed",
    "department": "department_final",
    "primary_diagnosis": "primary_diagnosis_final",
    "severity_level": "severity_level_final",
    "is_admitted": "is_admitted_final",
    "length_of_stay_days": "length_of_stay_days_final",
}


def business_rows(enriched: DataFrame) -> DataFrame:
    """The eleven business keys, named as silver publishes them, plus the raw-order key."""
    return enriched.select(*[F.col(src).alias(key) for key, src in _KEY_SOURCES.items()], F.col(RAW_ORDER))


# Ranks generated per task when a group's ranks are expanded.
RANKS_PER_CHUNK = 50_000


def copied_rows(rows: DataFrame) -> DataFrame:
    """The rows that share their business keys with another row, so that only these need ranking.

    Groups are found by a hash of the keys, which is all that is counted. Where two groups share a hash, a row without
    a copy may come along; it is then the only one in its group.
    """
    group = F.xxhash64(*BUSINESS_KEYS)
    groups = rows.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1").select("_group")
    return rows.join(groups, group == F.col("_group"), "left_semi")


def ranked_rows(rows: DataFrame) -> DataFrame:
    """Rank rows within groups equal on all business keys (null equal to null), in raw order.

    Keeps every input column and adds ``rn`` (1..k) and
    ``duplicate_row_flag`` (1 when rn > 1). Groups of copies are split
    across tasks (see :mod:`wardline.operators.sequencing`).
    """
    ranked = sequence_within(rows, list(BUSINESS_KEYS), [F.col(RAW_ORDER).asc()], seq="rn")
    return ranked.withColumn("duplicate_row_flag", (F.col("rn") > 1).cast("int"))


def duplicate_flags(rows: DataFrame) -> DataFrame:
    """The business keys of every row with its rank ``rn`` in its group and ``duplicate_row_flag``.

    Rows of one group agree on every output column, so the ranks follow
    from the group sizes: a group of k rows yields ranks 1..k. Sizes come
    from one aggregation with partial aggregates; the ranks are expanded in
    chunks of at most ``RANKS_PER_CHUNK`` that are spread over tasks first,
    so even a group holding a third of all rows is expanded by many tasks.
    """
    sizes = rows.groupBy(*BUSINESS_KEYS).agg(F.count(F.lit(1)).alias("_k"))
    last_chunk = F.floor((F.col("_k") - 1) / F.lit(RANKS_PER_CHUNK))
    chunks = sizes.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)).alias("_chunk"))
    # An explicit partition count: adaptive execution would merge the small
    # chunk rows into a few partitions by their size before the expansion.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(tasks, *[F.col(k) for k in BUSINESS_KEYS], F.col("_chunk"))
    first = F.col("_chunk") * F.lit(RANKS_PER_CHUNK) + 1
    last = F.least(F.col("_k"), first + F.lit(RANKS_PER_CHUNK - 1))
    ranks = spread.select(*BUSINESS_KEYS, F.explode(F.sequence(first, last)).alias("rn"))
    return ranks.withColumn("duplicate_row_flag", (F.col("rn") > 1).cast("int"))


def deduplicate(rows: DataFrame) -> DataFrame:
    """One row per business-key group: the one first in raw order.

    An aggregation taking the smallest raw-order key per group; the partial
    aggregate before the shuffle collapses even a very large group of copies
    to one row per input partition.
    """
    return rows.groupBy(*BUSINESS_KEYS).agg(F.min(RAW_ORDER).alias(RAW_ORDER))


def first_arrivals(rows: DataFrame) -> DataFrame:
    """One row per business-key group with ``known_at``, the earliest arrival of any of its copies."""
    return rows.groupBy(*BUSINESS_KEYS).agg(F.min(f"{RAW_ORDER}.loaded_at").alias("known_at"))


def source_columns(df: DataFrame) -> DataFrame:
    """Add ``source_length_of_stay_days`` and ``source_loaded_at`` from the row's raw-order key."""
    raw_los = F.col(f"{RAW_ORDER}.length_of_stay_days")
    los_type = df.schema[RAW_ORDER].dataType["length_of_stay_days"].dataType
    los = safe_int(raw_los) if isinstance(los_type, StringType) else raw_los.cast("int")
    return df.withColumns(
        {"source_length_of_stay_days": los, "source_loaded_at": F.col(f"{RAW_ORDER}.loaded_at")}
    )


def duplicate_rows(ranked: DataFrame) -> DataFrame:
    """The rows deduplication removes (rn of 2 or more), from :func:`ranked_rows`."""
    return ranked.filter(F.col("duplicate_row_flag") == 1)
