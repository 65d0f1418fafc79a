"""Every raw row's way through cleaning, on hand-worked rows and against the published tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from wardline import jobs
from wardline.sources.vocabulary import load_code_map


@pytest.mark.parametrize("tables", ["sf0.001"])
def test_published_rows_are_silver_and_gold(spark, data_dir, tables):
    small = os.path.join(data_dir, tables)
    lineage = jobs.raw_row_lineage(spark, small).persist()
    raw = jobs.read_encounters(spark, small).count()
    assert lineage.select("bronze_row_id").distinct().count() == lineage.count() == raw
    published = lineage.filter("outcome = 'published'")
    assert published.filter("kept_bronze_row_id <> bronze_row_id").count() == 0
    for rows, table in ((published, jobs.silver_encounters), (published.filter("in_gold = 1"), jobs.gold_encounters)):
        ids = Counter(r[0] for r in rows.select("encounter_id").collect())
        assert ids == Counter(r[0] for r in table(spark, small).select("encounter_id").collect())
    reasons = jobs.rejected_spells(spark, small).groupBy("reason").count().collect()
    outcomes = {r[0]: r[1] for r in lineage.groupBy("outcome").count().collect()}
    assert {r[0]: r[1] for r in reasons}.items() <= outcomes.items()
    kept = published.select(F.col("bronze_row_id").alias("k"), F.col("encounter_id").alias("e"))
    strays = lineage.filter("outcome = 'duplicate'").join(kept, F.col("k") == F.col("kept_bronze_row_id"), "left")
    assert strays.filter("k IS NULL OR NOT encounter_id <=> e").count() == 0
