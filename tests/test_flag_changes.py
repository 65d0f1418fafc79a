"""Readmission flags of many states of a table, found in one pass, against the flags of each state by itself."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from wardline.operators import readmission
from wardline.schema import SILVER_SCHEMA

SCHEMA = f"{SILVER_SCHEMA}, valid_from bigint, valid_to bigint"


def _stays():
    """Made-up stays: a patient with most of them, some without a patient, and some that later states don't have."""
    pick = random.Random(1)
    for i in range(400):
        day = datetime.date(2025, 1, 1) + datetime.timedelta(pick.randrange(360))
        end = day + datetime.timedelta(pick.randrange(6))
        since = pick.randrange(1, 7)
        patient = pick.choice(["placeholder"] * 8 + ["a", "b", None])
        yield (f"e{i:03}", patient, day, "Inpatient", day, end, "ICU", "Stroke", "High", 1, 0, since, since + 2 if i % 9 == 0 else None)


def test_one_pass_finds_the_flags_of_every_state(spark, monkeypatch):
    stored = []
    keep = readmission.materialise
    monkeypatch.setattr(readmission, "materialise", lambda df, name: stored.append(keep(df, name)) or stored[-1])
    stays = spark.createDataFrame(list(_stays()), SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        changes = readmission.readmission_flag_changes(stays, range(7)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    # The placeholder patient has new stays in every state; each is still moved once.
    assert [df.count() for df in stored] == [400]
    assert stored[0].select("_partition").distinct().count() > 1

    expected, before = set(), {}
    for state in range(1, 7):
        now = stays.filter((F.col("valid_from") <= state) & (F.col("valid_to").isNull() | (F.col("valid_to") > state)))
        flags = readmission.readmission_flags(now.withColumn("readmission_eligible_flag", F.lit(1))).collect()
        found = {r.encounter_id: r.is_30d_readmission for r in flags}
        previous = {r.encounter_id: r.previous_discharge_date for r in flags}
        expected |= {(i, state, flag, before.get(i), previous[i]) for i, flag in found.items() if before.get(i) != flag}
        before = found
    got = [(r.encounter_id, r.batch, r.is_30d_readmission, r.flag_before, r.previous_discharge_date) for r in changes]
    assert len(got) == len(set(got)) and set(got) == expected
