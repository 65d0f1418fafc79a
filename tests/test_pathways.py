"""Spells, next admissions, outliers and completeness against plain Python over small built rows."""

from __future__ import annotations

import datetime
import os
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from wardline import jobs
from wardline.operators import pathways, reports

DAY = datetime.timedelta(days=1)
START = datetime.date(2025, 1, 1)


def _gold(spark, n=600):
    # Made-up encounters; one placeholder patient holds a third of them, some have none.
    rnd = random.Random(5)
    rows = []
    for i in range(n):
        patient = "pat0" if rnd.random() < 0.33 else rnd.choice([None, *[f"pat{k}" for k in range(1, 40)]])
        day = START + DAY * rnd.randrange(300)
        stay = rnd.choice([0, 1, 2, 9])
        admitted = rnd.randrange(2)
        emergency = rnd.randrange(2)
        rows.append((f"e{i}", patient, day, day, day + DAY * stay, "ICU", "Other", "Low", admitted, stay, 1, emergency))
    return rows, spark.createDataFrame(
        rows,
        "encounter_id string, patient_id string, encounter_date date, admission_date date, discharge_date date,"
        "department string, primary_diagnosis string, severity_level string, is_admitted int,"
        "length_of_stay_days bigint, los_eligible_flag int, is_emergency int",
    )


def test_spells_cover_the_days_of_their_stays(spark):
    rows, gold = _gold(spark)
    stays = defaultdict(list)
    for r in rows:
        if r[8] and r[1]:
            stays[r[1]].append((r[3], r[4]))
    want = []
    for patient, spans in stays.items():
        spells = []
        for first, last in sorted(spans):
            if spells and first <= spells[-1][1]:
                spell = spells[-1]
                spell[1], spell[2], spell[3] = max(spell[1], last), spell[2] + 1, spell[3] + (last - first).days
            else:
                spells.append([first, last, 1, (last - first).days])
        want += [(patient, a, b, n, (b - a).days, days - (b - a).days) for a, b, n, days in spells]
    got = [tuple(r) for r in pathways.continuous_spells(gold).collect()]
    assert sorted(got) == sorted(want)


def test_next_admission_of_each_emergency(spark):
    rows, gold = _gold(spark)
    want = Counter()
    for r in rows:
        if r[11]:
            later = [s[3] for s in rows if s[8] and r[1] and s[1] == r[1] and s[3] >= r[2]]
            want[r[0], min(later, default=None), (min(later) - r[2]).days if later else None] += 1
    found = pathways.emergency_to_admission(gold)
    got = Counter(tuple(r) for r in found.select("encounter_id", "next_admission_date", "days_to_admission").collect())
    assert got == want


def test_outliers_exceed_the_exact_percentile(spark):
    _, gold = _gold(spark, 1)
    base = gold.drop("length_of_stay_days", "department", "is_admitted").withColumn("is_admitted", F.lit(1))
    # 200 stays of 1 to 200 days: 198 is the 99th percentile. With 99 rows or fewer nothing is listed.
    long = base.crossJoin(spark.range(1, 201).toDF("length_of_stay_days")).withColumn("department", F.lit("ICU"))
    few = base.crossJoin(spark.range(1, 100).toDF("length_of_stay_days")).withColumn("department", F.lit("Surgery"))
    got = reports.length_of_stay_outliers(long.unionByName(few)).select("length_of_stay_days", "p99_days").collect()
    assert sorted(tuple(r) for r in got) == [(199, 198), (200, 198)]


def test_completeness_counts_every_dated_encounter(spark, data_dir):
    small = os.path.join(data_dir, "sf0.001")
    rows = jobs.reporting_completeness(spark, small).collect()
    dated = jobs.deduplicated_encounters(spark, small).filter("encounter_date IS NOT NULL").count()
    assert sum(r.new_encounters for r in rows) == dated
    last = {}
    for r in sorted(rows, key=lambda r: (r.encounter_month, r.delay_months)):
        assert r.known_share > last.get(r.encounter_month, 0)
        last[r.encounter_month] = r.known_share
    assert set(last.values()) == {1.0}
