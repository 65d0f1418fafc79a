"""KPIs and readmission flags after each batch against a rebuild from all rows so far."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from wardline import jobs
from wardline.operators import kpis, readmission
from wardline.plans.cleaning import CleaningRun
from wardline.plans.figures import PublishedFigures
from wardline.plans.merged_silver import MergedSilver
from wardline.sources.vocabulary import load_code_map

STAY = ("encounter_id", "patient_id", "admission_date", "discharge_date", "previous_discharge_date", "is_30d_readmission")


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_updates_equal_rebuilds(spark, data_dir, scratch_dir):
    small = os.path.join(data_dir, "sf0.001")
    vocab = load_code_map(spark, os.path.join(small, "code_map.parquet"))
    raw = jobs.raw_table(spark, small).persist()
    # The first batch arrived before any encounter of the reporting year.
    ends = [F.to_timestamp(F.lit(day)) for day in ("2024-10-20", "2025-07-01", "2025-10-01", "2030-01-01")]
    silver = MergedSilver(spark, f"{scratch_dir}/silver", vocab)
    figures = PublishedFigures(spark, f"{scratch_dir}/figures")
    start, before = F.to_timestamp(F.lit("2000-01-01")), {}
    for k, end in enumerate(ends, 1):
        silver.apply(raw.filter((F.col("loaded_at") >= start) & (F.col("loaded_at") < end)), f"until {k}")
        start = end
        if k == 2:
            continue  # two batches are caught up on at once
        figures.update(silver)
        gold = CleaningRun(raw.filter(F.col("loaded_at") < end), vocab).gold.persist()
        assert _bag(figures.kpi_results()) == _bag(kpis.kpi_results(gold))
        flags = readmission.readmission_flags(gold).select(*STAY, "encounter_date", "department", "primary_diagnosis", "severity_level").collect()
        now = {(r.encounter_id, *r[1:4], *r[6:]): r for r in flags}
        if k == 4:
            # Renumbered IDs aside, each stay is known by its ID here; both tables must agree on those.
            changed = {key for key in now if key in before and now[key][5] != before[key][5]}
            found = {tuple(r[:4]) for r in figures.flag_revisions().filter("batch = 4").select(*STAY).collect()}
            assert changed and {key[:4] for key in changed} <= found
        before = now
    assert figures.kpi_history().select("batch").distinct().count() == 4
    assert figures.kpi_history().filter("batch = 1").count() == 7


def test_monthly_history_ends_at_the_current_kpis(spark, data_dir):
    small = os.path.join(data_dir, "sf0.001")
    history = jobs.kpi_revision_history(spark, small).persist()
    last = history.agg(F.max("as_of_month")).first()[0]
    assert _bag(history.filter(F.col("as_of_month") == F.lit(last)).drop("as_of_month")) == _bag(jobs.kpi_results_job(spark, small))
    volumes = [int(r[0]) for r in history.filter("kpi_name = 'kpi_1'").orderBy("as_of_month").select("kpi_value").collect()]
    assert volumes == sorted(volumes)
    flips = {}
    for r in jobs.readmission_flag_revisions(spark, small).orderBy("changed_month").collect():
        flips.setdefault((r.encounter_id, r.patient_id, r.admission_date, r.discharge_date), []).append(r.is_30d_readmission)
    assert flips and all(a != b for row in flips.values() if len(row) < 3 for a, b in zip(row, row[1:]))
