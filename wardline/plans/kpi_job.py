"""KPI jobs: the stored ``kpi_results`` table and KPIs for every calendar year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators import kpis, publish
from wardline.operators.readmission import readmission_flags
from wardline.plans.cleaning import CleaningRun
from wardline.session import materialise
from wardline.sources.sinks import write_kpi_results, write_table


def materialise_gold(run: CleaningRun, target: str | None = None) -> DataFrame:
    """Gold, computed once: written to ``target`` when given, else stored in the checkpoint folder.

    The ten KPIs read gold five times; materialising it keeps the cleaning
    flow from running five times and cuts lineage for fault tolerance.
    """
    if target:
        return write_table(run.gold, target)
    return materialise(run.gold, "gold")


def kpi_results_job(run: CleaningRun, target: str, gold_target: str | None = None) -> DataFrame:
    """Compute the ten KPIs from the raw extract and store them at ``target``, replacing old rows.

    Returns the stored table as read back.
    """
    gold = materialise_gold(run, gold_target)
    return write_kpi_results(kpis.kpi_results(gold), target)


def yearly_kpi_results(run: CleaningRun) -> DataFrame:
    """The ten KPIs per calendar year of the silver encounter dates.

    Gold for year Y is silver within [Y-01-01, (Y+1)-01-01); every measure
    groups by ``period_year`` and readmission histories are split per year,
    so all years are computed in the same jobs rather than one job per year.
    """
    silver = run.silver.filter(F.col("encounter_date").isNotNull())
    yearly = publish.gold_flags(
        silver.withColumn("period_year", F.year("encounter_date").cast("int")).withColumn(
            "length_of_stay_days", F.col("length_of_stay_days").cast("bigint")
        )
    )
    yearly = materialise(yearly, "gold-by-year")
    flags = readmission_flags(yearly, by=["period_year"])
    return kpis.kpi_results(yearly, by=["period_year"], flags=flags).select(
        "period_year", "kpi_name", "kpi_value", "kpi_key"
    )
