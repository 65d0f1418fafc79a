"""Refresh every layer at once and publish each under its table name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from wardline.operators import audit, kpis
from wardline.operators.publish import publish_gold
from wardline.plans.cleaning import CleaningRun
from wardline.sources import outputs
from wardline.sources.sinks import write_kpi_results, write_table
from wardline.sources.vocabulary import Vocabulary

#: Layer and table name, in the order in which each is built from the one before.
LAYERS = {
    "bronze": "encounters_bronze_rowid",
    "silver": "silver_encounters_final",
    "gold": "gold_encounters_final",
    "kpi": "kpi_results",
}


def refresh_layers(raw: DataFrame, vocab: Vocabulary, new_target: Callable[[str], str]) -> DataFrame:
    """Store the numbered raw rows, silver, gold and the KPIs, then let their table names point to the new files.

    ``new_target`` gives an unused path for a table name. Each layer is built from the stored one before, so all stem
    from the same raw rows; the names are switched only when all four are complete. Returns each layer's table name and number of rows.
    """
    spark = raw.sparkSession
    targets = {layer: new_target(table) for layer, table in LAYERS.items()}
    bronze = write_table(audit.bronze_row_ids(raw), targets["bronze"])
    run = CleaningRun(bronze, vocab)
    silver = write_table(run.silver, targets["silver"])
    gold = write_table(publish_gold(silver, run.start, run.end), targets["gold"])
    results = write_kpi_results(kpis.kpi_results(gold), targets["kpi"])
    rows = [(layer, LAYERS[layer], table.count()) for layer, table in zip(LAYERS, (bronze, silver, gold, results))]
    for layer, table in LAYERS.items():
        outputs.publish(spark, table, targets[layer])
        outputs.name_table(spark, table, targets[layer])
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint")
