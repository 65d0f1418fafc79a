"""Structured Streaming jobs that keep silver, KPI results and daily activity current.

Raw rows arrive as a stream (for example Parquet files landing in a folder in
``loaded_at`` order). Each micro-batch goes into a silver store under the ids of its stream and batch:
:class:`wardline.plans.merged_silver.MergedSilver` adds its new rows and renumbers the patient-days they touch;
:class:`wardline.plans.incremental.IncrementalSilver`, for sources that correct earlier batches, keeps the raw
rows and rebuilds the months the batch touches. Late rows are never dropped; they may change earlier output
(remove a duplicate, renumber synthetic ID suffixes), exactly as a full
rebuild would. The streaming checkpoint records committed batches; a batch
replayed after a failure counts once, so stopping and
restarting at any point loses and doubles nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardline.operators import kpis
from wardline.operators.publish import publish_gold
from wardline.plans.figures import PublishedFigures
from wardline.plans.incremental import IncrementalSilver
from wardline.plans.merged_silver import MergedSilver
from wardline.session import materialise
from wardline.sources.sinks import write_kpi_results


def maintain_silver(
    stream: DataFrame,
    store: IncrementalSilver | MergedSilver,
    checkpoint_location: str,
    after_batch: Callable[[IncrementalSilver | MergedSilver, int], None] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a streaming query that applies every micro-batch of raw rows to ``store``.

    ``after_batch`` runs once a batch has been applied (used to refresh
    derived tables). With ``available_now`` the query processes everything
    available, in as many batches as the source's limits give, then stops.
    """

    # A stream keeps its id while its checkpoint lives; a new one counts batches from 0 again.
    stream_id: Future[str] = Future()

    def process(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, f"{stream_id.result()}-{batch_id}")
        if after_batch is not None:
            after_batch(store, batch_id)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    stream_id.set_result(str(query.id))
    return query


def kpi_refresher(target: str) -> Callable[[IncrementalSilver, int], None]:
    """An ``after_batch`` hook that replaces the KPI results table from the maintained silver."""

    def refresh(store: IncrementalSilver, batch_id: int) -> None:
        gold = materialise(publish_gold(store.silver(), store.start, store.end), "gold")
        write_kpi_results(kpis.kpi_results(gold), target)

    return refresh


def figures_updater(figures: PublishedFigures) -> Callable[[MergedSilver, int], None]:
    """An ``after_batch`` hook that adds the KPIs as of each batch, from the batch's rows and stored counts."""

    def update(store: MergedSilver, batch_id: int) -> None:
        figures.update(store)

    return update
