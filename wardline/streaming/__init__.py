"""Streaming jobs: silver, KPI results and daily activity kept current as rows arrive."""

from wardline.streaming.ingest import figures_updater, kpi_refresher, maintain_silver

__all__ = ["figures_updater", "kpi_refresher", "maintain_silver"]
