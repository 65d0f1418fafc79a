"""The cleaning flow: raw extract -> silver (all years) and gold (reporting period).

Stages are built lazily and only once per :class:`CleaningRun`, so a job that
needs only some of them runs only those. The main path never numbers raw
rows: the raw-order key travels with each row and decides every tie.
"""

from __future__ import annotations

import datetime
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wardline.operators import audit, dedup, identity, normalise, publish, rules, standardise
from wardline.plans.stages import STAGES
from wardline.schema import PERIOD_END, PERIOD_START
from wardline.sources.encounters import raw_with_arrival
from wardline.sources.sinks import write_table
from wardline.sources.vocabulary import Vocabulary


class CleaningRun:
    """All stages of one cleaning run over one raw extract and vocabulary."""

    def __init__(
        self,
        raw: DataFrame,
        vocab: Vocabulary,
        start: datetime.date = PERIOD_START,
        end: datetime.date = PERIOD_END,
    ):
        self.raw = raw_with_arrival(raw)
        self.vocab = vocab
        self.start = start
        self.end = end
        self._stored = False

    # -- standardise and check dates -------------------------------------------------
    @cached_property
    def standardised(self) -> DataFrame:
        return standardise.standardise(self.raw)

    @cached_property
    def parsed(self) -> DataFrame:
        return standardise.parse_dates(self.standardised)

    @cached_property
    def spell_flags(self) -> DataFrame:
        return standardise.flag_spell_dates(self.parsed)

    @cached_property
    def valid(self) -> DataFrame:
        return standardise.valid_spells(self.spell_flags)

    @cached_property
    def rejected(self) -> DataFrame:
        return standardise.rejected_spells(self.spell_flags)

    # -- normalise and apply rules ---------------------------------------------------
    @cached_property
    def normalised_all(self) -> DataFrame:
        """Every standardised raw row with its category lookups (used by audit queries)."""
        return normalise.normalise_categories(self.standardised, self.vocab)

    def _enrich(self, valid: DataFrame) -> DataFrame:
        df = normalise.normalise_categories(valid, self.vocab, admitted=False)
        df = normalise.flag_missing_categories(df)
        df = normalise.impute_categories(df)
        df = rules.recompute_los(df)
        df = rules.flag_los_mismatch(df)
        df = rules.derive_admission(df)
        return rules.flag_eligibility(df)

    @cached_property
    def enriched(self) -> DataFrame:
        """Valid spells with lookups, placeholders, LOS, admission and eligibility columns.

        The source admitted flag is not looked up here: silver and gold do
        not use it, and Spark cannot drop an unused outer join by itself.
        """
        return self._enrich(self.valid)

    def _deduplicated_where(self, has_id: bool) -> DataFrame:
        """Deduplicated rows with (or without) an encounter ID.

        The ID test is applied right after standardising, before dates are
        parsed and categories looked up, so each row is cleaned only in the
        branch it belongs to. Once cleaned rows are stored, they are read instead.
        """
        ident = F.col("encounter_id")
        if self._stored:
            return self.deduplicated.filter(ident.isNotNull() if has_id else ident.isNull())
        std = self.standardised.filter(ident.isNotNull() if has_id else ident.isNull())
        valid = standardise.valid_spells(standardise.flag_spell_dates(standardise.parse_dates(std)))
        return dedup.deduplicate(dedup.business_rows(self._enrich(valid)))

    @cached_property
    def admission_audit(self) -> DataFrame:
        """Enriched rows plus the looked-up source flag and its conflict with the type."""
        df = normalise.normalise_admitted(self.enriched, self.vocab)
        return rules.flag_admission_conflict(df)

    @cached_property
    def business(self) -> DataFrame:
        return dedup.business_rows(self.enriched)

    # -- deduplicate -----------------------------------------------------------------
    @cached_property
    def duplicate_flags(self) -> DataFrame:
        return dedup.duplicate_flags(self.business)

    @cached_property
    def duplicate_rows(self) -> DataFrame:
        return dedup.source_columns(dedup.duplicate_rows(dedup.ranked_rows(dedup.copied_rows(self.business))))

    @cached_property
    def deduplicated(self) -> DataFrame:
        """One row per business-key group.

        ID repair reads it twice, split on whether the ID is missing; that
        test is on a grouping key, so Spark pushes it below the aggregation
        and each branch aggregates only its own rows.
        """
        return dedup.deduplicate(self.business)

    @cached_property
    def deduplicated_with_source(self) -> DataFrame:
        return dedup.source_columns(self.deduplicated)

    # -- repair identifiers ----------------------------------------------------------
    @cached_property
    def id_flags(self) -> DataFrame:
        return identity.flag_missing_ids(self.deduplicated)

    def _sequenced(self, keep=None) -> DataFrame:
        """ID-less rows numbered per patient and date, among all rows or those that ``keep`` selects."""
        branches = [identity.flag_missing_ids(self._deduplicated_where(has_id)) for has_id in (True, False)]
        if keep is not None:
            branches = [branch.filter(keep) for branch in branches]
        return identity.sequence_missing_ids(*branches)

    @cached_property
    def id_sequence(self) -> DataFrame:
        return self._sequenced()

    @cached_property
    def synthetic(self) -> DataFrame:
        return identity.synthesise_ids(self.id_sequence)

    # -- publish ---------------------------------------------------------------------
    @cached_property
    def silver(self) -> DataFrame:
        return publish.publish_silver(self.synthetic)

    @cached_property
    def gold(self) -> DataFrame:
        """The reporting period, cut before IDs are repaired: numbering never crosses an encounter date."""
        rows = identity.synthesise_ids(self._sequenced(publish.in_period(self.start, self.end)))
        return publish.publish_gold(publish.publish_silver(rows), self.start, self.end)

    @cached_property
    def gold_for_measures(self) -> DataFrame:
        """Gold rows without ID repair, for measures that never read ``encounter_id``.

        ID repair changes no row, count, date or category, only the ID
        column, so volume, stay, acuity and category measures skip it.
        """
        unkeyed = self.deduplicated.withColumn("encounter_id_clean", F.col("encounter_id"))
        return publish.publish_gold(publish.publish_silver(unkeyed), self.start, self.end)

    # -- stages by name --------------------------------------------------------------
    def stage(self, name: str) -> DataFrame:
        """A stage with the columns it publishes (see :mod:`wardline.plans.stages`)."""
        source, columns = STAGES[name]
        return getattr(self, source).selectExpr(*columns)

    def store_cleaned(self, target: str, counts: Observation | None = None) -> None:
        """Clean every row once and store the result; all later stages start from the stored rows.

        ``counts`` observes the cleaning funnel's first two counts on the way.
        """
        enriched = self.enriched
        if counts is not None:
            enriched = self._enrich(standardise.valid_spells(self.spell_flags.observe(counts, *audit.raw_funnel_counts())))
        self.enriched = write_table(enriched, target)
        self._stored = True
