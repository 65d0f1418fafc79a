"""One function per named job or query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the raw extract ``encounters_raw``, the
second feed ``encounters_text_feed``, the vocabulary ``code_map`` and the
benchmark values ``kpi_benchmarks`` as Parquet. Every function returns a
DataFrame; jobs that store tables return what they stored, and
``wardline.sources.outputs.stored_table`` finds it again by name.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import audit, identity, kpis, pathways, profile, readmission, reports
from wardline.operators.dedup import first_arrivals
from wardline.plans import cleaning_job, export, kpi_job
from wardline.plans.cleaning import CleaningRun
from wardline.plans.extract_profile import ExtractProfile
from wardline.plans.figures import PublishedFigures
from wardline.plans.layers import refresh_layers
from wardline.plans.lineage import TracedRun, raw_row_lineage as trace_rows
from wardline.plans.merged_silver import MergedSilver, arrival_month, month_date
from wardline.schema import LOADED_AT, SILVER_COLUMNS
from wardline.session import materialise, run_dir
from wardline.sources import encounters, outputs, vocabulary
from wardline.sources.sinks import write_table


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract with its required columns and ``loaded_at``."""
    return encounters.read_raw(spark, _path(data_dir, "encounters_raw"))


def code_map(spark: SparkSession, data_dir: str) -> vocabulary.Vocabulary:
    return vocabulary.load_code_map(spark, _path(data_dir, "code_map"))


def cleaning_run(spark: SparkSession, data_dir: str) -> CleaningRun:
    return CleaningRun(raw_table(spark, data_dir), code_map(spark, data_dir))


def _gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning_run(spark, data_dir).gold


def _measure_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold for measures that do not read encounter IDs (skips ID repair)."""
    return cleaning_run(spark, data_dir).gold_for_measures


def _flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return readmission.readmission_flags(_gold(spark, data_dir))


# -- sources ---------------------------------------------------------------------------
def read_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract's eleven required columns, unchanged; fails naming a missing one."""
    return encounters.read_encounters(spark, _path(data_dir, "encounters_raw"))


def raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 20 raw rows, all columns."""
    return encounters.preview(spark.read.parquet(_path(data_dir, "encounters_raw")), 20)


def code_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated category vocabulary."""
    return code_map(spark, data_dir).table


# -- standardise and check dates ---------------------------------------------------------
def standardised_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven raw columns as trimmed text, empty as null, IDs, categories and the admitted flag lower-cased."""
    return cleaning_run(spark, data_dir).stage("standardised_text")


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised texts plus the three day-month-year dates parsed (null when unreadable or impossible)."""
    return cleaning_run(spark, data_dir).stage("parsed_dates")


def spell_date_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with whether it has a discharge date and whether discharge is on or after admission."""
    return cleaning_run(spark, data_dir).stage("spell_date_flags")


def valid_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that pass the spell date checks, any encounter type."""
    return cleaning_run(spark, data_dir).stage("valid_spells")


def rejected_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows the spell date checks drop, with the reason, for inspection."""
    return cleaning_run(spark, data_dir).stage("rejected_spells")


# -- normalise ---------------------------------------------------------------------------
def normalised_encounter_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's encounter type spelling with its standard type (null when unlisted)."""
    return cleaning_run(spark, data_dir).stage("normalised_encounter_type")


def normalised_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's department spelling with its standard department (null when unlisted)."""
    return cleaning_run(spark, data_dir).stage("normalised_department")


def normalised_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's severity spelling with its standard level (null when unlisted)."""
    return cleaning_run(spark, data_dir).stage("normalised_severity")


def normalised_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's diagnosis spelling with its standard group (null when unlisted)."""
    return cleaning_run(spark, data_dir).stage("normalised_diagnosis")


def normalised_admitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's admitted flag text mapped to 1 or 0 (null when unrecognised)."""
    return cleaning_run(spark, data_dir).stage("normalised_admitted")


def missing_category_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid spells with their looked-up categories and a flag for each category that found no match."""
    return cleaning_run(spark, data_dir).stage("missing_category_flags")


def imputed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid spells with each category's standard value or its placeholder."""
    return cleaning_run(spark, data_dir).stage("imputed_categories")


# -- rules -------------------------------------------------------------------------------
def recomputed_los(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid spells with length of stay recomputed from the parsed dates."""
    return cleaning_run(spark, data_dir).stage("recomputed_los")


def los_mismatch_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid spells whose recorded length of stay is missing or disagrees with the dates."""
    return cleaning_run(spark, data_dir).stage("los_mismatch_flags")


def derived_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid spells with admission derived from the standard encounter type."""
    return cleaning_run(spark, data_dir).stage("derived_admission")


def admission_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid spells whose source admitted flag contradicts the standard encounter type."""
    return cleaning_run(spark, data_dir).stage("admission_conflicts")


def kpi_eligibility_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid spells marked for the length-of-stay and readmission measures."""
    return cleaning_run(spark, data_dir).stage("kpi_eligibility_flags")


# -- deduplicate and repair identifiers --------------------------------------------------
def bronze_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row numbered 1..N in raw order, as an audit tracer."""
    raw = spark.read.parquet(_path(data_dir, "encounters_raw"))
    return audit.bronze_row_ids(encounters.raw_with_arrival(raw))


def duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business keys of every valid spell with its rank among equal rows and a duplicate flag."""
    return cleaning_run(spark, data_dir).stage("duplicate_flags")


def deduplicated_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per business-key group, the first in raw order, with its source stay and arrival time."""
    return cleaning_run(spark, data_dir).stage("deduplicated_encounters")


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows deduplication removes, with their own source stay and arrival time."""
    return cleaning_run(spark, data_dir).stage("duplicate_rows")


def missing_id_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated encounters marked when they have no usable encounter ID."""
    return cleaning_run(spark, data_dir).stage("missing_id_flags")


def missing_id_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """ID-less deduplicated encounters numbered and counted per patient and encounter date."""
    return cleaning_run(spark, data_dir).stage("missing_id_sequence")


def synthetic_encounter_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated encounters with their final (kept or synthetic) encounter ID."""
    return cleaning_run(spark, data_dir).stage("synthetic_encounter_ids")


def encounter_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final encounter IDs carried by more than one silver encounter, and how many were synthesised."""
    return identity.id_collisions(cleaning_run(spark, data_dir).synthetic)


# -- publish ---------------------------------------------------------------------------
def silver_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master table of cleaned, deduplicated encounters of all years."""
    return cleaning_run(spark, data_dir).silver


def gold_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reporting year's encounters with the helper flags the KPI measures use."""
    return _gold(spark, data_dir)


# -- KPIs --------------------------------------------------------------------------------
def _kpi(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    return fn(_measure_gold(spark, data_dir))


def kpi_total_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """kpi_1: encounters in the reporting year."""
    return kpis.single_kpi(_kpi(spark, data_dir, kpis.headline_kpis), "kpi_1")


def kpi_admission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """kpi_2: share of the reporting year's encounters that were admissions."""
    return kpis.single_kpi(_kpi(spark, data_dir, kpis.headline_kpis), "kpi_2")


def kpi_average_los(spark: SparkSession, data_dir: str) -> DataFrame:
    """kpi_3: mean length of stay of admitted valid spells."""
    return kpis.single_kpi(_kpi(spark, data_dir, kpis.headline_kpis), "kpi_3")


def kpi_median_los(spark: SparkSession, data_dir: str) -> DataFrame:
    """kpi_4: exact median length of stay of admitted valid spells."""
    return kpis.single_kpi(_kpi(spark, data_dir, kpis.headline_kpis), "kpi_4")


def kpi_high_acuity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """kpi_5: share of encounters of High or Critical severity."""
    return kpis.single_kpi(_kpi(spark, data_dir, kpis.headline_kpis), "kpi_5")


def kpi_emergency_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """kpi_6: share of encounters whose type is Emergency."""
    return kpis.single_kpi(_kpi(spark, data_dir, kpis.headline_kpis), "kpi_6")


def kpi_longest_stay_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """kpi_7: department with the highest mean stay of admitted valid spells."""
    return _kpi(spark, data_dir, kpis.longest_stay_department)


def kpi_busiest_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """kpi_8: department with the most encounters, and its share."""
    return _kpi(spark, data_dir, kpis.busiest_department)


def kpi_top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """kpi_9: the three most frequent diagnoses with their counts."""
    return _kpi(spark, data_dir, kpis.top_diagnoses)


def kpi_readmission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """kpi_10: share of admitted valid spells that are 30-day readmissions."""
    return kpis.readmission_rate(_measure_gold(spark, data_dir))


def kpi_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, compute the ten KPIs, store them as the table ``kpi_results`` (replacing it) and read it back."""
    target = outputs.new_target(spark, "kpi_results")
    stored = kpi_job.kpi_results_job(cleaning_run(spark, data_dir), target)
    outputs.publish(spark, "kpi_results", target)
    outputs.name_table(spark, "kpi_results", target)
    return stored


def yearly_kpi_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten KPIs for every calendar year present in silver."""
    return kpi_job.yearly_kpi_results(cleaning_run(spark, data_dir))


# -- readmissions ------------------------------------------------------------------------
def readmission_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted eligible stays with the previous discharge in the patient's history and a 30-day flag."""
    return _flags(spark, data_dir).select(
        "encounter_id",
        "patient_id",
        "encounter_date",
        "admission_date",
        "discharge_date",
        "previous_discharge_date",
        "gap_days",
        "is_30d_readmission",
    )


def readmission_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 30-day readmission with the stay it followed, for case review."""
    return readmission.readmission_pairs(_flags(spark, data_dir))


def readmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of back-to-back readmissions of two or more stays per patient."""
    return readmission.readmission_chains(_flags(spark, data_dir))


def readmissions_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per diagnosis of the readmitting stay."""
    return reports.readmissions_by(_flags(spark, data_dir), "primary_diagnosis")


def readmissions_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per department of the readmitting stay."""
    return reports.readmissions_by(_flags(spark, data_dir), "department")


def readmission_rate_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per severity of the readmitting stay."""
    return reports.readmissions_by(_flags(spark, data_dir), "severity_level")


# -- pathways ----------------------------------------------------------------------------
def continuous_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's overlapping stays joined into spells, so double entries do not inflate bed days."""
    return pathways.continuous_spells(_measure_gold(spark, data_dir))


def emergency_to_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each emergency encounter with the patient's next admission, to see how demand turns into beds."""
    return pathways.emergency_to_admission(materialise(_gold(spark, data_dir), "gold"))


# -- reports -----------------------------------------------------------------------------
def department_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's encounters and share of the reporting year."""
    return reports.department_share(_measure_gold(spark, data_dir))


def acuity_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-acuity and critical encounters per department, with the high-acuity share."""
    return reports.acuity_by_department(_measure_gold(spark, data_dir))


def admission_conversion_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department, the share of encounters admitted and the mean stay of admitted spells."""
    return reports.admission_conversion_by_department(_measure_gold(spark, data_dir))


def emergency_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emergency encounters by ISO weekday, to see when the front door is busiest."""
    return reports.emergency_weekday_profile(_measure_gold(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters per day and type, with admissions and high-acuity counts."""
    return reports.daily_activity(_measure_gold(spark, data_dir))


def daily_bed_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beds occupied at midnight per day and department by admitted valid spells."""
    return reports.daily_bed_census(_measure_gold(spark, data_dir))


def los_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted valid spells per length of stay with cumulative shares."""
    return reports.los_distribution(_measure_gold(spark, data_dir))


def los_by_department_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median and longest stay per department and diagnosis."""
    return reports.los_by_department_diagnosis(_measure_gold(spark, data_dir))


def long_stay_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted valid spells of 21 days or more, the stays that drive bed pressure."""
    return reports.long_stay_tail(_gold(spark, data_dir))


def length_of_stay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays longer than their department's 99th percentile, for clinical review."""
    return reports.length_of_stay_outliers(materialise(_gold(spark, data_dir), "gold"))


def reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's encounters known after every delay, to see when late rows stop mattering."""
    return reports.reporting_completeness(first_arrivals(cleaning_run(spark, data_dir).business))


def monthly_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    gold = materialise(_gold(spark, data_dir), "gold")
    return reports.monthly_kpi_trend(gold, readmission.readmission_flags(gold))


def department_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department and month: volume, admissions, mean stay and high-acuity share."""
    return reports.department_monthly_kpis(_measure_gold(spark, data_dir))


def patient_encounter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    gold = materialise(_measure_gold(spark, data_dir), "gold")
    return reports.patient_encounter_history(gold, readmission.readmission_flags(gold))


def frequent_attenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten patients with the most encounters in the reporting year."""
    return reports.frequent_attenders(_measure_gold(spark, data_dir))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimate of distinct patients in the reporting year, and the exact row count."""
    return reports.approx_distinct_patients(_measure_gold(spark, data_dir))


def approx_los_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th, 95th and 99th percentiles of stay of admitted valid spells."""
    return reports.approx_los_percentiles(_measure_gold(spark, data_dir))


def approx_median_los_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median stay of admitted valid spells per department."""
    return reports.approx_median_los_by_department(_measure_gold(spark, data_dir))


# -- profiling and data quality ----------------------------------------------------------
def profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows and distinct raw encounter and patient IDs, before cleaning."""
    return profile.profile_counts(spark.read.parquet(_path(data_dir, "encounters_raw")))


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per raw column, before cleaning."""
    return profile.profile_missing(spark.read.parquet(_path(data_dir, "encounters_raw")))


def raw_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and missing values in one row; the first rows are registered as the view ``raw_preview``."""
    found = cleaning_job.raw_profile_job(spark.read.parquet(_path(data_dir, "encounters_raw")))
    found.preview.createOrReplaceTempView("raw_preview")
    return found.summary


def monthly_extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per month of arrival, and how many identifiers each month brings for the first time."""
    found = ExtractProfile(spark, run_dir(spark, "extract_profile"))
    found.add(raw_table(spark, data_dir), arrival_month(F.col(LOADED_AT)))
    return found.batches().select(month_date("batch").alias("load_month"), "*").drop("batch")


def date_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date column, non-empty texts that are not real day-month-year dates, and empty rows."""
    return profile.date_parse_failures(cleaning_run(spark, data_dir).parsed)


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category spelling with its row count and standard value, to extend the vocabulary."""
    run = cleaning_run(spark, data_dir)
    return profile.category_spellings(run.standardised, run.vocab)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that reached the extract more than 30 days after the encounter ended."""
    return profile.late_arrivals(cleaning_run(spark, data_dir).parsed)


def patient_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient IDs written in several raw spellings that cleaning merges."""
    return profile.patient_id_variants(spark.read.parquet(_path(data_dir, "encounters_raw")))


# -- audit -------------------------------------------------------------------------------
def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts through cleaning (raw, valid dates, deduplicated, gold) with the change per step."""
    run = cleaning_run(spark, data_dir)
    return audit.cleaning_funnel(run.spell_flags, run.deduplicated, run.start, run.end)


def raw_row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every raw row, and which published encounter stands for it."""
    run = TracedRun(raw_table(spark, data_dir), code_map(spark, data_dir))
    run.store_cleaned(run_dir(spark, "traced_rows"))
    return trace_rows(run)


def kpi_benchmark_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI results compared with benchmark values, with the difference and a status per row."""
    actual = kpi_results_job(spark, data_dir)
    expected = spark.read.parquet(_path(data_dir, "kpi_benchmarks"))
    return audit.kpi_benchmark_check(actual, expected)


# -- jobs that store tables --------------------------------------------------------------
def encounter_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning flow, register stages as views, store silver, gold and the cleaning funnel; return silver."""
    names = ("cleaned_rows", "silver_encounters", "gold_encounters")
    targets = [outputs.new_target(spark, name) for name in names]
    result = cleaning_job.encounter_cleaning_job(cleaning_run(spark, data_dir), *targets)
    names, targets = (*names, "cleaning_funnel"), [*targets, outputs.new_target(spark, "cleaning_funnel")]
    write_table(result.funnel, targets[-1])
    for name, target in zip(names, targets):
        outputs.publish(spark, name, target)
    return result.silver.select(*SILVER_COLUMNS)


def layer_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store bronze, silver, gold and the KPIs as named tables and report how many rows each holds."""
    return refresh_layers(raw_table(spark, data_dir), code_map(spark, data_dir), partial(outputs.new_target, spark))


def silver_yearly_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store silver by encounter year and report the rows of each year."""
    target = outputs.new_target(spark, "silver_by_year")
    written = export.silver_yearly_export(cleaning_run(spark, data_dir).silver, target)
    outputs.publish(spark, "silver_by_year", target)
    return written


def two_feed_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver over the main extract and the all-text second feed together.

    Both extracts are read with their own schemas, aligned by column name
    and made text. Silver is first built from the main extract, then the
    feed is merged in: only its new rows are added, and only the patient-days they touch renumbered.
    The result equals a full rebuild over both extracts.
    """
    store = MergedSilver(spark, run_dir(spark, "two_feed_silver"), code_map(spark, data_dir))
    main = spark.read.parquet(_path(data_dir, "encounters_raw"))
    feed = spark.read.parquet(_path(data_dir, "encounters_text_feed"))
    store.apply(encounters.as_text_extract(main), "main")
    store.apply(encounters.as_text_extract(feed), "feed")
    return store.silver()


def _merged_by_month(spark: SparkSession, data_dir: str, name: str) -> MergedSilver:
    """A new silver store into which the raw extract was merged, one batch for each month of arrival."""
    store = MergedSilver(spark, run_dir(spark, name), code_map(spark, data_dir))
    store.apply(raw_table(spark, data_dir), "extract", arrival_month)
    return store


def silver_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each month of arriving rows added to silver and renumbered there."""
    audited = _merged_by_month(spark, data_dir, "merge_audit").audit()
    return audited.select(month_date("batch").alias("batch_month"), "raw_rows", "rows_added", "rows_replaced", "months_rebuilt")


def silver_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each silver encounter with the months in which it was current."""
    history = _merged_by_month(spark, data_dir, "version_history").history()
    return history.select(*SILVER_COLUMNS, *(month_date(c).alias(c) for c in ("valid_from", "valid_to")))


def _figures_by_month(spark: SparkSession, data_dir: str, name: str) -> PublishedFigures:
    """The KPIs and readmission flags after each month of arriving rows."""
    figures = PublishedFigures(spark, run_dir(spark, f"{name}_figures"))
    figures.update(_merged_by_month(spark, data_dir, name))
    return figures


def kpi_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every KPI as it stood after each month of arriving rows, to explain why published figures changed."""
    history = _figures_by_month(spark, data_dir, "kpi_history").kpi_history()
    return history.select(month_date("batch").alias("as_of_month"), "kpi_name", "kpi_value", "kpi_key")


def readmission_flag_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a stay's readmission flag that later rows caused, to correct published figures."""
    revisions = _figures_by_month(spark, data_dir, "flag_history").flag_revisions()
    return revisions.select(
        month_date("batch").alias("changed_month"),
        "encounter_id",
        "patient_id",
        "admission_date",
        "discharge_date",
        "previous_discharge_date",
        "is_30d_readmission",
    )


def data_quality_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source defect rates of valid spells per standard department."""
    run = cleaning_run(spark, data_dir)
    return profile.data_quality_by_department(run.admission_audit)


def synthetic_id_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of silver encounters that needed a synthetic ID."""
    return identity.synthetic_id_trend(cleaning_run(spark, data_dir).synthetic)
