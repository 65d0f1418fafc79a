"""Steps that every large job shares do their work once per row, and move only the rows and columns they need."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.fixture_rows import RAW_SCHEMA, ROWS
from wardline.functions.dates import parse_dmy
from wardline.functions.text import SPACE_SEPARATORS, strip_spaces
from wardline.operators import dedup, profile, standardise
from wardline.operators.standardise import RAW_ORDER
from wardline.plans import merged_silver
from wardline.schema import BUSINESS_KEYS


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_dates_are_parsed_once(spark):
    raw = spark.createDataFrame(ROWS, RAW_SCHEMA)
    valid = standardise.valid_spells(standardise.flag_spell_dates(standardise.parse_dates(standardise.standardise(raw))))
    assert _plan(valid).count("gettimestamp(") == 3
    assert valid.count() == 19


def test_every_space_separator_is_stripped(spark):
    texts = [f"{s}a b{s}" for s in SPACE_SEPARATORS] + [f" {s} é b {s}" for s in SPACE_SEPARATORS] + ["\ta\n", "", "  ", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip_spaces(F.col("t")).alias("s")).collect()
    assert [r.s for r in got] == [None if r.t is None else r.t.strip(SPACE_SEPARATORS) for r in got]


def test_only_copied_rows_are_ranked(spark):
    keys = [(i, *[None] * (len(BUSINESS_KEYS) - 1), o) for i, o in (("a", 1), ("b", 1), ("b", 2), (None, 1), (None, 2), ("c", 1))]
    rows = spark.createDataFrame(keys, ", ".join(f"{c} string" for c in BUSINESS_KEYS) + f", {RAW_ORDER} int")
    copied = dedup.copied_rows(rows)
    assert sorted((r.encounter_id or "", r[RAW_ORDER]) for r in copied.collect()) == [("", 1), ("", 2), ("b", 1), ("b", 2)]


def test_profile_holds_no_counts_for_each_identifier(spark):
    found = profile.raw_profile(spark.createDataFrame(ROWS, RAW_SCHEMA))
    assert "Expand" not in _plan(found)
    row = found.first()
    assert (row.total_rows, row.distinct_encounter_ids, row.distinct_patient_ids) == (22, 16, 8)


def test_merge_keeps_the_raw_order_of_rows_without_an_id_only(spark, scratch_dir, data_dir, monkeypatch):
    from wardline import jobs

    stored = []
    monkeypatch.setattr(merged_silver, "materialise", lambda df, name: stored.append(df) or df)
    store = merged_silver.MergedSilver(spark, scratch_dir, jobs.code_map(spark, f"{data_dir}/sf0.001"))
    for merge in ("first", "second"):
        store.apply(spark.createDataFrame(ROWS, RAW_SCHEMA), merge)
    ordered = [df for df in stored if RAW_ORDER in df.columns]
    assert ordered and all(df.filter("encounter_id IS NOT NULL").isEmpty() for df in ordered)
    assert store.silver().count() == 17


def test_merge_writes_rows_where_they_were_compared(spark, scratch_dir, data_dir, monkeypatch):
    from wardline import jobs

    moved = []
    kind = type(spark.range(0))
    hint = kind.hint
    monkeypatch.setattr(kind, "hint", lambda df, name, *columns: moved.append(name) or hint(df, name, *columns))
    store = merged_silver.MergedSilver(spark, scratch_dir, jobs.code_map(spark, f"{data_dir}/sf0.001"))
    store.apply(spark.createDataFrame(ROWS, RAW_SCHEMA), "first")
    assert not moved
    store.compact()
    assert moved == ["rebalance", "rebalance"]
    assert store.silver().count() == 17


def test_merge_moves_only_fingerprints_of_stored_rows(spark, scratch_dir, data_dir, monkeypatch):
    from wardline import jobs

    written = {}
    write = merged_silver.MergedSilver._write
    monkeypatch.setattr(
        merged_silver.MergedSilver, "_write", lambda self, rows, table, *labels: written.update({table: rows}) or write(self, rows, table, *labels)
    )
    store = merged_silver.MergedSilver(spark, scratch_dir, jobs.code_map(spark, f"{data_dir}/sf0.001"))
    store.apply(spark.createDataFrame(ROWS[:12], RAW_SCHEMA), "first")
    store.apply(spark.createDataFrame(ROWS, RAW_SCHEMA), "second")
    stored = _plan(written["identified"]).split("LeftAnti")[1].split("Project [")
    assert any(line.startswith("xxhash64(") and line.count(" AS ") == 2 for line in stored)
    assert store.silver().count() == 17


def test_dates_of_ten_characters_equal_those_parsed_by_pattern(spark):
    numbers = spark.range(0, 40).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("n"))
    years = spark.range(1).select(F.explode(F.array(*(F.lit(y) for y in ("0000", "0001", "1582", "1900", "2000", "2023", "2024", "9999")))).alias("y"))
    texts = numbers.crossJoin(numbers.withColumnRenamed("n", "m")).crossJoin(years).select(F.concat_ws("-", "n", "m", "y").alias("t"))
    both = texts.select(parse_dmy(F.col("t")).alias("got"), F.try_to_date("t", "d-M-y").alias("want"))
    assert both.filter(~F.col("got").eqNullSafe(F.col("want"))).isEmpty()
    assert both.filter("got IS NOT NULL").count() == 8 * 365 + 3
    assert "cast(concat_ws(" in _plan(both)
