"""Skew-safe numbering, lag and fill-forward within ordered groups.

Spark's window functions send every row of a partition key to one task. A
patient history, a patient-day of ID-less rows or a group of duplicate
copies can hold a large share of all rows, so :func:`sequence_within` does
the same work without ever gathering a group into one task:

1. Range-partition and sort on (group keys, order, a unique tie column).
   The tie column lets the range partitioner split even a group of
   identical rows across many partitions, so partitions stay balanced.
2. One Arrow pass per partition (``mapInArrow``) numbers rows inside each
   group, takes the previous row's values and fills values forward. It works
   batch by batch, so its memory does not depend on the partition's size.
3. The result is stored as a table in the shared checkpoint folder, freezing
   the numbering and cutting lineage.
4. At most two summary rows per partition (its first and last row) are
   collected; the driver works out, for the few groups that cross a
   partition boundary, how many rows and which last values came before.
   That table has one row per partition, so its size is bounded by
   the partition count, not by the data, and it is broadcast.
5. A final projection adds the carried counts and values.
6. Group sizes, when asked for, come from an aggregation and are joined back
   on the group and its partition, so a hot group's rows stay spread.

With no group keys, the whole input is one group and the sequence is a
global row number (1..N) in the given order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from wardline.operators import _arrow_kernels as kernels
from wardline.session import checkpoint_dir, materialise

# Ship the Arrow kernels by value so executors need not have this package installed.
cloudpickle.register_pickle_by_value(kernels)

_TIE = "_sq_tie"
_PID = "_sq_pid"
_CB = "_sq_carry_before"
_SIZE = "_sq_size"


def sequence_within(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    seq: str | None = None,
    size: str | None = None,
    lag: Mapping[str, str] | None = None,
    ffill: Mapping[str, str] | None = None,
    first: Mapping[str, str] | None = None,
    num_partitions: int | None = None,
    materialise_input: bool = True,
) -> DataFrame:
    """Number rows within groups of ``partition_by`` in ``order_by`` order.

    ``order_by`` holds column names (ascending, nulls last) or sort
    expressions built from names, such as ``F.col("x").desc()``; the input
    may be stored and re-read, so expressions bound to ``df`` itself would
    no longer resolve. Groups treat null as equal to null. Adds, when named:

    * ``seq``: 1..k within the group (``row_number`` semantics);
    * ``size``: k, the group's row count;
    * ``lag``: ``{output: source}``, the source value of the previous row in
      the group, null on the group's first row;
    * ``ffill``: ``{output: source}``, the last non-null source value so far
      in the group (including the current row);
    * ``first``: ``{output: source}``, the source value of the group's first row.

    Rows that tie on keys and order are numbered in an unspecified but
    fixed order. The computation is distributed; no group is gathered into
    one task (see the module notes).

    Range partitioning first samples its input, which evaluates the input's
    whole plan once more. With ``materialise_input`` (the default) the input
    is stored first, so an expensive upstream (a cleaning flow with joins
    and aggregations) runs once; pass False when the input is a plain scan
    that is cheaper to read twice than to copy.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    keys = list(partition_by)
    lag = dict(lag or {})
    ffill = dict(ffill or {})
    first = dict(first or {})
    original = df.columns
    types = {f.name: f.dataType for f in df.schema.fields}

    lag_pairs = [(src, f"_sq_lag{i}") for i, src in enumerate(lag.values())]
    ffill_pairs = [(src, f"_sq_ff{i}") for i, src in enumerate(ffill.values())]
    first_pairs = [(src, f"_sq_first{i}") for i, src in enumerate(first.values())]

    order = [F.col(o).asc_nulls_last() if isinstance(o, str) else o for o in order_by]
    sort_cols = [F.col(k).asc_nulls_last() for k in keys] + order + [F.col(_TIE).asc()]
    tagged = df.withColumn(_TIE, F.monotonically_increasing_id())
    if materialise_input:
        tagged = materialise(tagged, "sequence-input")
    if num_partitions:
        ranged = tagged.repartitionByRange(num_partitions, *sort_cols)
    else:
        ranged = tagged.repartitionByRange(*sort_cols)
    ranged = ranged.sortWithinPartitions(*sort_cols).withColumn(_PID, F.spark_partition_id())

    out_fields = list(ranged.schema.fields) + [
        StructField(kernels.SEQ, LongType(), True),
        StructField(kernels.FIRST, BooleanType(), True),
        StructField(kernels.END, BooleanType(), True),
    ]
    out_fields += [StructField(out, types[src], True) for src, out in lag_pairs + ffill_pairs + first_pairs]

    def kernel(batches):
        return kernels.sequence_partition(batches, keys, lag_pairs, ffill_pairs, first_pairs)

    local = materialise(ranged.mapInArrow(kernel, StructType(out_fields)), "sequence-local")

    first_row = F.col(kernels.FIRST) & (F.col(kernels.SEQ) == 1)
    summary_cols = [_PID, kernels.SEQ, kernels.FIRST, kernels.END] + keys
    summary_cols += sorted({src for src, _ in lag_pairs}) + [out for _, out in ffill_pairs + first_pairs]
    summary = local.filter(first_row | F.col(kernels.END)).select(*dict.fromkeys(summary_cols)).collect()

    carries = _carries(summary, keys, lag_pairs, ffill_pairs, first_pairs)
    carry_fields = [
        StructField(_PID, LongType(), False),
        StructField(_CB, LongType(), False),
    ]
    carry_fields += [StructField("_c" + out, types[src], True) for src, out in lag_pairs + ffill_pairs + first_pairs]
    carry_df = spark.createDataFrame(carries, StructType(carry_fields))

    joined = local.join(F.broadcast(carry_df), on=_PID, how="left")
    first_group = F.col(kernels.FIRST)
    before = F.when(first_group, F.col(_CB)).otherwise(F.lit(0))
    if size:
        joined = _with_sizes(joined, local, keys)
    result = [F.col(c) for c in original]
    if seq:
        result.append((F.col(kernels.SEQ) + before).alias(seq))
    if size:
        result.append(F.col(_SIZE).alias(size))
    partition_first = first_group & (F.col(kernels.SEQ) == 1)
    for (out_name, _), (_, internal) in zip(lag.items(), lag_pairs):
        result.append(F.when(partition_first, F.col("_c" + internal)).otherwise(F.col(internal)).alias(out_name))
    for (out_name, _), (_, internal) in zip(ffill.items(), ffill_pairs):
        carried = F.when(first_group & F.col(internal).isNull(), F.col("_c" + internal))
        result.append(F.coalesce(F.col(internal), carried).alias(out_name))
    for (out_name, _), (_, internal) in zip(first.items(), first_pairs):
        result.append(F.when(before > 0, F.col("_c" + internal)).otherwise(F.col(internal)).alias(out_name))
    return joined.select(*result)


def _with_sizes(rows: DataFrame, local: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each row's group size, joined on the group and the range partition that holds the row."""
    sizes = local.groupBy(*keys).agg(F.count(F.lit(1)).alias(_SIZE), F.collect_set(_PID).alias("_sq_pids"))
    named = [F.col(k).alias(f"_sq_key{i}") for i, k in enumerate(keys)]
    sizes = sizes.select(*named, _SIZE, F.explode("_sq_pids").alias("_sq_size_pid"))
    match = F.col(_PID) == F.col("_sq_size_pid")
    for i, key in enumerate(keys):
        match &= F.col(key).eqNullSafe(F.col(f"_sq_key{i}"))
    return rows.join(sizes, match, "left")


def _carries(summary, keys, lag_pairs, ffill_pairs, first_pairs):
    """Per partition: how many rows of its first group lie before it, and the values carried into it."""
    parts: dict[int, dict] = {}
    for row in summary:
        entry = parts.setdefault(row[_PID], {})
        if row[kernels.FIRST] and row[kernels.SEQ] == 1:
            entry["first"] = row
        if row[kernels.END]:
            entry["last"] = row

    def key_of(row):
        return tuple(row[k] for k in keys)

    rows = []
    prev = None
    for pid in sorted(parts):
        first, last = parts[pid]["first"], parts[pid]["last"]
        single = last[kernels.FIRST]
        continues = prev is not None and prev["key"] == key_of(first)
        before = prev["count"] if continues else 0
        carried = prev["values"] if continues else {}
        rows.append((pid, before, *[carried.get(out) for _, out in lag_pairs + ffill_pairs + first_pairs]))
        values = {out: last[src] for src, out in lag_pairs}
        for _, out in ffill_pairs:
            own = last[out]
            values[out] = own if own is not None or not single else carried.get(out)
        for _, out in first_pairs:
            values[out] = carried.get(out) if single and continues else last[out]
        prev = {"key": key_of(last), "count": last[kernels.SEQ] + (before if single else 0), "values": values}
    return rows
