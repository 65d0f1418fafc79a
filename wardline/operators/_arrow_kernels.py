"""Per-partition Arrow kernels for :mod:`wardline.operators.sequencing`.

These run inside ``mapInArrow`` tasks on one range partition whose rows are
already sorted by (group keys, order). They depend only on numpy and pyarrow
so that they can be shipped to executors by value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEQ = "_sq_lseq"
FIRST = "_sq_first"
END = "_sq_end"


def _same_as_previous(values: pa.Array) -> np.ndarray:
    """For rows 1..n-1: equal to the previous row, null equal to null."""
    cur = values.slice(1)
    prev = values.slice(0, len(values) - 1)
    cur_null = pc.is_null(cur)
    prev_null = pc.is_null(prev)
    equal = pc.fill_null(pc.equal(cur, prev), False)
    same = pc.or_(pc.and_(cur_null, prev_null), equal)
    return np.asarray(same.to_numpy(zero_copy_only=False), dtype=bool)


def sequence_partition(batches, keys, lag, ffill, first=()):
    """Number rows within each key group of one sorted partition, batch by batch.

    Adds the local sequence (1-based), whether the row is in the partition's
    first group, whether it is the partition's last row, the previous row's
    value of each ``lag`` column (null at a group start), the last
    non-null value so far of each ``ffill`` column within the group and the
    value of each ``first`` column in the group's first row. All three
    are lists of ``(source column, output column)`` pairs.

    At most two batches are held: each starts from the last finished row of
    the one before, and is handed on once another batch follows. Groups that
    continue across partition boundaries are completed later from partition
    summaries.
    """
    finished = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        if finished is not None:
            yield finished
        finished = _number(batch, finished, keys, lag, ffill, first)
    if finished is not None:
        end = np.zeros(finished.num_rows, dtype=bool)
        end[-1] = True
        yield finished.set_column(finished.schema.get_field_index(END), END, pa.array(end))


def _number(batch, before, keys, lag, ffill, first):
    """The batch with its added columns; ``before`` is the finished batch ahead of it, if any."""
    tail = before.slice(before.num_rows - 1) if before is not None else None
    skip = 0 if tail is None else 1
    n = batch.num_rows + skip

    def with_tail(source, tail_column=None):
        values = batch.column(source)
        return pa.concat_arrays([tail.column(tail_column or source), values]) if skip else values

    start = np.zeros(n, dtype=bool)
    start[0] = True
    if n > 1:
        same = np.ones(n - 1, dtype=bool)
        for key in keys:
            same &= _same_as_previous(with_tail(key))
        start[1:] = ~same
    idx = np.arange(n, dtype=np.int64)
    group_start = np.maximum.accumulate(np.where(start, idx, 0))
    counted = tail.column(SEQ)[0].as_py() if skip else 1
    in_first = tail.column(FIRST)[0].as_py() if skip else True

    columns = {name: batch.column(name) for name in batch.schema.names}
    columns[SEQ] = pa.array((idx - group_start + np.where(group_start == 0, counted, 1))[skip:])
    columns[FIRST] = pa.array(((group_start == 0) & in_first)[skip:])
    columns[END] = pa.array(np.zeros(batch.num_rows, dtype=bool))
    start_mask = pa.array(start)
    prev_idx = pa.array(np.maximum(idx - 1, 0))
    for name, out in lag:
        src = with_tail(name)
        columns[out] = pc.if_else(start_mask, pa.nulls(n, src.type), pc.take(src, prev_idx)).slice(skip)
    for name, out in ffill:
        src = with_tail(name, out)
        valid = np.asarray(pc.is_valid(src).to_numpy(zero_copy_only=False), dtype=bool)
        last_valid = np.maximum.accumulate(np.where(valid, idx, -1))
        inside = pa.array(last_valid >= group_start)
        taken = pc.take(src, pa.array(np.maximum(last_valid, 0)))
        columns[out] = pc.if_else(inside, taken, pa.nulls(n, src.type)).slice(skip)
    for name, out in first:
        columns[out] = pc.take(with_tail(name, out), pa.array(group_start)).slice(skip)
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


#: Stands for the discharge day of a stay that does not exist.
NO_STAY = np.iinfo(np.int32).min
PARTITION = "_partition"


def _previous_discharges(batch, before, states):
    """Whether each stay stands in each of ``states``, and the discharge day of the patient's stay before it there.

    Stays come sorted by patient and history order. ``before`` is the patient and the last discharge day per state
    ahead of this batch, if any; the third result is the same after it.
    """
    n = batch.num_rows
    patients = batch.column("patient_id")
    discharged = batch.column("discharge_date").cast(pa.int32()).to_numpy(zero_copy_only=False)
    since = batch.column("valid_from").to_numpy(zero_copy_only=False)[:, None]
    until = pc.fill_null(batch.column("valid_to"), np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)[:, None]
    stands = (since <= states) & (states < until)

    start = np.ones(n, dtype=bool)
    start[0] = before is None or before[0] != patients[0].as_py()
    if n > 1:
        start[1:] = ~_same_as_previous(patients)
    rows = np.arange(n)
    first = np.maximum.accumulate(np.where(start, rows, 0))[:, None]
    continued = (np.cumsum(start) == 0)[:, None]
    ahead = before[1] if before is not None else NO_STAY

    latest = np.maximum.accumulate(np.where(stands, rows[:, None], -1), axis=0)

    def day(row, first, continued):
        return np.where(row >= first, discharged[np.maximum(row, 0)], np.where(continued, ahead, NO_STAY))

    previous = np.vstack([np.full((1, len(states)), -1), latest[:-1]])
    after = patients[n - 1].as_py(), day(latest[-1], first[-1], continued[-1])
    return stands, day(previous, first, continued), after


def last_discharges(batches, states):
    """One row for a sorted partition: its first and last patient, and the latter's last discharge day per state."""
    after = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        if after is None:
            number, opening = batch.column(PARTITION)[0].as_py(), batch.column("patient_id")[0].as_py()
        after = _previous_discharges(batch, after, states)[2]
    if after is not None:
        columns = [[number], [opening], [after[0]], [after[1].tolist()]]
        types = [pa.int32(), pa.string(), pa.string(), pa.list_(pa.int32())]
        names = [PARTITION, "first_patient", "last_patient", "discharged"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def flag_changes(batches, states, carried, days):
    """The readmission flag of each stay in the first state that has it, and whenever it differs from the state before.

    ``carried`` holds, per partition, what precedes its first stay.
    """
    before = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        if before is None:
            before = carried.get(batch.column(PARTITION)[0].as_py())
        stands, previous, before = _previous_discharges(batch, before, states)
        admitted = batch.column("admission_date").cast(pa.int32()).to_numpy(zero_copy_only=False)[:, None]
        gap = admitted.astype(np.int64) - previous
        flags = (previous != NO_STAY) & (gap >= 0) & (gap <= days)
        stood = np.hstack([np.zeros((len(stands), 1), dtype=bool), stands[:, :-1]])
        flagged = np.hstack([np.zeros((len(flags), 1), dtype=bool), flags[:, :-1]])
        row, state = np.nonzero(stands & (~stood | (flags != flagged)))
        chosen, known = batch.take(pa.array(row)), stood[row, state]
        previous = previous[row, state]
        columns = {name: chosen.column(name) for name in chosen.schema.names if name != PARTITION}
        columns["previous_discharge_date"] = pa.array(previous, pa.int32(), mask=previous == NO_STAY).cast(pa.date32())
        columns["is_30d_readmission"] = pa.array(flags[row, state].astype(np.int32))
        columns["batch"] = pa.array(states[state])
        columns["flag_before"] = pa.array(flagged[row, state].astype(np.int32), mask=~known)
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
