"""Running state kept per key by a user-supplied state function.

``update(new_values, state) -> state`` is called once per micro-batch for every
key that received rows in it; other keys keep their state untouched. The new
values arrive as one iterator that Spark feeds in Arrow batches, so a key's rows
need not fit in memory.

If two states can be merged, tasks first fold their own rows into one state per
key, and only these meet: a key that holds most of the rows then sends one row per
task.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyfold.session import ship_package

# Keys whose partial states a task holds before it passes them on.
HELD_KEYS = 100_000


@dataclass(frozen=True)
class StateFunction:
    """How new values change a key's state.

    ``merge`` adds up two states that were built from ``initial`` over different
    values. It must be associative and commutative; leave it out for functions
    that need all of a micro-batch's values in one call.
    """

    update: Callable[[Iterable, tuple], tuple]
    state_type: T.StructType
    initial: tuple
    merge: Callable[[tuple, tuple], tuple] | None = None


def keyed_state(stream: DataFrame, keys: Sequence[str], value: str, fn: StateFunction) -> DataFrame:
    """Stream of (keys..., state fields...) rows, one per key updated in each micro-batch."""
    ship_package(stream.sparkSession)
    keys = list(keys)
    names = fn.state_type.names
    rows = stream.select(*keys, value)
    out_type = T.StructType([rows.schema[k] for k in keys] + list(fn.state_type.fields))
    if fn.merge:
        rows = rows.mapInPandas(_folded_in_tasks(keys, value, fn), out_type)

    def update(key: tuple, pieces: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        old = tuple(state.get) if state.exists else fn.initial
        if fn.merge:
            partial = (row for pdf in pieces for row in pdf[names].itertuples(index=False, name=None))
            new = functools.reduce(fn.merge, partial, old)
        else:
            values = (v for pdf in pieces for v in pdf[value])
            new = tuple(fn.update(values, old))
            for _ in values:  # the function may stop early; Spark expects all rows to be read
                pass
        state.update(new)
        yield pd.DataFrame([(*key, *new)], columns=keys + names)

    return rows.groupBy(*keys).applyInPandasWithState(
        update, out_type, fn.state_type, "update", GroupStateTimeout.NoTimeout
    )


def _folded_in_tasks(keys: list[str], value: str, fn: StateFunction):
    """A mapInPandas function: the state of each key over the rows of one task."""
    columns = keys + fn.state_type.names

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, tuple] = {}
        for pdf in batches:
            for key, values in pdf.groupby(keys, dropna=False, sort=False)[value]:
                part = tuple(fn.update(iter(values), fn.initial))
                held[key] = fn.merge(held[key], part) if key in held else part
            if len(held) >= HELD_KEYS:
                yield pd.DataFrame([(*k, *s) for k, s in held.items()], columns=columns)
                held = {}
        if held:
            yield pd.DataFrame([(*k, *s) for k, s in held.items()], columns=columns)

    return fold


def add_amounts(new_values: Iterable[float], state: tuple) -> tuple:
    """Add new amounts and their count to (total, n)."""
    total, n = state
    for amount in new_values:
        total, n = total + amount, n + 1
    return total, n


def add_totals(a: tuple, b: tuple) -> tuple:
    return a[0] + b[0], a[1] + b[1]


RUNNING_TOTAL = StateFunction(
    add_amounts, T.StructType([T.StructField("total", T.DoubleType()), T.StructField("n", T.LongType())]),
    (0.0, 0), add_totals)
