"""User-supplied Python functions applied in Arrow batches.

A per-row function is still called once per row, but rows travel between the
JVM and Python in Arrow batches, and everything around the call (decoding,
exploding, grouping) stays in Spark.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.records import evaluate_once
from keyfold.session import ship_package


def row_function(fn: Callable[[Any], tuple | None], returns: T.StructType) -> Callable[[Column], Column]:
    """Wrap ``fn(value) -> tuple | None`` as a vectorised column function.

    The result is a struct with the declared fields plus ``error``: null when
    ``fn`` returned a tuple, "no result" when it returned None, and the
    exception text when it raised. Callers route rows with an error to a
    rejects table.
    """
    names = [f.name for f in returns.fields]
    out_type = T.StructType(list(returns.fields) + [T.StructField("error", T.StringType())])

    @F.pandas_udf(out_type)
    def apply(values: pd.Series) -> pd.DataFrame:
        rows = []
        for v in values:
            try:
                r = None if v is None else fn(v)
                rows.append((*r, None) if r is not None else (*([None] * len(names)), "no result"))
            except Exception as e:  # the user's failure becomes a rejected row
                rows.append((*([None] * len(names)), f"{type(e).__name__}: {e}"))
        return pd.DataFrame(rows, columns=names + ["error"])

    return apply


def map_rows(rows: DataFrame, line_col: str, fn: Callable, returns: T.StructType,
             keep: Sequence[str], store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply a per-row function; returns (accepted rows, rejected rows with a reason).

    Each of the two runs the function when it is used. With ``store``, a new folder,
    the function runs once, now, and both are read from its stored results.
    """
    ship_package(rows.sparkSession)
    names = [f.name for f in returns.fields]
    # Filters on the result stay above the call, so the function runs once per row.
    applied = evaluate_once(rows.select(*keep, line_col, row_function(fn, returns)(F.col(line_col)).alias("_r")))
    if store:
        applied = applied.withColumn(line_col, F.when(F.col("_r.error").isNotNull(), F.col(line_col)))
        applied.write.parquet(store)
        applied = rows.sparkSession.read.schema(applied.schema).parquet(store)
    ok = applied.where(F.col("_r.error").isNull()).select(*keep, *[F.col("_r")[n].alias(n) for n in names])
    bad = applied.where(F.col("_r.error").isNotNull()).select(
        *keep, line_col, F.col("_r.error").alias("reason")
    )
    return ok, bad


def flat_map_rows(rows: DataFrame, line_col: str, fn: Callable[[Any], Iterable],
                  element: T.DataType, keep: Sequence[str], name: str = "item") -> DataFrame:
    """Apply a function that returns many values per row; one output row per value with its position.

    The function runs on Arrow batches and returns an array per row; Spark
    explodes the arrays, so output size never has to fit in one Python call.
    """

    ship_package(rows.sparkSession)

    @F.pandas_udf(T.ArrayType(element))
    def apply(values: pd.Series) -> pd.Series:
        return pd.Series([None if v is None else list(fn(v)) for v in values])

    return rows.select(*keep, F.posexplode(apply(F.col(line_col))).alias("pos", name))


def reduce_by_key(rows: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
                  fn: Callable[[tuple, tuple], tuple], fan_in: int = 64, held_keys: int = 100_000) -> DataFrame:
    """Reduce tuples of ``value_cols`` per key with an associative, commutative ``fn``.

    Each task first folds its own rows per key (map-side combine); partial
    results then meet in two rounds: a group of tasks per (key, salt), then
    the key. A hot key therefore never sends more than one row per task to a
    reducer, and the final round sees at most ``fan_in`` rows per key. A task
    that holds ``held_keys`` keys passes its partial results on and starts anew.
    """
    ship_package(rows.sparkSession)
    keys, value_cols = list(keys), list(value_cols)
    schema = rows.select(*keys, *value_cols).schema

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for k, g in pdf.groupby(keys, dropna=False, sort=False):
            k = k if isinstance(k, tuple) else (k,)
            vals = g[value_cols].itertuples(index=False, name=None)
            out.append((*k, *functools.reduce(fn, vals)))
        return pd.DataFrame(out, columns=keys + value_cols)

    def fold_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: pd.DataFrame | None = None
        for pdf in batches:
            acc = fold(pdf if acc is None else pd.concat([acc, pdf], ignore_index=True))
            if len(acc) >= held_keys:
                yield acc
                acc = None
        if acc is not None and not acc.empty:
            yield acc

    partial = rows.select(*keys, *value_cols).mapInPandas(fold_partition, schema)
    salted = partial.withColumn("_salt", F.pmod(F.spark_partition_id(), F.lit(fan_in)))
    salted_schema = T.StructType(list(schema.fields) + [T.StructField("_salt", T.IntegerType())])

    def fold_group(pdf: pd.DataFrame) -> pd.DataFrame:
        r = fold(pdf.drop(columns=["_salt"]))
        r["_salt"] = pdf["_salt"].iloc[0]
        return r

    level1 = salted.groupBy(*keys, "_salt").applyInPandas(fold_group, salted_schema).drop("_salt")
    return level1.groupBy(*keys).applyInPandas(fold, schema)
