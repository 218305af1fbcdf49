"""Reconcile two results of the same job, e.g. a batch answer and a stream snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELATIVE_TOLERANCE = 1e-9


def equal_measure(a: Column, b: Column, rel: float = RELATIVE_TOLERANCE) -> Column:
    """Null-safe equality, with a relative tolerance for floating-point values."""
    close = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    return F.coalesce(a.eqNullSafe(b) | close, F.lit(False))


def side_by_side(left: DataFrame, right: DataFrame, keys: Sequence[str], measures: Sequence[str],
                 prefixes: tuple[str, str] = ("batch_", "stream_")) -> DataFrame:
    """Full outer join on ``keys``; measures renamed with the side's prefix; adds
    ``_in_left`` and ``_in_right`` flags."""
    lp, rp = prefixes
    lsel = left.select(*keys, *[F.col(m).alias(lp + m) for m in measures], F.lit(True).alias("_in_left"))
    rsel = right.select(*keys, *[F.col(m).alias(rp + m) for m in measures], F.lit(True).alias("_in_right"))
    return lsel.join(rsel, list(keys), "full_outer")


def agree(measures: Sequence[str], float_measures: Sequence[str] = (),
          prefixes: tuple[str, str] = ("batch_", "stream_")) -> Column:
    lp, rp = prefixes
    checks = []
    for m in measures:
        a, b = F.col(lp + m), F.col(rp + m)
        checks.append(equal_measure(a, b) if m in float_measures else F.coalesce(a.eqNullSafe(b), F.lit(False)))
    both = F.col("_in_left").isNotNull() & F.col("_in_right").isNotNull()
    out = both
    for c in checks:
        out = out & c
    return F.coalesce(out, F.lit(False))


def status(measures: Sequence[str], float_measures: Sequence[str] = ()) -> Column:
    return (
        F.when(F.col("_in_right").isNull(), F.lit("batch_only"))
        .when(F.col("_in_left").isNull(), F.lit("stream_only"))
        .when(agree(measures, float_measures), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
