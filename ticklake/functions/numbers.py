"""Numeric helpers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.DoubleType())
def _round_one_decimal(x: pd.Series) -> pd.Series:
    return x.map(lambda v: None if pd.isna(v) else round(float(v), 1)).astype("float64")


def round_half_even_1(x: Column) -> Column:
    """Round a double to one decimal on its exact binary value, exact halves to even.

    Spark's ``round`` and ``bround`` round the shortest decimal spelling of a double, so
    0.15 (stored as 0.1499999...) would become 0.2; the monitor shows 0.1. This is only
    applied to a handful of aggregate rows (rates per batch or per run), so an
    Arrow-batched helper is cheap.
    """
    return _round_one_decimal(x)


def percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def error_rate_pct(dlq_rows: Column, bronze_rows: Column) -> Column:
    """Share of bronze rows sent to the dead letters in percent, one decimal; 0.0 when
    there are no bronze rows."""
    return F.coalesce(round_half_even_1(percent(dlq_rows, bronze_rows)), F.lit(0.0))


def exact_sum(column: str) -> Column:
    """Sum of a long column as a decimal, which cannot overflow; 0 when all values are null."""
    return F.coalesce(F.sum(F.col(column).cast("decimal(20,0)")), F.lit(0))


def long_or_null(total: Column) -> Column:
    """A total as a long; NULL when it is out of a long's range."""
    return total.try_cast("long")
