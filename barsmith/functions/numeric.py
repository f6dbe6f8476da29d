"""Numeric column helpers: null-safe division, NaN cleanup and report rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` that yields NULL instead of failing when ``den`` is 0 or NULL.

    ANSI mode makes a plain division by zero raise, even on doubles; one bad
    symbol must not fail a whole job, so every ratio goes through ``try_divide``.
    """
    return F.try_divide(num, den)


def pct(num: Column, den: Column) -> Column:
    """``num / den * 100`` in that order, NULL when ``den`` is 0 or NULL."""
    return safe_div(num, den) * F.lit(100)


def nan_to_null(c: Column) -> Column:
    """Turn NaN into NULL; vendor placeholder rows carry NaN prices."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def round2(c: Column) -> Column:
    """Round for review the way a ``NUMERIC`` column does.

    The value is taken to 12 decimal places as a decimal, rounded to 2 places
    with halves away from zero, and turned back into a double. Adding 0.0
    folds a negative zero into 0.0.
    """
    return F.round(c.cast("decimal(38,12)"), 2).cast("double") + F.lit(0.0)


def neg_round2(c: Column) -> Column:
    """``-round2(c)`` without producing ``-0.0``."""
    return (-F.round(c.cast("decimal(38,12)"), 2)).cast("double") + F.lit(0.0)
