"""Column helpers for operators made of SQL expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space: blank and the control characters 9 to 13.
WHITE = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def digest(*names: str) -> Column:
    """One hash of several columns, which differs wherever any of them does; NULL equals NULL."""
    values = [F.col(n).cast("string") for n in names]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.length(v), F.lit(" "), v), F.lit("-")) for v in values]), 256)
