"""Numeric column helpers with the null and IEEE semantics the report needs.

Spark in ANSI mode raises on ``x / 0`` and ``try_divide`` returns null, while the report
follows IEEE-754: a positive amount over zero is +Infinity, a negative one -Infinity and
``0 / 0`` is NaN. These helpers keep every expression JVM-side so whole-stage codegen
covers them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def z(c: Column | str) -> Column:
    """Treat a missing number as 0.0 (``coalesce(c, 0.0)``)."""
    return F.coalesce(_col(c), F.lit(0.0))


def nan_to_null(c: Column | str) -> Column:
    """Map NaN to null; exported feeds use NaN and empty cells for the same thing."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def ieee_divide(n: Column | str, d: Column | str) -> Column:
    """IEEE-754 division: ``x/±0`` is ±Infinity, ``0/0`` is NaN, nulls stay null.

    The sign of a zero divisor is honoured (``1 / -0.0`` is -Infinity); Spark prints a
    negative zero with a leading minus, which is how it is detected.
    """
    num, den = _col(n), _col(d)
    signed_inf = F.when(den.cast("string").startswith("-"), F.lit(-INF)).otherwise(F.lit(INF))
    return F.when(den == 0, num * signed_inf).otherwise(F.try_divide(num, den))


def nan_as_zero(c: Column | str) -> Column:
    """Replace NaN (and null) by 0.0 and keep infinities, as a filled daily return."""
    col = _col(c)
    return z(F.nanvl(col, F.lit(0.0)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
