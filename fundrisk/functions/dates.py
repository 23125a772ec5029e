"""Trade-day parsing: every feed spells its day differently.

Positions carry a wall-clock ``TIMESTAMP_NTZ`` snapshot time, balances a ``yyyymmdd``
integer, P&L lines text in ``yyyymmdd`` or ``yyyy-mm-dd``. Each becomes a ``DATE``.
A value that is present but is not a real date raises, because a silently dropped day
would change every later net asset value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def day_from_timestamp(c: Column) -> Column:
    """Calendar date of a wall-clock timestamp, with no time-zone shift."""
    return c.cast(T.TimestampNTZType()).cast(T.DateType())


def _iso_text(compact: Column) -> Column:
    """``yyyymmdd`` text as ``yyyy-mm-dd`` (substring work only, no date formatter)."""
    return F.concat(F.substring(compact, 1, 4), F.lit("-"), F.substring(compact, 5, 2), F.lit("-"), F.substring(compact, 7, 2))


def _checked(raw: Column, parsed: Column, label: str, strict: bool) -> Column:
    if not strict:
        return parsed
    return F.when(
        raw.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"{label}: "), raw.cast("string"))),
    ).otherwise(parsed)


def day_from_yyyymmdd(c: Column, strict: bool = True) -> Column:
    """Date of a ``yyyymmdd`` integer; an impossible date such as 20180230 raises.

    With ``strict=False`` an impossible date gives null instead.
    """
    n = c.cast(T.IntegerType())
    text = n.cast(T.StringType())
    parsed = F.when((n >= 10000101) & (n <= 99991231), _iso_text(text).try_cast(T.DateType()))
    return _checked(n, parsed, "not a yyyymmdd date", strict)


def day_from_text(c: Column, strict: bool = True) -> Column:
    """Date of text in ``yyyymmdd`` or ``yyyy-mm-dd``; null stays null, anything else raises
    (or, with ``strict=False``, gives null).

    Built from substrings and a plain cast to ``DATE``, which is much cheaper per row than
    a pattern-based parser.
    """
    s = F.trim(c)
    n = F.length(s)
    digits8 = (n == 8) & s.try_cast(T.IntegerType()).isNotNull()
    dashed = (n == 10) & (F.substring(s, 5, 1) == "-") & (F.substring(s, 8, 1) == "-")
    iso = F.when(digits8, _iso_text(s)).when(dashed, s)
    return _checked(c, iso.try_cast(T.DateType()), "not a trade day", strict)


def normalize_day(c: Column, data_type: T.DataType, strict: bool = True) -> Column:
    """Bring a day column of any supported type to a ``DATE``.

    Dates pass through, timestamps keep their wall-clock date, integers are read as
    ``yyyymmdd`` and strings as ``yyyymmdd`` or ``yyyy-mm-dd``. Floating-point days are
    rejected, since a float cannot hold a day key exactly.
    """
    if isinstance(data_type, T.DateType):
        return c
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return day_from_timestamp(c)
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType)):
        return day_from_yyyymmdd(c, strict)
    if isinstance(data_type, T.StringType):
        return day_from_text(c, strict)
    raise TypeError(f"cannot read a trade day from a {data_type.simpleString()} column")


def tdate_of(d: Column) -> Column:
    """The ``yyyymmdd`` integer key of a date, which names a daily export file."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast(T.IntegerType())


def raw_day_text(c: Column, data_type: T.DataType) -> Column:
    """A raw day value written as text: timestamps as ``yyyy-MM-dd HH:mm:ss``."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c.cast(T.TimestampNTZType()), "yyyy-MM-dd HH:mm:ss")
    if isinstance(data_type, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast(T.StringType())
