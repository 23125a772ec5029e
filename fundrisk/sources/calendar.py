"""Report days from the trading calendar, and feed rows selected by their export file day.

Every account feed row carries ``file_tdate``, the ``yyyymmdd`` day of the daily export it
arrived in. A report reads exactly the files of its report days; each row then keeps its
own ``trade_day``, which may be earlier (a late row) than the file's day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrisk.config import ReportConfig
from fundrisk.functions import tdate_of
from fundrisk.sources.tables import typed_calendar


def session_days(calendar: DataFrame, product: str, exchange: str) -> DataFrame:
    """Distinct calendar days of one session, compared exactly (case and spaces count)."""
    cal = typed_calendar(calendar)
    return (
        cal.filter((F.col("product") == product) & (F.col("exchange") == exchange))
        .select("trade_day")
        .distinct()
    )


def select_report_days(calendar: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Report days with their partition keys: ``trade_day, tdate, year``.

    Days of the configured session with ``tdate`` strictly after ``cfg.start`` and, when
    given, not after ``cfg.end``. A repeated calendar row gives one day.
    """
    days = session_days(calendar, cfg.session_product, cfg.session_exchange).select(
        "trade_day", tdate_of(F.col("trade_day")).alias("tdate"), F.year("trade_day").alias("year")
    )
    days = days.filter(F.col("tdate") > F.lit(cfg.start))
    if cfg.end is not None:
        days = days.filter(F.col("tdate") <= F.lit(cfg.end))
    return days


def select_file_days(feed: DataFrame, file_keys: DataFrame) -> DataFrame:
    """Rows of ``feed`` whose ``file_tdate`` is one of the ``tdate`` keys.

    ``file_keys`` must be small (one row per day); the caller broadcasts it after checking
    its size. A left-semi join never duplicates feed rows, even if a key repeats, and on a
    feed stored partitioned by ``file_tdate`` it lets dynamic partition pruning skip the
    other days' files.
    """
    keys = file_keys.select(F.col("tdate").alias("file_tdate"))
    return feed.join(keys, "file_tdate", "left_semi")
