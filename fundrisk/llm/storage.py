"""Intermediate results kept in the shared checkpoint folder, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrisk.session import shared_dir


def settle(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there.

    What follows no longer depends on the executors that computed it, and a result that
    several later steps use is computed once.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def settle_as(df: DataFrame, path: str) -> DataFrame:
    """Like ``settle``, as Parquet in the new folder ``path``: smaller for long tables of short texts."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``rows`` rows, else as it is."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
