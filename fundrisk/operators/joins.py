"""Join helpers: broadcast a lookup side only after proving it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def planned_bytes(df: DataFrame) -> int:
    """The size the optimizer expects of ``df`` at most, from its files and columns; no job runs."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(side: DataFrame, max_bytes: int) -> DataFrame:
    """Mark ``side`` for a broadcast hash join when it has at most ``max_bytes``.

    A larger side is returned as is and the join falls back to a shuffle join; adaptive
    execution may still turn that into a broadcast at run time from measured sizes, or
    split skewed partitions.
    """
    return F.broadcast(side) if planned_bytes(side) <= max_bytes else side
