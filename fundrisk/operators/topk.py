"""Top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked ``1..k`` per group by ``order``; ties must be broken inside ``order``.

    Spark cuts every partition to its own top ``k`` of each group before the shuffle, so a
    large group never reaches one task whole.
    """
    ranked = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
    return ranked.filter(F.col(rank_col) <= k)
