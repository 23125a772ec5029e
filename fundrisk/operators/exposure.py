"""Margin and exposure measures per account-day, computed in one pass over positions.

Stock-index futures are the products in ``cfg.index_products``; every other product is a
commodity. The measures per account-day are:

* ``stock_index_margin`` / ``commodity_margin``: for each contract the largest row margin
  (the larger side, not the sum of both), summed over the bucket's contracts;
* ``commodity_nn_value``: gross commodity value whatever the side;
* long and short values of the commodities and of each of ``if``, ``ih`` and ``ic``, and
  their nets.

Instead of one grouping and one outer join per measure, positions are grouped once per
contract and then once per account-day with conditional sums. Null semantics matter:

* a side with no rows is null, and so is any net built from it (unless
  ``missing_side_as_zero``), so the fund net is not fund long minus fund short;
* a side whose rows all lack a value is 0;
* ``dir`` must be exactly ``Long`` or ``Short`` to count on a side, while any spelling counts
  in margin and gross value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundrisk.config import ReportConfig
from fundrisk.functions import in_set, z

K = ["trade_day", "pid"]
SIDE_BUCKETS = ("commodity", "if", "ih", "ic")
NET_NAMES = {
    "commodity": "commodity_net_value",
    "if": "if_value",
    "ih": "ih_value",
    "ic": "ic_value",
}
POSITION_MEASURES = (
    "stock_index_margin",
    "commodity_margin",
    "commodity_nn_value",
    "commodity_long_value",
    "commodity_short_value",
    "commodity_net_value",
    "if_long_value",
    "if_short_value",
    "if_value",
    "ih_long_value",
    "ih_short_value",
    "ih_value",
    "ic_long_value",
    "ic_short_value",
    "ic_value",
)


def side_names(bucket: str) -> tuple[str, str, str]:
    """Column names of a bucket's long, short and net values."""
    return f"{bucket}_long_value", f"{bucket}_short_value", NET_NAMES[bucket]


def net_of(long: Column, short: Column, missing_side_as_zero: bool) -> Column:
    """Long minus short. By default a missing side makes the net missing."""
    if not missing_side_as_zero:
        return long - short
    return F.when(long.isNotNull() | short.isNotNull(), z(long) - z(short))


def contract_measures(valued: DataFrame) -> DataFrame:
    """Per ``(trade_day, pid, product, code)``: largest margin, gross, long and short value.

    ``product`` follows from ``code`` and adds no groups. Spark aggregates partially before
    the shuffle, so one heavily traded account does not move all its rows.
    """
    v = z("value")
    return valued.groupBy("trade_day", "pid", "product", "code").agg(
        F.max("margin").alias("max_margin"),
        F.sum(v).alias("gross"),
        F.sum(F.when(F.col("dir") == "Long", v)).alias("long"),
        F.sum(F.when(F.col("dir") == "Short", v)).alias("short"),
    )


def merge_contract_measures(parts: DataFrame) -> DataFrame:
    """Combine partial per-contract measures (for example one part per export file).

    The largest margin of the parts is the largest margin, and sums of partial sums are the
    sums; a side missing from every part stays missing.
    """
    return parts.groupBy("trade_day", "pid", "product", "code").agg(
        F.max("max_margin").alias("max_margin"),
        F.sum("gross").alias("gross"),
        F.sum("long").alias("long"),
        F.sum("short").alias("short"),
    )


def account_position_measures(valued: DataFrame, cfg: ReportConfig) -> DataFrame:
    """The 15 position measures per account-day (``K`` plus ``POSITION_MEASURES``)."""
    return measures_from_contracts(contract_measures(valued), cfg)


def measures_from_contracts(per_code: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Account-day measures from per-contract ``max_margin, gross, long, short``."""
    is_index = in_set(F.col("product"), cfg.index_products)
    is_commodity = ~is_index
    bucket_of = {
        "commodity": is_commodity,
        "if": F.col("product") == "if",
        "ih": F.col("product") == "ih",
        "ic": F.col("product") == "ic",
    }
    aggs = [
        F.sum(F.when(is_index, z("max_margin"))).alias("stock_index_margin"),
        F.sum(F.when(is_commodity, z("max_margin"))).alias("commodity_margin"),
        F.sum(F.when(is_commodity, F.col("gross"))).alias("commodity_nn_value"),
    ]
    for bucket in SIDE_BUCKETS:
        long_name, short_name, _ = side_names(bucket)
        aggs.append(F.sum(F.when(bucket_of[bucket], F.col("long"))).alias(long_name))
        aggs.append(F.sum(F.when(bucket_of[bucket], F.col("short"))).alias(short_name))
    measures = per_code.groupBy(*K).agg(*aggs)
    for bucket in SIDE_BUCKETS:
        long_name, short_name, net_name = side_names(bucket)
        measures = measures.withColumn(
            net_name, net_of(F.col(long_name), F.col(short_name), cfg.missing_side_as_zero)
        )
    return measures.select(*K, *POSITION_MEASURES)


def bucket_margin(valued: DataFrame, index: bool, cfg: ReportConfig, name: str) -> DataFrame:
    """Margin of one bucket per account-day: the largest row per contract, summed.

    Account-days without rows in the bucket have no row.
    """
    is_index = in_set(F.col("product"), cfg.index_products)
    rows = valued.filter(is_index if index else ~is_index)
    per_code = rows.groupBy("trade_day", "pid", "code").agg(F.max("margin").alias("m"))
    return per_code.groupBy(*K).agg(F.sum(z("m")).alias(name))


def commodity_gross_value(valued: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Gross commodity value per account-day, whatever the side; null values count 0."""
    rows = valued.filter(~in_set(F.col("product"), cfg.index_products))
    return rows.groupBy(*K).agg(F.sum(z("value")).alias("commodity_nn_value"))


def commodity_side_values(valued: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Long, short and net commodity value per account-day having commodity rows."""
    rows = valued.filter(~in_set(F.col("product"), cfg.index_products))
    v = z("value")
    out = rows.groupBy(*K).agg(
        F.sum(F.when(F.col("dir") == "Long", v)).alias("commodity_long_value"),
        F.sum(F.when(F.col("dir") == "Short", v)).alias("commodity_short_value"),
    )
    return out.withColumn(
        "commodity_net_value",
        net_of(F.col("commodity_long_value"), F.col("commodity_short_value"), cfg.missing_side_as_zero),
    )


def index_side_values(valued: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Long, short and net value per account-day and stock-index product.

    Only groups with at least one row on an exact side appear.
    """
    sided = valued.filter(in_set(F.col("product"), cfg.index_products) & F.col("dir").isin("Long", "Short"))
    v = z("value")
    out = sided.groupBy("trade_day", "pid", "product").agg(
        F.sum(F.when(F.col("dir") == "Long", v)).alias("long_value"),
        F.sum(F.when(F.col("dir") == "Short", v)).alias("short_value"),
    )
    return out.withColumn("net_value", net_of(F.col("long_value"), F.col("short_value"), cfg.missing_side_as_zero))
