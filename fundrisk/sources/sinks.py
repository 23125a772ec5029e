"""Sinks: the report and other small result tables written as CSV folders, and typed
read-back of what was written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundrisk.functions import nan_to_null


def nan_cells_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN in every floating-point column into null, which CSV writes as an empty cell."""
    cols = [
        nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def _csv_writer(df: DataFrame):
    """CSV writer keeping text exactly (no trimming), dates as ``yyyy-MM-dd``."""
    return (
        df.write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def write_single_csv(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write a small table (one row per day) as one CSV file with one header, overwriting.

    Only for tables bounded by the calendar: all rows go through one task.
    """
    out = nan_cells_to_null(df).repartition(1).sortWithinPartitions(*order)
    _csv_writer(out).csv(path)


def write_sorted_csv(df: DataFrame, path: str, order: Sequence) -> None:
    """Write a table of any size as a CSV folder sorted by ``order``, overwriting.

    The global sort range-partitions the rows, so part files are in key order and each is
    sorted; every part file has its own header line.
    """
    out = nan_cells_to_null(df).orderBy(*order)
    _csv_writer(out).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by these sinks back with its header and declared types.

    The header is checked against the schema, so a folder of another layout is rejected
    instead of being bound by position.
    """
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )
