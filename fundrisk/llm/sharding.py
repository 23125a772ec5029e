"""Deal documents to shards by jump consistent hashing.

A document's shard follows from its key and the number of shards alone, without a table of
shards. Adding a shard moves only the documents that the new one takes over, so a corpus that
is stored in shards can grow without being dealt anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundrisk.llm.storage import settle

#: The generator that draws a key's jumps: ``state * MULTIPLIER + 1``, modulo 2**64.
MULTIPLIER = 2862933555777941757
_HALF = (1 << 32) - 1


def _times_low_half(x: Column) -> tuple[Column, Column]:
    """Lower 32 bits and carry of ``x`` times the multiplier's lower half; ``x`` has 32 bits."""
    low, high = F.lit(MULTIPLIER & _HALF) * x.bitwiseAND(0xFFFF), F.lit(MULTIPLIER & _HALF) * F.shiftright(x, 16)
    joined = low + F.shiftleft(high.bitwiseAND(0xFFFF), 16)
    return joined, F.shiftright(joined, 32) + F.shiftright(high, 16)


def _next_state(high: Column, low: Column) -> tuple[Column, Column]:
    """Both halves of the generator's next state, in steps that fit a signed long."""
    bottom, carry = _times_low_half(low)
    across = low * F.lit(MULTIPLIER >> 32)
    top = carry + _times_low_half(high)[0].bitwiseAND(_HALF) + across.bitwiseAND(_HALF)
    bottom = bottom.bitwiseAND(_HALF) + 1
    return (top + F.shiftright(bottom, 32)).bitwiseAND(_HALF), bottom.bitwiseAND(_HALF)


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards - 1``, of a 64-bit ``key``; null for a null key.

    From each shard the key jumps to the next one that would take it over while shards are
    added one by one; the last jump within ``shards`` decides. A key makes about ``ln(shards)`` jumps.
    """
    if shards < 1:
        raise ValueError("shards is 1 or more")

    def state(high: Column, low: Column, shard: Column, ahead: Column) -> Column:
        return F.struct(high.alias("high"), low.alias("low"), shard.cast("long").alias("shard"), ahead.cast("long").alias("ahead"))

    def jump(s: Column, _: Column) -> Column:
        high, low = _next_state(s["high"], s["low"])
        ahead = F.floor((s["ahead"] + 1) * (F.lit(float(1 << 31)) / (F.shiftright(high, 1) + 1)))
        return F.when(s["ahead"] < shards, state(high, low, s["ahead"], ahead)).otherwise(s)

    start = state(F.shiftrightunsigned(key, 32), key.bitwiseAND(_HALF), F.lit(0), F.lit(0))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda s: s["shard"].cast("int"))


def shard_of(id_: Column, shards: int) -> Column:
    """The shard of a document by its id, of any type; all null ids share one."""
    return jump_shard(F.xxhash64(id_), shards)


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text", overhead: int = 16) -> DataFrame:
    """One row for each document: ``<id>, size, text_crc32, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes plus ``overhead`` for the record around it, and
    ``text_crc32`` its checksum; a null text counts as empty. ``slot`` numbers a shard's
    documents from 0 without gaps. ``grown_shard`` is where the document lies with one more
    shard: in the same one or in the new one. Rows that repeat an id share its shard, each with a slot
    of its own. Other columns are not read. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col(id_column), shards).alias("shard"),
        shard_of(F.col(id_column), shards + 1).alias("grown_shard"),
    )
    # Stored rows keep their partition and place. A shard's slots go on from partition to
    # partition, so that no task ever has to number a whole shard.
    placed = settle(rows).withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()})
    counts = placed.groupBy("part", "shard").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    firsts = counts.select("part", "shard", before.alias("first"))
    own = F.row_number().over(Window.partitionBy("part", "shard").orderBy("place")) - 1
    numbered = placed.withColumn("own", own).join(firsts, ["part", "shard"])
    return numbered.select(F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("first") + F.col("own")).alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, shards: int, path: str, id_column: str = "doc_id", rows_per_file: int = 1_000_000) -> None:
    """Write all columns of ``docs`` as Parquet under ``path``, one folder ``shard=<n>`` for each shard.

    ``path`` must be new. A shard is written by several tasks if it is large, in files of at
    most ``rows_per_file`` rows.
    """
    if "shard" in {c.lower() for c in docs.columns}:
        raise ValueError("docs already has a column shard")
    dealt = docs.withColumn("shard", shard_of(F.col(id_column), shards))
    # The hint lets adaptive execution split large shards and join small ones.
    dealt.hint("rebalance", "shard").write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path)
