"""Mix sources to target weights by fitting each source's word budget exactly by length.

Each source gets a word budget. Whole passes over the source fill most of it; the rest is a
subset-sum problem over document lengths. Documents are counted by exact length, a bounded
knapsack over these counts says how many documents of each length to take once more, and the
documents with the smallest seeded hashes of each length are taken. The outcome is a small
table of rules, so that a document's copies depend on nothing but the document and its rule.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundrisk.llm.storage import broadcast_up_to, settle
from fundrisk.llm.words import word_count

KNAPSACK_WORDS = 50_000
SLOTS = 4096


def source_targets(sources: DataFrame, weights: tuple[float, ...], most_passes: float) -> DataFrame:
    """Add ``target`` to ``source, source_size``: shares of the total by weight, up to a ceiling.

    Sources in code-point order (null last) get ``weights`` in turn. A target stops at
    ``most_passes`` times its source's size, and what it leaves is shared by weight among the
    others. Works on one row for each source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    rated = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn))
    rated = rated.withColumn("ceiling", F.col("source_size") * F.lit(float(most_passes)))
    # Words per unit of weight when all sources with a lower ceiling for their weight are full;
    # it is highest where exactly the right sources are.
    filling = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("ceiling").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - full) / rest
    rated = rated.withColumn("level", level)
    return rated.select("source", "source_size", F.least("ceiling", F.max("level").over(everything) * F.col("weight")).alias("target"))


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest below ``budget``.

    An equal share of each length comes first, which keeps the source's mix of lengths, then
    the longest that fit until about ``KNAPSACK_WORDS`` remain; a bounded knapsack over the
    documents left fills those.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    take = np.floor(counts * (budget / total)).astype(np.int64)
    rest = budget - int((take * lengths).sum())
    for k in np.argsort(-lengths):
        more = min(int(counts[k] - take[k]), max(0, rest - KNAPSACK_WORDS) // int(lengths[k]))
        take[k] += more
        rest -= more * int(lengths[k])

    via = np.full(rest + 1, -1, np.int64)
    reached = np.zeros(rest + 1, bool)
    reached[0] = True
    parcels: list[tuple[int, int]] = []
    for k in range(len(lengths)):
        left, size = min(int(counts[k] - take[k]), rest // int(lengths[k])), 1
        while left > 0 and not reached[rest]:
            size = min(size, left)
            words = size * int(lengths[k])
            if words <= rest:
                fresh = np.nonzero(reached[: rest + 1 - words] & ~reached[words:])[0] + words
                reached[fresh] = True
                via[fresh] = len(parcels)
                parcels.append((k, size))
            left, size = left - size, size * 2
    at = int(np.nonzero(reached)[0][-1])
    while at:
        k, size = parcels[via[at]]
        take[k] += size
        at -= size * int(lengths[k])
    return take


def _fit_source(group: pd.DataFrame) -> pd.DataFrame:
    """Passes over a whole source and further documents of each length, from its length counts."""
    group = group.sort_values("size", ignore_index=True)
    words, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
    passes = int(target // words) if words else 0
    worded = (group["size"] > 0).to_numpy()
    extra = np.zeros(len(group), np.int64)
    if worded.any():
        extra[worded] = fit_lengths(group["size"].to_numpy()[worded], group["n"].to_numpy()[worded], round(target - passes * words))
    return group.assign(passes=passes, extra=extra)[["source", "size", "source_size", "target", "passes", "extra"]]


def mixing_rules(sized: DataFrame, weights: tuple[float, ...], most_passes: float) -> DataFrame:
    """One row for each source and length: ``source, size, source_size, target, passes, last_draw``.

    A document is taken ``passes`` times, and once more if its seeded draw is at most
    ``last_draw``. ``sized`` has ``source, size, draw``. A length with very many documents is
    ranked slot by slot of the draw, never as a whole.
    """
    counts = settle(sized.groupBy("source", "size").agg(F.count("*").alias("n")))
    sources = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sources, weights, most_passes).withColumnRenamed("source", "of")
    planned = counts.join(broadcast_up_to(settle(targets), 1_000_000), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    schema = f"source {sized.schema['source'].dataType.simpleString()}, size long, source_size long, target double, passes long, extra long"
    fitted = settle(planned.groupBy("source").applyInPandas(_fit_source, schema))

    some = fitted.filter("extra > 0").select(F.col("source").alias("of"), F.col("size").alias("long"), "extra")
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("long"))
    slot = F.shiftright("draw", 64 - SLOTS.bit_length() + 1).alias("slot")
    slots = sized.select("source", "size", slot).groupBy("source", "size", "slot").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("source", "size").orderBy("slot")) - F.col("n")
    last_slot = slots.withColumn("earlier", earlier).join(some, same).filter("earlier < extra and earlier + n >= extra")
    last_slot = last_slot.select("of", "long", F.col("slot").alias("in_slot"), (F.col("extra") - F.col("earlier")).alias("nth"))
    drawn = sized.select("source", "size", "draw", slot)
    drawn = drawn.join(last_slot, same & (F.col("slot") == F.col("in_slot")))
    rank = F.row_number().over(Window.partitionBy("source", "size", "slot").orderBy("draw"))
    last = drawn.withColumn("rank", rank).filter("rank = nth").select("of", "long", F.col("draw").alias("last_draw"))
    return fitted.join(last, same, "left").select("source", "size", "source_size", "target", "passes", "last_draw")


def _sized(docs: DataFrame, seed: int, id_column: str, text_column: str, source_column: str, *more: Column) -> DataFrame:
    """``id, source, size, draw`` of every row, and ``more`` columns.

    The text takes part in the draw, so that rows without an id are drawn one by one.
    """
    draw = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)).alias("draw")
    return docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"), draw, *more)


def _with_copies(sized: DataFrame, rules: DataFrame) -> DataFrame:
    """Add to each row what the rule of its source and length says, and its number of ``copies``."""
    rules = broadcast_up_to(rules.withColumnsRenamed({"source": "of", "size": "long"}), 1_000_000)
    once_more = F.coalesce((F.col("draw") <= F.col("last_draw")).cast("long"), F.lit(0))
    ruled = sized.join(rules, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("long")))
    return ruled.withColumn("copies", F.col("passes") + once_more)


def mix_plan(
    docs: DataFrame,
    weights: tuple[float, ...] = (1.0,),
    most_passes: int = 3,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """One row for each document: ``<id>, size, source_size, target, copies, taken``.

    ``size`` is the number of words of the whole text (null: 0), ``target`` the words the mix
    should take from the document's source, ``copies`` how often the document is taken, and
    ``taken`` the words that gives. Null is a source of its own. Draws depend on id, text and
    ``seed`` alone, so reruns agree; rows that share id, source and text share their copies.
    Documents without words are taken with each whole pass. An empty table gives an empty result.
    """
    sized = settle(_sized(docs, seed, id_column, text_column, source_column))
    rules = settle(mixing_rules(sized, weights, most_passes))
    planned = _with_copies(sized, rules)
    return planned.select(F.col("id").alias(id_column), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (1.0,),
    most_passes: int = 3,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The mixed documents themselves: each row of ``docs`` as often as ``mix_plan`` takes it.

    Each row finds its rule by its own source and length, so texts stay where they are.
    """
    rules = settle(mixing_rules(settle(_sized(docs, seed, id_column, text_column, source_column)), weights, most_passes))
    rows = _sized(docs, seed, id_column, text_column, source_column, F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    taken = _with_copies(rows, rules).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
