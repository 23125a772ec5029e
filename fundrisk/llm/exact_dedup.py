"""Exact duplicates by a distributed sort on content.

Sampled splitters range-partition the rows, and each partition is sorted by whole text (Spark
spills to disk where needed), so equal texts are neighbours. Each row's text is compared with its
predecessor's. Splitters hold a text's leading characters, its SHA-256 digest and the id: they
stay short however long the texts are, and a group of any size spreads over as many partitions as
it fills. Every partition also reports the texts at its two borders. Where those of
neighbouring partitions are equal, their groups are one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundrisk.llm.storage import settle

#: Leading characters of a text that splitters hold.
SPLITTER_CHARS = 32
_RUNS = ["id", "digest", "part", "run", "leader", "edge", "text"]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbours; ``leader`` is the id of a run's first row.

    After all rows come those of the lowest and the highest ``place`` again, with their text, as
    ``edge`` 0 and 1 (one only if both are of the same run).
    """
    part, run = TaskContext.get().partitionId(), -1
    last_text = last_leader = None
    edges: list[tuple] = []
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        texts, ids, places, digests = (batch.column(c) for c in ("body", "id", "place", "digest"))
        starts = np.ones(n, bool)
        starts[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        starts[0] = run < 0 or texts[0] != last_text
        numbers = run + np.cumsum(starts)
        first = np.maximum.accumulate(np.where(starts, np.arange(n), -1))
        leaders = pc.take(ids, pa.array(np.maximum(first, 0)))
        if first[0] < 0:
            leaders = pc.if_else(pa.array(first < 0), last_leader, leaders)
        run, last_text, last_leader = int(numbers[-1]), texts[n - 1], leaders[n - 1]
        for place in pc.min_max(places).values():
            at = pc.index(places, place).as_py()
            edges.append((place.as_py(), int(numbers[at]), leaders[at].as_py(), digests[at].as_py(), texts[at].as_py()))
        edges = [min(edges, key=lambda e: e[0]), max(edges, key=lambda e: e[0])]
        none = pa.nulls(n, pa.int32())
        yield pa.RecordBatch.from_arrays([ids, digests, pa.array(np.full(n, part), pa.int32()), pa.array(numbers, pa.int64()), leaders, none, pa.nulls(n, texts.type)], _RUNS)
    for edge, (_, number, leader, digest, text) in enumerate(edges[:1] if edges and edges[0][1] == edges[1][1] else edges):
        row = [(leader, ids.type), (digest, digests.type), (part, pa.int32()), (number, pa.int64()), (leader, ids.type), (edge, pa.int32()), (text, texts.type)]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in row], _RUNS)


def _border_groups(edges: DataFrame) -> DataFrame:
    """For each run that continues an earlier partition's last run: the run where its group begins.

    ``edges`` has at most two rows for each partition. Texts only meet where digests are equal.
    """
    order = Window.orderBy("part", "edge")
    before = F.lag(F.struct("part", "edge", "digest")).over(order)
    marks = edges.select("part", "edge", "digest").withColumn("before", before).filter("digest = before.digest")
    texts = edges.select(F.col("part").alias("p"), F.col("edge").alias("e"), "text")
    alike = marks.join(edges.select("part", "edge", "text"), ["part", "edge"]).withColumnRenamed("text", "own")
    alike = alike.join(texts, (F.col("before.part") == F.col("p")) & (F.col("before.edge") == F.col("e"))).filter("own = text")
    linked = edges.select("part", "edge", "run", "leader").join(alike.select("part", "edge", F.lit(0).alias("fresh")), ["part", "edge"], "left")
    chained = linked.withColumn("fresh", F.coalesce("fresh", F.lit(1))).withColumn("chain", F.sum("fresh").over(order))
    here = F.struct(F.col("part").alias("p"), F.col("run").alias("r"), "leader")
    start = F.first(here).over(Window.partitionBy("chain").orderBy("part", "edge"))
    return chained.select("part", "run", "fresh", start.alias("start")).filter("fresh = 0").drop("fresh")


def duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[Column], Column] | None = None,
    keep: str = "smallest",
) -> DataFrame:
    """One row for each document: ``<id>, keep_id, group_size, kept, text_sha256``.

    Texts are equal when ``normalise(text)`` is (default: the text as it is); null counts as
    empty, so null and empty texts form one group. ``keep`` says whether the row with the
    ``"smallest"`` or ``"largest"`` id of a group stays. Rows that repeat an id are counted
    one by one and share that id's fate; a null id stays only if its whole group has none.
    Other columns are not read. An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    body = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), (normalise(body) if normalise else body).alias("body"))
    rows = rows.withColumn("digest", F.sha2("body", 256))
    rows = rows.withColumn("place", F.concat(F.rpad(F.substring("body", 1, SPLITTER_CHARS), SPLITTER_CHARS, "\0"), "digest"))
    ids = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    placed = rows.repartitionByRange("place", ids).sortWithinPartitions("body", ids)
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, digest string, part int, run long, leader {id_type}, edge int, text string"
    found = settle(placed.mapInArrow(_runs, schema))
    runs, edges = found.filter("edge is null").drop("edge", "text"), settle(found.filter("edge is not null"))

    joined = runs.join(F.broadcast(_border_groups(edges)), ["part", "run"], "left")
    own = F.struct(F.col("part").alias("p"), F.col("run").alias("r"), "leader")
    grouped = joined.select("id", "digest", F.coalesce("start", own).alias("start")).select("id", "digest", "start.*")
    # Stored first, so that the join deals both sides out itself and can split a large group.
    sizes = settle(grouped.groupBy("p", "r").agg(F.count("*").alias("size")).filter("size > 1"))
    return grouped.join(sizes, ["p", "r"], "left").select(
        F.col("id").alias(id_column),
        F.col("leader").alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(F.col("leader")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
