"""Near duplicates by SimHash fingerprints compared in bit-sliced blocks.

A fingerprint holds the majority of each hash bit over a text's word shingles. Fingerprints
within ``radius`` bits agree on all bits of at least two of ``radius + 2`` bands, so only
fingerprints that agree on such a choice of bands are compared. A bucket of those is cut into
blocks; a block's fingerprints are stored as bit planes (one machine word holds one bit of 64
fingerprints) and all distances to a query are counted at once with carry-save adders. A query
is abandoned as soon as every distance in the block exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrisk.llm.graph import components
from fundrisk.llm.storage import settle
from fundrisk.llm.words import text_slices

BITS = 64
SEED = 42
ALL = np.uint64(2**64 - 1)
#: Hashes whose bits are unpacked at a time, which bounds memory for very long texts.
AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The fingerprint of a UTF-8 text; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, AT_ONCE):
        part = hashes[start : start + AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3) -> DataFrame:
    """``id, fingerprint`` (as a signed long) of every row's whole text."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            marks = np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(marks.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(of, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def close_pairs(marks: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs ``i < j`` of fingerprints that differ in at most ``radius`` bits."""
    n = len(marks)
    width = -(-n // BITS)
    bits = np.unpackbits(marks.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    padded = np.zeros((BITS, width * BITS), np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view(np.uint64)
    live = np.arange(n)
    # over: where the distance already exceeds the radius, or the partner doesn't come later
    later = np.zeros((n, width * BITS), np.uint8)
    later[:, :n] = np.triu(np.ones((n, n), np.uint8), 1)
    over = ~np.packbits(later, axis=1, bitorder="little").view(np.uint64)
    counters = [np.zeros((n, width), np.uint64) for _ in range((radius + 1).bit_length())]
    for b in range(BITS):
        carry = planes[b][None, :] ^ np.where(bits[live, b], ALL, np.uint64(0))[:, None]
        for counter in counters:
            carry, counter[...] = counter & carry, counter ^ carry
        above = np.full_like(over, ALL)
        for k, counter in enumerate(counters):
            above &= counter if (radius + 1) >> k & 1 else ~counter
        over |= above | carry
        if b % 8 == 7:
            rest = (over != ALL).any(axis=1)
            if not rest.any():
                return np.empty(0, np.int64), np.empty(0, np.int64)
            if not rest.all():
                live, over, counters = live[rest], over[rest], [c[rest] for c in counters]
    near = np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little")[:, :n]
    i, j = np.nonzero(near)
    return live[i], j


def _spanning(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` nodes reaches over the pairs."""
    label = np.arange(n)
    while True:
        before = label.copy()
        least = np.minimum(label[i], label[j])
        np.minimum.at(label, i, least)
        np.minimum.at(label, j, least)
        label = label[label]
        if (label == before).all():
            return label


def links(marks: DataFrame, radius: int = 2, block: int = 1024) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Fingerprints are cut into ``radius + 2`` bands, of which any close pair has two in common: it
    is compared in the bucket of these two.
    Of the close pairs inside one block a spanning set is returned, so that a dense group
    gives no more links than members. Buckets above ``block`` fingerprints are compared
    block against block, each pair of blocks in a row of its own.
    """
    bands = radius + 2
    edges = np.linspace(0, BITS, bands + 1).astype(int)
    masks = [sum((1 << int(edges[b + 1])) - (1 << int(edges[b])) for b in chosen) for chosen in combinations(range(bands), 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*(F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("agreed")) for k, m in enumerate(signed)))
    banded = marks.select("fingerprint", F.inline(keys))
    buckets = banded.groupBy("choice", "agreed").agg(F.count("*").alias("n")).filter("n > 1")
    buckets = buckets.select("choice", "agreed", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    partners = F.expr("filter(sequence(0, blocks - 1), x -> blocks = 1 or x != own)")
    met = banded.join(buckets, ["choice", "agreed"]).withColumn("own", own)
    met = met.select("choice", "agreed", "fingerprint", "own", F.explode(partners).alias("other"))
    compared = met.groupBy("choice", "agreed", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    compared = compared.agg(F.collect_list("fingerprint").alias("marks")).filter("size(marks) > 1").select("marks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((2, 0), np.int64)]
            for marks in batch.column("marks"):
                values = marks.values.to_numpy()
                i, j = close_pairs(np.ascontiguousarray(values).view(np.uint64), radius)
                if len(i):
                    label = _spanning(len(values), i, j)
                    tied = np.nonzero(label != np.arange(len(values)))[0]
                    found.append(np.stack([values[tied], values[label[tied]]]))
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return compared.mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = 3,
    radius: int = 2,
) -> DataFrame:
    """One row for each document: ``<id>, fingerprint, component_id``.

    ``fingerprint`` is a long whose bits are the SimHash of the lower-cased (A-Z) whole text's
    ``shingle``-word sequences; a shorter text is one sequence, and a text without words (null
    or empty too) has fingerprint 0. Documents are linked when their fingerprints differ in
    at most ``radius`` bits, and ``component_id`` is the smallest id reachable over links.
    Exact copies share a fingerprint and are never compared with each other. Null ids get a
    row but never name a component while another id can. Other columns are not read.
    """
    marked = settle(fingerprints(docs, id_column, text_column, shingle))
    distinct = settle(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    roots = settle(components(links(distinct, radius)))
    linked = distinct.join(roots, distinct.fingerprint == roots.node).select("fingerprint", "first_id", "root")
    named = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.join(named, "root").select("fingerprint", "component_id")
    classes = distinct.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    # Stored first, so that the join deals both sides out itself and can split a common fingerprint.
    return marked.join(settle(classes), "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
