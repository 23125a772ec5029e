"""Score documents by the cross-entropy difference of two n-gram models.

A target model is learnt from all good documents, a background model from the whole corpus.
Both are bigram models over one vocabulary with the same smoothing, so that a document's
difference in loss per token shows how much more it is like the target than like the corpus at
large. Every word and every pair of words counts, in one of a fixed number of slots that both
models share: the models stay equally large however varied the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrisk.llm.storage import broadcast_up_to, settle
from fundrisk.llm.words import WordTable, plain_words, text_slices

#: Text that is counted or scored at a time, and slots whose counts the driver reads at a time.
COUNTED_BYTES = 2 << 20
SLOTS_AT_ONCE = 1 << 20


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


@dataclass(frozen=True)
class Slots:
    """Where words and pairs are counted: ``2 ** word_bits`` slots for words, as many for words that
    another one follows, and ``2 ** pair_bits`` for pairs of words."""

    word_bits: int = 20
    pair_bits: int = 23

    @property
    def words(self) -> int:
        return 1 << self.word_bits

    @property
    def pairs(self) -> int:
        return 1 << self.pair_bits

    def __len__(self) -> int:
        return 2 * self.words + self.pairs

    def of(self, table: WordTable, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word slots, which words follow another one in their text, the slots of these pairs, and text sizes."""
        hashes, sizes = table.look_up([plain_words(t) for t in texts])
        follows = np.ones(len(hashes), bool)
        follows[(np.cumsum(sizes) - sizes)[sizes > 0]] = False
        at = np.flatnonzero(follows)
        mixed = hashes[at - 1] * np.uint64(0x9E3779B97F4A7C15) + hashes[at]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        pairs = (mixed >> np.uint64(64 - self.pair_bits)).astype(np.int64)
        return (hashes >> np.uint64(64 - self.word_bits)).astype(np.int64), follows, pairs, sizes


def _count(docs: DataFrame, slots: Slots) -> np.ndarray:
    """Counts of all slots in ``docs(text, good)``: a row for all documents and one for the good ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(_hashes)
        for part, texts in text_slices(batches, most=COUNTED_BYTES):
            words, follows, pairs, sizes = slots.of(table, texts)
            good = np.repeat(part.column("good").to_numpy(zero_copy_only=False), sizes)
            before = words[np.flatnonzero(follows) - 1]
            keys = np.concatenate([words, slots.words + before, 2 * slots.words + pairs])
            found, place = np.unique(keys, return_inverse=True)
            counts = np.bincount(place, minlength=len(found)), np.bincount(place, np.concatenate([good, good[follows], good[follows]]), len(found))
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (found, *counts)], ["slot", "n", "n_good"])

    sums = docs.mapInArrow(count, "slot long, n long, n_good long").groupBy("slot").agg(F.sum("n").alias("n"), F.sum("n_good").alias("n_good"))
    sums = settle(sums)
    counts = np.zeros((2, len(slots)), np.float32)
    for start in range(0, len(slots), SLOTS_AT_ONCE):
        found = sums.filter(F.col("slot").between(start, start + SLOTS_AT_ONCE - 1)).toArrow()
        at = found.column("slot").to_numpy()
        counts[0, at], counts[1, at] = found.column("n").to_numpy(), found.column("n_good").to_numpy()
    return counts


def _losses(counts: np.ndarray, total: float, vocabulary: int, slots: Slots, words: np.ndarray, follows: np.ndarray, pairs: np.ndarray, smoothing: float) -> np.ndarray:
    """The loss of every word, given the word before it, in a model of ``total`` words, ``vocabulary`` of them different."""
    chances = (counts[words].astype(float) + 1) / (total + vocabulary)
    before = counts[slots.words + words[np.flatnonzero(follows) - 1]].astype(float)
    joint = counts[2 * slots.words + pairs].astype(float)
    # Other pairs share the slot; their expected part is taken off.
    joint = np.clip(joint - (total - joint) / (slots.pairs - 1), 0, before)
    chances[follows] = (joint + smoothing * chances[follows]) / (before + smoothing)
    return -np.log(chances)


def score_documents(
    docs: DataFrame,
    target_ids: DataFrame,
    smoothing: float = 2.0,
    least: int = 2,
    slots: Slots = Slots(),
    id_column: str = "doc_id",
) -> DataFrame:
    """One row for each document: ``<id>, n_words, target_loss, background_loss, score``.

    ``target_ids`` (one column) names the good documents; all of them make the target model.
    Words that occur fewer than ``least`` times in ``docs`` are equally likely by themselves.
    More ``slots`` keep more pairs of words apart and take 8 bytes each in every Python
    worker. Losses are in nats per word, and ``score`` is background minus target loss:
    higher is more like the target. A text without words (null or empty too) has null losses and
    score. Without target documents every word is equally unexpected to the target model. Other
    columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col("text"))
    named = broadcast_up_to(target_ids.select(F.col(target_ids.columns[0]).alias("named")).distinct(), 1_000_000)
    marked = rows.join(named, F.col("id") == F.col("named"), "left").select("text", F.col("named").isNotNull().alias("good"))
    counts = _count(marked, slots)
    totals = counts[:, : slots.words].sum(axis=1, dtype=float)
    # Rare words count as one, as how often each occurs in the target is chance.
    rare = np.flatnonzero(counts[0, : slots.words] < least)
    vocabulary = slots.words - len(rare) + 1
    counts[:, rare] = counts[:, rare].sum(axis=1, keepdims=True)
    shared = rows.sparkSession.sparkContext.broadcast(counts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(_hashes)
        for part, texts in text_slices(batches, most=COUNTED_BYTES):
            words, follows, pairs, sizes = slots.of(table, texts)
            filled = sizes > 0
            starts = (np.cumsum(sizes) - sizes)[filled]
            out = []
            for model in (1, 0):
                means = np.full(len(texts), np.nan)
                if len(starts):
                    loss = _losses(shared.value[model], totals[model], vocabulary, slots, words, follows, pairs, smoothing)
                    means[filled] = np.add.reduceat(loss, starts) / sizes[filled]
                out.append(means)
            columns = [pa.array(m, pa.float64(), mask=~filled) for m in (*out, out[1] - out[0])]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sizes), *columns], ["id", "n_words", "target_loss", "background_loss", "score"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, target_loss double, background_loss double, score double"
    return rows.mapInArrow(score, schema).withColumnRenamed("id", id_column)
