"""Find benchmark items in documents by latent semantic retrieval and alignment checks.

Words are weighted by TF-IDF with document frequencies of the whole corpus. Items are searched
for in blocks of no more passages than the latent space has dimensions, so that it holds each
of them whole. A randomised singular value decomposition of a block's passages, accumulated by
Spark, gives each of their words a short latent vector; words that no item uses have none, so
prose around a leaked passage hardly disturbs its vector. Every document is read in overlapping windows whose
vectors are compared with all items' by cosine. Candidates are confirmed by the longest common
subsequence of words, and looser matches by the item's answer. Items of a few words have too
little weight for this and are searched for as an unbroken run of words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from fundrisk.llm.words import plain_words, text_slices

#: A term in more than one document of so many says little; an item keeps such terms only if it has few others.
COMMON = 20
FEW_TERMS = 5
#: Text searched at a time, blocks whose word vectors are gathered at a time, and cosines computed at a time.
SEARCHED_BYTES = 1 << 20
BLOCKS_AT_ONCE = 512
COSINES_AT_ONCE = 1 << 22
#: Part of an item's own weight in a window that holds it whole, less rounding.
WHOLE = 0.99


@dataclass(frozen=True)
class Limits:
    """What counts as a leak.

    stride: half a window, in words; an item up to this long always lies whole in a window.
        Items longer than a window are searched for in passages of about equal length.
    cosine, coverage: least cosine of window and item, and least part of the item's own
        weight that the window holds, for a candidate. One that holds all of it always is one.
    copied: part of an item's words, in order, that makes a leak by itself.
    paraphrased: part that makes a leak if the answer occurs too.
    short_words: shorter items only count where all their words stand side by side.
    least_words: shorter items are not searched for, as their words meet by chance.
    answer_words: without an answer column, an item's last so many words are its answer.
    """

    stride: int = 48
    cosine: float = 0.3
    coverage: float = 0.4
    copied: float = 0.8
    paraphrased: float = 0.5
    short_words: int = 8
    least_words: int = 3
    answer_words: int = 5


def _places(terms: dict[bytes, int], words: list[bytes]) -> np.ndarray:
    """The number of each word in ``terms``, -1 for all other words."""
    return np.fromiter(map(terms.get, words, repeat(-1)), np.int64, len(words))


def _document_frequencies(docs: DataFrame, terms: dict[bytes, int]) -> tuple[np.ndarray, int]:
    """Documents that hold each term, and documents with text, over the whole corpus."""
    known = frozenset(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(terms) + 1, np.int64)
        for _, texts in text_slices(batches):
            held = [_places(terms, list(known.intersection(plain_words(t)))) for t in texts]
            found[:-1] += np.bincount(np.concatenate(held), minlength=len(terms))
            found[-1] += sum(map(bool, texts))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["term", "n"])

    counts = np.zeros(len(terms) + 1)
    for r in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[r.term] = r.n
    return counts[:-1], int(counts[-1])


def latent_terms(passages: DataFrame, weights: np.ndarray, terms: dict[bytes, int], rank: int, seed: int = 7) -> np.ndarray:
    """Right singular vectors of the TF-IDF matrix of ``passages(text)``: a row for each weighted term.

    Two passes: a random sketch finds the range, then the matrix is projected onto it. Both
    passes are summed over partitions by Spark; the driver gets ``rank`` numbers a term.
    """
    rank = min(rank, len(weights))
    sketch = np.random.default_rng(seed).standard_normal((len(weights), rank))

    def summed(basis: np.ndarray, onto_terms: bool) -> np.ndarray:
        size = len(weights) if onto_terms else rank

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size, rank))
            for _, texts in text_slices(batches):
                for text in texts:
                    at = _places(terms, plain_words(text))
                    at, n = np.unique(at[at >= 0], return_counts=True)
                    row = n * weights[at]
                    image = row @ basis[at]
                    if onto_terms:
                        total[at] += row[:, None] * image
                    else:
                        total += np.outer(image, image)
            filled = np.nonzero(total.any(axis=1))[0]
            yield pa.RecordBatch.from_arrays([pa.array(filled), *(pa.array(total[filled, k]) for k in range(rank))], ["at", *(f"v{k}" for k in range(rank))])

        schema = "at long, " + ", ".join(f"v{k} double" for k in range(rank))
        sums = passages.select("text").mapInArrow(add, schema).groupBy("at").agg(*(F.sum(f"v{k}").alias(f"v{k}") for k in range(rank)))
        out = np.zeros((size, rank))
        for r in sums.toLocalIterator():
            out[r[0]] = r[1:]
        return out

    basis, _ = np.linalg.qr(summed(sketch, True))
    values, turn = np.linalg.eigh(summed(basis, False))
    return basis @ turn[:, values > 1e-9 * max(values.max(), 1e-300)]


def common_words(item: list[bytes], words: list[bytes]) -> int:
    """Length of the longest common subsequence, 64 or more cells of the table at a time."""
    places: dict[bytes, int] = {}
    for k, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full
    for w in words:
        met = row & places.get(w, 0)
        row = ((row + met) | (row - met)) & full
    return len(item) - row.bit_count()


Passage = tuple[object, list[bytes], bytes]
#: Place of the document, item id, part copied, cosine, and whether the answer occurs.
Leak = tuple[int, object, float, float | None, bool | None]
Searcher = Callable[[list[list[bytes]]], list[Leak]]


def _passages(items: DataFrame, limits: Limits) -> list[Passage]:
    """Item id, words and answer of each passage to search for, from ``items(item, text, answer)``."""
    found = []
    for r in items.collect():
        words = plain_words(r.text.encode())
        answer = plain_words((r.answer or "").encode())
        for passage in np.array_split(np.array(words, object), -(-len(words) // (2 * limits.stride))) if len(words) >= limits.least_words else ():
            passage = passage.tolist()
            found.append((r.item, passage, b" " + b" ".join(answer or passage[-limits.answer_words :]) + b" "))
    return found


def _distinct_words(items: list[Passage]) -> dict[bytes, int]:
    return {w: k for k, w in enumerate(dict.fromkeys(chain.from_iterable(words for _, words, _ in items)))}


def _run_searcher(items: list[Passage], found: dict[bytes, int]) -> Searcher:
    """Searches documents' words for items as unbroken runs, led by each item's rarest word; ``found`` has document frequencies."""
    led: dict[bytes, list[tuple[object, bytes]]] = {}
    for item, words, _ in items:
        led.setdefault(min(words, key=found.__getitem__), []).append((item, b" " + b" ".join(words) + b" "))

    def search(words: list[list[bytes]]) -> list[Leak]:
        leaks = []
        for d, own in enumerate(words):
            held = led.keys() & own
            text = b" " + b" ".join(own) + b" " if held else b""
            leaks += [(d, item, 1.0, None, None) for w in held for item, run in led[w] if run in text]
        return leaks

    return search


def _latent_searcher(spark: SparkSession, items: list[Passage], found: np.ndarray, total: int, limits: Limits) -> Searcher:
    """Searches documents' words for one block of passages; ``found`` has the document frequency of each of its distinct words."""
    every = _distinct_words(items)
    used = found * COMMON <= total
    rare = used.copy()
    for _, words, _ in items:
        at = np.unique(_places(every, words))
        if rare[at].sum() < FEW_TERMS:
            used[at] = True
    terms = {w: k for k, w in enumerate(w for w, place in every.items() if used[place])}
    weights = np.log((total + 2) / (found[used] + 1))
    texts = spark.createDataFrame([(b" ".join(words).decode(),) for _, words, _ in items], "text string")
    vectors = (latent_terms(texts, weights, terms, len(items)) * weights[:, None]).astype(np.float32)
    targets = np.stack([vectors[at[at >= 0]].sum(axis=0) for at in (_places(terms, words) for _, words, _ in items)])
    lengths = np.linalg.norm(targets, axis=1)
    stride = limits.stride

    def block_sums(at: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Sum of the vectors of the terms ``at`` from each start to the next."""
        sums = np.empty((len(starts), vectors.shape[1]), np.float32)
        ends = np.append(starts[1:], len(at))
        for k in range(0, len(starts), BLOCKS_AT_ONCE):
            own = starts[k : k + BLOCKS_AT_ONCE]
            sums[k : k + len(own)] = np.add.reduceat(vectors[at[own[0] : ends[k + len(own) - 1]]], own - own[0], axis=0)
        return sums

    def windows(at: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, block and latent vector of each window that holds a weighted term."""
        blocks = -(-sizes // stride) + 1
        first = np.cumsum(blocks) - blocks
        owner = np.repeat(np.arange(len(sizes)), sizes)
        block = first[owner] + (np.arange(len(at)) - (np.cumsum(sizes) - sizes)[owner]) // stride
        held = at >= 0
        block = block[held]
        if not len(block):
            return block, block, np.empty((0, vectors.shape[1]), np.float32)
        starts = np.append(0, np.nonzero(np.diff(block))[0] + 1)
        keys = block[starts]
        sums = block_sums(at[held], starts)
        joined = sums.copy()
        follows = np.nonzero(np.diff(keys) == 1)[0]
        joined[follows] += sums[follows + 1]
        doc = np.searchsorted(first, keys, "right") - 1
        return doc, keys - first[doc], joined

    def search(words: list[list[bytes]]) -> list[Leak]:
        doc, block, sums = windows(np.concatenate([_places(terms, w) for w in words]), np.array([len(w) for w in words]))
        best: dict[tuple[int, int], tuple[float, float, bool]] = {}
        at_once = max(1, COSINES_AT_ONCE // len(items))
        for start in range(0, len(doc), at_once):
            part = sums[start : start + at_once]
            dots = part @ targets.T
            near = (dots >= limits.coverage * lengths**2) & (dots >= limits.cosine * lengths * np.linalg.norm(part, axis=1)[:, None])
            # A window that holds all of a short item can still be far from it by cosine.
            near |= dots >= WHOLE * lengths**2
            for w, i in zip(*np.nonzero(near), strict=True):
                d, at = int(doc[start + w]), int(block[start + w]) * stride
                _, item, answer = items[i]
                around = words[d][max(0, at - len(item)) : at + 2 * stride + len(item)]
                part_copied = common_words(item, around) / len(item)
                answered = answer in b" " + b" ".join(around) + b" "
                if part_copied >= (limits.paraphrased if answered else limits.copied):
                    cosine = float(dots[w, i] / (lengths[i] * np.linalg.norm(part[w])))
                    best[d, int(i)] = max(best.get((d, int(i)), (0.0, 0.0, False)), (part_copied, cosine, answered))
        return [(d, items[i][0], *values) for (d, i), values in best.items()]

    return search


def _search(docs: DataFrame, searchers: list[Searcher], item_type: DataType) -> DataFrame:
    """Every leak that the ``searchers`` find in ``docs(id, text)``, in one pass."""
    schema = _leak_schema(docs, item_type)
    types = [to_arrow_type(f.dataType) for f in schema[1:]]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, most=SEARCHED_BYTES):
            words = [plain_words(t) for t in texts]
            leaks = [leak for searcher in searchers for leak in searcher(words)]
            places, *values = zip(*leaks, strict=True) if leaks else [()] * 5
            columns = [rows.column("id").take(pa.array(places, pa.int64())), *(pa.array(v, t) for v, t in zip(values, types, strict=True))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "item", "copied", "cosine", "answered"])

    return docs.mapInArrow(search, schema)


def _leak_schema(docs: DataFrame, item_type: DataType) -> StructType:
    leak = StructType().add("id", docs.schema["id"].dataType).add("item", item_type)
    return leak.add("copied", "double").add("cosine", "double").add("answered", "boolean")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: Limits = Limits(),
    rank: int = 256,
    items_at_once: int = 5_000,
    id_column: str = "doc_id",
    item_column: str = "item_id",
) -> DataFrame:
    """One row for each document and benchmark item that it contains: ``<id>, <item>, copied, cosine, answered``.

    ``copied`` is the part of the item's words found in order, ``answered`` whether its answer
    occurs near them; the answer comes from the benchmark's ``answer`` column if it has one.
    A passage of an item longer than a window is enough. Case and punctuation don't count.
    Items of fewer than ``limits.short_words`` words must occur whole and unbroken, and have null
    ``cosine`` and ``answered``; those below ``limits.least_words`` are not searched for. The corpus is read twice for
    every ``items_at_once`` items: to count words and to search. Null and empty texts never
    match; items with the same id are searched for one by one.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col("text"))
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    passages = benchmark.select(F.col(item_column).alias("item"), "text", answer.alias("answer")).filter("text is not null")
    item_type = passages.schema["item"].dataType
    groups = -(-passages.count() // items_at_once)
    found = []
    for g in range(groups):
        items = _passages(passages.filter(F.pmod(F.xxhash64("item", "text"), F.lit(groups)) == g), limits)
        if not items:
            continue
        every = _distinct_words(items)
        frequencies, total = _document_frequencies(rows, every)
        short = [i for i in items if len(i[1]) < limits.short_words]
        long = [i for i in items if len(i[1]) >= limits.short_words]
        searchers = [_run_searcher(short, dict(zip(every, frequencies, strict=True)))] if short else []
        for start in range(0, len(long), rank):
            block = long[start : start + rank]
            searchers.append(_latent_searcher(rows.sparkSession, block, frequencies[_places(every, list(_distinct_words(block)))], total, limits))
        found.append(_search(rows, searchers, item_type))
    if not found:
        found = [rows.sparkSession.createDataFrame([], _leak_schema(rows, item_type))]
    leaks = found[0]
    for more in found[1:]:
        leaks = leaks.unionByName(more)
    best = leaks.groupBy("id", "item").agg(*(F.max(c).alias(c) for c in ("copied", "cosine", "answered")))
    return best.withColumnsRenamed({"id": id_column, "item": item_column})
