"""Group spelling variants: words one edit apart, each led to its more frequent form.

The vocabulary forms a trie: each prefix of a word is a node, with an edge for each letter that
follows it. A search state is a word, the letters it has still to match and the node it has
reached. Level by level, the states of all words are joined with the table of that level's
edges. Every word may leave its own path once, by one edit; states that then reach the end of
a word have found a neighbour. Near its root a trie leads almost everywhere, so words leave
their path only in their second half: the trie also holds all words backwards, in which edits of the
first half come late.

Words of more than ``LEVELS`` letters would need a join for each further letter. They meet by
hashes of what is left of them without one letter instead, which finds the same neighbours.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundrisk.llm.storage import broadcast_up_to, settle, settle_as
from fundrisk.llm.words import text_slices
from fundrisk.session import job_dir

#: Latin-1 with A to Z in lower case and a space for all but letters, which are a to z and U+00C0 to U+00FF.
_LETTERS = bytes(c if chr(c) in "abcdefghijklmnopqrstuvwxyz" or c >= 0xC0 else 32 for c in bytes(range(256)).lower())
LEVELS = 32
#: First letter of a word in the trie: written forwards or backwards.
FORWARDS, BACKWARDS = ">", "<"
#: A level with more edges than this is joined by shuffle, others are sent to all executors.
BROADCAST_EDGES = 100_000
_PRIMES, _BASES = (2147483629, 2147483647), (911382323, 972663749)


def letter_runs(text: bytes) -> list[bytes]:
    """Unbroken runs of letters of a UTF-8 text, in Latin-1, without the case of A to Z."""
    return text.decode("utf-8", "replace").encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(docs: DataFrame, text_column: str = "text", shortest: int = 5, least: int = 3) -> DataFrame:
    """``word, n`` of all words in ``docs`` with at least ``shortest`` letters and ``least`` occurrences.

    Words are those of ``letter_runs``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            found: Counter[bytes] = Counter()
            for text in texts:
                found.update(letter_runs(text))
            kept = [(w.decode("latin-1"), n) for w, n in found.items() if len(w) >= shortest]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    counts = docs.select(F.col(text_column).cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def trie_edges(words: DataFrame, depth: int) -> DataFrame:
    """``node, letter`` for each letter that follows a prefix of ``depth`` letters; the end of a word is an empty letter."""
    steps = words.filter(F.length("word") >= depth)
    return steps.select(F.substring("word", 1, depth).alias("node"), F.substring("word", depth + 1, 1).alias("letter")).distinct()


def _edited(words: DataFrame, edges: DataFrame, depth: int) -> DataFrame:
    """States after an edit behind the first ``depth`` letters, for words of which that is half or more.

    Another letter comes in between (other than the word's next one, as that is found one
    letter later) or a greater letter instead of the next one. Left-out and lesser letters are
    the same pairs seen from the other word. ``edges`` leave nodes of ``depth + 1`` letters: the new letter
    and the word's letter after it are looked up at once, since few new letters lead on.
    """
    own, following = words.filter(F.length("word").between(depth, 2 * depth)), F.substring("word", depth + 1, 1)
    inserted = F.struct(F.lit(True).alias("inserted"), F.substring("word", depth + 1, LEVELS).alias("rest"))
    replaced = F.when(following != "", F.struct(F.lit(False).alias("inserted"), F.substring("word", depth + 2, LEVELS).alias("rest")))
    own = own.select("word", F.substring("word", 1, depth).alias("before"), following.alias("following"), F.inline(F.array_compact(F.array(inserted, replaced))))
    ahead = edges.select("node", "letter", F.substring("node", 1, depth).alias("before"), F.substring("node", depth + 1, 1).alias("new"))
    met = own.withColumn("letter", F.substring("rest", 1, 1)).join(ahead, ["before", "letter"])
    return _next(met.filter((F.col("new") > F.col("following")) | F.col("inserted") & (F.col("new") < F.col("following"))))


def _next(matched: DataFrame) -> DataFrame:
    """``word, node, rest, found`` one letter on, from states joined with the edges that they take."""
    return matched.select("word", F.concat("node", "letter").alias("node"), F.substring("rest", 2, LEVELS).alias("rest"), (F.col("rest") == "").alias("found"))


def _short_pairs(words: DataFrame) -> DataFrame:
    """``a, b`` for every two of ``words(word)`` one edit apart; a pair may come twice."""
    words = words.select(F.explode(F.array(F.concat(F.lit(FORWARDS), "word"), F.concat(F.lit(BACKWARDS), F.reverse("word")))).alias("word"))
    words = settle(words)
    longest = words.agg(F.max(F.length("word"))).first()[0] or 0

    folder, edge_folder = (job_dir(words.sparkSession, f"spelling_{name}") for name in ("states", "edges"))

    def edges_at(depth: int) -> DataFrame:
        return broadcast_up_to(settle_as(trie_edges(words, depth), f"{edge_folder}/depth={depth}"), BROADCAST_EDGES)

    reached = None
    for depth in range(2, longest + 1):
        edges = edges_at(depth)
        further = _edited(words, edges, depth - 1)
        if reached is not None:
            further = further.unionByName(_next(reached.withColumn("letter", F.substring("rest", 1, 1)).join(edges, ["node", "letter"])))
        level = settle_as(further, f"{folder}/depth={depth}")
        reached = level.filter("not found").drop("found")
    if reached is None:
        return words.select(F.col("word").alias("a"), F.col("word").alias("b")).limit(0)

    def plain(word: str) -> Column:
        letters = F.substring(word, 2, LEVELS)
        return F.when(F.col(word).startswith(BACKWARDS), F.reverse(letters)).otherwise(letters)

    found = words.sparkSession.read.schema(level.schema).parquet(folder).filter("found")
    return found.select(plain("word").alias("a"), plain("node").alias("b"))


def _powers(base: int, n: int, prime: int) -> np.ndarray:
    """``base ** k % prime`` for each k below ``n``."""
    powers = np.ones(1, np.int64)
    while len(powers) < n:
        powers = np.concatenate([powers, powers * pow(base, len(powers), prime) % prime])
    return powers[:n]


def letter_hashes(word: str) -> tuple[np.ndarray, int]:
    """Hashes of ``word`` without each of its letters, and of the whole word."""
    codes = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.int64) + 1
    without, whole = np.zeros(len(codes), np.int64), 0
    for prime, base in zip(_PRIMES, _BASES, strict=True):
        terms = codes * _powers(base, len(codes), prime) % prime
        upto = np.cumsum(terms)
        later = (upto[-1] - upto) % prime * pow(base, -1, prime) % prime
        without = (without << 31) ^ ((upto - terms + later) % prime)
        whole = (whole << 31) ^ int(upto[-1] % prime)
    return without, whole


def _hash_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word, ``rest`` of ``size`` letters without each ``place``, and the whole word without a place.

    ``last`` marks the last of equal neighbours, as leaving out any of them gives the same rest.
    """
    for batch in batches:
        for key, word in zip(*(batch.column(c).to_pylist() for c in ("key", "word")), strict=True):
            without, whole = letter_hashes(word)
            n = len(without)
            letters = np.frombuffer(word.encode("utf-32-le"), np.uint32)
            last = np.append(letters[1:] != letters[:-1], True)
            for at in range(0, n, 1 << 16):
                rests = without[at : at + (1 << 16)]
                m = len(rests)
                columns = [np.full(m, key), np.full(m, n - 1), np.arange(at, at + m), rests, last[at : at + m]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "size", "place", "rest", "last"])
            columns = [pa.array([v], t) for v, t in ((key, pa.int64()), (n, pa.int64()), (None, pa.int64()), (whole, pa.int64()), (True, pa.bool_()))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "size", "place", "rest", "last"])


def _long_pairs(words: DataFrame) -> DataFrame:
    """``a, b`` for every two of ``words(word)`` one edit apart, of which at least one has more than ``LEVELS`` letters.

    Two words that differ in one letter have the same rest at the same place, and a word with
    one letter more has the other word as a rest. As many words share a place and rest as there are letters, at most.
    """
    keyed = words.filter(F.length("word") >= LEVELS).select(F.xxhash64("word").alias("key"), "word")
    hashes = settle(keyed.mapInArrow(_hash_letters, "key long, size long, place long, rest long, last boolean"))
    less = hashes.filter(F.col("place").isNotNull() & (F.col("size") >= LEVELS))
    alike = less.groupBy("size", "place", "rest").agg(F.collect_set("key").alias("keys")).filter("size(keys) > 1")
    replaced = alike.select(F.explode("keys").alias("a"), "keys").select("a", F.explode("keys").alias("b")).filter("a < b")
    whole = hashes.filter(F.col("place").isNull()).select(F.col("key").alias("a"), "size", "rest")
    inserted = less.filter("last").select(F.col("key").alias("b"), "size", "rest").join(whole, ["size", "rest"]).select("a", "b")
    pairs = replaced.unionByName(inserted)
    for end in ("a", "b"):
        pairs = pairs.join(keyed.select(F.col("key").alias(end), F.col("word").alias(f"word_{end}")), end)
    return pairs.filter(F.levenshtein("word_a", "word_b", 1) == 1).select(F.col("word_a").alias("a"), F.col("word_b").alias("b"))


def near_words(words: DataFrame) -> DataFrame:
    """``a, b`` for every two of the distinct ``words(word)`` that one inserted, deleted or replaced letter parts, each pair once."""
    pairs = _short_pairs(words.filter(F.length("word") <= LEVELS)).unionByName(_long_pairs(words))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms of ``forms(word, form)`` lead in the end.

    Each pass doubles the number of forms followed. A form is at least twice as frequent as
    its word, so a few passes suffice.
    """
    heads = settle(forms.select("word", F.coalesce("form", "word").alias("root")))
    while True:
        further = heads.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = settle(heads.join(further, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
        heads = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return heads


def group_variants(words: DataFrame, ratio: float = 2.0) -> DataFrame:
    """One row for each of the distinct ``words(word, n)``: ``word, n, n_near, form, form_n, root``.

    ``n_near`` counts the words one edit away. The most frequent of these (of equals the first in
    code-point order) is the word's ``form`` if it occurs at least ``ratio`` times as often,
    else null. ``root`` is where following forms ends: the word itself if it has none. Words
    need ``n`` above 0 and ``ratio`` above 1. An empty table gives an empty result.
    """
    words = settle(words.select("word", "n"))
    pairs = settle(near_words(words.select("word")))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.join(words.select(F.col("word").alias("b"), "n"), "b")
    best = near.groupBy("a").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), F.col("b").alias("word"))).alias("best"))
    chosen = F.when(-F.col("best.less") >= F.lit(ratio) * F.col("n"), F.struct(F.col("best.word").alias("form"), (-F.col("best.less")).alias("form_n")))
    rows = words.join(best.withColumnRenamed("a", "word"), "word", "left").withColumn("chosen", chosen)
    rows = settle(rows.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "chosen.form", "chosen.form_n"))
    return rows.join(_roots(rows), "word")
