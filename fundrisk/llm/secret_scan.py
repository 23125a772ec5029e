"""Secrets in texts: credential patterns, and strings that look random to character models.

Two Markov models give the chance of each character after the one before it: one for random
strings, learnt from values that credential patterns catch, one for ordinary identifiers,
learnt from words of the same texts. A long token is a secret when its log-likelihood ratio
per character is high. Everything runs as SQL expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pattern and least length of the value (its last group, or all of it) by kind, in listing order.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"()(AKIA[A-Z0-9]+)", 20),
    "hex": (r"()([0-9a-f]{24,})", 24),
}
#: Tokens that the character models judge.
TOKEN = r"()([A-Za-z0-9+/_=-]{20,})"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"

#: Matches whose places are summed up at a time, as each step of a sum copies the matches before it.
BLOCK = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, pattern: str, least: int) -> Column:
    """Non-overlapping matches from the left, in blocks of ``array<struct<start, end, value>>``; no block is empty.

    ``pattern`` has two groups, what leads to the value and the value. Each match is taken
    with the gap before it, so that positions are sums of lengths.
    """
    pieces = F.regexp_extract_all(text, F.lit(rf"(?s)\G.*?{pattern}"), F.lit(0))
    final = rf"(?s)\G(.*?){pattern}"
    parts = F.transform(
        pieces,
        lambda p: F.struct(
            F.length(p).cast("long").alias("size"),
            F.length(F.regexp_extract(p, final, 1)).cast("long").alias("gap"),
            F.regexp_extract(p, final, 3).alias("value"),
        ),
    )
    match = "struct<start: bigint, end: bigint, value: string>"
    nothing = lambda of: F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{of}>").alias("found"))

    def walk(block: Column) -> Column:
        """Length of a block's text, and its matches placed from the block's start."""
        return F.aggregate(
            block,
            nothing(match),
            lambda s, p: F.struct(
                (s["at"] + p["size"]).alias("at"),
                F.when(
                    F.length(p["value"]) >= least,
                    F.concat(s["found"], F.array(F.struct((s["at"] + p["gap"]).alias("start"), (s["at"] + p["size"]).alias("end"), p["value"].alias("value")))),
                ).otherwise(s["found"]).alias("found"),
            ),
        )

    def place(s: Column, block: Column) -> Column:
        moved = F.transform(block["found"], lambda m: F.struct((m["start"] + s["at"]).alias("start"), (m["end"] + s["at"]).alias("end"), m["value"].alias("value")))
        return F.struct((s["at"] + block["at"]).alias("at"), F.concat(s["found"], F.array(moved)).alias("found"))

    blocks = _with(parts, lambda p: F.transform(F.sequence(F.lit(0), F.floor(F.size(p) / BLOCK).cast("int")), lambda k: walk(F.slice(p, k * BLOCK + 1, F.lit(BLOCK)))))
    return F.filter(F.aggregate(blocks, nothing(f"array<{match}>"), place)["found"], lambda b: F.size(b) > 0)


def _pairs(token: Column) -> Column:
    """Position in the model of each character and the one before it."""
    places = F.transform(F.split(token, ""), lambda c: F.position(c, F.lit(ALPHABET)) - 1)
    return _with(places, lambda p: F.zip_with(F.slice(p, F.lit(1), F.size(p) - 1), F.slice(p, F.lit(2), F.size(p) - 1), lambda a, b: a * len(ALPHABET) + b))


def train_token_model(
    docs: DataFrame,
    documents: int = 20_000,
    text_column: str = "text",
    id_column: str = "doc_id",
    identifiers: int = 20,
) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of each pair of characters of ``ALPHABET``.

    Labels come from the texts: values that ``PATTERNS`` catch are random strings, and words
    of letters are ordinary identifiers, of which the first ``identifiers`` of each text count.
    About ``documents`` documents are read, chosen by a hash of their ids. Only counts of character pairs reach the driver.
    """
    total = docs.count()
    chosen = docs.select(F.col(text_column).alias("text"), F.col(id_column).alias("id")).filter(
        F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < F.lit(documents / max(1, total) * 1_000_003)
    )
    random = F.transform(F.flatten(F.concat(*(_matches(F.col("text"), p, n) for p, n in PATTERNS.values()))), lambda m: m["value"])
    ordinary = F.slice(F.regexp_extract_all("text", F.lit("[A-Za-z_]{6,}"), F.lit(0)), 1, identifiers)
    labelled = chosen.select(F.explode(F.array(F.struct(F.lit(True).alias("random"), random.alias("tokens")), F.struct(F.lit(False).alias("random"), ordinary.alias("tokens")))).alias("x"))
    tokens = labelled.select("x.random", F.explode("x.tokens").alias("token"))
    tokens = tokens.select("random", F.translate("token", ".", "_").alias("token")).filter("length(token) > 1")
    counted = tokens.select("random", F.explode(_pairs(F.col("token"))).alias("pair")).groupBy("random", "pair").count().collect()
    size = len(ALPHABET)
    counts = {True: [0.5] * size**2, False: [0.5] * size**2}
    for r in counted:
        counts[r.random][r.pair] += r["count"]
    before = {k: [sum(v[i * size : (i + 1) * size]) for i in range(size)] for k, v in counts.items()}
    return [math.log(counts[True][p] / before[True][p // size]) - math.log(counts[False][p] / before[False][p // size]) for p in range(size**2)]


def randomness(token: Column, model: list[float]) -> Column:
    """Mean log-likelihood ratio of a token's character pairs; above 0 it looks random."""
    ratios = F.array(*map(F.lit, model))
    return F.aggregate(_pairs(token), F.lit(0.0), lambda s, p: s + F.element_at(ratios, p + 1)) / (F.length(token) - 1)


def find_secrets(docs: DataFrame, model: list[float], threshold: float = 0.5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: ``<id>, spans``, an array of ``start, end, kind``.

    Kinds are those of ``PATTERNS``, then ``random`` for tokens that only the character models
    find. Spans are sorted by start, then in this order; positions count characters of the
    whole text from 0, ends are exclusive. A null or empty text has no spans.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))

    def labelled(matches: Column, rank: int, kind: str) -> Column:
        return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))

    def blocks(rank: int, kind: str) -> Column:
        return F.transform(_matches(text, *PATTERNS[kind]), lambda b: labelled(b, rank, kind))

    spans = [blocks(rank, kind) for rank, kind in enumerate(PATTERNS)]
    rows = docs.select(F.col(id_column).alias("id"), F.concat(*spans).alias("sure"), F.flatten(_matches(text, TOKEN, 20)).alias("tokens"))
    meets = lambda m, first, last: (first["start"] < m["end"]) & (m["start"] < last["end"])
    apart = lambda m: ~F.exists("sure", lambda b: meets(m, b[0], F.element_at(b, -1)) & F.exists(b, lambda s: meets(m, s, s)))
    mixed = lambda m: m["value"].rlike("[0-9]") & m["value"].rlike("[A-Za-z]")
    extra = F.filter("tokens", lambda m: apart(m) & mixed(m) & (randomness(m["value"], model) > threshold))
    every = F.array_sort(F.concat(F.flatten("sure"), labelled(extra, len(PATTERNS), "random")))
    found = F.transform(every, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return rows.select(F.col("id").alias(id_column), found.alias("spans"))
