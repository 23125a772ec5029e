"""Language identification by piece unigrams, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. A word's
probability is the sum over all ways to cut it into pieces, computed with a forward pass over
its characters; a text's is the product over its words.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundrisk.llm.words import WordTable, text_slices

UNDETERMINED = "und"
START = "▁"
#: Characters of text split into words at a time, and cells of the forward pass held at a time.
SCORED_CHARS = 1 << 21
CELLS = 1 << 20
_STEP = np.uint64(0x100000001B3)


def default_vocabulary() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _codes(words: list[str], width: int) -> np.ndarray:
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


def _hash(codes: np.ndarray) -> np.ndarray:
    """A hash of each row of characters, built up one character at a time."""
    value = np.zeros(len(codes), np.uint64)
    for k in range(codes.shape[1]):
        value = (value + codes[:, k].astype(np.uint64) + np.uint64(1)) * _STEP
    return value


def _split(text: str) -> list[str]:
    return [START + w for w in text.lower().split()]


def _slices(texts: pd.Series) -> Iterator[pd.Series]:
    """Runs of texts with up to ``SCORED_CHARS`` characters each; a longer text alone."""
    ends = np.cumsum([len(t) if t else 0 for t in texts])
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + SCORED_CHARS, "right")))
        yield texts.iloc[start:stop]
        start = stop


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities: ``keys`` are sorted piece hashes, ``chances`` has a row for each."""

    languages: tuple[str, ...]
    keys: np.ndarray
    chances: np.ndarray
    longest: int
    unknown: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word (a row) in each language (a column).

        Words of about the same length go together; none is cut, however long.
        """
        scores = np.zeros((len(words), len(self.languages)))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        step = 1 << np.maximum(np.frexp(sizes)[1] - 4, 0).astype(np.int64)
        widths = -(-sizes // step) * step
        for width in np.unique(widths):
            alike = np.nonzero(widths == width)[0]
            at_once = max(64, CELLS // (self.longest * len(self.languages) * int(width)))
            for start in range(0, len(alike), at_once):
                rows = alike[start : start + at_once]
                codes = _codes([words[i] for i in rows], int(width)).astype(np.uint64) + np.uint64(1)
                scores[rows] = self._forward(codes, sizes[rows])
        return scores

    def _forward(self, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The forward pass over words padded to one width: only the last ``longest`` places are kept, scaled to stay above zero."""
        n, width = codes.shape
        recent = np.zeros((n, self.longest, len(self.languages)))
        recent[:, -1] = 1.0
        scale = np.zeros((n, len(self.languages)))
        scores = np.zeros_like(scale)
        block = max(1, CELLS // recent.size)
        for start in range(0, width, block):
            chances = self._pieces(codes, start, min(width, start + block))
            for end, chance in enumerate(chances, start + 1):
                # any single character can stand alone, in every language alike
                now = np.einsum("nkl,nkl->nl", recent, chance) + recent[:, -1] * self.unknown
                done = sizes == end
                if done.any():
                    scores[done] = np.log(now[done]) + scale[done]
                recent = np.concatenate([recent[:, 1:], now[:, None]], axis=1)
                if end % 8 == 0:
                    top = recent.max(axis=1)
                    top[top == 0] = 1.0
                    recent /= top[:, None]
                    scale += np.log(top)
        return scores

    def _pieces(self, codes: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Chances of the pieces that end at each place from ``start`` to ``stop``, by word and length (longest first)."""
        chances = np.zeros((stop - start, len(codes), self.longest, len(self.languages)))
        low = max(0, start - self.longest + 1)
        value = np.zeros((len(codes), stop - low + 1), np.uint64)
        for size in range(1, min(self.longest, stop - low) + 1):
            value = (value[:, :-1] + codes[:, low + size - 1 : stop]) * _STEP
            at = np.minimum(np.searchsorted(self.keys, value), len(self.keys) - 1)
            row, first = np.nonzero(self.keys[at] == value)
            end = low + first + size - 1 - start
            held = end >= 0
            row, first, end = row[held], first[held], end[held]
            chances[end, row, self.longest - size] = self.chances[at[row, first]]
        return chances

    def predictor(self) -> Callable[[Column], Column]:
        """A column function: text to ``struct<lang, score>``; ``score`` is the language's posterior."""
        model = self

        @F.pandas_udf("lang string, score double")
        def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            table = WordTable(model.word_scores)
            names = np.array([*model.languages, UNDETERMINED], object)
            for batch in texts:
                parts = [pd.DataFrame({"lang": [], "score": []})]
                for part in _slices(batch):
                    lettered = part.notna().to_numpy()
                    scores, counts = table.look_up([_split(t) if t else [] for t in part])
                    sums = np.zeros((len(part), len(model.languages)))
                    filled = np.nonzero(counts)[0]
                    if len(filled):
                        sums[filled] = np.add.reduceat(scores, (np.cumsum(counts) - counts)[filled], axis=0)
                    chance = np.exp(sums - sums.max(axis=1, keepdims=True))
                    best = np.where(lettered, sums.argmax(axis=1), len(model.languages))
                    parts.append(pd.DataFrame({"lang": names[best], "score": np.where(lettered, 1 / chance.sum(axis=1), 0.0)}))
                yield pd.concat(parts[1:] or parts, ignore_index=True)

        def column(text: Column) -> Column:
            if not model.languages:
                return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
            return predict(F.when(text.rlike(r"\p{L}"), text))

        return column


def fit(
    docs: DataFrame,
    vocabulary: str | None = None,
    per_language: int = 2_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    smoothing: float = 0.1,
) -> LanguageModel:
    """Learn piece probabilities from the rows of ``docs`` that have a text and a language.

    ``vocabulary`` is the path of a SentencePiece model; only its fixed pieces are used. About
    ``per_language`` documents of each language are read, chosen by a hash of their ids. The
    driver gets one count for each piece and language.
    """
    import sentencepiece

    path = vocabulary or default_vocabulary()
    with open(path, "rb") as file:
        proto = file.read()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
    rows = rows.filter("lang is not null and text is not null")
    shares = {r.lang: min(1.0, per_language / r["count"]) for r in rows.groupBy("lang").count().collect()}
    languages = tuple(sorted(shares))
    pieces = sentencepiece.SentencePieceProcessor(model_proto=proto)
    size = pieces.get_piece_size()
    counts = np.zeros((size, len(languages)))
    if languages:
        share = F.element_at(F.create_map(*(F.lit(x) for pair in shares.items() for x in pair)), F.col("lang"))
        draw = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003
        sample = rows.filter(draw < share).select("lang", "text")

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder = sentencepiece.SentencePieceProcessor(model_proto=proto)
            found = {}
            for part, texts in text_slices(batches):
                for lang, text in zip(part.column("lang").to_pylist(), texts, strict=True):
                    ids = encoder.encode(" ".join(text.decode("utf-8", "replace").lower().split()))
                    found[lang] = found.get(lang, 0) + np.bincount(np.array(ids, np.int64), minlength=size)
            for lang, n in found.items():
                at = np.nonzero(n)[0]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(n[at])], ["lang", "piece", "n"])

        sums = sample.mapInArrow(count, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
        for r in sums.toLocalIterator():
            counts[r.piece, languages.index(r.lang)] = r.n

    usable = [i for i in range(size) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
    texts = [pieces.id_to_piece(i) for i in usable]
    keys = np.array([_hash(_codes([t], len(t)))[0] for t in texts], np.uint64)
    order = np.argsort(keys)
    chances = counts[usable] + smoothing
    chances = chances / chances.sum(axis=0, keepdims=True)
    return LanguageModel(languages, keys[order], chances[order], max(map(len, texts)), 1e-9)


def predict_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id>, lang_pred, score`` for every row, from its whole text alone.

    A null text and a text without letters give ``und`` with score 0, as does a model that
    was learnt from no labelled row. Other columns are not read.
    """
    found = docs.select(F.col(id_column), model.predictor()(F.col(text_column)).alias("found"))
    return found.select(id_column, F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
