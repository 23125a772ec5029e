"""Words of whole texts: counted in SQL, or interned as integers inside Python tasks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]++"
_PUNCTUATION = bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127))
_SPACED = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
SLICE_BYTES = 8 << 20


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    marks = F.translate(F.regexp_replace(text, WORD, "x"), " \t\n\x0b\f\r", "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def plain_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text without ASCII case and punctuation."""
    return text.lower().translate(_SPACED).split()


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Runs of rows with up to ``most`` bytes of text each (a longer text alone), and their texts in UTF-8 (null: empty)."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary())
        ends = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in texts]) if batch.num_rows else []
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + most, "right")))
            yield batch.slice(start, stop - start), [t or b"" for t in texts[start:stop].to_pylist()]
            start = stop


class WordTable:
    """Numbers words in order of first use and keeps one array row of values for each.

    ``values`` maps a list of new words to an array with a row for each. The table is
    emptied once it holds ``most`` words or 16 characters for each of these, so its memory
    does not grow with the corpus.
    """

    def __init__(self, values: Callable[[list], np.ndarray], most: int = 400_000):
        self.values, self.most = values, most
        self._clear()

    def _clear(self) -> None:
        self.numbers: defaultdict = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.rows: np.ndarray | None = None
        self.characters = 0

    def look_up(self, texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """The values of every word of ``texts`` in order, and the number of words of each text."""
        if len(self.numbers) > self.most or self.characters > 16 * self.most:
            self._clear()
        known = len(self.numbers)
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        ids = np.empty(int(counts.sum()), np.int64)
        at = 0
        for words in texts:
            ids[at : at + len(words)] = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
            at += len(words)
        if self.rows is None or len(self.numbers) > known:
            new = list(self.numbers)[known:]
            self.characters += sum(map(len, new))
            fresh = self.values(new)
            self.rows = fresh if self.rows is None else np.concatenate([self.rows, fresh])
        return self.rows[ids], counts
