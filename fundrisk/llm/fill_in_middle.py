"""Rearrange documents so that a model learns to fill in a missing middle.

Two seeded cuts split a text into prefix, middle and suffix. The middle moves to the end, and
marks show where each part begins, so that a model trained from left to right predicts the
middle from what surrounds it. Cuts fall only on a text's unit boundaries (code points by
default), which a compact ``BoundarySet`` turns from unit numbers into offsets.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundrisk.llm.boundaries import BoundarySet
from fundrisk.llm.words import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]


@dataclass(frozen=True)
class Rates:
    """Of 100 documents, how many are rearranged, and of 100 of these, how many put the suffix first."""

    rearranged: int = 90
    suffix_first: int = 20


def _boundaries(text: bytes, unit: re.Pattern[bytes] | None) -> BoundarySet:
    if unit is None:
        return BoundarySet.of_code_points(text)
    return BoundarySet.of(chain([0], (m.end() for m in unit.finditer(text) if m.end())))


def rearrange(text: bytes, draws: tuple[int, int, int, int], rates: Rates, unit: re.Pattern[bytes] | None) -> tuple[int, str, tuple[bytes, bytes] | None, bytes]:
    """The number of units, the form, prefix and middle (``None`` if plain), and the new text."""
    units = _boundaries(text, unit)
    n = len(units) - 1
    if not text or draws[2] % 100 >= rates.rearranged or any(m in text for m in _MARKS):
        return n, "plain", None, text
    first, second = (units.select(k) for k in sorted(d % (n + 1) for d in draws[:2]))
    before, middle, after = text[:first], text[first:second], text[second:]
    p, s, m = _MARKS
    if draws[3] % 100 < rates.suffix_first:
        return n, "spm", (before, middle), b"".join([s, after, p, before, m, middle])
    return n, "psm", (before, middle), b"".join([p, before, s, after, m, middle])


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    rates: Rates = Rates(),
    unit: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row for each document: ``<id>, n, form, prefix_chars, middle_chars, output``.

    ``n`` is the text's number of units and ``output`` the new text. ``form`` is ``psm``
    (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``: unchanged, as are
    empty texts and texts that already contain a mark. ``unit`` is a regular expression over
    UTF-8 bytes whose successive matches make up the text, such as ``[^\\n]*\\n|[^\\n]+`` for
    lines; text after the last match goes with the suffix. The id and ``seed`` alone decide
    the draws, so repeated rows agree; a null id draws like an empty one. A null text counts as
    empty. Other columns are not read.
    """
    pattern = re.compile(unit.encode()) if unit is not None else None
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("key"), F.col(text_column).alias("text"))

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chars(part: bytes) -> int:
            return len(part) if part.isascii() else len(part.decode("utf-8", "replace"))

        for part, texts in text_slices(batches):
            found = []
            for key, text in zip(part.column("key").to_pylist(), texts, strict=True):
                digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
                draws = tuple(int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
                n, form, cut, output = rearrange(text, draws, rates, pattern)
                found.append((n, form, *(map(chars, cut) if cut else (None, None)), output))
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("id"), *columns], ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output binary"
    made = rows.mapInArrow(transform, schema).withColumn("output", F.col("output").cast("string"))
    return made.withColumnRenamed("id", id_column)


def restored(output: Column, form: Column) -> Column:
    """The original text of an ``output``, from its marks and form."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    psm, spm = (F.concat(*(F.get(parts, F.lit(k)) for k in order)) for order in ((1, 3, 2), (2, 3, 1)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
