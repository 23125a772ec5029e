"""Licences of documents by digest lookup of canonical texts.

A text is brought to a canonical form without case, punctuation, copyright lines, titles and
differences of spelling, and its SHA-256 is joined with the digests of known licences. Digests
are taken of each whole document, of each of its lines, as notices stand on lines of their own,
and of each block of lines between blank lines, as headers of source files run over several
lines. Everything runs as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrisk.llm.licences import EQUIVALENT, HEADERS, NOTICES, TEXTS, TITLES, full_texts
from fundrisk.llm.storage import broadcast_up_to

#: What may stand around a notice on its line: neither letters or digits of any script nor a line's end.
_EDGE = r"[^\p{L}\p{N}\n]*"
_COPYRIGHT_LINE = rf"(?im)^{_EDGE}(?:copyright\b|\(c\)|©)[^\n]*(?:\d{{4}}|\(c\)|©)[^\n]*$|^{_EDGE}all rights reserved{_EDGE}$"
_TITLE_LINE = rf"(?im)^{_EDGE}(?:" + "|".join(t.replace("(", r"\(").replace(")", r"\)") for t in TITLES) + rf"){_EDGE}$"


def canonical(text: Column) -> Column:
    """The text's words in lower case with one spelling each, one space between them."""
    kept = F.regexp_replace(F.regexp_replace(text, _COPYRIGHT_LINE, ""), _TITLE_LINE, "")
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(kept), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    standardised = plain
    for spelling, standard in EQUIVALENT.items():
        standardised = F.replace(standardised, F.lit(f" {spelling} "), F.lit(f" {standard} "))
    return F.trim(F.when(plain.rlike(f" (?:{'|'.join(EQUIVALENT)}) "), standardised).otherwise(plain))


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence, text`` of the built-in licence texts, headers and notices."""
    rows = [(k, t) for k, texts in NOTICES.items() for t in texts] + list(TEXTS.items()) + full_texts()
    rows += [(k, t) for k, header in HEADERS for t in (header, header.strip().split("\n\n")[0])]
    return spark.createDataFrame(rows, "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document, licence and extent: ``<id>, licence, extent, n``.

    ``extent`` is ``document`` where the whole text is the licence, ``line`` where ``n`` of its
    lines are, and ``block`` where ``n`` of its blocks of two or more lines are, unless the whole
    text is that licence. ``known(licence, text)`` replaces the built-in texts. Documents without
    a licence, with null or with empty text give no row; neither does a known text that is
    empty in canonical form. Rows that share an id are counted together.
    """
    known = known or known_licences(docs.sparkSession)
    digests = known.select("licence", canonical(F.col("text")).alias("form")).filter("form != ''")
    digests = broadcast_up_to(digests.select("licence", F.sha2("form", 256).alias("digest")).distinct(), 100_000)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    units = F.concat(
        F.array(F.struct(F.lit("document").alias("extent"), F.col("text").alias("unit"))),
        F.when(F.instr("text", "\n") > 0, F.transform(F.split("text", "\n"), lambda t: F.struct(F.lit("line").alias("extent"), t.alias("unit")))).otherwise(F.array()),
    )
    # Only a text with a blank line has blocks besides itself.
    blocks = F.filter(F.split("text", r"\n\s*\n"), lambda t: F.instr(F.trim(t), "\n") > 0)
    blocks = F.when(F.col("text").rlike(r"\n\s*\n"), F.transform(blocks, lambda t: F.struct(F.lit("block").alias("extent"), t.alias("unit")))).otherwise(F.array())
    units = F.concat(units, blocks)
    # A digest that can't be null needs no null check, for which it would be computed twice.
    digest = F.coalesce(F.sha2(canonical(F.col("unit")), 256), F.lit(""))
    hashed = rows.select("id", F.inline(units)).select("id", "extent", digest.alias("digest"))
    counts = [F.count_if(F.col("extent") == e).alias(e) for e in ("document", "line", "block")]
    found = hashed.join(digests, "digest").groupBy("id", "licence").agg(*counts)
    extents = F.array(*(F.struct(F.lit(e).alias("extent"), F.col(e).alias("n")) for e in ("document", "line", "block")))
    shown = F.filter(extents, lambda e: (e["n"] > 0) & ((e["extent"] != "block") | (F.col("document") == 0)))
    found = found.select("id", "licence", F.inline(shown))
    return found.withColumnRenamed("id", id_column)
