"""Prepare a training corpus from ``documents`` in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is written as Parquet
and read again as the next stage's ``docs``. The first four only remove documents; the last
one repeats or leaves out documents so that sources come to their target shares.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrisk.llm import decontamination, exact_dedup, language_id, mixing, simhash
from fundrisk.llm.queries import SOURCE_WEIGHTS
from fundrisk.llm.storage import broadcast_up_to, settle
from fundrisk.session import job_dir


#: Languages that the corpus is made for; texts in others go.
LANGUAGES = ("en",)
#: Least probability at which a text counts as being in another language.
CERTAIN = 0.9


def _keyed(docs: DataFrame) -> DataFrame:
    """``key, text``: rows are told apart by id and text, as an id may come with several texts; rows without an id are last."""
    return docs.select(F.struct(docs["doc_id"].isNull().alias("no_id"), docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash")).alias("key"), docs["text"])


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id and text have their ``key`` in ``dropped``."""
    gone = broadcast_up_to(settle(dropped.select("key.doc_id", "key.text_hash").distinct()), 1_000_000)
    same = docs["doc_id"].eqNullSafe(gone["doc_id"]) & (F.xxhash64(docs["text"]) == gone["text_hash"])
    return docs.join(gone, same, "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts in ``LANGUAGES``, and those too short or mixed to tell; null texts and texts without letters go.

    If no document is labelled with one of ``LANGUAGES``, these can't be learnt, and all texts
    with letters stay.
    """
    model = language_id.fit(docs)
    if not set(LANGUAGES) & set(model.languages):
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    predicted = model.predictor()(docs["text"])
    foreign = ~predicted["lang"].isin(*LANGUAGES) & (predicted["score"] >= CERTAIN)
    return docs.filter((predicted["lang"] != language_id.UNDETERMINED) & ~foreign)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, that with the smallest id.

    Null and empty texts are equal. Where rows repeat both id and text, one of them stays. A row
    without an id stays only if no equal text has one.
    """
    groups = exact_dedup.duplicate_groups(docs).groupBy(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest"))
    groups = settle(groups.agg(F.bool_or("kept").alias("_kept"), F.count("*").alias("_n")).filter("not _kept or _n > 1"))
    groups = broadcast_up_to(groups, 1_000_000)
    digest = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    same = docs["doc_id"].eqNullSafe(groups["_id"]) & (digest == groups["_digest"])
    repeated = docs.join(groups.filter("_kept"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(groups, same, "left_anti").unionByName(repeated)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; one without an id only if no other has one."""
    return _without(docs, simhash.near_duplicates(_keyed(docs), id_column="key").filter("key != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    benchmark = spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet"))
    return _without(docs, decontamination.find_leaks(_keyed(docs), benchmark, id_column="key"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources come to their target shares of words."""
    return mixing.mix(docs, SOURCE_WEIGHTS)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is stored before the next."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    folder = job_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
