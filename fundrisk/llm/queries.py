"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, root)`` and reads ``{root}/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrisk.llm import (
    chat_format,
    decontamination,
    exact_dedup,
    fill_in_middle,
    language_id,
    license_scan,
    lm_scoring,
    mixing,
    pii,
    secret_scan,
    sharding,
    simhash,
    spelling,
)
from fundrisk.sources.tables import table_path

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
HELD_OUT = (3, 1)
SHARDS = 40


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report what can be read back from the formatted texts."""
    typed = turns.select("conv_id", "turn", "role", F.array(chat_format.text_part(F.col("text"))).alias("parts"))
    formatted = chat_format.format_conversations(typed)
    read = formatted.select("conv_id", chat_format.formatted_text(F.col("pieces")).alias("formatted"), chat_format.read_loss_text(F.col("pieces")).alias("loss"))
    read = read.select("*", chat_format.read_turns(F.col("formatted")).alias("turns"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(text, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document a mix of all sources by weight takes."""
    plan = mixing.mix_plan(_read(spark, root, "documents"), SOURCE_WEIGHTS)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the ``kinds`` that are always reported, their digest, and all spans as text."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*wanted: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*wanted))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(listed(of(*kinds)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every document."""
    return _span_report(pii.find_personal_data(_read(spark, root, "documents")), pii.ALWAYS)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_read(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences that documents consist of or name."""
    return license_scan.find_licences(_read(spark, root, "documents"))


def corpus_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much more each document is like those labelled good than like all documents."""
    good = _read(spark, root, "labels").filter("quality = 1").select("doc_id")
    return lm_scoring.score_documents(_read(spark, root, "documents"), good)


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Spans of credentials and random tokens in every document."""
    docs = _read(spark, root, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.train_token_model(docs))
    return _span_report(found, tuple(secret_scan.PATTERNS))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a third of them, by a checksum of the id, is kept out of training."""
    docs = _read(spark, root, "documents")
    parts, own = HELD_OUT
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == own
    model = language_id.fit(docs.filter(~held_out))
    return language_id.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with the same text, of which the latest stays."""
    return exact_dedup.duplicate_groups(_read(spark, root, "documents"), keep="largest")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontamination.find_leaks(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def sharded(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place in it of every document, and its shard once there is one more."""
    placed = sharding.assign_shards(_read(spark, root, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def filled_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and restored from that, as digests."""
    made = fill_in_middle.fill_in_middle(_read(spark, root, "documents"))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The frequent words of ``docs(text)``, each with the spelling that it is a variant of."""
    found = spelling.group_variants(spelling.count_words(docs))
    return found.select("word", "form", "root", "n", "n_near", "form_n")
