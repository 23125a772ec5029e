"""The stages of the corpus pipeline on small tables with odd rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.odd_texts import no_documents, odd_documents, prose
from tests.llm.test_models import spoken


@pytest.fixture
def folder(spark, tmp_path):
    """Odd documents, a near copy and a leaked benchmark item beside them."""
    words = prose(5, 400).split()
    item = prose(90, 30)
    rows = [
        (50, " ".join(words), "en", "s1", 0, "x", 1.0),
        (51, " ".join([*words[:-1], "changed"]), "en", "s1", 0, "x", 1.0),
        (52, f"{prose(6, 80)} {item} {prose(7, 80)}", "en", "s2", 0, "x", 1.0),
        (None, "a row without an id", "en", "s2", 0, "x", 1.0),
        (None, "a row without an id", None, "s2", 0, "x", 1.0),
        (None, prose(3, 60), None, None, None, None, None),
    ]
    docs = odd_documents(spark)
    docs.unionByName(spark.createDataFrame(rows, docs.schema)).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_handles_odd_rows_and_no_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        every = set(docs.collect())
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        assert set(found.collect()) <= every
        assert stage(spark, no_documents(spark), folder).count() == 0


def test_known_languages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_known_languages(spark, docs, folder).collect()
    assert Counter(kept) == Counter(r for r in docs.collect() if any(c.isalpha() for c in r.text or ""))


def test_texts_stay_if_no_document_has_a_language_label(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, folder).collect()
    assert kept and Counter(kept) == Counter(r for r in docs.collect() if any(c.isalpha() for c in r.text or ""))


def test_only_texts_in_wanted_languages_stay(spark, folder):
    docs = spoken(spark).unionByName(spark.createDataFrame([(900, "42 ok", None), (901, None, "en"), (902, "...", "en")], "doc_id long, text string, lang string"))
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, folder).collect()}
    assert kept == {r.doc_id for r in docs.filter("lang = 'en' and doc_id < 900").collect()} | {900}


def test_rows_that_share_an_id_are_judged_by_their_own_texts(spark, folder):
    words, item = prose(5, 400).split(), spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    texts = [(1, " ".join(words)), (5, " ".join([*words[:-1], "changed"])), (5, prose(8, 90)), (7, item), (7, prose(9, 90)), (8, prose(9, 90))]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts], "doc_id long, text string, _id string, key string")
    stages = dict(corpus_pipeline.STAGES)
    left = lambda name: sorted((r.doc_id, r.text) for r in stages[name](spark, docs, folder).collect())
    assert left("exact deduplication") == sorted(texts[:5])
    assert left("near deduplication") == sorted([texts[0], *texts[2:5]])
    assert left("benchmark decontamination") == sorted([*texts[:3], *texts[4:]])


def test_one_row_of_each_text_stays(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    least = {}
    for r in docs.collect():
        own = (r.doc_id is None, r.doc_id or 0)
        least[r.text or ""] = min(own, least.get(r.text or "", own))
    kept = corpus_pipeline.drop_exact_copies(spark, docs, folder).collect()
    assert sorted((r.text or "", (r.doc_id is None, r.doc_id or 0)) for r in kept) == sorted(least.items())


def test_near_copies_and_leaks_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id >= 20")
    ids = {r.doc_id for r in docs.collect()}
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, folder).collect()} == ids - {51}
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).collect()} == ids - {52}


def test_whole_pipeline(spark, folder):
    docs = {(r.doc_id, r.text): r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    kept = corpus_pipeline.run(spark, folder).collect()
    assert kept and all((r.doc_id, r.text) in docs for r in kept)
    assert not {4, 5, 6, 51, 52} & {r.doc_id for r in kept}
