"""Language identification, corpus scoring and decontamination on made-up corpora."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from fundrisk.llm import decontamination, language_id, lm_scoring
from tests.llm.odd_texts import no_documents, odd_documents, prose

SPEECH = {
    "en": "the house of the old man was near to the river and they would walk there with their dogs every evening when it rained".split(),
    "de": "das haus von dem alten mann war nicht weit von dem fluss und sie gingen jeden abend mit ihren hunden dorthin wenn es regnete".split(),
    "fr": "la maison du vieil homme était près de la rivière et ils y allaient chaque soir avec leurs chiens quand il pleuvait".split(),
}


def spoken(spark):
    rows = []
    for k in range(300):
        chooser, lang = np.random.default_rng(k), ("en", "de", "fr")[k % 3]
        rows.append((k, " ".join(chooser.choice(SPEECH[lang], 20)), lang))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_languages(spark):
    docs = spoken(spark)
    model = language_id.fit(docs.filter("doc_id % 2 = 0"), per_language=40)
    held_out = docs.filter("doc_id % 2 = 1")
    found = language_id.predict_languages(held_out, model).join(held_out, "doc_id").collect()
    assert len(found) == 150
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_word_chance_sums_over_all_segmentations():
    pieces = {"▁a": 0.3, "b": 0.2, "▁ab": 0.1, "▁": 0.05, "ab": 0.07, "a": 0.11}
    keys = np.array([language_id._hash(language_id._codes([p], len(p)))[0] for p in pieces], np.uint64)
    order = np.argsort(keys)
    model = language_id.LanguageModel(("x",), keys[order], np.array(list(pieces.values()))[order][:, None], 3, 0.0)
    expected = 0.1 + 0.3 * 0.2 + 0.05 * 0.07 + 0.05 * 0.11 * 0.2
    assert np.exp(model.word_scores(["▁ab", "▁a"])[:, 0]) == pytest.approx([expected, 0.3 + 0.05 * 0.11])


def test_long_words_are_not_cut():
    chooser = np.random.default_rng(4)
    pieces = {"".join(chooser.choice([*"ab"], n)): p for n in (1, 2, 3, 5, 9) for p in chooser.random(8) / 20}
    keys = np.array([language_id._hash(language_id._codes([p], len(p)))[0] for p in pieces], np.uint64)
    order = np.argsort(keys)
    model = language_id.LanguageModel(("x",), keys[order], np.array(list(pieces.values()))[order][:, None], 9, 1e-9)
    words = ["".join(chooser.choice([*"abc"], n, p=(0.48, 0.48, 0.04))) for n in (1, 7, 31, 60, 61, 64)]
    for word, score in zip(words, model.word_scores(words)[:, 0], strict=True):
        forward = [1.0]
        for end in range(1, len(word) + 1):
            forward.append(forward[-1] * 1e-9 + sum(forward[end - n] * pieces.get(word[end - n : end], 0) for n in range(1, min(9, end) + 1)))
        assert score == pytest.approx(np.log(forward[-1]))
    assert np.isfinite(model.word_scores(["abc" * 5_000])).all()


def test_languages_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = {r.doc_id: r for r in language_id.predict_languages(docs, language_id.fit(docs)).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {4, 5, 6, 7, 8, 18}
    assert language_id.predict_languages(no_documents(spark), language_id.fit(docs)).count() == 0
    assert {r.lang_pred for r in language_id.predict_languages(docs, language_id.fit(no_documents(spark))).collect()} == {"und"}


def test_scores_prefer_the_target(spark):
    like = [(i, prose(i, 50).replace("fund", "alpha beta gamma").replace("risk", "delta").replace("price", "beta alpha")) for i in range(60)]
    other = [(i, prose(i, 50)) for i in range(60, 200)]
    docs = spark.createDataFrame(like + other, "doc_id long, text string")
    found = {r.doc_id: r for r in lm_scoring.score_documents(docs, docs.filter("doc_id < 30").select("doc_id")).collect()}
    held_out = [found[i].score for i in range(30, 60)]
    assert min(held_out) > np.median([found[i].score for i in range(60, 200)])
    for r in found.values():
        assert r.score == pytest.approx(r.background_loss - r.target_loss)


def plain_loss(texts, text, common, smoothing=2.0):
    """Mean loss of a text's words in a bigram model of ``texts``, with exact counts."""
    words, pairs, before = Counter(), Counter(), Counter()
    for own in map(str.split, texts):
        words.update(w if w in common else None for w in own)
        pairs.update(zip(own, own[1:], strict=False))
        before.update(own[:-1])
    own, losses = text.split(), []
    for k, word in enumerate(own):
        chance = (words[word if word in common else None] + 1) / (words.total() + len(common) + 1)
        if k:
            chance = (pairs[own[k - 1], word] + smoothing * chance) / (before[own[k - 1]] + smoothing)
        losses.append(-np.log(chance))
    return np.mean(losses)


def test_losses_are_those_of_smoothed_bigram_models(spark):
    texts = ["a b a b c", "a b z", "z", *(prose(i, 30 + i).lower() for i in range(40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    common = {w for w, n in Counter(w for t in texts for w in t.split()).items() if n > 1}
    for r in lm_scoring.score_documents(docs, docs.filter("doc_id % 3 = 0").select("doc_id")).collect():
        assert r.background_loss == pytest.approx(plain_loss(texts, texts[r.doc_id], common), rel=0.01)
        assert r.target_loss == pytest.approx(plain_loss(texts[::3], texts[r.doc_id], common), rel=0.01)


def test_few_slots_rank_documents_nearly_alike(spark):
    """Pairs that share slots blur both models alike."""
    docs = spark.createDataFrame([(i, prose(i, 60).replace("fund", f"alpha{i % 2}") if i % 2 else prose(i, 60)) for i in range(200)], "doc_id long, text string")
    target = docs.filter("doc_id % 2 = 1 and doc_id < 100").select("doc_id")
    wide, narrow = ({r.doc_id: r.score for r in lm_scoring.score_documents(docs, target, slots=s).collect()} for s in (lm_scoring.Slots(), lm_scoring.Slots(16, 16)))
    ranks = [np.argsort(np.argsort([scores[i] for i in range(200)])) for scores in (wide, narrow)]
    assert np.corrcoef(ranks)[0, 1] > 0.95


def test_shuffled_words_are_less_like_the_target(spark):
    """Good documents follow an order of words that others lack; the others' bigrams are counted too."""
    chooser = np.random.default_rng(3)

    def chain(step):
        at = chooser.integers(400)
        return [f"w{(at := (at * step + chooser.integers(3)) % 400)}" for _ in range(80)]

    good = [chain(7) for _ in range(150)]
    rows = [*good, *(chain(11) for _ in range(600)), *(chooser.permutation(g).tolist() for g in good)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r for r in lm_scoring.score_documents(docs, docs.filter("doc_id < 100").select("doc_id")).collect()}
    assert all(found[i].score > found[750 + i].score for i in range(150))


def test_scores_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = lm_scoring.score_documents(docs, docs.select("doc_id")).collect()
    assert len(found) == docs.count()
    assert all((r.score is None) == (r.n_words == 0) for r in found)
    assert lm_scoring.score_documents(docs, no_documents(spark).select("doc_id")).count() == docs.count()
    assert lm_scoring.score_documents(no_documents(spark), docs.select("doc_id")).count() == 0


def plain_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for k, y in enumerate(b):
            new.append(row[k] + 1 if x == y else max(new[-1], row[k + 1]))
        row = new
    return row[-1]


def test_longest_common_subsequence():
    for seed in range(20):
        a, b = (bytes(w, "utf-8").split() for w in (prose(seed, 40), prose(seed + 100, 90)))
        assert decontamination.common_words(a, b) == plain_common(a, b)


def leaking(spark):
    """Items, and documents with a copy, an edited copy, a paraphrase with its answer, one without, and none."""
    items = [prose(1000 + i, 30) for i in range(40)]
    words = items[7].split()
    edited = " ".join("changed" if k % 10 == 3 else w for k, w in enumerate(words))
    loose = [w for k, w in enumerate(words) if k % 5 not in (1, 3) or k >= 25]
    unanswered = [w for k, w in enumerate(words) if k % 5 not in (1, 3)]
    planted = {0: items[3].upper(), 1: edited, 2: " ".join(loose), 3: " ".join(unanswered), 4: ""}
    docs = [(i, f"{prose(i, 70 + i)} {planted.get(i, '')} {prose(i + 50, 300)}") for i in range(40)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
    )


@pytest.mark.parametrize("at_once", [5_000, 15])
def test_leaks(spark, at_once):
    docs, benchmark = leaking(spark)
    found = decontamination.find_leaks(docs, benchmark, items_at_once=at_once)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 3), (1, 7), (2, 7)}


def test_every_copy_of_many_short_items_is_found(spark):
    chooser = np.random.default_rng(5)
    texts = [" ".join(f"w{w}" for w in chooser.zipf(1.3, 14 + 200) % 5_000) for _ in range(1_000)]
    items = [" ".join(t.split()[: 8 + i % 7]) for i, t in enumerate(texts)]
    docs = [(i, f"{' '.join(texts[i - 1].split()[14:100])} {item} {' '.join(texts[i - 2].split()[100:])}") for i, item in enumerate(items)]
    leaks = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {r.doc_id for r in leaks.filter("doc_id = item_id and copied = 1").collect()} == set(range(1_000))


def test_short_items_are_found_as_unbroken_runs(spark):
    docs = spark.createDataFrame([(1, f"{prose(1, 90)} Which river, is longest? {prose(2, 90)}"), (2, "which long river is longest"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1.5, "which river is longest"), (2.5, "river"), (3.5, "")], "item_id double, text string")
    assert [tuple(r) for r in decontamination.find_leaks(docs, items).collect()] == [(1, 1.5, 1.0, None, None)]


def test_leaks_of_odd_rows(spark):
    docs, benchmark = leaking(spark)
    odd = odd_documents(spark)
    assert decontamination.find_leaks(odd, benchmark).count() == 0
    assert decontamination.find_leaks(no_documents(spark), benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(docs, benchmark.selectExpr("item_id", "cast(null as string) text")).count() == 0
    own = odd.selectExpr("doc_id item_id", "text")
    assert {0, 1, 2, 3, 11, 12, 21, 22} <= {r.doc_id for r in decontamination.find_leaks(odd, own).collect()}
