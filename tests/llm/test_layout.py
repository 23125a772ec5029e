"""Sharding, fill-in-the-middle and spelling variants against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundrisk.llm import fill_in_middle, sharding, spelling
from fundrisk.llm.boundaries import ArrayContainer, BitmapContainer, BoundarySet, RunContainer, container_of
from tests.llm.odd_texts import no_documents, odd_documents


def plain_jump(key, shards):
    """Jump consistent hashing as its authors describe it."""
    key, at, ahead = key % 2**64, -1, 0
    while ahead < shards:
        at = ahead
        key = (key * 2862933555777941757 + 1) % 2**64
        ahead = int((at + 1) * (float(1 << 31) / ((key >> 33) + 1)))
    return at


def test_jumps_equal_plain_python(spark):
    chooser = random.Random(1)
    keys = [0, 1, 42, 256, -1, 2**63 - 1, -(2**63), 0xFFFFFFFF, 1 << 32, *(chooser.getrandbits(64) - 2**63 for _ in range(500))]
    rows = spark.createDataFrame([(k,) for k in keys], "k long")
    for shards in (1, 2, 40, 57, 1024):
        found = rows.select("k", sharding.jump_shard(F.col("k"), shards).alias("s")).collect()
        assert {(r.k, r.s) for r in found} == {(k, plain_jump(k, shards)) for k in keys}
    assert (plain_jump(42, 57), plain_jump(256, 1024)) == (43, 520)


def test_shards_are_even_gapless_and_grow_into_the_new_one(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text")).repartition(7)
    found = sharding.assign_shards(docs, 40).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 40) and r["size"] == 18
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 40 and all(abs(len(s) - 500) < 120 for s in slots.values())
    assert abs(sum(r.grown_shard == 40 for r in found) - 20_000 / 41) < 120


def test_shards_of_odd_rows(spark, tmp_path):
    docs = odd_documents(spark)
    found = sharding.assign_shards(docs, 3).collect()
    assert len(found) == docs.count()
    assert {(r["size"], r.text_crc32) for r in found if r.doc_id == 4} == {(16, 0)}
    assert len({r.shard for r in found if r.doc_id == 0}) == 1
    nulls = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert sorted(r.slot for r in sharding.assign_shards(nulls, 3).collect()) == list(range(len(found)))
    assert sharding.assign_shards(no_documents(spark), 3).count() == 0
    sharding.write_shards(docs, 3, str(tmp_path / "shards"))
    read = spark.read.parquet(str(tmp_path / "shards"))
    assert {(r.doc_id, r.shard) for r in read.collect()} == {(r.doc_id, r.shard) for r in found}
    assert read.drop("shard").exceptAll(docs).count() == 0 == docs.exceptAll(read.drop("shard")).count()
    with pytest.raises(ValueError):
        sharding.write_shards(docs.withColumn("Shard", F.lit(1)), 3, str(tmp_path / "more"))


def test_boundary_sets_select_every_member():
    chooser = np.random.default_rng(2)
    dense = np.flatnonzero(chooser.random(1 << 16) < 0.5)
    cases = {ArrayContainer: dense[::40], BitmapContainer: dense, RunContainer: np.arange(5, 60_000)}
    for kind, values in cases.items():
        container = container_of(values)
        assert type(container) is kind
        assert [container.select(k) for k in range(0, len(values), 7)] == values[::7].tolist()
    offsets = np.concatenate([values + k * 70_000 for k, values in enumerate(cases.values())])
    members = BoundarySet.of(offsets.tolist())
    assert len(members) == len(offsets)
    assert all(members.select(k) == offsets[k] for k in range(0, len(offsets), 501))
    with pytest.raises(IndexError):
        members.select(len(offsets))


@pytest.mark.parametrize("text", ["", "plain", "é漢🙂a" * 50_000, "a" * 65_535, "a" * 65_536, "漢" * 21_846, "a" * 65_535 + "é"])
def test_code_points_begin_at_their_bytes(text):
    members = BoundarySet.of_code_points(text.encode())
    assert len(members) == len(text) + 1
    for k in {0, len(text), len(text) // 2, len(text) // 3, min(65_535, len(text)), min(65_536, len(text))}:
        assert members.select(k) == len(text[:k].encode())


def plain_middle(doc_id, text):
    """Form, prefix and middle lengths, and output for one document."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    before, middle, after = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{after}<P>{before}<M>{middle}"
    return "psm", a, b - a, f"<P>{before}<S>{after}<M>{middle}"


def test_middles_equal_plain_python_and_can_be_restored(spark):
    rows = [(i, t) for i in range(60) for t in ("ab<c\n\\d>é漢🙂 <S <P", "x", "has <M> mark")]
    docs = odd_documents(spark).select("doc_id", "text", "body").unionByName(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, body string"))
    made = fill_in_middle.fill_in_middle(docs).withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form")))
    found = Counter((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) for r in made.collect())
    given = [(r.doc_id, r.text or "") for r in docs.collect()]
    expected = Counter()
    for i, text in given:
        form, before, middle, output = plain_middle(i, text)
        expected[i, len(text), form, before, middle, output, text] += 1
    assert found == expected
    assert {k[2] for k in found} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(no_documents(spark)).count() == 0


def test_cuts_between_lines(spark):
    text = "".join(f"line {k} é\n" for k in range(50)) + "end"
    docs = spark.createDataFrame([(str(i), text) for i in range(40)], "name string, text string")
    made = fill_in_middle.fill_in_middle(docs, unit=r"[^\n]*\n|[^\n]+", id_column="name").collect()
    assert {r.n for r in made} == {51}
    for r in made:
        if r.form != "plain":
            assert all(len(text[:cut].splitlines(keepends=True)[-1:]) == 0 or cut == len(text) or text[cut - 1] == "\n" for cut in (r.prefix_chars, r.prefix_chars + r.middle_chars))


def plain_near(words):
    """The words one edit away from each word, by looking up what is left of it without each letter."""
    holed, near = {}, {w: set() for w in words}
    for w in words:
        for k in range(len(w)):
            holed.setdefault((k, w[:k], w[k + 1 :]), set()).add(w)
            shorter = w[:k] + w[k + 1 :]
            if shorter in near:
                near[w].add(shorter)
                near[shorter].add(w)
    for alike in holed.values():
        for w in alike:
            near[w] |= alike - {w}
    return near


def plain_variants(counts):
    """``word, n, n_near, form, form_n, root`` of every word."""
    forms, near = {}, plain_near(counts)
    for w, n in counts.items():
        others = sorted((-counts[v], v) for v in near[w])
        if others and -others[0][0] >= 2 * n:
            forms[w] = others[0][1]
    rows = set()
    for w, n in counts.items():
        root = w
        while root in forms:
            root = forms[root]
        rows.add((w, n, len(near[w]), forms.get(w), counts.get(forms.get(w)), root))
    return rows


def test_variants_equal_plain_python(spark):
    chooser = random.Random(3)
    words = {"".join(chooser.choice("abé") for _ in range(chooser.randint(1, 7))) for _ in range(300)}
    long = ["".join(chooser.choice("xy") for _ in range(n)) for n in (30, 31, 32, 33, 34, 200)]
    for w in long:
        at = chooser.randrange(len(w))
        words |= {w, w[:at] + w[at + 1 :], w[:at] + "z" + w[at:], w[:at] + "q" + w[at + 1 :], w[:at] + "r" + w[at + 1 :]}
    words |= {"a" * n for n in range(1, 40)}
    counts = {w: chooser.choice([3, 4, 8, 16, 40, 100]) for w in words}
    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3))
    assert {tuple(r[c] for c in ("word", "n", "n_near", "form", "form_n", "root")) for r in found.collect()} == plain_variants(counts)


def test_words_are_counted_over_whole_texts(spark):
    counted = {r.word: r.n for r in spelling.count_words(odd_documents(spark), shortest=1, least=1).collect()}
    expected = Counter()
    for r in odd_documents(spark).collect():
        expected.update(re.findall("[a-zÀ-ÿ]+", (r.text or "").translate({c: c + 32 for c in range(65, 91)})))
    assert counted == expected
    assert spelling.group_variants(spelling.count_words(odd_documents(spark))).count() > 0
    assert spelling.group_variants(spelling.count_words(no_documents(spark))).count() == 0
