"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from fundrisk.llm import exact_dedup, graph, simhash
from tests.llm.odd_texts import no_documents, odd_documents, prose


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_groups(spark, keep):
    docs = odd_documents(spark)
    groups = defaultdict(list)
    for r in docs.select("doc_id", "text").collect():
        groups[r.text or ""].append(r.doc_id)
    pick = min if keep == "smallest" else max
    expected = {i: (pick(ids), len(ids), i == pick(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    found = exact_dedup.duplicate_groups(docs, keep=keep).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected


def test_a_group_larger_than_a_partition_stays_one(spark):
    docs = spark.createDataFrame([(i, "same text" if i % 10 else prose(i, 9)) for i in range(5_000)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = exact_dedup.duplicate_groups(docs).filter("group_size > 1").select("keep_id", "group_size").distinct().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert [tuple(r) for r in found] == [(1, 4_500)]


def test_texts_that_begin_alike_are_told_apart_across_partitions(spark):
    header = "All of these texts begin with the same long line.\n"
    texts = [header + prose(i % 400, 30) for i in range(2_000)] + [header, header[:20], header[:20] + "\0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.duplicate_groups(docs).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert found == {i: (i % 400, 5) if i < 2_000 else (i, 1) for i in range(2_003)}


def test_exact_groups_with_null_ids_and_normalisation(spark):
    docs = spark.createDataFrame([(None, "A"), (3, "a"), (None, "b")], "doc_id long, text string")
    from pyspark.sql import functions as F

    found = exact_dedup.duplicate_groups(docs, normalise=F.lower).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in found) == [("3", "3", 2, True), ("None", "3", 2, False), ("None", "None", 1, True)]


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\f\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(marks, radius=2):
    root = {i: i for i in marks}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(marks), 2):
        if (marks[a] ^ marks[b]).bit_count() <= radius:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i in marks}


def near_copies(spark):
    texts = []
    for family in range(12):
        words = prose(family, 400).split()
        for k in range(15):
            changed = list(words)
            changed[(k * 37) % 400] = f"new{k}"
            texts.append(" ".join(changed))
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_near_duplicates(spark):
    docs = odd_documents(spark).select("doc_id", "text").unionByName(near_copies(spark).selectExpr("doc_id + 100 doc_id", "text"))
    marks = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: r.fingerprint & (2**64 - 1) for r in found} == marks
    assert {r.doc_id: r.component_id for r in found} == plain_components(marks)
    assert len({r.component_id for r in found}) < len(marks) / 2


@pytest.mark.parametrize("block", [4, 1024])
def test_no_link_is_lost_in_blocks(spark, block):
    chooser = np.random.default_rng(3)
    seeds = chooser.integers(0, 2**63, 5, dtype=np.int64)
    marks = {int(s) ^ (1 << int(a)) ^ (1 << int(b)) for s in seeds for a, b in chooser.integers(0, 63, (40, 2))}
    links = simhash.links(spark.createDataFrame([(m,) for m in marks], "fingerprint long"), block=block)
    found = {r.node: r.root for r in graph.components(links).collect()}
    plain = plain_components({m: m for m in marks})
    assert {m: found.get(m, m) for m in marks} == plain


def test_close_pairs_equal_bit_counts():
    chooser = np.random.default_rng(5)
    base = chooser.integers(0, 2**64, 30, dtype=np.uint64)
    marks = np.concatenate([base, base ^ np.uint64(5), base ^ np.uint64(7), base ^ np.uint64(1 << 63)])
    for radius in (0, 1, 2, 3, 5):
        i, j = simhash.close_pairs(marks, radius)
        expected = {(a, b) for a, b in combinations(range(len(marks)), 2) if (int(marks[a]) ^ int(marks[b])).bit_count() <= radius}
        assert set(zip(i.tolist(), j.tolist(), strict=True)) == expected


@pytest.mark.parametrize("radius", [0, 1, 4, 6])
def test_no_link_is_lost_at_other_distances(spark, radius):
    draws = np.random.default_rng(radius)
    marks = {int(m) ^ sum(1 << int(b) for b in draws.choice(64, k, replace=False)) for m in draws.integers(0, 2**63, 30) for k in range(8)}
    table = spark.createDataFrame([(m - 2**64 if m >> 63 else m,) for m in marks], "fingerprint long")
    reached = {m: m for m in marks}
    found = [(r.a % 2**64, r.b % 2**64) for r in simhash.links(table, radius).collect()]
    for _ in marks:
        for a, b in found:
            reached[a] = reached[b] = min(reached[a], reached[b])
    assert reached == plain_components({m: m for m in marks}, radius)


def test_components_of_long_chains(spark):
    pairs = [(i, i + 1) for i in range(0, 300)] + [(1000 + i, 1000) for i in range(1, 200)] + [(7, 7), (2000, 2001), (2001, 2000)]
    found = {r.node: r.root for r in graph.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(301)}, **{1000 + i: 1000 for i in range(200)}, 2000: 2000, 2001: 2000}


def test_empty_tables(spark):
    assert exact_dedup.duplicate_groups(no_documents(spark)).count() == 0
    assert simhash.near_duplicates(no_documents(spark)).count() == 0


def test_long_texts_are_hashed_in_parts(monkeypatch):
    texts = [prose(k, 50 + k) for k in range(20)]
    monkeypatch.setattr(simhash, "AT_ONCE", 7)
    assert [simhash.fingerprint(t.encode()) for t in texts] == [plain_fingerprint(t) for t in texts]
