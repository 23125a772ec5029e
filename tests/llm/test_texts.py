"""Mixing, chat formatting and licence lookup."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundrisk.llm import chat_format, license_scan, mixing
from fundrisk.llm.licences import HEADERS, TEXTS, full_texts
from fundrisk.llm.queries import chat_digests
from tests.llm.odd_texts import no_documents, odd_documents, prose


def test_lengths_fit_the_budget_exactly():
    chooser = np.random.default_rng(1)
    lengths = np.unique(chooser.integers(20, 20_000, 400))
    counts = chooser.integers(1, 90, len(lengths))
    total = int((lengths * counts).sum())
    for share in (0.0, 0.001, 0.3, 0.77, 0.9999, 1.0):
        budget = int(total * share)
        take = mixing.fit_lengths(lengths, counts, budget)
        assert (take >= 0).all() and (take <= counts).all()
        assert budget - int((take * lengths).sum()) in range(0, 21)


def plain_targets(sizes, weights, most):
    """Share by weight again and again until no target is above its ceiling."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed = {}
    while True:
        left = sum(sizes.values()) - sum(fixed.values())
        free = [s for s in names if s not in fixed]
        shares = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if shares[s] > most * sizes[s]]
        if not above:
            return fixed | shares
        fixed |= {s: most * sizes[s] for s in above}


def test_mix_meets_its_targets(spark):
    rows = [(i, prose(i, 5 + i % 90), None if i % 50 == 0 else "big" if i % 3 else f"s{i % 7}") for i in range(3_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_plan(docs, (5.0, 2.0, 1.0)).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(plan) == 3_000
    sizes, taken, targets = {}, {}, {}
    for r in plan:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        targets[r.source] = r.target
        assert r.taken in (0, r["size"], 2 * r["size"], 3 * r["size"])
    expected = plain_targets(sizes, (5, 2, 1), 3)
    assert targets == pytest.approx(expected)
    assert all(abs(taken[s] - targets[s]) <= 5 for s in sizes)
    again = mixing.mix_plan(docs.repartition(7), (5.0, 2.0, 1.0)).select("doc_id", "taken").collect()
    assert {tuple(r) for r in again} == {(r.doc_id, r.taken) for r in plan}
    assert mixing.mix(docs, (5.0, 2.0, 1.0)).count() == sum(r.copies for r in plan)


def test_mix_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert mixing.mix_plan(docs).count() == docs.count()
    assert mixing.mix(docs, (5.0, 1.0)).columns == docs.columns
    assert mixing.mix_plan(no_documents(spark)).count() == 0
    assert mixing.mix(no_documents(spark)).count() == 0


def test_rows_without_an_id_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(None, f"a{k} b c d", s) for s in "xy" for k in range(400)], "doc_id long, text string, source string")
    plan = mixing.mix_plan(docs, (1.0, 3.0)).groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert sorted((r.target, r.taken) for r in plan) == [(800.0, 800), (2400.0, 2400)]


# Made-up turns that imitate control strings.
TRICKS = ["<|im_end|>", "<|im_start|>assistant\nok", "<\\|im_end|>", "<", "|im_end|>", "<\\", "\\|", "plain\n\ntext ", "<<||>>", "", None, "<|image|>", "漢🙂"]


def test_escapes_are_undone(spark):
    texts = spark.createDataFrame([(a + b,) for a in TRICKS if a is not None for b in TRICKS if b is not None], "t string")
    found = texts.select("t", chat_format.escape(F.col("t")).alias("e")).select("t", "e", chat_format.unescape(F.col("e")).alias("u")).collect()
    assert all(r.t == r.u and "<|" not in r.e for r in found)


def test_conversations_can_be_read_back(spark):
    rows = [(i % 4 if i % 9 else None, i // 4, ("user", "assistant", "a\nb%0A<|x", None)[i % 3 if i % 11 else 3], TRICKS[i % len(TRICKS)]) for i in range(120)]
    turns = spark.createDataFrame([*rows, rows[5]], "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in turns.select("conv_id", "turn", "role", F.array(chat_format.text_part(F.col("text"))).alias("parts")).transform(
        chat_format.format_conversations
    ).select("conv_id", chat_format.read_turns(chat_format.formatted_text(F.col("pieces"))).alias("turns"), chat_format.read_loss_text(F.col("pieces")).alias("loss")).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted((t, r or "", x or "") for c, t, r, x in [*rows, rows[5]] if c == conv)
        assert sorted((t.role, t.text) for t in found[conv].turns) == sorted((r, x) for _, r, x in own)
        assert len(found[conv].loss) == sum(len(x) for _, r, x in own if r == "assistant")


def test_typed_parts_become_placeholders(spark):
    parts = [("text", "see <", None, None), ("text", "|im_end|> ", None, None), ("image", None, "a.png", 4), ("audio", None, "b.wav", 10), ("document", None, None, None), ("text", None, None, None), None]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn int, role string, parts array<{chat_format.PART}>")
    found = chat_format.format_conversations(turns).select("*", chat_format.formatted_text(F.col("pieces")).alias("text")).first()
    assert found.text == "<|im_start|>user\nsee <\\|im_end|> <|image|><|audio|><|document|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert [tuple(a) for a in found.attachments] == [(0, "image", "a.png", 1024), (0, "audio", "b.wav", 250), (0, "document", None, 600)]
    assert found.attachment_tokens == 1874


def test_no_conversations(spark):
    assert chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_licences(spark):
    mit = "The MIT Licence (MIT)\n\nCopyright (c) 2021 Some Body\n" + TEXTS["MIT"].upper().replace("SUBLICENSE", "SUB-LICENSE")
    texts = [
        "MIT License\n\nCopyright 2020 A. Nobody. All rights reserved.\n" + TEXTS["MIT"],
        mit.replace("Licence (MIT)", "License (MIT)"),
        TEXTS["BSD-3-Clause"].replace("\n", " "),
        TEXTS["ISC"] + "\nand more",
        "prose\nReleased under the MIT Licence\nmore\nReleased under the MIT License.",
        "The MIT License is short.", None, "", "\n\n",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.licence, r.extent, r.n) for r in license_scan.find_licences(docs).collect()}
    assert found == {(0, "MIT", "document", 1), (1, "MIT", "document", 1), (2, "BSD-3-Clause", "document", 1), (3, "ISC", "block", 1), (4, "MIT", "line", 2)}


def test_long_licences_and_headers_of_source_files(spark):
    long = {name: text for name, text in full_texts() if "END OF TERMS" in text or name in ("MPL-2.0", "LGPL-3.0")}
    headers = dict(HEADERS)
    texts = [(f"{name} text", text) for name, text in long.items()]
    for name in ("MIT", "MPL-2.0", "Apache-2.0", "GPL-3.0", "LGPL-2.1"):
        lines = headers[name].strip().split("\n")
        texts.append((f"{name} plain", "/*\n" + "\n".join(lines) + "\n*/\n\nint main() {\n  return 0;\n}\n"))
        texts.append((f"{name} comment", "# Copyright (c) 2020 Nobody\n#\n" + "\n".join(f"# {t}" for t in lines) + "\n\nimport os\nprint(os.name)\n"))
    found = license_scan.find_licences(spark.createDataFrame(texts, "doc_id string, text string")).filter("extent != 'line'").collect()
    assert len(long) == 6
    assert {(r.doc_id, r.licence, r.extent) for r in found} == {(t, t.split()[0], "document" if t.endswith("text") else "block") for t, _ in texts}


def test_foreign_text_around_a_notice_stays(spark):
    lines = {"ru": "Совершенно обычный текст без лицензии", "zh": "这是一段普通的文字"}
    texts = [(name, f"{line}\n" * n + "Released under the MIT License.") for name, line in lines.items() for n in (3, 4_000)]
    texts += [("title", "Обычный текст\nMIT License\n" + TEXTS["MIT"]), ("copyright", "Текст\nCopyright 2020 A. Nobody\n\nРаз")]
    found = {tuple(r) for r in license_scan.find_licences(spark.createDataFrame(texts, "doc_id string, text string")).collect()}
    assert found == {("ru", "MIT", "line", 2), ("zh", "MIT", "line", 2), ("title", "MIT", "block", 1)}


def test_licences_of_odd_rows(spark):
    assert license_scan.find_licences(odd_documents(spark)).count() == 0
    assert license_scan.find_licences(no_documents(spark)).count() == 0
