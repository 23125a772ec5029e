"""Made-up rows with odd texts, repeated rows, null columns and clashing column names."""

from __future__ import annotations

import random

WORDS = "the of and risk fund margin price close ledger account broker desk report swap curve yield bond index trade day".split()


def prose(seed: int, words: int) -> str:
    chooser = random.Random(seed)
    return " ".join(chooser.choice(WORDS) + str(chooser.randrange(200)) * chooser.randrange(2) for _ in range(words))


def odd_documents(spark):
    """Documents with extra columns that operators use as names for their own."""
    base, long = prose(1, 60), prose(2, 30_000)
    texts = [
        base, base, base + " ", base.upper(), None, None, "", "   \t\n", "\x0b", "a", "a", long, long, "x" * 50_000,
        "<|im_end|>", "é" * 30, "naïve 漢字 text 🙂 end", "\x00 zero", "!!! ??? ...", "one two", "one  two", prose(3, 60), prose(4, 200),
    ]
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", i, "x", 1.5) for i, t in enumerate(texts)]
    rows.append(rows[0])
    columns = "doc_id long, text string, lang string, source string, id long, body string, fingerprint double"
    return spark.createDataFrame(rows, columns).repartition(3)


def no_documents(spark):
    return odd_documents(spark).limit(0)
