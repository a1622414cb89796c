"""Small corpora for the tests: every text in them is made up."""

from __future__ import annotations

import random

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower(text: str | None) -> str:
    return "".join(c.lower() if c in UPPER else c for c in text or "")


def documents(seed: int = 7) -> list[tuple[int, str | None]]:
    """Random prose with copies, near copies, shared lines, odd characters, empty, NULL and long texts."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Été", "ÉTÉ", "naïve", "K9", "x-y", "日本"]
    line = lambda n: " ".join(draw.choice(words) for _ in range(n))
    texts = ["\n".join(line(draw.randint(3, 40)) for _ in range(draw.randint(1, 8))) for _ in range(60)]
    shared = "  This Line is in several documents\t"
    texts += [f"{t}\n{shared}\n{shared}" for t in texts[:10]]
    texts += [texts[0]] * 12 + [texts[1] + " one", texts[1] + " two", texts[1] + " One"]
    texts += [None, None, "", " ", "\n\n", "one", "one two", "ONE TWO", "<|end|> </s> \\ [INST]", line(9000)]
    return [(i * 7 % 1009, t) for i, t in enumerate(texts)]


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema).repartition(5)


def with_clashes(df):
    """The same rows with extra columns whose names operators might use themselves."""
    from pyspark.sql import functions as F

    names = ["doc", "score", "n_words", "items", "n_lines", "_text", "length", "print", "tree"]
    return df.select("*", *[F.lit("kept").alias(n) for n in names])
