"""Small document tables that the tests build; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Extra columns whose names operators use themselves.
COLUMNS = "doc_id long, text string, lang string, source string, size int, key string, copies int, kept string"


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(count)]


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    sources = sources or ["s"] * len(texts)
    rows = [(7 * i, text, None, source, 1, "k", 2, "x") for i, (text, source) in enumerate(zip(texts, sources, strict=True))]
    return spark.createDataFrame(rows, COLUMNS)


def odd_texts() -> list[str | None]:
    return [None, "", " \t\n", "one", "one", "ONE  two", "one\ntwo", "\U0001f600 é 1", "x" * 5000, "word " * 3000]
