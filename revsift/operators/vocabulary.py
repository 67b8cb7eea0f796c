"""Word statistics: counts, ranks, top words, sketches and hash-bucket collisions.

*Words* are the stored elements compared exactly (case, width, white space and Unicode
form all matter). *Tokens* are the lowercased, white-space-split pieces the classifiers see.
Counting is a hash aggregate with map-side partial counts, so a word holding a third of all
occurrences costs one row per partition in the shuffle.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revsift.operators.documents import distinct_documents
from revsift.operators.features import NUM_FEATURES, token_buckets
from revsift.operators.ranking import global_rank, top_k_per_group
from revsift.functions.keys import sequence_digest
from revsift.functions.text import tokens


def stored_words(df: DataFrame) -> DataFrame:
    """One row per non-null stored word of each distinct document: column ``word``."""
    docs = distinct_documents(df, "words")
    return docs.select(F.explode("words").alias("word")).where(F.col("word").isNotNull())


def word_counts(df: DataFrame) -> DataFrame:
    """``word``, ``n``: occurrences of each distinct stored word over distinct documents."""
    return stored_words(df).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_order() -> list:
    """Descending count, then word in UTF-8 byte order (Spark's binary string order)."""
    return [F.col("n").desc(), F.col("word").asc()]


def sort_word_counts(df: DataFrame) -> DataFrame:
    """Every word with its count and its unique 1-based rank in :func:`word_order`."""
    return global_rank(word_counts(df), word_order(), "rank").select("word", "n", "rank")


def top_words(df: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent stored words, ranked 1..k (a distributed top-k)."""
    counts = word_counts(df).orderBy(*word_order()).limit(k)
    ranked = top_k_per_group(counts.withColumn("_all", F.lit(1)), ["_all"], word_order(), k)
    return ranked.select("rank", "word", "n")


def token_counts_by(df: DataFrame, key: str) -> DataFrame:
    """Token occurrences per value of ``key`` over distinct documents: ``key``, ``token``, ``n``."""
    docs = distinct_documents(df, key, "words")
    return (
        docs.select(key, F.explode(tokens("words")).alias("token"))
        .groupBy(key, "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_tokens_by(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` most frequent tokens for each value of ``key`` (ties by token bytes)."""
    counts = token_counts_by(df.where(F.col(key).isNotNull()), key)
    order = [F.col("n").desc(), F.col("token").asc()]
    return top_k_per_group(counts, [key], order, k).select(key, "rank", "token", "n")


def _heavy_hitters(capacity: int):
    """Per-partition Misra-Gries summary of the ``word`` column with ``capacity`` counters.

    Each Arrow batch is counted with pandas and added to the summary (a pandas Series
    indexed by word, so every step is vectorised); when more than ``capacity`` words
    remain, the (capacity+1)-th largest count is subtracted from the ``capacity`` largest
    and the other counters are dropped. Every count is then an underestimate by at most
    (rows seen) / (capacity + 1).
    """

    def summarise(batches):
        summary = pd.Series(dtype="int64")
        for batch in batches:
            summary = summary.add(batch["word"].value_counts(), fill_value=0).astype("int64")
            if len(summary) > capacity:
                largest = summary.nlargest(capacity + 1)
                summary = largest.iloc[:-1] - largest.iloc[-1]
        if len(summary):
            yield pd.DataFrame({"word": summary.index.astype(object), "n": summary.to_numpy(dtype="int64")})

    return summarise


def approx_top_words(df: DataFrame, k: int = 100, error: float = 0.0005) -> DataFrame:
    """The ``k`` words with the largest estimated counts, in memory bounded by ``1/error``
    counters per task. Estimates undercount by at most ``error`` times all occurrences."""
    capacity = int(1 / error)
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
    summaries = stored_words(df).mapInPandas(_heavy_hitters(capacity), schema)
    merged = summaries.groupBy("word").agg(F.sum("n").alias("n_est"))
    return merged.orderBy(F.col("n_est").desc(), F.col("word").asc()).limit(k).select(
        "word", F.col("n_est").cast("long").alias("n_est")
    )


def approx_vocabulary_size(df: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog estimates of distinct stored words and distinct tokens, in one pass.

    Each task keeps one sketch of 2^lg_config_k registers per count (relative standard
    error about 1.04 / 2^(lg_config_k / 2), 0.4% by default) and only sketches are merged.
    Repeated documents cannot change a distinct count, so no deduplication is needed.
    Sketches pass over empty strings, so every value is counted with a character before it.
    """
    both = df.select(
        F.explode(
            F.concat(
                F.transform(F.coalesce("words", F.array().cast("array<string>")), lambda w: F.struct(F.lit("w").alias("kind"), w.alias("v"))),
                F.transform(tokens("words"), lambda t: F.struct(F.lit("t").alias("kind"), t.alias("v"))),
            )
        ).alias("e")
    )
    words = F.hll_sketch_agg(F.when(F.col("e.kind") == "w", F.concat(F.lit("="), F.col("e.v"))), lg_config_k)
    toks = F.hll_sketch_agg(F.when(F.col("e.kind") == "t", F.concat(F.lit("="), F.col("e.v"))), lg_config_k)
    return both.agg(
        F.hll_sketch_estimate(words).cast("double").alias("n_words_est"),
        F.hll_sketch_estimate(toks).cast("double").alias("n_tokens_est"),
    )


def bucket_collisions(df: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Buckets that two or more distinct tokens hash to, with the tokens (byte order) and
    their total occurrences over distinct documents."""
    docs = distinct_documents(df, "words")
    counts = docs.select(F.explode(tokens("words")).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        token_buckets(counts, "token", num_features)
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("n_tokens"),
            F.sort_array(F.collect_list("token")).alias("tokens"),
            F.sum("n").alias("n"),
        )
        .where(F.col("n_tokens") >= 2)
        .select("bucket", "n_tokens", "tokens", F.col("n").cast("long"))
    )


def repeated_texts(docs: DataFrame) -> DataFrame:
    """Token sequences shared by two or more documents (``docs`` has one row per ``_id``
    with ``words``, ``comment_id`` and ``label``): a source of leakage between split sides."""
    texts = docs.select("comment_id", "label", tokens("words").alias("tokens")).withColumn("digest", sequence_digest("tokens"))
    repeated = (
        texts.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.countDistinct("comment_id").alias("n_comment_ids"),
            F.countDistinct("label").alias("n_labels"),
        )
        .where(F.col("n_docs") >= 2)
    )
    # Only texts that do occur twice are shuffled themselves, once for each partition that has them.
    shared = texts.join(repeated.select("digest"), "digest", "left_semi").select("digest", "tokens").distinct()
    return shared.join(repeated, "digest").drop("digest")
