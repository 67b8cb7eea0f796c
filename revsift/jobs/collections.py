"""Reading collections, labels and stored words."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.functions.labels import label_outcome, label_outcome_sql, label_sql, parse_label
from revsift.functions.text import join_words, tokens, tokens_duckdb_sql
from revsift.operators import documents as D
from revsift.operators.sampling import union_classes
from revsift.plans.cleaning import load_labelled
from revsift.plans.crawls import merge_crawls
from revsift.sources.collections import collection_path, read_named
from revsift.workspace import run_dir

LABELLED = ["rated_reviews", "polar_reviews", "holdout_reviews", "pending_reviews"]

# Reference SQL (DuckDB dialect) for the reports below, over views named after the collections.
STORED_ROWS_SQL = "SELECT _id, words, classify FROM rated_reviews"

WORD_LISTS_SQL = (
    "SELECT _id, words, coalesce(len(words), 0)::INTEGER AS n_words "
    "FROM (SELECT DISTINCT _id, words FROM review_corpus)"
)

PARSED_LABELS_SQL = f"SELECT _id, classify, {label_sql()} AS label FROM (SELECT DISTINCT _id, classify FROM rated_reviews)"

JOINED_COMMENTS_SQL = (
    "SELECT _id, coalesce(array_to_string(list_filter(words, lambda w: w IS NOT NULL), ' '), '') AS comment "
    "FROM (SELECT DISTINCT _id, words FROM rated_reviews)"
)

TOKENS_SQL = f"SELECT _id, {tokens_duckdb_sql()} AS tokens FROM (SELECT DISTINCT _id, words FROM rated_reviews)"

WORD_POSITIONS_SQL = (
    "SELECT _id, pos, word FROM (SELECT _id, unnest(range(len(words)))::INTEGER AS pos, unnest(words) AS word "
    "FROM (SELECT DISTINCT _id, words FROM review_corpus)) WHERE word IS NOT NULL"
)

LABEL_OUTCOMES_SQL = (
    "SELECT source, outcome, count(*) AS n FROM ("
    + " UNION ALL ".join(
        f"SELECT '{name}' AS source, {label_outcome_sql()} AS outcome FROM (SELECT DISTINCT _id, classify FROM {name})"
        for name in LABELLED
    )
    + ") GROUP BY source, outcome"
)

STACKED_LABELS_SQL = (
    f"SELECT _id, {label_sql()} AS label, 'polar_reviews' AS source FROM polar_reviews UNION ALL "
    f"SELECT _id, {label_sql()} AS label, 'holdout_reviews' AS source FROM holdout_reviews"
)

CLEAN_POLAR_SQL = (
    "SELECT _id, comment_id, sku_id, words, label, created_at, crawled_at FROM ("
    f"SELECT DISTINCT _id, comment_id, sku_id, words, {label_sql()} AS label, created_at, crawled_at "
    "FROM polar_reviews) WHERE label IN (0, 1)"
)

LATEST_COPIES_SQL = """
WITH d AS (SELECT DISTINCT _id, comment_id, sku_id, words, created_at, crawled_at FROM review_corpus),
k AS (SELECT *, coalesce('c:' || comment_id::VARCHAR, 'd:' || _id) AS review FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY review ORDER BY crawled_at DESC, _id DESC) AS r,
             min(crawled_at) OVER (PARTITION BY review) AS first_crawled_at,
             count(*) OVER (PARTITION BY review) AS n_copies FROM k)
SELECT _id, comment_id, sku_id, words, created_at, crawled_at, first_crawled_at, n_copies FROM r WHERE r = 1
"""


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row of the rated collection, exactly as stored."""
    return read_named(spark, data_dir, "rated_reviews").select("_id", "words", "classify")


def extract_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corpus document's stored word list and its length."""
    return D.extract_words(read_named(spark, data_dir, "review_corpus"))


def parse_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rated document's raw label and its numeric value (null when unusable)."""
    docs = D.distinct_documents(read_named(spark, data_dir, "rated_reviews"), "classify")
    return docs.select("_id", "classify", parse_label("classify").alias("label"))


def joined_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rated document's words joined into one space-separated comment."""
    docs = D.distinct_documents(read_named(spark, data_dir, "rated_reviews"), "words")
    return docs.select("_id", join_words("words").alias("comment"))


def tokenized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rated document's classifier tokens."""
    docs = D.distinct_documents(read_named(spark, data_dir, "rated_reviews"), "words")
    return docs.select("_id", tokens("words").alias("tokens"))


def exploded_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored word occurrence of the corpus with its position."""
    return D.explode_words(read_named(spark, data_dir, "review_corpus"))


def label_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled collection, documents per label outcome (usable or why not)."""
    parts = [
        D.distinct_documents(read_named(spark, data_dir, name), "classify").select(
            F.lit(name).alias("source"), label_outcome("classify").alias("outcome")
        )
        for name in LABELLED
    ]
    both = reduce(DataFrame.unionByName, parts)
    return both.groupBy("source", "outcome").agg(F.count(F.lit(1)).alias("n"))


def union_polar_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row of the good/bad training and holdout collections, stacked."""
    frames = [
        read_named(spark, data_dir, name).select(
            "_id", parse_label("classify").alias("label"), F.lit(name).alias("source")
        )
        for name in ("polar_reviews", "holdout_reviews")
    ]
    return union_classes(*frames)


def load_labelled_polar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean good/bad documents, written with their quarantine table; returns the clean table."""
    out = run_dir(spark, "load_labelled_reviews")
    return load_labelled(spark, collection_path(data_dir, "polar_reviews"), f"{out}/clean", f"{out}/quarantine")


def upsert_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest copy of every corpus review, merged into a current table."""
    out = run_dir(spark, "upsert_review_crawls")
    corpus = read_named(spark, data_dir, "review_corpus")
    return merge_crawls(spark, corpus, f"{out}/current")
