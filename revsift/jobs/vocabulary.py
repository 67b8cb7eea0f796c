"""Word and token statistics of the collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.operators import vocabulary as V
from revsift.operators.documents import labelled_documents, distinct_documents
from revsift.functions.labels import label_sql
from revsift.functions.text import tokens_duckdb_sql
from revsift.operators.features import bucket_sql
from revsift.sources.collections import read_named

# Reference SQL (DuckDB dialect) for the reports below, over views named after the collections.
WORD_COUNTS_SQL = (
    "SELECT word, count(*) AS n FROM (SELECT unnest(words) AS word "
    "FROM (SELECT DISTINCT _id, words FROM review_corpus)) WHERE word IS NOT NULL GROUP BY word"
)

RANKED_WORD_COUNTS_SQL = (
    f"SELECT word, n, (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank FROM ({WORD_COUNTS_SQL})"
)

TOP_WORDS_SQL = f"SELECT rank, word, n FROM ({RANKED_WORD_COUNTS_SQL}) WHERE rank <= 100"

TOP_TOKENS_BY_RATING_SQL = f"""
WITH d AS (SELECT * FROM (SELECT DISTINCT _id, words, {label_sql()} AS label FROM rated_reviews) WHERE label IS NOT NULL),
c AS (SELECT label, token, count(*) AS n FROM (SELECT label, unnest({tokens_duckdb_sql()}) AS token FROM d) GROUP BY ALL)
SELECT label, rank, token, n FROM (
  SELECT *, (row_number() OVER (PARTITION BY label ORDER BY n DESC, token))::INTEGER AS rank FROM c) WHERE rank <= 10
"""

TOP_TOKENS_BY_PRODUCT_SQL = f"""
WITH d AS (SELECT DISTINCT _id, sku_id, words FROM review_corpus),
c AS (SELECT sku_id, token, count(*) AS n FROM (SELECT sku_id, unnest({tokens_duckdb_sql()}) AS token FROM d) GROUP BY ALL)
SELECT sku_id, rank, token, n FROM (
  SELECT *, (row_number() OVER (PARTITION BY sku_id ORDER BY n DESC, token))::INTEGER AS rank FROM c) WHERE rank <= 5
"""

SHARED_BUCKETS_SQL = f"""
WITH d AS (SELECT DISTINCT _id, words FROM polar_reviews),
tok AS (SELECT token, count(*) AS n FROM (SELECT unnest({tokens_duckdb_sql()}) AS token FROM d) GROUP BY token),
{bucket_sql("tok")}
SELECT bucket, count(*) AS n_tokens, list(token ORDER BY token) AS tokens, sum(n)::BIGINT AS n
FROM tok JOIN tok_bucket USING (token) GROUP BY bucket HAVING count(*) >= 2
"""

REPEATED_SEQUENCES_SQL = f"""
WITH d AS (SELECT DISTINCT _id, words, comment_id, classify FROM polar_reviews),
t AS (SELECT {tokens_duckdb_sql()} AS tokens, comment_id, {label_sql()} AS label FROM d)
SELECT tokens, count(*) AS n_docs, count(DISTINCT comment_id) AS n_comment_ids, count(DISTINCT label) AS n_labels
FROM t WHERE len(tokens) > 0 GROUP BY tokens HAVING count(*) >= 2
"""


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "review_corpus")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every stored word over the distinct corpus documents."""
    return V.word_counts(_corpus(spark, data_dir))


def sorted_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus word with its count and unique rank by descending count (ties by word)."""
    return V.sort_word_counts(_corpus(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent stored words of the whole corpus, ranked."""
    return V.top_words(_corpus(spark, data_dir), 100)


def top_words_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent tokens of each star rating."""
    docs = labelled_documents(read_named(spark, data_dir, "rated_reviews"), "words")
    return V.top_tokens_by(docs, "label", 10)


def top_words_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent tokens of each product's reviews."""
    return V.top_tokens_by(_corpus(spark, data_dir), "sku_id", 5)


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent corpus words estimated in bounded memory per task (heavy-hitter
    summaries merged across partitions)."""
    return V.approx_top_words(_corpus(spark, data_dir), 100)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of the corpus's distinct stored words and distinct tokens."""
    return V.approx_vocabulary_size(_corpus(spark, data_dir))


def bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash buckets of the 10,000-wide feature space that several distinct tokens of the
    good/bad collection share, to judge how much hashing merges unrelated words."""
    return V.bucket_collisions(read_named(spark, data_dir, "polar_reviews"))


def repeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token sequences shared by several good/bad documents."""
    docs = labelled_documents(
        read_named(spark, data_dir, "polar_reviews"), "words", "comment_id", keep_unlabelled=True
    )
    return V.repeated_texts(docs)
