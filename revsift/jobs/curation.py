"""Better training data: one merged set, what to label next, and words for the segmenter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revsift.functions.labels import label_sql
from revsift.functions.text import tokens, tokens_duckdb_sql
from revsift.jobs.bayes import full_model
from revsift.jobs.collections import LATEST_COPIES_SQL
from revsift.jobs.features import POLAR_LABELLED_CTE, term_counts_sql
from revsift.operators.bayes import binary_scores_sql, naive_bayes_apply_sql, naive_bayes_fit_sql
from revsift.operators.documents import distinct_documents
from revsift.operators.neighbours import neighbouring_tokens
from revsift.plans import curation as C
from revsift.plans.crawls import PAYLOAD, latest_copies
from revsift.sources.collections import read_named
from revsift.workspace import run_dir


def _reviews_sql(collection: str, usable: str, good: str) -> str:
    return f"""SELECT {good} AS good, {tokens_duckdb_sql()} AS tokens FROM (
  SELECT *, row_number() OVER (PARTITION BY coalesce('c:' || comment_id::VARCHAR, 'd:' || _id) ORDER BY crawled_at DESC, _id DESC) AS r
  FROM (SELECT DISTINCT _id, comment_id, crawled_at, words, {label_sql()} AS label FROM {collection}) WHERE {usable}) WHERE r = 1"""


# Reference SQL (DuckDB dialect), over views named after the collections.
TRAINING_SET_SQL = f"""WITH votes AS ({_reviews_sql("polar_reviews", "label IN (0, 1)", "label = 1")}
  UNION ALL {_reviews_sql("rated_reviews", "label BETWEEN 1 AND 5", "label = 5")}),
texts AS (SELECT tokens, count(*) FILTER (WHERE good) AS n_good, count(*) FILTER (WHERE NOT good) AS n_bad FROM votes WHERE len(tokens) > 0 GROUP BY tokens)
SELECT tokens, CASE WHEN n_good > n_bad THEN 1.0 ELSE 0.0 END AS label, n_good, n_bad FROM texts
WHERE n_good <> n_bad AND tokens NOT IN (SELECT {tokens_duckdb_sql()} FROM holdout_reviews)"""

LABEL_QUEUE_SQL = f"""WITH {POLAR_LABELLED_CTE},
copies AS (SELECT *, row_number() OVER (PARTITION BY coalesce('c:' || comment_id::VARCHAR, 'd:' || _id) ORDER BY crawled_at DESC, _id DESC) AS r
  FROM (SELECT DISTINCT _id, comment_id, crawled_at, words, {label_sql()} AS label FROM pending_reviews)),
open AS (SELECT _id, words, {tokens_duckdb_sql()} AS tokens FROM copies WHERE r = 1 AND label IS NULL),
texts AS (SELECT min(_id) AS _id, arg_min(words, _id) AS words, count(*) AS n_reviews FROM open
  WHERE len(tokens) > 0 AND tokens NOT IN (SELECT {tokens_duckdb_sql()} FROM pl) GROUP BY tokens),
{naive_bayes_fit_sql("pl", term_counts_sql)},
{naive_bayes_apply_sql("pl", "texts", term_counts_sql)},
{binary_scores_sql("texts")}
SELECT row_number() OVER (ORDER BY round(abs(score), 9), _id) AS rank, _id, words, n_reviews, score FROM texts JOIN texts_bin USING (_id)"""

PHRASES_SQL = f"""WITH rc AS ({LATEST_COPIES_SQL}),
t AS (SELECT {tokens_duckdb_sql()} AS tokens FROM rc),
p AS (SELECT unnest(list_zip(tokens[:-2], tokens[2:])) AS pair FROM t WHERE len(tokens) > 1),
c AS (SELECT pair[1] AS left_token, pair[2] AS right_token, count(*) AS n FROM p GROUP BY ALL),
s AS (SELECT *, sum(n) OVER (PARTITION BY left_token)::BIGINT AS n_left, sum(n) OVER (PARTITION BY right_token)::BIGINT AS n_right, sum(n) OVER () AS total FROM c)
SELECT left_token, right_token, n, n_left, n_right, ln((n * total)::DOUBLE / (n_left::HUGEINT * n_right)) / ln(total::DOUBLE / n) AS strength
FROM s WHERE n >= 5 AND n * total > n_left::HUGEINT * n_right"""


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good/bad labels and star ratings merged into one training set without repeats or holdout
    texts; texts whose labels contradict each other are written to a table of their own."""
    base = run_dir(spark, "build_training_set")
    collections = (read_named(spark, data_dir, name) for name in ("polar_reviews", "rated_reviews", "holdout_reviews"))
    return C.build_training_set(spark, *collections, f"{base}/training", f"{base}/disputed")


def queue_reviews_to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending reviews without a label, those first of which the good/bad model is least sure."""
    polar, pending = (read_named(spark, data_dir, name) for name in ("polar_reviews", "pending_reviews"))
    return C.queue_reviews_to_label(full_model(spark, data_dir), polar, pending)


def find_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring words of the crawled reviews that belong together: candidates for the
    dictionary of the word segmenter, which has cut them apart."""
    reviews = latest_copies(distinct_documents(read_named(spark, data_dir, "review_corpus"), *PAYLOAD[1:]))
    return neighbouring_tokens(reviews.select(tokens("words").alias("tokens")))
