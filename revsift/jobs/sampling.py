"""Splits, class counts and undersampling of the labelled collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.operators import sampling as S
from revsift.operators.documents import labelled_documents
from revsift.functions.labels import label_sql
from revsift.functions.text import tokens, tokens_duckdb_sql
from revsift.sources.collections import read_named


def _labelled_cte(name: str, alias: str) -> str:
    return f"{alias} AS (SELECT * FROM (SELECT DISTINCT _id, {label_sql()} AS label FROM {name}) WHERE label IS NOT NULL)"


def _unit_sql(seed: str) -> str:
    return f"('0x' || substr(md5('{seed}:' || _id), 1, 8))::UBIGINT"


# Reference SQL (DuckDB dialect) for the reports below, over views named after the collections.
SIDES_SQL = (
    f"WITH {_labelled_cte('polar_reviews', 'pl')} SELECT _id, label, "
    f"CASE WHEN {_unit_sql('42')} % 10000 < 7000 THEN 'train' ELSE 'test' END AS side FROM pl"
)

SIDE_CLASS_COUNTS_SQL = f"SELECT side, label, count(*) AS n FROM ({SIDES_SQL}) GROUP BY side, label"

LEAKAGE_SQL = f"""WITH s AS (SELECT *, {tokens_duckdb_sql()} AS tokens FROM (
  SELECT DISTINCT _id, words, {label_sql()} AS label FROM polar_reviews)),
sides AS (SELECT tokens, label, CASE WHEN {_unit_sql('42')} % 10000 < 7000 THEN 'train' ELSE 'test' END AS side
  FROM s WHERE label IS NOT NULL),
seen AS (SELECT DISTINCT tokens FROM sides WHERE side = 'train' AND len(tokens) > 0)
SELECT label, count(*) AS n_test, count(seen.tokens) AS n_leaked, count(seen.tokens) / count(*) AS leaked_share
FROM sides LEFT JOIN seen USING (tokens) WHERE side = 'test' GROUP BY label"""

FIVE_STAR_SQL = f"WITH {_labelled_cte('rated_reviews', 'rl')} SELECT _id, label, label = 5 AS five_star FROM rl"

RATING_COUNTS_SQL = f"WITH {_labelled_cte('rated_reviews', 'rl')} SELECT label, count(*) AS n FROM rl GROUP BY label"

CAPPED_FIVES_SQL = f"""WITH {_labelled_cte('rated_reviews', 'rl')}
SELECT _id, label FROM (SELECT _id, label, row_number() OVER (ORDER BY md5('cap:' || _id), _id) AS r FROM rl WHERE label = 5)
WHERE r <= (SELECT count(*) FROM rl WHERE label = 1)"""

BALANCED_RATINGS_SQL = f"""WITH {_labelled_cte('rated_reviews', 'rl')},
pq AS (SELECT sum(CASE WHEN label = 5 THEN 1 ELSE 0 END) AS p, sum(CASE WHEN label = 5 THEN 0 ELSE 1 END) AS q FROM rl)
SELECT _id, label FROM rl WHERE label <> 5
UNION ALL
SELECT _id, label FROM (SELECT _id, label, row_number() OVER (ORDER BY md5('cap:' || _id), _id) AS r FROM rl WHERE label = 5)
WHERE r <= (SELECT least(p, q) FROM pq)"""

SAMPLED_RATINGS_SQL = f"""WITH {_labelled_cte('rated_reviews', 'rl')},
pq AS (SELECT sum(CASE WHEN label = 5 THEN 1 ELSE 0 END) AS p, sum(CASE WHEN label = 5 THEN 0 ELSE 1 END) AS q FROM rl)
SELECT _id, label FROM rl WHERE label <> 5 OR (SELECT p <= q FROM pq)
  OR {_unit_sql('sample')} < (SELECT floor(q::DOUBLE / p * 4294967296) FROM pq)"""


def _labelled(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return labelled_documents(read_named(spark, data_dir, name)).select("_id", "label")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side of every labelled good/bad document (0.7/0.3, seed 42)."""
    return S.train_test_split(_labelled(spark, data_dir, "polar_reviews")).select("_id", "label", "side")


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per side and label."""
    split = train_test_split(spark, data_dir)
    return split.groupBy("side", "label").agg(F.count(F.lit(1)).alias("n"))


def filter_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled star-rated document, flagged when it is a five-star review."""
    return S.filter_by_label(_labelled(spark, data_dir, "rated_reviews"), 5.0).select("_id", "label", "five_star")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled star-rated documents per rating, as needed to size an undersample."""
    return S.class_counts(_labelled(spark, data_dir, "rated_reviews"))


def cap_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many five-star documents as there are one-star documents (or all fives)."""
    docs = _labelled(spark, data_dir, "rated_reviews")
    n = docs.where(F.col("label") == 1.0).count()
    return S.cap_class(docs, 5.0, n).select("_id", "label")


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star-rated documents with five-star reviews undersampled, by hashed id, to the number
    of all other labelled documents."""
    return S.balance_classes(_labelled(spark, data_dir, "rated_reviews"), 5.0).select("_id", "label")


def sample_balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star-rated documents with each five-star review kept at the rate that balances the
    classes in expectation, decided by its hashed id (no exact counting or ordering)."""
    return S.sample_balance_classes(_labelled(spark, data_dir, "rated_reviews"), 5.0).select("_id", "label")


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-side good/bad documents whose exact token sequence also occurs in training."""
    docs = labelled_documents(read_named(spark, data_dir, "polar_reviews"), "words")
    split = S.train_test_split(docs.select("_id", "label", tokens("words").alias("tokens")))
    return S.split_leakage(split)


def group_aware_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good/bad documents split by linked groups: every re-crawl of a review and every
    document with the same token sequence lands on one side (0.7/0.3 of groups, seed 42)."""
    docs = labelled_documents(read_named(spark, data_dir, "polar_reviews"), "comment_id", "words")
    split = S.group_aware_split(docs.select("_id", "comment_id", "label", tokens("words").alias("tokens")))
    return split.select("_id", "label", "group", "side")
