"""Jobs that apply saved models: holdout validation, batch scoring and product reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.functions.labels import label_sql
from revsift.jobs.features import POLAR_LABELLED_CTE, term_counts_sql
from revsift.jobs.training import SIDE_SQL
from revsift.operators.bayes import binary_scores_sql, naive_bayes_apply_sql, naive_bayes_fit_sql
from revsift.operators.documents import distinct_documents
from revsift.plans import scoring as P
from revsift.plans import training as T
from revsift.plans.crawls import latest_copies
from revsift.plans.models import with_batch_idf
from revsift.sources.collections import collection_path, read_named
from revsift.sources.tables import load_model
from revsift.workspace import run_dir


# Reference SQL (DuckDB dialect) for the jobs below, over views named after the collections.
TRAINING_SIDE_MODEL_CTE = f"""{POLAR_LABELLED_CTE},
tr AS (SELECT _id, words, label FROM pl WHERE {SIDE_SQL} = 'train'),
{naive_bayes_fit_sql("tr", term_counts_sql)}"""

HOLDOUT_VALIDATION_SQL = f"""WITH {TRAINING_SIDE_MODEL_CTE},
hd AS (SELECT * FROM (SELECT DISTINCT _id, words, {label_sql()} AS label FROM holdout_reviews) WHERE label IS NOT NULL),
{naive_bayes_apply_sql("tr", "hd", term_counts_sql)},
{binary_scores_sql("hd")}
SELECT _id, label, score, prediction FROM hd JOIN hd_bin USING (_id)"""

PENDING_CTE = f"""{TRAINING_SIDE_MODEL_CTE},
pd AS (SELECT DISTINCT _id, comment_id, sku_id, words, created_at, crawled_at FROM pending_reviews),
{naive_bayes_apply_sql("tr", "pd", term_counts_sql)},
{binary_scores_sql("pd")},
pscored AS (SELECT * FROM pd JOIN pd_bin USING (_id))"""

PENDING_SCORES_SQL = f"WITH {PENDING_CTE} SELECT _id, comment_id, prediction, p_1 FROM pscored"

BATCH_IDF_CTE = f"""{TRAINING_SIDE_MODEL_CTE},
pb AS (SELECT DISTINCT _id, words FROM pending_reviews),
{naive_bayes_apply_sql("tr", "pb", term_counts_sql, idf_docs="pb")},
{binary_scores_sql("pb")}"""

BATCH_IDF_SCORES_SQL = f"WITH {BATCH_IDF_CTE} SELECT _id, score, prediction FROM pb_bin"

IDF_SCOPE_SQL = f"""WITH {PENDING_CTE},
pb AS (SELECT DISTINCT _id, words FROM pending_reviews),
{naive_bayes_apply_sql("tr", "pb", term_counts_sql, idf_docs="pb")},
{binary_scores_sql("pb")}
SELECT count(*) AS n_docs, sum(CASE WHEN a.prediction <> b.prediction THEN 1 ELSE 0 END)::BIGINT AS n_changed,
  sum(CASE WHEN a.prediction <> b.prediction THEN 1 ELSE 0 END) / count(*) AS changed_share
FROM pd_bin a JOIN pb_bin b USING (_id)"""

PRODUCT_SENTIMENT_SQL = f"""WITH {PENDING_CTE},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (
  PARTITION BY coalesce('c:' || comment_id::VARCHAR, 'd:' || _id) ORDER BY crawled_at DESC, _id DESC) AS r FROM pscored) WHERE r = 1)
SELECT sku_id, count(*) AS n_docs, sum(CASE WHEN prediction = 1 THEN 1 ELSE 0 END)::BIGINT AS n_good,
  sum(CASE WHEN prediction = 1 THEN 1 ELSE 0 END) / count(*) AS good_share FROM latest GROUP BY sku_id"""

DAILY_SENTIMENT_SQL = f"""WITH {PENDING_CTE}
SELECT timezone('UTC', created_at)::DATE AS day, count(*) AS n_docs, sum(CASE WHEN prediction = 1 THEN 1 ELSE 0 END)::BIGINT AS n_good,
  sum(CASE WHEN prediction = 1 THEN 1 ELSE 0 END) / count(*) AS good_share FROM pscored WHERE created_at IS NOT NULL GROUP BY ALL"""


def trained_naive_bayes(spark: SparkSession, data_dir: str, base: str) -> str:
    """Save the good/bad Naive Bayes model that ``train_naive_bayes`` saves into
    ``base/model`` and return that folder."""
    return T.save_naive_bayes(spark, collection_path(data_dir, "polar_reviews"), f"{base}/model")


def trained_linear_svm(spark: SparkSession, data_dir: str, base: str) -> str:
    """Save the linear SVM that ``train_linear_svm`` saves into ``base/model``."""
    return T.save_linear_svm(spark, collection_path(data_dir, "polar_reviews"), f"{base}/model")


def validate_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved good/bad model, loaded and applied to the labelled holdout collection."""
    base = run_dir(spark, "validate_naive_bayes")
    model_dir = trained_naive_bayes(spark, data_dir, base)
    out = P.validate_model(spark, model_dir, collection_path(data_dir, "holdout_reviews"), f"{base}/holdout_scores")
    T.write_metrics(spark, T.evaluation(out), f"{base}/holdout_metrics")
    return out.select("_id", "label", "score", "prediction")


def validate_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved linear SVM, loaded and applied to the labelled holdout collection."""
    base = run_dir(spark, "validate_linear_svm")
    model_dir = trained_linear_svm(spark, data_dir, base)
    out = P.validate_model(spark, model_dir, collection_path(data_dir, "holdout_reviews"), f"{base}/holdout_scores")
    T.write_metrics(spark, T.evaluation(out, with_auc=False), f"{base}/holdout_metrics")
    return out.select("_id", "label", "margin", "prediction")


def score_pending_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending reviews scored by the saved good/bad Naive Bayes model, written to a table."""
    base = run_dir(spark, "score_pending_naive_bayes")
    model_dir = trained_naive_bayes(spark, data_dir, base)
    return P.score_pending(spark, model_dir, collection_path(data_dir, "pending_reviews"), f"{base}/predictions")


def score_pending_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending reviews scored by the saved linear SVM, written to a table."""
    base = run_dir(spark, "score_pending_linear_svm")
    model_dir = trained_linear_svm(spark, data_dir, base)
    return P.score_pending(spark, model_dir, collection_path(data_dir, "pending_reviews"), f"{base}/predictions")


def score_pending_batch_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending reviews scored with the saved classifier but an idf refitted on the batch."""
    base = run_dir(spark, "score_pending_batch_idf")
    model_dir = trained_naive_bayes(spark, data_dir, base)
    out = P.score_batch_idf(spark, model_dir, collection_path(data_dir, "pending_reviews"))
    return out.select("_id", "score", "prediction")


def idf_scope_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the batch-refitted idf changes a pending review's predicted class."""
    base = run_dir(spark, "idf_scope_disagreements")
    model = load_model(trained_naive_bayes(spark, data_dir, base))
    docs = P.pending_documents(spark, collection_path(data_dir, "pending_reviews")).select("_id", "words")
    batch_model = with_batch_idf(model, docs)
    first = T.scored(model, docs).select("_id", "words", F.col("prediction").alias("_a"))
    both = T.scored(batch_model, first).select("_id", "_a", F.col("prediction").alias("_b"))
    agg = both.agg(F.count(F.lit(1)).alias("n_docs"), F.sum((F.col("_a") != F.col("_b")).cast("long")).alias("n_changed"))
    return agg.select(
        F.col("n_docs").cast("long"),
        F.coalesce("n_changed", F.lit(0)).cast("long").alias("n_changed"),
        F.when(F.col("n_docs") > 0, F.col("n_changed") / F.col("n_docs")).alias("changed_share"),
    )


def sku_predicted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: pending reviews (latest copy of each) and the share predicted good."""
    base = run_dir(spark, "sku_predicted_sentiment")
    model = load_model(trained_naive_bayes(spark, data_dir, base))
    docs = distinct_documents(
        read_named(spark, data_dir, "pending_reviews"), "comment_id", "sku_id", "words", "created_at", "crawled_at"
    )
    latest = latest_copies(docs)
    preds = T.scored(model, latest.select("_id", "sku_id", "words"))
    agg = preds.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum((F.col("prediction") == 1.0).cast("long")).alias("n_good")
    )
    return agg.select("sku_id", "n_docs", "n_good", (F.col("n_good") / F.col("n_docs")).alias("good_share"))
