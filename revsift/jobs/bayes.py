"""Naive Bayes on all labelled good/bad documents, applied to the holdout collection, and
the evaluation reports built on those scores."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.functions.labels import label_sql
from revsift.functions.text import tokens
from revsift.operators import metrics as MT
from revsift.jobs.features import POLAR_LABELLED_CTE, term_counts_sql
from revsift.operators.bayes import (
    binary_scores_sql,
    class_terms,
    naive_bayes_apply_sql,
    naive_bayes_fit_sql,
    naive_bayes_parameters,
)
from revsift.operators.documents import labelled_documents, preview
from revsift.operators.documents import select_predictions as prediction_columns
from revsift.plans import models as M
from revsift.plans.training import binary_columns, scored
from revsift.sources.collections import read_named
from revsift.sources.tables import load_model, save_model
from revsift.workspace import run_dir


# Reference SQL (DuckDB dialect) for the reports below, over views named after the collections.
HOLDOUT_CTE = f"""{POLAR_LABELLED_CTE},
hd AS (SELECT DISTINCT _id, words, {label_sql()} AS label FROM holdout_reviews),
{naive_bayes_fit_sql("pl", term_counts_sql)},
{naive_bayes_apply_sql("pl", "hd", term_counts_sql)},
{binary_scores_sql("hd")},
scores AS (SELECT * FROM hd JOIN hd_bin USING (_id))"""

NAIVE_BAYES_PARAMETERS_SQL = f"""WITH {POLAR_LABELLED_CTE}, {naive_bayes_fit_sql("pl", term_counts_sql)}
SELECT c.label, b.bucket::INTEGER AS bucket, p.prior, ln((coalesce(s.s, 0) + 1.0) / (t.st + 10000.0)) AS theta
FROM pl_cls c CROSS JOIN range(10000) b(bucket) JOIN pl_prior p ON p.label = c.label JOIN pl_tot t ON t.label = c.label
LEFT JOIN pl_s s ON s.label = c.label AND s.bucket = b.bucket"""

HOLDOUT_SCORES_SQL = f"WITH {HOLDOUT_CTE} SELECT _id, label, raw_0, raw_1, score, p_1, prediction FROM scores"

HOLDOUT_PREDICTIONS_SQL = f"WITH {HOLDOUT_CTE} SELECT _id, words, prediction FROM scores"

HOLDOUT_PREVIEW_SQL = f"WITH {HOLDOUT_CTE} SELECT _id, words, label, prediction FROM scores ORDER BY _id LIMIT 20"

ROUNDTRIP_SQL = f"WITH {HOLDOUT_CTE} SELECT _id, score, prediction, score, prediction FROM scores"

CONFUSION_SQL = f"WITH {HOLDOUT_CTE} SELECT label, prediction, count(*) AS n FROM scores WHERE label IS NOT NULL GROUP BY ALL"

ACCURACY_SQL = f"""WITH {HOLDOUT_CTE}
SELECT n, correct, CASE WHEN n > 0 THEN correct / n END AS accuracy, CASE WHEN n > 0 THEN 1 - correct / n END AS test_error
FROM (SELECT count(*) AS n, coalesce(sum(CASE WHEN label = prediction THEN 1 ELSE 0 END), 0)::BIGINT AS correct
      FROM scores WHERE label IS NOT NULL)"""

CLASS_REPORT_CTE = f"""{HOLDOUT_CTE},
lab AS (SELECT label, prediction FROM scores WHERE label IS NOT NULL),
per AS (SELECT cls AS label, sum(t)::BIGINT AS support, sum(p)::BIGINT AS predicted, sum(c)::BIGINT AS correct FROM (
  SELECT label AS cls, 1 AS t, 0 AS p, CASE WHEN label = prediction THEN 1 ELSE 0 END AS c FROM lab
  UNION ALL SELECT prediction, 0, 1, 0 FROM lab) GROUP BY cls)"""

CLASS_REPORT_SQL = f"""WITH {CLASS_REPORT_CTE}
SELECT label, support, predicted, correct, CASE WHEN predicted > 0 THEN correct / predicted END AS precision,
  CASE WHEN support > 0 THEN correct / support END AS recall FROM per"""

WEIGHTED_PRECISION_SQL = f"""WITH {CLASS_REPORT_CTE}
SELECT sum(CASE WHEN predicted > 0 THEN support * correct / predicted ELSE 0 END) / sum(support) AS weighted_precision FROM per"""

SCORE_GROUPS_CTE = f"""{HOLDOUT_CTE},
grp AS (SELECT score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg
  FROM scores WHERE label IN (0, 1) GROUP BY score)"""

ROC_AUC_SQL = f"""WITH {SCORE_GROUPS_CTE},
cum AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM grp)
SELECT coalesce(sum(pos), 0)::BIGINT AS n_pos, coalesce(sum(neg), 0)::BIGINT AS n_neg,
  CASE WHEN sum(pos) * sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM cum"""

ROC_CURVE_SQL = f"""WITH {SCORE_GROUPS_CTE},
tot AS (SELECT sum(pos) AS p, sum(neg) AS n FROM grp),
cum AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp FROM grp)
SELECT score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
  CASE WHEN (SELECT p FROM tot) > 0 THEN tp / (SELECT p FROM tot) END AS tpr,
  CASE WHEN (SELECT n FROM tot) > 0 THEN fp / (SELECT n FROM tot) END AS fpr FROM cum"""

CLASS_TERMS_SQL = f"""WITH {POLAR_LABELLED_CTE}, {naive_bayes_fit_sql("pl", term_counts_sql)},
th AS (SELECT c.label, b.bucket, ln((coalesce(s.s, 0) + 1.0) / (t.st + 10000.0)) AS theta
  FROM pl_cls c CROSS JOIN range(10000) b(bucket) JOIN pl_tot t ON t.label = c.label
  LEFT JOIN pl_s s ON s.label = c.label AND s.bucket = b.bucket),
wide AS (SELECT bucket, max(theta) FILTER (WHERE label = 0) AS t0, max(theta) FILTER (WHERE label = 1) AS t1 FROM th GROUP BY bucket),
lifts AS (SELECT 0.0 AS label, token, bucket, t0 - t1 AS lift FROM pl_vocab_bucket JOIN wide USING (bucket)
  UNION ALL SELECT 1.0, token, bucket, t1 - t0 FROM pl_vocab_bucket JOIN wide USING (bucket))
SELECT label, rank, token, bucket, lift FROM (
  SELECT *, (row_number() OVER (PARTITION BY label ORDER BY lift DESC, token))::INTEGER AS rank FROM lifts) WHERE rank <= 20"""


def polar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_documents(read_named(spark, data_dir, "polar_reviews"), "words").select("_id", "words", "label")


def full_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Naive Bayes (smoothing 1, width 10,000) fitted on every labelled good/bad document."""
    return M.fit_model(polar_documents(spark, data_dir), M.naive_bayes(1.0))


def holdout_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = labelled_documents(read_named(spark, data_dir, "holdout_reviews"), "words", keep_unlabelled=True)
    return docs.select("_id", "words", "label")


def holdout_scores(spark: SparkSession, data_dir: str, model: PipelineModel | None = None) -> DataFrame:
    """Every holdout document with raw_0, raw_1, score, p_1 and prediction."""
    model = model or full_model(spark, data_dir)
    return binary_columns(scored(model, holdout_documents(spark, data_dir)))


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior and log term probability per class and bucket of Naive Bayes fitted on every
    labelled good/bad document."""
    return naive_bayes_parameters(spark, full_model(spark, data_dir))


def predict_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holdout document scored by that model: per-class raw scores, log-odds score,
    probability of the good class and predicted label."""
    return holdout_scores(spark, data_dir).select("_id", "label", "raw_0", "raw_1", "score", "p_1", "prediction")


def select_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored holdout document's id, stored words and predicted label."""
    return prediction_columns(holdout_scores(spark, data_dir))


def preview_predictions(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` holdout documents in id order, scored; no other document is."""
    first = preview(holdout_documents(spark, data_dir), n)
    return scored(full_model(spark, data_dir), first).select("_id", "words", "label", "prediction").orderBy("_id")


def save_load_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the model in memory and of the same model saved and loaded back."""
    model = full_model(spark, data_dir)
    folder = save_model(model, f"{run_dir(spark, 'model_roundtrip')}/naive_bayes")
    loaded = load_model(folder)
    before = binary_columns(scored(model, holdout_documents(spark, data_dir))).select(
        "_id", "words", "label", F.col("score").alias("score_before"), F.col("prediction").alias("prediction_before")
    )
    after = binary_columns(scored(loaded, before))
    return after.select(
        "_id",
        "score_before",
        "prediction_before",
        F.col("score").alias("score_after"),
        F.col("prediction").alias("prediction_after"),
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout documents per (true label, predicted label)."""
    return MT.confusion_counts(holdout_scores(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled holdout documents predicted correctly, and its complement."""
    return MT.accuracy(holdout_scores(spark, data_dir))


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision of the holdout predictions, weighted by each class's share of
    true labels."""
    return MT.weighted_precision(holdout_scores(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class support, predictions, correct predictions, precision and recall on the holdout."""
    return MT.class_report(holdout_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the holdout log-odds scores (ties count half)."""
    return MT.roc_auc(holdout_scores(spark, data_dir))


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve from holdout scores grouped into at most 1,000 ordered bins."""
    return MT.roc_auc_binned(holdout_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ROC point per distinct holdout score threshold: true and false positives and rates."""
    return MT.roc_curve(holdout_scores(spark, data_dir))


def naive_bayes_class_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The tokens whose buckets most favour each class of the full model."""
    docs = polar_documents(spark, data_dir)
    model = M.fit_model(docs, M.naive_bayes(1.0))
    candidates = docs.select(F.explode(tokens("words")).alias("token"))
    return class_terms(spark, model, candidates, k)
