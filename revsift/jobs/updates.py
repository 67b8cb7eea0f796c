"""Naive Bayes kept up to date, cross-validated and replayed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revsift.functions.labels import label_sql
from revsift.jobs.bayes import polar_documents
from revsift.jobs.features import POLAR_LABELLED_CTE, term_counts_sql
from revsift.operators.bayes import binary_scores_sql, naive_bayes_apply_sql, naive_bayes_fit_sql
from revsift.operators.documents import labelled_documents
from revsift.plans import incremental as I
from revsift.sources.collections import read_named
from revsift.workspace import run_dir

# Reference SQL (DuckDB dialect) for the jobs below, over views named after the collections.
UPDATED_PARAMETERS_SQL = f"""WITH {POLAR_LABELLED_CTE},
news AS (SELECT * FROM (SELECT DISTINCT _id, words, {label_sql()} AS label FROM pending_reviews) WHERE label IS NOT NULL),
al AS (SELECT * FROM pl UNION ALL SELECT * FROM news WHERE _id NOT IN (SELECT _id FROM pl)),
{naive_bayes_fit_sql("al", term_counts_sql)}
SELECT c.label, b.bucket::INTEGER AS bucket, coalesce(i.idf, ln((SELECT m FROM al_m) + 1.0)) AS idf, p.prior,
  ln((coalesce(s.s, 0) + 1.0) / (t.st + 10000.0)) AS theta
FROM al_cls c CROSS JOIN range(10000) b(bucket) JOIN al_prior p ON p.label = c.label JOIN al_tot t ON t.label = c.label
LEFT JOIN al_s s ON s.label = c.label AND s.bucket = b.bucket LEFT JOIN al_idf i ON i.bucket = b.bucket"""

GOOD_BAD_CTE = f"gb AS (SELECT * FROM (SELECT DISTINCT _id, comment_id, crawled_at, words, {label_sql()} AS label FROM polar_reviews) WHERE label IN (0, 1))"


def _fold_sql(fold: int) -> str:
    train, test = f"tr{fold}", f"te{fold}"
    return f"""{train} AS (SELECT _id, words, label FROM folds WHERE fold <> {fold}), {test} AS (SELECT _id, words FROM folds WHERE fold = {fold}),
{naive_bayes_fit_sql(train, term_counts_sql)}, {naive_bayes_apply_sql(train, test, term_counts_sql)}, {binary_scores_sql(test)}"""


CROSS_VALIDATION_SQL = f"""WITH {GOOD_BAD_CTE},
folds AS (SELECT *, coalesce(((comment_id % 5) + 5) % 5, 0)::INTEGER AS fold FROM gb),
{", ".join(_fold_sql(fold) for fold in range(5))}
SELECT _id, label, fold, score, prediction FROM folds JOIN ({" UNION ALL ".join(f"SELECT * FROM te{fold}_bin" for fold in range(5))}) USING (_id)"""

QUARTERS_SQL = f"""WITH {GOOD_BAD_CTE},
dq AS (SELECT _id, words, label, date_trunc('quarter', timezone('UTC', crawled_at))::DATE AS q FROM gb),
{term_counts_sql("dq")},
qs AS (SELECT DISTINCT q FROM dq),
n AS (SELECT t.q, sum(CASE WHEN d.label = 0 THEN 1 ELSE 0 END) AS n0, sum(CASE WHEN d.label = 1 THEN 1 ELSE 0 END) AS n1
      FROM qs t JOIN dq d ON d.q < t.q GROUP BY t.q),
per AS (SELECT q, bucket, count(*) AS df, sum(CASE WHEN label = 0 THEN tf ELSE 0 END) AS t0, sum(CASE WHEN label = 1 THEN tf ELSE 0 END) AS t1
      FROM dq_tf JOIN dq USING (_id) GROUP BY q, bucket),
cum AS (SELECT n.q, bucket, ln((any_value(n0 + n1) + 1.0) / (sum(df) + 1.0)) AS idf, sum(t0) AS t0, sum(t1) AS t1 FROM n JOIN per ON per.q < n.q GROUP BY n.q, bucket),
tot AS (SELECT n.q, n0, n1, coalesce(sum(idf * t0), 0) + 10000.0 AS s0, coalesce(sum(idf * t1), 0) + 10000.0 AS s1 FROM n LEFT JOIN cum USING (q) GROUP BY n.q, n0, n1),
dots AS (SELECT _id, sum(tf * coalesce(idf, ln(n0 + n1 + 1.0)) * (ln((coalesce(idf * t1, 0) + 1) / s1) - ln((coalesce(idf * t0, 0) + 1) / s0))) AS dot
      FROM dq_tf JOIN dq USING (_id) JOIN tot USING (q) LEFT JOIN cum ON cum.q = dq.q AND cum.bucket = dq_tf.bucket GROUP BY _id),
sc AS (SELECT q, label, n0 + n1 AS n_train, CASE WHEN ln((n1 + 1.0) / (n0 + 1.0)) + coalesce(dot, 0) > 0 THEN 1.0 ELSE 0.0 END AS prediction
      FROM dq JOIN tot USING (q) LEFT JOIN dots USING (_id)),
cls AS (SELECT q, c, count(*) FILTER (WHERE label = c) AS t, count(*) FILTER (WHERE prediction = c) AS p,
      count(*) FILTER (WHERE label = c AND prediction = c) AS r FROM sc CROSS JOIN (VALUES (0.0), (1.0)) v(c) GROUP BY q, c)
SELECT q AS quarter, (SELECT any_value(n_train) FROM sc WHERE sc.q = cls.q)::BIGINT AS n_train, sum(t)::BIGINT AS n_test, sum(r) / sum(t) AS accuracy,
  sum(CASE WHEN p > 0 THEN t * r / p ELSE 0 END) / sum(t) AS weighted_precision, max(t) / sum(t) AS majority_share FROM cls GROUP BY q"""


def update_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters of the good/bad model after newly labelled reviews were folded into its stored
    state; the old reviews are not read again. Both models are saved for scoring in turn."""
    base = run_dir(spark, "update_naive_bayes")
    I.update_naive_bayes(spark, f"{base}/state", polar_documents(spark, data_dir), f"{base}/model")
    news = labelled_documents(read_named(spark, data_dir, "pending_reviews"), "words").select("_id", "words", "label")
    return I.update_naive_bayes(spark, f"{base}/state", news, f"{base}/model").parameters()


def cross_validate_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every good/bad review scored by a model that never saw it or a copy of it: a steadier test
    score, and a list to find mislabelled reviews in. Metrics are written for each fold."""
    base = run_dir(spark, "cross_validate_naive_bayes")
    return I.cross_validate_naive_bayes(spark, read_named(spark, data_dir, "polar_reviews"), f"{base}/predictions", f"{base}/metrics")


def backtest_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly retraining replayed: how well the model of everything crawled before a quarter
    classifies that quarter's reviews."""
    return I.backtest_naive_bayes(read_named(spark, data_dir, "polar_reviews"))
