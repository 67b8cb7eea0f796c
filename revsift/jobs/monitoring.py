"""What the good/bad model says about products, and how far its probabilities can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revsift.jobs.bayes import full_model, holdout_documents
from revsift.jobs.collections import LATEST_COPIES_SQL
from revsift.jobs.features import POLAR_LABELLED_CTE, term_counts_sql
from revsift.operators.bayes import binary_scores_sql, naive_bayes_apply_sql, naive_bayes_fit_sql
from revsift.operators.documents import distinct_documents, labelled_documents
from revsift.plans import trends
from revsift.plans.calibration import CalibratedClassifier, calibration_error
from revsift.plans.crawls import PAYLOAD, latest_copies
from revsift.plans.training import scored, settle
from revsift.sources.collections import read_named
from revsift.sources.tables import write_table
from revsift.workspace import run_dir

# Reference SQL (DuckDB dialect), over views named after the collections.
RISING_COMPLAINTS_SQL = f"""WITH {POLAR_LABELLED_CTE},
rc AS (SELECT * FROM ({LATEST_COPIES_SQL}) WHERE created_at IS NOT NULL),
{naive_bayes_fit_sql("pl", term_counts_sql)},
{naive_bayes_apply_sql("pl", "rc", term_counts_sql)},
{binary_scores_sql("rc")},
months AS (SELECT sku_id, date_trunc('month', timezone('UTC', created_at))::DATE AS month, count(*) AS n_docs, count(*) FILTER (WHERE prediction = 0) AS n_bad
  FROM rc JOIN rc_bin USING (_id) GROUP BY ALL),
runs AS (SELECT *, (sum(n_docs) OVER w)::BIGINT AS earlier_docs, (sum(n_bad) OVER w)::BIGINT AS earlier_bad FROM months
  WINDOW w AS (PARTITION BY sku_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
sizes AS (SELECT *, n_docs + earlier_docs AS total, n_bad + earlier_bad AS bad FROM runs WHERE earlier_docs IS NOT NULL),
terms AS (SELECT *, unnest(range(greatest(n_bad, n_docs + bad - total), least(n_docs, bad) + 1)) AS k FROM sizes)
SELECT sku_id, month, n_docs, n_bad, earlier_docs, earlier_bad, sum(exp(
  lgamma(bad + 1) - lgamma(k + 1) - lgamma(bad - k + 1) + lgamma(total - bad + 1) - lgamma(n_docs - k + 1) - lgamma(total - bad - n_docs + k + 1)
  - lgamma(total + 1) + lgamma(n_docs + 1) + lgamma(total - n_docs + 1))) AS p_value
FROM terms GROUP BY ALL"""


def rising_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and month, whether bad reviews have become more frequent than chance explains."""
    reviews = latest_copies(distinct_documents(read_named(spark, data_dir, "review_corpus"), *PAYLOAD[1:]))
    return trends.rising_complaints(scored(full_model(spark, data_dir), reviews.select("sku_id", "created_at", "words")))


def calibrate_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending reviews with a probability of being good that matches how often holdout reviews
    with such scores are good. The model is saved with its calibration, and the squared error
    before and after is written for the pending reviews that have a label."""
    base = run_dir(spark, "calibrate_naive_bayes")
    CalibratedClassifier.fit(full_model(spark, data_dir), holdout_documents(spark, data_dir)).save(f"{base}/model")
    pending = labelled_documents(read_named(spark, data_dir, "pending_reviews"), "words", keep_unlabelled=True)
    found = CalibratedClassifier.load(f"{base}/model").score(pending.select("_id", "words", "label"))
    found = settle(spark, found.drop("words"), f"{base}/scores")
    write_table(calibration_error(found).coalesce(1), f"{base}/error")
    return found.select("_id", "score", "p_good")
