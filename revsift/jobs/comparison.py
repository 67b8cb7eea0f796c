"""Comparing models on the holdout collection, and what sets bad reviews apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.functions.text import tokens, tokens_duckdb_sql
from revsift.jobs.bayes import full_model, holdout_scores
from revsift.jobs.collections import LATEST_COPIES_SQL
from revsift.jobs.features import POLAR_LABELLED_CTE, term_counts_sql
from revsift.operators import metrics as MT
from revsift.operators.bayes import binary_scores_sql, naive_bayes_apply_sql, naive_bayes_fit_sql
from revsift.operators.contrasts import contrasting_terms
from revsift.operators.documents import distinct_documents
from revsift.operators.intervals import metric_intervals as intervals
from revsift.plans import comparison as C
from revsift.plans.crawls import PAYLOAD, latest_copies
from revsift.plans.training import kept, scored
from revsift.sources.collections import read_named
from revsift.workspace import run_dir

# Reference SQL (DuckDB dialect), over views named after the collections.
COMPLAINT_TERMS_SQL = f"""WITH {POLAR_LABELLED_CTE},
rc AS ({LATEST_COPIES_SQL}),
{naive_bayes_fit_sql("pl", term_counts_sql)},
{naive_bayes_apply_sql("pl", "rc", term_counts_sql)},
{binary_scores_sql("rc")},
docs AS (SELECT _id, sku_id, prediction = 0 AS bad, {tokens_duckdb_sql()} AS tokens FROM rc JOIN rc_bin USING (_id)),
sizes AS (SELECT sku_id, count(*) FILTER (WHERE bad) AS n_bad, count(*) FILTER (WHERE NOT bad) AS n_good FROM docs GROUP BY sku_id),
terms AS (SELECT DISTINCT _id, sku_id, bad, unnest(tokens) AS token FROM docs),
counts AS (SELECT sku_id, token, count(*) FILTER (WHERE bad) AS bad_docs, count(*) FILTER (WHERE NOT bad) AS good_docs FROM terms GROUP BY ALL),
leads AS (SELECT *, bad_docs * greatest(n_good, 1) - good_docs * n_bad AS lead FROM counts JOIN sizes USING (sku_id) WHERE n_bad > 0)
SELECT sku_id, rank, token, n_bad, n_good, bad_docs, good_docs, bad_docs / n_bad - good_docs / greatest(n_good, 1) AS excess
FROM (SELECT *, (row_number() OVER (PARTITION BY sku_id ORDER BY lead DESC, encode(token)))::INTEGER AS rank FROM leads WHERE lead > 0) WHERE rank <= 10"""


def promote_best_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes, linear SVM and decision tree, trained on the same good/bad reviews and compared
    on the holdout collection; the best one takes the place of the model used for scoring."""
    base = run_dir(spark, "promote_best_classifier")
    train, holdout = (read_named(spark, data_dir, name) for name in ("polar_reviews", "holdout_reviews"))
    return C.promote_best_classifier(spark, train, holdout, f"{base}/promoted", f"{base}/metrics")


def compare_feature_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout metrics of good/bad Naive Bayes with 10,000 and with 100,000 hash buckets."""
    return C.compare_feature_widths(spark, *(read_named(spark, data_dir, name) for name in ("polar_reviews", "holdout_reviews")))


def complaint_terms_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the words that set the crawled reviews predicted bad apart from its others."""
    reviews = latest_copies(distinct_documents(read_named(spark, data_dir, "review_corpus"), *PAYLOAD[1:]))
    found = scored(full_model(spark, data_dir), reviews.select("_id", "sku_id", "words"))
    docs = found.select("sku_id", (F.col("prediction") == 0).alias("bad"), tokens("words").alias("tokens"))
    with kept(docs) as docs:
        best = contrasting_terms(docs, "sku_id", "bad")
        return best.checkpoint(eager=True)


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, weighted precision and area under the ROC curve of good/bad Naive Bayes on the
    holdout collection, with 95% intervals."""
    base = run_dir(spark, "metric_intervals")
    holdout_scores(spark, data_dir).select("_id", "label", "score", "prediction").write.parquet(f"{base}/scores")
    found = spark.read.parquet(f"{base}/scores")
    values = [(MT.accuracy, "accuracy"), (MT.weighted_precision, "weighted_precision"), (MT.roc_auc, "auc")]
    rows = [(name, found.where("label is not null").count(), metric(found).first()[name]) for metric, name in values]
    exact = spark.createDataFrame(rows, "metric string, n_docs long, value double")
    return exact.join(intervals(found), "metric", "left").select("metric", "n_docs", "value", "lower", "upper")
