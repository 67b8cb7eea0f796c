"""Training jobs: split, featurize, fit, evaluate, save."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassificationModel, LinearSVCModel
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.functions.labels import label_sql
from revsift.jobs.features import POLAR_LABELLED_CTE, term_counts_sql
from revsift.operators.bayes import argmax_scores_sql, binary_scores_sql, naive_bayes_apply_sql, naive_bayes_fit_sql
from revsift.operators.metrics import confusion_counts
from revsift.operators.trees import leaf_report, tree_nodes
from revsift.plans import models as M
from revsift.plans import training as T
from revsift.sources.collections import collection_path
from revsift.sources.tables import load_model
from revsift.workspace import run_dir


SIDE_SQL = "CASE WHEN ('0x' || substr(md5('42:' || _id), 1, 8))::UBIGINT % 10000 < 7000 THEN 'train' ELSE 'test' END"

# Reference SQL (DuckDB dialect) for the jobs below, over views named after the collections.
GOOD_BAD_TRAINING_CTE = f"""{POLAR_LABELLED_CTE},
sides AS (SELECT *, {SIDE_SQL} AS side FROM pl),
tr AS (SELECT _id, words, label FROM sides WHERE side = 'train'),
{naive_bayes_fit_sql("tr", term_counts_sql)},
{naive_bayes_apply_sql("tr", "pl", term_counts_sql)},
{binary_scores_sql("pl")},
scored AS (SELECT * FROM sides JOIN pl_bin USING (_id))"""

GOOD_BAD_TRAINING_SQL = f"WITH {GOOD_BAD_TRAINING_CTE} SELECT _id, label, side, raw_0, raw_1, score, prediction FROM scored"

TEST_SIDE_CONFUSION_SQL = f"WITH {GOOD_BAD_TRAINING_CTE} SELECT label, prediction, count(*) AS n FROM scored WHERE side = 'test' GROUP BY ALL"

RATED_LABELLED_WORDS_CTE = f"rl AS (SELECT * FROM (SELECT DISTINCT _id, words, {label_sql()} AS label FROM rated_reviews) WHERE label IS NOT NULL)"

RATING_TRAINING_SQL = f"""WITH {RATED_LABELLED_WORDS_CTE},
sides AS (SELECT *, {SIDE_SQL} AS side FROM rl),
tr AS (SELECT _id, words, label FROM sides WHERE side = 'train'),
{naive_bayes_fit_sql("tr", term_counts_sql)},
{naive_bayes_apply_sql("tr", "rl", term_counts_sql)},
{argmax_scores_sql("rl")}
SELECT _id, label, side, prediction, margin FROM sides JOIN rl_top USING (_id)"""

BALANCED_RATING_TRAINING_SQL = f"""WITH {RATED_LABELLED_WORDS_CTE},
split AS (SELECT *, {SIDE_SQL} AS split FROM rl),
pq AS (SELECT sum(CASE WHEN label = 5 THEN 1 ELSE 0 END) AS p, sum(CASE WHEN label = 5 THEN 0 ELSE 1 END) AS q FROM split WHERE split = 'train'),
fives AS (SELECT _id, row_number() OVER (ORDER BY md5('cap:' || _id), _id) AS r FROM split WHERE split = 'train' AND label = 5),
sides AS (SELECT s._id, s.words, s.label, CASE WHEN s.split = 'test' THEN 'test'
  WHEN f.r IS NOT NULL AND f.r > (SELECT least(p, q) FROM pq) THEN 'dropped' ELSE 'train' END AS side
  FROM split s LEFT JOIN fives f USING (_id)),
tr AS (SELECT _id, words, label FROM sides WHERE side = 'train'),
{naive_bayes_fit_sql("tr", term_counts_sql)},
{naive_bayes_apply_sql("tr", "rl", term_counts_sql)},
{argmax_scores_sql("rl")}
SELECT _id, label, side, prediction, margin FROM sides JOIN rl_top USING (_id)"""


RATING_CONFUSION_SQL = (
    f"SELECT label, prediction, count(*) AS n FROM ({RATING_TRAINING_SQL}) WHERE side = 'test' GROUP BY label, prediction"
)


def _paths(spark: SparkSession, job: str) -> tuple[str, str, str]:
    base = run_dir(spark, job)
    return f"{base}/model", f"{base}/metrics", f"{base}/predictions"


def train_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good/bad Naive Bayes: every labelled document with its side and scores."""
    model_dir, metrics_dir, predictions = _paths(spark, "train_naive_bayes")
    out = T.train_naive_bayes(
        spark, collection_path(data_dir, "polar_reviews"), model_dir, metrics_dir, predictions_dir=predictions
    )
    return T.binary_columns(out).select("_id", "label", "side", "raw_0", "raw_1", "score", "prediction")


def _rated(spark: SparkSession, data_dir: str, job: str, balance: bool, select_k: int | None) -> DataFrame:
    model_dir, metrics_dir, predictions = _paths(spark, job)
    out = T.train_naive_bayes(
        spark,
        collection_path(data_dir, "rated_reviews"),
        model_dir,
        metrics_dir,
        balance=balance,
        select_k=select_k,
        predictions_dir=predictions,
    )
    return out.select("_id", "label", "side", "prediction", M.top_margin(F.col("raw")).alias("margin"))


def train_naive_bayes_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-class Naive Bayes on star ratings."""
    return _rated(spark, data_dir, "train_naive_bayes_rated", False, None)


def rating_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-side documents per (true star rating, predicted rating) of five-class Naive Bayes."""
    out = _rated(spark, data_dir, "rating_confusion_counts", False, None)
    return confusion_counts(out.where(F.col("side") == "test"))


def naive_bayes_smoothing_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good/bad Naive Bayes test metrics for several smoothing values on one split."""
    return T.sweep_naive_bayes_smoothing(spark, collection_path(data_dir, "polar_reviews"))


def train_naive_bayes_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-class Naive Bayes after undersampling training five-star reviews."""
    return _rated(spark, data_dir, "train_naive_bayes_balanced", True, None)


def train_naive_bayes_selected_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-class Naive Bayes on balanced training rows and the two best chi-square slots."""
    return _rated(spark, data_dir, "train_naive_bayes_selected_balanced", True, 2)


def train_naive_bayes_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good/bad Naive Bayes on the two best chi-square slots of the training side."""
    model_dir, metrics_dir, predictions = _paths(spark, "train_naive_bayes_selected")
    out = T.train_naive_bayes(
        spark, collection_path(data_dir, "polar_reviews"), model_dir, metrics_dir, select_k=2, predictions_dir=predictions
    )
    return T.binary_columns(out).select("_id", "label", "side", "prediction", "score")


def review_entry_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-side documents per (label, prediction) of good/bad Naive Bayes."""
    model_dir, metrics_dir, predictions = _paths(spark, "review_entry_slice")
    out = T.train_naive_bayes(
        spark, collection_path(data_dir, "polar_reviews"), model_dir, metrics_dir, predictions_dir=predictions
    )
    return confusion_counts(out.where(F.col("side") == "test"))


def compare_naive_bayes_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy and weighted precision of star-rating Naive Bayes with and without
    balancing and two-slot selection, all on one split; each model in its own folder."""
    base = run_dir(spark, "compare_naive_bayes_variants")
    collection = collection_path(data_dir, "rated_reviews")
    docs = T.labelled_split(spark, collection).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        for balanced, select_k in ((False, None), (True, None), (False, 2), (True, 2)):
            name = f"balanced_{str(balanced).lower()}_select_{select_k or 'all'}"
            out = T.train_naive_bayes(
                spark, collection, f"{base}/{name}/model", None, balance=balanced, select_k=select_k, docs=docs
            )
            m = T.evaluation(out.where(F.col("side") == "test"), with_auc=False)
            rows.append((balanced, select_k, m["n"], m["accuracy"], m["weighted_precision"]))
    finally:
        docs.unpersist()
    return spark.createDataFrame(
        rows, "balanced boolean, select_k int, n_test bigint, accuracy double, weighted_precision double"
    )


def train_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good/bad linear SVM: split, featurize, fit on the training side, save the model, write
    test accuracy; every document with its side, margin and prediction."""
    model_dir, metrics_dir, predictions = _paths(spark, "train_linear_svm")
    out = T.train_linear_svm(
        spark, collection_path(data_dir, "polar_reviews"), model_dir, metrics_dir, predictions_dir=predictions
    )
    return out.select("_id", "label", "side", "margin", "prediction")


def sweep_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of the linear SVM for several (iterations, penalty) settings on one
    shared split and featurization."""
    return T.sweep_linear_svm(spark, collection_path(data_dir, "polar_reviews"))


def fit_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of a linear SVM fitted on the training side: one row per non-zero bucket
    weight, and the intercept as the row whose bucket is null."""
    model_dir = T.save_linear_svm(spark, collection_path(data_dir, "polar_reviews"), f"{run_dir(spark, 'fit_linear_svm')}/model")
    svm = M.stage_of(load_model(model_dir), LinearSVCModel)
    w = svm.coefficients.toArray()
    nz = np.flatnonzero(w)
    rows = [(int(i), float(w[i])) for i in nz] + [(None, float(svm.intercept))]
    return spark.createDataFrame(rows, "bucket int, weight double")


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good/bad two-bin Gini decision tree: split, featurize, fit, write test accuracy; every
    document with its side and prediction."""
    _, metrics_dir, predictions = _paths(spark, "train_decision_tree")
    _, out = T.train_decision_tree(
        spark, collection_path(data_dir, "polar_reviews"), metrics_dir, predictions_dir=predictions
    )
    return out.select("_id", "label", "side", "prediction")


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of a two-bin, depth-5 Gini tree fitted on the training side."""
    model = T.fit_decision_tree(spark, collection_path(data_dir, "polar_reviews"))
    tree = M.stage_of(model, DecisionTreeClassificationModel)
    return tree_nodes(spark, tree, f"{run_dir(spark, 'fit_decision_tree')}/tree", M.decoded_labels(model), M.stage_of(model, VectorSlicer).getIndices())


def tree_leaf_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per leaf of the two-bin tree: path, predicted class, and test rows and accuracy."""
    model = T.fit_decision_tree(spark, collection_path(data_dir, "polar_reviews"))
    tree = M.stage_of(model, DecisionTreeClassificationModel).setLeafCol("leaf")
    nodes = tree_nodes(spark, tree, f"{run_dir(spark, 'tree_leaf_report')}/tree", M.decoded_labels(model), M.stage_of(model, VectorSlicer).getIndices())
    docs = T.labelled_split(spark, collection_path(data_dir, "polar_reviews")).where(F.col("side") == "test")
    leaves = model.transform(docs).select("leaf", "label", F.col("predicted_label").alias("prediction"))
    return leaf_report(nodes, leaves, tree.getMaxDepth())


def train_indexed_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star-rating decision tree with indexed labels and categorical slots detected on the
    training side; predictions decoded back to the original ratings."""
    _, metrics_dir, predictions = _paths(spark, "train_indexed_tree")
    out = T.train_indexed_tree(
        spark, collection_path(data_dir, "rated_reviews"), metrics_dir, predictions_dir=predictions
    )
    return out.select("_id", "label", "side", "predicted_label")


def group_split_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good/bad Naive Bayes test metrics on the id-hash split and on the group-aware split,
    where no review or text occurs on both sides: the gap is the part of the test score
    that repeated texts account for. Each model is saved in its own folder."""
    base = run_dir(spark, "group_split_naive_bayes")
    collection = collection_path(data_dir, "polar_reviews")
    splits = {"id": T.labelled_split(spark, collection), "group": T.grouped_split(spark, collection)}
    reports = []
    for kind, sides in splits.items():
        with T.kept(sides) as sides:
            T.train_naive_bayes(spark, collection, f"{base}/{kind}/model", f"{base}/{kind}/metrics", docs=sides)
        reports.append(spark.read.schema(T.METRICS_SCHEMA).json(f"{base}/{kind}/metrics").select(F.lit(kind).alias("split"), "*"))
    return reports[0].unionByName(reports[1]).select(
        "split", F.col("n").alias("n_test"), "accuracy", "weighted_precision", "auc"
    )
