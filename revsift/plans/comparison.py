"""Comparing classifiers, and feature widths, on a separate labelled collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.operators.documents import labelled_documents
from revsift.plans import models as M
from revsift.plans.training import BINARY_LABELS, binary_columns, evaluation, kept, scored
from revsift.sources.promotion import PromotedModel
from revsift.sources.tables import write_table

CLASSIFIERS = {"naive_bayes": M.naive_bayes, "linear_svm": M.linear_svm, "decision_tree": M.decision_tree}
COMPARISON = "classifier string, n_docs long, accuracy double, weighted_precision double, promoted boolean"


def good_bad_documents(collection: DataFrame) -> DataFrame:
    docs = labelled_documents(collection, "words").select("_id", "words", "label")
    return docs.where(F.col("label").isin(*BINARY_LABELS))


def promote_best_classifier(
    spark: SparkSession,
    collection: DataFrame,
    holdout: DataFrame,
    promoted_dir: str,
    metrics_dir: str,
    num_features: int = M.NUM_FEATURES,
) -> DataFrame:
    """Fit Naive Bayes, a linear SVM and a decision tree on the same hashed documents, compare
    them on ``holdout`` and promote the best at ``promoted_dir`` (see
    :class:`~revsift.sources.promotion.PromotedModel`).

    The highest accuracy wins, then the highest weighted precision, then the first name. The
    metrics of all three are written to ``metrics_dir`` and returned.
    """
    with kept(good_bad_documents(holdout)) as test:
        cache = M.FeatureCache(good_bad_documents(collection), BINARY_LABELS, num_features)
        try:
            models = {name: cache.fit(classifier()) for name, classifier in CLASSIFIERS.items()}
        finally:
            cache.release()
        metrics = {name: evaluation(scored(model, test), with_auc=False) for name, model in models.items()}
    order = lambda name: (-(metrics[name]["accuracy"] or 0), -(metrics[name]["weighted_precision"] or 0), name)
    best = min(models, key=order)
    PromotedModel(spark, promoted_dir).promote(models[best])
    rows = [(name, m["n"], m["accuracy"], m["weighted_precision"], name == best) for name, m in metrics.items()]
    write_table(spark.createDataFrame(rows, COMPARISON).coalesce(1), metrics_dir)
    return spark.read.parquet(metrics_dir)


def compare_feature_widths(
    spark: SparkSession, collection: DataFrame, holdout: DataFrame, widths: tuple[int, ...] = (10_000, 100_000)
) -> DataFrame:
    """Holdout metrics of good/bad Naive Bayes for each number of hash buckets: ``num_features``,
    ``n_buckets`` (those that occur in the training documents), ``n_docs``, ``accuracy``,
    ``weighted_precision`` and ``auc``."""
    rows = []
    with kept(good_bad_documents(collection)) as train, kept(good_bad_documents(holdout)) as test:
        for width in widths:
            cache = M.FeatureCache(train, BINARY_LABELS, width)
            try:
                model, used = cache.fit(M.naive_bayes()), sum(n > 0 for n in cache.idf.docFreq)
            finally:
                cache.release()
            with kept(binary_columns(scored(model, test)).drop("words")) as found:
                m = evaluation(found)
            rows.append((width, used, m["n"], m["accuracy"], m["weighted_precision"], m["auc"]))
    schema = "num_features int, n_buckets long, n_docs long, accuracy double, weighted_precision double, auc double"
    return spark.createDataFrame(rows, schema)
