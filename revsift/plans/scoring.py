"""Applying saved models: validation on a labelled holdout and batch scoring.

A saved model is loaded once and applied as it is: its idf is the training idf, so a
document scores the same alone or in any batch. :func:`score_batch_idf` reproduces the
older behaviour of refitting the idf on each scoring batch, for comparison.
"""

from __future__ import annotations

from pyspark.ml.classification import LinearSVCModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.operators.documents import distinct_documents, labelled_documents
from revsift.plans import models as M
from revsift.plans.training import binary_columns, scored, settle, svm_columns
from revsift.sources.collections import read_collection
from revsift.sources.tables import load_model, write_table


def is_svm(model) -> bool:
    return any(isinstance(s, LinearSVCModel) for s in model.stages)


def model_columns(model, df: DataFrame) -> DataFrame:
    """Adds the per-model score columns: margin for an SVM, raw_0/raw_1/score/p_1 for a
    good/bad Naive Bayes model."""
    if is_svm(model):
        return svm_columns(df)
    if len(M.decoded_labels(model)) == 2:
        return binary_columns(df)
    return df


def validate_model(
    spark: SparkSession, model_dir: str, holdout: str | DataFrame, predictions_dir: str | None = None
) -> DataFrame:
    """Apply the saved model, unchanged, to the labelled documents of ``holdout``; with
    ``predictions_dir`` the scored rows are written there and read back."""
    model = load_model(model_dir)
    docs = labelled_documents(read_collection(spark, holdout), "words").select("_id", "words", "label")
    return settle(spark, model_columns(model, scored(model, docs)).drop("words"), predictions_dir)


def pending_documents(spark: SparkSession, collection: str | DataFrame) -> DataFrame:
    """Distinct documents to score; their stored label is ignored."""
    return distinct_documents(read_collection(spark, collection), "comment_id", "sku_id", "words", "created_at", "crawled_at")


def score_documents(model, docs: DataFrame) -> DataFrame:
    return model_columns(model, scored(model, docs))


def score_pending(
    spark: SparkSession, model_dir: str, collection: str | DataFrame, output_table: str
) -> DataFrame:
    """Score every distinct document of ``collection`` with the saved model and store the
    predictions in ``output_table``, replacing the previous run. Returns the stored table."""
    model = load_model(model_dir)
    out = score_documents(model, pending_documents(spark, collection))
    if is_svm(model):
        cols = ["_id", "comment_id", "margin", "prediction"]
    else:
        cols = ["_id", "comment_id", "prediction", F.col("probability")[1].alias("p_1")]
    write_table(out.select(*cols), output_table)
    return spark.read.parquet(output_table)


def score_batch_idf(spark: SparkSession, model_dir: str, collection: str | DataFrame) -> DataFrame:
    """Score with the saved classifier but an idf refitted on the scoring batch itself."""
    model = load_model(model_dir)
    docs = pending_documents(spark, collection)
    refit = M.with_batch_idf(model, docs)
    return score_documents(refit, docs)
