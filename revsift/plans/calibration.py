"""Probabilities that match how often reviews really are good.

Naive Bayes treats words as independent, so its probabilities lie too close to 0 and 1. A
calibration maps its scores to the share of good documents found at such scores among
labelled documents that the model has not seen. The map never falls as the score rises
(isotonic regression), so the order of documents stays.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsift.plans.training import BINARY_LABELS, binary_columns, scored
from revsift.sources.tables import load_model, save_model

# Scores that agree to this many decimals differ only by the order in which they were summed.
SCORE_DECIMALS = 9


def _settled(score: str) -> Column:
    return F.round(F.col(score), SCORE_DECIMALS)


def fit_calibration(scores: DataFrame) -> IsotonicRegressionModel:
    """The non-falling function of ``score`` with the least squared error to ``label`` over the
    rows labelled 0 or 1.

    Equal scores are pooled before the fit, so a text that very many documents share is one
    point. Without labelled rows there is nothing to learn and ``ValueError`` is raised.
    """
    points = (
        scores.where(F.col("label").isin(*BINARY_LABELS))
        .groupBy(_settled("score").alias("point"))
        .agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    )
    regression = IsotonicRegression(featuresCol="point", labelCol="label", weightCol="weight", predictionCol="p_good")
    fitted = regression.fit(points)
    if not len(fitted.boundaries):
        raise ValueError("no labelled documents to calibrate with")
    return fitted


class CalibratedClassifier:
    """A good/bad classifier and the calibration of its scores, saved and loaded as one."""

    def __init__(self, classifier: PipelineModel, calibration: IsotonicRegressionModel):
        self.classifier, self.calibration = classifier, calibration

    @classmethod
    def fit(cls, classifier: PipelineModel, labelled: DataFrame) -> CalibratedClassifier:
        """Calibrate ``classifier`` with documents (``words``, ``label``) it was not fitted on."""
        return cls(classifier, fit_calibration(binary_columns(scored(classifier, labelled.select("words", "label")))))

    def save(self, path: str) -> None:
        save_model(self.classifier, f"{path}/classifier")
        self.calibration.write().overwrite().save(f"{path}/calibration")

    @classmethod
    def load(cls, path: str) -> CalibratedClassifier:
        return cls(load_model(f"{path}/classifier"), IsotonicRegressionModel.load(f"{path}/calibration"))

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` plus ``score``, ``p_1`` (the classifier's own probability) and ``p_good``.

        Between the scores of two calibration documents ``p_good`` is a straight line, outside
        their range it keeps the nearest one's value.
        """
        rows = binary_columns(scored(self.classifier, docs)).withColumn("point", _settled("score"))
        return self.calibration.transform(rows).select(*docs.columns, "score", "p_1", "p_good")


def calibration_error(scores: DataFrame) -> DataFrame:
    """One row: ``n_docs`` labelled 0 or 1, and the mean squared difference between their label and
    the probability ``before`` and ``after`` calibration (null without such documents)."""
    error = lambda p: F.avg(F.pow(F.col("label") - F.col(p), F.lit(2)))
    known = scores.where(F.col("label").isin(*BINARY_LABELS))
    return known.agg(F.count(F.lit(1)).alias("n_docs"), error("p_1").alias("before"), error("p_good").alias("after"))
