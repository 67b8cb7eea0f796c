"""Evaluation of predictions: confusion counts, accuracy, per-class report, weighted
precision, and ROC curve and area.

Every metric is an aggregation over the scored rows. Counting per class uses one shuffle
keyed by class with map-side partial sums. The ROC curve and the exact area need a global
order of distinct scores; that order is built by range partitioning
(:func:`revsift.operators.ranking.running_totals`), never in a single task.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revsift.operators.ranking import running_totals


def _labelled(pred: DataFrame, label: str) -> DataFrame:
    return pred.where(F.col(label).isNotNull())


def confusion_counts(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Documents per (true label, predicted class)."""
    return (
        _labelled(pred, label)
        .groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def accuracy(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``n``, ``correct``, ``accuracy`` and ``test_error`` (null when n = 0)."""
    hit = (F.col(label) == F.col(prediction)).cast("long")
    agg = _labelled(pred, label).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(hit), F.lit(0)).alias("correct")
    )
    acc = F.when(F.col("n") > 0, F.col("correct") / F.col("n"))
    return agg.select(
        F.col("n").cast("long"),
        F.col("correct").cast("long"),
        acc.cast("double").alias("accuracy"),
        (F.lit(1.0) - acc).alias("test_error"),
    )


def class_report(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per class seen as a label or a prediction: support, predicted, correct, precision
    and recall."""
    rows = _labelled(pred, label).select(
        F.explode(
            F.array(
                F.struct(
                    F.col(label).alias("cls"),
                    F.lit(1).alias("t"),
                    F.lit(0).alias("p"),
                    (F.col(label) == F.col(prediction)).cast("int").alias("c"),
                ),
                F.struct(
                    F.col(prediction).alias("cls"),
                    F.lit(0).alias("t"),
                    F.lit(1).alias("p"),
                    F.lit(0).alias("c"),
                ),
            )
        ).alias("e")
    )
    per = rows.groupBy(F.col("e.cls").alias("label")).agg(
        F.sum("e.t").cast("long").alias("support"),
        F.sum("e.p").cast("long").alias("predicted"),
        F.sum("e.c").cast("long").alias("correct"),
    )
    return per.select(
        "label",
        "support",
        "predicted",
        "correct",
        F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).alias("precision"),
        F.when(F.col("support") > 0, F.col("correct") / F.col("support")).alias("recall"),
    )


def weighted_precision(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: the sum over classes of (class share of true labels) x (class precision);
    a class never predicted adds 0."""
    report = class_report(pred, label, prediction)
    total = F.sum("support")
    term = F.when(F.col("predicted") > 0, F.col("support") * F.col("correct") / F.col("predicted")).otherwise(0.0)
    return report.agg((F.sum(term) / total).cast("double").alias("weighted_precision"))


def _score_counts(pred: DataFrame, label: str, score: str) -> DataFrame:
    """Positives (label 1) and negatives (label 0) per distinct score."""
    rows = pred.where(F.col(label).isin(0.0, 1.0) & F.col(score).isNotNull())
    return rows.groupBy(F.col(score).alias("score")).agg(
        F.sum((F.col(label) == 1.0).cast("long")).alias("pos"),
        F.sum((F.col(label) == 0.0).cast("long")).alias("neg"),
    )


def _auc_from_groups(groups: DataFrame, order_col: str) -> DataFrame:
    """Area under the ROC curve from tie groups (``pos``, ``neg``) in ascending score
    order: each positive beats the negatives of lower groups and ties half of its own."""
    cum = running_totals(groups, [F.col(order_col).asc()], {"cum_neg": F.col("neg")})
    beaten = F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") / 2.0)
    return cum.agg(
        F.sum("pos").cast("long").alias("n_pos"),
        F.sum("neg").cast("long").alias("n_neg"),
        F.sum(beaten).alias("_beaten"),
    )


def roc_auc(pred: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row: ``n_pos``, ``n_neg`` and the exact ``auc`` (ties count one half)."""
    agg = _auc_from_groups(_score_counts(pred, label, score), "score")
    denom = F.col("n_pos") * F.col("n_neg")
    return agg.select(
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"),
        F.when(denom > 0, F.col("_beaten") / denom).cast("double").alias("auc"),
    )


def roc_curve(pred: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row per distinct score t: positives and negatives scoring at least t, and their
    rates."""
    groups = _score_counts(pred, label, score)
    cum = running_totals(groups, [F.col("score").desc()], {"tp": F.col("pos"), "fp": F.col("neg")})
    # The totals come from the ranges that running_totals has stored, not from new scores.
    n_pos, n_neg = cum.agg(F.max("tp"), F.max("fp")).first()
    return cum.select(
        F.col("score").alias("threshold"),
        F.col("tp").cast("long"),
        F.col("fp").cast("long"),
        (F.col("tp") / F.lit(n_pos) if n_pos else F.lit(None)).cast("double").alias("tpr"),
        (F.col("fp") / F.lit(n_neg) if n_neg else F.lit(None)).cast("double").alias("fpr"),
    )


def roc_auc_binned(
    pred: DataFrame, label: str = "label", score: str = "score", num_bins: int = 1000
) -> DataFrame:
    """One row: ``n_pos``, ``n_neg`` and ``auc_approx`` after grouping scores into at most
    ``num_bins`` ordered bins of about equal size (approximate quantiles)."""
    rows = pred.where(F.col(label).isin(0.0, 1.0) & F.col(score).isNotNull())
    probs = [i / num_bins for i in range(1, num_bins)]
    cuts = rows.approxQuantile(score, probs, 1.0 / (10 * num_bins))
    splits = [float("-inf")] + sorted(set(cuts)) + [float("inf")]
    binned = Bucketizer(splits=splits, inputCol=score, outputCol="bin").transform(rows)
    groups = binned.groupBy("bin").agg(
        F.sum((F.col(label) == 1.0).cast("long")).alias("pos"),
        F.sum((F.col(label) == 0.0).cast("long")).alias("neg"),
    )
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    with_below = groups.withColumn("_neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    agg = with_below.agg(
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("_neg_below") + F.col("neg") / 2.0)).alias("_beaten"),
    )
    denom = F.col("n_pos") * F.col("n_neg")
    return agg.select(
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"),
        F.when(denom > 0, F.col("_beaten") / denom).cast("double").alias("auc_approx"),
    )
