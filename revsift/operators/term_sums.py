"""Naive Bayes from counts that can be added and subtracted.

A multinomial model on TF-IDF weights depends on its documents only through whole numbers:
for each class and bucket, how many documents have the bucket and how often it occurs in them,
and how many documents the class has. The idf factor of a bucket is the same in every
document, so it is applied to the summed counts. Counts of separate sets of documents add up
to those of all of them, exactly and in any order. One pass over the documents thus gives the
models with and without any part of them.

Rows are (``model``, ``label``, ``bucket``, ``docs``, ``tf``); bucket -1 counts documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsift.operators.features import NUM_FEATURES, hashed, idf_weight, vector_entries, with_tokens
from revsift.operators.joins import small_side

KEYS = ["model", "label", "bucket"]
COUNTS = ["docs", "tf"]
SUMS = "model string, label double, bucket int, docs long, tf double"


def term_sums(docs: DataFrame, model: Column, num_features: int = NUM_FEATURES) -> DataFrame:
    """Counts of ``docs`` (``label``, ``words``) for each value of ``model``."""
    tf = hashed(with_tokens(docs.select(model.alias("model"), F.col("label").cast("double").alias("label"), "words")), num_features)
    marker = F.array(F.struct(F.lit(-1).alias("bucket"), F.lit(1.0).alias("tf")))
    entries = tf.select("model", "label", F.inline(F.concat(marker, vector_entries("tf", "bucket", "tf"))))
    return entries.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("docs"), F.sum("tf").alias("tf"))


def added(*sums: DataFrame) -> DataFrame:
    """Counts of several sets of documents together."""
    rows = sums[0]
    for more in sums[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in COUNTS])


def every_slot(sums: DataFrame, models: DataFrame, labels: Sequence[float], num_features: int = NUM_FEATURES) -> DataFrame:
    """A row for each of ``models``, ``labels`` and buckets, with 0 where nothing was counted."""
    slots = models.select(
        "model", F.explode(F.array(*[F.lit(float(v)) for v in labels])).alias("label")
    ).select("*", F.explode(F.sequence(F.lit(-1), F.lit(num_features - 1))).alias("bucket"))
    return slots.join(sums, KEYS, "left").na.fill(0, COUNTS)


def of_the_others(slots: DataFrame) -> DataFrame:
    """For each model the counts of all documents but its own."""
    everything = Window.partitionBy("label", "bucket")
    return slots.select(*KEYS, *[(F.sum(c).over(everything) - F.col(c)).alias(c) for c in COUNTS])


def of_those_before(slots: DataFrame) -> DataFrame:
    """For each model the counts of all models before it."""
    before = Window.partitionBy("label", "bucket").orderBy("model").rowsBetween(Window.unboundedPreceding, -1)
    return slots.select(*KEYS, *[F.sum(c).over(before).alias(c) for c in COUNTS]).na.fill(0, COUNTS)


def weighted(slots: DataFrame) -> DataFrame:
    """Adds ``n`` (documents of the model), ``own`` (those of the class) and ``idf``, and drops the
    counts of documents. Windows span one model, whose size is that of its labels and buckets."""
    counted, n = F.col("bucket") == -1, F.sum("docs").over(Window.partitionBy("model", "bucket"))
    slots = slots.withColumn("df", n).select(
        "*", F.max(F.when(counted, F.col("df"))).over(Window.partitionBy("model")).alias("n"),
        F.max(F.when(counted, F.col("docs"))).over(Window.partitionBy("model", "label")).alias("own"),
    )
    return slots.where(~counted).select(*KEYS, "tf", "n", "own", idf_weight(F.col("df"), F.col("n")).alias("idf"))


def parameters(slots: DataFrame, n_labels: int, smoothing: float = 1.0, num_features: int = NUM_FEATURES) -> DataFrame:
    """``model``, ``label``, ``bucket``, ``n`` (documents of the model), ``idf``, ``prior`` and
    ``theta`` of the Naive Bayes fit over the counted documents."""
    total = F.sum(F.col("tf") * F.col("idf")).over(Window.partitionBy("model", "label"))
    return weighted(slots).select(
        *KEYS, "n", "idf",
        F.log((F.col("own") + smoothing) / (F.col("n") + n_labels * smoothing)).alias("prior"),
        F.log((F.col("tf") * F.col("idf") + smoothing) / (total + num_features * smoothing)).alias("theta"),
    )


def binary_scorers(fitted: DataFrame) -> DataFrame:
    """One row for each model of labels 0 and 1: ``model``, ``n``, ``bias`` and ``weights``, so
    that a document's log-odds are the bias plus its counts times the weights of their buckets."""
    of = lambda label, column: F.max(F.when(F.col("label") == label, F.col(column)))
    weight = F.first("idf") * (of(1.0, "theta") - of(0.0, "theta"))
    buckets = fitted.groupBy("model", "bucket").agg(
        F.max("n").alias("n"), (of(1.0, "prior") - of(0.0, "prior")).alias("bias"), weight.alias("weight")
    )
    in_order = F.array_sort(F.collect_list(F.struct("bucket", "weight")))
    return buckets.groupBy("model").agg(
        F.max("n").alias("n"), F.max("bias").alias("bias"), in_order["weight"].alias("weights")
    )


def binary_scores(docs: DataFrame, scorers: DataFrame, models: int, num_features: int = NUM_FEATURES) -> DataFrame:
    """``docs`` (with ``words`` and ``model``) plus ``n``, ``score`` (log-odds of label 1) and
    ``prediction`` of the model each row names. Rows whose model has no scorer are left out."""
    tf = hashed(with_tokens(docs), num_features).drop("tokens")
    # A scorer is as long as there are buckets; the limit is in values, not in rows.
    rows = tf.join(small_side(scorers, models * num_features), "model")
    score = F.aggregate(
        vector_entries("tf", "bucket", "tf"), F.col("bias"),
        lambda total, entry: total + entry["tf"] * F.element_at("weights", entry["bucket"] + 1),
    )
    scored = rows.withColumn("score", score).drop("tf", "weights", "bias")
    return scored.withColumn("prediction", F.when(F.col("score") > 0, 1.0).otherwise(0.0))
