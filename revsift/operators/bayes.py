"""Reading a fitted multinomial Naive Bayes model as tables.

The fitted parameters (priors ``pi`` and log term probabilities ``theta``, one row per class
and bucket) live in the model, whose size is fixed by the number of classes and the
feature width, not by the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import NaiveBayesModel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.operators.features import token_buckets
from revsift.operators.joins import small_side
from revsift.operators.ranking import top_k_per_group
from revsift.plans.models import decoded_labels, stage_of


def naive_bayes_parameters(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """``label``, ``bucket``, ``prior`` and ``theta`` for every class and bucket."""
    nb = stage_of(model, NaiveBayesModel)
    labels = decoded_labels(model)
    theta = nb.theta.toArray()
    k, width = theta.shape
    frame = pd.DataFrame(
        {
            "label": np.repeat(np.asarray(labels, dtype="float64"), width),
            "bucket": np.tile(np.arange(width, dtype="int32"), k),
            "prior": np.repeat(nb.pi.toArray(), width),
            "theta": theta.reshape(-1),
        }
    )
    return spark.createDataFrame(frame, "label double, bucket int, prior double, theta double")


def class_terms(
    spark: SparkSession, model: PipelineModel, candidate_tokens: DataFrame, k: int = 20
) -> DataFrame:
    """For each of the two classes, the ``k`` tokens whose bucket most favours it:
    lift = theta[class, bucket] - theta[other, bucket], ties by token bytes."""
    params = naive_bayes_parameters(spark, model)
    labels = decoded_labels(model)
    if len(labels) != 2:
        raise ValueError("class terms compare exactly two classes")
    lo, hi = labels
    wide = params.groupBy("bucket").agg(
        F.max(F.when(F.col("label") == lo, F.col("theta"))).alias("_t_lo"),
        F.max(F.when(F.col("label") == hi, F.col("theta"))).alias("_t_hi"),
    )
    width = len(stage_of(model, NaiveBayesModel).theta.toArray()[0])
    tokens = token_buckets(candidate_tokens.select("token").distinct(), "token", width)
    joined = tokens.join(small_side(wide, width), "bucket")
    per_class = joined.select(
        "token",
        "bucket",
        F.explode(
            F.array(
                F.struct(F.lit(lo).alias("label"), (F.col("_t_lo") - F.col("_t_hi")).alias("lift")),
                F.struct(F.lit(hi).alias("label"), (F.col("_t_hi") - F.col("_t_lo")).alias("lift")),
            )
        ).alias("e"),
    ).select(F.col("e.label").alias("label"), "token", "bucket", F.col("e.lift").alias("lift"))
    order = [F.col("lift").desc(), F.col("token").asc()]
    return top_k_per_group(per_class, ["label"], order, k).select("label", "rank", "token", "bucket", "lift")


def naive_bayes_fit_sql(train: str, tf_sql, width: int = 10_000, smoothing: float = 1.0) -> str:
    """Reference SQL (DuckDB dialect), as CTE text, fitting multinomial Naive Bayes on
    ``train(_id, words, label)`` with TF-IDF weights whose idf comes from ``train``.

    ``tf_sql(name)`` must give CTE text defining ``{name}_tf(_id, bucket, tf)``. Defines
    ``{train}_idf``, ``{train}_m``, ``{train}_cls(label, n_c)``, ``{train}_prior(label,
    prior)``, ``{train}_s(label, bucket, s)`` and ``{train}_tot(label, st)``; theta of class
    c and bucket j is ln((s + smoothing) / (st + width * smoothing)).
    """
    lam = float(smoothing)
    return f"""
{tf_sql(train)},
{train}_m AS (SELECT count(*) AS m FROM {train}),
{train}_idf AS (SELECT bucket, ln(((SELECT m FROM {train}_m) + 1.0) / (count(*) + 1.0)) AS idf FROM {train}_tf GROUP BY bucket),
{train}_w AS (SELECT t._id, d.label, t.bucket, t.tf * i.idf AS w FROM {train}_tf t JOIN {train}_idf i USING (bucket) JOIN {train} d USING (_id)),
{train}_cls AS (SELECT label, count(*) AS n_c FROM {train} GROUP BY label),
{train}_k AS (SELECT count(*) AS k, sum(n_c) AS n FROM {train}_cls),
{train}_s AS (SELECT label, bucket, sum(w) AS s FROM {train}_w GROUP BY label, bucket),
{train}_tot AS (SELECT c.label, coalesce(sum(s.s), 0) AS st FROM {train}_cls c LEFT JOIN {train}_s s USING (label) GROUP BY c.label),
{train}_prior AS (SELECT label, ln((n_c + {lam}) / ((SELECT n FROM {train}_k) + (SELECT k FROM {train}_k) * {lam})) AS prior FROM {train}_cls)"""


def naive_bayes_apply_sql(
    train: str, apply: str, tf_sql, idf_docs: str | None = None, width: int = 10_000, smoothing: float = 1.0
) -> str:
    """Reference SQL (DuckDB dialect), as CTE text, scoring ``apply(_id, words)`` with the
    model of :func:`naive_bayes_fit_sql` on ``train``. Weights use the training idf, or an
    idf refitted on ``idf_docs`` (which must then be ``apply``). Defines
    ``{apply}_raw(_id, label, raw)`` for every document of ``apply`` and every class."""
    lam = float(smoothing)
    if idf_docs:
        idf = f"""{apply}_m AS (SELECT count(*) AS m FROM {apply}),
{apply}_idf AS (SELECT bucket, ln(((SELECT m FROM {apply}_m) + 1.0) / (count(*) + 1.0)) AS idf FROM {apply}_tf GROUP BY bucket),"""
        src = apply
    else:
        idf, src = "", train
    return f"""
{tf_sql(apply)},
{idf}
{apply}_x AS (SELECT a._id, a.bucket, a.tf * coalesce(i.idf, ln((SELECT m FROM {src}_m) + 1.0)) AS x
  FROM {apply}_tf a LEFT JOIN {src}_idf i USING (bucket)),
{apply}_dot AS (SELECT x._id, c.label,
  sum(x.x * ln((coalesce(s.s, 0) + {lam}) / (t.st + {width} * {lam}))) AS dot
  FROM {apply}_x x CROSS JOIN {train}_cls c JOIN {train}_tot t ON t.label = c.label
  LEFT JOIN {train}_s s ON s.label = c.label AND s.bucket = x.bucket GROUP BY x._id, c.label),
{apply}_raw AS (SELECT a._id, p.label, p.prior + coalesce(d.dot, 0) AS raw
  FROM (SELECT DISTINCT _id FROM {apply}) a CROSS JOIN {train}_prior p
  LEFT JOIN {apply}_dot d ON d._id = a._id AND d.label = p.label)"""


def binary_scores_sql(apply: str) -> str:
    """CTE text: ``{apply}_bin(_id, raw_0, raw_1, score, p_1, prediction)`` from ``{apply}_raw``."""
    return f"""
{apply}_bin AS (SELECT _id, raw_0, raw_1, raw_1 - raw_0 AS score, 1.0 / (1.0 + exp(raw_0 - raw_1)) AS p_1,
  CASE WHEN raw_1 > raw_0 THEN 1.0 ELSE 0.0 END AS prediction FROM (
  SELECT _id, max(raw) FILTER (WHERE label = 0) AS raw_0, max(raw) FILTER (WHERE label = 1) AS raw_1
  FROM {apply}_raw GROUP BY _id))"""


def argmax_scores_sql(apply: str) -> str:
    """CTE text: ``{apply}_top(_id, prediction, margin)``: the class with the largest raw
    score (ties to the smaller label) and its lead over the runner-up."""
    return f"""
{apply}_ranked AS (SELECT _id, label, raw, row_number() OVER (PARTITION BY _id ORDER BY raw DESC, label ASC) AS r FROM {apply}_raw),
{apply}_top AS (SELECT _id, max(label) FILTER (WHERE r = 1) AS prediction,
  coalesce(max(raw) FILTER (WHERE r = 1) - max(raw) FILTER (WHERE r = 2), 0.0) AS margin FROM {apply}_ranked GROUP BY _id)"""
