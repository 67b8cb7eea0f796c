"""Training sides without one class or any row, flat vocabularies, and other sources."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from revsift.__main__ import main
from revsift.jobs import scoring, training
from revsift.operators.vocabulary import approx_top_words, approx_vocabulary_size
from revsift.plans import training as T
from revsift.sources.collections import REVIEW_SCHEMA, read_collection


def _metrics(folder):
    names = [n for n in os.listdir(folder) if n.endswith(".json")]
    return [json.loads(line) for n in names for line in open(f"{folder}/{n}")][0]


@pytest.mark.parametrize("test_labels", [[1.0], []], ids=["one class", "no rows"])
def test_training_with_a_poor_test_side(spark, scratch, test_labels):
    rows = [(f"{i}", ["good" if i % 2 else "bad"], float(i % 2), "train") for i in range(20)]
    rows += [(f"t{i}", ["good"], label, "test") for i, label in enumerate(test_labels)]
    docs = spark.createDataFrame(rows, "_id string, words array<string>, label double, side string")
    out = T.train_naive_bayes(
        spark, "", f"{scratch}/model", f"{scratch}/metrics", docs=docs, predictions_dir=f"{scratch}/predictions"
    )
    assert out.count() == len(rows) and "words" not in spark.read.parquet(f"{scratch}/predictions").columns
    metrics = _metrics(f"{scratch}/metrics")
    assert metrics["n"] == len(test_labels) and metrics["auc"] is None


def test_heavy_hitters_of_a_flat_vocabulary(spark):
    words = spark.range(6000).select(F.array(F.concat(F.lit("w"), (F.col("id") % 3000).cast("string"))).alias("words"))
    rows = approx_top_words(words.withColumn("_id", F.monotonically_increasing_id().cast("string"))).collect()
    assert len(rows) == 100 and all(0 <= r["n_est"] <= 2 for r in rows)


def test_empty_word_counts_as_a_word(spark):
    docs = spark.createDataFrame([("a", ["", "x"])], "_id string, words array<string>")
    assert round(approx_vocabulary_size(docs).first()["n_words_est"]) == 2


def test_train_and_score_from_a_json_export(spark, sf_small, scratch):
    for name in ("polar_reviews", "pending_reviews"):
        read_collection(spark, f"{sf_small}/{name}.parquet", REVIEW_SCHEMA).write.json(f"{scratch}/{name}")
    source = ["--format", "json", "--option", "mode=FAILFAST"]
    main(["train-naive-bayes", "--collection", f"{scratch}/polar_reviews", "--model", f"{scratch}/model",
          "--metrics", f"{scratch}/metrics", "--num-features", "2000", *source])
    main(["score", "--model", f"{scratch}/model", "--collection", f"{scratch}/pending_reviews", "--output", f"{scratch}/scores", *source])
    pending = read_collection(spark, f"{sf_small}/pending_reviews.parquet").select("_id").distinct().count()
    assert spark.read.parquet(f"{scratch}/scores").count() == pending
    main(["top-words", "--collection", f"{scratch}/polar_reviews", "--output", f"{scratch}/top", "--count", "7", *source])
    assert spark.read.parquet(f"{scratch}/top").count() == 7
    main(["train-decision-tree", "--collection", f"{scratch}/polar_reviews", "--model", f"{scratch}/tree", *source])
    assert os.path.isdir(f"{scratch}/tree/stages")


def _majority(df):
    counts = [r["count"] for r in df.groupBy("label").count().collect()]
    return max(counts) / sum(counts)


def test_linear_svm_beats_the_majority(spark, sf_mid):
    holdout = scoring.validate_linear_svm(spark, sf_mid)
    accuracy = holdout.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert accuracy >= _majority(holdout)
    side = T.labelled_split(spark, f"{sf_mid}/polar_reviews.parquet").where("side = 'test' AND label IN (0, 1)")
    assert max(r["accuracy"] for r in training.sweep_linear_svm(spark, sf_mid).collect()) >= _majority(side)
