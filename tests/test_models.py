"""Fitted pipelines: exact Naive Bayes values on a small corpus, label decoding, save and
load, SVM margins from the saved weights, and tree laws."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassificationModel, LinearSVCModel, NaiveBayesModel
from pyspark.ml.feature import UnivariateFeatureSelectorModel, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from revsift.operators.trees import splitting_slots
from revsift.plans import models as M
from revsift.plans import training as T
from revsift.plans.training import binary_columns, scored
from revsift.sources.tables import load_model, save_model

CORPUS = [
    ("1", ["Good", "phone", "good"], 1.0),
    ("2", ["good", "fast"], 1.0),
    ("3", ["great", "phone"], 1.0),
    ("4", ["bad", "phone"], 0.0),
    ("5", ["bad", "slow", "slow"], 0.0),
]
SCORED = [("6", ["good phone"]), ("7", ["slow", "bad"]), ("8", ["unseen"]), ("9", []), ("10", None)]


@pytest.fixture(scope="module")
def fixture_model(spark):
    train = spark.createDataFrame(CORPUS, "_id string, words array<string>, label double")
    return M.fit_model(train, M.naive_bayes(1.0))


def test_naive_bayes_parameters(fixture_model):
    nb = M.stage_of(fixture_model, NaiveBayesModel)
    assert np.allclose(nb.pi.toArray(), [math.log(3 / 7), math.log(4 / 7)])
    assert abs(nb.theta.toArray()[1, 6168] - (-8.086101)) < 1e-6
    assert np.allclose(np.exp(nb.theta.toArray()).sum(axis=1), 1.0)


def test_naive_bayes_scores(spark, fixture_model):
    docs = spark.createDataFrame(SCORED, "_id string, words array<string>")
    got = {r["_id"]: r for r in binary_columns(scored(fixture_model, docs)).collect()}
    want = {
        "6": (-10.828322, -9.658370, 0.763136, 1.0),
        "7": (-15.470970, -17.063242, 0.169064, 0.0),
        "8": (-17.350727, -17.063242, 0.571380, 1.0),
        "9": (-0.847298, -0.559616, 0.571429, 1.0),
        "10": (-0.847298, -0.559616, 0.571429, 1.0),
    }
    for key, (r0, r1, p1, pred) in want.items():
        row = got[key]
        assert abs(row["raw_0"] - r0) < 1e-6 and abs(row["raw_1"] - r1) < 1e-6
        assert abs(row["p_1"] - p1) < 1e-6 and row["prediction"] == pred


def test_scores_do_not_depend_on_the_batch(spark, fixture_model):
    docs = spark.createDataFrame(SCORED, "_id string, words array<string>")
    together = {r["_id"]: r["score"] for r in binary_columns(scored(fixture_model, docs)).collect()}
    for key, words in SCORED:
        alone = spark.createDataFrame([(key, words)], "_id string, words array<string>")
        assert binary_columns(scored(fixture_model, alone)).first()["score"] == together[key]


def test_predictions_are_original_labels(spark):
    relabelled = [(i, w, 5.0 if l == 1.0 else 1.0) for i, w, l in CORPUS]
    train = spark.createDataFrame(relabelled, "_id string, words array<string>, label double")
    model = M.fit_model(train, M.naive_bayes(1.0))
    preds = {r["_id"]: r["prediction"] for r in scored(model, train).collect()}
    assert set(preds.values()) <= {1.0, 5.0} and preds["5"] == 1.0 and preds["1"] == 5.0


def test_save_and_load_keep_every_stage(spark, fixture_model, scratch):
    folder = save_model(fixture_model, f"{scratch}/model")
    save_model(fixture_model, folder)
    loaded = load_model(folder)
    docs = spark.createDataFrame(SCORED, "_id string, words array<string>")
    before = binary_columns(scored(fixture_model, docs)).select("_id", "score", "prediction").collect()
    after = binary_columns(scored(loaded, docs)).select("_id", "score", "prediction").collect()
    assert sorted(before) == sorted(after)
    assert M.decoded_labels(loaded) == [0.0, 1.0]


def test_selected_model_keeps_two_slots_by_chi_square(spark):
    train = spark.createDataFrame(CORPUS, "_id string, words array<string>, label double")
    model = M.fit_model(train, M.naive_bayes(1.0), select_k=2)
    selector = M.stage_of(model, UnivariateFeatureSelectorModel)
    assert sorted(selector.selectedFeatures) == [7956, 8203]
    assert M.stage_of(model, NaiveBayesModel).numFeatures == 2


def test_linear_svm_margin_is_w_dot_x_plus_b(spark, sf_small):
    from revsift.plans.training import labelled_split, svm_columns

    docs = labelled_split(spark, f"{sf_small}/polar_reviews.parquet").where(F.col("label").isin(0.0, 1.0))
    model = M.fit_model(docs.where("side = 'train'"), M.linear_svm(5, 0.1), labels=[0.0, 1.0])
    svm = M.stage_of(model, LinearSVCModel)
    w, b = svm.coefficients.toArray(), svm.intercept
    out = svm_columns(scored(model, docs))
    feats = model.transform(docs).select("_id", "features").collect()
    margins = {r["_id"]: r["margin"] for r in out.collect()}
    for r in feats:
        assert abs(float(r["features"].dot(w)) + b - margins[r["_id"]]) < 1e-9
    assert all((m > 0) == (p == 1.0) for m, p in ((r["margin"], r["prediction"]) for r in out.collect()))


def test_tree_predicts_training_labels_and_equal_rows_alike(spark, sf_small):
    from revsift.plans.training import labelled_split

    docs = labelled_split(spark, f"{sf_small}/rated_reviews.parquet")
    train = docs.where("side = 'train'")
    model = M.fit_model(train, M.decision_tree(2, 5, 42))
    out = model.transform(docs).select("_id", "words", "predicted_label").collect()
    seen = {r["label"] for r in train.select("label").distinct().collect()}
    assert {r["predicted_label"] for r in out} <= seen
    by_words: dict = {}
    for r in out:
        by_words.setdefault(tuple(r["words"] or []), set()).add(r["predicted_label"])
    assert all(len(v) == 1 for v in by_words.values())
    assert M.stage_of(model, DecisionTreeClassificationModel).depth <= 5


def test_tree_parts_follow_the_number_of_rows(spark, monkeypatch):
    parts, fit = [], M.DecisionTreeClassifier.fit
    monkeypatch.setattr(M, "TREE_TASK_BYTES", 100_000)
    monkeypatch.setattr(M.DecisionTreeClassifier, "fit", lambda tree, data: parts.append(data.rdd.getNumPartitions()) or fit(tree, data))
    for copies in (1, 40, 200):
        rows = [(f"{i}-{_id}", words, label) for i in range(copies) for _id, words, label in CORPUS]
        train = spark.createDataFrame(rows, "_id string, words array<string>, label double").coalesce(1)
        model = M.fit_model(train, M.decision_tree(), num_features=1000)
        assert all(r["prediction"] == r["label"] for r in scored(model, train).collect())
    assert parts == [1, 8, 40]


def made_up_reviews(spark, n=400):
    """Rows made up for the test: common and rare words, some repeated, that hint at the label."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        label = float(rng.choice([1, 3, 5]))
        words = [f"w{min(int(rng.paretovariate(0.7)), 60)}" for _ in range(rng.randint(1, 12))]
        words += [f"l{int(label) if rng.random() < 0.6 else 1}"] * rng.randint(0, 3)
        rows.append((f"{i:04d}", words, label))
    return spark.createDataFrame(rows, "_id string, words array<string>, label double")


@pytest.mark.parametrize("max_bins", [2, 32])
def test_the_splitting_slots_give_the_tree_of_all_slots(spark, max_bins):
    cache = M.FeatureCache(made_up_reviews(spark), [1.0, 3.0, 5.0], 500)
    whole = M.decision_tree(max_bins).fit(cache.features).toDebugString
    slots = list(splitting_slots(cache.features, M.LABEL_INDEX, 3, 500, max_bins=max_bins))
    assert 3 < len(slots) < 32
    few = VectorSlicer(inputCol="features", outputCol="used", indices=slots).transform(cache.features)
    tree = M.decision_tree(max_bins).setFeaturesCol("used").fit(few).toDebugString
    sliced = cache.fit(M.decision_tree(max_bins))
    assert M.stage_of(sliced, VectorSlicer).getIndices() == slots
    fitted = M.stage_of(sliced, DecisionTreeClassificationModel).toDebugString
    assert fitted.splitlines()[1:] == tree.splitlines()[1:]
    cache.release()
    named = re.sub(r"feature (\d+)", lambda m: f"feature {slots[int(m[1])]}", tree)
    assert named.splitlines()[1:] == whole.splitlines()[1:]


def test_indexed_tree_is_fitted_on_the_slots_it_splits_on(spark, monkeypatch):
    widths, fit = [], M.DecisionTreeClassifier.fit
    width = lambda data: data.select(F.size(vector_to_array("indexed"))).first()[0]
    monkeypatch.setattr(M.DecisionTreeClassifier, "fit", lambda tree, data: widths.append(width(data)) or fit(tree, data))
    docs = made_up_reviews(spark).select(
        "_id", F.lit(1).alias("comment_id"), F.lit(1).alias("sku_id"), "words",
        F.col("label").cast("string").alias("classify"), F.lit(None).alias("created_at"), F.lit(None).alias("crawled_at"),
    )
    few = {r["_id"]: r["predicted_label"] for r in T.train_indexed_tree(spark, docs).collect()}
    monkeypatch.setattr(T, "splitting_slots", lambda *_, **__: dict.fromkeys(range(M.NUM_FEATURES), {"n_values": 2}))
    every = {r["_id"]: r["predicted_label"] for r in T.train_indexed_tree(spark, docs).collect()}
    assert few == every and len(set(few.values())) > 1
    assert widths[0] < 32 and widths[1] == M.NUM_FEATURES
