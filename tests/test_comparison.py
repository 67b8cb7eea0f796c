"""Comparing classifiers, contrasting terms and metric intervals."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from revsift.jobs import bayes, comparison
from revsift.operators.contrasts import contrasting_terms
from revsift.operators.intervals import metric_intervals
from revsift.plans import comparison as C
from revsift.plans.training import evaluation, scored
from revsift.sources.collections import read_named
from revsift.sources.promotion import PromotedModel
from tests.compare import assert_same_rows


def test_complaint_terms_match_reference_sql(spark, tables):
    folder, con = tables
    assert_same_rows(comparison.complaint_terms_by_sku(spark, folder), con.sql(comparison.COMPLAINT_TERMS_SQL).fetchall())


def test_terms_are_ordered_by_exact_fractions(spark):
    rng = random.Random(51)
    docs = [(rng.choice("xyz"), rng.random() < 0.4, rng.choices("abcdeé\U0001f600￮", k=rng.randint(0, 6))) for _ in range(300)]
    docs += [("only bad", True, ["a", "a"]), ("only good", False, ["a"]), (None, True, ["a"])]
    want = {}
    for group in {d[0] for d in docs} - {None}:
        sides = {bad: [set(t) for g, b, t in docs if g == group and b == bad] for bad in (True, False)}
        counts = {bad: Counter(t for own in sides[bad] for t in own) for bad in sides}
        excess = {
            t: Fraction(n, len(sides[True])) - Fraction(counts[False][t], max(1, len(sides[False]))) for t, n in counts[True].items()
        }
        best = sorted((t for t in excess if excess[t] > 0), key=lambda t: (-excess[t], t.encode()))[:4]
        want |= {(group, rank): (t, float(excess[t])) for rank, t in enumerate(best, 1)}
    rows = contrasting_terms(spark.createDataFrame(docs, "sku string, bad boolean, tokens array<string>"), "sku", "bad", 4).collect()
    assert {(r["sku"], r["rank"]): (r["token"], pytest.approx(r["excess"])) for r in rows} == want


def test_the_promoted_model_reproduces_its_metrics(spark, sf_small, scratch):
    train, holdout = (read_named(spark, sf_small, name) for name in ("polar_reviews", "holdout_reviews"))
    with pytest.raises(LookupError):
        PromotedModel(spark, f"{scratch}/promoted").load()
    for _ in range(2):
        rows = C.promote_best_classifier(spark, train, holdout, f"{scratch}/promoted", f"{scratch}/metrics", 1000).collect()
    best = max(rows, key=lambda r: (r["accuracy"], r["weighted_precision"], [-ord(c) for c in r["classifier"]]))
    assert [r["classifier"] for r in rows if r["promoted"]] == [best["classifier"]] and len(rows) == 3
    # The next promotion stops before its number is recorded.
    spark.range(1).write.parquet(f"{scratch}/promoted/model=3/half")
    found = evaluation(scored(PromotedModel(spark, f"{scratch}/promoted").load(), C.good_bad_documents(holdout)), with_auc=False)
    assert (found["n"], found["accuracy"], found["weighted_precision"]) == tuple(best)[1:4]


def test_the_usual_width_has_the_usual_metrics(spark, sf_small):
    rows = comparison.compare_feature_widths(spark, sf_small).collect()
    assert [r["num_features"] for r in rows] == [10_000, 100_000] and rows[0]["n_buckets"] <= rows[1]["n_buckets"]
    usual = bayes.accuracy(spark, sf_small).first(), bayes.weighted_precision(spark, sf_small).first(), bayes.roc_auc(spark, sf_small).first()
    assert tuple(rows[0])[2:] == pytest.approx((usual[0]["n"], usual[0]["accuracy"], usual[1][0], usual[2]["auc"]))


def _metrics(label, prediction, score):
    precise = lambda c: (label == c).sum() * ((label == c) & (prediction == c)).sum() / max(1, (prediction == c).sum())
    good, bad = score[label == 1], score[label == 0]
    pairs = (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2
    return (label == prediction).mean(), (precise(0) + precise(1)) / len(label), pairs


def test_intervals_agree_with_a_plain_bootstrap(spark):
    """Scores have many ties."""
    rng = np.random.default_rng(52)
    label = (rng.random(240) < 0.7).astype(float)
    score = np.round(rng.normal(size=240) + label, 1)
    prediction = (score > 0.3).astype(float)
    rows = [(str(i), float(a), float(b), float(c)) for i, (a, b, c) in enumerate(zip(label, prediction, score, strict=True))]
    df = spark.createDataFrame([*rows, ("no label", None, 1.0, 9.0)], "_id string, label double, prediction double, score double")
    found = {r["metric"]: (r["lower"], r["upper"]) for r in metric_intervals(df).collect()}
    again = {r["metric"]: (r["lower"], r["upper"]) for r in metric_intervals(df.repartition(3, F.rand(1))).collect()}
    drawn = np.array([_metrics(label[i], prediction[i], score[i]) for i in rng.integers(0, 240, (4000, 240))])
    for k, metric in enumerate(("accuracy", "weighted_precision", "auc")):
        low, high = np.quantile(drawn[:, k], [0.025, 0.975])
        assert found[metric] == pytest.approx((low, high), abs=(high - low) / 10 + 1 / 240)
        assert found[metric] == again[metric] and 0 <= found[metric][0] <= found[metric][1] <= 1


def test_intervals_without_one_class(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0, 2.0), ("b", 1.0, 0.0, -1.0)], "_id string, label double, prediction double, score double")
    found = {r["metric"]: (r["lower"], r["upper"]) for r in metric_intervals(df, 50).collect()}
    assert found["auc"] == (None, None) and found["accuracy"] == (0.0, 1.0)
    assert metric_intervals(df.limit(0), 50).collect() == []
