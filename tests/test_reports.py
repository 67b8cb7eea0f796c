"""Reports without a single reference statement: approximate sketches within their error
bounds, chi-square against a brute-force contingency table, jobs against their laws."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from revsift.jobs import collections as C
from revsift.jobs import features as X
from revsift.jobs import sampling as S
from revsift.jobs import training as T
from revsift.jobs import vocabulary as V


def _exact_words(duck_mid):
    return dict(duck_mid.sql(V.WORD_COUNTS_SQL).fetchall())


def test_approx_top_words_bounds(spark, sf_mid, duck_mid):
    exact = _exact_words(duck_mid)
    total = sum(exact.values())
    c100 = sorted(exact.values(), reverse=True)[99]
    got = {r["word"]: r["n_est"] for r in V.approx_top_words(spark, sf_mid).collect()}
    assert len(got) == 100
    assert all(abs(n - exact[w]) <= 0.001 * total for w, n in got.items())
    assert all(w in got for w, n in exact.items() if n >= c100 + 0.002 * total)
    assert all(exact[w] >= c100 - 0.002 * total for w in got)


def test_approx_vocabulary_size_bounds(spark, sf_mid, duck_mid):
    row = V.approx_vocabulary_size(spark, sf_mid).first()
    n_words = len(_exact_words(duck_mid))
    from revsift.functions.text import tokens_duckdb_sql

    n_tokens = duck_mid.sql(
        f"SELECT count(DISTINCT t) FROM (SELECT unnest({tokens_duckdb_sql()}) AS t FROM review_corpus)"
    ).fetchall()[0][0]
    assert abs(row["n_words_est"] - n_words) <= 0.02 * n_words
    assert abs(row["n_tokens_est"] - n_tokens) <= 0.02 * n_tokens


def test_chi_square_statistic_and_dof_by_brute_force(spark, sf_small):
    weights, m = X.featurized(spark, sf_small)
    rows = weights.collect()
    labels = {r["_id"]: r["label"] for r in X._labelled(spark, sf_small, "polar_reviews").collect()}
    scores = {r["bucket"]: r for r in X.chi_square_select(spark, sf_small).collect()}
    assert sum(r["selected"] for r in scores.values()) == 2
    by_bucket: dict = {}
    for r in rows:
        by_bucket.setdefault(r["bucket"], {})[r["_id"]] = r["weight"]
    classes = sorted(set(labels.values()))
    for bucket in list(by_bucket)[:40]:
        values = [by_bucket[bucket].get(d, 0.0) for d in labels]
        cats = sorted(set(values))
        table = np.zeros((len(cats), len(classes)))
        for d, v in zip(labels, values):
            table[cats.index(v), classes.index(labels[d])] += 1
        expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
        stat = float(((table - expected) ** 2 / expected).sum())
        assert abs(scores[bucket]["statistic"] - stat) < 1e-6
        assert scores[bucket]["dof"] == (len(cats) - 1) * (len(classes) - 1)
    best = sorted(scores.values(), key=lambda r: r["p_value"])[1]["p_value"]
    assert all(r["p_value"] <= best for r in scores.values() if r["selected"])


def test_split_bounds_and_class_mix(spark, sf_mid):
    sides = S.train_test_split(spark, sf_mid).collect()
    n = len(sides)
    n_train = sum(r["side"] == "train" for r in sides)
    assert abs(n_train - 0.7 * n) <= 4 * math.sqrt(0.21 * n)
    for label in {r["label"] for r in sides}:
        members = [r for r in sides if r["label"] == label]
        k = len(members)
        assert abs(sum(r["side"] == "train" for r in members) - 0.7 * k) <= 4 * math.sqrt(0.21 * k)


def test_sampled_balance_bound(spark, sf_mid):
    counts = dict(Counter(r["label"] for r in S._labelled(spark, sf_mid, "rated_reviews").collect()))
    p = counts[5.0]
    q = sum(v for k, v in counts.items() if k != 5.0)
    kept = [r for r in S.sample_balance_classes(spark, sf_mid).collect() if r["label"] == 5.0]
    assert abs(len(kept) - q) <= 4 * math.sqrt(q) if p > q else len(kept) == p


def test_clean_and_quarantine_cover_every_document(spark, sf_mid):
    clean = C.load_labelled_polar(spark, sf_mid)
    base = clean.inputFiles()[0].rsplit("/clean/", 1)[0].replace("file:", "")
    quarantine = spark.read.parquet(f"{base}/quarantine")
    ids = {r["_id"] for r in spark.read.parquet(f"{sf_mid}/polar_reviews.parquet").select("_id").distinct().collect()}
    clean_ids = {r["_id"] for r in clean.select("_id").collect()}
    bad = {r["_id"]: r["reason"] for r in quarantine.collect()}
    assert clean_ids.isdisjoint(bad) and clean_ids | set(bad) == ids
    assert set(bad.values()) <= {"missing_label", "bad_label"}


def test_svm_and_tree_beat_the_majority_class(spark, sf_mid):
    svm = T.train_linear_svm(spark, sf_mid).where("side = 'test'").collect()
    tree = T.train_decision_tree(spark, sf_mid).where("side = 'test'").collect()
    for out in (svm, tree):
        counts = Counter(r["label"] for r in out)
        majority = max(counts.values()) / len(out)
        accuracy = sum(r["label"] == r["prediction"] for r in out) / len(out)
        assert accuracy >= majority


def test_sweep_shares_one_split(spark, sf_small):
    rows = T.sweep_linear_svm(spark, sf_small).collect()
    assert len(rows) == 3 and len({r["n_test"] for r in rows}) == 1


def test_variants_share_one_test_side(spark, sf_small):
    rows = T.compare_naive_bayes_variants(spark, sf_small).collect()
    assert len(rows) == 4 and len({r["n_test"] for r in rows}) == 1
    plain = [r for r in rows if not r["balanced"] and r["select_k"] is None][0]
    rated = T.train_naive_bayes_rated(spark, sf_small).where("side = 'test'").collect()
    assert abs(plain["accuracy"] - sum(r["label"] == r["prediction"] for r in rated) / len(rated)) < 1e-12


def test_balanced_training_keeps_min_fives(spark, sf_small):
    out = T.train_naive_bayes_balanced(spark, sf_small).collect()
    train = [r for r in out if r["side"] in ("train", "dropped")]
    fives = sum(r["label"] == 5.0 for r in train)
    others = sum(r["label"] != 5.0 for r in train)
    kept = sum(r["label"] == 5.0 and r["side"] == "train" for r in out)
    assert kept == min(fives, others)
    assert all(r["label"] == 5.0 for r in out if r["side"] == "dropped")


def test_indexed_tree_predicts_seen_labels(spark, sf_small):
    out = T.train_indexed_tree(spark, sf_small).collect()
    seen = {r["label"] for r in out if r["side"] == "train"}
    assert {r["predicted_label"] for r in out} <= seen


def test_tree_reports_cover_the_test_side(spark, sf_small):
    nodes = T.fit_decision_tree(spark, sf_small).collect()
    leaves = T.tree_leaf_report(spark, sf_small).collect()
    assert sum(n["is_leaf"] for n in nodes) == len(leaves)
    n_test = T.train_decision_tree(spark, sf_small).where("side = 'test'").count()
    assert sum(r["n_rows"] for r in leaves) == n_test


def test_smoothing_sweep_shares_one_split(spark, sf_small):
    rows = T.naive_bayes_smoothing_sweep(spark, sf_small).collect()
    assert len(rows) == 5 and len({r["n_test"] for r in rows}) == 1
    plain = [r for r in rows if r["smoothing"] == 1.0][0]
    out = T.train_naive_bayes(spark, sf_small).where("side = 'test'").collect()
    assert abs(plain["accuracy"] - sum(r["label"] == r["prediction"] for r in out) / len(out)) < 1e-12


def test_heavy_hitter_summary_undercounts_within_bound():
    import random

    import pandas as pd

    from revsift.operators.vocabulary import _heavy_hitters

    rng = random.Random(7)
    words = [f"w{min(int(rng.paretovariate(1.2)), 400)}" for _ in range(5000)] + ["", " ", "ＯＫ"] * 30
    rng.shuffle(words)
    batches = [pd.DataFrame({"word": words[i : i + 700]}) for i in range(0, len(words), 700)]
    capacity = 20
    (summary,) = list(_heavy_hitters(capacity)(iter(batches)))
    exact = Counter(words)
    est = dict(zip(summary["word"], summary["n"]))
    assert len(est) <= capacity
    bound = len(words) / (capacity + 1)
    for w, n in exact.items():
        assert 0 <= n - est.get(w, 0) <= bound
