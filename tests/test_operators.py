"""Ranking, sampling and metric operators against brute force on rows built here."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from revsift.operators import metrics as MT
from revsift.operators.ranking import global_rank, running_totals
from revsift.operators.sampling import balance_classes, flag_smallest_by_key, sample_balance_classes, smallest_by_key
from revsift.functions.keys import sort_key


def test_global_rank_matches_sorted_order(spark):
    rng = random.Random(3)
    rows = [(f"w{rng.randint(0, 500)}-{i}", rng.choice([1, 1, 1, 2, 3, 7, 50])) for i in range(3000)]
    df = spark.createDataFrame(rows, "word string, n long").repartition(5)
    ranked = global_rank(df, [F.col("n").desc(), F.col("word").asc()], "rank", num_ranges=6).collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0].encode("utf-8")))
    assert sorted((r["rank"], r["word"]) for r in ranked) == [(i + 1, w) for i, (w, _) in enumerate(want)]


def test_running_totals_with_ties_in_values(spark):
    rng = random.Random(5)
    rows = [(float(i), rng.randint(0, 3)) for i in range(1000)]
    df = spark.createDataFrame(rows, "s double, v long").repartition(4)
    got = {r["s"]: r["cum"] for r in running_totals(df, [F.col("s").asc()], {"cum": F.col("v")}, 5).collect()}
    acc = 0
    for s, v in rows:
        acc += v
        assert got[s] == acc


def test_smallest_by_key_is_exact_and_partition_free(spark):
    ids = [f"id{i:05d}" for i in range(2000)]
    df = spark.createDataFrame([(i,) for i in ids], "_id string")
    for n in (0, 1, 333, 1999, 2000, 5000):
        a = {r["_id"] for r in smallest_by_key(df.repartition(3), n).collect()}
        b = {r["_id"] for r in smallest_by_key(df.repartition(11), n).collect()}
        brute = df.select("_id", sort_key("_id", "cap").alias("k")).orderBy("k", "_id").limit(n)
        assert a == b == {r["_id"] for r in brute.collect()}
        assert len(a) == min(n, 2000)


def test_flag_marks_every_row_once(spark):
    df = spark.createDataFrame([(f"d{i}",) for i in range(500)], "_id string")
    flagged = flag_smallest_by_key(df, 120, total=500).collect()
    assert len(flagged) == 500 and sum(r["kept"] for r in flagged) == 120


def test_balance_fixture(spark):
    rows = [("1", 1.0), ("2", 1.0), ("3", 1.0), ("4", 0.0), ("5", 0.0), ("6", None)]
    df = spark.createDataFrame(rows, "_id string, label double")
    kept = {r["_id"] for r in balance_classes(df, positive=1.0).collect()}
    assert {"4", "5"} <= kept and len(kept & {"1", "2", "3"}) == 2 and "6" not in kept


def test_sampled_balance_keeps_all_when_positives_are_few(spark):
    rows = [(str(i), 5.0 if i < 10 else 1.0) for i in range(40)]
    df = spark.createDataFrame(rows, "_id string, label double")
    assert sample_balance_classes(df).count() == 40


PAIRS = [(0.0, 0.0), (0.0, 0.0), (0.0, 0.0), (1.0, 0.0), (2.0, 2.0), (2.0, 0.0)]


def test_weighted_precision_and_report(spark):
    df = spark.createDataFrame(PAIRS + [(None, 1.0)], "label double, prediction double")
    assert abs(MT.weighted_precision(df).first()[0] - 0.633333) < 1e-6
    acc = MT.accuracy(df).first()
    assert (acc["n"], acc["correct"]) == (6, 4) and abs(acc["accuracy"] - 4 / 6) < 1e-12
    report = {r["label"]: r for r in MT.class_report(df).collect()}
    assert report[1.0]["precision"] is None and report[1.0]["recall"] == 0.0


def test_accuracy_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None, 1.0)], "label double, prediction double")
    row = MT.accuracy(df).first()
    assert row["n"] == 0 and row["accuracy"] is None and row["test_error"] is None


SCORES = [(1.0, 0.9), (1.0, 0.8), (1.0, 0.6), (1.0, 0.4), (0.0, 0.7), (0.0, 0.4), (0.0, 0.1)]


def test_auc_with_a_tie(spark):
    df = spark.createDataFrame(SCORES, "label double, score double")
    row = MT.roc_auc(df).first()
    assert (row["n_pos"], row["n_neg"]) == (4, 3) and abs(row["auc"] - 0.791667) < 1e-6
    assert abs(MT.roc_auc_binned(df).first()["auc_approx"] - row["auc"]) <= 0.005


def test_auc_of_one_class_is_null(spark):
    df = spark.createDataFrame([(1.0, 0.3), (1.0, 0.2)], "label double, score double")
    assert MT.roc_auc(df).first()["auc"] is None


def test_roc_curve_laws_and_binned_area_on_many_scores(spark):
    rng = random.Random(9)
    rows = [(float(rng.random() < 0.3), round(rng.gauss(0, 1), 2)) for _ in range(5000)]
    df = spark.createDataFrame(rows, "label double, score double").repartition(4)
    curve = sorted(MT.roc_curve(df).collect(), key=lambda r: -r["threshold"])
    assert all(a["tp"] <= b["tp"] and a["fp"] <= b["fp"] for a, b in zip(curve, curve[1:]))
    n_pos = sum(1 for l, _ in rows if l == 1.0)
    assert (curve[-1]["tp"], curve[-1]["fp"]) == (n_pos, len(rows) - n_pos)
    pos = [s for l, s in rows if l == 1.0]
    neg = [s for l, s in rows if l == 0.0]
    brute = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert abs(MT.roc_auc(df).first()["auc"] - brute) < 1e-9
    assert abs(MT.roc_auc_binned(df).first()["auc_approx"] - brute) <= 0.005
