"""Complaint trends and calibrated probabilities."""

from __future__ import annotations

import random
from datetime import date, datetime
from fractions import Fraction
from math import comb

import pytest

from revsift.jobs import monitoring
from revsift.jobs.bayes import holdout_scores
from revsift.operators.chance import at_least
from revsift.plans.calibration import CalibratedClassifier, fit_calibration
from revsift.plans.trends import rising_complaints
from tests.compare import assert_same_rows


def test_rising_complaints_match_reference_sql(spark, tables):
    folder, con = tables
    assert_same_rows(monitoring.rising_complaints(spark, folder), con.sql(monitoring.RISING_COMPLAINTS_SQL).fetchall())


def test_chances_equal_exact_fractions():
    rng = random.Random(7)
    cases = [(1, 1, 1, 13), (0, 5, 0, 5), (3, 3, 3, 3), (900, 1000, 1000, 9000), (120, 3000, 700, 20000), (2, 6000, 30, 12000)]
    for _ in range(300):
        total = rng.randint(1, 60)
        drawn, marked = rng.randint(0, total), rng.randint(0, total)
        cases.append((rng.randint(max(0, drawn + marked - total), min(drawn, marked)), drawn, marked, total))
    for found, drawn, marked, total in cases:
        ways = sum(comb(marked, k) * comb(total - marked, drawn - k) for k in range(found, min(drawn, marked) + 1))
        want = float(Fraction(ways, comb(total, drawn)))
        assert at_least(found, drawn, marked, total) == pytest.approx(want, rel=1e-9, abs=1e-290), (found, drawn, marked, total)
    assert 0.4 < at_least(10**8, 10**9, 10**9, 10**10) < 0.6


def test_months_are_compared_with_all_earlier_ones(spark):
    rows = [(1, datetime(2024, 1, d), 1.0) for d in range(1, 13)] + [(1, datetime(2024, 4, 30, 23, 59), 0.0), (1, None, 0.0), (2, datetime(2024, 4, 1), 0.0)]
    found = rising_complaints(spark.createDataFrame(rows, "sku_id long, created_at timestamp, prediction double")).collect()
    assert [tuple(r) for r in found] == [(1, date(2024, 4, 1), 1, 1, 12, 0, pytest.approx(1 / 13))]


def _pooled(points):
    """Least-squares non-falling fit of (score, label) by merging neighbours that fall."""
    blocks = []
    for score in sorted({s for s, _ in points}):
        own = [label for s, label in points if s == score]
        blocks.append([[score], sum(own), len(own)])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            scores, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + scores, blocks[-1][1] + total, blocks[-1][2] + n]
    return {score: total / n for scores, total, n in blocks for score in scores}


def test_calibration_is_the_best_non_falling_fit(spark):
    rng = random.Random(3)
    for points in ([(1.0, 0.0), (2.0, 1.0), (3.0, 0.0), (4.0, 1.0)], [(round(s, 1) / 4, float(rng.random() < s / 9)) for s in (rng.uniform(0, 9) for _ in range(400))]):
        rows = points + [(0.5, None), (0.5, 3.0)]
        fitted = fit_calibration(spark.createDataFrame(rows, "score double, label double").repartition(5))
        want = _pooled(points)
        asked = spark.createDataFrame([(s,) for s in want] + [(1.5,)], "point double")
        got = {r["point"]: r["p_good"] for r in fitted.transform(asked).collect()}
        assert all(got[s] == pytest.approx(want[s]) for s in want)
        assert len(want) > 4 or got[1.5] == pytest.approx(0.25)
    with pytest.raises(ValueError):
        fit_calibration(spark.createDataFrame([(0.5, None)], "score double, label double"))


def test_calibrated_probabilities_follow_the_scores(spark, tables, scratch):
    folder, _ = tables
    rows = sorted((r["score"], r["p_good"]) for r in monitoring.calibrate_naive_bayes(spark, folder).collect())
    assert rows and all(a[1] <= b[1] for a, b in zip(rows, rows[1:]))
    known = [r for r in holdout_scores(spark, folder).collect() if r["label"] in (0.0, 1.0)]
    want = _pooled([(round(r["score"], 9), r["label"]) for r in known])
    assert sum(want[round(r["score"], 9)] for r in known) == pytest.approx(sum(r["label"] for r in known))
    low, high = min(want), max(want)
    assert all(p == pytest.approx(want[low]) for s, p in rows if s <= low) and all(p == pytest.approx(want[high]) for s, p in rows if s >= high)


def test_model_and_calibration_are_saved_as_one(spark, sf_small, scratch):
    docs = monitoring.holdout_documents(spark, sf_small).cache()
    fitted = CalibratedClassifier.fit(monitoring.full_model(spark, sf_small), docs)
    fitted.save(f"{scratch}/model")
    again = CalibratedClassifier.load(f"{scratch}/model").score(docs)
    assert again.columns == ["_id", "words", "label", "score", "p_1", "p_good"]
    assert_same_rows(again, [tuple(r) for r in fitted.score(docs).collect()])
    # Over the documents it was fitted on, the calibration keeps the share of good ones.
    means = again.selectExpr("avg(label) AS label", "avg(p_good) AS p_good").first()
    assert means["label"] == pytest.approx(means["p_good"])
