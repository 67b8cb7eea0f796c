"""Merged training sets, the labelling queue and neighbouring words."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import pytest

from revsift.jobs import curation
from revsift.operators.neighbours import neighbouring_tokens
from revsift.plans import curation as C
from revsift.plans import models as M
from revsift.sources.collections import REVIEW_SCHEMA
from tests.compare import assert_same_rows


def _reviews(spark, rows):
    """Made-up reviews: (id, comment_id, words, label, day of January 2024 crawled on)."""
    return spark.createDataFrame(
        [(i, c, 1, words and words.split(" "), label, None, datetime(2024, 1, day)) for i, c, words, label, day in rows], REVIEW_SCHEMA
    )


@pytest.mark.parametrize("job,sql", [
    (curation.build_training_set, curation.TRAINING_SET_SQL),
    (curation.queue_reviews_to_label, curation.LABEL_QUEUE_SQL),
    (curation.find_phrases, curation.PHRASES_SQL),
], ids=["training set", "label queue", "phrases"])
def test_jobs_match_reference_sql(spark, tables, job, sql):
    folder, con = tables
    assert_same_rows(job(spark, folder), con.sql(sql).fetchall())


def test_majority_decides_and_contradictions_are_set_aside(spark, scratch):
    polar = _reviews(spark, [
        ("a", 1, "Good phone", "1", 1), ("a", 1, "Good phone", "1", 1), ("b", 1, "good phone", "0", 2), ("c", None, "so so", "1", 1),
        ("d", 4, "held out", "1", 1), ("e", 5, None, "1", 1), ("f", 6, "other", "7", 1), ("g", 7, "fine", "1", 1), ("h", 7, "fine now", "", 9),
    ])
    rated = _reviews(spark, [("a", 1, "good phone", "3", 1), ("r", 2, "good phone", "5", 1), ("s", 3, "so so", "4", 1), ("t", 4, "phone good", "5", 1)])
    holdout = _reviews(spark, [("x", 9, "HELD out", "0", 1)])
    for _ in range(2):
        rows = C.build_training_set(spark, polar, rated, holdout, f"{scratch}/set", f"{scratch}/disputed").collect()
        assert {(" ".join(r["tokens"]), *r[1:]) for r in rows} == {("good phone", 0.0, 1, 2), ("phone good", 1.0, 1, 0), ("fine", 1.0, 1, 0)}
        assert [tuple(r) for r in spark.read.parquet(f"{scratch}/disputed").collect()] == [(["so", "so"], 1, 1)]


def test_queue_holds_every_open_text_once(spark):
    polar = _reviews(spark, [("a", 1, "good good", "1", 1), ("b", 2, "bad", "0", 1), ("c", 3, "odd", "", 1)])
    model = M.fit_model(C.labelled_documents(polar, "words"), M.naive_bayes(1.0), num_features=50)
    pending = _reviews(spark, [
        ("p", 1, "good bad", None, 1), ("q", 2, "Good BAD", "", 1), ("r", 3, "good", None, 1), ("s", 3, "good good good", "junk", 2),
        ("t", 4, "bad", None, 1), ("u", 5, "good bad", "1", 1), ("v", 6, None, None, 1), ("w", 7, "odd", None, 1), ("w", 7, "odd", None, 1),
    ])
    rows = C.queue_reviews_to_label(model, polar, pending).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]
    assert {(r["_id"], r["n_reviews"]) for r in rows} == {("p", 2), ("s", 1), ("w", 1)}
    assert [abs(r["score"]) for r in rows] == sorted(abs(r["score"]) for r in rows) and rows[-1]["_id"] == "s"
    assert C.queue_reviews_to_label(model, polar, pending.limit(0)).collect() == []


def test_neighbouring_tokens_against_plain_counts(spark):
    texts = [["a", "a", "a"], ["new", "york", "a"], ["in", "new", "york"], [], ["new"], ["a", "new", "york", "in", "a"], ["in", "a"]]
    pairs = Counter(pair for text in texts for pair in zip(text, text[1:]))
    left, right, total = Counter(), Counter(), sum(pairs.values())
    for (a, b), n in pairs.items():
        left[a] += n
        right[b] += n
    want = {
        (a, b): (n, left[a], right[b], pytest.approx(math.log(n * total / (left[a] * right[b])) / math.log(total / n)))
        for (a, b), n in pairs.items() if n >= 2 and n * total > left[a] * right[b]
    }
    docs = spark.createDataFrame([(t,) for t in texts], "tokens array<string>")
    rows = neighbouring_tokens(docs, min_count=2).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in rows} == want and want[("new", "york")][3] == pytest.approx(1)
    assert neighbouring_tokens(docs.limit(0)).collect() == []
