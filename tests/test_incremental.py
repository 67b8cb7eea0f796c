"""Models from added and subtracted counts against separate fits of the stock estimators."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from revsift.jobs import updates
from revsift.operators.bayes import naive_bayes_parameters
from revsift.plans import incremental as I
from revsift.plans import models as M
from revsift.plans.training import binary_columns, scored
from revsift.sources.collections import REVIEW_SCHEMA
from revsift.sources.tables import load_model
from tests.compare import assert_same_rows

WIDTH = 50
# Made-up reviews: (id, comment_id, words, label, month of 2024 crawled in).
REVIEWS = [
    ("a", 1, ["good", "phone"], "1", 1), ("b", 2, ["bad", "phone"], "0", 1), ("c", 3, ["good", "Good", None], "1", 2),
    ("d", None, [], "1", 4), ("e", 7, None, "0", 5), ("f", -4, ["bad", "broken", "screen"], "0", 5),
    ("g", 11, ["fine", "screen"], "1.0", 5), ("h", 12, ["good"], "N/A", 5), ("i", 13, ["so", "so"], "3", 8),
    ("j", 14, ["bad", "bad", "bad"], "0", 11), ("k", 15, ["good", "screen"], "1", 11), ("k", 15, ["good", "screen"], "1", 11),
]


def _reviews(spark, rows=REVIEWS):
    return spark.createDataFrame(
        [(i, c, 1, w, label, None, datetime(2024, month, 1)) for i, c, w, label, month in rows], REVIEW_SCHEMA
    )


def _documents(spark, rows=REVIEWS):
    return I._binary_documents(_reviews(spark, rows)).select("_id", "words", "label")


def _rows(df, *columns):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df.select(*columns).collect())


@pytest.mark.parametrize("job,sql", [
    (updates.update_naive_bayes, updates.UPDATED_PARAMETERS_SQL),
    (updates.cross_validate_naive_bayes, updates.CROSS_VALIDATION_SQL),
    (updates.backtest_naive_bayes, updates.QUARTERS_SQL),
], ids=["update", "cross-validation", "backtest"])
def test_jobs_match_reference_sql(spark, tables, job, sql):
    folder, con = tables
    assert_same_rows(job(spark, folder), con.sql(sql).fetchall())


def test_updates_in_any_order_equal_one_fit(spark, scratch):
    docs = _documents(spark).cache()
    whole = M.fit_model(docs, M.naive_bayes(1.0), num_features=WIDTH)
    want = _rows(naive_bayes_parameters(spark, whole), "label", "bucket", "prior", "theta")
    first, rest = docs.where("_id in ('a', 'b', 'j')"), docs.where("_id not in ('a', 'b')")
    for number, batches in enumerate([[docs], [first, rest], [rest, first, rest, docs]]):
        for batch in batches:
            state = I.update_naive_bayes(spark, f"{scratch}/{number}", batch, f"{scratch}/{number}-model", num_features=WIDTH)
        assert _rows(state.parameters(), "label", "bucket", "prior", "theta") == want
        loaded = load_model(f"{scratch}/{number}-model")
        assert _rows(naive_bayes_parameters(spark, loaded), "label", "bucket", "prior", "theta") == want
        assert _rows(binary_columns(scored(loaded, docs)), "_id", "score") == _rows(binary_columns(scored(whole, docs)), "_id", "score")


def test_a_stopped_update_leaves_the_old_state(spark, scratch):
    docs = _documents(spark)
    state = I.NaiveBayesState(spark, scratch, WIDTH)
    state.fold_in(docs.where("_id < 'f'"))
    before = _rows(state.parameters(), "label", "bucket", "theta")
    # What an update has written when it stops before its commit.
    docs.select("_id").write.parquet(f"{scratch}/ids/part=2")
    assert _rows(state.parameters(), "label", "bucket", "theta") == before
    state.fold_in(docs)
    once = I.NaiveBayesState(spark, f"{scratch}-once", WIDTH)
    once.fold_in(docs)
    assert _rows(state.parameters(), "label", "bucket", "theta") == _rows(once.parameters(), "label", "bucket", "theta")
    with pytest.raises(ValueError):
        I.NaiveBayesState(spark, f"{scratch}-none", WIDTH).parameters()


def test_a_label_changes_no_score_in_its_own_fold(spark, scratch):
    run = lambda rows, name: {
        r["_id"]: r for r in I.cross_validate_naive_bayes(spark, _reviews(spark, rows), f"{scratch}/{name}", f"{scratch}/{name}-metrics", num_features=WIDTH).collect()
    }
    before = run(REVIEWS, "before")
    after = run([(i, c, w, "1" if i == "f" else label, m) for i, c, w, label, m in REVIEWS], "after")
    assert set(before) == set("abcdefgjk") and {before[i]["fold"] for i in "df"} == {0, 1}
    assert all(before[i]["score"] == after[i]["score"] for i in before if before[i]["fold"] == before["f"]["fold"])
    assert any(before[i]["score"] != after[i]["score"] for i in before)
    metrics = spark.read.json(f"{scratch}/before-metrics").collect()
    assert len(metrics) == 6 and [r["n"] for r in metrics if r["fold"] is None] == [len(before)]


def test_every_quarter_equals_a_fit_of_its_own(spark):
    rows = {str(r["quarter"]): r for r in I.backtest_naive_bayes(_reviews(spark), num_features=WIDTH).collect()}
    docs = I._binary_documents(_reviews(spark), "crawled_at").cache()
    assert set(rows) == {"2024-04-01", "2024-10-01"}
    for quarter, row in rows.items():
        train, test = docs.where(F.col("crawled_at") < quarter), docs.where(F.col("crawled_at") >= quarter)
        test = test.where(F.col("crawled_at") < F.add_months(F.lit(quarter), 3))
        found = scored(M.fit_model(train, M.naive_bayes(1.0), num_features=WIDTH), test).collect()
        assert (row["n_train"], row["n_test"]) == (train.count(), len(found))
        assert row["accuracy"] == sum(r["label"] == r["prediction"] for r in found) / len(found)
    early = I.backtest_naive_bayes(_reviews(spark, [r for r in REVIEWS if r[4] < 7]), num_features=WIDTH).collect()
    assert early == [rows["2024-04-01"]]


def test_without_documents(spark, scratch):
    nothing = _reviews(spark, [])
    assert I.backtest_naive_bayes(nothing, num_features=WIDTH).collect() == []
    assert I.cross_validate_naive_bayes(spark, nothing, os.path.join(scratch, "none"), num_features=WIDTH).collect() == []
