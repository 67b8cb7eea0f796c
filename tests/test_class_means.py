"""Naive Bayes fitted from one weighted row per class equals the fit on every row."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import DenseVector, SparseVector

from revsift.operators.features import class_means
from revsift.plans import models as M

WIDTH = 6
ROWS = [
    (0.0, SparseVector(WIDTH, [0, 3], [1.5, 2.0])),
    (0.0, SparseVector(WIDTH, [], [])),  # a document without tokens
    (0.0, DenseVector([0.0, 0.25, 0.0, 0.0, 0.0, 4.0])),
    (1.0, SparseVector(WIDTH, [1, 5], [3.0, 0.5])),
    (1.0, SparseVector(WIDTH, [1], [7.25])),
    (2.0, SparseVector(WIDTH, [], [])),  # a class whose documents are all empty
]


def _frame(spark):
    return spark.createDataFrame(ROWS, ["label_index", "features"])


def test_class_means_sum_back_to_class_sums(spark):
    got = {r["label_index"]: (r["features"].toArray() * r["weight"], r["weight"]) for r in
           class_means(_frame(spark), "label_index", "features", WIDTH).collect()}
    for c in (0.0, 1.0, 2.0):
        vectors = [v.toArray() for lbl, v in ROWS if lbl == c]
        assert got[c][1] == len(vectors)
        assert np.allclose(got[c][0], np.sum(vectors, axis=0), rtol=0, atol=1e-12)


def test_fit_equals_the_stock_estimator(spark):
    """However the rows are dealt out, and also with dense rows and empty documents."""
    df = _frame(spark)
    for smoothing in (1.0, 0.5):
        classifier = M.naive_bayes(smoothing)
        direct = NaiveBayes(labelCol=M.LABEL_INDEX, smoothing=smoothing, modelType="multinomial").fit(df)
        for rows in (df, df.repartition(3)):
            pooled = M.fit_naive_bayes(classifier, rows, WIDTH)
            assert np.allclose(direct.pi.toArray(), pooled.pi.toArray(), rtol=0, atol=1e-12)
            assert np.allclose(direct.theta.toArray(), pooled.theta.toArray(), rtol=0, atol=1e-12)
