"""Naive Bayes reports, training and scoring jobs against their reference SQL."""

from __future__ import annotations

import pytest

from revsift.jobs import bayes as B
from revsift.jobs import scoring as P
from revsift.jobs import training as T
from tests.compare import assert_same_rows

CASES = [
    (B.fit_naive_bayes, B.NAIVE_BAYES_PARAMETERS_SQL),
    (B.predict_naive_bayes, B.HOLDOUT_SCORES_SQL),
    (B.select_predictions, B.HOLDOUT_PREDICTIONS_SQL),
    (B.preview_predictions, B.HOLDOUT_PREVIEW_SQL),
    (B.save_load_roundtrip, B.ROUNDTRIP_SQL),
    (B.confusion_counts, B.CONFUSION_SQL),
    (B.accuracy, B.ACCURACY_SQL),
    (B.class_report, B.CLASS_REPORT_SQL),
    (B.weighted_precision, B.WEIGHTED_PRECISION_SQL),
    (B.roc_auc, B.ROC_AUC_SQL),
    (B.roc_curve, B.ROC_CURVE_SQL),
    (B.naive_bayes_class_terms, B.CLASS_TERMS_SQL),
    (T.train_naive_bayes, T.GOOD_BAD_TRAINING_SQL),
    (T.review_entry_slice, T.TEST_SIDE_CONFUSION_SQL),
    (T.train_naive_bayes_rated, T.RATING_TRAINING_SQL),
    (T.rating_confusion_counts, T.RATING_CONFUSION_SQL),
    (T.train_naive_bayes_balanced, T.BALANCED_RATING_TRAINING_SQL),
    (P.validate_naive_bayes, P.HOLDOUT_VALIDATION_SQL),
    (P.score_pending_naive_bayes, P.PENDING_SCORES_SQL),
    (P.score_pending_batch_idf, P.BATCH_IDF_SCORES_SQL),
    (P.idf_scope_disagreements, P.IDF_SCOPE_SQL),
    (P.sku_predicted_sentiment, P.PRODUCT_SENTIMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_mid, duck_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), duck_mid.sql(sql).fetchall(), digits=6)

