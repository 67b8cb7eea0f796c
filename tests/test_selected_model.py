"""Two-slot Naive Bayes: given the slots the model selected, its scores equal Naive Bayes
fitted in SQL on those two slots alone."""

from __future__ import annotations

from pyspark.ml.feature import UnivariateFeatureSelectorModel

from revsift.jobs.features import POLAR_LABELLED_CTE, term_counts_sql
from revsift.jobs.training import SIDE_SQL
from revsift.operators.bayes import binary_scores_sql, naive_bayes_apply_sql, naive_bayes_fit_sql
from revsift.plans import models as M
from revsift.plans import training as T
from revsift.sources.tables import load_model
from tests.compare import assert_same_rows


def _restricted(buckets):
    keep = ", ".join(str(b) for b in buckets)

    def tf_sql(name):
        full = term_counts_sql(name).replace(f"{name}_tf AS (", f"{name}_tf_all AS (")
        return f"{full},\n{name}_tf AS (SELECT * FROM {name}_tf_all WHERE bucket IN ({keep}))"

    return tf_sql


def test_selected_model_matches_sql_on_its_slots(spark, sf_mid, duck_mid, scratch):
    out = T.train_naive_bayes(
        spark, f"{sf_mid}/polar_reviews.parquet", f"{scratch}/model", select_k=2, predictions_dir=f"{scratch}/p"
    )
    selected = sorted(M.stage_of(load_model(f"{scratch}/model"), UnivariateFeatureSelectorModel).selectedFeatures)
    assert len(selected) == 2
    tf = _restricted(selected)
    sql = f"""WITH {POLAR_LABELLED_CTE},
sides AS (SELECT *, {SIDE_SQL} AS side FROM pl),
tr AS (SELECT _id, words, label FROM sides WHERE side = 'train'),
{naive_bayes_fit_sql("tr", tf)},
{naive_bayes_apply_sql("tr", "pl", tf, width=2)},
{binary_scores_sql("pl")}
SELECT _id, label, side, prediction, score FROM sides JOIN pl_bin USING (_id)"""
    got = T.binary_columns(out).select("_id", "label", "side", "prediction", "score")
    assert_same_rows(got, duck_mid.sql(sql).fetchall())
