"""Naive Bayes models that follow the data: updated, cross-validated and replayed over time.

All three work on the counts of :mod:`revsift.operators.term_sums`, so documents are read and
hashed once, whatever the number of models.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.functions.dates import utc_quarter
from revsift.operators import term_sums as S
from revsift.operators.documents import labelled_documents
from revsift.operators.features import NUM_FEATURES
from revsift.plans import models as M
from revsift.plans.training import BINARY_LABELS, METRICS_SCHEMA, evaluation, settle
from revsift.sources.tables import VersionedTable, save_model

_MODEL = "all"


class NaiveBayesState:
    """What a Naive Bayes model has learned so far, as a table that new documents are added to.

    Below ``path``, ``sums`` holds the counts by class and bucket in numbered snapshots and
    ``ids`` the documents they count, one part for each update. An update writes its ids first
    and then commits the new counts, so a stop in between leaves the old state; the next update
    overwrites what the stopped one wrote. Its cost depends on the new documents, the feature
    width and the list of ids, never on the texts seen before.
    """

    def __init__(self, spark: SparkSession, path: str, num_features: int = NUM_FEATURES):
        self.spark, self.path, self.num_features = spark, path.rstrip("/"), num_features
        self.sums = VersionedTable(spark, f"{self.path}/sums")

    def known_ids(self) -> DataFrame | None:
        """``_id`` of every document counted so far; None before the first update."""
        version = self.sums.latest()
        if version is None:
            return None
        ids = self.spark.read.schema("_id string, part long").parquet(f"{self.path}/ids")
        return ids.where(F.col("part") <= version).select("_id")

    def fold_in(self, docs: DataFrame) -> int:
        """Add the labelled documents ``docs`` (``_id``, ``words``, ``label``; one row for each
        id) that are not in the state yet, and return the number of the new version."""
        known, version = self.known_ids(), (self.sums.latest() or 0) + 1
        fresh = docs if known is None else docs.join(known, "_id", "left_anti")
        part = f"{self.path}/ids/part={version}"
        fresh.select("_id").write.mode("overwrite").parquet(part)
        # The stored ids decide what is counted, also if the source changes meanwhile.
        stored = self.spark.read.schema("_id string").parquet(part)
        new = S.term_sums(docs.join(stored, "_id", "left_semi"), F.lit(_MODEL), self.num_features)
        old = self.sums.read()
        self.sums.commit(new if old is None else S.added(old, new), version)
        return version

    def _slots(self) -> tuple[DataFrame, list[float]]:
        sums = self.sums.read()
        counts = [] if sums is None else sums.where("bucket = -1").select("label").collect()
        if not counts:
            raise ValueError("the state has no labelled documents yet")
        labels = sorted(row["label"] for row in counts)
        one = self.spark.range(1).select(F.lit(_MODEL).alias("model"))
        return S.every_slot(sums, one, labels, self.num_features), labels

    def parameters(self, smoothing: float = 1.0) -> DataFrame:
        """``label``, ``bucket``, ``idf``, ``prior`` and ``theta``, as one fit over all documents
        counted so far would give."""
        slots, labels = self._slots()
        return S.parameters(slots, len(labels), smoothing, self.num_features).drop("model", "n")

    def model(self, smoothing: float = 1.0) -> PipelineModel:
        """The same as a pipeline of stock stages. The estimator is fitted on one weighted row for
        each class, its mean TF-IDF vector; these are as large as the model itself."""
        slots, labels = self._slots()
        rows = S.weighted(slots).toPandas().sort_values(["label", "bucket"])
        means = [
            (float(index), float(own["own"].iloc[0]), Vectors.dense(own["tf"] * own["idf"] / own["own"]))
            for index, (_, own) in enumerate(rows.groupby("label"))
        ]
        means = self.spark.createDataFrame(means, [M.LABEL_INDEX, "weight", "features"])
        fitted = M.naive_bayes(smoothing).setWeightCol("weight").fit(means)
        idf = Vectors.dense(rows["idf"].iloc[: self.num_features])
        scale = ElementwiseProduct(scalingVec=idf, inputCol="tf", outputCol="features")
        return PipelineModel([*M.text_stages(self.num_features), scale, fitted, *M.decoder_stages(labels)])


def update_naive_bayes(
    spark: SparkSession, state_dir: str, docs: DataFrame, model_dir: str, *, smoothing: float = 1.0, num_features: int = NUM_FEATURES
) -> NaiveBayesState:
    """Fold labelled documents into the state at ``state_dir`` and save the resulting model for
    scoring, replacing the one before."""
    state = NaiveBayesState(spark, state_dir, num_features)
    state.fold_in(docs)
    save_model(state.model(smoothing), model_dir)
    return state


def _binary_documents(collection: DataFrame, *columns: str) -> DataFrame:
    docs = labelled_documents(collection, "words", *columns)
    return docs.where(F.col("label").isin(*BINARY_LABELS)).drop("classify")


def _replayed(docs: DataFrame, model: Column, counts, num_features: int, smoothing: float) -> DataFrame:
    """``docs`` scored by the model that ``counts`` derives for each value of ``model``."""
    docs = docs.withColumn("model", model.cast("string"))
    sums = S.term_sums(docs, F.col("model"), num_features)
    models = docs.select("model").distinct()
    slots = counts(S.every_slot(sums, models, BINARY_LABELS, num_features))
    scorers = S.binary_scorers(S.parameters(slots, len(BINARY_LABELS), smoothing, num_features)).where("n > 0")
    return S.binary_scores(docs, scorers, models.count(), num_features)


def fold_of(key: str, folds: int) -> Column:
    """The fold that all rows with the same whole-number key share; null keys are in fold 0."""
    return F.coalesce(F.pmod(F.col(key), F.lit(folds)), F.lit(0)).cast("int")


def cross_validate_naive_bayes(
    spark: SparkSession,
    collection: DataFrame,
    predictions_dir: str,
    metrics_dir: str | None = None,
    *,
    folds: int = 5,
    smoothing: float = 1.0,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Score every good/bad document with a model fitted on the other folds: ``_id``, ``label``,
    ``fold``, ``score`` and ``prediction``, stored at ``predictions_dir``.

    Copies of a review share its ``comment_id`` and so a fold. A fold's model comes from the
    counts of all documents less those of the fold. ``metrics_dir`` gets one row for each fold
    and a last one (null fold) with the means; a metric that a fold leaves undefined is null.
    """
    docs = _binary_documents(collection, "comment_id").withColumn("fold", fold_of("comment_id", folds))
    out = _replayed(docs, F.col("fold"), S.of_the_others, num_features, smoothing)
    out = settle(spark, out.select("_id", "label", "fold", "score", "prediction"), predictions_dir)
    if metrics_dir:
        rows = [(fold, *evaluation(out.where(F.col("fold") == fold)).values()) for fold in range(folds)]
        report = spark.createDataFrame(rows, f"fold int, {METRICS_SCHEMA}")
        means = report.agg(F.sum("n").alias("n"), *[F.avg(c).alias(c) for c in report.columns[2:]])
        report = report.unionByName(means, allowMissingColumns=True)
        report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(metrics_dir)
    return out


def backtest_naive_bayes(
    collection: DataFrame, *, smoothing: float = 1.0, num_features: int = NUM_FEATURES
) -> DataFrame:
    """How well a model trained on all documents crawled before a quarter classifies those
    crawled in it: ``quarter``, ``n_train``, ``n_test``, ``accuracy``, ``weighted_precision`` and
    ``majority_share``, for every UTC quarter that has documents and is not the first."""
    docs = _binary_documents(collection, "crawled_at").where("crawled_at is not null")
    quarter = utc_quarter("crawled_at")
    scored = _replayed(docs, quarter, S.of_those_before, num_features, smoothing)
    cells = scored.groupBy("model", "label", "prediction").agg(F.max("n").alias("n_train"), F.count(F.lit(1)).alias("cell"))
    # Four rows a quarter at most from here on.
    per = lambda column, value: F.sum(F.when(F.col(column) == value, F.col("cell")).otherwise(0))
    both = lambda value: F.sum(F.when((F.col("label") == value) & (F.col("prediction") == value), F.col("cell")).otherwise(0))
    sums = cells.groupBy("model").agg(
        F.max("n_train").alias("n_train"), F.sum("cell").alias("n_test"),
        *[f(v).alias(f"{name}_{v:.0f}") for v in BINARY_LABELS
          for name, f in (("true", lambda v: per("label", v)), ("predicted", lambda v: per("prediction", v)), ("right", both))],
    )
    precision = lambda v: F.when(F.col(f"predicted_{v}") > 0, F.col(f"true_{v}") * F.col(f"right_{v}") / F.col(f"predicted_{v}")).otherwise(0.0)
    return sums.select(
        F.col("model").cast("date").alias("quarter"), "n_train", "n_test",
        ((F.col("right_0") + F.col("right_1")) / F.col("n_test")).alias("accuracy"),
        ((precision(0) + precision(1)) / F.col("n_test")).alias("weighted_precision"),
        (F.greatest("true_0", "true_1") / F.col("n_test")).alias("majority_share"),
    )
