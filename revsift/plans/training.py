"""Training plans: split, featurize, fit, score, evaluate and save.

Each plan reads a labelled collection with its declared schema, keeps one row per
document with a usable label, assigns sides by hashed id, fits one whole pipeline on the
training side and scores every labelled document with it. Test-side metrics are written
as a one-row table next to the model.
"""

from __future__ import annotations

import math
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF, IndexToString, SQLTransformer, StringIndexer, VectorIndexer, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.functions.text import tokens
from revsift.operators.documents import labelled_documents
from revsift.operators.metrics import accuracy, class_report, roc_auc
from revsift.operators.sampling import flag_balanced, group_aware_split, train_test_split
from revsift.operators.trees import splitting_slots
from revsift.plans import models as M
from revsift.sources.collections import read_collection
from revsift.sources.tables import save_model, write_table

BINARY_LABELS = [0.0, 1.0]


def labelled_split(
    spark: SparkSession, collection: str | DataFrame, train_share: float = 0.7, seed: int = 42
) -> DataFrame:
    """Distinct labelled documents of ``collection`` with their ``side``."""
    docs = labelled_documents(read_collection(spark, collection), "words")
    return train_test_split(docs.select("_id", "words", "label"), train_share, seed)


def grouped_split(
    spark: SparkSession, collection: str | DataFrame, train_share: float = 0.7, seed: int = 42
) -> DataFrame:
    """Distinct labelled documents of ``collection`` with a ``side`` that every document
    linked to them by shop review id or token sequence shares (no text on both sides)."""
    docs = labelled_documents(read_collection(spark, collection), "comment_id", "words")
    split = group_aware_split(
        docs.select("_id", "comment_id", "words", "label", tokens("words").alias("tokens")), train_share, seed
    )
    return split.select("_id", "words", "label", "side")


def balanced_sides(docs: DataFrame, positive: float = 5.0) -> DataFrame:
    """Undersamples ``positive`` documents on the training side only: training rows it
    removes get side ``'dropped'``; the test side is untouched."""
    train = flag_balanced(docs.where(F.col("side") == "train"), positive, flag="_kept")
    train = train.withColumn("side", F.when(F.col("_kept"), "train").otherwise("dropped")).drop("_kept")
    return docs.where(F.col("side") == "test").unionByName(train)


def scored(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """``docs`` plus ``raw`` (array of per-class scores), ``probability`` (array or null)
    and ``prediction`` (the original label)."""
    out = model.transform(docs)
    prob = vector_to_array("probability") if "probability" in out.columns else F.lit(None).cast("array<double>")
    keep = [c for c in docs.columns]
    return out.select(
        *keep,
        vector_to_array("rawPrediction").alias("raw"),
        prob.alias("probability"),
        F.col("predicted_label").alias("prediction"),
    )


def binary_columns(df: DataFrame) -> DataFrame:
    """Adds ``raw_0``, ``raw_1``, ``score = raw_1 - raw_0`` and ``p_1``."""
    second = F.lit(2)
    return (
        df.withColumn("raw_0", F.try_element_at("raw", F.lit(1)))
        .withColumn("raw_1", F.try_element_at("raw", second))
        .withColumn("score", F.col("raw_1") - F.col("raw_0"))
        .withColumn("p_1", F.try_element_at("probability", second))
    )


def evaluation(test: DataFrame, with_auc: bool = True) -> dict:
    """Test-side metrics as plain numbers: n, accuracy, weighted precision and, for good/bad
    labels, the area under the ROC curve of ``score``. The per-class counts come from one
    aggregation with one row per class."""
    per_class = class_report(test).collect()
    n = sum(r["support"] for r in per_class)
    correct = sum(r["correct"] for r in per_class)
    acc = correct / n if n else None
    weighted = (
        sum(r["support"] * r["correct"] / r["predicted"] for r in per_class if r["predicted"]) / n if n else None
    )
    out = {
        "n": int(n),
        "accuracy": acc,
        "test_error": None if acc is None else 1.0 - acc,
        "weighted_precision": weighted,
    }
    if with_auc:
        out["auc"] = roc_auc(test).first()["auc"]
    return out


@contextmanager
def kept(df: DataFrame, already: bool = False):
    """Keep ``df`` (memory, spilling to disk) for the passes of a fit, then release it."""
    if already:
        yield df
        return
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def settle(spark: SparkSession, out: DataFrame, path: str | None) -> DataFrame:
    """Write a job's scored rows to ``path`` once and continue from the written table, so
    metrics and callers never recompute the fit's lineage. Without a path, rows stay lazy."""
    if not path:
        return out
    write_table(out, path)
    return spark.read.parquet(path)


METRICS_SCHEMA = "n long, accuracy double, test_error double, weighted_precision double, auc double"


def write_metrics(spark: SparkSession, metrics: dict, path: str | None) -> None:
    """Write one JSON row; a metric that the test side leaves undefined (no rows, or a
    single class for the area under the curve) is null."""
    if path:
        row = spark.createDataFrame([metrics], METRICS_SCHEMA).select(*metrics)
        row.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def train_naive_bayes(
    spark: SparkSession,
    collection: str | DataFrame,
    model_dir: str,
    metrics_dir: str | None = None,
    *,
    balance: bool = False,
    select_k: int | None = None,
    positive: float = 5.0,
    smoothing: float = 1.0,
    num_features: int = M.NUM_FEATURES,
    train_share: float = 0.7,
    seed: int = 42,
    docs: DataFrame | None = None,
    predictions_dir: str | None = None,
    split: str = "id",
) -> DataFrame:
    """Fit Naive Bayes on the training side, save the whole model (overwriting), write
    test-side metrics and return every labelled document scored.

    ``balance`` undersamples ``positive`` labels on the training side; ``select_k`` keeps
    only the k slots most dependent on the label (chi-square), stored in the model.
    ``split`` is ``"id"`` (each document by its hashed id) or ``"group"`` (linked
    documents together, :func:`grouped_split`); given ``docs`` already carry a side.
    """
    given = docs is not None
    if not given:
        sides = {"id": labelled_split, "group": grouped_split}[split]
        docs = sides(spark, collection, train_share, seed)
    with kept(docs, already=given) as docs:
        if balance:
            # Counting and the cut read the kept documents; the sides stay a cheap plan over them.
            docs = balanced_sides(docs, positive)
        train = docs.where(F.col("side") == "train")
        model = M.fit_model(train, M.naive_bayes(smoothing), select_k=select_k, num_features=num_features)
        save_model(model, model_dir)
        out = settle(spark, scored(model, docs).drop("words"), predictions_dir)
        test = binary_columns(out.where(F.col("side") == "test"))
        binary = set(M.decoded_labels(model)) <= set(BINARY_LABELS)
        metrics = evaluation(test, with_auc=binary)
    write_metrics(spark, metrics, metrics_dir)
    return out


def save_naive_bayes(
    spark: SparkSession,
    collection: str | DataFrame,
    model_dir: str,
    *,
    smoothing: float = 1.0,
    num_features: int = M.NUM_FEATURES,
    train_share: float = 0.7,
    seed: int = 42,
) -> str:
    """Fit Naive Bayes on the training side of ``collection`` and save it to ``model_dir``:
    the model :func:`train_naive_bayes` saves, without scoring every document or computing
    metrics, for jobs that only need the saved model."""
    docs = labelled_split(spark, collection, train_share, seed)
    with kept(docs.where(F.col("side") == "train")) as train:
        save_model(M.fit_model(train, M.naive_bayes(smoothing), num_features=num_features), model_dir)
    return model_dir


def save_linear_svm(
    spark: SparkSession,
    collection: str | DataFrame,
    model_dir: str,
    *,
    max_iter: int = 5,
    reg_param: float = 0.1,
    num_features: int = M.NUM_FEATURES,
    train_share: float = 0.7,
    seed: int = 42,
) -> str:
    """Fit the linear SVM as :func:`train_linear_svm` does and only save it."""
    docs = labelled_split(spark, collection, train_share, seed).where(F.col("label").isin(*BINARY_LABELS))
    with kept(docs.where(F.col("side") == "train")) as train:
        model = M.fit_model(train, M.linear_svm(max_iter, reg_param), labels=BINARY_LABELS, num_features=num_features)
        save_model(model, model_dir)
    return model_dir


def train_linear_svm(
    spark: SparkSession,
    collection: str | DataFrame,
    model_dir: str | None,
    metrics_dir: str | None = None,
    *,
    max_iter: int = 5,
    reg_param: float = 0.1,
    num_features: int = M.NUM_FEATURES,
    train_share: float = 0.7,
    seed: int = 42,
    predictions_dir: str | None = None,
    split: str = "id",
) -> DataFrame:
    """Fit a binary linear SVM (hinge loss, L2 penalty) on good/bad labels 0 and 1, save it,
    write test accuracy and return every such document with ``margin`` and ``prediction``.
    ``split`` chooses the sides as in :func:`train_naive_bayes`."""
    sides = {"id": labelled_split, "group": grouped_split}[split]
    docs = sides(spark, collection, train_share, seed).where(F.col("label").isin(*BINARY_LABELS))
    with kept(docs) as docs:
        train = docs.where(F.col("side") == "train")
        model = M.fit_model(train, M.linear_svm(max_iter, reg_param), labels=BINARY_LABELS, num_features=num_features)
        if model_dir:
            save_model(model, model_dir)
        out = settle(spark, svm_columns(scored(model, docs)).drop("words"), predictions_dir)
        metrics = evaluation(out.where(F.col("side") == "test"), with_auc=False)
    write_metrics(spark, metrics, metrics_dir)
    return out


def svm_columns(df: DataFrame) -> DataFrame:
    """``margin = w.x + b`` and ``prediction`` = 1 exactly when the margin is positive."""
    margin = F.try_element_at("raw", F.lit(2))
    return df.withColumn("margin", margin).withColumn(
        "prediction", F.when(margin > 0, 1.0).otherwise(0.0)
    )


def sweep_linear_svm(
    spark: SparkSession,
    collection: str | DataFrame,
    settings: list[tuple[int, float]] = ((5, 0.1), (10, 0.1), (10, 0.01)),
    *,
    num_features: int = M.NUM_FEATURES,
    train_share: float = 0.7,
    seed: int = 42,
) -> DataFrame:
    """Test accuracy of each (max_iter, reg_param) on one shared split and featurization."""
    docs = labelled_split(spark, collection, train_share, seed).where(F.col("label").isin(*BINARY_LABELS))
    train = docs.where(F.col("side") == "train")
    test = docs.where(F.col("side") == "test").persist(StorageLevel.MEMORY_AND_DISK)
    cache = M.FeatureCache(train, BINARY_LABELS, num_features)
    rows = []
    try:
        for max_iter, reg_param in settings:
            model = cache.fit(M.linear_svm(max_iter, reg_param))
            acc = accuracy(svm_columns(scored(model, test))).first()
            rows.append((int(max_iter), float(reg_param), int(acc["n"]), acc["accuracy"]))
    finally:
        cache.release()
        test.unpersist()
    return spark.createDataFrame(rows, "max_iter int, reg_param double, n_test bigint, accuracy double")


def sweep_naive_bayes_smoothing(
    spark: SparkSession,
    collection: str | DataFrame,
    smoothings: tuple[float, ...] = (0.1, 0.5, 1.0, 2.0, 5.0),
    *,
    num_features: int = M.NUM_FEATURES,
    train_share: float = 0.7,
    seed: int = 42,
) -> DataFrame:
    """Test accuracy and weighted precision of Naive Bayes for each smoothing value, on one
    shared split and one cached featurization."""
    docs = labelled_split(spark, collection, train_share, seed)
    with kept(docs) as docs:
        train = docs.where(F.col("side") == "train")
        test = docs.where(F.col("side") == "test")
        cache = M.FeatureCache(train, M.class_labels(train), num_features)
        rows = []
        try:
            for smoothing in smoothings:
                model = cache.fit(M.naive_bayes(smoothing))
                m = evaluation(scored(model, test), with_auc=False)
                rows.append((float(smoothing), m["n"], m["accuracy"], m["weighted_precision"]))
        finally:
            cache.release()
    return spark.createDataFrame(rows, "smoothing double, n_test bigint, accuracy double, weighted_precision double")


def fit_decision_tree(
    spark: SparkSession,
    collection: str | DataFrame,
    *,
    max_bins: int = 2,
    max_depth: int = 5,
    seed: int = 42,
    num_features: int = M.NUM_FEATURES,
    train_share: float = 0.7,
) -> PipelineModel:
    """Fit the tree that :func:`train_decision_tree` fits, without scoring any document."""
    docs = labelled_split(spark, collection, train_share, 42)
    with kept(docs.where(F.col("side") == "train")) as train:
        return M.fit_model(train, M.decision_tree(max_bins, max_depth, seed), num_features=num_features)


def train_decision_tree(
    spark: SparkSession,
    collection: str | DataFrame,
    metrics_dir: str | None = None,
    *,
    max_bins: int = 2,
    max_depth: int = 5,
    seed: int = 42,
    num_features: int = M.NUM_FEATURES,
    train_share: float = 0.7,
    predictions_dir: str | None = None,
) -> tuple[PipelineModel, DataFrame]:
    """Fit a Gini decision tree; returns the model and every labelled document scored.
    Test accuracy is written to ``metrics_dir``."""
    docs = labelled_split(spark, collection, train_share, 42)
    with kept(docs) as docs:
        train = docs.where(F.col("side") == "train")
        model = M.fit_model(train, M.decision_tree(max_bins, max_depth, seed), num_features=num_features)
        out = settle(spark, scored(model, docs).drop("words"), predictions_dir)
        metrics = evaluation(out.where(F.col("side") == "test"), with_auc=False)
    write_metrics(spark, metrics, metrics_dir)
    return model, out


def train_indexed_tree(
    spark: SparkSession,
    collection: str | DataFrame,
    metrics_dir: str | None = None,
    *,
    max_categories: int = 2,
    max_bins: int = 32,
    max_depth: int = 5,
    seed: int = 42,
    num_features: int = M.NUM_FEATURES,
    train_share: float = 0.7,
    predictions_dir: str | None = None,
) -> DataFrame:
    """A tree over indexed labels (most frequent first) and categorical slots: slots with
    at most ``max_categories`` training values become categories, values unseen in training
    are kept as an extra category, and predictions are decoded to the original labels.

    The slots the tree splits on are found first, from the filled slots of each document; the
    indexer and the tree are then fitted on those alone, which gives the tree of all slots.
    Categories of more than two values can be grouped in many ways, so with a larger
    ``max_categories`` both are fitted on every slot."""
    with kept(labelled_split(spark, collection, train_share, 42)) as docs:
        train = docs.where(F.col("side") == "train")
        text = PipelineModel(M.text_stages(num_features))
        tf = text.transform(train).select("_id", "label", "tf").persist()
        try:
            idf = IDF(inputCol="tf", outputCol="features").fit(tf)
            feats = idf.transform(tf)
            indexer = StringIndexer(
                inputCol="label", outputCol=M.LABEL_INDEX, stringOrderType="frequencyDesc", handleInvalid="keep"
            ).fit(feats)
            feats = indexer.transform(feats)
            used, bins = range(num_features), max_bins
            if max_categories == 2:
                used = splitting_slots(
                    feats, M.LABEL_INDEX, len(indexer.labelsArray[0]), num_features,
                    max_bins=max_bins, max_depth=max_depth, categories=True,
                )
                if all(slot["n_values"] <= max_bins for slot in used.values()):
                    # Each value has its own bin. The estimator looks for values in as many rows
                    # as the square of its bins, so more bins let it see the rare ones too.
                    bins = max(max_bins, math.isqrt(idf.numDocs) + 1)
            slicer = VectorSlicer(inputCol="features", outputCol="used", indices=list(used) or [0])
            feats = M.in_tree_parts(slicer.transform(feats), idf.numDocs, len(used))
            slots = VectorIndexer(
                inputCol="used", outputCol="indexed", maxCategories=max_categories, handleInvalid="keep"
            ).fit(feats)
            tree = M.decision_tree(bins, max_depth, seed).setFeaturesCol("indexed").fit(slots.transform(feats))
        finally:
            tf.unpersist()
        decode = IndexToString(inputCol="prediction", outputCol="predicted_text", labels=indexer.labelsArray[0])
        cast = SQLTransformer(statement="SELECT *, CAST(predicted_text AS DOUBLE) AS predicted_label FROM __THIS__")
        model = PipelineModel(list(text.stages) + [idf, slicer, slots, tree, decode, cast])
        columns = [c for c in docs.columns if c != "words"]
        out = settle(spark, model.transform(docs).select(*columns, F.col("predicted_label")), predictions_dir)
        metrics = evaluation(out.withColumnRenamed("predicted_label", "prediction").where(F.col("side") == "test"), with_auc=False)
    write_metrics(spark, metrics, metrics_dir)
    return out
