"""Building and fitting whole classification pipelines from stock Spark ML stages.

A fitted model is one ``PipelineModel``:

``tokens (SQL) -> HashingTF -> IDF -> [slot selector] -> classifier -> label decoder``

so a saved model carries its tokenizing, feature width, idf weights, selected slots and
label set, and ``PipelineModel.load`` needs no code from this package.

Classifiers learn class *indices*; the labels are mapped to indices in ascending numeric
order (so a tie between classes goes to the smaller label) and the last stages decode a
prediction back into the original label, ``predicted_label``.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, NaiveBayes
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IDFModel,
    IndexToString,
    SQLTransformer,
    UnivariateFeatureSelector,
    VectorSlicer,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsift.functions.text import tokens_sql
from revsift.operators.features import NUM_FEATURES, class_means
from revsift.operators.trees import splitting_slots

LABEL_INDEX = "label_index"


def text_stages(num_features: int = NUM_FEATURES) -> list:
    """Tokens of the stored ``words`` and their hashed term frequencies ``tf``."""
    return [
        SQLTransformer(statement=f"SELECT *, {tokens_sql('words')} AS tokens FROM __THIS__"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
    ]


def decoder_stages(labels: list[float]) -> list:
    """Map the predicted class index back to the original (double) label."""
    return [
        IndexToString(inputCol="prediction", outputCol="predicted_text", labels=[repr(float(v)) for v in labels]),
        SQLTransformer(
            statement="SELECT *, CAST(predicted_text AS DOUBLE) AS predicted_label FROM __THIS__"
        ),
    ]


def class_labels(train: DataFrame) -> list[float]:
    """The distinct labels of the training rows, ascending (one value per class)."""
    rows = train.select("label").distinct().collect()
    return sorted(float(r["label"]) for r in rows)


def index_of(labels: list[float]) -> Column:
    """Class index of ``label`` within ``labels`` (-1 when absent), as a double."""
    position = F.array_position(F.array(*[F.lit(float(v)) for v in labels]), F.col("label"))
    return (position - 1).cast("double")


def naive_bayes(smoothing: float = 1.0, features: str = "features") -> NaiveBayes:
    return NaiveBayes(
        featuresCol=features, labelCol=LABEL_INDEX, smoothing=smoothing, modelType="multinomial"
    )


def linear_svm(max_iter: int = 5, reg_param: float = 0.1, standardization: bool = False) -> LinearSVC:
    """Hinge loss with an L2 penalty and an intercept. TF-IDF weights already share one
    scale, so by default the solver works on them as they are: rescaling every slot to unit
    variance would inflate rare terms and, within five iterations, costs accuracy."""
    return LinearSVC(
        featuresCol="features",
        labelCol=LABEL_INDEX,
        maxIter=max_iter,
        regParam=reg_param,
        fitIntercept=True,
        standardization=standardization,
    )


def decision_tree(max_bins: int = 2, max_depth: int = 5, seed: int = 42) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol="features",
        labelCol=LABEL_INDEX,
        impurity="gini",
        maxBins=max_bins,
        maxDepth=max_depth,
        maxMemoryInMB=512,
        seed=seed,
    )


TREE_TASK_BYTES = 256 << 20


def in_tree_parts(data: DataFrame, rows: int, width: int) -> DataFrame:
    """``data`` (with ``_id``) in as many parts as fitting a tree needs.

    The estimator keeps a four-byte bin for every slot of every row, empty slots included, and
    reads them again at each level. Parts follow that size, so that what a task reads does not grow
    with the collection.
    """
    parts = math.ceil(rows * width * 4 / TREE_TASK_BYTES)
    return data if parts <= data.rdd.getNumPartitions() else data.repartition(parts, "_id")


class FeatureCache:
    """Training rows hashed once and kept (memory, spilling to disk) while the idf, the
    selector and the classifier make their passes; released afterwards."""

    def __init__(self, train: DataFrame, labels: list[float], num_features: int = NUM_FEATURES):
        self.labels = labels
        self.num_features = num_features
        self.text = PipelineModel(text_stages(num_features))
        rows = train.select("_id", "words", index_of(labels).alias(LABEL_INDEX))
        self.tf = self.text.transform(rows).select("_id", LABEL_INDEX, "tf").persist(StorageLevel.MEMORY_AND_DISK)
        self.idf = IDF(inputCol="tf", outputCol="features").fit(self.tf)
        self.features = self.idf.transform(self.tf)

    def select(self, k: int) -> UnivariateFeatureSelector:
        """Chi-square selection of the ``k`` slots most dependent on the label."""
        return (
            UnivariateFeatureSelector(
                featuresCol="features", labelCol=LABEL_INDEX, outputCol="selected", selectionMode="numTopFeatures"
            )
            .setFeatureType("categorical")
            .setLabelType("categorical")
            .setSelectionThreshold(k)
        )

    def fit(self, classifier, select_k: int | None = None) -> PipelineModel:
        stages = list(self.text.stages) + [self.idf]
        data = self.features
        width = self.num_features
        if select_k:
            selector = self.select(select_k).fit(data)
            stages.append(selector)
            data = selector.transform(data)
            classifier = classifier.copy().setFeaturesCol("selected")
            width = len(selector.selectedFeatures)
        if isinstance(classifier, NaiveBayes):
            fitted = fit_naive_bayes(classifier, data, width)
        elif isinstance(classifier, DecisionTreeClassifier):
            slicer, fitted = fit_tree(classifier, data, len(self.labels), self.idf.numDocs, width)
            stages.append(slicer)
        else:
            fitted = classifier.fit(data)
        return PipelineModel(stages + [fitted] + decoder_stages(self.labels))

    def release(self) -> None:
        self.tf.unpersist()


def fit_tree(tree: DecisionTreeClassifier, data: DataFrame, n_labels: int, rows: int, width: int):
    """The slots that ``tree`` splits on, as a stage, and the tree fitted on those alone.

    It is the tree of all ``width`` slots (see :func:`~revsift.operators.trees.splitting_slots`),
    without a visit to each slot of every row at every level.
    """
    vector, bins = tree.getFeaturesCol(), tree.getMaxBins()
    used = splitting_slots(data, LABEL_INDEX, n_labels, width, vector=vector, max_bins=bins, max_depth=tree.getMaxDepth())
    slicer = VectorSlicer(inputCol=vector, outputCol="used", indices=list(used) or [0])
    data = slicer.transform(in_tree_parts(data, rows, width))
    tree = tree.copy().setFeaturesCol("used")
    if used and bins == 2:
        # One value for each bin, with the cut midway. The estimator looks for values in as many
        # rows as the square of its bins, so more bins let it see the rare ones too.
        values = vector_to_array("used")
        cuts = [slot["cuts"][0] for slot in used.values()]
        binned = F.array(*[F.when(values[i] > cut, 2 * cut).otherwise(0.0) for i, cut in enumerate(cuts)])
        data = data.withColumn("used", array_to_vector(binned))
        tree = tree.setMaxBins(max(bins, math.isqrt(rows) + 1))
    return slicer, tree.fit(data)


def fit_naive_bayes(classifier: NaiveBayes, data: DataFrame, width: int):
    """Fit multinomial Naive Bayes from one weighted row per class.

    The model depends on the rows only through each class's row count and summed feature
    vector. Fitting on the class mean with weight = row count gives the same priors and
    term probabilities, while the per-class sums are computed by
    :func:`~revsift.operators.features.class_means`, whose shuffle is spread over the
    (class, slot) keys; the estimator then aggregates one row per class.
    """
    features = classifier.getFeaturesCol()
    label = classifier.getLabelCol()
    means = class_means(data.select(label, features), label, features, width, weight="_class_rows")
    # One row per class: kept while the estimator makes its passes over it.
    means = means.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        means.count()
        return classifier.copy().setWeightCol("_class_rows").fit(means)
    finally:
        means.unpersist()


def fit_model(
    train: DataFrame,
    classifier,
    labels: list[float] | None = None,
    select_k: int | None = None,
    num_features: int = NUM_FEATURES,
) -> PipelineModel:
    """Fit tokens, TF, IDF, optional selector and ``classifier`` on labelled ``train`` rows."""
    labels = labels if labels is not None else class_labels(train)
    cache = FeatureCache(train, labels, num_features)
    try:
        return cache.fit(classifier, select_k)
    finally:
        cache.release()


def stage_of(model: PipelineModel, kind: type):
    for stage in model.stages:
        if isinstance(stage, kind):
            return stage
    raise ValueError(f"the model has no {kind.__name__} stage")


def decoded_labels(model: PipelineModel) -> list[float]:
    return [float(v) for v in stage_of(model, IndexToString).getLabels()]


def with_batch_idf(model: PipelineModel, batch: DataFrame) -> PipelineModel:
    """The same model with its idf refitted on ``batch`` itself (so a row's score depends on
    the other rows of its batch)."""
    stages = list(model.stages)
    at = next(i for i, s in enumerate(stages) if isinstance(s, IDFModel))
    text = PipelineModel(stages[:at])
    refit = IDF(inputCol="tf", outputCol="features").fit(text.transform(batch.select("_id", "words")))
    return PipelineModel(stages[:at] + [refit] + stages[at + 1 :])


def raw_scores(df: DataFrame, column: str = "rawPrediction") -> Column:
    return vector_to_array(F.col(column))


def top_margin(raw: Column) -> Column:
    """Largest raw score minus the second largest (0 for a single class)."""
    ordered = F.array_sort(raw)
    n = F.size(ordered)
    return F.when(n >= 2, F.element_at(ordered, -1) - F.element_at(ordered, -2)).otherwise(F.lit(0.0))
