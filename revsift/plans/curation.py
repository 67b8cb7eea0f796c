"""Deciding what to train on and what to label next."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.functions.labels import parse_label
from revsift.functions.text import tokens
from revsift.operators.documents import distinct_documents, labelled_documents
from revsift.operators.ranking import running_totals
from revsift.plans.crawls import PAYLOAD, latest_copies, review_key
from revsift.plans.training import binary_columns, kept, scored
from revsift.sources.tables import write_table

FIVE_STARS = 5.0


def _votes(collection: DataFrame, usable: Column, good: Column) -> DataFrame:
    """``tokens`` and ``good`` of every review, by its latest copy with a usable label.

    Copies with one ``_id`` are identical, so taking the latest also drops repeated rows.
    """
    docs = collection.select("_id", "comment_id", "crawled_at", "words", parse_label("classify").alias("label")).where(usable)
    latest = F.max(F.struct("crawled_at", "_id", good.alias("good"), tokens("words").alias("tokens")))
    return docs.groupBy(review_key().alias("review")).agg(latest.alias("last")).select("last.tokens", "last.good")


def build_training_set(
    spark: SparkSession, polar: DataFrame, rated: DataFrame, holdout: DataFrame, training_dir: str, disputed_dir: str
) -> DataFrame:
    """One good/bad training set from good/bad labels and star ratings: ``tokens``, ``label``,
    ``n_good`` and ``n_bad``, written to ``training_dir``.

    Five stars are good, fewer are bad. Reviews with the same tokens in the same order are one
    row, whose label is that of the majority. Texts with as many good as bad reviews go to
    ``disputed_dir`` (``tokens``, ``n_good``, ``n_bad``) for someone to look at. Texts of
    ``holdout`` are left out of the training set, so that it can still measure models.
    """
    label = F.col("label")
    votes = _votes(polar, label.isin(0.0, 1.0), label == 1).unionByName(
        _votes(rated, label.between(1.0, FIVE_STARS), label == FIVE_STARS)
    )
    count = lambda good: F.sum((F.col("good") == good).cast("long"))
    texts = votes.where(F.size("tokens") > 0).groupBy("tokens").agg(count(True).alias("n_good"), count(False).alias("n_bad"))
    with kept(texts) as texts:
        write_table(texts.where("n_good = n_bad"), disputed_dir)
        decided = texts.where("n_good != n_bad").join(holdout.select(tokens("words").alias("tokens")).distinct(), "tokens", "left_anti")
        majority = F.when(F.col("n_good") > F.col("n_bad"), 1.0).otherwise(0.0)
        write_table(decided.select("tokens", majority.alias("label"), "n_good", "n_bad"), training_dir)
    return spark.read.parquet(training_dir)


def queue_reviews_to_label(model: PipelineModel, labelled: DataFrame, pending: DataFrame) -> DataFrame:
    """Reviews without a label in the order in which labelling them helps ``model`` most: ``rank``,
    ``_id``, ``words``, ``n_reviews`` and ``score``.

    The model is least sure where its score is nearest to 0. Reviews with the same tokens are
    queued once, under their smallest ``_id``; ``n_reviews`` says how many one answer settles.
    Texts that ``labelled`` already has a label for, and reviews without tokens, are left out.
    Scores that agree to nine decimals tie, and ties go by ``_id``.
    """
    reviews = latest_copies(distinct_documents(pending, *PAYLOAD[1:], "classify"), "classify")
    unlabelled = reviews.where(parse_label("classify").isNull()).select("_id", "words", tokens("words").alias("tokens"))
    known = labelled_documents(labelled, "words").select(tokens("words").alias("tokens")).distinct()
    texts = (
        unlabelled.where(F.size("tokens") > 0)
        .groupBy("tokens")
        .agg(F.min(F.struct("_id", "words")).alias("first"), F.count(F.lit(1)).alias("n_reviews"))
        .join(known, "tokens", "left_anti")
        .select("first._id", "first.words", "n_reviews")
    )
    found = binary_columns(scored(model, texts)).select("_id", "words", "n_reviews", "score")
    ranked = running_totals(found, [F.round(F.abs("score"), 9), F.col("_id")], {"rank": F.lit(1)})
    return ranked.select(F.col("rank").cast("long").alias("rank"), "_id", "words", "n_reviews", "score")
