"""Continuous scoring, word counts, per-day sentiment and crawl merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.functions.dates import utc_day
from revsift.plans.crawls import merge_crawls
from revsift.plans.training import scored
from revsift.sources.collections import CORPUS_SCHEMA
from revsift.sources.tables import AppendLog, VersionedTable, load_model
from revsift.streaming.sources import distinct_arrivals, review_stream, run


def score_stream(
    spark: SparkSession,
    source: str,
    model_dir: str,
    output_table: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Score each newly arrived document once with the saved Naive Bayes model and append
    ``_id, comment_id, prediction, p_1`` to ``output_table`` (exactly-once file sink)."""
    model = load_model(model_dir)
    docs = distinct_arrivals(review_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    out = scored(model, docs.select("_id", "comment_id", "words", "crawled_at")).select(
        "_id", "comment_id", "prediction", F.col("probability")[1].alias("p_1")
    )
    writer = out.writeStream.format("parquet").outputMode("append").option("path", output_table)
    return run(writer, checkpoint, available_now)


def _newest_counts(changes: DataFrame) -> DataFrame:
    """Running counts only grow, so a word's newest count is its largest."""
    return changes.groupBy("word").agg(F.max("n").alias("n"))


def _word_log(spark: SparkSession, table_dir: str) -> AppendLog:
    return AppendLog(spark, table_dir, _newest_counts)


def running_word_counts(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """``word`` and ``n`` as counted so far by :func:`word_count_stream`."""
    changes = _word_log(spark, table_dir).read()
    return None if changes is None else _newest_counts(changes)


def word_count_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Running occurrences of every stored word. Each batch adds its changed counts to the log at
    ``table_dir``, at the cost of the words it has; :func:`running_word_counts` reads the table."""
    docs = distinct_arrivals(review_stream(spark, source, CORPUS_SCHEMA, max_files_per_trigger))
    counts = (
        docs.select(F.explode("words").alias("word"))
        .where(F.col("word").isNotNull())
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    log = _word_log(spark, table_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        log.append(batch.select("word", F.col("n").cast("long")), batch_id + 1)

    writer = counts.writeStream.outputMode("update").foreachBatch(merge)
    return run(writer, checkpoint, available_now)


def daily_sentiment_stream(
    spark: SparkSession,
    source: str,
    model_dir: str,
    table_dir: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Predicted good/bad counts per UTC posting day. The day state is one row per calendar
    day and is never expired, so a review arriving months late still updates its day."""
    model = load_model(model_dir)
    docs = distinct_arrivals(review_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    preds = scored(model, docs.where(F.col("created_at").isNotNull()).select("_id", "words", "created_at", "crawled_at"))
    per_day = preds.groupBy(utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum((F.col("prediction") == 1.0).cast("long")).alias("n_good")
    )
    table = VersionedTable(spark, table_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "day",
            F.col("n_docs").cast("long"),
            F.col("n_good").cast("long"),
            (F.col("n_good") / F.col("n_docs")).alias("good_share"),
        )
        table.upsert(rows, ["day"], batch_id + 1)

    writer = per_day.writeStream.outputMode("update").foreachBatch(merge)
    return run(writer, checkpoint, available_now)


def upsert_crawl_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Merge each batch of crawled copies into the review table at ``table_dir``, which
    ``revsift.plans.crawls.current_reviews`` reads. Repeated rows and repeated batches need no
    state here, since the table knows the ``_id`` of every copy it has counted."""
    docs = review_stream(spark, source, CORPUS_SCHEMA, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_crawls(spark, batch, table_dir)

    writer = docs.writeStream.foreachBatch(merge)
    return run(writer, checkpoint, available_now)


def read_versioned(spark: SparkSession, table_dir: str) -> DataFrame:
    return VersionedTable(spark, table_dir).read()
