"""Keeping the latest crawled copy of every review.

A review is identified by its shop ``comment_id``; a document without one is its own
review. The current table holds, per review, its copy with the latest ``crawled_at`` (ties
to the larger ``_id``), the earliest crawl time and the number of distinct copies.

The table is kept merged, in hash buckets of reviews. A batch rewrites only the buckets for
which it has copies not seen before, so a copy that arrives again (a repeated row or a re-run)
changes nothing, and an older copy never replaces a newer one. Replaced copies stay in the
table: they tell which copies were counted.

Words are most of a review's size, so they are not in the buckets and no merge moves them again.
The merge that brings a copy writes the words of its batch to ``<table>/words/merge=<name>``, and
the copy's row states that name. Readers join the two; words that no row refers to, as of repeated
copies or of a merge that stopped midway, are never seen.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.operators.documents import distinct_documents
from revsift.plans.training import kept
from revsift.sources.tables import BucketedTable

PAYLOAD = ["_id", "comment_id", "sku_id", "words", "created_at", "crawled_at"]
OUTPUT = PAYLOAD + ["first_crawled_at", "n_copies"]
DETAILS = [c for c in PAYLOAD if c != "words"]
STORED = DETAILS + ["merge"]


def review_key() -> Column:
    return F.coalesce(
        F.concat(F.lit("c:"), F.col("comment_id").cast("string")), F.concat(F.lit("d:"), F.col("_id"))
    )


def latest_copies(docs: DataFrame, *more: str) -> DataFrame:
    """One row per review of ``docs`` (distinct documents): its latest copy, with the columns
    ``more`` of that copy."""
    keyed = docs.withColumn("_review", review_key())
    best = keyed.groupBy("_review").agg(
        F.max(F.struct("crawled_at", "_id")).alias("_win"),
        F.min("crawled_at").alias("first_crawled_at"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    return keyed.join(best, (keyed._review == best._review) & (keyed._id == best._win["_id"])).select(
        *PAYLOAD, *more, "first_crawled_at", "n_copies"
    )


def _merged(copies: DataFrame) -> DataFrame:
    """All ``copies`` (one row for each ``_id``) with the review's totals at its latest one."""
    keyed = copies.select(*STORED, review_key().alias("_review"))
    totals = keyed.groupBy("_review").agg(
        F.max(F.struct("crawled_at", "_id"))["_id"].alias("_latest"),
        F.min("crawled_at").alias("first_crawled_at"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    at_latest = lambda column: F.when(F.col("_id") == F.col("_latest"), F.col(column)).alias(column)
    return keyed.join(totals, "_review").select("_review", *STORED, at_latest("first_crawled_at"), at_latest("n_copies"))


def current_reviews(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest copy of every review merged into the table at ``table_dir``."""
    rows = BucketedTable(spark, table_dir).read()
    if rows is None:
        return None
    words = spark.read.schema("_id string, words array<string>, merge string").parquet(_words_dir(table_dir))
    # A batch may repeat rows. Words are shuffled once for both steps, and not sorted, since the
    # rows without words are the small side.
    words = words.repartition("_id", "merge").distinct()
    latest = rows.where("n_copies is not null").hint("shuffle_hash")
    return words.join(latest, ["_id", "merge"]).select(*OUTPUT)


def _words_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/words"


def merge_crawls(spark: SparkSession, batch: DataFrame, table_dir: str, buckets: int = 32) -> DataFrame | None:
    """Merge ``batch`` into the review table at ``table_dir`` and return the current table (None if
    there was never a review).

    ``buckets`` holds for a new table. Merging a batch again, whole or in part, changes nothing.
    """
    table = BucketedTable(spark, table_dir, buckets)
    bucket = table.bucket_of(review_key())
    touched = lambda rows: [row["bucket"] for row in rows.select("bucket").distinct().collect()]
    with kept(distinct_documents(batch, *DETAILS).withColumn("bucket", bucket)) as arrived:
        fresh, changed = arrived, touched(arrived)
        stored = table.read(changed)
        if stored is not None:
            fresh = arrived.join(stored.select("_id"), "_id", "left_anti")
            changed = touched(fresh)
        if changed:
            name = f"m-{uuid.uuid4().hex[:12]}"
            batch.select("_id", "words").write.parquet(f"{_words_dir(table_dir)}/merge={name}")
            copies = fresh.select(*DETAILS, F.lit(name).alias("merge"))
            old = table.read(changed)
            merged = _merged(copies if old is None else old.select(*STORED).unionByName(copies))
            table.replace(merged.withColumn("bucket", table.bucket_of(F.col("_review"))).drop("_review"), changed)
    return current_reviews(spark, table_dir)
