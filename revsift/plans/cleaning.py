"""Loading a labelled export: parse labels, quarantine unusable rows, write a clean table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.functions.labels import parse_label
from revsift.operators.documents import distinct_documents
from revsift.sources.collections import read_collection
from revsift.sources.tables import write_table

CLEAN_COLUMNS = ["_id", "comment_id", "sku_id", "words", "label", "created_at", "crawled_at"]


def load_labelled(
    spark: SparkSession,
    collection: str | DataFrame,
    clean_dir: str,
    quarantine_dir: str,
    labels: tuple[float, ...] = (0.0, 1.0),
) -> DataFrame:
    """Distinct documents whose label is one of ``labels`` go to ``clean_dir``; the others go
    to ``quarantine_dir`` with their raw label and a reason (``missing_label`` when it does
    not parse, ``bad_label`` for another number). Returns the clean table."""
    raw = read_collection(spark, collection)
    docs = distinct_documents(raw, "comment_id", "sku_id", "words", "classify", "created_at", "crawled_at")
    docs = docs.withColumn("label", parse_label("classify")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        usable = F.col("label").isin(*labels)
        write_table(docs.where(usable).select(*CLEAN_COLUMNS), clean_dir)
        reason = F.when(F.col("label").isNull(), "missing_label").otherwise("bad_label")
        bad = docs.where(F.col("label").isNull() | ~usable)
        write_table(bad.select("_id", "classify", reason.alias("reason")), quarantine_dir)
    finally:
        docs.unpersist()
    return spark.read.parquet(clean_dir)
