"""Review collections exported from a document store.

Each collection holds one row per stored document. The schema is always declared on read,
never inferred, so a column that is missing or mistyped in one file cannot silently change
the type seen by every job downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("comment_id", T.LongType()),
        T.StructField("sku_id", T.LongType()),
        T.StructField("words", T.ArrayType(T.StringType())),
        T.StructField("classify", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("crawled_at", T.TimestampType()),
    ]
)
"""Labelled collections: the stored label ``classify`` is kept as the raw exported text."""

CORPUS_SCHEMA = T.StructType([f for f in REVIEW_SCHEMA.fields if f.name != "classify"])
"""The crawl corpus, which carries no label."""

UNLABELLED_COLLECTIONS = frozenset({"review_corpus"})


def collection_path(data_dir: str, name: str) -> str:
    """Path of the collection ``name`` inside a folder of Parquet exports."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_collection(
    spark: SparkSession,
    path: str | DataFrame,
    schema: T.StructType = REVIEW_SCHEMA,
    format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Scan a whole collection with a declared schema.

    ``format`` is any Spark source name (``parquet``, ``json`` for JSON-lines exports, or a
    connector such as ``mongodb`` when its package is on the classpath); ``options`` are
    passed to that source and override session defaults for this read only. Instead of a
    path, ``path`` may be rows already read from elsewhere, which only get their columns
    and types checked against ``schema``.
    """
    if isinstance(path, DataFrame):
        return path.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.format(format).schema(schema).options(**options).load(path)


# A document id exported as extended JSON: {"$oid": "<hex>"}.
OBJECT_ID = r'^\{\s*"\$oid"\s*:\s*"([0-9a-fA-F]+)"\s*\}$'


def read_export(
    spark: SparkSession, path: str, schema: T.StructType = REVIEW_SCHEMA, **options: str
) -> DataFrame:
    """Read a JSON-lines export of a collection with a declared schema.

    Fields typed as strings keep whatever the store held as text (a numeric label becomes
    ``"5"`` or ``"5.0"``, a wrapped one its JSON text), and an ``_id`` exported as
    ``{"$oid": ...}`` is reduced to its hex digits.
    """
    df = read_collection(spark, path, schema, format="json", **{"mode": "PERMISSIVE"} | options)
    oid = F.regexp_extract("_id", OBJECT_ID, 1)
    return df.withColumn("_id", F.when(F.col("_id").rlike(OBJECT_ID), oid).otherwise(F.col("_id")))


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the collection ``name`` from ``data_dir`` with the schema that fits its role."""
    schema = CORPUS_SCHEMA if name in UNLABELLED_COLLECTIONS else REVIEW_SCHEMA
    return read_collection(spark, collection_path(data_dir, name), schema)
