"""Importing a document store's export: one JSON object a line, in extended JSON.

Lines are read as text and parsed with a declared schema, so that a line that cannot be read
stays what it was. It goes to a quarantine table with the reason; no other line depends on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.functions.extended_json import moment, object_id, whole_number
from revsift.functions.labels import parse_label
from revsift.sources.tables import write_table

# Every field as JSON text, so that its own type is decided below.
LINE_SCHEMA = (
    "_id string, comment_id string, sku_id string, words array<string>, classify string, created_at string, "
    "crawled_at string, _unread string"
)
TYPED = {
    "_id": object_id, "comment_id": whole_number, "sku_id": whole_number, "created_at": moment, "crawled_at": moment,
}


def parsed_lines(lines: DataFrame) -> DataFrame:
    """``line``, ``reason`` and the typed fields of every line (column ``value``) that is not
    blank. ``reason`` is null for readable lines, else ``not_json`` (also an object that is cut
    off), ``no_id`` or the name of the first field whose value has no known form."""
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_unread"}
    rows = lines.where(F.trim("value") != "").select(
        F.col("value").alias("line"), F.from_json("value", LINE_SCHEMA, options).alias("raw")
    )
    typed = rows.select(
        "line", "raw", *[convert(F.col(f"raw.{name}")).alias(name) for name, convert in TYPED.items()],
        F.col("raw.words").alias("words"), parse_label(F.col("raw.classify")).alias("label"),
    )
    reason: Column = F.when(F.col("raw").isNull() | F.col("raw._unread").isNotNull(), "not_json")
    reason = reason.when(F.col("raw._id").isNull(), "no_id")
    for name in TYPED:
        reason = reason.when(F.col(f"raw.{name}").isNotNull() & F.col(name).isNull(), name)
    return typed.withColumn("reason", reason).drop("raw")


def import_export(spark: SparkSession, path: str, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Write the documents of the JSON-lines export at ``path`` to ``table_dir``, one row for each
    ``_id``, and unreadable lines with their ``reason`` to ``quarantine_dir``; returns the table.

    An absent field is null. ``label`` is the number that ``classify`` stands for, null when it
    stands for none. Words keep null elements, white space and the way they are spelled.
    """
    parsed = parsed_lines(spark.read.option("lineSep", "\n").text(path))
    write_table(parsed.where(F.col("reason").isNotNull()).select("line", "reason"), quarantine_dir)
    columns = ["_id", "comment_id", "sku_id", "words", "label", "created_at", "crawled_at"]
    write_table(parsed.where(F.col("reason").isNull()).select(*columns).distinct(), table_dir)
    return spark.read.parquet(table_dir)
