"""Reading exports with a declared schema, and writing tables and models."""

from __future__ import annotations

import json

from revsift.functions.labels import parse_label
from revsift.sources.collections import read_collection, read_export


def test_json_lines_export(spark, scratch):
    # Made-up export lines in the document store's extended JSON.
    lines = [
        {"_id": {"$oid": "a1"}, "words": ["a"], "classify": 5},
        {"_id": {"$oid": "a2"}, "words": ["a", None], "classify": 5.0},
        {"_id": {"$oid": "a3"}, "words": [], "classify": {"$numberInt": "1"}},
        {"_id": {"$oid": "a4"}},
    ]
    path = f"{scratch}/export.jsonl"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(json.dumps(x) for x in lines))
    df = read_export(spark, path)
    got = {r["_id"]: (r["words"], r["label"]) for r in df.select("_id", "words", parse_label("classify").alias("label")).collect()}
    assert got == {"a1": (["a"], 5.0), "a2": (["a", None], 5.0), "a3": ([], 1.0), "a4": (None, None)}


def test_parquet_read_keeps_every_stored_row(spark, sf_small):
    df = read_collection(spark, f"{sf_small}/rated_reviews.parquet")
    assert df.schema["classify"].dataType.simpleString() == "string"
    assert df.count() == spark.read.parquet(f"{sf_small}/rated_reviews.parquet").count()


def test_failed_log_read_is_not_an_empty_table(spark, scratch, monkeypatch):
    """A table must not be started afresh because its commit log could not be read."""
    import pytest

    from revsift.sources import tables

    rows = spark.createDataFrame([("a", 1)], "k string, v long")
    versioned, log = tables.VersionedTable(spark, f"{scratch}/v"), tables.AppendLog(spark, f"{scratch}/l", lambda rows: rows.distinct())
    assert versioned.latest() is None and log.latest() is None
    versioned.commit(rows, 1)
    log.append(rows, 1)

    def fails(*_):
        raise OSError("connection reset (made up for the test)")

    monkeypatch.setattr(tables, "committed_versions", fails)
    with pytest.raises(OSError):
        versioned.upsert(rows, ["k"], 2)
    with pytest.raises(OSError):
        log.append(rows, (log.latest() or 0) + 1)
    monkeypatch.undo()
    assert versioned.read().count() == 1 and log.read().count() == 1
