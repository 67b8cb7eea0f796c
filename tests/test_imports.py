"""Importing exports of a document store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from revsift.plans.imports import import_export

# Made-up export lines, some of them deliberately broken.
GOOD = [
    '{"_id":{"$oid":"aa"},"comment_id":{"$numberLong":"5"},"sku_id":{"$numberLong":"7"},"words":["\\u00e9"," ",null,"","a\\nb"],'
    '"classify":{"$numberInt":"5"},"created_at":{"$date":"2024-02-03T04:05:06.000007Z"},"crawled_at":{"$date":{"$numberLong":"1700000000123"}}}',
    ' {"_id": "bb", "comment_id": 6, "sku_id": {"$numberInt": "8"}, "classify": 1.0, "created_at": "2024-01-01T01:00:00+01:00", "more": {"x": [1]}} ',
    '{"_id":{"$oid":"cc"},"classify":" 0 "}', '{"_id":{"$oid":"cc"},"classify":" 0 "}', '{"_id":{"$oid":"dd"},"classify":"good","words":[]}',
]
BAD = {
    GOOD[0][:-1]: "not_json", "[1, 2]": "not_json", "plain text 世": "not_json", '{"comment_id":5}': "no_id",
    '{"_id":{"$oid":"ee"},"comment_id":"many"}': "comment_id", '{"_id":{"$oid":"ff"},"crawled_at":{"$date":"soon"}}': "crawled_at",
    '{"_id":{"$uuid":"gg"}}': "_id",
}


def test_readable_lines_become_rows_and_others_stay_as_they_are(spark, scratch):
    spark.createDataFrame([(line,) for line in [*GOOD, *BAD, "", "  "]], "value string").write.text(f"{scratch}/export")
    table = import_export(spark, f"{scratch}/export", f"{scratch}/table", f"{scratch}/quarantine")
    rows = {r["_id"]: tuple(r)[1:] for r in table.withColumn("crawled_at", F.unix_micros("crawled_at")).collect()}
    assert table.count() == 4 and rows == {
        "aa": (5, 7, ["é", " ", None, "", "a\nb"], 5.0, datetime(2024, 2, 3, 4, 5, 6, 7), 1_700_000_000_123_000),
        "bb": (6, 8, None, 1.0, datetime(2024, 1, 1), None),
        "cc": (None, None, None, 0.0, None, None),
        "dd": (None, None, [], None, None, None),
    }
    assert {r["line"]: r["reason"] for r in spark.read.parquet(f"{scratch}/quarantine").collect()} == BAD


def test_an_export_without_lines(spark, scratch):
    spark.createDataFrame([], "value string").write.text(f"{scratch}/export")
    assert import_export(spark, f"{scratch}/export", f"{scratch}/table", f"{scratch}/quarantine").collect() == []
