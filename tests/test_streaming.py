"""Stream jobs survive a stop: half the files, a restart on the same checkpoint, the rest.

The landing folder is built here from the small test tables, one file per slice of crawl
time; a repeated row is put in a later file than its twin.
"""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from revsift.jobs import collections as C
from revsift.jobs import vocabulary as V
from revsift.plans import models as M
from revsift.plans.training import binary_columns, scored
from revsift.sources.collections import CORPUS_SCHEMA, REVIEW_SCHEMA, read_collection
from revsift.plans.crawls import current_reviews, merge_crawls
from revsift.sources.tables import AppendLog, BucketedTable, VersionedTable, save_model
from revsift.streaming import jobs as S
from tests.compare import assert_same_rows


def _slices(spark, table, schema, n=4):
    rows = read_collection(spark, table, schema).withColumn("_t", F.unix_micros("crawled_at"))
    cuts = rows.approxQuantile("_t", [i / n for i in range(1, n)], 0.0)
    no = F.lit(0)
    for c in cuts:
        no = no + (F.col("_t") > F.lit(c)).cast("int")
    copy = F.row_number().over(Window.partitionBy("_id").orderBy("_t"))
    placed = rows.withColumn("_s", no + F.when(copy > 1, 1).otherwise(0)).collect()
    return [[r for r in placed if r["_s"] == i] for i in range(n + 1)], rows.drop("_t").schema


def _land(spark, parts, schema, folder):
    for part in parts:
        rows = [tuple(r[c] for c in schema.names) for r in part]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_word_counts_stream_restarts_exactly(spark, sf_small, scratch):
    parts, schema = _slices(spark, f"{sf_small}/review_corpus.parquet", CORPUS_SCHEMA)
    landing, table, ckpt = f"{scratch}/in", f"{scratch}/counts", f"{scratch}/ckpt"
    _land(spark, parts[:2], schema, landing)
    S.word_count_stream(spark, landing, table, ckpt, max_files_per_trigger=1)
    _land(spark, parts[2:], schema, landing)
    S.word_count_stream(spark, landing, table, ckpt, max_files_per_trigger=1)
    S.word_count_stream(spark, landing, table, ckpt, max_files_per_trigger=1)
    want = [tuple(r) for r in V.word_counts(spark, sf_small).collect()]
    assert_same_rows(S.running_word_counts(spark, table), want)


def test_score_stream_appends_each_document_once(spark, sf_small, scratch):
    polar = read_collection(spark, f"{sf_small}/polar_reviews.parquet")
    from revsift.operators.documents import labelled_documents

    train = labelled_documents(polar, "words").select("_id", "words", "label")
    model = M.fit_model(train, M.naive_bayes(1.0))
    model_dir = save_model(model, f"{scratch}/model")
    parts, schema = _slices(spark, f"{sf_small}/pending_reviews.parquet", REVIEW_SCHEMA)
    landing, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, parts[:3], schema, landing)
    S.score_stream(spark, landing, model_dir, out, ckpt, max_files_per_trigger=1)
    _land(spark, parts[3:], schema, landing)
    S.score_stream(spark, landing, model_dir, out, ckpt, max_files_per_trigger=1)
    got = spark.read.parquet(out)
    pending = read_collection(spark, f"{sf_small}/pending_reviews.parquet").select("_id", "comment_id", "words").distinct()
    want = binary_columns(scored(model, pending)).select("_id", "comment_id", "prediction", "p_1")
    assert got.count() == got.select("_id").distinct().count()
    assert_same_rows(got, [tuple(r) for r in want.collect()])


def test_crawl_stream_keeps_the_newest_copy(spark, sf_small, scratch):
    parts, schema = _slices(spark, f"{sf_small}/review_corpus.parquet", CORPUS_SCHEMA)
    landing, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    _land(spark, parts, schema, landing)
    S.upsert_crawl_stream(spark, landing, table, ckpt, max_files_per_trigger=2)
    current = current_reviews(spark, table)
    newest = current.orderBy(F.col("crawled_at").desc()).first()
    stale = [tuple(newest[c] for c in schema.names)]
    stale = spark.createDataFrame(stale, schema).withColumn("_id", F.lit("000000000000000000000000")).withColumn(
        "crawled_at", F.col("crawled_at") - F.expr("INTERVAL 1 DAY")
    )
    stale.coalesce(1).write.mode("append").parquet(landing)
    S.upsert_crawl_stream(spark, landing, table, ckpt, max_files_per_trigger=2)
    after = current_reviews(spark, table)
    row = after.where(F.col("comment_id") == newest["comment_id"]).first()
    assert row["_id"] == newest["_id"] and row["n_copies"] == newest["n_copies"] + 1
    assert after.count() == current.count()


def test_batch_upsert_is_idempotent(spark, sf_small, scratch):
    corpus = read_collection(spark, f"{sf_small}/review_corpus.parquet", CORPUS_SCHEMA)
    first = merge_crawls(spark, corpus, f"{scratch}/reviews")
    want = [tuple(r) for r in first.collect()]
    assert_same_rows(C.upsert_crawls(spark, sf_small), want)
    files = sorted(os.walk(f"{scratch}/reviews"))
    again = merge_crawls(spark, corpus, f"{scratch}/reviews")
    assert_same_rows(again, want)
    assert sorted(os.walk(f"{scratch}/reviews")) == files


def test_a_merge_rewrites_only_what_it_changes(spark, scratch):
    first, late = _late_rows(spark, CORPUS_SCHEMA)
    table = f"{scratch}/reviews"
    assert merge_crawls(spark, first.limit(0), table) is None
    merge_crawls(spark, first, table, buckets=1000)
    old = set(os.listdir(table))
    # What an update has written when it stops before it is recorded.
    first.write.parquet(f"{table}/update-2-stopped/bucket=1")
    got = merge_crawls(spark, late.where("comment_id = 1"), table).collect()
    new = set(os.listdir(table)) - old - {"update-2-stopped"}
    assert [d for name in new for d in os.listdir(f"{table}/{name}") if d.startswith("bucket=")] == [
        os.path.basename(r["path"]) for r in BucketedTable(spark, table).replaced().collect()
    ]
    assert {(r["_id"][0], r["comment_id"], len(r["words"]), r["n_copies"]) for r in got} == {("a", 1, 2, 2), ("b", 2, 1, 1)}


def test_a_merge_writes_no_words_but_those_of_its_batch(spark, scratch):
    first, late = _late_rows(spark, CORPUS_SCHEMA)
    table = f"{scratch}/reviews"
    for batch in (first, late.unionByName(late), late):
        merge_crawls(spark, batch, table, buckets=1)
    assert "words" not in BucketedTable(spark, table).read().columns
    written = spark.read.parquet(f"{table}/words").groupBy("merge").agg(F.sort_array(F.collect_list(F.substring("_id", 1, 1))))
    assert sorted(r[1] for r in written.collect()) == [["a", "a", "c", "c", "d", "d"], ["a", "b"]]
    # What a merge has written when it stops before it is recorded.
    late.select("_id", "words").write.parquet(f"{table}/words/merge=stopped")
    assert sorted((r["_id"][0], r["words"]) for r in current_reviews(spark, table).collect()) == [
        ("a", ["good", "fine"]), ("b", ["bad"]), ("c", ["late"])
    ]


def test_append_log_compacts_and_replays(spark, scratch):
    log = AppendLog(spark, f"{scratch}/log", lambda rows: rows.dropDuplicates(["k"]), compact_after=2)
    steps = {1: [("a", 1), ("b", 1)], 2: [("b", 1), ("c", 2)], 3: [("d", 3)]}
    for version, rows in steps.items():
        log.append(spark.createDataFrame(rows, "k string, v long"), version)
    # Steps 1-2 were compacted into one base (b once); step 3 is read on top of it.
    assert sorted(tuple(r) for r in log.read().collect()) == [("a", 1), ("b", 1), ("c", 2), ("d", 3)]
    assert log.latest() == 3
    # A replayed step replaces its own rows; a half-written step is never read.
    log.append(spark.createDataFrame([("d", 3)], "k string, v long"), 3)
    spark.createDataFrame([("z", 9)], "k string, v long").write.parquet(f"{scratch}/log/steps/v={4:012d}")
    assert sorted(tuple(r) for r in log.read().collect()) == [("a", 1), ("b", 1), ("c", 2), ("d", 3)]


def _late_rows(spark, schema):
    """A new review, an older copy of review 1 and a repeat of document ``a``, 30 days behind."""
    import datetime as dt

    t = dt.datetime(2025, 6, 1)
    early = t - dt.timedelta(days=30)
    first = [("a" * 24, 1, 5, ["good", "fine"], t, t), ("b" * 24, 2, 5, ["bad"], t, t)]
    late = [("c" * 24, 3, 5, ["late"], early, early), ("d" * 24, 1, 5, ["good"], early, early), first[0]]
    order = ["_id", "comment_id", "sku_id", "words", "created_at", "crawled_at"]
    rows = lambda part: [tuple(dict(zip(order, r, strict=True)).get(c) for c in schema.names) for r in part]
    return [spark.createDataFrame(rows(part), schema) for part in (first, late)]


def test_rows_that_arrive_a_month_late_count(spark, sf_small, scratch):
    first, late = _late_rows(spark, CORPUS_SCHEMA)
    everything = first.unionByName(late)
    for batch in (first, late):
        batch.write.mode("append").parquet(f"{scratch}/in")
        S.word_count_stream(spark, f"{scratch}/in", f"{scratch}/counts", f"{scratch}/ckpt-1")
        S.upsert_crawl_stream(spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt-2")
    from revsift.operators.vocabulary import word_counts

    assert_same_rows(S.running_word_counts(spark, f"{scratch}/counts"), [tuple(r) for r in word_counts(everything).collect()])
    want = [tuple(r) for r in merge_crawls(spark, everything, f"{scratch}/batch").collect()]
    assert_same_rows(current_reviews(spark, f"{scratch}/table"), want)

    polar = read_collection(spark, f"{sf_small}/polar_reviews.parquet")
    from revsift.operators.documents import labelled_documents

    model_dir = save_model(M.fit_model(labelled_documents(polar, "words"), M.naive_bayes(1.0)), f"{scratch}/model")
    for batch in _late_rows(spark, REVIEW_SCHEMA):
        batch.write.mode("append").parquet(f"{scratch}/labelled")
        S.score_stream(spark, f"{scratch}/labelled", model_dir, f"{scratch}/scores", f"{scratch}/ckpt-3")
        S.daily_sentiment_stream(spark, f"{scratch}/labelled", model_dir, f"{scratch}/days", f"{scratch}/ckpt-4")
    assert sorted(r["_id"][0] for r in spark.read.parquet(f"{scratch}/scores").collect()) == list("abcd")
    assert sorted(r["n_docs"] for r in VersionedTable(spark, f"{scratch}/days").read().collect()) == [2, 2]
