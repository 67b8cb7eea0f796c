"""The command line runs the library's jobs on explicit paths."""

from __future__ import annotations

import json
import os

from revsift.__main__ import main
from revsift.plans.crawls import current_reviews
from tests.compare import assert_same_rows


def test_upsert_crawls_writes_the_current_table(spark, sf_small, scratch):
    collection = os.path.join(sf_small, "review_corpus.parquet")
    main(["upsert-crawls", "--collection", collection, "--table", f"{scratch}/reviews", "--current", f"{scratch}/current"])
    want = [tuple(r) for r in current_reviews(spark, f"{scratch}/reviews").collect()]
    assert_same_rows(spark.read.parquet(f"{scratch}/current"), want)
    # Merging the same collection again changes nothing.
    main(["upsert-crawls", "--collection", collection, "--table", f"{scratch}/reviews", "--current", f"{scratch}/again"])
    assert_same_rows(spark.read.parquet(f"{scratch}/again"), want)


def test_train_naive_bayes_on_group_sides(spark, sf_small, scratch):
    collection = os.path.join(sf_small, "polar_reviews.parquet")
    main(["train-naive-bayes", "--collection", collection, "--model", f"{scratch}/model",
          "--metrics", f"{scratch}/metrics", "--predictions", f"{scratch}/pred", "--split", "group"])
    pred = spark.read.parquet(f"{scratch}/pred")
    metrics = [json.loads(line) for name in os.listdir(f"{scratch}/metrics") if name.endswith(".json")
               for line in open(f"{scratch}/metrics/{name}")]
    assert len(metrics) == 1
    assert metrics[0]["n"] == pred.where("side = 'test'").count()
    assert os.path.isdir(f"{scratch}/model/stages")


def test_train_linear_svm_on_group_sides(spark, sf_small, scratch):
    collection = os.path.join(sf_small, "polar_reviews.parquet")
    main(["train-linear-svm", "--collection", collection, "--model", f"{scratch}/model",
          "--predictions", f"{scratch}/pred", "--split", "group"])
    pred = spark.read.parquet(f"{scratch}/pred")
    from revsift.plans.training import grouped_split

    sides = grouped_split(spark, collection).where("label IN (0, 1)").select("_id", "side")
    assert pred.select("_id", "side").exceptAll(sides).count() == 0
    assert pred.count() == sides.count()
