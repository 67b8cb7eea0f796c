"""Command line: ``spark-submit --py-files revsift.zip revsift/__main__.py <command> ...``
on a cluster, or ``python -m revsift <command> ...``.

Each command takes explicit paths, so the same job runs on a laptop or a cluster. On a
cluster, set ``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from revsift.operators.vocabulary import top_words
from revsift.plans import cleaning, crawls, scoring, training
from revsift.plans.models import NUM_FEATURES
from revsift.sources.collections import CORPUS_SCHEMA, REVIEW_SCHEMA, read_collection, read_export
from revsift.sources.tables import save_model, write_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="revsift", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)

    nb = sub.add_parser("train-naive-bayes", help="split, fit, evaluate and save a Naive Bayes model")
    nb.add_argument("--collection", required=True)
    nb.add_argument("--model", required=True)
    nb.add_argument("--metrics")
    nb.add_argument("--predictions")
    nb.add_argument("--balance", action="store_true", help="undersample the positive label on the training side")
    nb.add_argument("--positive", type=float, default=5.0)
    nb.add_argument("--select-k", type=int, help="keep only the k slots most dependent on the label")
    nb.add_argument(
        "--split",
        choices=["id", "group"],
        default="id",
        help="sides by hashed document id, or by linked groups (no review or text on both sides)",
    )

    svm = sub.add_parser("train-linear-svm", help="split, fit, evaluate and save a linear SVM")
    svm.add_argument("--collection", required=True)
    svm.add_argument("--model", required=True)
    svm.add_argument("--metrics")
    svm.add_argument("--predictions")
    svm.add_argument("--max-iter", type=int, default=5)
    svm.add_argument("--reg-param", type=float, default=0.1)
    svm.add_argument("--split", choices=["id", "group"], default="id", help="as for train-naive-bayes")

    score = sub.add_parser("score", help="score a collection with a saved model into a table")
    score.add_argument("--model", required=True)
    score.add_argument("--collection", required=True)
    score.add_argument("--output", required=True)

    val = sub.add_parser("validate", help="evaluate a saved model on a labelled holdout collection")
    val.add_argument("--model", required=True)
    val.add_argument("--holdout", required=True)
    val.add_argument("--metrics", required=True)
    val.add_argument("--predictions")

    load = sub.add_parser("load-labelled", help="parse labels, quarantine unusable rows, write a clean table")
    load.add_argument("--collection", required=True)
    load.add_argument("--clean", required=True)
    load.add_argument("--quarantine", required=True)

    up = sub.add_parser("upsert-crawls", help="merge crawled copies into the current review table")
    up.add_argument("--collection", required=True)
    up.add_argument("--table", required=True, help="folder of the review table (its copy log)")
    up.add_argument("--current", help="also write the current table (latest copy per review) here")

    tree = sub.add_parser("train-decision-tree", help="split, fit, evaluate and save a decision tree")
    tree.add_argument("--collection", required=True)
    tree.add_argument("--model", required=True)
    tree.add_argument("--metrics")
    tree.add_argument("--predictions")
    tree.add_argument("--max-depth", type=int, default=5)

    top = sub.add_parser("top-words", help="write the most frequent stored words of a collection as a table")
    top.add_argument("--collection", required=True)
    top.add_argument("--output", required=True)
    top.add_argument("--count", type=int, default=100)

    for command in sub.choices.values():
        command.add_argument("--format", default="parquet", help="Spark source of the collection (json: an export)")
        command.add_argument(
            "--option", action="append", default=[], metavar="NAME=VALUE", help="option of that source, repeatable"
        )
    for command in (nb, svm, tree):
        command.add_argument("--num-features", type=int, default=NUM_FEATURES, help="width of the hashed features")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"revsift {args.command}").getOrCreate()
    options = dict(option.split("=", 1) for option in args.option)

    def read(path: str, schema=REVIEW_SCHEMA):
        if args.format == "json":
            return read_export(spark, path, schema, **options)
        return read_collection(spark, path, schema, args.format, **options)

    if args.command == "train-naive-bayes":
        training.train_naive_bayes(
            spark,
            read(args.collection),
            args.model,
            args.metrics,
            num_features=args.num_features,
            balance=args.balance,
            positive=args.positive,
            select_k=args.select_k,
            predictions_dir=args.predictions,
            split=args.split,
        )
    elif args.command == "train-linear-svm":
        training.train_linear_svm(
            spark,
            read(args.collection),
            args.model,
            args.metrics,
            num_features=args.num_features,
            max_iter=args.max_iter,
            reg_param=args.reg_param,
            predictions_dir=args.predictions,
            split=args.split,
        )
    elif args.command == "score":
        scoring.score_pending(spark, args.model, read(args.collection), args.output)
    elif args.command == "validate":
        out = scoring.validate_model(spark, args.model, read(args.holdout), args.predictions)
        with_auc = "score" in out.columns
        training.write_metrics(spark, training.evaluation(out, with_auc=with_auc), args.metrics)
    elif args.command == "load-labelled":
        cleaning.load_labelled(spark, read(args.collection), args.clean, args.quarantine)
    elif args.command == "upsert-crawls":
        current = crawls.merge_crawls(spark, read(args.collection, CORPUS_SCHEMA), args.table)
        if args.current:
            write_table(current, args.current)
    elif args.command == "train-decision-tree":
        model, _ = training.train_decision_tree(
            spark,
            read(args.collection),
            args.metrics,
            max_depth=args.max_depth,
            num_features=args.num_features,
            predictions_dir=args.predictions,
        )
        save_model(model, args.model)
    elif args.command == "top-words":
        write_table(top_words(read(args.collection, CORPUS_SCHEMA), args.count), args.output)


if __name__ == "__main__":
    main()
