"""revsift: classify and analyse collections of word-segmented reviews on Spark.

The package is organised by layer:

- ``sources``: reading review collections with a declared schema, writing tables and models.
- ``functions``: column expressions (label parsing, tokenizing, joining words, hash keys).
- ``operators``: DataFrame-to-DataFrame building blocks (deduplication, splits, sampling,
  word statistics, TF-IDF in long form, Naive Bayes parameters, metrics, tree reports).
- ``plans``: end-to-end training, validation and scoring plans built on Spark ML pipelines.
- ``streaming``: Structured Streaming versions of scoring, counting and crawl merging.
- ``jobs``: one function per report or job, taking ``(spark, data_dir)`` where ``data_dir``
  holds the collections as ``<name>.parquet``.
"""

__version__ = "0.1.0"
