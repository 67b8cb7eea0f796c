"""Reports and jobs over a folder of review collections.

Every function here takes ``(spark, data_dir)``: ``data_dir`` holds the collections as
``<name>.parquet`` (``review_corpus``, ``rated_reviews``, ``polar_reviews``,
``holdout_reviews``, ``pending_reviews``). Jobs that save models or tables write them
below the cluster's shared checkpoint folder (see :mod:`revsift.workspace`).
"""
