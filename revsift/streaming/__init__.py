"""Structured Streaming jobs over crawled reviews.

Sources are folders (or files) of Parquet exports read as a stream in arrival order.
Repeated rows are dropped by id without a watermark, so no row is lost for being late; the
state holds one id for each document. Progress lives in a checkpoint
folder, so a stopped query resumes where it stopped; every sink is either exactly-once (the file sink) or an
idempotent merge numbered by the batch id.
"""
