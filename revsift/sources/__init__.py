"""Reading review collections and writing tables and models."""

from revsift.sources.collections import (
    CORPUS_SCHEMA,
    REVIEW_SCHEMA,
    collection_path,
    read_collection,
    read_named,
)
from revsift.sources.tables import load_model, read_table, save_model, write_table

__all__ = [
    "CORPUS_SCHEMA",
    "REVIEW_SCHEMA",
    "collection_path",
    "load_model",
    "read_collection",
    "read_named",
    "read_table",
    "save_model",
    "write_table",
]
