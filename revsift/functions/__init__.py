"""Column expressions. Everything here stays inside Spark's generated code: no Python UDFs."""

from revsift.functions.keys import hash_unit, side_of, sort_key
from revsift.functions.labels import label_outcome, parse_label
from revsift.functions.text import join_words, tokens, tokens_sql

__all__ = [
    "hash_unit",
    "join_words",
    "label_outcome",
    "parse_label",
    "side_of",
    "sort_key",
    "tokens",
    "tokens_sql",
]
