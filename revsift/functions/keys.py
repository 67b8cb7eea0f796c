"""Hash keys that make splits and samples reproducible.

A document's side of a split, or its place in a sample, depends only on its ``_id`` and a
seed: never on partitioning, row order or the other rows. The key is the MD5 digest of
``"<seed>:<_id>"``, which any SQL engine can recompute.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_RESOLUTION = 10_000


def sort_key(doc_id: Column | str, seed: str | int) -> Column:
    """A 32-hex-digit key; ordering by it (then by id) is a seeded random permutation."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.md5(F.concat(F.lit(f"{seed}:"), doc_id))


def hash_unit(doc_id: Column | str, seed: str | int) -> Column:
    """The first 8 hex digits of the key as an integer in [0, 2^32)."""
    return F.conv(F.substring(sort_key(doc_id, seed), 1, 8), 16, 10).cast("long")


def side_of(doc_id: Column | str, train_share: float = 0.7, seed: int = 42) -> Column:
    """``'train'`` or ``'test'``: train when the key modulo 10,000 is below the share."""
    cut = int(round(train_share * SPLIT_RESOLUTION))
    unit = hash_unit(doc_id, seed) % SPLIT_RESOLUTION
    return F.when(unit < cut, F.lit("train")).otherwise(F.lit("test"))


def sequence_digest(tokens: Column | str) -> Column:
    """A digest that stands for a whole token sequence when texts are grouped or joined; null for
    an empty one."""
    return F.when(F.size(tokens) > 0, F.sha2(F.to_json(tokens), 256))
