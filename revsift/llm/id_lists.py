"""Digests of lists of ids, however long a list is.

Rows are dealt out by range of group and id, so that a group with most of the ids fills many
tasks. Each writes its part of the list as text, a thousand ids a row. A digest can only be
worked out from front to back; one task reads the texts of a group in order and holds one of
them at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

IDS_PER_ROW = 1000


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups, ids = batch.column("group").to_pylist(), batch.column("id").to_pylist()
        starts = [i for i in range(len(ids)) if i == 0 or groups[i] != groups[i - 1]]
        cuts = [i for a, b in zip(starts, [*starts[1:], len(ids)], strict=True) for i in range(a, b, IDS_PER_ROW)]
        texts = [
            ",".join(map(str, ids[a : min(b, a + IDS_PER_ROW)])) for a, b in zip(cuts, [*cuts[1:], len(ids)], strict=True)
        ]
        yield pa.record_batch(
            [pa.array([groups[i] for i in cuts], pa.string()), pa.array([ids[i] for i in cuts], pa.int64()), pa.array(texts, pa.string())],
            names=["group", "id", "ids"],
        )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group, digest = None, None

    def batch_of(rows: list[tuple[str, str]]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([r[k] for r in rows], pa.string()) for k in (0, 1)], names=["group", "ids_sha256"])

    for batch in batches:
        done = []
        for name, ids in zip(batch.column("group").to_pylist(), batch.column("ids"), strict=True):
            if digest is None or name != group:
                if digest is not None:
                    done.append((group, digest.hexdigest()))
                group, digest = name, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.as_py().encode())
        yield batch_of(done)
    if digest is not None:
        yield batch_of([(group, digest.hexdigest())])


def id_list_digests(rows: DataFrame) -> DataFrame:
    """``group`` and ``ids_sha256``: the lower-case SHA-256 of all ids of the group in ascending
    order, as decimal numbers joined by commas. ``rows`` has ``group`` (string) and ``id`` (whole
    number), neither of them null; repeated ids are repeated in the list."""
    texts = rows.select("group", "id").repartitionByRange("group", "id").sortWithinPartitions("group", "id")
    texts = texts.mapInArrow(_texts, "group string, id long, ids string")
    return texts.repartition("group").sortWithinPartitions("group", "id").mapInArrow(_digests, "group string, ids_sha256 string")
