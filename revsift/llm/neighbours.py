"""Nearest neighbours by an adaptive scan over dimensions.

1. Vectors belong to the list of the nearest of several centres, fitted on a bounded sample. A
   query looks into the lists of the centres nearest to it. How many it takes is measured on
   the sample, whose neighbours lie farther apart than those of the whole table.
2. A long list is cut into blocks. A task holds one block and lets all queries for it pass by.
3. Vectors are rotated at random, so that every dimension tells about equally much, and stored
   in blocks of columns. Distances add up block by block. When the distance so far is larger
   than a neighbour's would be, but for a chance of about one in a thousand, the candidate is
   abandoned.
4. What is left is compared by exact distances of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.llm.staging import Staging
from revsift.operators.joins import small_side
from revsift.operators.ranking import top_k_per_group

NEIGHBOURS = 10
# Vectors that centres and the number of lists to look into are fitted on.
SAMPLE = 1 << 14
MOST_LISTS = 1 << 10
# Share of the sample's neighbours that must be in the lists looked into.
COVERAGE = 0.98
BLOCK_ROWS = 1 << 13
COLUMNS = 16
# How many standard errors a partial distance may lie above what a neighbour's would be.
TOLERANCE = 2.1


class Index(NamedTuple):
    centres: np.ndarray
    probes: int


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two small tables."""
    return np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0)


def _centres(sample: np.ndarray, lists: int, steps: int = 10) -> np.ndarray:
    centres = sample[:lists].copy()
    for _ in range(steps):
        own = _squares(sample, centres).argmin(axis=1)
        for k in np.unique(own):
            centres[k] = sample[own == k].mean(axis=0)
    return centres


def fit_index(sample: np.ndarray, rows: int, neighbours: int = NEIGHBOURS, coverage: float = COVERAGE) -> Index:
    """Centres for a table of ``rows`` vectors, and how many lists hold enough neighbours."""
    lists = int(np.clip(np.sqrt(rows) / 2, 1, min(MOST_LISTS, max(1, len(sample) // 8))))
    centres = _centres(sample, lists)
    queries = sample[:: max(1, len(sample) // 256)]
    near = _squares(queries, sample).argsort(axis=1)[:, 1 : neighbours + 1]
    places = _squares(queries, centres).argsort(axis=1).argsort(axis=1)
    needed = np.sort(np.take_along_axis(places, _squares(sample, centres).argmin(axis=1)[near], axis=1), axis=None)
    return Index(centres, int(needed[int(coverage * (len(needed) - 1))]) + 1 if len(needed) else 1)


@lru_cache(maxsize=2)
def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(13).normal(size=(size, size)))[0]


class Block:
    """Vectors of one block of a list, by columns once they are rotated."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        rotated = vectors @ rotation(vectors.shape[1])
        self.columns = [np.ascontiguousarray(rotated[:, at : at + COLUMNS]) for at in range(0, vectors.shape[1], COLUMNS)]

    def exact(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))

    def nearest(self, query_id: int, query: np.ndarray, turned: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of up to ``count`` neighbours, nearest first."""
        rows = np.flatnonzero(self.ids != query_id)
        so_far = np.zeros(len(rows))
        within, size, slack = np.inf, len(query), 1e-12 * float(query @ query)
        for k, columns in enumerate(self.columns):
            at = k * COLUMNS
            so_far = so_far + ((columns[rows] - turned[at : at + COLUMNS]) ** 2).sum(axis=1)
            if k == 0 and len(rows) > count:
                # The neighbours are no farther away than the rows that look nearest now.
                within = self.exact(rows[np.argpartition(so_far, count - 1)[:count]], query).max() ** 2
            seen = min(size, at + COLUMNS)
            wide = (1 + TOLERANCE / np.sqrt(seen)) ** 2 if seen < size else 1
            alive = so_far <= within * wide * seen / size * (1 + 1e-9) + slack
            rows, so_far = rows[alive], so_far[alive]
        distances = self.exact(rows, query)
        order = np.lexsort((self.ids[rows], distances))[:count]
        return self.ids[rows[order]], distances[order]


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _placed(batches: Iterator[pa.RecordBatch], index: Index, probes: int) -> Iterator[pa.RecordBatch]:
    """Every vector with the ``probes`` lists whose centres are nearest to it."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            lists = _squares(_matrix(part.column("vector")), index.centres).argsort(axis=1, kind="stable")[:, :probes]
            rows = part.take(pa.array(np.repeat(np.arange(len(lists)), lists.shape[1])))
            yield pa.record_batch([pa.array(lists.reshape(-1), pa.int32()), *rows.columns], names=["list", "vec_id", "vector"])


def _searched(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """Blocks arrive in order, the vectors of each before the queries for it."""
    key, parts, block = None, [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        marks = np.stack([batch.column(c).to_numpy() for c in ("list", "block", "asks")])
        cuts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        found: list[tuple] = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            ids, vectors = batch.column("vec_id")[a:b].to_numpy(), _matrix(batch.column("vector").slice(a, b - a))
            if tuple(marks[:2, a]) != key:
                key, parts, block = tuple(marks[:2, a]), [], None
            if not marks[2, a]:
                parts.append((ids, vectors))
            elif parts:
                block = block or Block(*(np.concatenate(side) for side in zip(*parts, strict=True)))
                turned = vectors @ rotation(vectors.shape[1])
                found += [(i, *block.nearest(i, query, row, count)) for i, query, row in zip(ids, vectors, turned, strict=True)]
        queries = [np.full(len(near), i) for i, near, _ in found]
        columns = [queries, [near for _, near, _ in found], [scores for _, _, scores in found]]
        columns = [np.concatenate(c) if c else np.zeros(0) for c in columns]
        yield pa.record_batch(
            [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
            names=["query_id", "vec_id", "score"],
        )


def _usable(df: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows that have a direction and an id, one for each id."""
    kind = dict(df.dtypes)["embedding"]
    vector = F.col("embedding") if kind == "array<float>" else F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    if rows.groupBy("vec_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").isEmpty():
        return rows
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` vectors with the smallest Euclidean distance to each query: ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score`` (the distance).

    Both tables have ``vec_id`` (whole number) and ``embedding`` (array of numbers); other
    columns are ignored. A query does not find the row with its own id. Equal distances are in
    order of ``vec_id``. Rows take no part when their id or vector is null, when the vector is
    empty, all zero or has a component that is null or not finite, or when it has not the length
    that most vectors have. Of rows that share an id, the one with the smallest vector counts.
    Neighbours can be missed; at least nine in ten are found. Without vectors or queries the
    result is empty.
    """
    staging = Staging(spark, "nearest-neighbours")
    known = _usable(vectors)
    sizes = known.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), "size").first()
    size, rows = (sizes["size"], sizes["rows"]) if sizes else (0, 0)
    known, asked = (side.where(F.size("vector") == size) for side in (known, _usable(queries)))
    place = F.xxhash64("vec_id")
    low = place < int(-(2**63) + min(1.0, 1.2 * SAMPLE / max(rows, 1)) * (2**64 - 1025))
    sample = known.where(low).orderBy(place, "vec_id").limit(SAMPLE).select("vector").toArrow().column("vector").combine_chunks()
    index = fit_index(_matrix(sample), rows, count) if len(sample) else Index(np.zeros((1, 1)), 1)

    placed = f"list int, vec_id long, vector {dict(known.dtypes)['vector']}"
    stored = staging.keep(known.mapInArrow(lambda batches: _placed(batches, index, 1), placed), "lists")
    blocks = stored.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    blocks = small_side(staging.keep(blocks, "blocks"), len(index.centres))
    asking = asked.mapInArrow(lambda batches: _placed(batches, index, index.probes), f"list int, vec_id long, vector {dict(asked.dtypes)['vector']}")
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    columns = ["list", "block", "asks", "vec_id", "vector"]
    meeting = (
        stored.join(blocks, "list").withColumn("block", block).withColumn("asks", F.lit(0)).select(*columns)
        .unionByName(
            asking.join(blocks, "list").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("asks", F.lit(1)).select(*columns)
        )
        .repartition("list", "block").sortWithinPartitions("list", "block", "asks")
    )
    found = meeting.mapInArrow(lambda batches: _searched(batches, count), "query_id long, vec_id long, score double")
    return top_k_per_group(found, ["query_id"], [F.asc("score"), F.asc("vec_id")], count).select("query_id", "rank", "vec_id", "score")
