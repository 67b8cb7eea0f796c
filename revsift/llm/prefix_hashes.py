"""Fingerprints of documents from polynomial prefix hashes.

The hash of the first ``i`` characters is the sum of each character code times a power of a
base, modulo two 31-bit primes. Differences of prefix hashes give the hash of any span, so
any two spans compare in constant time, and a binary search finds how far two texts agree
from given positions. A fingerprint keeps the hashes of spans whose borders the content
decides, so texts share the spans around an insertion or deletion wherever these now stand.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsift.operators.joins import small_side

PRIMES = (2**31 - 1, 2**31 - 19)
BASES = (1_103_515_245, 1_566_083_941)
# A text is cut into spans of at most a twentieth of its length, and again into spans twice as
# long and so on, so that texts of different lengths have spans of one size to compare.
SPANS = 20
SCALES = 5
SHORTEST = 8
# Products of a code (21 bits) and a power (31 bits), summed over a block, fit 64 bits.
_BLOCK = 1024


def _powers(base: int, prime: int, count: int) -> np.ndarray:
    out = np.ones(1, dtype=np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime)])
    return out[:count]


_POWERS = np.stack([_powers(b, p, _BLOCK) for b, p in zip(BASES, PRIMES, strict=True)])
_INVERSE = np.stack([_powers(pow(b, -1, p), p, _BLOCK) for b, p in zip(BASES, PRIMES, strict=True)])


class PrefixHashes:
    """Hashes of all prefixes of a text: stored for every block, worked out in between."""

    def __init__(self, text: str):
        self.codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        self.length = len(self.codes)
        whole = self.length // _BLOCK
        blocks = self.codes[: whole * _BLOCK].reshape(whole, _BLOCK)
        self.sums = []
        for k, (base, prime) in enumerate(zip(BASES, PRIMES, strict=True)):
            total, shift, step, sums = 0, 1, pow(base, _BLOCK, prime), [0]
            for part in range(0, whole, 64):
                for value in (blocks[part : part + 64] * _POWERS[k]).sum(axis=1, dtype=np.uint64).tolist():
                    total = (total + value * shift) % prime
                    shift = shift * step % prime
                    sums.append(total)
            self.sums.append(sums)

    def at(self, position: int) -> tuple[int, int]:
        """Hash of the first ``position`` characters."""
        block, rest = divmod(position, _BLOCK)
        out = []
        for k, (base, prime) in enumerate(zip(BASES, PRIMES, strict=True)):
            value = self.sums[k][block]
            if rest:
                inside = self.codes[position - rest : position] * _POWERS[k, :rest]
                value += int(inside.sum(dtype=np.uint64)) * pow(base, position - rest, prime)
            out.append(value % prime)
        return out[0], out[1]

    def at_all(self, positions: np.ndarray) -> np.ndarray:
        """Hashes of the prefixes that end at ``positions``, one row for each prime."""
        out = np.zeros((len(PRIMES), len(positions)), dtype=np.uint64)
        blocks, rests = np.divmod(positions, _BLOCK)
        for block in np.unique(blocks).tolist():
            inside = blocks == block
            codes = self.codes[block * _BLOCK : (block + 1) * _BLOCK]
            for k, (base, prime) in enumerate(zip(BASES, PRIMES, strict=True)):
                sums = np.zeros(len(codes) + 1, dtype=np.uint64)
                np.cumsum(codes * _POWERS[k, : len(codes)], dtype=np.uint64, out=sums[1:])
                shift = np.uint64(pow(base, block * _BLOCK, prime))
                out[k, inside] = (sums[rests[inside]] % np.uint64(prime) * shift + np.uint64(self.sums[k][block])) % np.uint64(prime)
        return out


def spans_equal(a: PrefixHashes, i: int, b: PrefixHashes, j: int, length: int) -> bool:
    """Whether ``length`` characters from ``i`` in one text equal those from ``j`` in another."""
    ends = zip(a.at(i), a.at(i + length), b.at(j), b.at(j + length), BASES, PRIMES, strict=True)
    return all(
        (a1 - a0) * pow(base, max(0, j - i), p) % p == (b1 - b0) * pow(base, max(0, i - j), p) % p
        for a0, a1, b0, b1, base, p in ends
    )


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """How many characters from ``i`` in one text and ``j`` in another agree, by binary search."""
    low, high = 0, min(a.length - i, b.length - j)
    while low < high:
        middle = (low + high + 1) // 2
        if spans_equal(a, i + low, b, j + low, middle - low):
            low = middle
        else:
            high = middle - 1
    return low


class Fingerprint(NamedTuple):
    """Text length, greatest length of the shortest kind of spans, and for each kind (every
    one twice as long as that before) the length and hash of all spans in order."""

    length: int
    longest: int
    spans: tuple[tuple[tuple[int, int], ...], ...]

    def __str__(self) -> str:
        kinds = (",".join(f"{size:x}.{value:x}" for size, value in kind) for kind in self.spans)
        return f"{self.length}:{self.longest}:" + ";".join(kinds)


def _limit(longest: int) -> int:
    """Hashes below this mark about eight places in ``longest`` characters."""
    return (1 << 35) // longest


def _marks(codes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where spans may end, and a hash of the four characters before each."""
    places, values = [], []
    for at in range(0, len(codes) - 3, 1 << 20):
        part = codes[at : at + (1 << 20) + 3]
        mixed = part[:-3] * np.uint32(0x9E3779B1) + part[1:-2] * np.uint32(0x85EBCA77)
        mixed += part[2:-1] * np.uint32(0xC2B2AE3D) + part[3:] * np.uint32(0x27D4EB2F)
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        found = np.flatnonzero(mixed < _limit(longest))
        places.append(found + at + 4)
        values.append(mixed[found])
    return (np.concatenate(places), np.concatenate(values)) if places else (np.zeros(0, int), np.zeros(0, np.uint32))


def _lowest(places: np.ndarray, values: np.ndarray, reach: int) -> np.ndarray:
    """Which marks have the one lowest value within ``reach``. An edit changes only those near it."""
    order = np.lexsort((places, values))
    tied = np.zeros(len(places), dtype=bool)
    same = (np.diff(values[order]) == 0) & (np.diff(places[order]) < reach)
    tied[order[1:][same]] = tied[order[:-1][same]] = True
    kept = np.flatnonzero(~tied)
    places, values, lowest = places[kept], values[kept], np.ones(len(kept), dtype=bool)
    for step in range(1, len(kept)):
        near = places[step:] - places[:-step] < reach
        if not near.any():
            break
        falls = values[step:] < values[:-step]
        lowest[step:] &= ~near | falls
        lowest[:-step] &= ~near | ~falls
    return kept[lowest]


def _borders(marks: list[int], length: int, longest: int) -> list[int]:
    """The marks, and between distant ones a border every ``longest`` characters."""
    ends = [0, *marks, length]
    return [border for start, end in zip(ends, ends[1:], strict=False) for border in range(start, end, longest)] + [length]


def _fingerprint(codes: np.ndarray, hashes: Callable[[np.ndarray], np.ndarray]) -> Fingerprint:
    length = len(codes)
    finest = max(SHORTEST, 1 << max(0, (length // SPANS).bit_length() - 1))
    places, values = _marks(codes, finest)
    kinds = []
    for longest in (finest << k for k in range(SCALES)):
        low = np.flatnonzero(values < _limit(longest))
        low = low[_lowest(places[low], values[low], longest // 4)]
        places, values = places[low], values[low]
        kinds.append(_borders(places.tolist(), length, longest))
    borders = np.array([border for kind in kinds for border in kind], dtype=np.int64)
    prefixes = hashes(borders)
    blocks, rests = np.divmod(borders[:-1], _BLOCK)
    own, back = np.unique(blocks, return_inverse=True)
    whole = np.zeros(len(blocks), dtype=np.uint64)
    for k, (base, prime) in enumerate(zip(BASES, PRIMES, strict=True)):
        # Divided by the power of its start, a span has the same hash wherever it stands.
        shift = np.array([pow(base, -block * _BLOCK, prime) for block in own.tolist()], dtype=np.uint64)[back]
        shift = shift * _INVERSE[k, rests] % np.uint64(prime)
        difference = (prefixes[k, 1:] + np.uint64(prime) - prefixes[k, :-1]) % np.uint64(prime)
        whole = (whole << np.uint64(31)) | (difference * shift % np.uint64(prime))
    sizes, whole, at, spans = np.diff(borders).tolist(), whole.tolist(), 0, []
    for kind in kinds:
        end = at + len(kind) - 1
        spans.append(tuple(zip(sizes[at:end], whole[at:end], strict=True)))
        at = end + 1
    return Fingerprint(length, finest, tuple(spans))


def fingerprint(text: PrefixHashes) -> Fingerprint:
    return _fingerprint(text.codes, text.at_all)


def edited_fingerprint(text: PrefixHashes, kept: int, other: PrefixHashes, taken: int) -> Fingerprint:
    """Fingerprint of ``text[:kept] + other[:taken]``, from the prefix hashes of both."""

    def hashes(positions: np.ndarray) -> np.ndarray:
        out = text.at_all(np.minimum(positions, kept))
        more = other.at_all(np.maximum(positions - kept, 0))
        for k, (base, prime) in enumerate(zip(BASES, PRIMES, strict=True)):
            out[k] = (out[k] + more[k] * np.uint64(pow(base, kept, prime))) % np.uint64(prime)
        return out

    return _fingerprint(np.concatenate([text.codes[:kept], other.codes[:taken]]), hashes)


def likeness(a: Fingerprint, b: Fingerprint) -> float:
    """Share of the longer text that lies in spans which both texts have, wherever they stand.

    Texts of which one is more than 16 times as long as the other may have no spans of one
    size; they are not alike."""
    if not a.length or not b.length:
        return float(a.length == b.length)
    longest = max(a.longest, b.longest)
    kinds = [(longest // f.longest).bit_length() - 1 for f in (a, b)]
    if max(kinds) >= SCALES:
        return 0.0
    shared = Counter(a.spans[kinds[0]]) & Counter(b.spans[kinds[1]])
    return sum(size * count for (size, _), count in shared.items()) / max(a.length, b.length)


def _in_order(docs: DataFrame) -> DataFrame:
    """``docs`` in partitions of consecutive ids, each followed by the first document of the
    next (``ahead``), so that every document stands right before its successor. Rows
    without an id come first; rows with equal ids are in order of their texts."""
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    keyed = docs.withColumn("place", F.col("doc_id").cast("double"))
    cuts = keyed.approxQuantile("place", [k / n for k in range(1, n)], 1 / (4 * n)) if n > 1 else []
    splits = [-float("inf"), *sorted({0.0, *(cuts or [])}), float("inf")]
    keyed = keyed.withColumn("place", F.coalesce("place", F.lit(-float("inf"))))
    ranged = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(keyed)
    ranged = ranged.withColumn("range", F.col("range").cast("int")).drop("place")
    firsts = ranged.groupBy("range").agg(F.min(F.struct("doc_id")).alias("first")).orderBy("range").collect()
    before = [(row["first"]["doc_id"], firsts[k - 1]["range"]) for k, row in enumerate(firsts)]
    lookahead = docs.sparkSession.createDataFrame(before, "first long, before int")
    targets = F.array(
        F.struct(F.col("range"), F.lit(False).alias("ahead")),
        F.struct(F.col("before").alias("range"), F.lit(True).alias("ahead")),
    )
    return (
        ranged.join(small_side(lookahead, len(splits)), F.col("doc_id").eqNullSafe(F.col("first")), "left")
        .select("doc_id", "text", F.inline(targets))
        .where(F.col("range").isNotNull())
        .repartitionById(len(splits) - 1, "range")
        .sortWithinPartitions("ahead", "doc_id", "text")
    )


_REPORT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, common_start long"
)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _REPORT.split(", ")]
    previous = None
    for batch in batches:
        rows = []
        columns = batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("ahead").to_pylist()
        for doc_id, text, ahead in zip(*columns, strict=True):
            text = text.as_py() or ""
            hashes = PrefixHashes(text)
            own = fingerprint(hashes)
            if previous is not None:
                last_id, last_text, last_hashes, last = previous
                replaced = last.length // 4
                kept = last.length - replaced
                edited = edited_fingerprint(last_hashes, kept, hashes, min(replaced, own.length))
                digest = hashlib.sha256((last_text[:kept] + text[:replaced]).encode()).hexdigest()
                rows.append((
                    last_id, last.length, digest, str(last), str(edited), likeness(last, edited),
                    likeness(last, own), common_extension(last_hashes, 0, hashes, 0),
                ))
            if ahead:
                # Rows ahead only complete the last row before them.
                previous = None
                break
            previous = (doc_id, text, hashes, own)
        columns = zip(*rows, strict=True) if rows else [[] for _ in names]
        kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64(), pa.int64()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare.

    ``docs`` has ``doc_id`` (whole number) and ``text``; other columns are ignored; a null
    text counts as empty. Rows without an id come first, and rows that share an id follow
    each other in order of their texts. The edited text has its last quarter replaced by
    as many characters from the start of the document with the next id (after the last, the
    first). ``near_edited`` and ``near_next`` compare the fingerprint with that of the edited
    text and of the next document, from 0 to 1; two empty texts are alike.
    ``common_start`` counts the characters that the text and the next document share from
    their start. Equal texts have equal fingerprints. An empty table gives an empty result.
    """
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return _in_order(plain).select("doc_id", "text", "ahead").mapInArrow(_reports, _REPORT)
