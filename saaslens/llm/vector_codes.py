"""Compress vectors to one codebook index for each of their parts.

Components become whole numbers, so every distance is exact.  Codebooks are
learnt in rounds: each part goes to its nearest entry, then each entry moves to
the mean of its parts.

Most entries don't move far between rounds, so most parts keep theirs.  Beside
its nearest entry, each part stores the next closest ones in order, with lower
bounds of their distances, and one bound for all entries outside this list.
Every move of an entry lowers its bounds by as much.  Entries whose bound is
still above the distance to the present one cannot be nearer; all others are
compared in whole numbers, and where the outer bound fails, all entries are.
The list gets shorter or longer from round to round with what the comparisons
needed.

Rows whose vector is null, or holds a null, infinite or undefined component,
are dropped.  Repeated rows are coded one by one; a null id is kept and comes
last among the rows that the first codebooks are taken from.  Fewer rows than entries give
smaller codebooks, an empty table no rows.  Vectors whose length differs from
the first one's or does not divide into parts, and components beyond 32,768,
raise an error: they would not be coded exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saaslens.llm.frequent_keys import join_by_key
from saaslens.llm.storage import Replaced, stored

_LARGEST = 1 << 27  # of a scaled component, so that squared distances fit 64 bits
_ABOVE = 1 + 1e-12  # makes up for rounding when a distance is used as an upper bound
_STATE = ["vec_id", "label", "vector", "nearest", "bounds", "totals"]
_SERVED = 0.95  # share of parts whose comparisons the stored list should serve


@dataclass(frozen=True)
class CodebookRule:
    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096


def pack(rows: np.ndarray) -> pa.Array:
    """A binary value for each row of a table of numbers."""
    width = rows.shape[1] * rows.itemsize
    offsets = pa.array(np.arange(0, (len(rows) + 1) * width, width, dtype=np.int64))
    return pa.Array.from_buffers(pa.large_binary(), len(rows), [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def unpack(column: pa.Array, kind: type) -> np.ndarray:
    """The numbers that `pack` wrote."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype=kind)
    return values.reshape(len(column), -1)


@dataclass
class Nearest:
    """For parts of vectors, the closest entries: the nearest one first, then others by lower bound.

    `bounds` has a lower bound of the distance for each, and a last one for all entries that are not listed.
    """

    order: np.ndarray
    bounds: np.ndarray

    def resized(self, length: int) -> Nearest:
        """The same knowledge in a list of another length."""
        listed = self.order.shape[1]
        if length < listed:
            outer = self.bounds[:, length:].min(axis=1, keepdims=True)
            return Nearest(self.order[:, :length], np.hstack([self.bounds[:, :length], outer]))
        more = ((0, 0), (0, length - listed))  # places without an entry have no end of distance
        bounds = np.pad(self.bounds[:, :-1], more, constant_values=np.inf)
        return Nearest(np.pad(self.order, more), np.hstack([bounds, self.bounds[:, -1:]]))


class Codebooks:
    """The entries of all parts, as whole numbers (part, entry, component)."""

    def __init__(self, entries: np.ndarray, moved: np.ndarray | None = None):
        self.entries = entries
        self.moved = np.zeros(entries.shape[:2]) if moved is None else moved  # how far each entry went in the last round

    def squared(self, points: np.ndarray, part: np.ndarray, entry: np.ndarray) -> np.ndarray:
        return ((points - self.entries[part, entry]) ** 2).sum(axis=1)

    def search(self, points: np.ndarray, part: np.ndarray, length: int) -> tuple[Nearest, np.ndarray]:
        """The `length` closest entries of every part, from all distances."""
        size = self.entries.shape[1]
        every = np.stack([self.squared(points, part, np.full(len(part), k)) for k in range(size)], axis=1)
        order = np.argsort(every, axis=1, kind="stable")  # equal distances: the lower index first
        listed = order[:, : length + 1]
        bounds = np.sqrt(np.take_along_axis(every, listed, axis=1))
        if length >= size:
            bounds = np.pad(bounds, ((0, 0), (0, 1)), constant_values=np.inf)
        found = Nearest(listed[:, :length].astype(np.uint8), bounds)
        return found.resized(length) if found.order.shape[1] < length else found, every[np.arange(len(every)), order[:, 0]]

    def update(self, points: np.ndarray, part: np.ndarray, known: Nearest) -> tuple[Nearest, np.ndarray, np.ndarray]:
        """(the nearest entries after the last move, squared distances to them, how much of each list was compared)."""
        order, length = known.order.copy(), known.order.shape[1]
        bounds = known.bounds.astype(np.float64)
        bounds[:, :-1] -= self.moved[part[:, None], order]
        bounds[:, -1] -= self.moved.max(axis=1)[part]
        nearest, depth = order[:, 0].copy(), np.zeros(len(part), dtype=np.int64)
        best = self.squared(points, part, nearest)
        bounds[:, 0] = np.sqrt(best)
        for i in range(1, length):
            unsure = np.flatnonzero(bounds[:, i] <= np.sqrt(best) * _ABOVE)
            entry = order[unsure, i]
            exact = self.squared(points[unsure], part[unsure], entry)
            bounds[unsure, i], depth[unsure] = np.sqrt(exact), i
            nearer = (exact < best[unsure]) | ((exact == best[unsure]) & (entry < nearest[unsure]))
            best[unsure[nearer]], nearest[unsure[nearer]] = exact[nearer], entry[nearer]
        rank = np.where(order == nearest[:, None], np.where(np.isinf(bounds[:, :-1]), np.inf, -1), bounds[:, :-1])
        by_rank = np.argsort(rank, axis=1, kind="stable")
        order = np.take_along_axis(order, by_rank, axis=1)
        bounds[:, :-1] = np.take_along_axis(bounds[:, :-1], by_rank, axis=1)
        outside = np.flatnonzero(bounds[:, -1] <= np.sqrt(best) * _ABOVE)
        if len(outside):
            found, best[outside] = self.search(points[outside], part[outside], length)
            order[outside], bounds[outside], depth[outside] = found.order, found.bounds, length
        return Nearest(order, bounds), best, depth

    def moved_to(self, counts: np.ndarray, sums: np.ndarray) -> Codebooks:
        """Every used entry at the mean of its parts, rounded down."""
        new = np.where(counts[:, :, None] > 0, sums // np.maximum(counts, 1)[:, :, None], self.entries)
        return Codebooks(new, np.sqrt(((new - self.entries) ** 2).sum(axis=2)) * _ABOVE)

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _scaled(column: pa.Array, length: int, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers."""
    sizes = np.diff(column.offsets.to_numpy())
    if (sizes != length).any():
        raise ValueError(f"a vector does not have {length} components")
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if (np.abs(values) > _LARGEST).any():
        raise ValueError(f"a component is beyond {_LARGEST // scale}")
    return values.astype(np.int32).reshape(-1, length)


def _round(books: Codebooks, scale: int, length: int, last: bool):
    """Assign all parts; give the new lists, or in the last round the codes, and the sums for the next codebooks."""
    parts, size, width = books.entries.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(parts * size, dtype=np.int64), np.zeros((parts * size, width), dtype=np.int64)
        depths = np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            first = "vector" not in batch.schema.names
            values = _scaled(batch.column("embedding"), parts * width, scale) if first else unpack(batch.column("vector"), np.int32)
            points = values.reshape(-1, width).astype(np.int64)
            part = np.tile(np.arange(parts), batch.num_rows)
            if first:
                near, squared = books.search(points, part, length)
            else:
                order = unpack(batch.column("nearest"), np.uint8).reshape(len(part), -1)
                bounds = unpack(batch.column("bounds"), np.float32).reshape(len(part), -1)
                near, squared, depth = books.update(points, part, Nearest(order, bounds).resized(length))
                depths += np.bincount(depth, minlength=size + 1)
            own = [batch.column("vec_id").cast(pa.int64()), batch.column("label")]
            codes = near.order[:, 0].reshape(batch.num_rows, parts)
            if last:
                digits = [c.tobytes().hex() for c in codes]
                errors = squared.reshape(-1, parts).sum(axis=1)
                yield pa.RecordBatch.from_arrays([*own, pa.array(digits), pa.array(errors)], names=["vec_id", "label", "code", "error"])
                continue
            at = part * size + near.order[:, 0]
            counts += np.bincount(at, minlength=len(counts))
            for j in range(width):  # exact, as a batch's sums are far below 2**53
                sums[:, j] += np.bincount(at, weights=points[:, j], minlength=len(counts)).astype(np.int64)
            low = np.nextafter(near.bounds.astype(np.float32), np.float32(-np.inf))
            columns = [*own, *(pack(x.reshape(batch.num_rows, -1)) for x in (values, near.order, low))]
            none = pa.nulls(batch.num_rows, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*columns, none], names=_STATE)
        if not last and counts.any():  # one row more, with what this task adds up to
            totals = pa.array([np.concatenate([counts, sums.ravel(), depths])], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*(pa.nulls(1, c.type) for c in columns), totals], names=_STATE)

    return run


def _first_codebooks(vectors: DataFrame, rule: CodebookRule) -> Codebooks | None:
    """The vectors with the smallest ids."""
    rows = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(rule.entries).select("embedding").collect()
    if not rows:
        return None
    length = len(rows[0].embedding)
    if not length or length % rule.parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {rule.parts} equal parts")
    values = _scaled(pa.array([r.embedding for r in rows], pa.list_(pa.float64())), length, rule.scale).astype(np.int64)
    return Codebooks(np.ascontiguousarray(values.reshape(len(rows), rule.parts, -1).transpose(1, 0, 2)))


def compress_vectors(vectors: DataFrame, rule: CodebookRule = CodebookRule()) -> DataFrame:
    """One row per vector: vec_id, code, error, label_error and codebooks_sha256.

    `code` has two hexadecimal digits for each part; `error` is the squared
    distance between the scaled vector and its code's entries; `label_error`
    sums it over all vectors with the same label, null included.
    """
    spark, result = vectors.sparkSession, "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # not a number is above infinity
    rows = vectors.select("vec_id", "label", "embedding").filter(F.col("embedding").isNotNull() & finite)
    books = _first_codebooks(rows, rule)
    if books is None:
        return spark.createDataFrame([], result)
    parts, size, width = books.entries.shape
    kind = vectors.schema["label"].dataType.simpleString()
    schema = f"vec_id long, label {kind}, vector binary, nearest binary, bounds binary, totals array<long>"
    length, longest, lists = max(size // 4, 1), max(size // 2, 1), Replaced(spark, "nearest-entries")
    for _ in range(rule.rounds):
        rows = lists.write(rows.mapInArrow(_round(books, rule.scale, length, False), schema))
        each = rows.filter("totals IS NOT NULL").select(F.posexplode("totals").alias("at", "n"))
        totals = np.array([r.n for r in each.groupBy("at").agg(F.sum("n").alias("n")).orderBy("at").collect()], dtype=np.int64)
        rows = rows.filter("totals IS NULL").drop("totals")
        counts, sums, depths = np.split(totals, np.cumsum([parts * size, parts * size * width]))
        books = books.moved_to(counts.reshape(parts, size), sums.reshape(parts, size, width))
        if depths.any():
            needed = int(np.searchsorted(np.cumsum(depths), _SERVED * depths.sum())) + 1
            length = min(max(needed, size // 8, 1), longest)
    coded = stored(
        rows.mapInArrow(_round(books, rule.scale, length, True), f"vec_id long, label {kind}, code string, error long"), "vector-codes"
    ).withColumn("label", F.struct("label"))  # a null in a struct equals another null
    lists.remove()
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n"))
    return join_by_key(coded, by_label, "label").select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
