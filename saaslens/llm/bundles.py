"""Many small records in few rows, for shuffles of billions of numbers.

A record is some 64-bit numbers and belongs to a bucket.  All records of a task
that go to the same bucket travel in one row.  Each column of such a row is
binary, with the first bytes of all its numbers, then the second bytes, and so
on: sorted or small numbers share their high bytes, which the shuffle's own
compression then removes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

WIDTH = 6  # most columns of a record
SCHEMA = "bucket int, kind int, " + ", ".join(f"c{i} binary" for i in range(WIDTH))
_NAMES = [field.split()[0] for field in SCHEMA.split(", ")]
_TYPES = [pa.int32(), pa.int32(), *[pa.binary()] * WIDTH]


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash: buckets are equal ranges, so sorted hashes have sorted buckets."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def bundle(kind: int, bucket: np.ndarray, columns: Sequence[np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket.  Rows of different kinds may hold different columns."""
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1)) if len(order) else np.zeros(1, dtype=np.int64)
    raw = [np.ascontiguousarray(c[order]).view(np.uint8).reshape(-1, 8) for c in columns]
    spans = list(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True))
    values = [[r[a:b].T.tobytes() for a, b in spans] for r in raw] + [[None] * len(spans)] * (WIDTH - len(raw))
    data = [bucket[order][edges[:-1]], [kind] * len(spans), *values]
    return pa.RecordBatch.from_arrays([pa.array(d, t) for d, t in zip(data, _TYPES, strict=True)], names=_NAMES)


def unbundle(rows: pa.Table, kind: int, types: Sequence[type]) -> list[np.ndarray]:
    """The columns of all records of one kind."""
    chosen = rows.filter(pa.array(rows["kind"].to_numpy() == kind))
    out = []
    for i, dtype in enumerate(types):
        parts = [np.frombuffer(v, dtype=np.uint8).reshape(8, -1).T for v in chosen[f"c{i}"].to_pylist()]
        joined = np.concatenate(parts) if parts else np.empty((0, 8), dtype=np.uint8)
        out.append(np.ascontiguousarray(joined).view(dtype).ravel())
    return out
