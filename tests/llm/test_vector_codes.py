"""Codebook indexes of vectors, against all distances in every round.  All vectors are made up."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from saaslens.llm.vector_codes import Codebooks, compress_vectors

SCHEMA = "vec_id long, label string, embedding array<float>, code int"


def plain_codes(rows, parts=8, entries=16, rounds=6):
    kept = [(i, label, np.array([math.floor(4096 * x) for x in v]).reshape(parts, -1)) for i, label, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    books = np.array([v for _, _, v in sorted(kept, key=lambda r: r[0])[:entries]]).transpose(1, 0, 2)
    values = np.array([v for _, _, v in kept])

    def assign():
        distances = ((values[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        return distances.argmin(axis=2), distances.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(parts):
            for e in range(books.shape[1]):
                if (codes[:, p] == e).any():
                    books[p, e] = values[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    codes, errors = assign()
    by_label = defaultdict(int)
    for (_, label, _), e in zip(kept, errors.tolist()):
        by_label[label] += e
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return sorted((i, "".join(f"{c:02x}" for c in code), e, by_label[label], digest)
                  for (i, label, _), code, e in zip(kept, codes.tolist(), errors.tolist()))


@pytest.mark.parametrize("size", [5, 16, 900])
def test_codes_match_all_distances(spark, size):
    rng = random.Random(size)
    centres = [[rng.gauss(0, 0.3) for _ in range(32)] for _ in range(20)]
    rows = [
        (i, rng.choice(["a", "b", None]), [float(np.float32(c + rng.gauss(0, 0.1))) for c in rng.choice(centres)]) for i in range(size)
    ]
    rows += [(1, "a", rows[1][2]), (9000, "b", [0.25] * 32), (9001, None, [0.25] * 32)]
    odd = [(-1, "a", None), (-2, "a", [None] + [0.1] * 31), (-3, "b", [math.nan] * 32), (-4, None, [0.1] * 31 + [-math.inf])]
    found = compress_vectors(spark.createDataFrame([(*r, 7) for r in rows + odd], SCHEMA).repartition(5))
    assert sorted(tuple(r) for r in found.collect()) == plain_codes(rows)


def test_no_vectors(spark):
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert compress_vectors(spark.createDataFrame([(1, "a", None, 1)], SCHEMA)).count() == 0


def test_vectors_that_cannot_be_coded(spark):
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(spark.createDataFrame([(1, "a", [0.5] * 9, 1)], SCHEMA))


def test_bounds_spare_comparisons_and_stay_right():
    """Lists of any length give the nearest entries after each move, mostly without new searches."""
    rng = np.random.default_rng(1)
    points = rng.integers(-3000, 3000, (4000, 4))
    part = np.arange(4000) % 2
    books = Codebooks(rng.integers(-3000, 3000, (2, 24, 4)))
    near, _ = books.search(points, part, 6)
    for length in (6, 3, 9, 2, 12):
        at = part * 24 + near.order[:, 0]
        sums = np.stack([np.bincount(at, points[:, j], 48) for j in range(4)], axis=1).astype(np.int64)
        books = books.moved_to(np.bincount(at, minlength=48).reshape(2, 24), sums.reshape(2, 24, 4))
        near, best, depth = books.update(points, part, near.resized(length))
        every = np.stack([books.squared(points, part, np.full(4000, k)) for k in range(24)], axis=1)
        assert (near.order[:, 0] == every.argmin(axis=1)).all() and (best == every.min(axis=1)).all()
        listed = np.sqrt(np.take_along_axis(every, near.order.astype(int), axis=1))
        assert ((near.bounds[:, :-1] <= listed * (1 + 1e-9)) | np.isinf(near.bounds[:, :-1])).all()
    assert (depth < 12).mean() > 0.5
