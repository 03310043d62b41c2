"""Groups of texts with close fingerprints, against all pairs.  All texts are made up."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from saaslens.llm.fingerprints import REFERENCES, Closeness, close_pairs, close_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]), seed=42) for i in range(max(len(words) - 2, 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits=2):
    """For (id, fingerprint) rows, the smallest id that each reaches."""
    values = np.array([f for _, f in prints], dtype=np.uint64)
    label = np.array([i for i, _ in prints])
    while True:
        least = label.copy()
        for i in range(len(values)):
            least[i] = label[np.bitwise_count(values ^ values[i]) <= bits].min()
        if (least == label).all():
            return label.tolist()
        label = least


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    out = [None, "", " \n", "one", "One", "two words", "ÉTÉ été x", "a\x1cb c d", "long text here " * 4000]
    for size in (30, 120, 400):
        for _ in range(12):
            base = rng.choices(words, k=size)
            out.append(" ".join(base))
            for edits in (1, 1, 2, 4):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(size)] = "edited"
                out.append(" ".join(copy))
    return out


def test_groups_match_all_pairs(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "one", None)]
    docs = spark.createDataFrame([*rows, (None, "ONE", "x"), (None, "nobody else says this", "x")], "doc_id long, text string, component_id string")
    found = close_texts(docs).collect()
    plain = [(i, plain_fingerprint(t)) for i, t, _ in rows]
    expected = [(i, f"{f:016x}", label) for (i, f), label in zip(plain, plain_groups(plain))]
    assert sorted(tuple(r) for r in found if r.doc_id is not None) == sorted(expected)
    assert len({e[2] for e in expected}) < len(texts) - 20  # edited copies are found
    assert sorted(r.component_id or -1 for r in found if r.doc_id is None) == [-1, 3]


def test_no_documents(spark):
    assert close_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pairs_within_a_cell():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    prints = np.concatenate([base, base ^ np.uint64(1 << 9), base ^ np.uint64(5), base ^ np.uint64(7)])
    cells = np.tile(np.arange(40) % 3, 4)
    order = np.lexsort((np.bitwise_count(prints ^ REFERENCES[0]), cells))
    prints, cells = prints[order], cells[order]
    a, b = close_pairs(cells, prints, Closeness().bits)
    expected = {
        (i, j) for i in range(len(prints)) for j in range(i + 1, len(prints))
        if cells[i] == cells[j] and int(prints[i] ^ prints[j]).bit_count() <= 2
    }
    assert len(a) == len(expected) and set(zip(a.tolist(), b.tolist())) == expected
