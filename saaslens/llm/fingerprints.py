"""Group texts whose 64-bit fingerprints differ in a few bits.

A fingerprint has a bit set if more than half of the text's word n-grams have
it set in their hash, so small edits change few bits.

Pairs are found by distance tables.  The distances of every fingerprint to a
set of reference fingerprints are computed once.  Two fingerprints that differ
in d bits have distances to any reference that differ by d at most, so a pair
is discarded as soon as one distance differs by more; the survivors are
compared bit by bit.  Only fingerprints that can be close at all are brought
together: those that agree in one of d + 1 ranges of bits, and lie in the same
or neighbouring cells of distance to the first references.  These cells also
spread large groups of near copies over many tasks.

A null text, or one without words, has fingerprint zero and is linked like any
other.  A text with fewer words than an n-gram is one n-gram.  Repeated rows
share a fingerprint.  A row without an id belongs to the group of its
fingerprint but links and names none; its group is null if no document with an
id has that fingerprint.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from saaslens.llm.components import components
from saaslens.llm.frequent_keys import join_by_key
from saaslens.llm.storage import stored
from saaslens.llm.words import mix, slices

SEED = 42
REFERENCES = mix(np.arange(16, dtype=np.uint64), 12)  # random fingerprints
CELL_REFERENCES, CELL_WIDTH = 2, 4
_BLOCK = 1 << 16


@dataclass(frozen=True)
class Closeness:
    """Texts are linked if the fingerprints of their word n-grams differ in `bits` bits at most."""

    words: int = 3
    bits: int = 2


def fingerprint(text: bytes | None, n: int) -> int:
    """The fingerprint of a UTF-8 text; A-Z count as a-z."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)[: max(len(words) - n + 1, 1)]
    ends = ends[min(n, len(words)) - 1 :]
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(starts), _BLOCK):
        spans = zip(starts[i : i + _BLOCK].tolist(), ends[i : i + _BLOCK].tolist(), strict=True)
        hashes = np.fromiter(map(xxh64_intdigest, (joined[a:b] for a, b in spans), repeat(SEED)), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, n: int = Closeness.words) -> DataFrame:
    """(doc_id, fingerprint) of every document; the 64 bits are stored as a signed number."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                found = np.array([fingerprint(t, n) for t in rows.column("text").cast(pa.binary()).to_pylist()], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def close_pairs(cells: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions whose fingerprints differ in `bits` bits at most, within each run of equal cells.

    Within a cell, rows are in order of their distance to the first reference.
    """
    table = np.bitwise_count(prints[:, None] ^ REFERENCES[None, :]).astype(np.int8)
    left, found, step = np.arange(len(prints)), [], 0
    while len(left):
        step += 1
        left = left[left + step < len(prints)]
        right = left + step
        near = (cells[left] == cells[right]) & (table[right, 0] - table[left, 0] <= bits)
        left, right = left[near], right[near]
        kept = np.abs(table[left, 1:] - table[right, 1:]).max(axis=1, initial=0) <= bits
        a, b = left[kept], right[kept]
        same = np.bitwise_count(prints[a] ^ prints[b]) <= bits
        found.append((a[same], b[same]))
    return tuple(np.concatenate([pair[i] for pair in found] or [np.empty(0, dtype=np.int64)]) for i in (0, 1))


def _compare(bits: int):
    def links(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts)
        a, b = close_pairs(rows["cell"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), bits)
        first = rows["first_id"].to_numpy()
        return pa.RecordBatch.from_arrays([pa.array(first[a]), pa.array(first[b])], names=["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_cell: list[pa.RecordBatch] = []  # the last cell of a batch may go on in the next one
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            if not len(cells):
                continue
            cut = int(np.flatnonzero(cells == cells[-1])[0])
            if cut or (open_cell and open_cell[0].column("cell")[0].as_py() != cells[0]):
                yield links([*open_cell, batch.slice(0, cut)])
                open_cell = []
            open_cell.append(batch.slice(cut))
        if open_cell:
            yield links(open_cell)

    return run


def _meeting_cells(nodes: DataFrame, bits: int) -> DataFrame:
    """(cell, near, fingerprint, first_id): each fingerprint in every cell where it may meet a close one."""
    own = F.col("fingerprint")
    bounds = [64 * i // (bits + 1) for i in range(bits + 2)]
    ranges = [F.struct(F.lit(i).alias("i"), F.shiftrightunsigned(F.shiftleft(own, 64 - b), 64 - b + a).alias("v"))
              for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
    to = [F.bit_count(own.bitwiseXOR(F.lit(int(r)))) for r in REFERENCES[:CELL_REFERENCES].view(np.int64)]
    rows = nodes.select("fingerprint", "first_id", to[0].alias("near"), F.explode(F.array(*ranges)).alias("range"), *(d.alias(f"d{i}") for i, d in enumerate(to)))
    for i in range(CELL_REFERENCES):
        ends = F.array(*(F.floor((F.col(f"d{i}") + more) / CELL_WIDTH) for more in (0, bits)))
        rows = rows.withColumn(f"d{i}", F.explode(F.array_distinct(ends)))
    cell = F.xxhash64("range", *(f"d{i}" for i in range(CELL_REFERENCES)))
    return rows.select(cell.alias("cell"), "near", "fingerprint", "first_id")


def close_texts(docs: DataFrame, rule: Closeness = Closeness()) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits) and component_id.

    `component_id` is the smallest id that a document reaches through links.
    """
    rows = stored(fingerprints(docs, rule.words), "fingerprints")
    nodes = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")), "distinct-fingerprints")
    meeting = _meeting_cells(nodes.filter("first_id IS NOT NULL"), rule.bits)
    links = meeting.repartition("cell").sortWithinPartitions("cell", "near").select("cell", "fingerprint", "first_id").mapInArrow(
        _compare(rule.bits), "a long, b long"
    )
    linked = components(links).select(F.col("node").alias("first_id"), "label")
    groups = nodes.join(linked, "first_id", "left").select(
        "fingerprint", F.coalesce("label", "first_id").alias("component_id"), "n"
    )
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return join_by_key(rows, stored(groups, "fingerprint-groups"), "fingerprint").select("doc_id", digits, "component_id")
