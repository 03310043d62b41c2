"""Group texts whose sets of word n-grams (shingles) are nearly equal.

1. Every text gets a sketch by fast similarity sketching: rounds of hashing
   place each shingle in a random bin, the earliest and smallest one stays,
   and later rounds visit every bin in turn, so each coordinate is filled.
   A few rounds suffice for all but very short texts.
2. Texts with equal sets become one node.  Nodes that agree in any band of
   their sketches are candidates; those connected by candidates form a cloud.
3. Within a cloud the full sets are compared exactly, and links are joined to
   components across the corpus.

Each node's set is sent to its cloud once.  A cloud with more shingles than
fit a task is cut into blocks, and every pair of blocks is a task of its own:
all members still meet, memory stays bounded, and links of any number are
reported as one link a node.  A pair at the similarity limit is missed by all
bands with a probability of about 1 in 50 million at 85 %, 1 in 150,000 at 80 %.

A null text, or one without words, has no shingles and is linked with nothing.
A text with fewer words than a shingle is one shingle.  Rows without a
document id may link others but never name a group that holds an id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saaslens.llm.components import components
from saaslens.llm.storage import stored
from saaslens.llm.words import mix, slices, split_words

BLOCK_SHINGLES = 250_000
_EMPTY = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class Similarity:
    """Texts are linked if 100 * shared shingles >= percent * all their shingles."""

    words: int = 5
    percent: int = 80
    bands: int = 30
    rows: int = 5


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, joined and sorted by text, and their offsets."""
    words = split_words(texts, fold_case=True)
    at, hashes = words.ngrams(n)
    owners = np.searchsorted(words.first, at, side="right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    for size in range(1, n):  # the whole sequence is one shingle
        of_size = short[words.counts[short] == size]
        first = words.first[of_size]
        whole = words.hashes[first]
        for j in range(1, size):
            whole = mix(whole) + words.hashes[first + j]
        owners, hashes = np.append(owners, of_size), np.append(hashes, mix(whole, 1000 + size))
    order = np.lexsort((hashes, owners))
    owners, hashes = owners[order], hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], np.searchsorted(owners[new], np.arange(len(texts) + 1))


def sketches(hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """A row of `size` coordinates for each set; empty sets keep the largest value."""
    owners = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    out = np.full((len(offsets) - 1, size), _EMPTY, dtype=np.uint64)
    flat = out.reshape(-1)
    for turn in range(2 * size):
        drawn = mix(hashes, turn + 1)
        place = (drawn % np.uint64(size)).astype(np.int64) if turn < size else turn - size
        np.minimum.at(flat, owners * size + place, np.uint64(turn << 54) | (drawn >> np.uint64(10)))
        if turn < 8 or turn % 8 == 0:  # sets whose bins are all filled cannot change any more
            open_sets = (out == _EMPTY).any(axis=1)
            still = open_sets[owners]
            owners, hashes = owners[still], hashes[still]
            if not len(hashes):
                break
    return out


def _bands(coordinates: np.ndarray, rule: Similarity) -> np.ndarray:
    grouped = coordinates.reshape(len(coordinates), rule.bands, rule.rows)
    keys = np.broadcast_to(np.arange(rule.bands, dtype=np.uint64), grouped.shape[:2]).copy()
    for j in range(rule.rows):
        keys = mix(keys) ^ grouped[:, :, j]
    return mix(keys)


def _signatures(rule: Similarity):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                hashes, offsets = shingle_sets(rows.column("text"), rule.words)
                keys = _bands(sketches(hashes, offsets, rule.bands * rule.rows), rule)
                sums = np.append(np.uint64(0), np.cumsum(mix(hashes, 77)))
                node = sums[offsets[1:]] - sums[offsets[:-1]]  # equal sets have equal sums of scrambled hashes
                ends = np.arange(0, keys.size + 1, rule.bands, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("row_key"), rows.column("doc_id"), pa.array(np.diff(offsets)),
                        pa.array(node.view(np.int64), mask=np.diff(offsets) == 0),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64))),
                    ],
                    names=["row_key", "doc_id", "n_shingles", "node", "bands"],
                )

    return run


def _sets(rule: Similarity):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                hashes, offsets = shingle_sets(rows.column("text"), rule.words)
                raw = hashes.tobytes()
                sets = [raw[8 * a : 8 * b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in ("cloud", "parts", "node")), pa.array(sets, pa.binary())],
                    names=["cloud", "parts", "node", "shingles"],
                )

    return run


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set, the index of a set that it reaches through links; one index a component.

    Each set is compared with those not reached yet, so a tight group of any
    size takes a few steps.
    """
    sizes = np.array([len(s) for s in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(ids, np.cumsum(sizes)[:-1])
    shared = np.zeros(ids.max() + 1, dtype=bool)
    root, waiting = np.arange(len(sets)), np.arange(len(sets))
    queue: list[int] = []
    while len(waiting):
        if not queue:
            queue, start = [int(waiting[0])], int(waiting[0])
            waiting, ids = waiting[1:], ids[sizes[waiting[0]] :]
            continue
        one = queue.pop()
        shared[own[one]] = True
        lengths = sizes[waiting]
        both = np.add.reduceat(shared[ids], np.cumsum(lengths) - lengths, dtype=np.int64)
        shared[own[one]] = False
        linked = 100 * both >= percent * (lengths + sizes[one] - both)
        if linked.any():
            root[waiting[linked]] = start
            queue += waiting[linked].tolist()
            ids, waiting = ids[np.repeat(~linked, lengths)], waiting[~linked]
    return root


def _compare(percent: int):
    def links(rows: list[tuple]) -> Iterator[tuple[int, int]]:
        nodes = list(dict(rows).items())  # a repeated row brings the same set twice
        roots = link_sets([np.frombuffer(s, dtype=np.uint64) for _, s in nodes], percent)
        yield from ((nodes[i][0], nodes[r][0]) for i, r in enumerate(roots.tolist()) if i != r)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows, found = None, [], []
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("cloud", "block", "node", "shingles"))
            for cloud, block, node, shingles in zip(*columns, strict=True):
                if (cloud, block) != key:
                    found += links(rows) if len(rows) > 1 else ()
                    key, rows = (cloud, block), []
                rows.append((node, shingles))
            yield _links(found)
            found = []
        yield _links(links(rows) if len(rows) > 1 else ())

    return run


def _links(found: Iterable[tuple[int, int]]) -> pa.RecordBatch:
    found = list(found)
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])


def _clouds(nodes: DataFrame) -> DataFrame:
    """(node, label) of the nodes that share a band with another one."""
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("other")).filter("a != other")
    return components(banded.join(shared, "band").select("a", F.col("node").alias("b")))


def _blocks(parts: str) -> F.Column:
    """The pairs of blocks that a node's block takes part in, as numbers."""
    own = f"cast(pmod(xxhash64(node), {parts}) as int)"
    return F.expr(f"transform(sequence(0, {parts} - 1), i -> least(i, {own}) * {parts} + greatest(i, {own}))")


def group_rows(docs: DataFrame, rule: Similarity) -> DataFrame:
    """(row_key, doc_id, n_shingles, component_id, first) for every row of the documents.

    `row_key` is a hash of id and text; `first` marks the one key that stands
    for its component.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(
        keyed.mapInArrow(_signatures(rule), "row_key long, doc_id long, n_shingles long, node long, bands array<long>"), "signatures"
    )
    chosen = F.min(F.struct(F.col("doc_id").isNull().alias("anonymous"), "doc_id", "row_key", "n_shingles", "bands")).alias("r")
    nodes = stored(signed.filter("n_shingles > 0").groupBy("node").agg(chosen).select("node", "r.*"), "nodes")

    clouds = _clouds(nodes).join(nodes.select("node", "row_key", "n_shingles"), "node")
    parts = clouds.groupBy("label").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
    members = clouds.join(parts, "label").select("row_key", "node", F.col("label").alias("cloud"), "parts")
    sets = keyed.join(members, "row_key").select("cloud", "parts", "node", "text").mapInArrow(
        _sets(rule), "cloud long, parts int, node long, shingles binary"
    )
    grouped = sets.select("cloud", F.explode(_blocks("parts")).alias("block"), "node", "shingles")
    links = grouped.repartition("cloud", "block").sortWithinPartitions("cloud", "block").mapInArrow(
        _compare(rule.percent), "a long, b long"
    )
    labels = components(links)

    labelled = nodes.drop("bands", "n_shingles").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    names = labelled.groupBy("label").agg(F.min(F.struct("anonymous", "doc_id", "row_key")).alias("r"))
    named = labelled.select("node", "label").join(names, "label").select(
        "node", F.col("r.doc_id").alias("component_id"), F.col("r.row_key").alias("first_key")
    )
    rows = signed.drop("bands")
    grouped_rows = rows.filter("n_shingles > 0").join(named, "node")
    alone = rows.filter("n_shingles = 0").withColumn("component_id", F.col("doc_id")).withColumn("first_key", F.col("row_key"))
    columns = ["row_key", "doc_id", "n_shingles", "component_id", "first_key"]
    return grouped_rows.select(columns).union(alone.select(columns)).select(
        *columns[:-1], (F.col("row_key") == F.col("first_key")).alias("first")
    )


def near_duplicates(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    `component_id` is the smallest id that a document reaches through links,
    `kept` whether that is its own.
    """
    return group_rows(docs, rule).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def keep_one_of_each(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """One document of each group, with all its columns; exact repeats of a row go too."""
    kept = group_rows(docs, rule).filter("first").select("row_key").distinct()
    packed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    return packed.join(kept, "row_key").dropDuplicates(["row_key"]).select("row.*")
