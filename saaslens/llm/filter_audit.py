"""How much each of several text filters removes, alone, in any order and on average over all orders.

1. Every text gets a bit for each filter that it fails.
2. Documents are counted by part and failed filters.  A part has at most 2**n
   such counts for n filters, whatever its size.
3. From these follows what each coalition of filters removes.  The difference
   between two coalitions is what a filter adds to those before it, which gives
   every step of every order.
4. A filter's Shapley value is its fair share of all removals.  It solves a
   least-squares fit of the coalitions' removals by one number a filter, weighted
   by coalition size, whose numbers add up to what all filters remove.  The fit
   is solved in fractions, so the values are exact.

A null text counts as empty, a null part as the empty string.  Of several rows
with the same text, the one with the smallest id passes the filter for copies
(rows without an id come last), and repeated rows are copies of each other.
Labels of documents that have none count as neither good nor toxic; repeated
labels count once.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saaslens.llm.words import mix, slices, split_words

FILTERS = "ABCDE"  # too short, repetitive, shouting, symbols, copy of another text
_COPY = 1 << FILTERS.index("E")
_AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


@dataclass(frozen=True)
class TextLimits:
    """A text fails a filter beyond these limits."""

    min_words: int = 100
    min_distinct_percent: int = 80  # of the words
    max_capital_percent: int = 10  # of the characters
    symbols: bytes = b"#$%&*|"  # one is enough


def failed_filters(texts: pa.Array, limits: TextLimits = TextLimits()) -> np.ndarray:
    """For every text, the bits of the filters A to D that it fails."""
    words = split_words(texts)
    owners = words.owners()
    keys = words.hashes ^ mix(owners.astype(np.uint64))
    order = np.argsort(keys)
    again = order[1:][keys[order][1:] == keys[order][:-1]]
    distinct = words.counts - np.bincount(owners[again], minlength=len(texts))

    def per_text(flags: np.ndarray) -> np.ndarray:
        before = np.concatenate([[0], np.cumsum(flags)])[words.offsets]
        return np.diff(before)

    data = words.data
    capitals = per_text((data >= ord("A")) & (data <= ord("Z")))
    characters = per_text((data & 0xC0) != 0x80)
    is_symbol = np.zeros(256, dtype=bool)
    is_symbol[list(limits.symbols)] = True
    fails = [
        words.counts < limits.min_words,
        100 * distinct < limits.min_distinct_percent * words.counts,
        100 * capitals > limits.max_capital_percent * characters,
        per_text(is_symbol[data]) > 0,
    ]
    return sum(f.astype(np.int32) << i for i, f in enumerate(fails))


def count_failures(docs: DataFrame, labels: DataFrame, part: str, limits: TextLimits = TextLimits()) -> DataFrame:
    """(part, failed, documents, good, toxic): documents by the set of filters that they fail."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                failed = pa.array(failed_filters(rows.column("text"), limits), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in ("doc_id", "part", "digest")), failed], names=["doc_id", "part", "digest", "failed"]
                )

    text = F.coalesce("text", F.lit(""))
    kind = docs.schema["doc_id"].dataType.simpleString()
    marked = docs.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text")
    ).mapInArrow(run, f"doc_id {kind}, part string, digest binary, failed int")
    labelled = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    alike = ["digest", "part", "failed", "good", "toxic"]
    texts = (
        marked.join(labelled, "doc_id", "left").fillna(0, ["good", "toxic"]).groupBy(alike)
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id")).alias("first"))
    )
    # Rows are few here for any text, as each stands for all copies in a part.
    is_first = (F.row_number().over(Window.partitionBy("digest").orderBy("first", "part", "good", "toxic")) == 1).cast("long")
    split = F.array(
        F.struct(F.col("failed"), F.col("firsts").alias("n")),
        F.struct((F.col("failed") + _COPY).alias("failed"), (F.col("n") - F.col("firsts")).alias("n")),
    )
    return (
        texts.withColumn("firsts", is_first).select("part", "good", "toxic", F.explode(split).alias("s"))
        .groupBy("part", F.col("s.failed").alias("failed"))
        .agg(F.sum("s.n").alias("documents"), F.sum(F.expr("s.n * good")).alias("good"), F.sum(F.expr("s.n * toxic")).alias("toxic"))
    )


def solve(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction]:
    """The exact solution of a regular system of linear equations."""
    rows = [[*map(Fraction, row), Fraction(r)] for row, r in zip(matrix, right, strict=True)]
    for i in range(len(rows)):
        pivot = next(j for j in range(i, len(rows)) if rows[j][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for j in range(len(rows)):
            if j != i and rows[j][i]:
                rows[j] = [x - rows[j][i] * y for x, y in zip(rows[j], rows[i], strict=True)]
    return [row[-1] for row in rows]


def shapley_values(worth: list[int], n: int) -> list[Fraction]:
    """Each player's Shapley value, from the worth of every coalition (a bit for each player).

    The normal equations of the weighted fit, with a last row and column for
    the condition that all values add up to the worth of all players.
    """
    matrix = [[Fraction(0)] * n + [Fraction(1)] for _ in range(n)] + [[Fraction(1)] * n + [Fraction(0)]]
    right = [Fraction(0)] * n + [Fraction(worth[-1] - worth[0])]
    for coalition in range(1, 2**n - 1):
        members = [i for i in range(n) if coalition >> i & 1]
        size = len(members)
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        for i in members:
            right[i] += weight * (worth[coalition] - worth[0])
            for j in members:
                matrix[i][j] += weight
    return solve(matrix, right)[:n]


def _audit_part(counts: pa.Table) -> pa.Table:
    """Every step of every order of the filters in one part."""
    n = len(FILTERS)
    hit = (np.arange(2**n)[:, None] & counts["failed"].to_numpy()[None, :]) != 0
    removed, good, toxic = ((hit @ counts[c].to_numpy()).tolist() for c in ("documents", "good", "toxic"))
    total, everything = sum(counts["documents"].to_pylist()), 2**n - 1
    shares = [int(value * factorial(n)) for value in shapley_values(removed, n)]
    part, rows = counts["part"][0].as_py(), []
    for order in permutations(range(n)):
        name, before = "".join(FILTERS[i] for i in order), 0
        for step, i in enumerate(order, 1):
            alone, after = 1 << i, before | 1 << i
            here = removed[after] - removed[before]
            rows.append((
                part, name, step, total - removed[after], here, removed[alone] - here, removed[everything] - removed[everything ^ alone],
                good[after] - good[before], toxic[after] - toxic[before], shares[i],
            ))
            before = after
    names = [field.split()[0] for field in _AUDIT.split(", ")]
    return pa.table({name: list(column) for name, column in zip(names, zip(*rows), strict=True)}).cast(
        pa.schema([(name, pa.string() if i < 2 else pa.int32() if i == 2 else pa.int64()) for i, name in enumerate(names)])
    )


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang", limits: TextLimits = TextLimits()) -> DataFrame:
    """What each filter removes at every step of every order, for each value of the column `part`.

    `kept` documents are left after the step; `removed` ones go there;
    `redundant` ones fail the filter but went earlier; `unique_fails` fail no
    other filter.  `good_lost` and `toxic_lost` are the removed documents with
    these labels.  `shapley` is what the filter removes summed over all orders.
    """
    return count_failures(docs, labels, part, limits).groupBy("part").applyInArrow(_audit_part, _AUDIT)
