"""Mix sources of text to target weights by systematic sampling.

Every source gets a target number of words from its weight.  The quotient of
target and source size is the number of copies expected of each document.
Running sums of that number, plus one random offset a source, decide which
documents are taken: each whole number that the sum passes emits one copy.
Documents are lined up by length first, so a source's taken words end up close
to its target and not only its number of documents.

Lining up never gathers a source in one task.  Documents fall into buckets of
similar length, each split into lanes by a hash; a small table holds the
number of documents before each bucket.

A null source is a source of its own, listed last.  A null text has no words
and may be taken, as it adds none.  Repeated rows are sampled like others.
Reruns over the same rows take the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
LANES = 32
_SEED = 20


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target, rate) from rows (source, size).

    Sources in code point order take the weights in turn.  Together they get
    `share` times all words; none gets more than `most` times its own, and what
    it leaves is shared again by weight.  Equivalently every source gets
    min(most * size, level * weight), for the one level that spends everything.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # these windows hold one row a source
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    capped = (
        per_source.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(most))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
    )
    everyone = Window.orderBy("source_size").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    level = (F.sum("source_size").over(everyone) * float(share) - before("cap")) / (F.sum("weight").over(everyone) - before("weight"))
    target = F.least(F.col("cap"), F.max("level").over(everyone) * F.col("weight"))
    return (
        capped.withColumn("level", level)
        .withColumn("target", target)
        .select("source", "source_size", "target", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"))
    )


def plan_copies(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = _SEED
) -> DataFrame:
    """(row, source, size, source_size, target, copies) for every document.

    `row` holds all columns of the document, whatever they are called.
    """
    comparable = [c for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    tie = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in comparable])
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col("source"),
        word_count(F.col("text")).alias("size"),
        tie.alias("tie"),
    )
    return _copies(rows, weights, share, most, seed)


def _copies(rows: DataFrame, weights: Sequence[float], share: float, most: float, seed: int) -> DataFrame:
    rows = rows.withColumn("bucket", F.floor(F.log2(F.col("size") + 1) * 4).cast("int") * LANES + F.pmod("tie", F.lit(LANES)).cast("int"))
    counts = rows.groupBy("source", "bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("source", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    targets = source_targets(counts, weights, share, most)
    places = before.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source"))).select(
        "b.source", "bucket", "before", "source_size", "target", "rate"
    )
    inside = Window.partitionBy("source", "bucket").orderBy("size", "tie")
    placed = rows.withColumn("place", F.row_number().over(inside)).alias("d").join(
        places.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.bucket") == F.col("p.bucket"))
    )
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("d.source")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    passed = lambda place: F.floor(offset + F.col("rate") * place)
    place = F.col("before") + F.col("place")
    copies = F.least(passed(place) - passed(place - 1), F.ceil("rate"))  # rounding never adds a copy
    return placed.select("row", "d.source", "d.size", "source_size", "target", copies.alias("copies"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents with all their columns; a document taken twice is there twice."""
    taken = plan_copies(docs, **options).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken and copies."""
    rows = docs.select(
        F.struct("doc_id").alias("row"),
        "source",
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(options.get("seed", _SEED)), "doc_id").alias("tie"),
    )
    defaults = {"weights": (3, 1, 2), "share": 1.5, "most": 2.0, "seed": _SEED}
    planned = _copies(rows, **(defaults | options))
    return planned.select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
