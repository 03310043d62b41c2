"""Score texts with a word-pair model: frequent pairs in a Bloom filter, all else counted exactly.

Counts of frequent pairs are quantised on a logarithmic scale.  A pair with
level k is entered k + 1 times, once a level, so its count is read back by
probing levels until one is missing.  The filter is built in parts by Spark and
broadcast; it has a fixed greatest size, because only pairs with at least one
in `max_entries` of all tokens enter and there can be no more than
`max_entries` of those.

A pair's probability leans on the single word's in proportion to how little is
known about what follows the first word.

Beside the model, counts of single words give a plain baseline.  Words frequent
enough to be few are looked up in the task.  Every occurrence of any other word
or pair, those seen once included, is sent to one place and counted there: a
pair by its own key, or by that of its last word if that word is rare, so that
both counts meet.  No key is frequent enough to overload its place.  What comes
of it is added up by text.

A null text counts as empty: it has the end mark as its only token.  Documents
are scored one by one, repeated rows included.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saaslens.llm.bundles import SCHEMA, bucket_of, bundle, unbundle
from saaslens.llm.storage import stored
from saaslens.llm.words import BLOCK, mix, slices, split_words

_END = np.uint64(0x5EED0F7E47E4D000)
_PAIR = np.uint64(0x9FB21C651E98DF25)
_PART = 1 << 17  # 64-bit words in a part of the filter
_BUCKET = 1_000_000  # tokens that are counted in one place
_TEXT, _PAIR_ONLY, _RARE_WORD, _SCORE, _SCORE_AND_BASE = range(5)  # kinds of records


@dataclass(frozen=True)
class ModelSettings:
    growth: float = 1.5  # between the counts of two levels
    bits: int = 14  # of the filter for each entry
    max_entries: int = 1 << 25
    max_frequent: int = 1 << 21
    trust: float = 200.0  # occurrences of a word after which its pairs count as much as single words


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words with an end mark after each text, what precedes each, offsets of the texts)."""
    words = split_words(texts, fold_case=True)
    now = np.insert(words.hashes, words.first[1:], _END)
    offsets = words.first + np.arange(len(words.first))
    before = np.append(_END, now[:-1])  # a text begins after an end mark
    return now, mix(before * _PAIR + now), offsets


def count_words(docs: DataFrame) -> DataFrame:
    """(key, n): how often each word occurs."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, size=8 * BLOCK):
                key, n = np.unique(tokens(rows.column("text"))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], names=["key", "n"])

    return docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def count_pairs(docs: DataFrame, buckets: int) -> DataFrame:
    """(key, n) of the pairs that occur twice or more; a filter takes no others."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, size=8 * BLOCK):
                key, n = np.unique(tokens(rows.column("text"))[1], return_counts=True)
                yield bundle(0, bucket_of(key, buckets), [key, n])

    def add(rows: pa.Table) -> pa.Table:
        keys, n = unbundle(rows, 0, (np.uint64, np.int64))
        key, which = np.unique(keys, return_inverse=True)
        total = np.bincount(which, weights=n).astype(np.int64)
        often = total > 1
        return pa.table({"key": key[often].view(np.int64), "n": total[often]})

    return docs.select("text").mapInArrow(run, SCHEMA).groupBy("bucket").applyInArrow(add, "key long, n long")


@dataclass
class CountFilter:
    """A blocked Bloom filter of quantised counts: each entry sets four bits of one 64-bit word."""

    words: np.ndarray
    growth: float
    least: int = 0  # level of the rarest entry; what seems to be rarer is not in the filter

    @staticmethod
    def place(keys: np.ndarray, level: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """The filter word and the bits of every key at a level; all levels of a key share a part."""
        drawn = mix(keys, level + 1)
        bits = np.zeros(len(keys), dtype=np.uint64)
        for i in range(4):
            bits |= np.uint64(1) << ((drawn >> np.uint64(40 + 6 * i)) & np.uint64(63))
        part = keys.view(np.int64) % parts
        return part * _PART + (drawn % np.uint64(_PART)).astype(np.int64), bits

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The approximate count of every key; 0 if it is not in the filter."""
        levels, alive, level = np.zeros(len(keys), dtype=np.int64), np.arange(len(keys)), 0
        while len(alive):
            at, bits = self.place(keys[alive], level, len(self.words) // _PART)
            alive = alive[(self.words[at] & bits) == bits]
            level += 1
            levels[alive] = level
        low = np.ceil(self.growth ** (levels - 1.0))
        high = np.maximum(np.ceil(self.growth**levels) - 1, low)
        return np.where(levels > self.least, (low + high) / 2, 0.0)


def levels_of(n: np.ndarray, growth: float) -> np.ndarray:
    """The highest level whose smallest count is at most n."""
    smallest = np.ceil(growth ** np.arange(120.0))
    return np.searchsorted(smallest, n, side="right") - 1


def build_filter(counts: DataFrame, total: int, settings: ModelSettings) -> CountFilter:
    """Enter all runs that are frequent enough, each part of the filter in a task of its own."""
    chosen = counts.filter(F.col("n") >= total / settings.max_entries)
    entries, rarest = chosen.agg(F.sum(F.log("n") / float(np.log(settings.growth)) + 1), F.min("n")).first()
    parts = int((entries or 1) * settings.bits / 64 / _PART) + 1
    growth = settings.growth

    def fill(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy().view(np.uint64)
        levels, words = levels_of(table["n"].to_numpy(), growth), np.zeros(_PART, dtype=np.uint64)
        for level in range(levels.max() + 1):
            at, bits = CountFilter.place(keys[levels >= level], level, parts)
            np.bitwise_or.at(words, at % _PART, bits)
        return pa.table({"part": pa.array([int(at[0] // _PART)], pa.int32()), "words": pa.array([words.tobytes()], pa.binary())})

    part = F.pmod("key", F.lit(parts)).cast("int")
    filled = chosen.withColumn("part", part).groupBy("part").applyInArrow(fill, "part int, words binary")
    words = np.zeros(parts * _PART, dtype=np.uint64)
    for row in filled.toLocalIterator():
        words[row.part * _PART : (row.part + 1) * _PART] = np.frombuffer(row.words, dtype=np.uint64)
    return CountFilter(words, growth, int(levels_of(np.array(rarest or 1), growth)))


@dataclass
class WordPairModel:
    """What tasks need to score texts."""

    filter: CountFilter
    total: int  # tokens learnt from
    distinct: int
    frequent: np.ndarray  # keys of frequent words, sorted
    frequent_counts: np.ndarray
    trust: float

    def plain(self, n: np.ndarray) -> np.ndarray:
        """The smoothed probability of words with these counts."""
        return (n + 0.5) / (self.total + 0.5 * (self.distinct + 1))

    def look_up(self, now: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(whether each word is frequent, its count); rare words get the least count of a frequent one."""
        if not len(self.frequent):
            return np.zeros(len(now), dtype=bool), np.zeros(len(now))
        spot = np.minimum(np.searchsorted(self.frequent, now), len(self.frequent) - 1)
        known = self.frequent[spot] == now
        return known, np.where(known, self.frequent_counts[spot], self.frequent_counts.min()).astype(float)


def train(docs: DataFrame, settings: ModelSettings = ModelSettings()) -> WordPairModel:
    """The frequent words and pairs of the documents' texts."""
    words = stored(count_words(docs), "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    few = words.filter(F.col("n") >= max(total, 1) / settings.max_frequent).toArrow()  # at most max_frequent rows
    keys = few["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    pairs = build_filter(stored(count_pairs(docs, total // _BUCKET + 1), "pairs"), total, settings)
    return WordPairModel(pairs, total, distinct, keys[order], few["n"].to_numpy()[order], settings.trust)


def _added_up(ids: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Each text once, with the sums of its values."""
    text, which = np.unique(ids, return_inverse=True)
    return [text, *(np.bincount(which, weights=v, minlength=len(text)) for v in values)]


def _home(ids: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket in which a text's values meet; neighbours share one."""
    return bucket_of(mix((ids >> 10).astype(np.uint64)), buckets)


def _scorer(sent: Broadcast, buckets: int):
    """What the frequent words and pairs say of each text, and a record for every other token.

    A text is known by a number, whose last bits say whether it is held out and
    whether it lacks an id.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, row = sent.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            for rows in slices(batch):
                now, pairs, offsets = tokens(rows.column("text"))
                size = rows.num_rows
                owners = np.repeat(np.arange(size), np.diff(offsets))
                per_text = lambda values, of: np.bincount(of, weights=values, minlength=size)
                known, n = model.look_up(now)
                together = np.zeros(len(now))
                together[known] = model.filter.counts(pairs[known])
                together = np.minimum(together, np.minimum(n, np.roll(n, 1)))  # the last token is an end mark, as before the first
                alone = model.trust * model.plain(n)
                score = np.where(known, np.log10((together + alone) / (n + model.trust)), 0.0)
                doc_id = rows.column("doc_id").cast(pa.int64())
                flags = rows.column("held_out").to_numpy(zero_copy_only=False) * 1 + doc_id.is_null().to_numpy(zero_copy_only=False) * 2
                ids = (row + np.arange(size)) * 4 + flags
                own = [ids, doc_id.fill_null(0).to_numpy(), np.diff(offsets), per_text(None, owners[known]) * 1.0]
                own += [per_text(np.log10(model.plain(n[known])), owners[known]), per_text(score, owners)]
                yield bundle(_TEXT, _home(ids, buckets), own)
                apart, rare = np.flatnonzero(known & (together == 0)), np.flatnonzero(~known)
                apart, rare = apart[np.argsort(pairs[apart])], rare[np.argsort(now[rare])]
                yield bundle(_PAIR_ONLY, bucket_of(pairs[apart], buckets), [pairs[apart], ids[owners[apart]], n[apart].astype(np.int64)])
                yield bundle(_RARE_WORD, bucket_of(now[rare], buckets), [now[rare], ids[owners[rare]], pairs[rare]])
                row += size

    return run


def _count_and_score(plain, trust: float, buckets: int):
    """Count the tokens that meet in a bucket and add up by text what the counts say."""

    def learnt(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
        which = np.unique(keys, return_inverse=True)[1]
        return np.bincount(which, weights=ids & 1 == 0)[which] if len(keys) else np.zeros(0)

    def run(rows: pa.Table) -> pa.Table:
        pairs, pair_ids, word_n = unbundle(rows, _PAIR_ONLY, (np.uint64, np.int64, np.int64))
        words, word_ids, ended = unbundle(rows, _RARE_WORD, (np.uint64, np.int64, np.uint64))
        # A pair adds to what its last word scores alone; the words before the tokens of a text are the same words again.
        of_pairs = np.log10(1 + learnt(pairs, pair_ids) / (trust * plain(word_n)))
        n = learnt(words, word_ids)
        alone = trust * plain(n)
        of_words = np.log10(alone / (n + trust)) + np.log10(1 + learnt(ended, word_ids) / alone)
        sums = [
            _added_up(pair_ids, of_pairs),
            _added_up(word_ids, of_words, np.log10(plain(n)), n > 0),
        ]
        parts = [bundle(kind, _home(c[0], buckets), c) for kind, c in zip((_SCORE, _SCORE_AND_BASE), sums, strict=True)]
        texts = rows.filter(pa.array(rows["kind"].to_numpy() == _TEXT))
        return pa.concat_tables([texts, pa.Table.from_batches(parts)])

    return run


def _finish(rows: pa.Table) -> pa.Table:
    """The texts of a bucket with everything that was found about them."""
    ids, doc_id, n_tokens, known, base, score = unbundle(rows, _TEXT, (np.int64, np.int64, np.int64, *[np.float64] * 3))
    order = np.argsort(ids)
    for kind, count in ((_SCORE, 1), (_SCORE_AND_BASE, 3)):
        of, *found = unbundle(rows, kind, (np.int64, *[np.float64] * count))
        at = order[np.searchsorted(ids, of, sorter=order)]
        for total, more in zip((score, base, known), found):
            total += np.bincount(at, weights=more, minlength=len(ids))
    return pa.table({
        "doc_id": pa.array(doc_id, mask=ids & 2 > 0), "held_out": ids & 1 > 0, "n_tokens": n_tokens,
        "n_known": np.rint(known).astype(np.int64), "base_score": base, "score": score,
    })


def score_texts(docs: DataFrame, held_out: F.Column, settings: ModelSettings = ModelSettings()) -> DataFrame:
    """One row per document, scored by a model learnt from those that are not held out.

    Columns: doc_id, held_out, n_tokens, n_known (tokens that were learnt from),
    train_tokens, base_score (exact single-word counts) and score (the model).
    """
    marked = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = train(marked.filter("NOT held_out"), settings)
    sent, buckets = docs.sparkSession.sparkContext.broadcast(model), model.total // _BUCKET + 1
    total, distinct = model.total, model.distinct
    plain = lambda n: (n + 0.5) / (total + 0.5 * (distinct + 1))
    counted = marked.mapInArrow(_scorer(sent, buckets), SCHEMA).groupBy("bucket").applyInArrow(
        _count_and_score(plain, settings.trust, buckets), SCHEMA
    )
    scored = counted.groupBy("bucket").applyInArrow(
        _finish, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"
    )
