"""Find benchmark test items that leaked into documents, edited copies included.

An item is aligned with a document's words by the Smith-Waterman method, which
forgives changed, missing and added words: a match counts 1, any edit -1.  The
score is the best local alignment's, as a share of the item's words.

Only places that share rare seeds are aligned.  Seeds are pairs of neighbouring
words.  An alignment scoring S has S more matches than edits, and each edit parts at
most one pair of matches, so at least S - 1 of the item's pairs stay intact.  Of an item of L words, any
L - S + n pairs therefore include n that a copy must share, and the rarest ones
are taken, counted over all documents.  The choice saves work and loses no copy,
whatever the number of documents that hold it.

Test items travel to the tasks in blocks of bounded size, and every block is
compared with all documents.  Documents are never shuffled, so a passage that
many of them share makes no task larger.

A null or wordless text matches nothing.  Items of fewer than `whole_below`
words count only where all their words stand in a row, as parts of them are
everyday phrases, and a single word matches nothing.  Repeated documents and
repeated items each give rows of their own.  Without documents or items there
are no leaks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saaslens.llm.words import WordBatch, slices, split_words


@dataclass(frozen=True)
class LeakRules:
    min_score: float = 0.5
    whole_below: int = 8  # items of fewer words must be there in full
    shared_seeds: int = 3  # rare pairs that a place must share to be aligned, if the least score asks for as many
    block_chars: int = 8_000_000
    max_hits: int = 1 << 22  # seeds found at once, unless one text has more


@dataclass
class ItemBlock:
    """Test items, what each must score, and the pairs of words that point to them, ordered by hash."""

    ids: list
    words: list[np.ndarray]
    least: np.ndarray
    shared: np.ndarray
    hashes: np.ndarray
    item: np.ndarray

    def keep_rarest(self, counts: np.ndarray) -> None:
        """Keep as many pairs of each item as must include the shared ones; `counts` has an entry for each pair."""
        size = np.array([len(w) for w in self.words])
        order = np.lexsort((self.hashes, counts, self.item))
        item = self.item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        order = order[rank < (size - self.least + self.shared)[item]]
        kept = np.unique(np.rec.fromarrays([self.hashes[order], self.item[order]], names="hash,item"))
        self.hashes, self.item = kept["hash"].copy(), kept["item"].copy()


def _lower_words(texts: pa.Array) -> WordBatch:
    """The words in lower case, accented letters included, so that shouted copies match."""
    return split_words(pc.utf8_lower(texts))


def item_block(ids: list, texts: list[str | None], rules: LeakRules) -> ItemBlock:
    """The items with all their pairs of words."""
    found = _lower_words(pa.array(texts, pa.string()))
    at, hashes = found.ngrams(2)
    item = np.searchsorted(found.first, at, side="right") - 1
    order = np.argsort(hashes, kind="stable")
    size = found.counts
    least = np.where(size < rules.whole_below, size, np.ceil(size * rules.min_score - 1e-9).astype(np.int64))
    shared = np.clip(least - 1, 1, rules.shared_seeds)
    return ItemBlock(ids, np.split(found.hashes, found.first[1:-1]), least, shared, hashes[order], item[order])


def _blocks(items: DataFrame, rules: LeakRules) -> Iterator[ItemBlock]:
    ids, texts, size = [], [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text or "")
        if size >= rules.block_chars:
            yield item_block(ids, texts, rules)
            ids, texts, size = [], [], 0
    if ids:
        yield item_block(ids, texts, rules)


def _pair_counts(docs: DataFrame, hashes: np.ndarray) -> np.ndarray:
    """How often each of the given pairs of words, which are in order, stands in the documents."""
    distinct, back = np.unique(hashes, return_inverse=True)
    sent = docs.sparkSession.sparkContext.broadcast(distinct)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = sent.value
        total = np.zeros(len(wanted), dtype=np.int64)
        for batch in batches:
            for rows in slices(batch):
                pairs = _lower_words(rows.column("text")).ngrams(2)[1]
                at = np.minimum(np.searchsorted(wanted, pairs), len(wanted) - 1)
                total += np.bincount(at[wanted[at] == pairs], minlength=len(wanted))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["pair", "n"])

    found = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(distinct), dtype=np.int64)
    counts[found["pair"].to_numpy()] = found["n"].to_numpy()
    return counts[back]


def may_match(item: np.ndarray, words: np.ndarray, least: float) -> bool:
    """Whether an alignment can score `least` or more, judged by how many of the item's words lie together.

    It has at least that many matches, at most one for each word of the item,
    and every further word it spans costs 1.
    """
    shared = np.append(0, np.cumsum(np.isin(words, item)))
    span = min(int(2 * len(item) - least), len(words))
    return bool((shared[span:] - shared[: len(shared) - span]).max() >= least)


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """(score, end) of the best local alignment; a match counts 1, any edit -1."""
    row, best, end = np.zeros(len(words) + 1, dtype=np.int64), 0, 0
    steps = np.arange(len(words))
    for word in item:
        reached = np.maximum(row[:-1] + np.where(words == word, 1, -1), row[1:] - 1)
        row[1:] = np.maximum.accumulate(np.maximum(reached, 0) + steps) - steps  # words missing from the item
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def _places(words: WordBatch, at: np.ndarray, item: np.ndarray, block: ItemBlock) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, first seed, last seed) of the places where enough seeds of an item lie close together."""
    size = np.array([len(w) for w in block.words])
    owner = np.searchsorted(words.first, at, side="right") - 1
    order = np.lexsort((at, item, owner))
    at, item, owner = at[order], item[order], owner[order]
    close = np.zeros(len(at) + 1, dtype=np.int64)  # +1 where a close run of seeds starts, -1 behind its end
    for n in np.unique(block.shared[item]).tolist():
        first = np.flatnonzero(block.shared[item] == n)
        first = first[first + n <= len(at)]
        last = first + n - 1
        same = (owner[first] == owner[last]) & (item[first] == item[last])
        first = first[same & (at[last] - at[first] <= 2 * size[item[first]])]
        close[first] += 1
        close[first + n] -= 1
    kept = np.cumsum(close[:-1]) > 0
    at, item, owner = at[kept], item[kept], owner[kept]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (item[1:] != item[:-1]) | (np.diff(at) > 2 * size[item[1:]])
    starts = np.flatnonzero(new)
    ends = np.append(starts, len(at))[1:] - 1
    return zip(owner[starts].tolist(), item[starts].tolist(), at[starts].tolist(), at[ends].tolist(), strict=True)


def _matches(texts: pa.Array, block: ItemBlock, rules: LeakRules) -> Iterator[tuple[int, int, float, int, int]]:
    """(text, item, score, first word, end word) of each item found in each text."""
    words = _lower_words(texts)
    at, hashes = words.ngrams(2)
    low = np.searchsorted(block.hashes, hashes)
    hit = np.flatnonzero(block.hashes[np.minimum(low, len(block.hashes) - 1)] == hashes)
    at, low = at[hit], low[hit]
    n = np.searchsorted(block.hashes, hashes[hit], side="right") - low
    if n.sum() > rules.max_hits and len(texts) > 1:
        half = len(texts) // 2
        yield from _matches(texts[:half], block, rules)
        for text, *found in _matches(texts[half:], block, rules):
            yield half + text, *found
        return
    seed = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    for text, which, first, last in _places(words, np.repeat(at, n), block.item[seed], block):
        wanted, begin, least = block.words[which], int(words.first[text]), int(block.least[which])
        left = max(begin, first - 2 * len(wanted))
        near = words.hashes[left : min(int(words.first[text + 1]), last + 2 * len(wanted))]
        if not may_match(wanted, near, least):
            continue
        score, end = align(wanted, near)
        share = score / len(wanted)
        if score >= least and share > best.get((text, which), (0.0,))[0]:
            back = align(wanted[::-1], near[:end][::-1])[1]
            best[text, which] = (share, left + end - back - begin, left + end - begin)
    for (text, which), found in best.items():
        yield text, which, *found


def _prepared(docs: DataFrame, items: DataFrame, rules: LeakRules):
    for block in _blocks(items, rules):
        if len(block.hashes):
            block.keep_rarest(_pair_counts(docs, block.hashes))
            yield docs.sparkSession.sparkContext.broadcast(block)


def find_leaks(docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()) -> DataFrame:
    """(doc_id, item_id, score, first_word, end_word) of every test item found in a document."""
    kinds = [d.schema[c].dataType.simpleString() for d, c in ((docs, "doc_id"), (items, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, score double, first_word long, end_word long"
    item_type = items.select("item_id").limit(0).toArrow().schema.field(0).type
    out = docs.sparkSession.createDataFrame([], schema)
    for sent in _prepared(docs, items, rules):

        def run(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slices(batch):
                    found = list(_matches(rows.column("text"), sent.value, rules))
                    text, item, score, first, end = zip(*found, strict=True) if found else [()] * 5
                    yield pa.RecordBatch.from_arrays(
                        [
                            rows.column("doc_id").take(pa.array(text, pa.int64())),
                            pa.array([sent.value.ids[i] for i in item], item_type),
                            pa.array(score, pa.float64()), pa.array(first, pa.int64()), pa.array(end, pa.int64()),
                        ],
                        names=["doc_id", "item_id", "score", "first_word", "end_word"],
                    )

        out = out.union(docs.select("doc_id", "text").mapInArrow(run, schema))
    return out


def drop_leaks(docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()) -> DataFrame:
    """The documents that hold no test item, with all their columns."""
    clean = docs
    for sent in _prepared(docs, items, rules):

        def run(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slices(batch):
                    keep = np.ones(rows.num_rows, dtype=bool)
                    keep[[text for text, *_ in _matches(rows.column("text"), sent.value, rules)]] = False
                    yield rows.filter(pa.array(keep))

        clean = clean.mapInArrow(run, docs.schema)
    return clean
