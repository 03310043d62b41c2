"""Quality rules for texts, led by how much of a text repeats itself.

Rolling hashes find every run of n words that occurs twice or more in a text.
The characters of all words inside such runs, and of repeated lines, are
measured against the text's characters; too large a share fails the text, and
so does a high density of symbols.

A null text counts as empty, has no words and fails.  Repeated rows are judged
one by one.  The columns besides the text never influence the verdict.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from saaslens.llm.words import WordBatch, mix, slices, span_hashes, split_words

SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class QualityRules:
    """Limits beyond which a text fails; shares are of the characters in words."""

    min_words: int = 20
    window: int = 8
    max_repeat_percent: int = 30  # of words inside runs of `window` words found twice or more
    ngram_shares: tuple[tuple[int, float], ...] = ((5, 0.30), (10, 0.20))
    max_line_share: float = 0.30
    max_symbol_share: float = 0.05


def _sums(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of flags over each [start, end)."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[ends] - total[starts]


def _equal_earlier(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys equal an earlier one, and which equal any other one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_other = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:][same]] = True
    any_other[order[1:][same]] = any_other[order[:-1][same]] = True
    return later, any_other


def _in_repeats(words: WordBatch, owners: np.ndarray, n: int) -> np.ndarray:
    """The words that lie in a run of n words found twice or more in their text."""
    at, hashes = words.ngrams(n)
    repeated = at[_equal_earlier(hashes ^ mix(owners[at].astype(np.uint64), n))[1]]
    change = np.zeros(len(owners) + 1, dtype=np.int64)
    change[repeated] += 1
    change[repeated + n] -= 1  # at most one run begins at a word, so no index repeats
    return np.cumsum(change)[:-1] > 0


def measure(texts: pa.Array, rules: QualityRules) -> dict[str, np.ndarray]:
    """The measures and verdicts of every text."""
    words = split_words(texts)
    data, offsets, owners = words.data, words.offsets, words.owners()
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points before each byte
    length = chars[words.ends] - chars[words.starts]
    of_words = lambda flags: _sums(flags, words.first[:-1], words.first[1:])
    word_chars = of_words(length)

    is_symbol = np.zeros(256, dtype=bool)
    is_symbol[list(SYMBOLS)] = True
    n_symbols = _sums(is_symbol[data], offsets[:-1], offsets[1:])

    feeds = np.flatnonzero(data == 10)
    line_starts = np.union1d(offsets[:-1], feeds + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.minimum(np.append(line_starts[1:], len(data)), np.append(feeds, len(data))[np.searchsorted(feeds, line_starts)])
    n_in_line = np.searchsorted(words.starts, line_ends) - np.searchsorted(words.starts, line_starts)
    line_starts, line_ends = line_starts[n_in_line > 0], line_ends[n_in_line > 0]
    text_of_line = np.searchsorted(offsets, line_starts, side="right") - 1
    repeated_line = _equal_earlier(span_hashes(data, line_starts, line_ends) ^ mix(text_of_line.astype(np.uint64)))[0]
    per_text = lambda values: np.bincount(text_of_line, weights=values, minlength=len(offsets) - 1).astype(np.int64)
    in_lines = _sums(length, np.searchsorted(words.starts, line_starts), np.searchsorted(words.starts, line_ends))

    out = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": per_text(repeated_line),
        "n_repeat_words": of_words(_in_repeats(words, owners, rules.window)),
    }
    failed = (out["n_words"] < rules.min_words) | (
        100 * out["n_repeat_words"] > rules.max_repeat_percent * out["n_words"]
    )
    out["base_failed"] = failed
    limit = np.maximum(word_chars, 1)
    bad = failed | (per_text(repeated_line * in_lines) > rules.max_line_share * limit)
    bad |= n_symbols > rules.max_symbol_share * limit
    for n, share in rules.ngram_shares:
        covered = of_words(_in_repeats(words, owners, n) * length)
        out[f"repeat_chars_{n}"] = covered
        bad |= covered > share * limit
    out["kept"] = ~bad
    return out


def measure_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """One row per document: doc_id, the measures, `base_failed` and `kept`."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                found = measure(rows.column("text"), rules)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *map(pa.array, found.values())], names=["doc_id", *found]
                )

    extra = "".join(f", repeat_chars_{n} long" for n, _ in rules.ngram_shares)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        f"n_repeat_words long, base_failed boolean{extra}, kept boolean",
    )


def keep_good(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that pass all rules, with all their columns."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                yield rows.filter(pa.array(measure(rows.column("text"), rules)["kept"]))

    return docs.mapInArrow(run, docs.schema)
