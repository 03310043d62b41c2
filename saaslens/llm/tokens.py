"""Token-id output: texts as Parquet lists of token ids, in ascending document order.

`write_tokens` stores one row per document (`doc_id`, `part`, `part_start`,
`n_tokens`, `tokens`) and beside it one row per part with the number of ids
before it, so every document's place in the whole stream is known without
renumbering the files.  Token ids are dictionary-encoded, ids and offsets are
delta-encoded, row groups are small and pages carry their minima and maxima:
a reader that wants a few documents, or only the offsets, skips the rest.

A special token's name inside a text becomes that token, as in the tokenizers
library itself.  A null text counts as empty and yields the end id alone; empty tables give
empty files.  Repeated or null document ids are kept as they are, nulls first.
Other input columns are ignored.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saaslens.llm.words import BLOCK, SEPARATORS, slices, span_hashes, text_bytes

FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",  # delta encoding for whole numbers without a dictionary
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#part_start": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}
_STORED = "doc_id long, part int, part_start long, n_tokens long, tokens array<int>"
_PIECES = 5000  # encoded in one call
_REMEMBERED = 500_000  # pieces, about 15 MB


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    """The tokenizer, the number of text bytes behind each of its ids, and a pattern of its special tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    vocabulary = tokenizer.get_vocab()
    widths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
    for token, at in vocabulary.items():
        widths[at] = len(token)  # byte-level vocabularies write one character per byte
    special = "|".join(re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values())
    return tokenizer, widths, special


def _byte_class(*members: int | range) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for m in members:
        table[list(m) if isinstance(m, range) else m] = True
    return table


_SPACE = _byte_class(*SEPARATORS)
_LETTER = _byte_class(range(65, 91), range(97, 123))
_MARK = _byte_class(range(33, 48), range(58, 65), range(91, 97), range(123, 127))


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte offsets at which a byte-level tokenizer always begins a new word.

    These are: the start of a text, white space after anything else, and a
    punctuation mark after an ASCII letter.
    """
    cut = np.zeros(len(data), dtype=bool)
    cut[1:] = (_SPACE[data[1:]] & ~_SPACE[data[:-1]]) | (_MARK[data[1:]] & _LETTER[data[:-1]])
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes texts and remembers the ids of the pieces they are made of.

    Equal pieces of text have equal ids, so a piece is encoded when it is first
    met and its ids are copied to every place where it occurs.
    """

    def __init__(self, definition: str):
        self.tokenizer, self.widths, self.special = _tokenizer(definition)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, dtype=np.uint64)  # hashes of pieces, sorted
        self.starts = self.counts = np.empty(0, dtype=np.int64)  # where each piece's ids lie in `ids`
        self.ids = np.empty(0, dtype=np.int32)

    def _learn(self, keys: np.ndarray, raw: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        pieces = [raw[s:e].decode() for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]
        new = [
            self.tokenizer.encode_batch_fast([pieces[i : i + _PIECES]], is_pretokenized=True, add_special_tokens=False)[0].ids
            for i in range(0, len(pieces), _PIECES)
        ]
        ids = np.concatenate([np.array(part, dtype=np.int32) for part in new])
        bounds = np.append(0, np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum(ends - starts)) + 1)
        every = np.concatenate([self.keys, keys])
        order = np.argsort(every)
        self.starts = np.concatenate([self.starts, len(self.ids) + bounds[:-1]])[order]
        self.counts = np.concatenate([self.counts, np.diff(bounds)])[order]
        self.keys, self.ids = every[order], np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, joined, and the offset of each text's first id."""
        if self.special and pc.any(marked := pc.fill_null(pc.match_substring_regex(texts, self.special), False)).as_py():
            return self._encode_marked(texts, marked)
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.empty(0, dtype=np.int32), np.zeros(len(offsets), dtype=np.int64)
        starts = _piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(data, starts, ends)
        keys, sample = np.unique(hashes, return_index=True)
        if len(self.keys) > _REMEMBERED:
            self._forget()
        unknown = ~np.isin(keys, self.keys, assume_unique=True)
        if unknown.any():
            self._learn(keys[unknown], data.tobytes(), starts[sample[unknown]], ends[sample[unknown]])
        which = np.searchsorted(self.keys, hashes)
        counts = self.counts[which]
        after = np.cumsum(counts)
        at = np.repeat(self.starts[which] - (after - counts), counts) + np.arange(after[-1])
        return self.ids[at], np.append(0, after)[np.searchsorted(starts, offsets)]

    def _encode_marked(self, texts: pa.Array, marked: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Texts that hold a special token's name are encoded as a whole: there it is one id."""
        ids, offsets = self.encode(pc.if_else(marked, None, texts))
        parts = np.split(ids, offsets[1:-1])
        for i in np.flatnonzero(marked.to_numpy(zero_copy_only=False)):
            parts[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, dtype=np.int32)
        return np.concatenate(parts), np.append(0, np.cumsum([len(part) for part in parts]))


def _encoder(definition: str, end_id: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written, encoder = TaskContext.get().partitionId(), 0, Encoder(definition)
        for batch in batches:
            for rows in slices(batch, size=2 * BLOCK):  # a few bytes of text take a hundred while they are encoded
                ids, offsets = encoder.encode(rows.column("text"))
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").cast(pa.int64()),
                        pa.array(np.full(rows.num_rows, part, dtype=np.int32)),
                        pa.array(written + offsets[:-1]),
                        pa.array(np.diff(offsets)),
                        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)),
                    ],
                    names=["doc_id", "part", "part_start", "n_tokens", "tokens"],
                )
                written += len(ids)

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode every text with a byte-level tokenizer and write the files under `path`.

    `tokenizer_file` is a definition for the tokenizers library.  It is read
    here once and travels with the tasks; such files are a few megabytes.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    ordered = (
        docs.select("doc_id", "text")
        .withColumn("tie", F.xxhash64("text"))  # spreads a repeated id over several files
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .drop("tie")
    )
    encoded = ordered.mapInArrow(_encoder(definition, end_id), _STORED)
    encoded.write.options(**FILE_OPTIONS).parquet(f"{path}/documents")
    stored = docs.sparkSession.read.schema(_STORED).parquet(f"{path}/documents")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    (
        stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
        .coalesce(1).write.parquet(f"{path}/parts")
    )


def with_start(rows: DataFrame, path: str) -> DataFrame:
    """Turn `part` and `part_start` into `start`, the number of ids of all earlier documents."""
    parts = rows.sparkSession.read.parquet(f"{path}/parts")
    start = (F.col("before") + F.col("part_start")).alias("start")
    return rows.join(parts, "part").select("doc_id", start, *[c for c in rows.columns if c not in ("doc_id", "part", "part_start")])


def read_offsets(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens) of every document; the token lists are not read."""
    return with_start(spark.read.parquet(f"{path}/documents").drop("tokens"), path)


def read_tokens(spark: SparkSession, path: str, first_id: int | None = None, last_id: int | None = None) -> DataFrame:
    """Documents with their token lists, in a range of ids if given; other pages are skipped."""
    rows = spark.read.parquet(f"{path}/documents")
    if first_id is not None:
        rows = rows.filter(F.col("doc_id") >= first_id)
    if last_id is not None:
        rows = rows.filter(F.col("doc_id") <= last_id)
    return with_start(rows, path)


def _checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("tokens")
        ids = np.ascontiguousarray(tokens.values.to_numpy(zero_copy_only=False), dtype="<u4")
        ends = tokens.offsets.to_numpy()
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "part", "part_start", "n_tokens")), pa.array(sums, pa.int64())],
            names=["doc_id", "part", "part_start", "n_tokens", "ids_crc32"],
        )


def checksums(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from its stored ids."""
    stored = spark.read.parquet(f"{path}/documents")
    return with_start(
        stored.mapInArrow(_checksums, "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long"), path
    )
