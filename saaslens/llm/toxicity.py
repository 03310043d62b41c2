"""Toxicity categories by a chain of linear classifiers.

Each category's model sees which words a text holds and the probabilities of
the categories before it.  During training those probabilities are
out-of-fold: they come from models that did not see the row, as they will in
use.  Words are runs of letters in lower case, hashed into a fixed number of
slots, so that a model has the same size for every corpus.

Training takes a sample of at most about `max_labelled` labelled documents.
Spark finds and hashes their words; the models, which fit a few megabytes, are
then fitted at once.  Every document is scored, in parallel.

A null text counts as empty.  Labels that are null are not learnt from.  With
no labelled row for a category, its probabilities are null; if that is the
last category, no text is flagged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saaslens.llm.words import slices, split_words


@dataclass(frozen=True)
class ChainSettings:
    max_labelled: int = 20_000
    folds: int = 2
    slots: int = 1 << 18
    min_documents: int = 4  # that hold a word before it counts
    min_link: float = 3.0  # standard errors by which a word's link with the label must differ from none
    penalty: float = 0.0005
    lasso: float = 0.5
    iterations: int = 100


def word_slots(texts: pa.Array, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, slot) of every different word of the texts, in order."""
    words = split_words(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}]+", " "))
    slot = (words.hashes % np.uint64(slots)).astype(np.int64)
    return np.divmod(np.unique(words.owners() * slots + slot), slots)


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _predict(weights: np.ndarray, text: np.ndarray, slot: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Probabilities of one category; weights are those of slots, earlier categories and the constant."""
    n, k = earlier.shape
    words, rest = weights[: -k - 1], weights[-k - 1 :]
    return _chance(np.bincount(text, words[slot], minlength=n) + earlier @ rest[:k] + rest[k])


def fit_category(
    text: np.ndarray, slot: np.ndarray, earlier: np.ndarray, label: np.ndarray, learn: np.ndarray, settings: ChainSettings
) -> np.ndarray:
    """Weights of a logistic regression with elastic-net penalty on the rows marked in `learn`.

    Accelerated proximal gradient steps, each weight with a step of its own:
    rare words may move further than frequent ones.  Penalties grow with a
    word's standard deviation, so that they treat rare and frequent words alike.
    Words whose link with the label may be chance get no weight.
    """
    n, k = earlier.shape
    size, total = settings.slots + k + 1, learn.sum()
    seen = learn[text]
    text, slot = text[seen], slot[seen]
    dense = np.column_stack([earlier, np.ones(n)]) * learn[:, None]

    def per_weight(by_row: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(slot, by_row[text], minlength=settings.slots), by_row @ columns]) / total

    one = np.ones(n)
    mean = per_weight(one, dense)
    spread = np.sqrt(np.maximum(per_weight(one, dense**2) - mean**2, 0))
    lasso = settings.penalty * settings.lasso * spread
    ridge = settings.penalty * (1 - settings.lasso) * spread**2

    rate = label[learn].mean()
    link = np.abs(per_weight((label - rate) * learn, dense))[: settings.slots]
    by_chance = spread[: settings.slots] * np.sqrt(rate * (1 - rate) / total)
    telling = (link > settings.min_link * by_chance) & (mean[: settings.slots] * total > settings.min_documents - 0.5)
    lasso[: settings.slots][~telling] = np.inf
    text, slot = text[telling[slot]], slot[telling[slot]]
    row_sum = np.bincount(text, minlength=n) + dense.sum(axis=1)
    curve = np.maximum(per_weight(row_sum, dense) / 4 + ridge, 1e-12)

    weights = ahead = np.zeros(size)
    pace = 1.0
    for _ in range(settings.iterations):
        error = (_predict(ahead, text, slot, earlier) - label) * learn
        moved = ahead - (per_weight(error, dense) + ridge * ahead) / curve
        new = np.sign(moved) * np.maximum(np.abs(moved) - lasso / curve, 0)
        next_pace = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = new + (pace - 1) / next_pace * (new - weights)
        weights, pace = new, next_pace
    return weights


@dataclass
class Chain:
    """Trained weights in the order in which they are applied; None where nothing could be learnt."""

    categories: Sequence[str]
    slots: int
    steps: list[np.ndarray | None] = field(default_factory=list)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """(doc_id, p_<category> ..., flagged); flagged means that the last category is likely."""
        slots, steps = self.slots, self.steps
        names = [f"p_{c}" for c in self.categories]

        def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slices(batch):
                    text, slot = word_slots(rows.column("text"), slots)
                    earlier = np.empty((rows.num_rows, 0))
                    for step in steps:
                        new = np.zeros(rows.num_rows) if step is None else _predict(step, text, slot, earlier)
                        earlier = np.column_stack([earlier, new])
                    columns = [
                        pa.nulls(rows.num_rows, pa.float64()) if step is None else pa.array(earlier[:, i])
                        for i, step in enumerate(steps)
                    ]
                    yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], names=["doc_id", *names])

        kind = docs.schema["doc_id"].dataType.simpleString()
        schema = ", ".join([f"doc_id {kind}", *(f"`{name}` double" for name in names)])
        flagged = F.coalesce(F.col(f"`{names[-1]}`") >= threshold, F.lit(False))
        return docs.select("doc_id", "text").mapInArrow(scored, schema).withColumn("flagged", flagged)


def _sample(labels: DataFrame, categories: Sequence[str], settings: ChainSettings) -> DataFrame:
    """At most about max_labelled rows, chosen by a hash of the id, one an id."""
    known = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(*(F.max(c).cast("double").alias(c) for c in categories))
    known = known.dropna(how="all", subset=list(categories))
    share = settings.max_labelled / max(known.count(), 1)
    return known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)


def _hashed_words(texts: DataFrame, slots: int) -> pa.Table:
    """The rows with a list of slots in place of the text, in the order of their ids."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                text, slot = word_slots(rows.column("text"), slots)
                ends = np.searchsorted(text, np.arange(rows.num_rows + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(slot.astype(np.int32)))
                yield rows.drop_columns(["text"]).append_column("slots", lists)

    kept = ", ".join(f"`{name}` {kind}" for name, kind in texts.dtypes if name != "text")
    return texts.mapInArrow(hashed, f"{kept}, slots array<int>").toArrow().sort_by([("doc_id", "ascending"), ("tie", "ascending")])


def train_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], settings: ChainSettings = ChainSettings()) -> Chain:
    """Fit the chain on labels (doc_id, one 0/1 column a category) and the documents' texts."""
    sample = F.broadcast(_sample(labels, categories, settings))  # at most max_labelled rows of a few numbers
    fold = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(settings.folds))
    texts = docs.select("doc_id", "text").join(sample, "doc_id")
    rows = _hashed_words(texts.withColumn("fold", fold).withColumn("tie", F.xxhash64("text")), settings.slots)
    lists = rows["slots"].combine_chunks()
    text, slot = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy()
    folds = rows["fold"].to_numpy()
    earlier = np.empty((rows.num_rows, 0))
    chain = Chain(categories, settings.slots)
    for category in categories:
        known = rows[category].is_valid().to_numpy()
        label = rows[category].fill_null(0).to_numpy()
        step = fit_category(text, slot, earlier, label, known, settings) if known.any() else None
        chain.steps.append(step)
        if category == categories[-1]:
            break
        held_out = np.zeros(rows.num_rows)
        for fold_id in range(settings.folds if step is not None else 0):
            inside, learn = folds == fold_id, known & (folds != fold_id)
            weights = fit_category(text, slot, earlier, label, learn, settings) if learn.any() else step
            held_out[inside] = _predict(weights, text, slot, earlier)[inside]
        earlier = np.column_stack([earlier, held_out])
    return chain
