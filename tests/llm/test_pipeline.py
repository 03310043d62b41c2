"""The whole corpus pipeline over small tables with odd rows.  All texts are made up."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row_key string"


def _text(seed, n=150):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(n))


def _run(spark, folder, rows):
    docs = spark.createDataFrame([(i, t, "en", source, None, "clash", None) for i, t, source in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, _text(99, 20)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def test_odd_rows(spark, scratch_dir):
    rows = [(i, _text(i), "web" if i % 3 else None) for i in range(40)]
    edited = _text(5).rsplit(" ", 1)[0] + " edited"
    rows += [
        (100, None, "web"), (101, "", "web"), (102, "again and again " * 60, "web"),  # of poor quality
        (103, edited, "web"), (7, _text(7), "web"), (None, _text(8), "web"),  # near, equal and nameless copies
        (104, _text(104) + " " + _text(99, 20) + " " + _text(105), "web"),  # holds a benchmark item
        (None, _text(200), "web"),
    ]
    found = _run(spark, scratch_dir, rows)
    assert {r.doc_id for r in found} <= {*range(40), None} and sum(r.doc_id is None for r in found) <= 2
    assert len({r.doc_id for r in found}) > 25  # the mix takes some twice and leaves some out
    ordered = sorted(found, key=lambda r: r.start)
    assert all(a.start + a.n_tokens == b.start for a, b in zip(ordered, ordered[1:]))


def test_no_documents(spark, scratch_dir):
    assert _run(spark, scratch_dir, []) == []


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_the_columns(spark, scratch_dir, stage):
    docs = spark.createDataFrame([(1, _text(1), "en", "web", 3, "clash", None)], SCHEMA)
    spark.createDataFrame([(1, _text(2))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    out = stage[1](spark, docs, scratch_dir)
    assert out.columns == docs.columns and [r.text for r in out.collect()] == [_text(1)] * out.count()
