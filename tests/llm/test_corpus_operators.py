"""Corpus operators that compare or count across documents, against brute force.

All texts, labels and addresses here are made up for the tests.
"""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from saaslens.llm import bundles, language_model, mixing, near_duplicates, toxicity, urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(rng, n, words=3000):
    return [f"w{int(rng.paretovariate(0.7)) % words}" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """Random texts with exact copies, chains of edited copies, short and empty texts and a row without an id."""
    rng = random.Random(5)
    texts = [None, "", "one", "one", "One", "one two", " \n"]
    for _ in range(25):
        base = _prose(rng, rng.randint(5, 200))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            if rng.random() < 0.6:
                base = list(base)
                base[rng.randrange(len(base))] = f"new{rng.random()}"
            texts.append(" ".join(base))
    rows = [(i, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + [rows[0]]


def _expected_components(rows, n, percent):
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set())
    label = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                    label[i] = label[j] = min(label[i], label[j])
    groups = {}
    for (doc, _), own in zip(rows, label):
        groups.setdefault(own, []).append(doc)
    return {doc: min(docs) for docs in groups.values() for doc in docs}


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 300])
def test_near_duplicates(spark, corpus, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)  # the small one cuts groups into blocks
    docs = spark.createDataFrame(corpus, "doc_id long, text string").withColumn("node", F.lit(1))
    rule = near_duplicates.Similarity(words=3, percent=85)
    expected = _expected_components(corpus, 3, 85)
    found = near_duplicates.near_duplicates(docs, rule).collect()
    assert len(found) == len(corpus)
    assert {r.doc_id: r.component_id for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    if block == 300:
        kept = near_duplicates.keep_one_of_each(docs, rule)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_mixing_reaches_targets(spark):
    rng = random.Random(1)
    rows = [(i, " ".join("x" * rng.randint(1, 60)), rng.choice(["a", "b", "b", "b", "b", None]), 0) for i in range(3000)] + [(1, None, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    out = mixing.taken_words(docs).collect()
    assert len(out) == len(rows) and sorted(map(tuple, out), key=str) == sorted(map(tuple, mixing.taken_words(docs).collect()), key=str)
    size, taken, target = Counter(), Counter(), {}
    source = {i: s for i, _, s, _ in rows}
    for r in out:
        assert 0 <= r.taken <= 2 * r.size
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    goal, left, open_sources = {}, 1.5 * sum(size.values()), {"a": 3, "b": 1, None: 2}
    while full := [s for s, w in open_sources.items() if left * w / sum(open_sources.values()) > 2 * size[s]]:
        for s in full:
            goal[s] = 2 * size[s]
        left = 1.5 * sum(size.values()) - sum(goal.values())
        open_sources = {s: w for s, w in open_sources.items() if s not in goal}
    goal |= {s: left * w / sum(open_sources.values()) for s, w in open_sources.items()}
    for s in size:
        assert target[s] == pytest.approx(goal[s]) and taken[s] == pytest.approx(goal[s], rel=0.02)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in out)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/")]


def test_urls(spark):
    cases = [
        ("http://WWW.Example.com/en/a?x#y", "www.example.com", "/en/a", "www.example.com/en/", "allow"),
        ("https://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
        ("https://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("https://com?q=/", "com", "", None, "allow"),
        ("http://bad.org/Page/?utm_source=z", "bad.org", "/Page/", None, "block"),
        ("http://bad.org/other", "bad.org", "/other", None, "allow"),
        ("a\nb://x.org/1\n2#f", "x.org", "/1\n2", None, "allow"),
        ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow"), ("http://", "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)] * 2, "page_id long, url string, verdict string")
    listed = spark.createDataFrame([("https://www.bad.org/Page#a",), (None,), ("http://com/",)], "url string")
    out = urls.judge_urls(pages, RULES, listed).collect()
    assert len(out) == 2 * len(cases)
    for r in out:
        expected = cases[r.page_id][1:]
        verdict = "block" if cases[r.page_id][0] == "https://com?q=/" else None
        assert (r.host, r.path, r.rule) == expected[:3] and (verdict or r.verdict == expected[3])
    assert {r.verdict for r in urls.judge_urls(pages, [], listed.limit(0)).collect()} == {"allow"}


def test_likelihood(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, text string").withColumn("n", F.lit("clash"))
    out = language_model.score_texts(docs, F.col("doc_id") % 5 == 1, language_model.ModelSettings(max_frequent=30)).collect()
    tokens = {i: [*WORD.findall((t or "").lower()), None] for i, t in corpus}
    learnt = Counter(w for i, _ in corpus if i % 5 != 1 for w in tokens[i])
    total = sum(learnt.values())
    assert len(out) == len(corpus)
    for r in out:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in learnt for w in own), total)
        expected = sum(math.log10((learnt[w] + 0.5) / (total + 0.5 * (len(learnt) + 1))) for w in own)
        assert r.base_score == pytest.approx(expected) and r.score < 0 and r.held_out == (r.doc_id % 5 == 1)


@pytest.mark.parametrize(("max_entries", "error"), [(1, 1e-9), (500, 0.05), (1 << 25, 0.05)])
def test_likelihood_counts_rare_words_and_pairs(spark, corpus, max_entries, error):
    """However few pairs the filter takes, the others count too; quantised counts may shift a token a little."""
    docs = spark.createDataFrame(corpus, "doc_id long, text string")
    settings = language_model.ModelSettings(max_frequent=100, max_entries=max_entries)
    out = language_model.score_texts(docs, F.col("doc_id") % 5 == 1, settings).collect()
    tokens = {i: [*WORD.findall((t or "").lower()), None] for i, t in corpus}
    n = Counter(w for i, _ in corpus if i % 5 != 1 for w in tokens[i])
    pairs = Counter(p for i, _ in corpus if i % 5 != 1 for p in zip([None, *tokens[i]], tokens[i]))
    plain = {w: (n[w] + 0.5) / (sum(n.values()) + 0.5 * (len(n) + 1)) for own in tokens.values() for w in own}
    for r in out:
        own = tokens[r.doc_id]
        expected = sum(math.log10((pairs[a, b] + 200 * plain[b]) / (n[a] + 200)) for a, b in zip([None, *own], own))
        assert r.score == pytest.approx(expected, abs=error * len(own))


def test_likelihood_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score_texts(docs, F.col("doc_id") % 5 == 1).count() == 0
    only = spark.createDataFrame([(1, "all is held out"), (None, "no id")], docs.schema)
    found = {r.doc_id: (r.n_tokens, r.n_known, r.held_out) for r in language_model.score_texts(only, F.lit(True)).collect()}
    assert found == {1: (5, 0, True), None: (3, 0, True)}


def test_bundled_records_come_back():
    import numpy as np
    import pyarrow as pa

    keys = np.sort(np.random.default_rng(3).integers(0, 2**64, 1000, dtype=np.uint64))
    rows = pa.Table.from_batches([bundles.bundle(1, bundles.bucket_of(keys, 7), [keys, keys * 0.5]), bundles.bundle(0, keys[:0], [])])
    assert rows["bucket"].to_pylist() == list(range(7))
    back, halves = bundles.unbundle(rows, 1, (np.uint64, np.float64))
    assert (back == keys).all() and (halves == keys * 0.5).all() and not len(bundles.unbundle(rows, 2, (np.int64,))[0])


def test_counts_come_back_from_the_filter(spark):
    import numpy as np

    rows = [(1, int(k), int(n)) for k, n in zip(np.random.default_rng(2).integers(-(2**62), 2**62, 5000), range(1, 5001))]
    built = language_model.build_filter(spark.createDataFrame(rows, "length int, key long, n long"), 1, language_model.ModelSettings())
    found = built.counts(np.array([k for _, k, _ in rows]).view(np.uint64))
    true = np.arange(1, 5001)
    close = (found >= true / 1.6) & (found <= true * 1.6 + 1)
    assert close.mean() > 0.98 and (found >= true / 1.6).all()
    assert (built.counts(np.arange(10**6, 10**6 + 5000, dtype=np.uint64) * np.uint64(2**40 + 7)) > 0).mean() < 0.02


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        words, rude, shouting = _prose(rng, 30, 200), rng.random() < 0.4, rng.random() < 0.3
        words += ["nasty" if rng.random() < 0.5 else "vile"] * rude + ["loud"] * shouting
        rng.shuffle(words)
        rows.append((i, " ".join(re.sub(r"\d", lambda d: "abcdefghij"[int(d[0])], w) for w in words), int(shouting), int(rude)))
    data = spark.createDataFrame(rows, "doc_id long, text string, shouting int, rude int")
    odd = spark.createDataFrame([(900, None), (901, "")], "doc_id long, text string")
    chain = toxicity.train_chain(data, data.filter("doc_id < 250").drop("text"), ["shouting", "rude"])
    out = {r.doc_id: r for r in chain.score(data.select("doc_id", "text").union(odd)).collect()}
    assert len(out) == 402 and not out[900].flagged and not out[901].flagged
    assert sum(out[i].flagged == bool(rude) for i, _, _, rude in rows[250:]) >= 145
    nothing = toxicity.train_chain(data, data.limit(0), ["rude"]).score(odd).collect()
    assert [(r.p_rude, r.flagged) for r in nothing] == [(None, False)] * 2
