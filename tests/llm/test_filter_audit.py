"""What each text filter removes, against filters applied one after the other.  All texts are made up."""

import re
from collections import Counter
from fractions import Fraction
from itertools import permutations

from saaslens.llm.filter_audit import audit_filters, shapley_values

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = " ".join(f"word{i}" for i in range(120))
TEXTS = [
    None, "", "short", PLAIN, PLAIN, PLAIN + " #", PLAIN.upper(), "again " * 200, "AGAIN & " * 90, "Été " * 50 + PLAIN,
    "short", PLAIN + "\n\x1c|", "x" * 40_000, PLAIN + " é" * 30,
]
LANGS = ["en", "en", "de", None, "de", "en", "", "de", "en", "en", "en", "de", "en", "de"]


def failures(rows):
    """For each (id, part, text), the filters it fails."""
    first = {}
    for key, _, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        first.setdefault(text or "", key)
    seen, out = Counter(), []
    for key, part, text in rows:
        text = text or ""
        words, seen[text, key] = WORD.findall(text), seen[text, key] + 1
        out.append((key, part or "", {
            f for f, failed in {
                "A": len(words) < 100,
                "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                "D": re.search("[#$%&*|]", text) is not None,
                "E": first[text] != key or seen[text, key] > 1,
            }.items() if failed
        }))
    return out


def plain_audit(rows, good=(), toxic=()):
    out, marked = {}, failures(rows)
    for part in {p for _, p, _ in marked}:
        docs = [(key, failed) for key, p, failed in marked if p == part]
        shares = Counter()
        for order in permutations("ABCDE"):
            left, gone = docs, []
            for step, f in enumerate(order, 1):
                here = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                shares[f] += len(here)
                out[part, "".join(order), step] = [
                    len(left), len(here), sum(f in d[1] for d in gone), sum(d[1] == {f} for d in docs),
                    sum(d[0] in good for d in here), sum(d[0] in toxic for d in here),
                ]
                gone += here
        for (p, order, step), values in out.items():
            if p == part:
                values.append(shares[order[step - 1]])
    return {key: tuple(values) for key, values in out.items()}


def test_every_order_matches_filters_applied_in_turn(spark):
    rows = list(zip(range(len(TEXTS)), LANGS, TEXTS)) + [(None, "en", PLAIN), (None, "en", "no id"), (2, "de", "short")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, lang string, text string, good int")
    labels = spark.createDataFrame(
        [(1, 1, 0), (4, 1, None), (4, 1, 1), (7, 0, 1), (9, None, 1), (99, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int"
    )
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(docs, labels).collect()}
    assert found == plain_audit(rows, good={1, 4}, toxic={4, 7, 9})


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_fair_shares():
    worth = [0, 4, 6, 9]  # two players
    assert shapley_values(worth, 2) == [Fraction(7, 2), Fraction(11, 2)]
