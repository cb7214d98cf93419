"""Ranked search against a brute-force version, on small texts made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from fleetwise.llm.lexical_search import search

DOCS = "doc_id long, text string, score string"  # a name that the result uses too
ITEMS = "item_id long, text string, n int"
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text: str | None) -> list[str]:
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs: list, items: list, best: int) -> set:
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_all = len(counts), sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 75 + 25 * c.total() * n_docs // n_all
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in terms(text)}
            scores.append((-sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text)), doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1) if score < 0}
    return out


def test_search_equals_brute_force(spark):
    rnd = random.Random(5)
    words = ["the", "of", "Éa", "ß", *("".join(rnd.choice("abcdef") for _ in range(rnd.randint(1, 4))) for _ in range(300))]
    text = lambda n: " ".join(rnd.choice(words[: rnd.choice((5, 300))]) + rnd.choice(("", ".", ",")) for _ in range(n))
    docs = [(i, text(rnd.choice((1, 10, 60)))) for i in range(500)]
    docs += [(i, docs[7][1].upper()) for i in range(600, 640)]  # ties
    docs += [(700, None), (701, ""), (702, " .-\n"), (703, "the " * 3000), (704, "x" * 3_000_000 + " the"), (7, docs[7][1]), (None, docs[8][1])]
    items = [(i, text(rnd.choice((1, 8, 30)))) for i in range(25)] + [(30, docs[7][1]), (31, "unheard0f"), (32, ""), (33, "the the THE")]
    table = spark.createDataFrame([(*r, "clash") for r in docs], DOCS).repartition(3)
    asked = spark.createDataFrame([(*r, 1) for r in items] + [(34, None, 1), (None, "the", 1)], ITEMS)
    for at_once in (40, 1 << 18):  # in many passes and in one
        got = search(table, asked, best=7, terms_at_once=at_once)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        rows = [tuple(r) for r in got.collect()]
        assert len(rows) == len(set(rows)) and set(rows) == brute_force(docs, items, 7)


def test_search_in_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "one", "")], DOCS), spark.createDataFrame([(1, "one", 1)], ITEMS)
    assert search(docs.limit(0), items).isEmpty() and search(docs, items.limit(0)).isEmpty() and search(docs, items).count() == 1
