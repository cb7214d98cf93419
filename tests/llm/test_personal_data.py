"""Personal data in texts made up here: certain forms against plain patterns, other notations on texts the model never saw."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from fleetwise.llm.personal_data import (CARD, EMAIL, IP, KINDS, PHONE, certain_spans, find_personal_data, find_spans, made_up_examples, passes_luhn,
                                         personal_data_report, places, train)

DOCS = "doc_id long, text string, spans string"  # a name that the result uses too


def by_patterns(text: str) -> set:
    """The certain forms straight from their definitions."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    mails = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ips = (m for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split(".")))
    cards = (m for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and passes_luhn(digits(m)))
    phones = (m for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15)
    return {(kind, *m.span()) for kind, found in ((EMAIL, mails), (IP, ips), (CARD, cards), (PHONE, phones)) for m in found}


def test_certain_forms_equal_their_patterns():
    rnd = random.Random(8)
    parts = ["@", ".", "a", "Z-", "_", "+", "1", "25", "255", "256.", "0.", " ", "-", "(", ")", "4111111111111111", "555", "é", "x@y.de", "\n", "+1 (987) 555-0100"]
    for _ in range(20_000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 14)))
        assert set(certain_spans(text)) == by_patterns(text), text
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, f"{text} " * (1 + i % 3), "") for i, (text, _) in enumerate(made_up_examples(300, seed=1))] + [(900, None, ""), (None, "1", "")]
    return train(spark.createDataFrame(rows, DOCS), sample=200)


def test_the_model_knows_spans_it_was_not_trained_on(model):
    right = wrong = missed = alone = certain = 0
    for text, spans in made_up_examples(1500, seed=2):
        found = set(find_spans(text, model)[1])
        right, wrong, missed = right + len(found & set(spans)), wrong + len(found - set(spans)), missed + len(set(spans) - found)
        sure = [s for s in certain_spans(text) if s in spans and not re.match(r"(\d\d ){7}", text[s[1] : s[2]])]
        certain += len(sure)
        alone += len({s for p in places(text) for s in model.decode(p)}.intersection(sure))
    assert wrong <= 0.02 * right and missed <= 0.02 * right
    assert alone >= 0.97 * certain  # also without the patterns


def test_other_notations_and_odd_rows(spark, model):
    rows = [(1, "Call (987) 555-0100 or write to ann.lee at mail dot example.", ""), (2, "Ende am 02.01.2024, 12:30.", ""), (3, None, ""), (4, "", ""),
            (5, "é" * 1_500_000 + " b@c.org " + "7 " * 50_000, ""), (5, "10.0.0.1", ""), (None, "+1 987 555 0100", "")]
    got = find_personal_data(spark.createDataFrame(rows, DOCS), model).collect()
    named = sorted((r.doc_id or 0, [(s.kind, s.start, s.end) for s in r.spans], len(r.certain)) for r in got)
    assert named == [(0, [("phone", 0, 15)], 1), (1, [("phone", 5, 19), ("email", 32, 59)], 0), (2, [], 0), (3, [], 0), (4, [], 0),
                     (5, [("email", 1_500_001, 1_500_008)], 1), (5, [("ip", 0, 8)], 1)]
    assert set(KINDS) >= {s.kind for r in got for s in r.spans}


def test_report_counts_certain_spans_and_lists_all(spark, model):
    rows = [(1, "a@b.org, 10.0.0.1 or (987) 555-0100", ""), (2, None, "")]
    one, two = personal_data_report(spark.createDataFrame(rows, DOCS), model).orderBy("doc_id").collect()
    assert tuple(one) == (1, 1, 1, 0, 0, hashlib.sha256(b"email:0:7,ip:9:17").hexdigest(), "email:0:7,ip:9:17,phone:21:35")
    assert tuple(two) == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_empty_table(spark, model):
    none = spark.createDataFrame([], DOCS)
    assert find_personal_data(none, model).isEmpty() and train(none).weights.shape == model.weights.shape
