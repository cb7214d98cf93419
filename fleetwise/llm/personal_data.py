"""Find personal data with a semi-Markov conditional random field over whole spans, beside spans that are certain by pattern."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
SAMPLE_DOCUMENTS = 2000  # whose number-like and address-like places join the made-up training examples
MADE_UP = 1200
# The fewest and most digits, and the fewest and most groups of digits, that a span of each type may have.
_BOUNDS = {IP: (4, 12, 4, 4), CARD: (13, 19, 1, 5), PHONE: (7, 15, 1, 6)}
_MOST_GROUPS = 6
_LONGEST_EXAMPLE = 200
_ROUNDS, _RATE, _DECAY = 100, 0.3, 1e-3

Span = tuple[int, int, int]  # kind, start and end in code points

# The certain forms.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Places where other notations may stand: groups of digits, and addresses with their signs spelled out.
_NUMBERS = re.compile(r"[0-9]+(?:[\x20().\[\]/:,+-]{1,3}[0-9]+)*")
_GROUP = re.compile(r"[0-9]+")
_ADDRESS = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@|\x20?[(\[]at[)\]]\x20?|\x20at\x20)"
                      r"[A-Za-z0-9-]+(?:(?:\.|\x20?[(\[]dot[)\]]\x20?|\x20dot\x20)[A-Za-z0-9-]+)+")


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_GROUP.findall(text))


def certain_spans(text: str) -> list[Span]:
    """Email addresses, IPv4 addresses, card numbers that pass the Luhn check and international phone numbers in their usual forms."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append((EMAIL, start, end))
        at = text.find("@", max(at + 1, end))
    found += [(IP, *m.span()) for m in _IP.finditer(text) if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m.groups())]
    found += [(CARD, *m.span()) for m in _CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    if "+" in text:
        found += [(PHONE, *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], s[0]))


def _describe(text: str, start: int, end: int, inner: bool) -> list[float]:
    """What tells a whole span's type: its digits and groups, what separates them, and what stands around it."""
    span = text[start:end]
    groups = _GROUP.findall(span)
    digits, sizes = "".join(groups), tuple(map(len, groups))
    between = re.sub(r"[0-9]+", "0", span).strip("+(0").split("0") if groups else []
    before, after = text[start - 1 : start], text[end : end + 1]
    mail = "@" in span or bool(re.search(r"\bat\b", span))
    return [1.0, mail, mail and "@" not in span, mail and bool(re.search(r"(?:\.|dot[)\]]?\x20?)[A-Za-z]{2,6}$", span)), mail and "dot" in span,
            len(digits) < 7, 7 <= len(digits) <= 9, 10 <= len(digits) <= 12, 14 <= len(digits) <= 19, len(digits) == 16,
            14 <= len(digits) and passes_luhn(digits), span[:1] == "+", span[:1] == "(", sizes[-2:] == (3, 4), sizes[-3:] == (3, 3, 4),
            sizes == (4, 4, 4, 4), len(sizes) == 1, len(sizes) == 4 and all(int(g) <= 255 and len(g) <= 3 for g in groups), len(set(between)) > 1,
            any("." in b for b in between), any("." in b and len(b) == 3 for b in between), any(re.search("[/:,]", b) for b in between),
            before.isalnum() or before in tuple("\"'_="), after.isalnum() or after in tuple("\"'_"), inner]


@dataclass
class Place:
    """A stretch of text with the spans that may be entities in it."""

    spans: list[Span] = field(default_factory=list)
    features: list[list[float]] = field(default_factory=list)

    def add(self, text: str, start: int, end: int, kinds: tuple[int, ...], inner: bool) -> None:
        described = _describe(text, start, end, inner)
        for kind in kinds:
            self.spans.append((kind, start, end))
            self.features.append(described)


def places(text: str) -> Iterator[Place]:
    """Where numbers and addresses stand, with every span of whole groups that is short enough for an entity.

    Each group of digits starts at most a few spans, however long a row of
    numbers is.
    """
    for m in _NUMBERS.finditer(text):
        if m.end() - m.start() < 7:
            continue
        groups, place = [g.span() for g in _GROUP.finditer(text, *m.span())], Place()
        for i, (start, _) in enumerate(groups):
            opened = start - (text[start - 1 : start] == "(" and start > 0)
            opened -= opened > 0 and text[opened - 1] == "+"
            digits = 0
            for j in range(i, min(len(groups), i + _MOST_GROUPS)):
                digits += groups[j][1] - groups[j][0]
                kinds = tuple(k for k, (low, high, few, many) in _BOUNDS.items() if low <= digits <= high and few <= j - i + 1 <= many)
                if kinds:
                    place.add(text, opened, groups[j][1], kinds, i > 0 or j + 1 < len(groups))
        if place.spans:
            yield place
    if "@" in text or "dot" in text or "(at)" in text or "[at]" in text:
        for m in _ADDRESS.finditer(text):
            place = Place()
            place.add(text, *m.span(), (EMAIL,), False)
            yield place


def _steps(spans: list[Span]) -> tuple[list[int], list[tuple[int, int]]]:
    """The order of a place's spans by their ends, and each one's first and last boundary."""
    bounds = {b: i for i, b in enumerate(sorted({b for _, start, end in spans for b in (start, end)}))}
    return sorted(range(len(spans)), key=lambda i: spans[i][2]), [(bounds[start], bounds[end]) for _, start, end in spans]


def _log_sums(order: list[int], ends: list[tuple[int, int]], scores: list[float]) -> list[float]:
    """For each boundary, the log of the summed weights of all ways to segment what lies before it."""
    total = [0.0] * (max(b for _, b in ends) + 1)
    reached = 0
    for i in order:
        start, end = ends[i]
        while reached < end:
            reached += 1
            total[reached] = total[reached - 1]
        less, more = sorted((total[end], total[start] + scores[i]))
        total[end] = more + math.log1p(math.exp(less - more))
    return total


@dataclass
class SpanModel:
    """A semi-Markov conditional random field: a segmentation weighs as much as its entities' whole-span features say."""

    weights: np.ndarray  # by kind and feature

    def scores(self, place: Place) -> np.ndarray:
        return np.einsum("sf,sf->s", np.array(place.features, dtype=float), self.weights[[kind for kind, _, _ in place.spans]])

    def decode(self, place: Place, taken: list[Span] = ()) -> list[Span]:
        """The heaviest segmentation: boundaries and types of all entities at once.  What is ``taken`` stays free."""
        free = [i for i, (_, start, end) in enumerate(place.spans) if not any(start < e and s < end for _, s, e in taken)]
        if not free:
            return []
        scores, spans = self.scores(place)[free], [place.spans[i] for i in free]
        order, ends = _steps(spans)
        best, reached = [(0.0, None, 0)] * (max(b for _, b in ends) + 1), 0  # weight, last span, boundary before it
        for i in order:
            start, end = ends[i]
            while reached < end:
                reached += 1
                best[reached] = (best[reached - 1][0], None, reached - 1)
            if (weight := best[start][0] + scores[i]) > best[end][0]:
                best[end] = (weight, i, start)
        out, at = [], reached
        while at:
            _, i, before = best[at]
            out += [] if i is None else [spans[i]]
            at = before
        return out


def fit(examples: list[tuple[Place, set[Span]]]) -> SpanModel:
    """Maximise the likelihood of the examples' segmentations by gradient ascent over all of them."""
    features = np.array([f for place, _ in examples for f in place.features], dtype=float)
    kinds = np.array([kind for place, _ in examples for kind, _, _ in place.spans])
    truth = np.array([span in spans for place, spans in examples for span in place.spans], dtype=float)
    cuts = np.cumsum([0, *(len(place.spans) for place, _ in examples)])
    steps = []
    for place, _ in examples:
        back = [(kind, -end, -start) for kind, start, end in place.spans]
        steps.append((*_steps(place.spans), *_steps(back)))
    weights, speed = np.zeros((len(KINDS), features.shape[1])), np.zeros((len(KINDS), features.shape[1]))
    for _ in range(_ROUNDS):
        scores = np.einsum("sf,sf->s", features, weights[kinds])
        expected = np.zeros(len(scores))
        for (order, ends, back_order, back_ends), low, high in zip(steps, cuts, cuts[1:]):
            own = scores[low:high].tolist()
            before, after = _log_sums(order, ends, own), _log_sums(back_order, back_ends, own)
            expected[low:high] = [math.exp(before[a] + s + after[b] - before[-1]) for (a, _), (b, _), s in zip(ends, back_ends, own)]
        gradient = np.zeros_like(weights)
        np.add.at(gradient, kinds, (truth - expected)[:, None] * features)
        gradient = gradient / len(examples) - _DECAY * weights
        speed += gradient**2
        weights += _RATE * gradient / (np.sqrt(speed) + 1e-9)
    return SpanModel(weights)


def made_up_examples(n: int = MADE_UP, seed: int = 13) -> list[tuple[str, list[Span]]]:
    """Short texts with one entity in a usual or unusual notation, or with a number that is none."""
    rng = np.random.default_rng(seed)
    number = lambda k: "".join(map(str, rng.integers(0, 10, k)))
    word = lambda: "".join(map(chr, rng.integers(97, 123, rng.integers(2, 8))))
    pick = lambda *options: options[rng.integers(len(options))]

    def card() -> str:
        while not passes_luhn(digits := number(16)):
            pass
        return pick("", " ", "-", ".", "/").join([digits[k : k + 4] for k in range(0, 16, 4)])

    def phone() -> str:
        a, b, c = number(3), number(3), number(4)
        return pick("+1 ", "+44 ", "", "") + pick(f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"({a}) {b} {c}")

    def mail() -> str:
        at, dot = pick(("@", "."), ("@", "."), (" at ", " dot "), ("(at)", "."), (" [at] ", " [dot] "), (" (at) ", " (dot) "))
        return f"{word()}{pick('', '.' + word(), number(2))}{at}{word()}{dot}{pick('com', 'org', 'example')}"

    def plain() -> str:
        year, month, day = 1950 + rng.integers(0, 90), f"{rng.integers(1, 13):02}", f"{rng.integers(1, 29):02}"
        return pick(number(16), f"{year}-{month}-{day}", f"{day}.{month}.{year}", f"{day}/{month}/{year} {number(2)}:{number(2)}", f"{number(3)},{number(3)}.{number(2)}",
                    f"{number(1)}.{number(1)}.{number(2)}", " ".join(number(2) for _ in range(8)), f"978-{number(1)}-{number(2)}-{number(6)}-{number(1)}",
                    number(10), f"{year}-{year + 1}", word() + number(12), f'"{number(12)}{word()}{number(16)}"', f"{number(4)}:{number(4)}:{number(4)}", f"{year}, {number(4)}, {number(4)}")

    out = []
    for k in range(n):
        kind = k % 8
        ip = pick(".", "[.]", "(.)").join(map(str, rng.integers(0, 256, 4)))
        entity = (mail, lambda: ip, card, phone)[kind]() if kind < 4 else plain()
        start = pick("", word() + " ", word() + ", ")
        text = start + entity + pick("", ".", " " + word())
        out.append((text, [(kind, len(start), len(start) + len(entity))] if kind < 4 else certain_spans(text)))  # some numbers are cards by chance
    return out


def _examples(text: str, spans: list[Span]) -> list[tuple[Place, set[Span]]]:
    return [(place, set(spans).intersection(place.spans)) for place in places(text)]


def train(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> SpanModel:
    """Train on made-up examples and on places from ``sample`` documents, chosen by a hash of the doc_id.

    In the documents, spans that are certain are the entities to learn.
    Only short stretches around numbers and addresses reach the driver.
    """
    chosen = docs.select("doc_id").where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                ends = [(max(0, min(s for _, s, _ in p.spans) - 2), max(e for _, _, e in p.spans) + 2) for p in places(text)]
                found += [text[a:b] for a, b in ends if b - a <= _LONGEST_EXAMPLE][:4]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["stretch"])

    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("text")  # never more than the sample
    seen = sorted({r.stretch for r in texts.mapInArrow(stretches, "stretch string").collect()})
    examples = [e for text, spans in made_up_examples() for e in _examples(text, spans)]
    examples += [e for text in seen[:: max(1, len(seen) // MADE_UP)] for e in _examples(text, certain_spans(text))]
    return fit(examples)


def find_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """A text's certain spans, and all its spans: the model segments what they leave free."""
    certain = certain_spans(text)
    found = list(certain)
    for place in places(text):
        low, high = min(s for _, s, _ in place.spans), max(e for _, _, e in place.spans)
        found += model.decode(place, [s for s in certain if s[1] < high and low < s[2]])
    return certain, sorted(found, key=lambda s: (s[1], s[0]))


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Find email and IP addresses, card and phone numbers in whole texts.

    Returns ``doc_id``, ``certain`` and ``spans`` for each row of ``docs``:
    lists of ``kind``, ``start`` and ``end`` (in code points, end exclusive) in
    the order of their starts.  ``certain`` spans have a form that leaves no
    doubt and are always among ``spans``.  A null or empty text has none; other
    columns are ignored, and repeated rows are treated one by one.
    """
    spans = "array<struct<kind: string, start: long, end: long>>"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [find_spans(text or "", model) for text in batch.column("text").to_pylist()]
            named = [[[{"kind": KINDS[k], "start": s, "end": e} for k, s, e in found[part]] for found in both] for part in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, kind) for x in named)], ["doc_id", "certain", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, certain {spans}, spans {spans}")


def personal_data_report(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Count each document's certain spans by kind, with a digest of them, and list all spans as kind:start:end."""
    found = find_personal_data(docs, model)
    listed = {c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",") for c in ("certain", "spans")}
    counts = [F.expr(f"size(filter(certain, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed["certain"], 256).alias("base_sha256"), listed["spans"].alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in all documents."""
    docs = read_table(spark, data_dir, "documents")
    return personal_data_report(docs, train(docs))
