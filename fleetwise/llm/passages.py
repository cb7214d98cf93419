"""Remove passages that repeat across documents: paragraphs of 25 words collide by MinHash, and comparisons find the true ends."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.llm.components import free_name, materialise
from fleetwise.llm.words import SHINGLE, SPACED, find_words, mix, shingles, text_blocks
from fleetwise.sources.tables import read_table

PASSAGE_WORDS = 50
SIMILAR_PERCENT = 80
# Any 25 words in a row are a paragraph.  Its MinHash is the least hash of its
# 16 runs of 10 words, one band of one row.  That is tuned for full recall: two
# passages of 50 words at 0.8 differ in one place at most, longer ones in one
# per 40 words, so they always have a whole paragraph in common.  Neighbouring
# paragraphs mostly share their MinHash, which is kept once, as an anchor.
ANCHOR_WORDS, ANCHOR_CHOICE = 10, 16
STRETCH = 256  # words of the first holder that are compared at once
# Words around the common anchors that a comparison sees: a passage's length past the farthest end of what is in common.
AROUND = PASSAGE_WORDS + 20
NEAR = 32  # places this close see the same passages
WORD_BYTES = 2  # a comparison looks at five words in a row at least, so short hashes do
_LAST = np.iinfo(np.uint64).max
_PLACES = "key long, doc_id long, at long"


def _grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on; the last ones run over the end."""
    padded, total = np.concatenate([hashes, np.zeros(size, np.uint64)]), np.zeros(len(hashes), np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + padded[k : k + len(hashes)]
    return mix(total)


def anchors(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words where anchors start, and the anchors' hashes: each the least of some ``ANCHOR_CHOICE`` neighbours."""
    grams = _grams(hashes, ANCHOR_WORDS)
    whole = np.arange(len(hashes)) + ANCHOR_WORDS <= np.repeat(first[1:], np.diff(first))
    grams[~whole] = _LAST
    edge = np.full(ANCHOR_CHOICE - 1, _LAST)
    least = np.concatenate([edge, grams, edge])
    for step in (1, 2, 4, 8):
        least = np.minimum(least[:-step], least[step:])
    for step in (1, 2, 4, 8):  # the greatest of the minima around a gram is the gram itself if one of them chose it
        least = np.maximum(least[:-step], least[step:])
    at = np.flatnonzero((least == grams) & whole)
    return at, grams[at]


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as the short hashes of its words; texts that are too short for a passage are left out."""
    for batch in batches:
        for start, stop, data, bounds in text_blocks(batch.column("text")):
            words = find_words(data, bounds, SPACED)
            hashes = words.hashes().astype(np.uint16)
            long = np.flatnonzero(np.diff(words.first) >= PASSAGE_WORDS)
            packed = [hashes[words.first[i] : words.first[i + 1]].tobytes() for i in long]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(start + long)), pa.array(packed, pa.binary())], ["doc_id", "words"])


def _unpack(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of short hashes in one array, and where each begins."""
    return np.frombuffer(b"".join(packed), np.uint16).astype(np.uint64), np.cumsum([0, *(len(p) // WORD_BYTES for p in packed)])


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for start in range(0, batch.num_rows, 512):
            hashes, first = _unpack(batch.column("words").slice(start, 512).to_pylist())
            at, keys = anchors(hashes, first)
            owner = np.searchsorted(first, at, side="right") - 1
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ids[start + owner]), pa.array(at - first[owner])], ["key", "doc_id", "at"])


def _similar_stretches(common: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Stretches from one common shingle to another whose gaps are few enough for the similarity."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], common, [False]]).astype(np.int8)))
    runs = [(int(a), int(b), int(b - a)) for a, b in zip(edges[::2], edges[1::2])]
    merged = True
    while merged:
        merged, out = False, []
        for run in runs:
            if out:
                start, _, n = out[-1]
                # Both sides with a share s in common have a similarity of s / (2 - s).
                if (n + run[2]) * (100 + percent) >= 2 * percent * (run[1] - start):
                    out[-1], merged = (start, run[1], n + run[2]), True
                    continue
            out.append(run)
        runs = out
    return [(a, b) for a, b, _ in runs]


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    x, y = np.unique(x), np.unique(y)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both * 100 >= percent * (len(x) + len(y) - both)


def similar_stretches(ours: np.ndarray, theirs: np.ndarray, percent: int) -> list[tuple[int, int, int, int]]:
    """Similar stretches of two lists of shingles that a passage can have in common: start and end in ``ours`` and in ``theirs``."""
    least, found = (PASSAGE_WORDS - SHINGLE + 1) * 2 * percent / (100 + percent), []
    for a, b in _similar_stretches(np.isin(ours, theirs), percent):
        if b - a < least:
            continue
        for c, d in _similar_stretches(np.isin(theirs, ours[a:b]), percent):
            if d - c < least:
                continue
            for e, f in _similar_stretches(np.isin(ours[a:b], theirs[c:d]), percent):
                if f - e < least:
                    continue
                if _similar(ours[a + e : a + f], theirs[c:d], percent):
                    found.append((a + e, a + f, c, d))
                elif percent < 100:  # words that repeat within a passage can outweigh its gaps: leave the gaps out
                    found += [(a + e + w, a + e + x, c + y, c + z) for w, x, y, z in similar_stretches(ours[a + e : a + f], theirs[c:d], 100)]
    return found


def _beyond(ours: np.ndarray, theirs: np.ndarray) -> tuple[int, int]:
    """How far both go on with the same words after one that was changed, added or left out."""
    best = 0, 0, 0
    for i, j in ((1, 1), (1, 0), (0, 1)):
        n = min(SHINGLE - 1, len(ours) - i, len(theirs) - j)
        same = int(np.logical_and.accumulate(ours[i : i + n] == theirs[j : j + n]).sum()) if n > 0 else 0
        best = max(best, (same, i + same, j + same)) if same else best
    return best[1:]


def similar_passages(ours: np.ndarray, theirs: np.ndarray, our_runs: np.ndarray, their_runs: np.ndarray, percent: int) -> list[tuple[int, int, int, int]]:
    """Passages of 50 words and more that two lists of words share: start and end in ``ours`` and in ``theirs``.

    A change near a passage's end leaves no common shingle beyond it, so short
    stretches are followed past such a change.
    """
    found = []
    for a, b, c, d in similar_stretches(our_runs, their_runs, percent):
        b, d = b + SHINGLE - 1, d + SHINGLE - 1
        if b - a < PASSAGE_WORDS:
            i, j = _beyond(ours[b:], theirs[d:])
            b, d = b + i, d + j
        if b - a < PASSAGE_WORDS:
            i, j = _beyond(ours[:a][::-1], theirs[:c][::-1])
            a, c = a - i, c - j
        if b - a >= PASSAGE_WORDS and _similar(our_runs[a : b - SHINGLE + 1], their_runs[c : d - SHINGLE + 1], percent):
            found.append((a, b, c, d))
    return found


_PAIR = ("doc_id", "start", "ours", "head", "head_start", "theirs")


def _compare(percent: int, first: bool):
    """Find the true ends of each match with a first holder.

    Where the common words are too few for a passage, other documents may
    still share more.  They go on with these words too, at one end for at
    least half of what is missing.  So such a match yields longer anchors,
    across its ends, for those documents to meet by; the ``first`` time also
    hardly longer ones, as a change may stand close by.  The words around go
    along, so that no document is read again.
    """
    names = ["doc_id", "word", "words", "digest", "kept_in", "kept_word", "key", "at", "start", "around"]
    types = [*[pa.int64()] * 9, pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, 1024):
                pairs = batch.slice(offset, 1024)
                (ours, our_first), (theirs, their_first) = (_unpack(pairs.column(c).to_pylist()) for c in ("ours", "theirs"))
                (our_runs, our_at), (their_runs, their_at) = shingles(ours, our_first), shingles(theirs, their_first)
                rows = []
                for i, (doc, low, head, origin) in enumerate(zip(*(pairs.column(c).to_pylist() for c in ("doc_id", "start", "head", "head_start")))):
                    words, their_words = ours[our_first[i] : our_first[i + 1]], theirs[their_first[i] : their_first[i + 1]]
                    runs, others = our_runs[our_at[i] : our_at[i + 1]], their_runs[their_at[i] : their_at[i + 1]]
                    common, done = np.isin(runs, others), np.zeros(len(runs), bool)
                    for a, b, c, d in similar_passages(words, their_words, runs, others, percent) if common.sum() * 2 > PASSAGE_WORDS else ():
                        done[a : b - SHINGLE + 1] = True
                        rows.append((doc, low + a, b - a, int(words[a:b].sum()), head, origin + (c + d) // 2, None, None, None, None))
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], common & ~done, [False]]).astype(np.int8)))
                    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                        length = b - a + SHINGLE - 1
                        if length < ANCHOR_WORDS or done[max(0, a - 1) : b + 1].any():
                            continue
                        missing = max(1, (PASSAGE_WORDS - length + 1) // 2)
                        for n in {missing, 3} if first else (missing,):
                            for side, word in enumerate((a - n, b + SHINGLE - 1 - ANCHOR_WORDS)):
                                if 0 <= word <= len(words) - ANCHOR_WORDS - n:
                                    salt = np.uint64(((head * 2 + side) * PASSAGE_WORDS + n) * 0xA24BAED4963EE407 & (1 << 64) - 1)
                                    key = int(mix(_grams(words[word : word + ANCHOR_WORDS + n], ANCHOR_WORDS + n)[:1] ^ salt).view(np.int64)[0])
                                    from_, to = max(0, word - AROUND), word + ANCHOR_WORDS + AROUND
                                    rows.append((doc, None, None, None, None, None, key, low + word, low + from_, words[from_:to].astype(np.uint16).tobytes()))
                columns = list(zip(*rows)) if rows else [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run


def _first_pairs(hashed: DataFrame) -> DataFrame:
    """Documents beside the first holder of an anchor they share, with the words around their common anchors.

    Minima combine before the shuffle and joins can be split, so an anchor
    that very many documents share is no hot spot.
    """
    places = hashed.mapInArrow(_propose, _PLACES)
    heads = places.groupBy("key").agg(F.min(F.struct("doc_id", "at")).alias("head"), F.count("*").alias("n")).where("n > 1")
    heads = materialise(heads.select("key", F.col("head.doc_id").alias("head"), F.col("head.at").alias("head_at")), "heads")
    met = places.join(heads.hint("merge"), "key").where("doc_id <> head").groupBy("doc_id", "head", F.expr(f"head_at div {STRETCH}").alias("stretch")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.min("head_at").alias("low"), F.max("head_at").alias("high"))
    met = materialise(met, "met").withColumns({"start": F.greatest(F.lit(0), F.col("first") - AROUND), "head_start": F.greatest(F.lit(0), F.col("low") - AROUND)})

    def piece(start: str, last: str) -> F.Column:
        length = F.col(last) + ANCHOR_WORDS + AROUND - F.col(start)
        return F.substring("words", (F.col(start) * WORD_BYTES + 1).cast("int"), (length * WORD_BYTES).cast("int"))

    # Both joins deal the hashed words out by doc_id, which Spark does once.
    ours = met.alias("m").join(hashed.alias("h").hint("merge"), F.col("m.doc_id") == F.col("h.doc_id")).select(
        "m.doc_id", "head", "start", "head_start", "high", piece("start", "last").alias("ours"))
    return ours.alias("m").join(hashed.alias("h").hint("merge"), F.col("m.head") == F.col("h.doc_id")).select(
        "m.doc_id", "start", "ours", "head", "head_start", piece("head_start", "high").alias("theirs"))


def _next_pairs(places: DataFrame) -> DataFrame:
    """The same for places that bring the words around them along: one pair for all that are close together."""
    heads = places.groupBy("key").agg(F.min(F.struct("doc_id", "at", "start", "around")).alias("first"), F.max("doc_id").alias("most")).where("first.doc_id < most")
    met = places.join(heads.hint("merge"), "key").where("doc_id <> first.doc_id")
    widest = F.max_by(F.struct("start", "around", "first"), F.octet_length("around") + F.octet_length("first.around"))
    close = met.groupBy("doc_id", F.col("first.doc_id").alias("head"), F.expr(f"at div {NEAR}"), F.expr(f"first.at div {NEAR}")).agg(widest.alias("pair"))
    return close.select("doc_id", "pair.start", F.col("pair.around").alias("ours"), "head", F.col("pair.first.start").alias("head_start"), F.col("pair.first.around").alias("theirs"))


def _keepers(found: DataFrame) -> DataFrame:
    """Follow each passage to the document that keeps it, where the first holder's copy repeats another's."""
    while True:
        held = found.select(F.col("doc_id").alias("kept_in"), F.col("word").alias("from"), (F.col("word") + F.col("words")).alias("to"),
                            F.struct(F.col("kept_in").alias("doc"), F.col("kept_word").alias("word")).alias("next")).distinct()
        inside = (F.col("kept_word") >= F.col("from")) & (F.col("kept_word") < F.col("to"))
        places = found.select("kept_in", "kept_word").distinct()
        moved = materialise(places.join(held, "kept_in").where(inside).groupBy("kept_in", "kept_word").agg(F.min("next").alias("next")), "moved")
        if moved.isEmpty():
            return found
        found = materialise(found.join(moved, ["kept_in", "kept_word"], "left").select(
            "doc_id", "word", "words", "digest", F.coalesce("next.doc", "kept_in").alias("kept_in"), F.coalesce("next.word", "kept_word").alias("kept_word")), "found")


def find_passages(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """What ``repeated_passages`` returns, with a ``digest`` of each passage's words."""
    hashed = materialise(docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(_hash_words, "doc_id long, words binary"), "hashed_words")
    result = "doc_id long, word long, words long, digest long, kept_in long, kept_word long, key long, at long, start long, around binary"
    pairs, found = _first_pairs(hashed), None
    while True:
        compared = materialise(pairs.select(*_PAIR).mapInArrow(_compare(percent, found is None), result), "compared")
        matches = compared.where("kept_in IS NOT NULL").drop("key", "at", "start", "around")
        found = matches if found is None else found.unionByName(matches)
        widest = F.max_by(F.struct("start", "around"), F.octet_length("around"))
        places = compared.where("key IS NOT NULL").groupBy("key", "doc_id", "at").agg(widest.alias("seen")).select("key", "doc_id", "at", "seen.start", "seen.around")
        if places.isEmpty():
            return _keepers(found).select("doc_id", "word", "words", "digest", "kept_in").distinct()
        pairs = _next_pairs(places)


def repeated_passages(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Find passages of 50 words and more that several documents share, exactly or nearly.

    A passage may start and end at any word.  Two passages of different
    documents are the same if the Jaccard similarity of their five-word
    shingles reaches ``percent``.  The document with the smallest doc_id keeps
    its text; every other one repeats it.

    Returns a row per repeating passage: ``doc_id``, ``word`` and ``words`` (its
    first word, from 0, and their number) and ``kept_in``, the document that
    keeps the passage.  Passages may overlap.  Texts that are null or shorter
    than 50 words, and rows without a doc_id, repeat nothing.  Rows that repeat
    a doc_id don't repeat each other; each of their texts is compared with
    other documents.  Other columns are ignored.
    """
    return find_passages(docs, percent).drop("digest").distinct()


def _cut(text: str, passages: list[dict]) -> str:
    """The text without its passages; those that stand in another text of the same doc_id don't fit and are left."""
    data = np.frombuffer(text.encode(), np.uint8)
    words = find_words(data, np.array([0, len(data)]), SPACED)
    hashes, keep = words.hashes().astype(np.uint16).astype(np.int64), np.ones(len(data), dtype=bool)
    for p in passages:
        last = p["word"] + p["words"] - 1
        if last < len(hashes) and hashes[p["word"] : last + 1].sum() == p["digest"]:
            keep[words.starts[p["word"]] : words.ends[last]] = False
    return data[keep].tobytes().decode()


def drop_repeated_passages(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Cut repeated passages out of all documents but the one that keeps each.

    Returns all rows and columns of ``docs``; a text that loses a passage keeps
    the rest as it was, and ``n_chars``, if there is one, follows the new text.
    """
    own, name = free_name(docs, "passages"), free_name(docs, "passage_doc")
    spans = find_passages(docs, percent).groupBy(F.col("doc_id").alias(name)).agg(F.collect_set(F.struct("word", "words", "digest")).alias(own))
    joined = docs.join(materialise(spans, "spans").hint("merge"), F.col("doc_id") == F.col(name), "left").drop(name)
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages, columns = batch.column(len(batch.columns) - 1).to_pylist(), batch.columns[:-1]
            if any(passages):
                texts = [t if t is None or not p else _cut(t, p) for t, p in zip(columns[text].to_pylist(), passages)]
                columns[text] = pa.array(texts, columns[text].type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    cut = joined.mapInArrow(run, docs.schema)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages that documents repeat from others, over all documents."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
