"""Score toxicity by how much better a dictionary of toxic text compresses a document's windows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.llm.components import free_name
from fleetwise.llm.words import ALPHANUMERIC, find_words, text_blocks
from fleetwise.sources.tables import read_table

# The most labelled documents of each class that training reads.
SAMPLE = 1500
TOXIC_AT = 0.7
WINDOW = 32
PREFIXES = (4, 5, 6)
FOLDS = 3
_CODE_BYTES = 8 * len(PREFIXES)
_ORDINARY_WORDS = 1024
_TOXIC_WORDS = 4096
_TELLING = 30  # times as frequent in toxic texts as in ordinary ones
_SEEN_SHARE = 0.01  # of the toxic texts; a stem of fewer is chance
_SCALE = 3.0


def spell(texts: pa.Array) -> Iterator[np.ndarray]:
    """Rewrite each text for compression: per word, a fixed random code for each of its first letters' lengths.

    Codes don't compress by themselves.  So a window's compressed length
    tells which of its words, or of their stems, the dictionary knows.
    """
    for _, _, data, bounds in text_blocks(texts):
        words = find_words(data, bounds, ALPHANUMERIC)
        codes = np.stack([words.hashes(length) for length in PREFIXES], axis=1)
        yield from np.split(codes, words.first[1:-1])


def _dictionary(texts: list[np.ndarray], seen_in: int, most: int) -> bytes:
    """Train a raw zstandard dictionary: the spellings that enough texts use, the most frequent last, where matches are cheapest."""
    stems = [np.unique(t, axis=0) for t in texts if len(t)]
    if not stems:
        return b""
    used, times = np.unique(np.concatenate(stems), axis=0, return_counts=True)
    stem, of = np.unique(used[:, 0], return_inverse=True)
    enough = np.bincount(of, weights=times)[of] >= seen_in
    used, times = used[enough], times[enough]
    return used[np.argsort(times, kind="stable")[-most:]].tobytes()


def _stems(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The shortest codes in use and the number of texts that use each."""
    return np.unique(np.concatenate([np.unique(t[:, 0]) for t in texts] or [np.zeros(0, np.uint64)]), return_counts=True)


@dataclass
class Dictionaries:
    """What ordinary text says, and what toxic text says on top of it."""

    ordinary: bytes
    toxic: bytes

    @classmethod
    def train(cls, texts: list[np.ndarray], toxic: np.ndarray) -> Dictionaries:
        """Train both; the toxic one learns the stems that enough toxic texts use and hardly any ordinary one does."""
        ordinary = [t for t, y in zip(texts, toxic) if not y]
        own = [t for t, y in zip(texts, toxic) if y]
        (said, texts_saying), (stems, own_saying) = _stems(ordinary), _stems(own)
        others = np.zeros(len(stems))
        others[np.isin(stems, said)] = texts_saying[np.isin(said, stems)]
        telling = stems[own_saying / max(1, len(own)) > _TELLING * others / max(1, len(ordinary))]
        own = [t[np.isin(t[:, 0], telling)] for t in own]
        return cls(_dictionary(ordinary, 2, _ORDINARY_WORDS), _dictionary(own, max(2, round(_SEEN_SHARE * len(own))), _TOXIC_WORDS))

    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        plain = zstandard.ZstdCompressionParameters.from_level(
            3, window_log=18, hash_log=18, chain_log=18, min_match=7, write_content_size=False, write_dict_id=False)
        filler = np.random.default_rng(3).bytes(len(self.toxic) + 8)  # the compressor's tables depend on the dictionary's size
        made = []
        for content in (filler + self.ordinary, self.toxic + filler[-8:] + self.ordinary):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=plain)
            made.append(zstandard.ZstdCompressor(dict_data=known, compression_params=plain))
        return tuple(made)


def most_saved(codes: np.ndarray, compressors: tuple) -> int:
    """The most bytes that the toxic dictionary saves over the ordinary one in any window of a text."""
    ordinary, toxic = compressors
    data, step, most = memoryview(np.ascontiguousarray(codes)).cast("B") if len(codes) else b"", WINDOW * _CODE_BYTES, 0
    for at in range(0, len(data), step):
        window = data[at : at + step]
        most = max(most, len(ordinary.compress(window)) - len(toxic.compress(window)))
    return most


@dataclass
class ToxicityModel:
    dictionaries: Dictionaries
    cut: float  # bytes saved at which a text counts as toxic

    def score(self, saved: np.ndarray) -> np.ndarray:
        """A score from 0 to 1 that reaches ``TOXIC_AT`` at the cut."""
        return 1 / (1 + (1 - TOXIC_AT) / TOXIC_AT * np.exp((self.cut - saved) / _SCALE))


def best_cut(saved: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold with the fewest errors on labelled texts, in the middle if several are as good."""
    cuts = np.arange(0, saved.max(initial=0) + 1) + 0.5
    errors = np.array([np.sum((saved >= c) != toxic) for c in cuts])
    good = cuts[errors == errors.min()]
    return float(good[: max(1, int(np.argmax(np.diff(good, append=np.inf) > 1)) + 1)].mean())


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Train on at most ``sample`` texts of each class, chosen by a hash of the doc_id.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1; null doesn't count).  The sample is drawn from the
    labels, so only its texts are fetched.  The cut is set on texts that the
    dictionaries behind it haven't seen: each third is compared with
    dictionaries of the other two.
    """
    drawn = [labels.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for label in (0, 1)]
    chosen = F.broadcast(drawn[0].unionByName(drawn[1]))  # never more than twice the sample
    found = docs.select("doc_id", "text").where("text IS NOT NULL").join(chosen, "doc_id")
    rows = sorted(found.collect(), key=lambda r: (r.doc_id, r.text))
    texts = list(spell(pa.array([r.text for r in rows], pa.large_string())))
    toxic = np.array([r.toxic == 1 for r in rows], dtype=bool)
    saved = np.zeros(len(rows))
    fold = np.arange(len(rows)) % FOLDS
    for k in range(FOLDS):
        rest = np.flatnonzero(fold != k)
        compressors = Dictionaries.train([texts[i] for i in rest], toxic[rest]).compressors()
        for i in np.flatnonzero(fold == k):
            saved[i] = most_saved(texts[i], compressors)
    return ToxicityModel(Dictionaries.train(texts, toxic), best_cut(saved, toxic))


@lru_cache(maxsize=1)
def _compressors(ordinary: bytes, toxic: bytes) -> tuple:
    return Dictionaries(ordinary, toxic).compressors()


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """Score whole texts; null and empty ones save nothing and get the lowest score.

    Returns the columns of ``docs`` with the score added or replaced under
    ``name``.  Repeated rows are scored one by one.
    """
    docs = docs.drop(name)
    schema = docs.withColumn(name, F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(model.dictionaries.ordinary, model.dictionaries.toxic)
        for batch in batches:
            saved = np.array([most_saved(codes, compressors) for codes in spell(batch.column("text"))], dtype=float)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(saved))], [*batch.schema.names, name])

    return docs.mapInArrow(run, schema)


def _held_out(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def _train_on(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    return train(docs, read_table(spark, data_dir, "labels").where(~_held_out()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, _train_on(spark, docs, data_dir))
    return scored.select("doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_AT).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that score below the toxic threshold, with all their columns."""
    model = _train_on(spark, read_table(spark, data_dir, "documents"), data_dir)
    name = free_name(docs, "toxicity")
    return score_toxicity(docs, model, name).where(F.col(name) < TOXIC_AT).drop(name)
