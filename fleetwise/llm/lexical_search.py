"""Ranked lexical search with exact scores: documents are searched best first through a K2-treap of term impacts."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwise.llm.components import materialise
from fleetwise.llm.words import ALPHANUMERIC, find_words, text_blocks
from fleetwise.sources.tables import read_table

BEST = 20
TERMS_AT_ONCE = 1 << 18  # of the items that one pass over the postings answers
SHARD_DOCUMENTS = 8192
_OPENED_AT_ONCE = 64
_ONES = np.array([bin(x).count("1") for x in range(16)])
_RESULT = "item_id long, rank int, doc_id long, score long"


@dataclass
class Items:
    """A block of search items: item ``i`` asks for ``rows[first[i]:first[i + 1]]`` of ``terms``, each ``times`` over."""

    ids: np.ndarray
    terms: np.ndarray  # sorted hashes
    rows: np.ndarray
    times: np.ndarray
    first: np.ndarray


def _item_blocks(items: DataFrame, limit: int) -> Iterator[Items]:
    """Read the items block by block, so that the driver never holds more than one block of them."""
    ids, terms, held = [], [], 0

    def block() -> Items:
        counted = [np.unique(t, return_counts=True) for t in terms]
        words = np.concatenate([t for t, _ in counted])
        known = np.unique(words)
        return Items(np.array(ids), known, np.searchsorted(known, words), np.concatenate([n for _, n in counted]),
                     np.cumsum([0, *(len(t) for t, _ in counted)]))

    for item in items.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        data = np.frombuffer(item.text.encode(), np.uint8)
        found = find_words(data, np.array([0, len(data)]), ALPHANUMERIC).hashes()
        if held and held + len(found) > limit:
            yield block()
            ids, terms, held = [], [], 0
        if len(found):
            ids.append(item.item_id)
            terms.append(found)
            held += len(found)
    if held:
        yield block()


def _count_terms(known: np.ndarray):
    """Count each text's terms, and how often it has each of the known ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, bounds in text_blocks(batch.column("text")):
                words = find_words(data, bounds, ALPHANUMERIC)
                hashes, owners = words.hashes(), words.owners()
                row = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                asked = known[row] == hashes
                pairs, times = np.unique(owners[asked] * len(known) + row[asked], return_counts=True)
                cuts = np.searchsorted(pairs, np.arange(stop - start + 1) * len(known))
                packed = [pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
                          for x in ((pairs % len(known)).astype(np.int32), times.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, stop - start), pa.array(np.diff(words.first)), *packed],
                                                 ["doc_id", "n", "rows", "times"])

    return run


def _document_frequencies(postings: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each known term occurs: summed per task, then over all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            seen += np.bincount(np.frombuffer(b"".join(batch.column("rows").to_pylist()), np.int32), minlength=n_terms)
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["row", "n"])

    total = np.zeros(n_terms, dtype=np.int64)
    for row in postings.select("rows").mapInArrow(run, "row long, n long").groupBy("row").agg(F.sum("n").alias("n")).collect():  # one row a term
        total[row.row] = row.n
    return total


class Treap:
    """A K2-treap: the grid of terms by documents as a quadtree that keeps only cells with postings.

    Each cell knows which of its four quarters exist, where they stand, and
    the greatest impact inside it.  Cells lie level by level; one more at the
    end stands for all empty ones.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, n_rows: int, n_columns: int):
        self.height = max(1, (max(n_rows, n_columns) - 1).bit_length())
        codes = np.zeros(len(rows), dtype=np.int64)
        for bit in range(self.height):
            codes |= (rows >> bit & 1) << (2 * bit + 1) | (columns >> bit & 1) << (2 * bit)
        order = np.argsort(codes)
        codes, peaks = codes[order], impacts[order]
        levels = [(peaks, np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64))]
        for _ in range(self.height):
            parents = codes >> 2
            starts = np.flatnonzero(np.diff(parents, prepend=-1))
            quarters = np.bitwise_or.reduceat(1 << (codes & 3), starts)
            peaks, codes = np.maximum.reduceat(peaks, starts), parents[starts]
            levels.append((peaks, quarters, starts))
        levels.reverse()
        ends = np.cumsum([len(peaks) for peaks, _, _ in levels])
        self.peaks = np.concatenate([*(peaks for peaks, _, _ in levels), [0]])
        self.quarters = np.concatenate([*(quarters for _, quarters, _ in levels), [0]])
        self.starts = np.concatenate([*(starts + end for (_, _, starts), end in zip(levels, ends)), [0]])

    def open(self, cells: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        """The given quarter of each cell."""
        there = self.quarters[cells]
        inner = self.starts[cells] + _ONES[there & (1 << quarter) - 1]
        return np.where(there >> quarter & 1, inner, len(self.peaks) - 1)

    def best(self, rows: np.ndarray, weights: np.ndarray, floor: int, found: Callable[[np.ndarray, np.ndarray], int]) -> None:
        """Find the documents whose weighted impacts add up to ``floor`` or more, the most promising first.

        The paths of all asked rows go down together over ranges of documents.
        The weighted peaks of a range's cells bound all scores in it.  At a
        single document the bound is its score; ``found`` takes these and
        returns the new floor.
        """
        cells = np.zeros((len(rows), 1), dtype=np.int64)
        level, column = np.zeros(1, np.int64), np.zeros(1, np.int64)
        bound = weights @ self.peaks[cells]
        while True:
            going = np.flatnonzero(bound >= floor)
            if not len(going):
                return
            if len(going) > _OPENED_AT_ONCE:
                going = going[np.argpartition(-bound[going], _OPENED_AT_ONCE)]
            now, later = going[:_OPENED_AT_ONCE], going[_OPENED_AT_ONCE:]
            half = (rows[:, None] >> (self.height - 1 - level[now]) & 1) * 2
            opened = np.concatenate([self.open(cells[:, now], half), self.open(cells[:, now], half + 1)], axis=1)
            inner = weights @ self.peaks[opened]
            depth, place = np.tile(level[now] + 1, 2), np.concatenate([column[now] * 2, column[now] * 2 + 1])
            single = depth == self.height
            if single.any():
                hits = single & (inner >= floor)
                floor = found(place[hits], inner[hits])
            keep = np.flatnonzero(~single & (inner >= floor))
            cells = np.concatenate([cells[:, later], opened[:, keep]], axis=1)
            level, column, bound = (np.concatenate([old[later], new[keep]]) for old, new in ((level, depth), (column, place), (bound, inner)))


def _rank(items: Items, weights: np.ndarray, n_documents: int, n_terms: int, best: int):
    """The best documents of each task for each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items.ids]
        for batch in batches:
            for start in range(0, batch.num_rows, SHARD_DOCUMENTS):
                shard = batch.slice(start, SHARD_DOCUMENTS)
                doc_ids = shard.column("doc_id").to_numpy()
                packed = shard.column("rows").to_pylist()
                rows, times = (np.frombuffer(b"".join(x), np.int32).astype(np.int64) for x in (packed, shard.column("times").to_pylist()))
                owners = np.repeat(np.arange(len(packed)), [len(x) // 4 for x in packed])
                length = np.array([75 + 25 * n * n_documents // n_terms for n in shard.column("n").to_pylist()])
                treap = Treap(rows, owners, 1_000_000_000 * times // (1000 * times + 12 * length[owners]), len(items.terms), len(packed))
                for i in range(len(items.ids)):
                    asked = slice(items.first[i], items.first[i + 1])

                    def found(columns: np.ndarray, scores: np.ndarray) -> int:
                        docs, values = np.append(top[i][0], doc_ids[columns]), np.append(top[i][1], scores)
                        order = np.lexsort((docs, -values))[:best]
                        top[i] = docs[order], values[order]
                        return max(1, int(values[order[-1]])) if len(order) == best else 1

                    floor = found(np.zeros(0, np.int64), np.zeros(0, np.int64))
                    treap.best(items.rows[asked], weights[items.rows[asked]] * items.times[asked], floor, found)
        sizes = [len(docs) for docs, _ in top]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(top)), sizes)), pa.array(np.repeat(items.ids, sizes).astype(np.int64)),
             pa.array(np.concatenate([docs for docs, _ in top])), pa.array(np.concatenate([scores for _, scores in top]))], ["item", "item_id", "doc_id", "score"])

    return run


def search(docs: DataFrame, items: DataFrame, best: int = BEST, terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """Rank all documents for each item and return its ``best`` ones with their exact scores.

    Terms are runs of letters, digits and non-ASCII characters; A-Z count as
    a-z.  Rare terms weigh more, repeats of a term in a document count less
    and less, and long documents need more of them.  Equal scores rank by
    doc_id.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, only for
    scores above 0: items without a known term have no rows.  Every row of
    ``items`` is an item of its own; items with null ids or texts are left out,
    and so are documents without a doc_id.  Documents that are null or have no
    term count for nothing.  Rows that repeat a doc_id rank one by one.
    """
    ranked = docs.sparkSession.createDataFrame([], _RESULT)
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    for block in _item_blocks(items.where("item_id IS NOT NULL"), terms_at_once):
        postings = materialise(docs.mapInArrow(_count_terms(block.terms), "doc_id long, n long, rows binary, times binary").where("n > 0"), "postings")
        n_documents, n_terms = postings.agg(F.count("*"), F.sum("n")).first()
        if not n_documents:
            return ranked
        known_in = _document_frequencies(postings, len(block.terms)).tolist()
        weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in known_in])
        found = postings.where("length(rows) > 0").mapInArrow(_rank(block, weights, n_documents, n_terms, best), "item long, item_id long, doc_id long, score long")
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        ranked = ranked.unionByName(found.withColumn("rank", place).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score"))
    return ranked


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that come closest to each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
