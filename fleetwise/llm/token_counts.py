"""Count tokens per document in flat, unindexed token files by scanning for separators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwise.llm import token_files
from fleetwise.llm.byte_bpe import encode, vocabulary
from fleetwise.llm.components import materialise
from fleetwise.llm.token_files import END_OF_DOCUMENT
from fleetwise.session import scratch_path
from fleetwise.sources.tables import read_table

BLOCK_ITEMS = 1 << 21


def write_token_stream(tokens: DataFrame, folder: str, separator: int = END_OF_DOCUMENT) -> DataFrame:
    """Write each partition's documents to one flat file, a separator after each.

    ``tokens`` has ``doc_id`` and ``token_ids`` (packed 32-bit ids, none of
    them the separator).  Returns which document stands where: ``path``,
    ``place`` (from 0) and ``doc_id``; a file's last row also has its number
    of ``items``.  Only files in the returned table count: keep it, as
    running its plan again writes new files.
    """
    kind = token_files.item_type(separator)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, path, place, items, last = None, None, 0, 0, None
        names = ["path", "place", "doc_id", "items"]
        for batch in batches:
            if not batch.num_rows:
                continue
            if file is None:
                path, file = token_files.create(folder, "tokens")
            for ids in batch.column("token_ids").to_pylist():
                values = np.append(np.frombuffer(ids or b"", dtype="<u4"), separator).astype(kind)
                file.write(values.tobytes())
                items += len(values)
            ids = [*([last] if place else []), *batch.column("doc_id").to_pylist()]
            first = place - bool(place)
            place, last = first + len(ids), ids[-1]
            count = len(ids) - 1  # the last row waits until the file's size is known
            yield pa.RecordBatch.from_arrays([pa.array([path] * count, pa.string()), pa.array(range(first, first + count), pa.int64()),
                                              pa.array(ids[:-1], pa.int64()), pa.array([None] * count, pa.int64())], names)
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([place - 1]), pa.array([last], pa.int64()), pa.array([items])], names)

    return tokens.select("doc_id", "token_ids").mapInArrow(write, "path string, place long, doc_id long, items long")


def count_tokens(files: DataFrame, separator: int = END_OF_DOCUMENT, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Count the tokens before each separator in flat files, without an index.

    ``files`` has ``path`` and ``items``.  Blocks of equal size are searched
    on their own, wherever documents begin.  A running maximum over a file's
    blocks then gives each block the last separator before it, and a running
    sum the number of separators, which stitches documents that cross blocks.
    Returns ``path``, ``place`` (the document's, from 0) and ``n_tokens``.
    """
    kind = token_files.item_type(separator)
    blocks = files.select("path", F.explode(F.expr(f"sequence(0L, greatest(items - 1, 0L), {block_items}L)")).alias("start"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                data = np.frombuffer(token_files.read(path, start * kind.itemsize, block_items * kind.itemsize), dtype=kind)
                ends = np.flatnonzero(data == separator) + start
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([start]), pa.array([ends], pa.list_(pa.int64()))], ["path", "start", "ends"])

    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    found = blocks.repartition("path", "start").mapInArrow(scan, "path string, start long, ends array<long>")
    stitched = (found.withColumn("last", F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)))
                .withColumn("count", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0))))
    return stitched.select("path", "count", "last", "ends", F.posexplode("ends").alias("i", "end")).select(
        "path", (F.col("count") + F.col("i")).alias("place"),
        (F.col("end") - F.when(F.col("i") == 0, F.col("last")).otherwise(F.expr("get(ends, i - 1)")) - 1).alias("n_tokens"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as flat token files and count each one's tokens from the files alone."""
    tokens = encode(read_table(spark, data_dir, "documents"), vocabulary())
    written = materialise(write_token_stream(tokens, scratch_path(spark, "token_stream")), "places")
    counts = count_tokens(written.where("items IS NOT NULL").select("path", "items"))
    # Both sides have a row per document, too many to broadcast.
    return written.select("path", "place", "doc_id").hint("merge").join(counts, ["path", "place"]).select("doc_id", "n_tokens", "path", "place")
