"""Write token sequences in training order: a keyed permutation gives each its place among fixed-stride shards."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from fleetwise.llm import token_files
from fleetwise.llm.byte_bpe import encode_batches, vocabulary
from fleetwise.llm.components import materialise
from fleetwise.llm.token_files import END_OF_DOCUMENT
from fleetwise.llm.words import mix
from fleetwise.session import scratch_path
from fleetwise.sources.tables import read_table

SEQUENCE = 1024
SEED = 17
SHARD_SEQUENCES = 16384
# Sequences that the others are compressed against on their way to their files.
TYPICAL = 64
_LEVEL = 6
_ROUNDS = 4


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of ``range(size)``, applied to each index.

    A Feistel network permutes the next even power of two; an image beyond the
    range is put through again until it falls inside (cycle-walking).
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    out = index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> np.uint64(half), out[walking] & mask
        for k in range(_ROUNDS):
            left, right = right, left ^ (mix(right + np.uint64((key * _ROUNDS + k + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) & mask)
        out[walking] = left << np.uint64(half) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def pack_sequences(docs: DataFrame, length: int = SEQUENCE, separator: int = END_OF_DOCUMENT, ranks_file: bytes | None = None) -> DataFrame:
    """Join each partition's documents, a separator after each, and cut them into sequences of ``length`` ids.

    The last sequence of a partition is filled up with separators.  Returns
    ``part``, ``n`` (the sequence's number in it, from 0), ``doc_ids`` and
    ``ids`` (as they stand in a file).  Repeated rows are packed one by one.

    ``docs`` holds the ``token_ids`` of encoded documents.  With a vocabulary
    file's content it holds their ``text`` instead, which is encoded on the
    way: a task then needs one Python worker, not one to encode and one to pack.
    """
    kind = token_files.item_type(separator)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done = TaskContext.get().partitionId(), 0
        left, owners = np.zeros(0, dtype=kind), []  # owners: (where its ids end, doc_id)

        def cut(data: np.ndarray) -> pa.RecordBatch:
            n, ends, ids = len(data) // length, [e for e, _ in owners], [i for _, i in owners]
            low = np.searchsorted(ends, np.arange(n) * length, side="right")
            high = np.searchsorted(ends, np.arange(1, n + 1) * length, side="left") + 1
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * n, pa.int64()), pa.array(range(done, done + n), pa.int64()), pa.array([ids[a:b] for a, b in zip(low, high)], pa.list_(pa.int64())),
                 pa.array([row.tobytes() for row in data[: n * length].reshape(n, length)], pa.binary())], ["part", "n", "doc_ids", "ids"])

        for batch in batches if ranks_file is None else encode_batches(batches, ranks_file):
            for start in range(0, batch.num_rows, 512):
                rows = batch.slice(start, 512)
                pieces, end = [left], len(left)
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), rows.column("token_ids").to_pylist()):
                    pieces.append(np.append(np.frombuffer(ids or b"", dtype="<u4"), separator).astype(kind))
                    end += len(pieces[-1])
                    owners.append((end, doc_id))
                data = np.concatenate(pieces)
                whole = len(data) // length
                if whole:
                    yield cut(data)
                    done += whole
                left = data[whole * length :]
                owners = [(e - whole * length, i) for e, i in owners if e > whole * length]
        if len(left):
            yield cut(np.concatenate([left, np.full(length - len(left), separator, dtype=kind)]))

    return docs.select("doc_id", "token_ids" if ranks_file is None else "text").mapInArrow(pack, "part long, n long, doc_ids array<long>, ids binary")


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def write_training_order(sequences: DataFrame, folder: str, key: int = SEED, per_shard: int = SHARD_SEQUENCES) -> DataFrame:
    """Write packed sequences in a random order, ``per_shard`` to a flat file.

    The sequences are counted first.  A keyed permutation of exactly their
    number then gives each its slot.  Slot s stands in file s div ``per_shard``
    (see ``shard_path``), as its number s mod ``per_shard``; all sequences have
    one size, so a reader that stopped at a slot goes on from there.  Returns a
    row per sequence: ``slot``, ``path``, ``offset`` and ``doc_ids``.
    """
    sequences = materialise(sequences, "packed", compression="zstd")
    counts = sorted(sequences.groupBy("part").count().collect())  # a row per task that packed
    first = dict(zip((part for part, _ in counts), np.cumsum([0, *(n for _, n in counts)]).tolist()))
    total = sum(n for _, n in counts)
    typical = b"".join(row.ids for row in sequences.select("ids").limit(TYPICAL).collect())

    def dictionary() -> zstandard.ZstdCompressionDict:
        return zstandard.ZstdCompressionDict(typical, dict_type=zstandard.DICT_TYPE_RAWCONTENT)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = dictionary()
        known.precompute_compress(level=_LEVEL)
        compress = zstandard.ZstdCompressor(_LEVEL, dict_data=known).compress
        for batch in batches:
            index = np.array([first[part] for part in batch.column("part").to_pylist()], dtype=np.int64) + batch.column("n").to_numpy()
            slot = permute(index, total, key)
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(slot // per_shard), batch.column("doc_ids"),
                                              pa.array([compress(ids) for ids in batch.column("ids").to_pylist()], pa.binary())], ["slot", "shard", "doc_ids", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, made, shard, expand = None, None, None, zstandard.ZstdDecompressor(dict_data=dictionary()).decompress
        for batch in batches:
            sizes = []
            for own, ids in zip(batch.column("shard").to_pylist(), batch.column("ids").to_pylist()):
                if own != shard:
                    if file is not None:
                        file.close()
                        token_files.finish(made, shard_path(folder, shard))
                    (made, file), shard = token_files.create(folder, f"part-{own}"), own
                data = expand(ids)
                file.write(data)
                sizes.append(len(data))
            slot, owner = batch.column("slot").to_numpy(), batch.column("shard").to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column("slot"), pa.array([shard_path(folder, s) for s in owner], pa.string()),
                                              pa.array(slot % per_shard * np.array(sizes, dtype=np.int64)), batch.column("doc_ids")], ["slot", "path", "offset", "doc_ids"])
        if file is not None:
            file.close()
            token_files.finish(made, shard_path(folder, shard))

    placed = sequences.mapInArrow(place, "slot long, shard long, doc_ids array<long>, ids binary")
    ordered = placed.repartition("shard").sortWithinPartitions("slot")
    return materialise(ordered.mapInArrow(write, "slot long, path string, offset long, doc_ids array<long>"), "sequences")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents and write them as fixed-length sequences in training order."""
    packed = pack_sequences(read_table(spark, data_dir, "documents"), ranks_file=vocabulary())
    return write_training_order(packed, scratch_path(spark, "training_order"))
