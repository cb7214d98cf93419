"""Repair the turn structure of conversations with the cheapest edits, by generalised LR parsing of their roles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.llm.components import materialise
from fleetwise.llm.similar_sets import sorted_groups

RETYPE, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3  # what an edit costs, and a kept turn that ends in mid-sentence
WHITE = " \t\n\x0b\x0c\r"
SYSTEM, USER, ASSISTANT, OTHER = range(4)
SOUND, TRUNCATED, BLANK, REPEATED = range(4)
_BLANK_ROLE = " "

# The grammar of roles, (system? (user assistant)+)?, as an automaton.  A stack's top is one of these states:
# nothing read yet, or the role that was read last.  A conversation may end at the start or after an assistant.
_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
_READ = {(_START, SYSTEM): _AFTER_SYSTEM, (_START, USER): _AFTER_USER, (_AFTER_SYSTEM, USER): _AFTER_USER,
         (_AFTER_USER, ASSISTANT): _AFTER_ASSISTANT, (_AFTER_ASSISTANT, USER): _AFTER_USER}
_NEXT = (_AFTER_USER, _AFTER_USER, _AFTER_ASSISTANT, _AFTER_USER)  # after a turn that is made to fit
_ENDS = (0, None, None, 0)
_NEVER = 1 << 60


def _with_insertions(costs: list[int], edits: list[str]) -> None:
    """Let each stack top also be reached by inserting the turn that it waits for."""
    for _ in _NEXT:  # an insertion may need another one first
        for top, after in enumerate(_NEXT):
            if (costs[after] + INSERT, "I") < (costs[top], edits[top]):
                costs[top], edits[top] = costs[after] + INSERT, "I"


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The cost of the cheapest edits that make a conversation fit the grammar, and their initials.

    ``turns`` has a byte per turn: its role plus four times its fault.  Turns
    are kept (K), retyped (R), deleted (D) or inserted (I).  The turns are read
    from last to first.  The graph-structured stack has one node per turn and
    top: stacks with equal tops are merged, and the one with the least (cost,
    initials) stays.  Reading backwards makes that exact, as edits put before
    two lists never change which list comes first; and since each edit leads
    on to one top, the first initial decides between equal costs.
    """
    costs = [_NEVER if end is None else end for end in _ENDS]
    edits = [""] * len(costs)
    _with_insertions(costs, edits)
    stack = [edits]
    for turn in reversed(turns):
        fault, role = divmod(turn, 4)
        after, costs, edits = costs, [], []
        for top, fitted in enumerate(_NEXT):
            ways = [(after[top] + DELETE, "D")]
            if fault in (SOUND, TRUNCATED):
                extra = CUT_SHORT * (fault == TRUNCATED)
                ways.append((after[fitted] + RETYPE + extra, "R"))
                if (top, role) in _READ:
                    ways.append((after[_READ[top, role]] + extra, "K"))
            cost, edit = min(ways)
            costs.append(cost)
            edits.append(edit)
        _with_insertions(costs, edits)
        stack.append(edits)
    cost, top, made = costs[_START], _START, []
    for place in range(len(turns), -1, -1):
        turn = turns[len(turns) - place] if place else 0
        while (edit := stack[place][top]) == "I":
            made.append(edit)
            top = _NEXT[top]
        if place:
            made.append(edit)
            top = top if edit == "D" else _NEXT[top] if edit == "R" else _READ[top, turn % 4]
    return cost, "".join(made)


def _marked(turns: DataFrame) -> DataFrame:
    """Each turn without its text: its role and fault, and a key that equal turns share."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(_BLANK_ROLE))
    said = F.rtrim(text, F.lit(WHITE))
    fault = F.when(said == "", BLANK).when(F.right(said, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    initial = F.left(role, F.lit(1))
    kind = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    return turns.where("conv_id IS NOT NULL").select("conv_id", "turn", role.alias("role"), text.alias("text"), key.alias("key"), (fault * 4 + kind).cast("int").alias("mark"))


def _cut_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation and batch of sorted turns: a byte and a key for each turn."""
    part, block, last = TaskContext.get().partitionId(), 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        conv, mark = batch.column("conv_id").to_numpy(), batch.column("mark").to_numpy().astype(np.uint8)
        turn, keys = batch.column("turn").to_pylist(), batch.column("key").to_pylist()
        own = list(zip(conv.tolist(), turn, keys))
        first = batch.column("first").to_numpy(zero_copy_only=False) & np.array([a != b for a, b in zip([last, *own], own)])
        mark = np.where(first | (mark // 4 == BLANK), mark, mark % 4 + 4 * REPEATED).astype(np.uint8)
        last = own[-1]
        cuts = [0, *(np.flatnonzero(np.diff(conv)) + 1).tolist(), len(conv)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(conv[cuts[:-1]]), pa.array([part] * (len(cuts) - 1), pa.int32()), pa.array(range(block, block + len(cuts) - 1), pa.int32()),
             pa.array([mark[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
             pa.array([b"".join(keys[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())], ["conv_id", "part", "block", "marks", "keys"])
        block += len(cuts) - 1


_COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
_PARSED = f"conv_id long, part int, block int, top int, place long, edits string, {', '.join(f'{c} long' for c in _COUNTS)}, audit string"


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find each conversation's edits and deal them out to its blocks; the first one also gets the summary."""
    for table in sorted_groups(batches, ["conv_id"]):
        blocks = table.to_pylist()
        marks = b"".join(b["marks"] for b in blocks)
        cost, audit = cheapest_edits(marks)
        faults = np.bincount(np.frombuffer(marks, np.uint8) // 4, minlength=4).tolist()
        roles = [m % 4 for m in marks]
        illegal = sum((a, b) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)) for a, b in zip(roles, roles[1:]))
        top, place, at, rows = _START, 0, 0, []
        for k, b in enumerate(blocks):
            start, entry, offset, left = at, top, place, len(b["marks"])
            for edit in audit[start:]:
                if not left and (edit != "I" or k + 1 < len(blocks)):
                    break
                if edit != "I":
                    role = b["marks"][-left] % 4
                    left -= 1
                if edit != "D":
                    top = _READ[top, role] if edit == "K" else _NEXT[top]
                    place += 1
                at += 1
            summary = (faults[BLANK], faults[REPEATED], faults[TRUNCATED], illegal, cost, audit) if not k else (None,) * 6
            rows.append((b["conv_id"], b["part"], b["block"], entry, offset, audit[start:at], *summary))
        types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.string(), *[pa.int64()] * 5, pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [x.split()[0] for x in _PARSED.split(", ")])


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that each block's edits leave: the keys of those that stay, and new roles where they change."""
    for batch in batches:
        rows = []
        for conv, top, place, edits, marks, keys in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "top", "place", "edits", "marks", "keys"))):
            at = 0
            for edit in edits:
                if edit != "D":
                    after = _READ[top, marks[at] % 4] if edit == "K" else _NEXT[top]
                    role = None if edit == "K" else "assistant" if after == _AFTER_ASSISTANT else "user"
                    rows.append((conv, place, None if edit == "I" else keys[16 * at : 16 * at + 16], role))
                    top, place = after, place + 1
                at += edit != "I"
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.string()))], ["conv_id", "place", "key", "new_role"])


@dataclass
class Repair:
    summary: DataFrame  # a row per conversation
    turns: DataFrame  # a row per turn of the repaired conversations


def repair_conversations(turns: DataFrame) -> Repair:
    """Make each conversation an optional system turn and then pairs of user and assistant turns, with the cheapest edits.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or
    text counts as one space, rows without a conv_id are left out, other
    columns are ignored.  Turns are taken in order, null ones first; different
    turns of one number stand in a fixed order of their own.  A turn is blank,
    or repeats an earlier one (role and text), or is truncated (it doesn't end
    in . ! or ?).  Blank and repeated turns always go.

    ``summary``: ``conv_id``, the number of ``gaps`` in the numbering, of
    ``blank``, ``duplicate`` and ``truncated`` turns and of ``illegal``
    neighbours, the edits' ``cost`` and their initials as ``audit``.
    ``turns``: ``conv_id``, ``place``, ``role`` and ``text``.

    Turns are sorted by range, so a long conversation spreads over many tasks.
    Only a byte per turn meets in one task, as many as the audit itself has.
    """
    marked = _marked(turns)
    slim = marked.drop("role", "text")
    earliest = slim.groupBy("conv_id", "key").agg(F.min(F.struct(F.col("turn").isNotNull(), "turn"))["turn"].alias("earliest"))
    # Both sides grow with the conversations; a merge join can be split where one text is very common.
    known = slim.join(earliest.hint("merge"), ["conv_id", "key"]).select("conv_id", "turn", "key", "mark", F.col("turn").eqNullSafe(F.col("earliest")).alias("first"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("key")]
    blocks = materialise(known.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _cut_into_blocks, "conv_id long, part int, block int, marks binary, keys binary"), "turn_blocks")
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # the blocks are small but cost time, so they aren't coalesced
    parsed = materialise(blocks.drop("keys").repartition(tasks, "conv_id").sortWithinPartitions("conv_id", "part", "block").mapInArrow(_parse, _PARSED), "parsed")
    numbered = turns.groupBy("conv_id").agg((F.max("turn").cast("long") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    summary = parsed.where("audit IS NOT NULL").join(numbered, "conv_id").select("conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), *_COUNTS, "audit")
    left = (parsed.select("part", "block", "top", "place", "edits").join(blocks, ["part", "block"]).select("conv_id", "top", "place", "edits", "marks", "keys")
            .mapInArrow(_apply, "conv_id long, place long, key binary, new_role string"))
    said = marked.groupBy("conv_id", "key").agg(F.first("role").alias("role"), F.first("text").alias("text"))  # equal keys have equal texts
    repaired = left.join(said.hint("merge"), ["conv_id", "key"], "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(summary, repaired)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, read turn by turn, so that none is ever held whole."""
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != last:
                    if digest is not None:
                        done.append((last, digest.hexdigest()))
                    last, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield _digest_rows(done)
        if digest is not None:
            yield _digest_rows([(last, digest.hexdigest())])

    return ordered.mapInArrow(run, "conv_id long, sha256 string")


def _digest_rows(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "sha256"])


def repair_report(conv_ids: DataFrame, turns: DataFrame) -> DataFrame:
    """The repair of ``turns`` in one row for each of ``conv_ids``; conversations without turns have zeros and an empty audit."""
    repair = repair_conversations(turns)
    digests = conversation_digests(repair.turns)
    nothing = hashlib.sha256().hexdigest()
    return (conv_ids.select("conv_id").where("conv_id IS NOT NULL").distinct().join(repair.summary, "conv_id", "left").join(digests, "conv_id", "left")
            .select("conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", *_COUNTS)), F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("sha256", F.lit(nothing)).alias("repaired_sha256")))
