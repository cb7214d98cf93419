"""Conversation repair against a search over all edits, on short conversations made up here."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from fleetwise.llm.conversation_repair import cheapest_edits, conversation_digests, repair_conversations, repair_report

TURNS = "conv_id long, turn int, role string, text string, marks int"  # marks: a name that the repair uses too
FITS = re.compile("(s?(ua)+)?")


def faults(rows: list) -> list[str]:
    seen, out = set(), []
    for role, text in rows:
        said = text.rstrip(" \t\n\x0b\x0c\r")
        out.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def all_repairs(rows: list) -> tuple[int, str, str]:
    """The cheapest (cost, edits) and its result, by trying edits in the order of their cost."""
    bad, queue = faults(rows), [(0, "", 0, ())]
    best = None
    while queue:
        cost, edits, at, out = heapq.heappop(queue)
        if best and cost > best[0]:
            return best
        roles = "".join(role[0] for role, _ in out)
        if at == len(rows) and FITS.fullmatch(roles):
            best = min(best or (cost, edits + "~"), (cost, edits, "\n".join(f"{role}:{text}" for role, text in out)))
        if len(out) <= len(rows) + 3:
            for role in ("user", "assistant"):
                heapq.heappush(queue, (cost + 3, edits + "I", at, (*out, (role, ""))))
        if at < len(rows):
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, out))
            if bad[at] not in ("blank", "duplicate"):
                extra = 3 * (bad[at] == "truncated")
                heapq.heappush(queue, (cost + extra, edits + "K", at + 1, (*out, rows[at])))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 3 + extra, edits + "R", at + 1, (*out, (role, rows[at][1]))))
    return best


def test_repair_equals_a_search_over_all_edits(spark):
    rnd = random.Random(6)
    table, expected = [], {}
    for conv in range(60):
        rows = []
        for turn in range(conv % 6):
            rows.append((rnd.choice(("user", "assistant", "assistant", "user", "system", "tool", " ")), rnd.choice((f"Say {turn}.", f"Say {turn}", "Yes!", " \n", "A ", "B?\t"))))
            table.append((conv, turn * 2, *rows[-1], 0))
        bad, (cost, edits, result) = faults(rows), all_repairs(rows)
        pairs = [a[0][0] + b[0][0] for a, b in zip(rows, rows[1:])]
        expected[conv] = (max(0, len(rows) - 1), bad.count("blank"), bad.count("duplicate"), bad.count("truncated"),
                          sum(p not in ("su", "ua", "au") for p in pairs), cost, edits, hashlib.sha256(result.encode()).hexdigest())
    rnd.shuffle(table)
    turns = spark.createDataFrame(table, TURNS)
    got = repair_report(spark.range(60).withColumnRenamed("id", "conv_id"), turns)
    assert {r.conv_id: tuple(r)[1:] for r in got.collect()} == expected


def test_a_long_conversation_spreads_over_tasks_and_stays_whole(spark):
    # 30,000 turns, repeated rows, nulls in each column and a very long text.
    rows = [(1, n, ("user", "assistant")[n % 2], f"Turn {n}.", 0) for n in range(30_000)]
    rows += [rows[500]] * 3 + [(1, None, None, None, 0), (1, 30_000, None, "x" * 2_000_000, 0), (None, 1, "user", "Lost.", 0), (2, None, "user", "Hi.", 0)]
    repair = repair_conversations(spark.createDataFrame(rows, TURNS).repartition(5))
    long, short = repair.summary.orderBy("conv_id").collect()
    assert tuple(long)[1:7] == (0, 1, 3, 1, 5, 20) and long.audit == "D" + "K" * 501 + "DDD" + "K" * 29_499 + "D"
    assert tuple(short)[1:] == (0, 0, 0, 0, 0, 3, "KI")
    digest = {r.conv_id: r.sha256 for r in conversation_digests(repair.turns).collect()}
    assert digest == {1: hashlib.sha256("\n".join(f"{r[2]}:{r[3]}" for r in rows[:30_000]).encode()).hexdigest(), 2: hashlib.sha256(b"user:Hi.\nassistant:").hexdigest()}


def test_no_turns(spark):
    assert cheapest_edits(b"") == (0, "")
    none = spark.createDataFrame([], TURNS)
    repair = repair_conversations(none)
    assert repair.summary.isEmpty() and repair.turns.isEmpty() and repair_report(none, none).isEmpty()
