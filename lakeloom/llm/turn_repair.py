"""Repair the turn order of conversations with the fewest edits.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn. A
row can be kept, get another role or be deleted, and an empty turn can be inserted anywhere. All
ways to do so form a lattice: its nodes pair the rows dealt with so far and the role that came
last, its edges are the edits. Two searches by rising cost, one from each end, find the cheapest
way; among equally cheap ones the first in alphabetical order of its audit, a letter for each edit,
is taken.

Conversations are searched in parts of ``PART_TURNS`` turn numbers, each from and to every role that
may stand at its borders; the parts' results are then put together. Long ones are so spread over
tasks, and only letters, not texts, are gathered for a conversation.
"""

from __future__ import annotations

import hashlib
import heapq
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.shared import staged

PART_TURNS = 1000
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

START, SYSTEM, USER, ASSISTANT = range(4)  #: what came last
ENDS = (START, ASSISTANT)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  #: by an inserted turn or a new role
NAMES = {USER: "user", ASSISTANT: "assistant"}

SPACE = r"\x20\x09-\x0D"
SOUND, TRUNCATED, BLANK, DUPLICATE = ".", "t", "b", "d"


def edits(row: str, last: int):
    """The edits of a row (role initial and fault) after ``last``: letter, cost, and what came last then."""
    initial, fault = row[:-1], row[-1]
    yield DELETE, DELETE_COST, last
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if (last, initial) in AFTER:
            yield KEEP, extra, AFTER[last, initial]
        yield REROLE, REROLE_COST + extra, NEXT[last]


def lattice(rows: list[str]) -> tuple[dict, dict]:
    """Edges out of and into each node (rows dealt with, what came last)."""
    out, into = {}, {}
    for at in range(len(rows) + 1):
        for last in range(4):
            found = [(INSERT, INSERT_COST, (at, NEXT[last]))]
            if at < len(rows):
                found += [(letter, cost, (at + 1, then)) for letter, cost, then in edits(rows[at], last)]
            out[at, last] = found
            for letter, cost, node in found:
                into.setdefault(node, []).append((letter, cost, (at, last)))
    return out, into


def cheapest(rows: list[str], start: int, ends, graph: tuple[dict, dict]) -> tuple[int, str] | None:
    """Cost and audit of the cheapest edits of ``rows`` from ``start`` to one of ``ends``; None if there are none.

    Both searches settle nodes by rising cost, and nodes of one cost in the order in which edits
    without cost lead on, so a settled node's audit is final. They stop when no path through what
    is left can be as cheap as the best one found: every equally cheap path has then been met at an
    edge between a node that the one has settled and a node that the other has.
    """
    first, last = (0, start), [(len(rows), end) for end in ends]
    best = (0, "") if first in last else None
    heaps = [(0, 0, "", first)], [(0, -len(rows), "", node) for node in last]
    labels: tuple[dict, dict] = ({first: (0, "")}, {node: (0, "") for node in last})
    settled: tuple[dict, dict] = ({}, {})
    while all(heaps) and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        side = 0 if heaps[0][0][0] <= heaps[1][0][0] else 1
        cost, _, audit, node = heapq.heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = cost, audit
        for letter, price, other in graph[side].get(node, ()):
            met = settled[1 - side].get(other)
            if met:
                path = cost + price + met[0], audit + letter + met[1] if side == 0 else met[1] + letter + audit
                best = path if best is None else min(best, path)
            label = cost + price, audit + letter if side == 0 else letter + audit
            if other not in labels[side] or label < labels[side][other]:
                labels[side][other] = label
                heapq.heappush(heaps[side], (label[0], other[0] if side == 0 else -other[0], label[1], other))
    return best


def join_parts(parts: list[dict[tuple[int, int], tuple[int, str]]]) -> tuple[int, list[tuple[int, str]]]:
    """The cheapest way through all parts: its cost and, for each part, what came last before it and its audit.

    A part maps (what came last before it, what comes last in it) to cost and audit.
    """
    ways = {START: (0, "", ())}
    for part in parts:
        then: dict[int, tuple] = {}
        for (before, after), (cost, audit) in part.items():
            if before in ways:
                way = ways[before][0] + cost, ways[before][1] + audit, (*ways[before][2], (before, audit))
                then[after] = min(way, then.get(after, way))
        ways = then
    cost, _, steps = min(ways[end] for end in ENDS if end in ways)
    return cost, list(steps)


def _turns(conversations: DataFrame) -> DataFrame:
    """The rows with their part, role initial and a digest of the text; a null role or text is one space."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    turn = F.col("turn").cast("long")
    return conversations.select(
        F.struct("conv_id").alias("conv"), F.coalesce(F.floor(turn / PART_TURNS), F.lit(-(1 << 62))).alias("part"),
        turn.alias("turn"), role.alias("role"), text.alias("text"), F.md5(text).alias("said"))


def _faults(turns: DataFrame) -> DataFrame:
    """One row for each different turn, in ``copies``, with the fault of the first one."""
    last = F.regexp_extract("text", rf"([^{SPACE}])[{SPACE}]*\z", 1)
    own = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    rows = turns.withColumn("own", own).groupBy("conv", "part", "turn", "role", "said").agg(
        F.first("own").alias("own"), F.count("*").alias("copies"))
    earliest = rows.groupBy("conv", "role", "said").agg(F.min(F.struct("turn")).alias("earliest"))
    fault = F.when((F.col("own") != BLANK) & ~F.struct("turn").eqNullSafe(F.col("earliest")), DUPLICATE).otherwise(F.col("own"))
    return rows.join(earliest, ["conv", "role", "said"]).withColumn("fault", fault)


def _codes() -> Column:
    """A part's rows in order, each as role initial and fault; copies of a row are duplicates."""
    def codes(row):
        again = F.when(row["fault"] == BLANK, BLANK).otherwise(DUPLICATE)
        initial = F.substring(row["role"], 1, 1)
        return F.concat(F.array(F.concat(initial, row["fault"])), F.array_repeat(F.concat(initial, again), (row["copies"] - 1).cast("int")))

    rows = F.sort_array(F.collect_list(F.struct("turn", "role", "said", "fault", "copies")))
    return F.flatten(F.transform(rows, codes))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns``: gaps, faults, cost, and for each part the edits to make."""
    parts = _faults(turns).groupBy("conv", "part").agg(
        _codes().alias("rows"), F.min("turn").alias("low"), F.max("turn").alias("high"), F.countDistinct("turn").alias("numbers"))
    parts = parts.withColumn("only", F.count("*").over(Window.partitionBy("conv")) == 1)
    found = "conv struct<conv_id: {}>, part long, low long, high long, numbers long, first string, last string, " \
            "blank long, duplicate long, truncated long, illegal long, ways array<struct<before: int, after: int, cost: long, audit: string>>"
    kind = turns.schema["conv"].dataType["conv_id"].dataType.simpleString()
    ways = parts.mapInArrow(_search_parts, found.format(kind))
    plans = ways.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct(*(c for c in ways.columns if c != "conv")))).alias("parts"))
    return plans.mapInArrow(_join_all, f"conv struct<conv_id: {kind}>, gaps long, blank long, duplicate long, truncated long, "
                                       "illegal long, cost long, edits array<struct<part: long, before: int, place: long, audit: string>>")


LEGAL = {"su", "ua", "au"}


def _search_parts(batches):
    for batch in batches:
        out = []
        for rows, only in zip(batch.column("rows").to_pylist(), batch.column("only").to_pylist()):
            initials, faults = [r[:-1] for r in rows], "".join(r[-1] for r in rows)
            graph = lattice(rows)
            if only:
                ways = [(START, ASSISTANT, *cheapest(rows, START, ENDS, graph))]
            else:
                ways = [(a, b, *way) for a in range(4) for b in range(4) if (way := cheapest(rows, a, [b], graph))]
            out.append({
                "first": initials[0], "last": initials[-1], "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE),
                "truncated": faults.count(TRUNCATED), "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
                "ways": [dict(zip(("before", "after", "cost", "audit"), way)) for way in ways]})
        kept = ["conv", "part", "low", "high", "numbers"]
        way = pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
        types = {"first": pa.string(), "last": pa.string()} | dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), pa.int64()) | {"ways": way}
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array([o[c] for o in out], t) for c, t in types.items())],
                                         names=[*kept, *types])


def _join_all(batches):
    for batch in batches:
        out = []
        for parts in batch.column("parts").to_pylist():
            cost, steps = join_parts([{(w["before"], w["after"]): (w["cost"], w["audit"]) for w in p["ways"]} for p in parts])
            numbered = [p for p in parts if p["low"] is not None]
            gaps = numbered[-1]["high"] - numbered[0]["low"] + 1 - sum(p["numbers"] for p in numbered) if numbered else 0
            crossings = sum(a["last"] + b["first"] not in LEGAL for a, b in zip(parts, parts[1:]))
            places = accumulate((len(audit) - audit.count(DELETE) for _, audit in steps), initial=0)
            sums = {c: sum(p[c] for p in parts) for c in ("blank", "duplicate", "truncated", "illegal")}
            out.append({"gaps": gaps, **sums, "illegal": sums["illegal"] + crossings, "cost": cost,
                        "edits": [{"part": p["part"], "before": before, "place": place, "audit": audit}
                                  for p, (before, audit), place in zip(parts, steps, places)]})
        edit = pa.list_(pa.struct([("part", pa.int64()), ("before", pa.int32()), ("place", pa.int64()), ("audit", pa.string())]))
        types = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), pa.int64()) | {"edits": edit}
        yield pa.RecordBatch.from_arrays([batch.column("conv"), *(pa.array([o[c] for o in out], t) for c, t in types.items())],
                                         names=["conv", *types])


def _apply(batches):
    """Edit the rows of parts; they come in order, each part's edits before its rows."""
    last, audit, at, place, conv = START, "", 0, 0, None

    def inserted():
        nonlocal last, at, place
        while at < len(audit) and audit[at] == INSERT:
            last, at, place = NEXT[last], at + 1, place + 1
            yield conv, place, NAMES[last], ""

    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["audit"] is not None:
                conv, last, place, audit, at = row["conv"], row["before"], row["place"], row["audit"], 0
            else:
                letter, at = audit[at], at + 1
                if letter != DELETE:
                    last = AFTER[last, row["role"][:1]] if letter == KEEP else NEXT[last]
                    place += 1
                    out.append((conv, place, row["role"] if letter == KEEP else NAMES[last], row["text"]))
            out += inserted()
        columns = zip(*out) if out else ([],) * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
            batch.schema.field("conv").type, pa.int64(), pa.string(), pa.string()))], names=["conv", "place", "role", "text"])


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair ``conversations`` (conv_id, turn, role, text); returns a report and the repaired turns.

    The report has one row for each conversation: conv_id, ``gaps`` (missing turn numbers), the rows
    that are ``blank``, a ``duplicate`` of an earlier one or ``truncated`` (each row counts once, by
    the first of these), ``illegal`` pairs of neighbouring roles, the ``cost`` of the edits and
    their ``audit``. The repaired turns are conv_id, ``place`` (from 1), role and text.

    A null role or text counts as one space. Rows without a turn number come first; rows with the
    same number come in the order of their role and a digest of their text. Rows without a conv_id
    form one conversation; other columns are left out.
    """
    turns = _turns(conversations)
    plans = staged(plan_repairs(turns), "repairs")
    report = plans.select("conv.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                          F.array_join(F.transform("edits", lambda e: e["audit"]), "").alias("audit"))
    steps = plans.select("conv", F.explode("edits").alias("edit")).select("conv", "edit.*")
    rows = turns.unionByName(steps, allowMissingColumns=True).repartition("conv", "part").sortWithinPartitions(
        "conv", "part", F.col("audit").isNull(), "turn", "role", "said")
    kind = turns.schema["conv"].dataType["conv_id"].dataType.simpleString()
    repaired = rows.mapInArrow(_apply, f"conv struct<conv_id: {kind}>, place long, role string, text string")
    return report, repaired.select("conv.conv_id", "place", "role", "text")


def digest_turns(repaired: DataFrame) -> DataFrame:
    """Per conversation of ``repaired``, ``repaired_sha256``: the digest of its ``role:text`` lines.

    A digest takes its lines one after another, so a conversation is read by one task; that forgets
    each line once it is digested.
    """
    def run(batches):
        conv, digest, begun = None, None, False
        names = ["conv_id", "repaired_sha256"]
        for batch in batches:
            done, kind = [], batch.schema.field("conv_id").type
            for row in batch.to_pylist():
                if not begun or row["conv_id"] != conv:
                    if begun:
                        done.append((conv, digest.hexdigest()))
                    conv, digest, begun = row["conv_id"], hashlib.sha256(), True
                else:
                    digest.update(b"\n")
                digest.update(f"{row['role']}:{row['text']}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], names=names)
        if begun:
            yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([digest.hexdigest()])], names=names)

    rows = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return rows.mapInArrow(run, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
