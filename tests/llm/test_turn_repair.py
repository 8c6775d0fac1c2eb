"""Turn repair against a search of all edits in order; the chat turns are made up."""

import hashlib
import random

import pytest

from lakeloom.llm import turn_repair

TURNS = "conv_id long, turn long, role string, text string, part string"
AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def repaired(rows):
    """Faults, cost, audit and turns, keeping the best way to each last role row by row."""
    seen, faults = set(), []
    for row in rows:
        core = row[1].strip(" \t\n\v\f\r")
        faults.append("blank" if not core else "duplicate" if row in seen else "sound" if core[-1] in ".!?" else "truncated")
        seen.add(row)

    def with_inserts(ways):
        for _ in range(4):
            for last, (cost, audit, turns) in list(ways.items()):
                way = cost + 5, audit + "I", (*turns, (NEXT[last], ""))
                ways[NEXT[last]] = min(way, ways.get(NEXT[last], way))
        return ways

    ways = with_inserts({"": (0, "", ())})
    for (role, text), fault in zip(rows, faults):
        found = []
        for last, (cost, audit, turns) in ways.items():
            found.append((last, (cost + 2, audit + "D", turns)))
            if fault in ("sound", "truncated"):
                cost += 5 * (fault == "truncated")
                found.append((NEXT[last], (cost + 1, audit + "R", (*turns, (NEXT[last], text)))))
                if (last, role[:1]) in AFTER:
                    found.append((AFTER[last, role[:1]], (cost, audit + "K", (*turns, (role, text)))))
        ways = {}
        for last, way in found:
            ways[last] = min(way, ways.get(last, way))
        ways = with_inserts(ways)
    cost, audit, turns = min(ways[end] for end in ("", "a") if end in ways)
    names = {"u": "user", "a": "assistant"}
    return faults, cost, audit, [(names.get(role, role), text) for role, text in turns]


@pytest.mark.parametrize("part", [1000, 3])  # the second cuts most conversations into parts
def test_finds_the_cheapest_edits(spark, monkeypatch, part):
    monkeypatch.setattr(turn_repair, "PART_TURNS", part)
    rng, conversations = random.Random(5), {}
    for conv in range(80):
        conversations[conv] = [(rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["Yes.", "No!", "cut off", " \n", f"{i}?", "Why? "]))
                               for i in range(rng.randint(1, 11))]
    data = [(conv, turn, *row, "x") for conv, rows in conversations.items() for turn, row in enumerate(rows)]
    report, turns = turn_repair.repair_conversations(spark.createDataFrame(data, TURNS).repartition(3))
    digests = {r.conv_id: r.repaired_sha256 for r in turn_repair.digest_turns(turns).collect()}
    left = {}
    for r in sorted(turns.collect()):
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    found = {r.conv_id: r for r in report.collect()}
    assert found.keys() == conversations.keys()
    for conv, rows in conversations.items():
        faults, cost, audit, expected = repaired(rows)
        r = found[conv]
        assert (r.cost, r.audit, left.get(conv, [])) == (cost, audit, expected)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        if expected:
            assert digests[conv] == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in expected).encode()).hexdigest()


def test_nulls_repeats_and_empty_tables(spark):
    data = [(None, 4, "user", "Hi.", "x"), (None, 4, "user", "Hi.", "x"), (None, 9, "assistant", "Yes.", "x"),
            (1, None, None, None, "x"), (1, None, "user", "A?", "x"), (1, 2, "assistant", "B.", "x")]
    df = spark.createDataFrame(data, TURNS)
    report, turns = turn_repair.repair_conversations(df)
    found = {r.conv_id: r for r in report.collect()}
    assert (found[None].gaps, found[None].duplicate, found[None].audit) == (4, 1, "KDK")
    assert (found[1].gaps, found[1].blank, found[1].audit) == (0, 1, "DKK")
    assert turns.where("conv_id is null").count() == 2
    report, turns = turn_repair.repair_conversations(df.limit(0))
    assert report.collect() == turns.collect() == turn_repair.digest_turns(turns).collect() == []
