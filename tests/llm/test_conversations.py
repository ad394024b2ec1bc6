"""Repaired conversations against a plain version. All chat turns are made up for the tests."""

import random
import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parent))
from plain_conversations import repair, report

from eventide.llm.conversations import find_repair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def test_search_finds_the_cheapest_and_first_edits():
    draw = random.Random(5)
    for n in range(3000):
        pattern = "".join(draw.choice("xsuaoSUAO" if n % 2 else "uauauasx") for _ in range(draw.randint(0, 9)))
        role = {"u": "user", "a": "assistant", "s": "system", "o": "other", "x": "user"}
        turns = [(i, role[m.lower()], "" if m == "x" else f"{i}" if m.isupper() else f"{i}.") for i, m in enumerate(pattern)]
        cost, audit, left = repair(turns)
        found = find_repair(pattern)
        assert (found.cost, found.audit, len(found.turns)) == (cost, audit, len(left)), pattern


def test_a_very_long_pattern():
    found = find_repair("ua" * 50_000 + "s" + "ua" * 1000)
    assert (found.cost, found.audit.count("D"), len(found.turns)) == (4, 1, 102_000)


def test_conversations_equal_the_plain_version(spark):
    draw = random.Random(6)
    rows = [
        (draw.choice([None, *range(60)]), draw.choice([None, *range(7)]), draw.choice([None, "", "user", "user", "assistant", "assistant", "system", "tool"]),
         draw.choice([None, "", " \n", "Yes.", "No!", "And then", "Ça va? ", "So .\t", "x" * 70_000]))
        for _ in range(400)
    ] + [(100, n, "user" if n % 2 else "assistant", f"Turn {n}.") for n in range(300)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as place", "'x' as conv")
    found, repaired = repair_conversations(table)
    groups = {}
    for conv_id, *turn in rows:
        groups.setdefault(conv_id, []).append(tuple(turn))
    expected = {conv_id: report(turns) for conv_id, turns in groups.items()}
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {k: v for k, (v, _) in expected.items()}
    left = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    assert left == {k: v for k, (_, v) in expected.items() if v}
    assert [x.collect() for x in repair_conversations(table.limit(0))] == [[], []]
