"""Repairs the turn structure of conversations.

A sound conversation has an optional system turn, then user and assistant in turn, the
assistant last. Each conversation is written as a short pattern with a letter for every turn, and
the cheapest edits of each distinct pattern are found by iterative-deepening A*: a
depth-first search in the order of the edits' letters, with a rising bound on the cost and a table
of states that failed. Texts never pass through the search.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from eventide.llm.common import group_name, positions, stored

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
# What may come next: a system or user turn first, a user turn after the system's or the assistant's, else an assistant turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
USER, ASSISTANT = "user", "assistant"
_SPACES = " \t\n\x0b\x0c\r"
_EDITS = StructType().add("cost", "long").add("audit", "string").add("turns", ArrayType(StructType().add("place", "long").add("role", "string")))


@dataclass
class Repair:
    """The cheapest edits of a pattern: their cost and letters, and for each turn left its old place and new role, if any."""

    cost: int
    audit: str
    turns: list[tuple[int | None, str | None]]


def _wanted(state: int) -> tuple[str, int]:
    """The role that must follow, and the state after it."""
    return (ASSISTANT, AFTER_ASSISTANT) if state == AFTER_USER else (USER, AFTER_USER)


def _estimates(pattern: str) -> list[list[int]]:
    """For each place and state, the least cost to the end if a conversation might end after any turn."""
    after = [[0, 0, 0, 0]]
    for mark in reversed(pattern):
        left, costs = after[-1], {}
        extra = TRUNCATED if mark.isupper() else 0
        for state in (AFTER_USER, AFTER_ASSISTANT):
            role, then = _wanted(state)
            costs[state] = DELETE + left[state]
            if mark != "x":
                costs[state] = min(costs[state], left[then] + extra + REROLE * (mark.lower() != role[0]))
        answer, user = min(costs[AFTER_USER], INSERT + costs[AFTER_ASSISTANT]), min(costs[AFTER_ASSISTANT], INSERT + costs[AFTER_USER])
        start = min(user, DELETE + left[START], *([left[AFTER_SYSTEM] + extra] if mark.lower() == "s" else []))
        after.append([start, user, answer, user])
    return after[::-1]


def find_repair(pattern: str) -> Repair:
    """The cheapest edits; of equally cheap ones the first by their letters.

    ``pattern`` has for each turn the initial of its role (``s``, ``u``, ``a``; ``o`` for others), in upper case
    if its text is cut off, or ``x`` if it must go. Letters: D deletes a turn, I inserts an empty one,
    K keeps it, R changes its role.
    """
    ahead, end = _estimates(pattern), len(pattern)
    failed: dict[tuple[int, int], int] = {}  # the largest budget that did not lead to the end

    def moves(place: int, state: int):
        role, then = _wanted(state)
        mark = pattern[place] if place < end else "x"
        extra = TRUNCATED if mark.isupper() else 0
        if place < end:
            yield "D", DELETE, place + 1, state
        yield "I", INSERT, place, then
        if mark.lower() == role[0]:
            yield "K", extra, place + 1, then
        elif mark != "x":
            if state == START and mark.lower() == "s":
                yield "K", extra, place + 1, AFTER_SYSTEM
            yield "R", REROLE + extra, place + 1, then

    bound = ahead[0][START]
    while True:
        path = [("", 0, START, bound, moves(0, START))]  # letter, place, state, budget left, moves not yet tried
        while path:
            _, place, state, budget, untried = path[-1]
            if place == end and state in (START, AFTER_ASSISTANT):
                return Repair(bound - budget, "".join(step[0] for step in path), _turns_left(path))
            for letter, cost, there, then in untried:
                rest = budget - cost
                if rest >= ahead[there][then] and rest > failed.get((there, then), -1):
                    path.append((letter, there, then, rest, moves(there, then)))
                    break
            else:
                failed[place, state] = budget
                path.pop()
        bound += 1


def _turns_left(path: list[tuple]) -> list[tuple[int | None, str | None]]:
    turns: list[tuple[int | None, str | None]] = []
    for (_, place, state, *_), (letter, *_) in zip(path, path[1:], strict=False):
        if letter != "D":
            turns.append((None if letter == "I" else place, None if letter == "K" else _wanted(state)[0]))
    return turns


@F.arrow_udf(_EDITS)
def repairs_of(pattern: pa.Array) -> pa.Array:
    found = [find_repair(p) for p in pattern.to_pylist()]
    turn = pa.struct([("place", pa.int64()), ("role", pa.string())])
    turns = [[{"place": place, "role": role} for place, role in r.turns] for r in found]
    return pa.StructArray.from_arrays(
        [pa.array([r.cost for r in found], pa.int64()), pa.array([r.audit for r in found]), pa.array(turns, pa.list_(turn))], ["cost", "audit", "turns"]
    )


def _illegal(initials: Column) -> Column:
    """Neighbours whose roles can't follow each other."""
    pairs = F.zip_with(F.slice(initials, F.lit(1), F.size(initials) - 1), F.slice(initials, F.lit(2), F.size(initials)), lambda a, b: F.concat(a, b))
    return F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report for each conversation, and the repaired turns.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Turns are ordered by ``turn`` (null first),
    then role and text. A null role or text counts as one space; rows without a conv_id form one conversation.
    Each turn's first fault counts: ``blank`` (only spaces), ``duplicate`` (the same role and text stood earlier) or
    ``truncated`` (its end is no full stop, exclamation or question mark). Blank and duplicate turns are deleted.

    The report: ``conv_id, gaps`` (missing turn numbers)``, blank, duplicate, truncated, illegal`` (neighbours whose roles can't
    follow each other)``, cost, audit`` (the edits' letters, see ``find_repair``). The turns: ``conv_id, place`` (from 0)``, role, text``,
    without conversations of which nothing is left. An empty table gives two empty ones.

    Only letters and numbers of a conversation, some 40 bytes a turn, have to fit in one task.
    """
    spoken = turns.select(
        group_name("conv_id").alias("conv"), "conv_id", "turn",
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    )
    placed = positions(spoken, "conv", ["turn", "role", "text"], "place", "turns")
    ending = F.substring(F.rtrim("text", F.lit(_SPACES)), -1, 1)
    rows = stored(placed.withColumns({"said": F.sha2(F.concat(F.octet_length("role"), F.lit(":"), "role", "text"), 256), "ending": ending}), "conversations")

    first = rows.groupBy("conv", "said").agg(F.min("place").alias("place")).select("conv", "place", F.lit(True).alias("new"))
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    fault = (
        F.when(F.col("ending") == "", "blank").when(F.col("new").isNull(), "duplicate")
        .when(~F.col("ending").isin(".", "!", "?"), "truncated").otherwise("none")
    )
    marked = rows.drop("text", "said").join(first, ["conv", "place"], "left").withColumn("fault", fault)
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    known = F.count("turn")
    convs = marked.groupBy("conv").agg(
        F.first("conv_id").alias("conv_id"),
        F.when(known > 0, F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).otherwise(0).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.array_sort(F.collect_list(F.struct("place", mark.alias("mark"), initial.alias("initial")))).alias("marks"),
    )
    convs = convs.withColumns({
        "pattern": F.array_join(F.transform("marks", lambda m: m["mark"]), ""), "illegal": _illegal(F.transform("marks", lambda m: m["initial"])),
    }).drop("marks").checkpoint()
    repairs = stored(convs.select("pattern").distinct().withColumn("repair", repairs_of("pattern")), "repairs")
    report = convs.join(repairs, "pattern")
    left = report.select("conv", "conv_id", F.posexplode("repair.turns").alias("at", "edit")).select("conv", "conv_id", "at", "edit.place", F.col("edit.role").alias("given"))
    texts = left.join(rows.select("conv", "place", "role", "text"), ["conv", "place"], "left")
    return (
        report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit"),
        texts.select("conv_id", F.col("at").alias("place"), F.coalesce("given", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")),
    )
