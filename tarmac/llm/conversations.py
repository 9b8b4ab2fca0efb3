"""Repair the structure of conversations at the lowest cost.

A sound conversation is empty, or has an optional system turn and then user
and assistant turns by turns, ending with an answer.  Repairs keep a turn,
give it another role, delete it or insert an empty one.  The cheapest are
found by Knuth's generalisation of Dijkstra's algorithm to weighted
deductions: an item says at which cost the turns from some place on can be
repaired if the dialogue has reached some state, and is deduced from the
repair of one stretch of turns together with the item for the rest.  Items
leave the agenda cheapest first, so the first time that an item leaves it,
its repair is final.

Long conversations are cut into stretches of turns.  Tasks repair each
stretch for every state at its ends, and the same deduction joins stretches,
so that no task needs the turns of a whole conversation to find its repair.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

#: Turn numbers in a stretch.
STRETCH = 64
#: What it costs to keep, re-role, delete and insert a turn, and to leave a truncated one in.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
SPACE = " \t\n\x0b\f\r"

#: How far a dialogue has got: nothing yet, after the system turn, after a question, after an answer.
START, OPENED, ASKED, ANSWERED = range(4)
#: Where a turn leads, by the state before it and the initial of its role.
MOVES = {(START, "s"): OPENED, (START, "u"): ASKED, (OPENED, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
#: The same for turns that a repair may make; these are never system turns.
MADE = {state: (role, to) for (state, role), to in MOVES.items() if role != "s"}
LEGAL = {"su", "ua", "au"}

#: Ways to repair a stretch of turns: (state before, state after, cost, edits).
Ways = Sequence[tuple[int, int, int, str]]


def lightest(stretches: Sequence[Ways], ends: Sequence[int], starts: Sequence[int], insert: bool) -> Mapping[tuple[int, int], tuple[int, str, int, str]]:
    """The final items, by place and state: cost, edits, and the state after the first stretch with the edits in it.

    An item's priority is its cost and the number of stretches it covers, then
    its edits in ASCII order.  Each deduction raises the former, and edits
    are put before those of the item they extend.  Two repairs of the same
    turns at the same cost are never each other's beginning, so the order of
    their edits stays as it is whatever is put before or after them.
    """
    into = [[[w for w in ways if w[1] == state] for state in range(4)] for ways in stretches]
    agenda = [(0, "", len(stretches), state, 0, state, "") for state in ends]
    final: dict[tuple[int, int], tuple[int, str, int, str]] = {}
    heapq.heapify(agenda)
    wanted = {(0, state) for state in starts}
    while agenda and wanted:
        _, edits, place, state, cost, after, first = heapq.heappop(agenda)
        if (place, state) in final:
            continue
        final[place, state] = cost, edits, after, first
        wanted.discard((place, state))
        if place:
            for before, _, more, own in into[place - 1][state]:
                heapq.heappush(agenda, (cost + more + len(stretches) - place + 1, own + edits, place - 1, before, cost + more, state, own))
        if insert:
            for before, (_, to) in MADE.items():
                if to == state:
                    heapq.heappush(agenda, (cost + INSERT + len(stretches) - place, "I" + edits, place, before, cost + INSERT, state, "I"))
    return final


def _edits(initial: str, fault: str) -> Ways:
    """What can be done with one turn; blank and repeated ones can only go."""
    ways = [(state, state, DELETE, "D") for state in range(4)]
    if fault in "bd":
        return ways
    extra = TRUNCATED if fault == "t" else 0
    ways += [(state, to, KEEP + extra, "K") for (state, role), to in MOVES.items() if role == initial]
    return ways + [(state, to, REROLE + extra, "R") for state, (_, to) in MADE.items()]


def ways_through(shape: str) -> Ways:
    """The cheapest repair of a stretch between any two states; ``shape`` has the initial and the fault of each turn."""
    turns = [_edits(*shape[i : i + 2]) for i in range(0, len(shape), 2)]
    found = ((end, lightest(turns, [end], range(4), insert=True)) for end in range(4))
    return [(start, end, *items[0, start][:2]) for end, items in found for start in range(4) if (0, start) in items]


def joined(stretches: Sequence[Ways]) -> tuple[int, list[tuple[int, str]]]:
    """The cost of the cheapest repair of a whole conversation, and for each stretch the state before it and its edits."""
    items = lightest(stretches, [START, ANSWERED], [START], insert=False)
    path, state = [], START
    for place in range(len(stretches)):
        _, _, after, edits = items[place, state]
        path.append((state, edits))
        state = after
    return items[0, START][0], path


def apply_edits(state: int, edits: str, turns: Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    """The repaired turns of a stretch, as roles and texts."""
    names, left, out = {"u": "user", "a": "assistant"}, iter(turns), []
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit == "K":
            state = MOVES[state, role[0]]
        else:
            initial, state = MADE[state]
            role = names[initial]
        out.append((role, text))
    return out


def _stretches(turns: DataFrame) -> DataFrame:
    """Turns in order, ``turns``, for each conversation and stretch, with what is wrong with each."""
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    kept = F.rtrim("text", F.lit(SPACE))
    rows = rows.select(
        "*", F.sha2(F.encode("text", "UTF-8"), 256).alias("digest"), F.struct(F.col("turn").isNotNull().alias("known"), "turn").alias("place"),
        (kept == "").alias("blank"), (~F.substring(kept, -1, 1).isin(".", "!", "?")).alias("truncated"),
    )
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("first")).toDF("c", "r", "d", "first")
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    rows = rows.join(first, same).withColumn("repeated", F.col("first") < F.col("place"))
    stretch = F.coalesce(F.expr(f"turn div {STRETCH}"), F.lit(-1 << 62)).alias("stretch")
    return rows.groupBy("conv_id", stretch).agg(F.sort_array(F.collect_list(F.struct("place", "role", "text", "blank", "repeated", "truncated"))).alias("turns"))


SHAPE = """array_join(transform(turns, (t, i) -> concat(
    rpad(left(t.role, 1), 1, ' '),
    CASE WHEN t.blank THEN 'b'
         WHEN t.repeated OR struct(t.place, t.role, t.text) <=> struct(get(turns, i - 1).place, get(turns, i - 1).role, get(turns, i - 1).text) THEN 'd'
         WHEN t.truncated THEN 't'
         ELSE '.' END)), '')"""
WAYS = "array<struct<start int, end int, cost long, edits string>>"


def _solve(batches):
    for batch in batches:
        shapes = batch["shape"].to_pylist()
        known = {shape: ways_through(shape) for shape in set(shapes)}
        found = [known[shape] for shape in shapes]
        ways = [[dict(zip(("start", "end", "cost", "edits"), way, strict=True)) for way in some] for some in found]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ways, kind)], [*batch.schema.names, "ways"])


def _join(batches):
    for batch in batches:
        rows = []
        for parts in batch["parts"].to_pylist():
            cost, path = joined([[tuple(way.values()) for way in part["ways"]] for part in parts])
            shape = "".join(part["ends"] for part in parts)
            across = sum(shape[i : i + 2] not in LEGAL for i in range(1, len(shape) - 1, 2))
            edits = [{"stretch": part["stretch"], "state": state, "edits": own} for part, (state, own) in zip(parts, path, strict=True)]
            rows.append({"cost": cost, "across": across, "edits": edits})
        kind = pa.struct([("cost", pa.int64()), ("across", pa.int64()), ("edits", pa.list_(pa.struct([("stretch", pa.int64()), ("state", pa.int32()), ("edits", pa.string())])))])
        yield pa.RecordBatch.from_arrays([*batch.drop_columns("parts").columns, *pa.array(rows, kind).flatten()], [*(n for n in batch.schema.names if n != "parts"), "cost", "across", "edits"])


def _apply(batches):
    for batch in batches:
        columns = (batch[c].to_pylist() for c in ("state", "edits", "turns"))
        done = [apply_edits(state, edits, [(t["role"], t["text"]) for t in turns]) for state, edits, turns in zip(*columns, strict=True)]
        repaired = [[{"role": role, "text": text} for role, text in some] for some in done]
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        yield pa.RecordBatch.from_arrays([*batch.select(["conv_id", "stretch", "edits"]).columns, pa.array(repaired, kind)], ["conv_id", "stretch", "edits", "repaired"])


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): what is wrong, and the cheapest repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault, and ``illegal`` counts
    neighbours whose roles may not follow each other.  ``cost`` and ``audit``
    state the repair, one letter for each edit (Keep, Rerole, Delete, Insert);
    among repairs of the same cost the first in ASCII order is taken.
    ``repaired`` has the roles and texts that result.

    Turns are taken by number, those without one first, and equal numbers by
    role and text.  A null role or text counts as one space.  Null ``conv_id``
    form one conversation.  ``conversations`` may name more by ``conv_id``;
    those without turns have nothing wrong, an empty audit and no turns.
    Other columns are left out.
    """
    parts = stored(_stretches(turns), "conversations")
    number = F.expr("transform(turns, t -> t.place.turn)")
    known = F.array_distinct(F.array_compact(number))
    shaped = parts.select("conv_id", "stretch", F.expr(SHAPE).alias("shape"), F.size(known).alias("numbers"), F.array_min(known).alias("least"), F.array_max(known).alias("most"))
    solved = shaped.mapInArrow(_solve, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, stretch long, shape string, numbers int, least long, most long, ways {WAYS}")
    count = lambda fault: F.sum(F.expr(f"size(filter(sequence(1, length(shape) div 2), i -> substr(shape, 2 * i, 1) = '{fault}'))")).cast("long")
    inside = F.expr("size(filter(sequence(1, length(shape) div 2), i -> i > 1 AND concat(substr(shape, 2 * i - 3, 1), substr(shape, 2 * i - 1, 1)) NOT IN ('su', 'ua', 'au')))")
    ends = F.concat(F.substring("shape", 1, 1), F.expr("substr(shape, length(shape) - 1, 1)")).alias("ends")
    whole = solved.groupBy("conv_id").agg(
        F.coalesce(F.max("most") - F.min("least") + 1 - F.sum("numbers"), F.lit(0)).cast("long").alias("gaps"),
        count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"), F.sum(inside).cast("long").alias("illegal"),
        F.sort_array(F.collect_list(F.struct("stretch", ends, "ways"))).alias("parts"),
    )
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal"]
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in counts)}, cost long, across long, edits array<struct<stretch long, state int, edits string>>"
    repairs = stored(whole.mapInArrow(_join, schema), "conversations")
    chosen = repairs.select(F.col("conv_id").alias("c"), F.inline("edits")).withColumnRenamed("stretch", "s")
    edited = parts.join(chosen, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("stretch") == F.col("s"))).select("conv_id", "stretch", "state", "edits", "turns")
    edited = edited.mapInArrow(_apply, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, stretch long, edits string, repaired array<struct<role string, text string>>")
    in_order = F.sort_array(F.collect_list(F.struct("stretch", "edits", "repaired")))
    result = edited.groupBy("conv_id").agg(in_order.alias("done")).select(
        F.col("conv_id").alias("c"), F.array_join("done.edits", "").alias("audit"), F.flatten("done.repaired").alias("repaired")
    )
    found = repairs.join(result, F.col("conv_id").eqNullSafe(F.col("c"))).select("conv_id", *counts[:-1], (F.col("illegal") + F.col("across")).alias("illegal"), "cost", "audit", "repaired")
    if conversations is None:
        return found
    asked = conversations.select(F.col("conv_id").alias("asked")).distinct()
    everything = asked.join(found, F.col("asked").eqNullSafe(F.col("conv_id")), "full")
    return everything.select(
        F.coalesce("asked", "conv_id").alias("conv_id"), *(F.coalesce(c, F.lit(0)).alias(c) for c in (*counts, "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired", F.array().cast("array<struct<role string, text string>>")).alias("repaired"),
    )
