"""Cheapest repair of conversations with blank, repeated, cut-off or misplaced turns.

A repaired conversation may open with a system turn; then user and assistant
turns alternate, beginning with the user and ending with the assistant. Turns
are kept, deleted, given the other role, or inserted without text. Depth-first
branch-and-bound finds the cheapest edits: lower bounds on the turns still to
come, the best repair so far, and a table of the least cost at which each
(turn, role before it) was reached cut off whatever can't be better.

A conversation is searched in blocks of turns, once for each role that may
stand before a block, so even one that holds most of the turns is shared by
many tasks; only edit letters, never texts, meet to choose between the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.llm.workspace import Workspace

#: Turns that are searched together, as a power of two.
BLOCK_BITS = 6

RIGHT, BLANK, DUPLICATE, TRUNCATED = range(4)
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3

#: What stands before a turn: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER_KEPT = {
    (START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT,
}
#: Cost of the inserts that end a conversation properly.
ENDING = {START: 0, ASSISTANT: 0, USER: INSERT, SYSTEM: 2 * INSERT}
#: Whatever stands last, going on from it costs at most this much more than from elsewhere:
#: a kept system turn deleted (4) and one turn inserted (3).
MARGIN = DELETE + INSERT

#: White space as it counts in texts: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"\x20\x09-\x0D"


class Route(NamedTuple):
    """The cheapest edits of a block that lead from ``entry`` to ``exit``, of equals the first in ASCII order."""

    entry: int
    exit: int
    cost: int
    audit: str


def expected(before: int) -> int:
    return ASSISTANT if before == USER else USER


def cheapest_routes(initials: list[str], faults: list[int], entry: int) -> list[Route]:
    """Branch-and-bound over the turns of one block; no insert stands after its last turn."""
    size = len(initials)
    needed = [DELETE if f in (BLANK, DUPLICATE) else CUT_OFF if f == TRUNCATED else 0 for f in faults]
    bounds = [0] * (size + 1)
    for i in range(size - 1, -1, -1):
        bounds[i] = bounds[i + 1] + min(DELETE, needed[i] + (0 if initials[i] in ("s", "u", "a") else REROLE))
    # A first repair without search: wrong roles are changed where they stand.
    incumbent, before = 0, entry
    for initial, fault, cost in zip(initials, faults, needed, strict=True):
        incumbent += cost
        if fault not in (BLANK, DUPLICATE):
            after = AFTER_KEPT.get((before, initial))
            incumbent += 0 if after else REROLE
            before = after or expected(before)

    best: dict[int, Route] = {}
    reached: dict[tuple[int, int], int] = {}
    stack = [(0, entry, 0, "")]
    while stack:
        i, before, cost, audit = stack.pop()
        if cost + bounds[i] > incumbent + MARGIN or reached.get((i, before), cost + 1) <= cost:
            continue
        reached[i, before] = cost
        if i == size:
            best[before] = Route(entry, before, cost, audit)
            incumbent = min(incumbent, cost)
            continue
        # The last one pushed is tried first, so equally cheap edits come up in ASCII order.
        if faults[i] not in (BLANK, DUPLICATE):
            stack.append((i + 1, expected(before), cost + REROLE + needed[i], audit + "R"))
            if (before, initials[i]) in AFTER_KEPT:
                stack.append((i + 1, AFTER_KEPT[before, initials[i]], cost + needed[i], audit + "K"))
        stack.append((i, expected(before), cost + INSERT, audit + "I"))
        stack.append((i + 1, before, cost + DELETE, audit + "D"))
    return list(best.values())


def join_routes(blocks: list[list[Route]]) -> tuple[int, list[tuple[int, str]]]:
    """Cost of the cheapest way through all blocks, and each block's entry and edits on it.

    Two ways to the end of a block differ before either ends, so their order in
    ASCII stays the same whatever follows; a rank is all that has to be kept.
    """
    front = {START: (0, 0, None)}
    for routes in blocks:
        found: dict[int, tuple] = {}
        for entry, exit_, cost, audit in routes:
            if entry in front:
                before, rank, way = front[entry]
                option = (before + cost, rank, audit, (entry, audit, way))
                if exit_ not in found or option[:3] < found[exit_][:3]:
                    found[exit_] = option
        order = sorted(found, key=lambda last: found[last][1:3])
        front = {last: (found[last][0], rank, found[last][3]) for rank, last in enumerate(order)}
    last = min(front, key=lambda x: (front[x][0] + ENDING[x], front[x][1]))
    cost, _, way = front[last]
    chosen = []
    while way:
        entry, audit, way = way
        chosen.append((entry, audit))
    chosen.reverse()
    if chosen and ENDING[last]:
        chosen[-1] = (chosen[-1][0], chosen[-1][1] + "I" * (ENDING[last] // INSERT))
    return cost + ENDING[last], chosen


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        routes, illegal = [], []
        for turns in batch.column("turns").to_pylist():
            initials, faults = [t["initial"] for t in turns], [t["fault"] for t in turns]
            routes.append([r._asdict() for entry in range(4) for r in cheapest_routes(initials, faults, entry)])
            illegal.append(sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)))
        firsts, lasts = ([t[i]["initial"] for t in batch.column("turns").to_pylist()] for i in (0, -1))
        columns = [batch.column("conv_id"), batch.column("block"), pa.array(routes, ROUTES), pa.array(illegal, pa.int64()), pa.array(firsts, pa.string()), pa.array(lasts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "block", "routes", "illegal", "first", "last"])


ROUTES = pa.list_(pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
EDITS = pa.list_(pa.struct([("block", pa.int64()), ("entry", pa.int32()), ("audit", pa.string())]))


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs, illegal, edits = [], [], []
        for blocks in batch.column("blocks").to_pylist():
            cost, chosen = join_routes([[Route(**r) for r in b["routes"]] for b in blocks])
            borders = sum(a["last"] + b["first"] not in ("su", "ua", "au") for a, b in zip(blocks, blocks[1:], strict=False))
            costs.append(cost)
            illegal.append(borders + sum(b["illegal"] for b in blocks))
            edits.append([{"block": b["block"], "entry": e, "audit": a} for b, (e, a) in zip(blocks, chosen, strict=True)])
        columns = [batch.column("conv_id"), pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()), pa.array(edits, EDITS)]
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "illegal", "cost", "edits"])


def edited(turns: list[dict], entry: int, audit: str) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each turn that a block's edits leave or insert."""
    before, waiting = entry, iter(turns)
    for edit in audit:
        turn = None if edit == "I" else next(waiting)
        if edit == "K":
            before = AFTER_KEPT[before, turn["role"][:1]]
            yield edit, turn["role"], turn["text"]
        elif edit != "D":
            before = expected(before)
            yield edit, "user" if before == USER else "assistant", turn["text"] if turn else ""


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            block = batch.slice(i, 1).to_pylist()[0]
            rows = list(edited(block["turns"], block["entry"], block["audit"]))
            edits, roles, texts = zip(*rows, strict=True) if rows else ((), (), ())
            ids = pa.array([block["conv_id"]] * len(rows), batch.schema.field("conv_id").type)
            places = pa.array([(block["block"] << BLOCK_BITS + 2) + k for k in range(len(rows))], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [ids, places, pa.array(edits, pa.string()), pa.array(roles, pa.string()), pa.array(texts, pa.string())],
                names=["conv_id", "place", "edit", "role", "text"],
            )


class Repair(NamedTuple):
    """``conversations``: faults, cost and edits of each; ``turns``: the repaired turns in the order of ``place``."""

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Faults of every conversation in ``turns`` (conv_id, turn, role, text), and its cheapest repair.

    Turns come in the order of ``turn``, NULL first; equal ones by role and text.
    A NULL role or text counts as one space, and a NULL ``conv_id`` names one more
    conversation. The first fault of a turn counts: blank, duplicate (role and text
    stood earlier in the conversation), truncated (the last character that isn't
    white space is none of ``.!?``). Further columns are ignored.

    ``conversations`` has one row for each conversation: conv_id, gaps (turn numbers
    missing between the least and the largest), blank, duplicate, truncated, illegal
    (neighbouring roles that can't follow each other), cost and audit (letters of the
    edits in order: Keep, Delete, Rerole, Insert; of equally cheap ones the least in
    ASCII order). An empty table gives none.
    """
    work = Workspace(turns.sparkSession)
    order = [F.col("conv_id"), F.asc_nulls_first("turn"), F.col("role"), F.col("text")]
    filled = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    placed = work.store(
        filled.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    ).withColumn("block", F.shiftright("place", BLOCK_BITS))

    same = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    light = placed.select(
        "conv_id", "turn", "place", "block", F.substring("role", 1, 1).alias("initial"), same.alias("same"),
        (~F.col("text").rlike(f"[^{SPACES}]")).alias("blank"), (~F.col("text").rlike(rf"[.!?][{SPACES}]*\z")).alias("cut_off"),
    )
    firsts = light.groupBy("conv_id", "same").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = F.when(F.col("blank"), BLANK).when(F.col("new").isNull(), DUPLICATE).when(F.col("cut_off"), TRUNCATED).otherwise(RIGHT)
    judged = work.store(light.join(firsts, "place", "left").select("conv_id", "turn", "place", "block", "initial", fault.alias("fault")))

    id_type = turns.schema["conv_id"].dataType.simpleString()
    routes = "array<struct<entry: int, exit: int, cost: bigint, audit: string>>"
    blocks = (
        judged.groupBy("conv_id", "block")
        .agg(F.sort_array(F.collect_list(F.struct("place", "initial", "fault"))).alias("turns"))
        .mapInArrow(_search, f"conv_id {id_type}, block bigint, routes {routes}, illegal bigint, first string, last string")
    )
    chosen = work.store(
        blocks.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("block", "illegal", "first", "last", "routes"))).alias("blocks"))
        .mapInArrow(_choose, f"conv_id {id_type}, illegal bigint, cost bigint, edits array<struct<block: bigint, entry: int, audit: string>>")
    )
    counts = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(name) for f, name in ((BLANK, "blank"), (DUPLICATE, "duplicate"), (TRUNCATED, "truncated"))),
    )
    conversations = (
        counts.withColumnRenamed("conv_id", "id")
        .join(chosen, F.col("id").eqNullSafe(F.col("conv_id")))
        .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.array_join("edits.audit", "").alias("audit"))
    )
    edits = chosen.select(F.col("conv_id").alias("id"), F.inline("edits")).withColumnRenamed("block", "of")
    texts = placed.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))
    repaired = (
        texts.join(edits, F.col("id").eqNullSafe(F.col("conv_id")) & (F.col("of") == F.col("block")))
        .select("conv_id", "block", "turns", "entry", "audit")
        .mapInArrow(_edit, f"conv_id {id_type}, place bigint, edit string, role string, text string")
    )
    return Repair(conversations, repaired)
