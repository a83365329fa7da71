"""Repairs conversations so that an optional system turn is followed by pairs of user and assistant turns.

Every row of a conversation may be kept, given another role or deleted, and empty turns may be
inserted; each edit has a cost. A repair is a derivation: an item says that the rows from some
place on can be completed from some state, and an edit derives one item from another. Knuth's
agenda finalises items from the end of the conversation to its start, always the one with the
lowest (cost, audit) first, so the first derivation of the goal is the lightest.

The rows of all conversations are sorted once into ranges. Long conversations are derived in
blocks, each for every pair of states at its two ends, and the blocks are chained afterwards. So
no task holds the texts of a conversation, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.session import stored

SPACE = "\x20\t\n\x0b\f\r"
#: What has been said so far: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: For the initial of a role, the states before it by the state after it.
BEFORE = {"s": {SYSTEM: [START]}, "u": {USER: [START, SYSTEM, ASSISTANT]}, "a": {ASSISTANT: [USER]}}
SPOKEN = BEFORE["u"] | BEFORE["a"]
ROLES = {USER: "user", ASSISTANT: "assistant"}
INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
#: What it takes to end a conversation in each state.
ENDS = {START: (0, ""), ASSISTANT: (0, ""), USER: (INSERT, "I"), SYSTEM: (2 * INSERT, "II")}
LEGAL = {"su", "ua", "au"}
#: Rows are derived in blocks of 2 to this power; blocks below ``SHORT`` rows wait for their neighbours.
BLOCK_BITS, SHORT = 14, 1024


def lightest(codes: str, ends: dict[int, int], wanted: set[int]) -> dict[int, tuple[int, str, int]]:
    """Lightest repairs of some rows: cost, audit and last state, by the state before the first row.

    States from which nothing leads to ``ends`` are left out. ``codes`` has two letters for each row: the initial of its role and its fault (``b``lank,
    ``d``uplicate, ``t``runcated or ``-``). ``ends`` has the cost of whatever follows, by state.
    From one state an edit leads to one other, so equal costs are decided by the edit's letter
    alone, and an item is only ever reached with more cost, or from a row further on.
    """
    last = len(codes) // 2
    agenda = [(cost, 0, "", last, state, -1) for state, cost in ends.items()]
    heapify(agenda)
    found, left = {}, set(wanted)
    while agenda and left:
        cost, steps, edit, at, state, onward = heappop(agenda)
        if (at, state) in found:
            continue
        found[at, state] = cost, edit, onward
        if at == 0:
            left.discard(state)
        if at < last:
            for before in SPOKEN.get(state, ()):
                heappush(agenda, (cost + INSERT, steps, "I", at, before, state))
        if at:
            role, fault = codes[2 * at - 2], codes[2 * at - 1]
            heappush(agenda, (cost + DELETE, steps + 1, "D", at - 1, state, state))
            if fault not in "bd":
                kept = cost + (TRUNCATED if fault == "t" else 0)
                for before in BEFORE.get(role, {}).get(state, ()):
                    heappush(agenda, (kept, steps + 1, "K", at - 1, before, state))
                for before in SPOKEN.get(state, ()):
                    heappush(agenda, (kept + REROLE, steps + 1, "R", at - 1, before, state))
    out = {}
    for state in set(wanted) - left:
        at, here, audit = 0, state, []
        while found[at, here][2] >= 0:
            _, edit, onward = found[at, here]
            audit.append(edit)
            at, here = at + (edit != "I"), onward
        out[state] = found[0, state][0], "".join(audit), here
    return out


def chained(blocks: list[dict]) -> tuple[int, list[str], list[int]]:
    """Cost of the lightest repair of consecutive blocks, and each block's audit and first state."""
    ends, choices = {state: cost for state, (cost, _) in ENDS.items()}, []
    for i in reversed(range(len(blocks))):
        if blocks[i]["spans"]:
            best = {}
            for span in blocks[i]["spans"]:
                one = (span["cost"] + ends[span["last"]], span["audit"], span["last"])
                best[span["first"]] = min(one, best.get(span["first"], one))
        else:
            best = lightest(blocks[i]["codes"], ends, {START} if i == 0 else set(ENDS))
        choices.append(best)
        ends = {state: one[0] for state, one in best.items()}
    state, audits, firsts = START, [], []
    for best in reversed(choices):
        firsts.append(state)
        _, audit, state = best[state]
        audits.append(audit)
    audits[-1] += ENDS[state][1]
    return ends[START], audits, firsts


def _derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Derives long blocks for each state at their ends."""
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
    for batch in batches:
        for i in range(len(batch)):
            codes, spans = batch.column("codes")[i].as_py(), []
            if len(codes) >= 2 * SHORT:
                for last in ENDS:
                    found = lightest(codes, {last: 0}, set(ENDS))
                    spans += [{"first": first, "last": last, "cost": cost, "audit": audit} for first, (cost, audit, _) in found.items()]
            initials = codes[::2]
            illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
            row = batch.slice(i, 1)
            yield pa.RecordBatch.from_arrays([*row.columns, pa.array([spans], kind), pa.array([illegal])], [*row.schema.names, "spans", "illegal"])


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains the blocks of each conversation."""
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    part = pa.list_(pa.struct([("at", pa.int64()), ("state", pa.int32()), ("codes", pa.string()), ("audit", pa.string())]))
    for batch in batches:
        numbers, audits, parts = [], [], []
        for blocks in batch.column("blocks"):
            blocks = blocks.as_py()
            cost, edits, firsts = chained(blocks)
            turns, low, high, before, illegal = 0, None, None, None, 0
            for b in blocks:
                if b["low"] is not None:
                    turns += b["turns"] - (b["low"] == high)
                    low, high = b["low"] if low is None else low, b["high"]
                illegal += b["illegal"] + (before is not None and before + b["codes"][0] not in LEGAL)
                before = b["codes"][-2]
            faults = [sum(b["codes"][1::2].count(f) for b in blocks) for f in "bdt"]
            numbers.append([0 if low is None else high - low + 1 - turns, *faults, illegal, cost])
            audits.append("".join(edits))
            parts.append([{"at": b["at"], "state": state, "codes": b["codes"], "audit": audit} for b, state, audit in zip(blocks, firsts, edits)])
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *[pa.array(c, pa.int64()) for c in zip(*numbers)], pa.array(audits), pa.array(parts, part)], ["conv_id", *names, "audit", "parts"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit of a part: the row it concerns, and the role it gives to a turn."""
    for batch in batches:
        for i in range(len(batch)):
            at, state, codes, audit = (batch.column(c)[i].as_py() for c in ("at", "state", "codes", "audit"))
            ats, steps, roles, row, step = [], [], [], 0, 0
            for edit in audit:
                role = None
                if edit in "IR":
                    state = ASSISTANT if state == USER else USER
                    role = ROLES[state]
                elif edit == "K":
                    state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[codes[2 * row]]
                ats.append(at + row)
                steps.append(step)
                roles.append(role)
                row, step = (row, step + 1) if edit == "I" else (row + 1, 0)
            same = pa.array([batch.column("conv_id")[i].as_py()] * len(ats), batch.column("conv_id").type)
            yield pa.RecordBatch.from_arrays([same, pa.array(ats, pa.int64()), pa.array(steps, pa.int64()), pa.array(list(audit), pa.string()), pa.array(roles, pa.string())], ["conv_id", "at", "step", "edit", "role"])


def in_order(conversations: DataFrame) -> DataFrame:
    """The rows of all conversations with ``at``, which numbers them in order: without gaps inside a range.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out, and a null role
    or text becomes one space. Rows without a turn come first. Rows of one turn are in order of
    role and of the first 200 characters of the text, then as they stand in the table.
    """
    space = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    rows = stored(conversations.select("conv_id", "turn", space("role"), space("text"), F.monotonically_increasing_id().alias("row")), "turns")
    order = ["conv_id", "turn", "role", "start", "row"]
    rows = rows.withColumn("start", F.substring("text", 1, 200)).repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(rows.select("conv_id", F.monotonically_increasing_id().alias("at"), "turn", "role", "text"), "turns-in-order")


def _with_codes(turns: DataFrame) -> DataFrame:
    """Adds ``codes``: initial and first fault of each turn."""
    size = lambda c: F.coalesce(F.length(c), F.lit(-1)).cast("string")
    conv = F.col("conv_id").cast("string")
    same = F.md5(F.concat_ws(":", size(conv), conv, size(F.col("role")), "role", "text"))
    said = F.rtrim("text", F.lit(SPACE))
    fault = F.when(said == "", "b").when(F.right(said, F.lit(1)).isin(".", "!", "?"), "-").otherwise("t")
    initial = F.left("role", F.lit(1))
    turns = turns.select("conv_id", "at", "turn", same.alias("same"), F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"), fault.alias("fault"))
    again = turns.groupBy("same").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    turns = turns.join(again, "same", "left")
    fault = F.when((F.col("fault") != "b") & (F.col("at") > F.col("first")), "d").otherwise(F.col("fault"))
    return turns.select("conv_id", "at", "turn", F.concat("initial", fault).alias("codes"))


def repairs(turns: DataFrame) -> DataFrame:
    """The lightest repair of each conversation, from the rows that ``in_order`` returns.

    Returns ``conv_id``; ``gaps`` (turn numbers missing between the first and the last); the
    number of ``blank`` turns, of ``duplicate`` ones (role and text seen earlier) and of
    ``truncated`` ones (no full stop, exclamation or question mark at the end), each turn counted
    with its first fault; ``illegal`` (neighbours whose roles may not follow each other); the
    repair's ``cost``; ``audit``, its edits in order (``K``eep, ``R``erole, ``D``elete, ``I``nsert),
    the least in ASCII of the cheapest; and ``parts``, which ``repaired`` turns into rows.

    Roles count by their initial. Blank and duplicate turns are deleted. Without turns, as when all
    are deleted, a conversation is in order.
    """
    block = F.shiftright("at", BLOCK_BITS)
    row = F.struct("at", "codes", "turn")
    blocks = _with_codes(turns).groupBy("conv_id", block.alias("block")).agg(F.array_sort(F.collect_list(row)).alias("rows"))
    numbers = F.array_compact(F.array_distinct("rows.turn"))
    blocks = blocks.select(
        "conv_id", F.col("rows")[0]["at"].alias("at"), F.array_join("rows.codes", "").alias("codes"),
        F.array_min(numbers).alias("low"), F.array_max(numbers).alias("high"), F.size(numbers).cast("long").alias("turns"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    number = turns.schema["turn"].dataType.simpleString()
    spans = "spans array<struct<first: int, last: int, cost: long, audit: string>>, illegal long"
    blocks = blocks.mapInArrow(_derived, f"conv_id {kind}, at long, codes string, low {number}, high {number}, turns long, {spans}")
    joined = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "codes", "low", "high", "turns", "spans", "illegal"))).alias("blocks"))
    counts = ", ".join(f"{c} long" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    parts = "array<struct<at: long, state: int, codes: string, audit: string>>"
    return stored(joined.mapInArrow(_planned, f"conv_id {kind}, {counts}, audit string, parts {parts}"), "repairs")


def repaired(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``at``, ``step`` (both give their order), ``role`` and ``text``.

    Inserted turns have an empty text.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    parts = repairs.select("conv_id", F.explode("parts").alias("part")).select("conv_id", "part.*")
    edits = parts.mapInArrow(_edited, f"conv_id {kind}, at long, step long, edit string, role string").where("edit <> 'D'")
    edits = stored(edits, "edits")
    said = turns.select(F.col("at").alias("of"), F.col("role").alias("own"), "text")
    kept = edits.where("edit <> 'I'").join(said, F.col("at") == F.col("of")).select("conv_id", "at", "step", F.coalesce("role", "own").alias("role"), "text")
    return kept.union(edits.where("edit = 'I'").select("conv_id", "at", "step", "role", F.lit("").alias("text")))


def checksums(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` (lowercase hex) of each conversation written as lines ``role:text``.

    A checksum takes its bytes in order, so one task reads all turns of a conversation; it streams
    them and holds none.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, sha, known = None, None, False
        for batch in batches:
            done = []
            for own, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if known and own == conv:
                    sha.update(b"\n")
                else:
                    if known:
                        done.append((conv, sha.hexdigest()))
                    conv, sha, known = own, hashlib.sha256(), True
                sha.update(f"{role}:{text}".encode())
            kind = batch.column("conv_id").type
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([s for _, s in done], pa.string())], ["conv_id", "sha256"])
        if known:
            yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([sha.hexdigest()])], ["conv_id", "sha256"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.repartition("conv_id").sortWithinPartitions("conv_id", "at", "step").select("conv_id", "role", "text")
    return rows.mapInArrow(digest, f"conv_id {kind}, sha256 string")
