"""Repair of conversation structure with the fewest edits, by checkpointed dynamic programming.

A conversation should be an optional system turn, then user and assistant in turn. Turns
are kept (K), deleted (D), given another role (R) or inserted (I). A backward pass finds the
cost of what is left from each state, but stores it only at checkpoints, about as many as
the square root of the longest conversation's length. The forward pass recomputes one
block at a time and writes its edits. Blocks are rows of a table, so a very long
conversation is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.storage import stored

KEEP, RELABEL, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
LEAST_BLOCK_BITS = 8
FAR = 1 << 60
ARROW = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(),
         "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
WHITE = " \t\n\v\f\r"

# States by the last role written: none yet, system, user, assistant. An inserted or
# relabelled turn gets the role that has to come next.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
AFTER = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER,
         ("a", USER): ASSISTANT}
# What is still to be inserted after the last turn; a conversation may be empty.
AT_END = (0, 2 * INSERT, INSERT, 0)


def _edits(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of the edits that use up a turn.

    A turn is written as its role's initial, ``x`` for an unknown role, as a capital if the text is
    truncated; or as ``b`` (blank) or ``d`` (duplicate), which have to go.
    """
    yield "D", DELETE, state
    if turn not in "bd":
        extra = TRUNCATED if turn.isupper() else 0
        kept = AFTER.get((turn.lower(), state))
        if kept is not None:
            yield "K", KEEP + extra, kept
        yield "R", RELABEL + extra, NEXT[state]


EDITS = {turn: [list(_edits(turn, state)) for state in range(4)] for turn in "suaxSUAXbd"}


def costs_before(turns: str, after: Sequence[int]) -> list[tuple[int, ...]]:
    """Least cost from each state, before every turn and after the last one."""
    out = [tuple(after)]
    for turn in reversed(turns):
        later = out[-1]
        cost = [min(c + later[to] for _, c, to in EDITS[turn][state]) for state in range(4)]
        user, assistant = cost[USER], cost[ASSISTANT]
        cost[USER], cost[ASSISTANT] = min(user, INSERT + assistant), min(assistant, INSERT + user)
        for state in (START, SYSTEM):
            cost[state] = min(cost[state], INSERT + cost[USER])
        out.append(tuple(cost))
    return out[::-1]


def walk(turns: str, after: Sequence[int], state: int, last: bool) -> tuple[str, int]:
    """The cheapest edits of a block and the state they lead to; of equal ones the first in ASCII order."""
    costs, out, at = costs_before(turns, after), [], 0
    while at < len(turns) or last and after[state]:
        here = costs[at][state]
        options = [(edit, cost, to, 1) for edit, cost, to in EDITS[turns[at]][state]] if at < len(turns) else []
        options.append(("I", INSERT, NEXT[state], 0))
        edit, _, state, used = min(o for o in options if o[1] + costs[at + o[3]][o[2]] == here)
        out.append(edit)
        at += used
    return "".join(out), state


@lru_cache(maxsize=100_000)
def _crossing(turns: str) -> list[int]:
    """Cost of getting through a block from each state to each state."""
    ends = [costs_before(turns, [0 if s == to else FAR for s in range(4)])[0] for to in range(4)]
    return [ends[to][state] for state in range(4) for to in range(4)]


@lru_cache(maxsize=100_000)
def _walks(turns: str, after: tuple[int, ...], last: bool) -> tuple[list[str], list[int]]:
    """Edits and final state from each state in which a block can be entered."""
    found = [walk(turns, after, state, last) for state in range(4)]
    return [f[0] for f in found], [f[1] for f in found]


def _checkpoints(chain: list[dict]) -> list[tuple]:
    """The costs after each block of a conversation, from its last block backwards."""
    after, out = list(AT_END), []
    for k, link in enumerate(reversed(chain)):
        out.append((link["block"], after, k == 0))
        cross = link["crossing"]
        after = [min(cross[4 * state + to] + after[to] for to in range(4)) for state in range(4)]
    return out


def _entries(chain: list[dict]) -> list[tuple]:
    """The state in which each block is entered, from the first block on."""
    state, out = START, []
    for link in chain:
        out.append((link["block"], state))
        state = link["leaves"][state]
    return out


def _batch(rows: Sequence[tuple], schema: str) -> pa.RecordBatch:
    """Rows as an Arrow batch of the columns that ``schema`` names."""
    fields = [part.split(" ") for part in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, ARROW[kind]) for column, (_, kind) in zip(zip(*rows), fields)],
                                      [name for name, _ in fields])


def _mapped(df: DataFrame, row: Callable[[dict], list[tuple]], schema: str) -> DataFrame:
    """``df`` with each row replaced by the rows that ``row`` makes of it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [made for given in batch.to_pylist() for made in row(given)]
            if found:
                yield _batch(found, schema)

    return df.mapInArrow(run, schema)


def _chains(blocks: DataFrame, column: str) -> DataFrame:
    """One row per conversation with ``column`` of its blocks in order."""
    return blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", column))).alias("chain"))


def _spelled(block: dict) -> list[tuple]:
    """A block's edits as rows: each with its turn's place and row, its cost, and a new role if it has one."""
    state, at, out = block["state"], 0, []
    for step, edit in enumerate(block["walks"][state]):
        place = block["places"][min(at, len(block["places"]) - 1)]
        if edit == "I":
            state, row, turn, cost = NEXT[state], None, None, INSERT
        else:
            row, turn = block["rows"][at], block["turns"][at]
            cost, state = next((c, to) for e, c, to in EDITS[turn][state] if e == edit)
            at += 1
        role = {USER: "user", ASSISTANT: "assistant"}[state] if edit in "IR" else None
        out.append((block["conv_id"], place, step, edit, turn, cost, role, row))
    return out


def _plan(turns: DataFrame) -> DataFrame:
    """(conv_id, place, step, edit, code, cost, new_role, row) for turns (conv_id, place, row, code)."""
    longest = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 1
    bits = max(LEAST_BLOCK_BITS, (longest.bit_length() + 1) // 2)
    listed = (turns.groupBy("conv_id", F.shiftright("place", bits).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("place", "row", "code"))).alias("of")))
    blocks = stored(_mapped(
        listed.select("conv_id", "block", F.array_join("of.code", "").alias("turns"), "of.place", "of.row"),
        lambda b: [(b["conv_id"], b["block"], b["turns"], b["place"], b["row"], _crossing(b["turns"]))],
        "conv_id long, block long, turns string, places array<long>, rows array<long>, crossing array<long>"), "turn-blocks")
    ends = _mapped(_chains(blocks, "crossing"), lambda c: [(c["conv_id"], *end) for end in _checkpoints(c["chain"])],
                   "conv_id long, block long, after array<long>, last boolean")
    walked = stored(_mapped(
        blocks.select("conv_id", "block", "turns").join(ends, ["conv_id", "block"]),
        lambda b: [(b["conv_id"], b["block"], *_walks(b["turns"], tuple(b["after"]), b["last"]))],
        "conv_id long, block long, walks array<string>, leaves array<long>"), "block-walks")
    entered = _mapped(_chains(walked, "leaves"), lambda c: [(c["conv_id"], *entry) for entry in _entries(c["chain"])],
                      "conv_id long, block long, state long")
    whole = blocks.drop("crossing").join(walked.drop("leaves"), ["conv_id", "block"]).join(entered, ["conv_id", "block"])
    return _mapped(whole, _spelled, "conv_id long, place long, step long, edit string, code string, cost long, "
                                    "new_role string, row long")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The edits that turn each conversation into a well-formed one, one row per edit.

    ``rows`` holds (conv_id, turn, role, text), ordered by turn, nulls first; rows of the
    same turn by role and text. A turn without a visible character is ``blank``, one whose
    role and text came before is ``duplicate``: both are deleted. One that doesn't end in
    a full stop, exclamation or question mark is ``truncated`` and costs extra if it stays.

    Returns ``conv_id``, ``place`` and ``step`` (the order of edits), ``edit``, ``fault``, ``cost``,
    the ``turn``, ``old_role`` and ``text`` edited, and the ``role`` it has afterwards. Inserted
    turns have an empty text, no ``turn`` and no ``old_role``; deleted ones no ``role``. Null texts
    and roles count as empty, and an empty or unknown role can't be kept. Rows without a
    conv_id belong to no conversation and are left out. Long texts are never cut. Other
    columns are ignored; an empty table gives no rows.
    """
    turns = stored(rows.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("row", F.monotonically_increasing_id()), "conversation-turns")
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "start", "digest", "row"]
    # Texts stay where they are: their first characters and a digest are enough to sort by.
    placed = stored(turns.select(
        "conv_id", "turn", "row", "role", F.left("text", F.lit(40)).alias("start"),
        F.unhex(F.sha2(F.encode("text", "UTF-8"), 256)).alias("digest"),
        F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1)).alias("end"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id()), "turn-order")
    first = placed.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place"))
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = (F.when(F.col("end") == "", "b").when(F.col("first").isNull(), "d")
            .when(F.col("end").isin(".", "!", "?"), known).otherwise(F.upper(known)))
    coded = stored(placed.join(first.select("place", F.lit(True).alias("first")), "place", "left")
                   .select("conv_id", "place", "row", code.alias("code")), "turn-codes")
    fault = (F.when(F.col("code") == "b", "blank").when(F.col("code") == "d", "duplicate")
             .when(F.col("code") != F.lower("code"), "truncated"))
    role = F.coalesce("new_role", F.when(F.col("edit") == "K", F.col("role")))
    return _plan(coded).join(turns.drop("conv_id"), "row", "left").select(
        "conv_id", "place", "step", "edit", fault.alias("fault"), "cost", "turn", F.col("role").alias("old_role"),
        role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))


class _Summary:
    """What the edits of one conversation add up to; takes them in order and holds no text."""

    def __init__(self, conv_id: int):
        self.conv_id, self.first, self.last = conv_id, None, None
        self.distinct = self.illegal = self.cost = self.lines = 0
        self.faults, self.audit, self.before = dict.fromkeys(("blank", "duplicate", "truncated"), 0), [], None
        self.digest = hashlib.sha256()

    def add(self, edit: str, fault: str | None, cost: int, turn: int | None, old_role: str | None,
            role: str | None, text: str) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != "I":
            if self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = old_role[:1]
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.distinct += 1
                self.first, self.last = turn if self.first is None else self.first, turn
        if edit != "D":
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit),
                self.digest.hexdigest())


def summarise_repairs(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conv_id of ``conversations`` with what was wrong and what its repair did.

    ``gaps`` counts the turn numbers missing between the first and the last, ``blank``,
    ``duplicate`` and ``truncated`` the turns with each fault, ``illegal`` the neighbouring turns
    whose roles can't follow each other; ``cost`` is that of the edits and ``audit`` their letters.
    ``repaired_sha256`` is the digest of the repaired conversation, a line ``role:text`` per turn.
    A digest covers a conversation from end to end, so its turns pass through one task, one
    by one. Conversations without turns have zeros and the digest of an empty text.
    """
    schema = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
              "audit string, repaired_sha256 string")
    names = [part.split(" ")[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or conv_id != current.conv_id:
                    done += [current.row()] if current else []
                    current = _Summary(conv_id)
                current.add(*edit)
            if done:
                yield _batch(done, schema)
        if current:
            yield _batch([current.row()], schema)

    found = (edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
             .select("conv_id", "edit", "fault", "cost", "turn", "old_role", "role", "text").mapInArrow(run, schema))
    nothing = _Summary(0).row()
    return conversations.select("conv_id").where("conv_id is not null").distinct().join(found, "conv_id", "left").select(
        "conv_id", *[F.coalesce(name, F.lit(value)).alias(name) for name, value in zip(names[1:], nothing[1:])])
