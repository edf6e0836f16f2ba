"""Repair of damaged conversations with as few edits as it takes.

A conversation should be an optional system turn and then user and assistant
turns in alternation, each of them with text. Turns can be kept, deleted, given
another role, or inserted without text; the cheapest edits are a shortest path
through four states (nothing yet, after a system, user or assistant turn).

Costs are worked out from the end, by a Viterbi recursion that runs in parallel
over chunks of a conversation. Each chunk starts from a guess of the costs
behind it. Where the guess was wrong by more than a constant, the chunk runs
again with what the next chunk found, until all fit together. The path is then
traced the same way from the front: every chunk knows where it leads from each
state. Most chunks lead all states to one after a few turns, so a round or two
is enough; a chunk of nothing but system turns can pass a difference on, and
then takes a round of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.storage import stored
from clickloom.operators.scan import Agg, running, running_rank

CHUNK_TURNS = 256
DELETE, CHANGE, INSERT, TRUNCATED = 3, 2, 2, 1
WHITE = " \t\n\x0B\f\r"

#: States: 0 nothing yet, 1 after a system turn, 2 after a user turn, 3 after an assistant turn.
_NEXT = (2, 2, 3, 2)  # where the turn that has to follow leads
_ROLE = (None, None, "u", "a")
_KEEP = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
END = (0, 4, 2, 0)  # a conversation may end before it begins or after an assistant turn


@lru_cache(None)
def _costs(after: tuple[int, ...], turn: str) -> tuple[int, ...]:
    """Least cost from each state on, before ``turn``; ``after`` has the same behind it.

    A turn is its role's initial, as a capital if its text is cut off.
    """
    cut, keep = TRUNCATED * turn.isupper(), _KEEP.get(turn.lower(), {})
    out = [min(DELETE + after[s], CHANGE + cut + after[_NEXT[s]]) for s in range(4)]
    for state, to in keep.items():
        out[state] = min(out[state], cut + after[to])
    for _ in out:
        out = [min(cost, INSERT + out[_NEXT[s]]) for s, cost in enumerate(out)]
    return tuple(out)


def _relative(costs: tuple[int, ...]) -> tuple[int, ...]:
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(None)
def _before(after: tuple[int, ...], turn: str) -> tuple[int, ...]:
    return _relative(_costs(after, turn))


@lru_cache(None)
def _edit(after: tuple[int, ...], turn: str, state: int) -> tuple[str, int]:
    """The cheapest edits at ``turn``, each with its new role, and the state they lead to; the first in ASCII of equals."""
    costs, edits = _costs(after, turn), ""
    cut, keep = TRUNCATED * turn.isupper(), _KEEP.get(turn.lower(), {})
    while costs[state] != DELETE + after[state]:
        to = _NEXT[state]
        if costs[state] == INSERT + costs[to]:
            edits, state = f"{edits}I{_ROLE[to]}", to
        elif state in keep and costs[state] == cut + after[keep[state]]:
            return edits + "K-", keep[state]
        else:
            return f"{edits}R{_ROLE[to]}", to
    return edits + "D-", state


def start_costs(turns: str, end: list[int]) -> list[int]:
    """Costs before a chunk, up to a constant, for those behind it."""
    costs = tuple(end)
    for turn in reversed(turns):
        costs = _before(costs, turn)
    return list(costs)


def trace(turns: str, end: list[int], state: int) -> tuple[list[str], int]:
    """The edits at each turn of a chunk that is entered in ``state``, and the state after it."""
    behind = [tuple(end)]
    for turn in reversed(turns[1:]):
        behind.append(_before(behind[-1], turn))
    edits = []
    for turn, after in zip(turns, reversed(behind)):
        edit, state = _edit(after, turn, state)
        edits.append(edit)
    return edits, state


def closing(state: int) -> str:
    """What to insert behind the last turn."""
    edits = ""
    while END[state]:
        state = _NEXT[state]
        edits += f"I{_ROLE[state]}"
    return edits


def _exits(turns: str, end: list[int]) -> list[int]:
    return [trace(turns, end, state)[1] for state in range(4)]


def _chunk_edits(turns: str, end: list[int] | None, state: int | None, last: bool | None) -> list[str]:
    edits, state = trace(turns, end or list(END), state or 0)
    return edits + [closing(state)] if last or last is None else edits


def solve_chains(chunks: DataFrame) -> DataFrame:
    """``(conv_id, chunk, end, state, last)`` for the chunks of conversations that have several.

    ``end`` are the costs behind the chunk and ``state`` is the one in which the path enters it.
    """
    before = F.udf(lambda turns, end: None if turns is None else start_costs(turns, end), "array<int>", useArrow=True)
    exits = F.udf(_exits, "array<int>", useArrow=True)
    in_order = Window.partitionBy("conv_id").orderBy("chunk")
    guess = F.array(*[F.lit(c) for c in END])
    chains = chunks.withColumn("last", F.lead("chunk").over(in_order).isNull()).where(~F.col("last") | (F.col("chunk") > 0))
    costs = stored(chains.withColumn("end", guess).withColumn("start", before("turns", "end")), "chunk-costs")
    while True:
        found = costs.withColumn("_end", F.coalesce(F.lead("start").over(in_order), guess))
        wrong = F.col("_end") != F.col("end")
        if not found.where(wrong).take(1):
            break
        again = found.withColumn("_start", before(F.when(wrong, F.col("turns")), "_end"))
        costs = stored(again.select("conv_id", "chunk", "turns", "last", F.col("_end").alias("end"),
                                    F.coalesce("_start", "start").alias("start")), "chunk-costs")
    paths = stored(costs.select("conv_id", "chunk", "end", "last", exits("turns", "end").alias("exits"),
                                F.lit(0).alias("state")), "chunk-paths")
    while True:
        to = F.lag(F.get("exits", F.col("state"))).over(in_order)
        found = paths.withColumn("_state", F.coalesce(to, F.lit(0)))
        if not found.where("_state != state").take(1):
            return paths.drop("exits")
        paths = stored(found.drop("state").withColumnRenamed("_state", "state").select(paths.columns), "chunk-paths")


def find_edits(conversations: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """The cheapest edits that repair each conversation, in the order of ``ORDER``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null
    role or text counts as empty, and rows without ``conv_id`` are left out.
    Turns without a number come first, and turns of one number are ordered by
    role and text. Blank turns and turns that say
    what their role has said before are always deleted.

    One row per edit: ``edit`` (K keep, R change the role, D delete, I insert),
    ``times`` it is repeated (copies of a turn are deleted together),
    ``new_role`` and ``text`` unless deleted, ``cost`` in all, and of the turn
    itself its ``turn``, ``role`` and ``fault`` (blank, duplicate, truncated or null).
    """
    said = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("said", F.md5(F.concat_ws("\0", "role", "text")))
    # Texts stay behind until the edits are known; what the repair needs of them is short.
    turns = said.groupBy("conv_id", "turn", "role", "said", F.left("text", F.lit(64)).alias("start"), F.right(
        F.rtrim("text", F.lit(WHITE)), F.lit(1)).alias("end")).agg(F.count("*").alias("copies"))
    turns = running(turns, ["conv_id", "said"], ["turn"], [Agg("earlier", "sum", F.lit(1))], exclusive=True)
    fault = (F.when(F.col("end") == "", "blank").when(F.col("earlier").isNotNull(), "duplicate")
             .when(~F.col("end").isin(".", "!", "?"), "truncated"))
    turns = stored(turns.withColumn("fault", fault).drop("earlier", "end"), "turns")
    must_go = F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False))
    place = running_rank(turns.where(~must_go), ["conv_id"], ["turn", "role", "start", "said"], "place").withColumns({
        "chunk": F.floor((F.col("place") - 1) / chunk_turns), "place": (F.col("place") - 1) % chunk_turns})
    place = stored(place, "turns-in-place")
    initial = F.left("role", F.lit(1))
    code = F.when(~initial.isin("s", "u", "a"), "x").otherwise(initial)
    code = F.when(F.col("fault").isNull(), code).otherwise(F.upper(code))
    chunks = stored(place.groupBy("conv_id", "chunk").agg(F.array_join(F.transform(F.array_sort(F.collect_list(
        F.struct("place", code.alias("code")))), lambda t: t["code"]), "").alias("turns")), "chunks")
    edits = F.udf(_chunk_edits, "array<string>", useArrow=True)
    solved = chunks.join(solve_chains(chunks), ["conv_id", "chunk"], "left").select(
        "conv_id", "chunk", F.posexplode(edits("turns", "end", "state", "last")).alias("place", "edits"))
    # What stands behind the last turn has a place of its own, which no turn has.
    made = solved.where("edits != ''").join(place, ["conv_id", "chunk", "place"], "left").select(
        "conv_id", F.col("copies").isNull().alias("tail"), "turn", "role", "start", "said", "fault", "copies",
        F.posexplode(F.regexp_extract_all("edits", F.lit("(..)"), F.lit(1))).alias("step", "edit"))
    copies = turns.where(must_go | (F.col("copies") > 1)).select(
        "conv_id", F.lit(False).alias("tail"), "turn", "role", "start", "said",
        F.when(must_go, F.col("fault")).otherwise("duplicate").alias("fault"),
        F.when(must_go, F.col("copies")).otherwise(F.col("copies") - 1).alias("times"),
        F.lit(1000).alias("step"), F.lit("D-").alias("edit"))
    every = made.drop("copies").withColumn("times", F.lit(1).cast("bigint")).unionByName(copies)
    kind, new = F.left("edit", F.lit(1)), F.right("edit", F.lit(1))
    every = every.withColumns({
        "edit": kind,
        "new_role": F.when(new == "u", "user").when(new == "a", "assistant").when(kind == "K", F.col("role")),
        "cost": F.col("times") * F.when(kind == "D", DELETE).when(kind == "K", 0).otherwise(CHANGE)
        + F.when(kind.isin("K", "R") & F.col("fault").isNotNull(), TRUNCATED).otherwise(0),
        "_said": F.when(kind.isin("K", "R"), F.col("said"))})
    texts = said.groupBy("conv_id", F.col("turn").alias("_turn"), F.col("said").alias("_said")).agg(F.max("text").alias("text"))
    texts = texts.withColumnRenamed("conv_id", "_conv_id")
    same = (F.col("conv_id") == F.col("_conv_id")) & F.col("turn").eqNullSafe(F.col("_turn")) & (every["_said"] == texts["_said"])
    return every.join(texts, same, "left").select(
        *ORDER, "edit", "times", "new_role", F.when(kind == "I", "").otherwise(F.col("text")).alias("text"),
        "cost", "fault")


ORDER = ["conv_id", "tail", "turn", "role", "start", "said", "step"]


def repair(conversations: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` numbered from 0, ``role`` and ``text``."""
    left = find_edits(conversations).where("edit != 'D'")
    return running_rank(left, ["conv_id"], ORDER[1:], "_turn").select(
        "conv_id", (F.col("_turn") - 1).alias("turn"), F.col("new_role").alias("role"), "text")


SUMMARY = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
           "cost bigint, audit string, repaired_sha256 string")


class Summary:
    """What was wrong with a conversation and what was done, from its edits in order."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id, self.cost, self.illegal = conv_id, 0, 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.turns: list[int] = []  # the first, the last and the number of different ones
        self.before: str | None = None
        self.audit: list[str] = []
        self.digest, self.empty = hashlib.sha256(), True

    def add(self, edit: dict) -> None:
        self.cost += edit["cost"]
        self.audit.append(edit["edit"] * edit["times"])
        if edit["edit"] != "D":
            said = f"{edit['new_role']}:{edit['text']}"
            self.digest.update((said if self.empty else "\n" + said).encode())
            self.empty = False
        if edit["edit"] == "I":
            return
        if edit["fault"]:
            self.faults[edit["fault"]] += edit["times"]
        role = edit["role"][:1]
        if self.before is not None:
            self.illegal += self.before + role not in ("su", "ua", "au")
        self.illegal += edit["times"] - 1
        self.before = role
        turn = edit["turn"]
        if turn is not None and (not self.turns or turn != self.turns[1]):
            self.turns = [self.turns[0], turn, self.turns[2] + 1] if self.turns else [turn, turn, 1]

    def row(self) -> dict:
        first, last, different = self.turns or (0, 0, 1)
        return {"conv_id": self.conv_id, "gaps": last - first + 1 - different, **self.faults, "illegal": self.illegal,
                "cost": self.cost, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def summarise(edits: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and the initials of its edits, and a digest of the result.

    A digest needs all text in order, so the edits of a conversation pass
    through one task, row by row; none but the current one is held.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for i in range(len(batch)):
                edit = {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns)}
                if current is None or edit["conv_id"] != current.conv_id:
                    done += [current.row()] if current else []
                    current = Summary(edit["conv_id"])
                current.add(edit)
            yield pa.RecordBatch.from_pylist(done, SCHEMA)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], SCHEMA)

    return edits.repartition("conv_id").sortWithinPartitions(*ORDER).select(
        "conv_id", "turn", "role", "edit", "times", "new_role", "text", "cost", "fault").mapInArrow(run, SUMMARY)


SCHEMA = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in SUMMARY.split(", ")])
